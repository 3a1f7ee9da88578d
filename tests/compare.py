"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ("users", "titles", "subscriptions", "payments", "viewing_logs", "landing_lines", "payment_retries",
          "user_exports")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_col=False, digits=9):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        return json.dumps(_norm(json.loads(v), digits=digits), sort_keys=True)
    if isinstance(v, dict):
        return {k: _norm(x, digits=digits) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits=digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(round(v, 6))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, json_cols=(), digits=9):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c], c in json_cols, digits) for c in cols))
    return cols, out


def rows_of_duck(con, sql, json_cols=(), digits=9):
    rel = con.sql(sql)
    cols = rel.columns
    out = [tuple(_norm(v, c in json_cols, digits) for c, v in zip(cols, row)) for row in rel.fetchall()]
    return cols, out


def assert_same(df, sql, folder, json_cols=(), digits=9):
    scols, srows = rows_of_spark(df, json_cols, digits)
    dcols, drows = rows_of_duck(duck(folder), sql, json_cols, digits)
    assert list(scols) == list(dcols), (scols, dcols)
    sc, dc = Counter(srows), Counter(drows)
    if sc != dc:
        only_s = list((sc - dc).elements())[:5]
        only_d = list((dc - sc).elements())[:5]
        raise AssertionError(
            f"{len(srows)} spark rows vs {len(drows)} duckdb rows; "
            f"only in spark: {only_s}; only in duckdb: {only_d}"
        )
    return len(srows)
