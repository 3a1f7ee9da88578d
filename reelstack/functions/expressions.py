"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_int(c) -> Column:
    """Round half to even and type as an integer (2.5 -> 2, 3.5 -> 4); NULL stays NULL."""
    return F.bround(col(c).cast("double"), 0).try_cast("int")


def age_group(age) -> Column:
    """Audience band of an integer age; NULL and anything above 50 fall to '50_plus'."""
    a = col(age)
    return (
        F.when(a < 18, "under_18")
        .when(a.between(18, 25), "18_25")
        .when(a.between(26, 35), "26_35")
        .when(a.between(36, 50), "36_50")
        .otherwise("50_plus")
    )


def completed_flag(flag) -> Column:
    """True when the free-text flag starts with y/Y, false with n/N, else NULL. No trimming."""
    first = F.substring(col(flag), 1, 1)
    return F.when(first.isin("y", "Y"), F.lit(True)).when(first.isin("n", "N"), F.lit(False))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(d), "month")


def month_start_ts(d) -> Column:
    """First instant of the month of a date, as a timestamp without time zone."""
    return F.trunc(col(d), "month").cast("timestamp_ntz")


def strip_space(c) -> Column:
    """Text without leading and trailing Unicode white space (no-break spaces included)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def norm_text(c) -> Column:
    """Trimmed, lower-cased text, as several reports compare labels."""
    return F.lower(strip_space(c))


def norm_upper(c) -> Column:
    return F.upper(strip_space(c))


def status_norm(c) -> Column:
    """Trimmed lower-case status with the American spelling 'canceled' read as 'cancelled'."""
    s = norm_text(c)
    return F.when(s == "canceled", F.lit("cancelled")).otherwise(s)


JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
                "dateFormat": "yyyy-MM-dd"}


def row_json(*cols: str) -> Column:
    """The row as a JSON object, NULL fields written as null and dates as yyyy-MM-dd."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def ts_literal(ts: datetime) -> Column:
    """A wall-clock timestamp literal without time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
