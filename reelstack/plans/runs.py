"""Compaction of keyed merge tables into sorted runs.

Merges only add deltas (see ``merge``), so every read would have to reduce all that was ever merged.
Compaction reduces the deltas that have gathered to one run, sorted by key. Runs of about its size or
smaller are taken into it, so a table has few runs, each much larger than the next, and a row is
rewritten only as often as the table has grown by a factor.

A run lies in a folder of its own. The last step writes one row that names the current runs and the
batches that they hold. Readers go by the newest such row and add the deltas of other batches, so a
compaction that stops earlier changes nothing. A batch is final once it is in a run: merging it again
has no effect. Let a stopped merge be repeated before the next compaction.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstack.sources.tables import read_if_exists

FILE_ROWS = 2_000_000
GROWTH = 4  # a run stays as it is while it has more than this many times the rows of newer ones

STATE = "at timestamp_ntz, runs array<struct<run: string, n_rows: bigint>>, batches array<string>"


def current_runs(spark: SparkSession, table_dir: str):
    """The newest row of the table's record of compactions, or None before the first one."""
    states = read_if_exists(spark, f"{table_dir}/_compacted")
    return None if states is None else states.orderBy(F.desc("at")).first()


def _read_run(spark: SparkSession, table_dir: str, run: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/_runs/{run}")


def _deltas(spark: SparkSession, table_dir: str, settled: list[str]) -> DataFrame:
    """Deltas of the batches that are in no run. Batch ids are read as text, also those made of digits."""
    fields = spark.read.parquet(table_dir).schema.fields
    schema = T.StructType([T.StructField("batch", T.StringType()) if f.name == "batch" else f for f in fields])
    return spark.read.schema(schema).parquet(table_dir).where(~F.col("batch").isin(settled))


def stored_rows(spark: SparkSession, table_dir: str) -> tuple[DataFrame, bool]:
    """All rows that count, and whether they are a single run, which needs no further reduction."""
    state = current_runs(spark, table_dir)
    if state is None:
        return spark.read.parquet(table_dir), False
    parts = [_read_run(spark, table_dir, r.run) for r in state.runs]
    waiting = _deltas(spark, table_dir, state.batches)
    if not waiting.isEmpty():
        parts.append(waiting.drop("batch"))
    return reduce(DataFrame.unionByName, parts), len(parts) == 1


def compact(
    spark: SparkSession, table_dir: str, combine: Callable[[DataFrame], DataFrame], file_rows: int = FILE_ROWS
) -> None:
    """Reduce the waiting deltas, and the runs that they have outgrown, to one run.

    ``combine`` reduces rows to those that later merges still need, with the key as first column. Its
    result must not depend on how rows were combined before.
    """
    state = current_runs(spark, table_dir)
    runs, settled = ([*state.runs], state.batches) if state else ([], [])
    waiting = _deltas(spark, table_dir, settled)
    counts = {r.batch: r["count"] for r in waiting.groupBy("batch").count().collect()}
    if not counts:
        return
    n_rows, parts = sum(counts.values()), [waiting.where(F.col("batch").isin([*counts])).drop("batch")]
    while runs and runs[-1].n_rows <= GROWTH * n_rows:
        n_rows += runs[-1].n_rows
        parts.append(_read_run(spark, table_dir, runs.pop().run))

    rows, run = combine(reduce(DataFrame.unionByName, parts)), uuid.uuid4().hex
    # Ranges over all columns, so that a key with very many rows is split too.
    rows = rows.repartitionByRange(-(-n_rows // file_rows), *rows.columns).sortWithinPartitions(*rows.columns)
    rows.write.parquet(f"{table_dir}/_runs/{run}")
    named = [*map(tuple, runs), (run, _read_run(spark, table_dir, run).count())]
    row = (datetime.now(timezone.utc).replace(tzinfo=None), named, sorted({*settled, *counts}))
    spark.createDataFrame([row], STATE).coalesce(1).write.mode("append").parquet(f"{table_dir}/_compacted")
