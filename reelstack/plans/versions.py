"""Versions of a table and the rows in which they differ.

A version is stored by key ranges, with a hash of each range beside it. The hash is a sum over rows, so
it does not depend on their order, and repeated rows count. Two versions are compared by their
hashes first; rows are read only from ranges that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANGE = "_range"


def _range_hashes(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Number of rows and summed hashes per range. A hash takes in which columns are NULL, because
    Spark's hash passes over them."""
    gaps = F.concat(*[F.col(c).isNull().cast("string") for c in columns])
    sums = []
    for seed in (0, 1):
        value = F.xxhash64(F.lit(seed), gaps, *columns)
        # Halves of 32 bits: sums of two thousand million rows fit into 64 bits.
        sums += [F.sum(value.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(value, 32))]
    return rows.groupBy(RANGE).agg(F.struct(F.count(F.lit(1)), *sums).alias("hash"))


def store_version(rows: DataFrame, folder: str, key: Column) -> None:
    """Write ``rows`` as a version in ``folder``. ``key`` gives each row's range, such as its month;
    rows that change together should share one. There should be thousands of ranges at most."""
    columns, ranged = rows.columns, rows.withColumn(RANGE, F.coalesce(key.cast("string"), F.lit("none")))
    ranged.hint("rebalance", RANGE).write.mode("overwrite").partitionBy(RANGE).parquet(f"{folder}/rows")
    stored = rows.sparkSession.read.schema(ranged.schema).parquet(f"{folder}/rows")
    _range_hashes(stored, columns).coalesce(1).write.mode("overwrite").parquet(f"{folder}/hashes")


def changed_ranges(spark: SparkSession, old: str, new: str) -> list[str]:
    """The ranges whose rows differ between two stored versions."""
    before, after = (spark.read.parquet(f"{v}/hashes") for v in (old, new))
    both = before.join(after.withColumnRenamed("hash", "other"), RANGE, "full")
    return [r[0] for r in both.where(~F.col("hash").eqNullSafe(F.col("other"))).select(RANGE).collect()]


def version_diff(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Rows that one version holds more often than the other: ``change`` ('added' or 'removed'),
    ``n_rows``, and the table's columns. NULLs are equal."""
    ranges = changed_ranges(spark, old, new)
    schema = spark.read.parquet(f"{new}/hashes").schema[RANGE].dataType
    parts = []
    for folder, sign in ((old, -1), (new, 1)):
        rows = spark.read.parquet(f"{folder}/rows").withColumn(RANGE, F.col(RANGE).cast(schema))
        parts.append(rows.where(F.col(RANGE).isin(ranges)).drop(RANGE).withColumn("_n", F.lit(sign)))
    columns = [c for c in parts[0].columns if c != "_n"]
    counts = parts[0].unionByName(parts[1]).groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed")
    return counts.select(change.alias("change"), F.abs("_n").alias("n_rows"), *columns)
