"""Exact numbers of distinct viewers for any span of months and any genres, from stored summaries.

Every viewer has a number, and a month's viewers of a genre are the set bits of bitmaps. Bitmaps are
merged by ``or``, so a viewer who comes back counts once, and adding views twice changes nothing.
Questions are answered from the bitmaps alone; the logs are read once.
"""

from __future__ import annotations

import uuid
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.functions.expressions import month_start
from reelstack.session import cut_lineage, new_run_dir, ship_by_value
from reelstack.sources.tables import read_bronze_table, read_if_exists

ship_by_value(__name__)

BITS = 32768  # in one of Spark's bitmaps


def _numbered(viewers: DataFrame, root: str) -> DataFrame:
    """The number of every viewer. New ones get numbers above all others, packed closely per task."""
    spark = viewers.sparkSession
    known = read_if_exists(spark, f"{root}/viewers")
    first = 0
    if known is not None:
        viewers = viewers.join(known, "user_id", "left_anti")
        first = ((known.agg(F.max("number")).first()[0] or 0) // BITS + 1) * BITS
    numbered = viewers.select("user_id", (F.monotonically_increasing_id() + first).alias("number"))
    numbered.write.mode("append").parquet(f"{root}/viewers")
    return spark.read.parquet(f"{root}/viewers")


def add_views(views: DataFrame, titles: DataFrame, root: str, batch_id: str | None = None) -> None:
    """Add viewing logs to the summaries under ``root``; the same batch again replaces itself.

    A view counts under each genre that the catalogue lists for its title, NULL included. Views without
    user or date, and of titles that the catalogue lacks, are left out.
    """
    genres = titles.select("content_id", "genre").distinct()
    views = views.where("user_id IS NOT NULL AND date IS NOT NULL")
    views = views.select("user_id", "content_id", month_start("date").alias("month")).distinct()
    seen = cut_lineage(views.join(genres, "content_id").select("user_id", "month", "genre").distinct())
    numbers = _numbered(seen.select("user_id").distinct(), root)
    bits = seen.join(numbers, "user_id").groupBy("month", "genre", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    bits.write.mode("overwrite").parquet(f"{root}/months/batch={batch_id or uuid.uuid4().hex}")


def distinct_viewers(spark: SparkSession, root: str, first: date, last: date, genres: list[str | None] | None = None) -> int:
    """Viewers of any of ``genres`` (all, if None) in the months from ``first`` to ``last``."""
    bits = spark.read.parquet(f"{root}/months").where(F.col("month").between(first, last))
    if genres is not None:
        named = F.col("genre").isin([g for g in genres if g is not None])
        bits = bits.where(named | F.col("genre").isNull() if None in genres else named)
    merged = bits.groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    return merged.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def audience_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewers per genre and overall for every span of months.

    The bitmaps of one bucket, at most one per month, are merged month by month for each start.
    """
    stored = spark.read.parquet(f"{root}/months")
    months = sorted(r[0] for r in stored.select("month").distinct().collect())
    merged = F.bitmap_or_agg("bits").alias("bits")
    per_genre = stored.groupBy("month", "genre", "bucket").agg(merged).withColumn("all_genres", F.lit(False))
    overall = stored.groupBy("month", "bucket").agg(merged).withColumns({"genre": F.lit(None).cast("string"), "all_genres": F.lit(True)})
    rows = per_genre.unionByName(overall).groupBy("all_genres", "genre", "bucket").agg(
        F.sort_array(F.collect_list(F.struct("month", "bits"))).alias("months"))
    rows = rows.select("all_genres", "genre", "months.month", "months.bits")

    def run(batches):
        place = {m: i for i, m in enumerate(months)}
        for batch in batches:
            for all_genres, genre, own, bits in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
                maps = np.zeros((len(months), BITS // 64), np.uint64)
                maps[[place[m] for m in own]] = [np.frombuffer(b, np.uint64) for b in bits]
                for start in range(len(months)):
                    counts = np.bitwise_count(np.bitwise_or.accumulate(maps[start:], axis=0)).sum(axis=1, dtype=np.int64)
                    at = np.flatnonzero(counts)
                    columns = [[months[start]] * len(at), [months[start + i] for i in at], [all_genres] * len(at), [genre] * len(at)]
                    arrays = [pa.array(c, t) for c, t in zip(columns, (pa.date32(), pa.date32(), pa.bool_(), pa.string()))]
                    yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts[at])], names)

    names = ["first_month", "last_month", "all_genres", "genre", "viewers"]
    spans = rows.mapInArrow(run, "first_month date, last_month date, all_genres boolean, genre string, viewers bigint")
    return spans.groupBy(*names[:-1]).agg(F.sum("viewers").alias("viewers"))


def audience_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "audience_rollup")
    add_views(read_bronze_table(spark, folder, "viewing_logs"), read_bronze_table(spark, folder, "titles"), root)
    return audience_rollup(spark, root)


AUDIENCE_ROLLUP_SQL = """
WITH g AS (SELECT DISTINCT content_id, genre FROM titles),
     v AS (SELECT DISTINCT user_id, date_trunc('month', date)::DATE AS month, g.genre FROM viewing_logs JOIN g USING (content_id)
           WHERE user_id IS NOT NULL AND date IS NOT NULL),
     m AS (SELECT DISTINCT month FROM v),
     s AS (SELECT a.month AS first_month, b.month AS last_month FROM m a JOIN m b ON a.month <= b.month)
SELECT first_month, last_month, FALSE AS all_genres, genre, COUNT(DISTINCT user_id) AS viewers
FROM s JOIN v ON v.month BETWEEN first_month AND last_month GROUP BY ALL
UNION ALL
SELECT first_month, last_month, TRUE, NULL, COUNT(DISTINCT user_id)
FROM s JOIN (SELECT DISTINCT user_id, month FROM v) v ON v.month BETWEEN first_month AND last_month GROUP BY ALL
"""
