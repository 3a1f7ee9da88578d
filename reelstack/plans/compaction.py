"""Compaction of the merged viewing table, so that reading a day stays cheap.

Merges only add files (see ``merge``), so a day gathers a file per batch, and each read has to find the
winning delivery of every event. Compaction takes the batches that gathered since the last one,
settles their events, and rewrites only the days that these touch, in files of a good size.

Each compaction writes its days into a folder of its own and then one row that says where every day
lies and which batches are settled. Readers go by the newest row and add the batches that it lacks. So
they see each event once at any moment, and a compaction that stops before that row leaves nothing
behind that anybody reads.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.functions.expressions import month_start
from reelstack.plans.merge import VIEWING_EVENTS, reduce_views, valid_views
from reelstack.session import cut_lineage, new_run_dir
from reelstack.sources.tables import read_bronze_table, read_if_exists

FILE_ROWS = 2_000_000  # about 64 MB

STATE = "at timestamp_ntz, days array<struct<date: date, version: string>>, batches array<string>"


def merge_batches(table_dir: str, deliveries: DataFrame, batch: str) -> None:
    """Merge several batches of deliveries at once. Column ``batch`` names each row's batch; merging
    a batch again replaces it. Also notes which days each batch names."""
    rows = valid_views(deliveries)
    days = rows.select(F.col(batch).alias("of"), "date").distinct().coalesce(1)
    days.write.mode("append").parquet(f"{table_dir}/_named_days")
    reduced = reduce_views(rows.withColumn("n_deliveries", F.lit(1).cast("bigint")), batch)
    # Days lie in order inside a batch's files, which keeps the files few and lets a read skip parts of them.
    (reduced.withColumnRenamed(batch, "batch").hint("rebalance", "batch").sortWithinPartitions("batch", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table_dir))


def _state(spark: SparkSession, table_dir: str):
    states = read_if_exists(spark, f"{table_dir}/_compacted")
    return None if states is None else states.orderBy(F.desc("at")).first()


def _settled(spark: SparkSession, table_dir: str, state) -> DataFrame:
    """The events of all compacted days, each once."""
    root = f"{table_dir}/_days"
    paths = [f"{root}/version={d.version}/date={d.date}" for d in state.days] if state else []
    if not paths:
        return spark.createDataFrame([], VIEWING_EVENTS)
    return spark.read.schema(VIEWING_EVENTS).option("basePath", root).parquet(*paths).drop("version")


def _waiting(spark: SparkSession, table_dir: str, state) -> DataFrame | None:
    """Deltas of the batches that no compaction has settled; None when there are none."""
    try:
        deltas = spark.read.schema(f"{VIEWING_EVENTS}, batch string").parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    deltas = deltas.where(~F.col("batch").isin(state.batches)) if state else deltas
    return None if deltas.isEmpty() else deltas


def read_viewing_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current events. Right after a compaction, a filter on ``date`` opens only that day's files."""
    state = _state(spark, table_dir)
    settled, waiting = _settled(spark, table_dir, state), _waiting(spark, table_dir, state)
    return settled if waiting is None else reduce_views(settled.unionByName(waiting.drop("batch")))


def compact(spark: SparkSession, table_dir: str, file_rows: int = FILE_ROWS) -> None:
    """Settle the waiting batches and rewrite the days that they touch."""
    state = _state(spark, table_dir)
    waiting = _waiting(spark, table_dir, state)
    if waiting is None:
        return
    batches = [r.batch for r in waiting.select("batch").distinct().collect()]
    waiting, settled = waiting.drop("batch"), _settled(spark, table_dir, state)
    # An event that is delivered again may lie on another day.
    met = settled.join(waiting.select("log_id").distinct(), "log_id", "left_semi").select("date")
    touched = [r.date for r in waiting.select("date").unionByName(met).distinct().collect()]
    rows = cut_lineage(reduce_views(settled.where(F.col("date").isin(touched)).unionByName(waiting)))

    # A day's rows go to one task per file. The fixed number of tasks keeps small days from all being
    # written by the same one.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = rows.groupBy("date").agg(F.ceil(F.count(F.lit(1)) / file_rows).alias("files"))
    dealt = rows.join(F.broadcast(files), "date").withColumn("file", F.pmod(F.xxhash64("log_id"), F.col("files")))
    version = uuid.uuid4().hex
    written = f"{table_dir}/_days/version={version}"
    dealt.repartition(tasks, "date", "file").drop("files", "file").write.partitionBy("date").parquet(written)

    days = {d.date: d.version for d in state.days} if state else {}
    days = {day: v for day, v in days.items() if day not in set(touched)} | {r.date: version for r in files.collect()}
    row = (datetime.now(timezone.utc).replace(tzinfo=None), sorted(days.items()), sorted({*batches, *(state.batches if state else [])}))
    spark.createDataFrame([row], STATE).coalesce(1).write.mode("append").parquet(f"{table_dir}/_compacted")


def day_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per day of the compacted table: its rows, minutes, the batches that named it, and its files."""
    days = read_viewing_days(spark, table_dir).select("date", "watch_time_m", F.col("_metadata.file_path").alias("file"))
    named = spark.read.parquet(f"{table_dir}/_named_days").groupBy("date").agg(F.count_distinct("of").alias("batches"))
    return days.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("watch_time_m").alias("minutes"), F.count_distinct("file").alias("files"),
    ).join(named, "date").select("date", "n_rows", "minutes", "batches", "files")


def viewing_logs_compaction_query(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the viewing logs by month of arrival, then compact them."""
    table = new_run_dir(spark, "viewing_logs_compaction") + "/viewing_logs"
    logs = read_bronze_table(spark, folder, "viewing_logs")
    merge_batches(table, logs.withColumn("month", F.date_format(month_start("received_at"), "yyyy-MM")), "month")
    compact(spark, table)
    return day_report(spark, table)


VIEWING_DAYS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY received_at, user_id NULLS FIRST, content_id NULLS FIRST,
                                        watch_time_m NULLS FIRST, date) AS rn
           FROM viewing_logs WHERE log_id IS NOT NULL AND date IS NOT NULL),
     b AS (SELECT date, COUNT(DISTINCT date_trunc('month', received_at)) AS batches FROM r GROUP BY date)
SELECT date, COUNT(*) AS n_rows, SUM(watch_time_m) AS minutes, ANY_VALUE(batches) AS batches, 1 AS files
FROM r JOIN b USING (date) WHERE rn = 1 GROUP BY date
"""
