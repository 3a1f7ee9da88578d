"""Keyed merges (upserts) stored as deltas and reduced on read, without a table format.

A merge reduces its batch by key and writes the result as a ``batch=<id>`` folder of its own.
It neither reads nor rewrites what earlier merges wrote, so its cost follows the batch, and a
stop at any point loses nothing: running the batch again overwrites its own folder. Readers
reduce all deltas to one row per key. The winning row is a maximum (or minimum) under a total
order, so the result does not depend on how the rows were split into batches.

Reading costs one shuffle over all deltas that have gathered since the last compaction: ``compaction``
settles those of the viewing table, ``runs`` those of payments and subscriptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.functions.expressions import norm_text
from reelstack.plans import runs
from reelstack.session import new_run_dir
from reelstack.sources.tables import read_bronze_table


def write_delta(rows: DataFrame, table_dir: str, batch_id: str, *partition_by: str) -> None:
    """Write the reduced rows of one batch, replacing an earlier attempt of the same batch."""
    if partition_by:
        # Adaptive execution gives each partition value few files and splits a hot one.
        rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table_dir}/batch={batch_id}")


# ---------------------------------------------------------------------------------------
# Payments: a settled status beats a pending one; then the greatest values win.

PAYMENT_VALUES = ["subscription_id", "amount", "payment_date", "payment_status", "payment_method", "user_id"]


def _reduce_payments(rows: DataFrame) -> DataFrame:
    not_pending = F.coalesce(norm_text("payment_status") != "pending", F.lit(True))
    order = F.struct(not_pending, "payment_date", "amount", "payment_status", "payment_method", "subscription_id", "user_id")
    return rows.groupBy("payment_id").agg(
        F.max_by(F.struct(*PAYMENT_VALUES), order).alias("v"), F.sum("n_rows").alias("n_rows")
    ).select("payment_id", "v.*", "n_rows")


def one_row_per_payment(payments: DataFrame) -> DataFrame:
    """The winning row of each payment id and how many rows carry that id."""
    return _reduce_payments(payments.where(F.col("payment_id").isNotNull()).select(
        "payment_id", *PAYMENT_VALUES, F.lit(1).cast("bigint").alias("n_rows")))


def merge_payments(table_dir: str, batch: DataFrame, batch_id: str) -> None:
    """Merge one export. Rows have no identity of their own, so only the batch id tells a
    repeated export from a new one with equal rows: the former changes nothing, the latter
    adds to ``n_rows``."""
    write_delta(one_row_per_payment(batch), table_dir, batch_id)


def current_payments(spark: SparkSession, table_dir: str) -> DataFrame:
    rows, reduced = runs.stored_rows(spark, table_dir)
    return rows if reduced else _reduce_payments(rows)


def compact_payments(spark: SparkSession, table_dir: str) -> None:
    """Make reads cheap again after many merges. Right afterwards a read often needs no shuffle."""
    runs.compact(spark, table_dir, _reduce_payments)


# ---------------------------------------------------------------------------------------
# Subscriptions: a closed snapshot beats an open one; then the later end; then the
# greatest (status, plan, user_id, start_date).

SUBSCRIPTION_VALUES = ["user_id", "plan", "start_date", "end_date", "status"]


def one_row_per_subscription(subscriptions: DataFrame) -> DataFrame:
    """The winning row of each subscription id and its number of distinct rows."""
    order = F.struct(F.col("end_date").isNotNull(), "end_date", "status", "plan", "user_id", "start_date")
    return _distinct_subscriptions(subscriptions).groupBy("subscription_id").agg(
        F.max_by(F.struct(*SUBSCRIPTION_VALUES), order).alias("v"), F.count(F.lit(1)).alias("n_versions")
    ).select("subscription_id", "v.*", "n_versions")


def _distinct_subscriptions(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("subscription_id").isNotNull()).select("subscription_id", *SUBSCRIPTION_VALUES).distinct()


def merge_subscriptions(table_dir: str, batch: DataFrame, batch_id: str) -> None:
    """Merge one batch of snapshots. Its distinct rows are kept, so a row that arrives again
    in any batch counts once."""
    write_delta(_distinct_subscriptions(batch), table_dir, batch_id)


def current_subscriptions(spark: SparkSession, table_dir: str) -> DataFrame:
    return one_row_per_subscription(runs.stored_rows(spark, table_dir)[0])


def compact_subscriptions(spark: SparkSession, table_dir: str) -> None:
    """Make reads cheap again after many merges. Every distinct snapshot is kept, since later ones are
    counted against them."""
    runs.compact(spark, table_dir, _distinct_subscriptions)


# ---------------------------------------------------------------------------------------
# Viewing logs stored by viewing day: the earliest delivery of an event wins.

# Declared, so that a table without any event can be read too.
VIEWING_EVENTS = ("log_id bigint, received_at timestamp_ntz, user_id string, content_id string, "
                  "watch_time_m double, n_deliveries bigint, date date")


def valid_views(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("log_id").isNotNull() & F.col("date").isNotNull())


def reduce_views(rows: DataFrame, *keys: str) -> DataFrame:
    """The winning delivery of each event, per value of ``keys`` if there are any."""
    first = F.min(F.struct("received_at", "user_id", "content_id", "watch_time_m", "date"))
    return rows.groupBy("log_id", *keys).agg(first.alias("v"), F.sum("n_deliveries").alias("n_deliveries")).select(
        "log_id", "v.user_id", "v.content_id", "v.watch_time_m", "v.date", "v.received_at", "n_deliveries", *keys)


def merge_viewing_logs(table_dir: str, batch: DataFrame, batch_id: str) -> None:
    """Merge one batch of deliveries, adding files only to the viewing days that it names."""
    rows = valid_views(batch)
    write_delta(reduce_views(rows.withColumn("n_deliveries", F.lit(1).cast("bigint"))), table_dir, batch_id, "date")


def current_viewing_logs(spark: SparkSession, table_dir: str) -> DataFrame:
    return reduce_views(spark.read.schema(VIEWING_EVENTS).parquet(table_dir))


# ---------------------------------------------------------------------------------------
# Registered reports: each merges the whole table as one batch into a fresh table.


def payments_upsert_query(spark: SparkSession, folder: str) -> DataFrame:
    path = new_run_dir(spark, "payments_upsert") + "/payments_current"
    merge_payments(path, read_bronze_table(spark, folder, "payments"), "export")
    return current_payments(spark, path)


def subscriptions_upsert_query(spark: SparkSession, folder: str) -> DataFrame:
    path = new_run_dir(spark, "subscriptions_upsert") + "/subscriptions_current"
    merge_subscriptions(path, read_bronze_table(spark, folder, "subscriptions"), "export")
    return current_subscriptions(spark, path)


def viewing_logs_late_merge_query(spark: SparkSession, folder: str) -> DataFrame:
    path = new_run_dir(spark, "viewing_logs_late_merge") + "/viewing_logs_by_day"
    merge_viewing_logs(path, read_bronze_table(spark, folder, "viewing_logs"), "export")
    return current_viewing_logs(spark, path)


# Reference SQL (DuckDB): the winning row per key by an explicit ordering.
PAYMENTS_UPSERT_SQL = """
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY payment_id) AS n_rows,
                  row_number() OVER (PARTITION BY payment_id ORDER BY
                    COALESCE(lower(trim(payment_status)) <> 'pending', TRUE) DESC,
                    payment_date DESC NULLS LAST, amount DESC NULLS LAST, payment_status DESC NULLS LAST,
                    payment_method DESC NULLS LAST, subscription_id DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
           FROM payments WHERE payment_id IS NOT NULL)
SELECT payment_id, subscription_id, amount, payment_date, payment_status, payment_method, user_id, n_rows FROM r WHERE rn = 1
"""

SUBSCRIPTIONS_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT subscription_id, user_id, plan, start_date, end_date, status FROM subscriptions
           WHERE subscription_id IS NOT NULL),
     r AS (SELECT *, COUNT(*) OVER (PARTITION BY subscription_id) AS n_versions,
                  row_number() OVER (PARTITION BY subscription_id ORDER BY end_date IS NOT NULL DESC,
                    end_date DESC NULLS LAST, status DESC NULLS LAST, plan DESC NULLS LAST, user_id DESC NULLS LAST,
                    start_date DESC NULLS LAST) AS rn FROM d)
SELECT subscription_id, user_id, plan, start_date, end_date, status, n_versions FROM r WHERE rn = 1
"""

VIEWING_LOGS_LATE_MERGE_SQL = """
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY log_id) AS n_deliveries,
                  row_number() OVER (PARTITION BY log_id ORDER BY received_at, user_id NULLS FIRST,
                    content_id NULLS FIRST, watch_time_m NULLS FIRST, date NULLS FIRST) AS rn
           FROM viewing_logs WHERE log_id IS NOT NULL AND date IS NOT NULL)
SELECT log_id, user_id, content_id, watch_time_m, date, received_at, n_deliveries FROM r WHERE rn = 1
"""
