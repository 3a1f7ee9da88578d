"""Erase accounts on request, while totals of money and viewing stay.

Rows that describe an account go; rows of money and viewing stay and lose the account's id. All
tables and the reject audit are written into a new version folder that is published last, so every
later job reads the erased tables and adds to the erased audit. A stopped run can be repeated. The
folders before it still hold the ids: delete them once readers have moved on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.functions.expressions import status_norm
from reelstack.operators import quality as Q
from reelstack.session import cut_lineage, new_run_dir, run_concurrently
from reelstack.sources.tables import (
    Bronze,
    current_folder,
    publish,
    read_bronze_table,
    read_if_exists,
    read_table,
    rejects_folder,
    table_path,
)

ACCOUNT_TABLES = ["users", "user_exports"]  # rows are removed
ACTIVITY_TABLES = ["subscriptions", "payments", "viewing_logs"]  # rows stay without the id
AUDIT = "reject_audit"

# The account id in a row that the audit holds as JSON.
JSON_USER_ID = r'"user_id":"(?:[^"\\]|\\.)*"'


def closed_accounts(subscriptions: DataFrame) -> DataFrame:
    """Accounts whose subscriptions are all cancelled; a NULL status is not cancelled."""
    cancelled = F.coalesce(status_norm("status") == "cancelled", F.lit(False))
    accounts = subscriptions.where("user_id IS NOT NULL").groupBy("user_id").agg(F.bool_and(cancelled).alias("closed"))
    return accounts.where("closed").select("user_id")


def _marked(rows: DataFrame, user_ids: DataFrame) -> DataFrame:
    """``rows`` with ``_erase``: true where ``user_id`` is to be erased, else NULL."""
    return rows.join(user_ids.withColumn("_erase", F.lit(True)), "user_id", "left").select(*rows.columns, "_erase")


def _write(rows: DataFrame, version: str, name: str) -> None:
    """Write a table with the partitions it had: a bronze table's loads or the audit's runs."""
    kept, path = [c for c in ("load", "run") if c in rows.columns], table_path(version, name)
    for column in kept:  # a partition without rows, so that an empty table can be read too
        rows.limit(0).drop(column).write.parquet(f"{path}/{column}=empty")
    rows.write.mode("append").partitionBy(*kept).parquet(path)


def erase_users(tables: dict[str, DataFrame], audit: DataFrame, user_ids: DataFrame, root: str,
                others: dict[str, DataFrame] | None = None) -> DataFrame:
    """Publish ``tables`` and ``audit`` under ``root`` without ``user_ids``, and ``others`` unchanged.

    Returns one row per table: its rows before, removed, cleared of an id, and after.
    """
    spark = audit.sparkSession
    ids = cut_lineage(user_ids.where("user_id IS NOT NULL").distinct())
    version, writes, report = new_run_dir(spark, "erasure"), [], None
    for name, rows in tables.items():
        marked, removes = _marked(rows, ids), name in ACCOUNT_TABLES
        cleared = F.when(F.col("_erase").isNull(), F.col("user_id")).alias("user_id")
        kept = marked.where("_erase IS NULL") if removes else marked
        kept = kept.select(*[cleared if c == "user_id" else c for c in rows.columns])
        writes.append(lambda kept=kept, name=name: _write(kept, version, name))
        hit, none = F.count("_erase"), F.lit(0).cast("bigint")
        counts = marked.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"),
            (hit if removes else none).alias("removed"), (none if removes else hit).alias("cleared"))
        report = counts if report is None else report.unionByName(counts)
    held = _marked(audit.withColumn("user_id", F.get_json_object("row_data", "$.user_id")), ids)
    bare = F.regexp_replace("row_data", JSON_USER_ID, '"user_id":null')
    clean = held.withColumn("row_data", F.when(F.col("_erase"), bare).otherwise(F.col("row_data")))
    writes.append(lambda: _write(clean.select(*audit.columns), version, AUDIT))
    writes += [lambda rows=rows, name=name: _write(rows, version, name) for name, rows in (others or {}).items()]
    run_concurrently(writes)
    publish(spark, root, version)

    after = None
    for name in tables:
        count = read_table(spark, version, name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_after"))
        after = count if after is None else after.unionByName(count)
    return report.join(after, "table_name")


def erase_accounts(spark: SparkSession, bronze_dir: str, audit_dir: str, user_ids: DataFrame) -> DataFrame:
    """Erase ``user_ids`` from the bronze layer and from the reject audit; return what happened per table.

    Silver and gold are rebuilt from bronze by the next refresh.
    """
    folder = current_folder(spark, bronze_dir)
    named = {t: read_if_exists(spark, table_path(folder, t)) for t in [*ACCOUNT_TABLES, *ACTIVITY_TABLES]}
    tables = {name: rows for name, rows in named.items() if rows is not None}
    audit = spark.read.parquet(rejects_folder(spark, audit_dir))
    others = {"titles": spark.read.parquet(table_path(folder, "titles"))}
    report = cut_lineage(erase_users(tables, audit, user_ids, bronze_dir, others))
    publish(spark, f"{audit_dir}/rejected_rows", table_path(current_folder(spark, bronze_dir), AUDIT))
    return report


def erase_closed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Erase every account whose subscriptions are all cancelled, from a copy of the bronze tables and
    from the audit of their rejected rows."""
    run = new_run_dir(spark, "erasure_of_closed_accounts")
    bronze_dir, audit_dir = f"{run}/bronze", f"{run}/audit"
    publish(spark, bronze_dir, folder)
    Q.log_rejects(Q.all_rule_rows(Bronze.read(spark, bronze_dir), Q.FIXED_RUN_TS), audit_dir)
    return erase_accounts(spark, bronze_dir, audit_dir, closed_accounts(read_bronze_table(spark, folder, "subscriptions")))


ERASE_CLOSED_ACCOUNTS_SQL = """
WITH e AS (SELECT user_id FROM subscriptions WHERE user_id IS NOT NULL GROUP BY user_id
           HAVING bool_and(COALESCE(lower(trim(status)) IN ('cancelled', 'canceled'), FALSE))),
     t AS (SELECT 'users' AS table_name, 1 AS drops, user_id FROM users
           UNION ALL SELECT 'user_exports', 1, user_id FROM user_exports
           UNION ALL SELECT 'subscriptions', 0, user_id FROM subscriptions
           UNION ALL SELECT 'payments', 0, user_id FROM payments
           UNION ALL SELECT 'viewing_logs', 0, user_id FROM viewing_logs)
SELECT table_name, COUNT(*) AS rows_before, COUNT(e.user_id) FILTER (WHERE drops = 1) AS removed,
       COUNT(e.user_id) FILTER (WHERE drops = 0) AS cleared,
       COUNT(*) - COUNT(e.user_id) FILTER (WHERE drops = 1) AS rows_after
FROM t LEFT JOIN e ON t.user_id = e.user_id GROUP BY table_name
"""
