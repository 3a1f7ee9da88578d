"""Data-quality rules and the reject audit rows they emit.

A rule flags rows; it never removes them. Each flagged row becomes one audit row
``(table_name, rule_name, rejection_reason, rejected_at, row_data)`` with the offending row
serialised as a JSON object. Rules run in one of two scopes:

* ``silver`` (the default) reads the cleaned silver table and serialises the silver row;
* ``bronze`` reads every bronze row (repeats, NULL keys and unfiltered ages included),
  compares after the silver typing, and serialises the untyped bronze row.

The foreign-key rule always looks users up in the cleaned users table, so a user dropped by
cleaning orphans their subscriptions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.functions.expressions import round_int, row_json, ts_literal
from reelstack.operators import silver as S
from reelstack.schemas import REJECTED_ROWS
from reelstack.session import new_run_dir
from reelstack.sources.tables import Bronze, rejects_folder

# Reports read from a folder stamp a fixed run time, so two runs over the same tables give
# equal rows; jobs that append to the audit table pass the real start of their run.
FIXED_RUN_TS = datetime(2000, 1, 1)


@dataclass(frozen=True)
class Rule:
    """A row-level check of one table.

    ``violates`` receives a frame whose checked column already has its silver type.
    """

    rule_name: str
    table: str  # bronze table name
    reason: str
    checked_column: str | None
    violates: Callable[[Column], Column] | None  # None for the user foreign-key rule

    @property
    def table_name(self) -> str:
        return S.SILVER_NAMES[self.table]


# The five rules: name, table, reason text (as written to the audit table), checked column.
RULES = [
    Rule("age_range_check", "users", "Age must be between 5 and 120", "age",
         lambda c: (c < 5) | (c > 120)),
    Rule("duration_check", "titles", "Duration must be > 0", "duration_min",
         lambda c: c <= 0),
    Rule("fk_user_check", "subscriptions", "User does not exist", None, None),
    Rule("amount_check", "payments", "Payment amount cannot be negative", "amount",
         lambda c: c < 0),
    Rule("watch_time_check", "viewing_logs", "Watch time cannot be negative", "watch_time_m",
         lambda c: c < 0),
]
RULES_BY_NAME = {r.rule_name: r for r in RULES}

# Columns that silver typing rounds to integers before a rule compares them.
_ROUNDED = {"age", "duration_min", "watch_time_m"}


def audit_rows(flagged: DataFrame, rule: Rule, run_ts: datetime, payload_cols: list[str]) -> DataFrame:
    """Project flagged rows to the audit layout."""
    return flagged.select(
        F.lit(rule.table_name).alias("table_name"),
        F.lit(rule.rule_name).alias("rule_name"),
        F.lit(rule.reason).alias("rejection_reason"),
        ts_literal(run_ts).alias("rejected_at"),
        row_json(*payload_cols).alias("row_data"),
    )


def _user_ids(silver_users_df: DataFrame) -> DataFrame:
    # One row per id keeps the anti-join's build side as small as the user base.
    return silver_users_df.select("user_id").distinct()


def flagged_rows(rule: Rule, rows: DataFrame, silver_users_df: DataFrame | None, scope: str) -> DataFrame:
    """The rows of ``rows`` that ``rule`` flags, with their original columns."""
    if rule.violates is None:
        # Anti-join: a NULL user id never matches, so it is always flagged.
        return rows.join(_user_ids(silver_users_df), "user_id", "left_anti")
    c = F.col(rule.checked_column)
    if scope == "bronze" and rule.checked_column in _ROUNDED:
        c = round_int(c)
    return rows.where(rule.violates(c))


def run_rule(rule: Rule, rows: DataFrame, run_ts: datetime, silver_users_df: DataFrame | None = None,
             scope: str = "silver") -> DataFrame:
    """Audit rows for one rule over ``rows`` (the silver table, or the bronze one in bronze scope)."""
    if scope not in ("silver", "bronze"):
        raise ValueError(f"unknown scope {scope!r}; use 'silver' or 'bronze'")
    payload = list(rows.columns)
    return audit_rows(flagged_rows(rule, rows, silver_users_df, scope), rule, run_ts, payload)


def silver_tables(bronze: Bronze) -> dict[str, DataFrame]:
    """The five silver tables keyed by bronze table name."""
    return {
        "users": S.silver_users(bronze.users),
        "titles": S.silver_content(bronze.content),
        "subscriptions": S.silver_subscriptions(bronze.subscriptions),
        "payments": S.silver_payments(bronze.payments),
        "viewing_logs": S.silver_viewing_logs(bronze.viewing_logs),
    }


def bronze_tables(bronze: Bronze) -> dict[str, DataFrame]:
    return {
        "users": bronze.users,
        "titles": bronze.content,
        "subscriptions": bronze.subscriptions,
        "payments": bronze.payments,
        "viewing_logs": bronze.viewing_logs,
    }


def rule_rows(rule: Rule, bronze: Bronze, run_ts: datetime, scope: str = "silver",
              silver: dict[str, DataFrame] | None = None) -> DataFrame:
    silver = silver or silver_tables(bronze)
    rows = silver[rule.table] if scope == "silver" else bronze_tables(bronze)[rule.table]
    return run_rule(rule, rows, run_ts, silver["users"], scope)


def all_rule_rows(bronze: Bronze, run_ts: datetime, scope: str = "silver",
                  silver: dict[str, DataFrame] | None = None) -> DataFrame:
    """Audit rows of all five rules, as one union."""
    silver = silver or silver_tables(bronze)
    out = None
    for rule in RULES:
        part = rule_rows(rule, bronze, run_ts, scope, silver)
        out = part if out is None else out.unionByName(part)
    return out


def empty_audit(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REJECTED_ROWS)


def log_rejects(rows: DataFrame, audit_dir: str) -> DataFrame:
    """Append audit rows to the reject audit as a run of their own; return them as read back."""
    path = f"{rejects_folder(rows.sparkSession, audit_dir)}/run={uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _rule_query(rule_name: str):
    def query(spark: SparkSession, folder: str, run_ts: datetime = FIXED_RUN_TS) -> DataFrame:
        rows = rule_rows(RULES_BY_NAME[rule_name], Bronze.read(spark, folder), run_ts)
        return log_rejects(rows, new_run_dir(spark, rule_name))

    query.__name__ = f"{rule_name}_query"
    query.__doc__ = f"Audit rows of {rule_name} over the silver tables built from ``folder``."
    return query


age_range_check_query = _rule_query("age_range_check")
duration_check_query = _rule_query("duration_check")
fk_user_check_query = _rule_query("fk_user_check")
amount_check_query = _rule_query("amount_check")
watch_time_check_query = _rule_query("watch_time_check")


def bronze_scope_query(spark: SparkSession, folder: str, run_ts: datetime = FIXED_RUN_TS) -> DataFrame:
    """All five rules run over every bronze row instead of silver, appended to the reject audit."""
    rows = all_rule_rows(Bronze.read(spark, folder), run_ts, scope="bronze")
    return log_rejects(rows, new_run_dir(spark, "bronze_scope"))


def dq_rule_summary(bronze: Bronze, run_ts: datetime = FIXED_RUN_TS) -> DataFrame:
    """Rows checked and flagged per rule and scope, with the flagged share.

    Each (rule, scope) is one small aggregate; the ten are unioned into one frame.
    """
    silver = silver_tables(bronze)
    raw = bronze_tables(bronze)
    parts = []
    for scope in ("silver", "bronze"):
        for rule in RULES:
            rows = silver[rule.table] if scope == "silver" else raw[rule.table]
            if rule.violates is None:
                ids = _user_ids(silver["users"]).withColumn("_found", F.lit(1))
                marked = rows.select("user_id").join(ids, "user_id", "left")
                is_flag = F.col("_found").isNull()
            else:
                c = F.col(rule.checked_column)
                if scope == "bronze" and rule.checked_column in _ROUNDED:
                    c = round_int(c)
                marked = rows.select(c.alias("_v"))
                is_flag = F.coalesce(rule.violates(F.col("_v")), F.lit(False))
            parts.append(
                marked.agg(
                    F.count(F.lit(1)).alias("checked"),
                    F.count(F.when(is_flag, F.lit(1))).alias("flagged"),
                ).select(
                    F.lit(rule.table_name).alias("table_name"),
                    F.lit(rule.rule_name).alias("rule_name"),
                    F.lit(scope).alias("scope"),
                    "checked",
                    "flagged",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "share",
        F.when(F.col("checked") > 0, F.col("flagged").cast("double") / F.col("checked")),
    )


def dq_rule_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return dq_rule_summary(Bronze.read(spark, folder))


# Reference SQL (DuckDB) for the silver-scope rules, with the fixed report run time.
_TS = "TIMESTAMP '2000-01-01 00:00:00'"

AGE_RANGE_CHECK_SQL = f"""
WITH su AS ({S.SILVER_USERS_SQL})
SELECT 'silver.users' AS table_name, 'age_range_check' AS rule_name,
       'Age must be between 5 and 120' AS rejection_reason, {_TS} AS rejected_at,
       CAST(json_object('user_id', user_id, 'signup_date', signup_date, 'country', country,
                        'age', age, 'device_type', device_type) AS VARCHAR) AS row_data
FROM su WHERE age < 5 OR age > 120
"""

DURATION_CHECK_SQL = f"""
WITH sc AS ({S.SILVER_CONTENT_SQL})
SELECT 'silver.content' AS table_name, 'duration_check' AS rule_name,
       'Duration must be > 0' AS rejection_reason, {_TS} AS rejected_at,
       CAST(json_object('content_id', content_id, 'content_type', content_type, 'genre', genre,
                        'release_year', release_year, 'duration_min', duration_min) AS VARCHAR) AS row_data
FROM sc WHERE duration_min <= 0
"""

FK_USER_CHECK_SQL = f"""
WITH su AS ({S.SILVER_USERS_SQL}), ss AS ({S.SILVER_SUBSCRIPTIONS_SQL})
SELECT 'silver.subscriptions' AS table_name, 'fk_user_check' AS rule_name,
       'User does not exist' AS rejection_reason, {_TS} AS rejected_at,
       CAST(json_object('subscription_id', s.subscription_id, 'user_id', s.user_id, 'plan', s.plan,
                        'start_date', s.start_date, 'end_date', s.end_date, 'status', s.status) AS VARCHAR) AS row_data
FROM ss s WHERE NOT EXISTS (SELECT 1 FROM su WHERE su.user_id = s.user_id)
"""

AMOUNT_CHECK_SQL = f"""
WITH sp AS ({S.SILVER_PAYMENTS_SQL})
SELECT 'silver.payments' AS table_name, 'amount_check' AS rule_name,
       'Payment amount cannot be negative' AS rejection_reason, {_TS} AS rejected_at,
       CAST(json_object('payment_id', payment_id, 'subscription_id', subscription_id, 'amount', amount,
                        'payment_date', payment_date, 'payment_status', payment_status,
                        'payment_method', payment_method) AS VARCHAR) AS row_data
FROM sp WHERE amount < 0
"""

WATCH_TIME_CHECK_SQL = f"""
WITH sv AS ({S.SILVER_VIEWING_LOGS_SQL})
SELECT 'silver.viewing_logs' AS table_name, 'watch_time_check' AS rule_name,
       'Watch time cannot be negative' AS rejection_reason, {_TS} AS rejected_at,
       CAST(json_object('log_id', log_id, 'user_id', user_id, 'content_id', content_id, 'genre', genre,
                        'watch_time_m', watch_time_m, 'date', date, 'completion_flag', completion_flag,
                        'completed', completed) AS VARCHAR) AS row_data
FROM sv WHERE watch_time_m < 0
"""

# Bronze scope: every bronze row, compared after silver typing, the bronze row serialised.
BRONZE_SCOPE_SQL = f"""
SELECT 'silver.users' AS table_name, 'age_range_check' AS rule_name, 'Age must be between 5 and 120' AS rejection_reason,
       {_TS} AS rejected_at,
       CAST(json_object('user_id', user_id, 'signup_date', signup_date, 'country', country, 'age', age,
                        'device_type', device_type) AS VARCHAR) AS row_data
FROM users WHERE round_even(age, 0) < 5 OR round_even(age, 0) > 120
UNION ALL
SELECT 'silver.content', 'duration_check', 'Duration must be > 0', {_TS},
       CAST(json_object('content_id', content_id, 'content_type', content_type, 'genre', genre,
                        'release_date', release_date, 'duration_min', duration_min) AS VARCHAR)
FROM titles WHERE round_even(duration_min, 0) <= 0
UNION ALL
SELECT 'silver.subscriptions', 'fk_user_check', 'User does not exist', {_TS},
       CAST(json_object('subscription_id', s.subscription_id, 'user_id', s.user_id, 'plan', s.plan,
                        'start_date', s.start_date, 'end_date', s.end_date, 'status', s.status) AS VARCHAR)
FROM subscriptions s WHERE NOT EXISTS (SELECT 1 FROM ({S.SILVER_USERS_SQL}) su WHERE su.user_id = s.user_id)
UNION ALL
SELECT 'silver.payments', 'amount_check', 'Payment amount cannot be negative', {_TS},
       CAST(json_object('payment_id', payment_id, 'subscription_id', subscription_id, 'amount', amount,
                        'payment_date', payment_date, 'payment_status', payment_status, 'payment_method', payment_method,
                        'user_id', user_id) AS VARCHAR)
FROM payments WHERE amount < 0
UNION ALL
SELECT 'silver.viewing_logs', 'watch_time_check', 'Watch time cannot be negative', {_TS},
       CAST(json_object('log_id', log_id, 'user_id', user_id, 'content_id', content_id, 'genre', genre,
                        'watch_time_m', watch_time_m, 'date', date, 'completion_flag', completion_flag,
                        'received_at', strftime(received_at, '%Y-%m-%d %H:%M:%S')) AS VARCHAR)
FROM viewing_logs WHERE round_even(watch_time_m, 0) < 0
"""

DQ_RULE_SUMMARY_SQL = f"""
WITH c AS (
  SELECT 'silver.users' AS table_name, 'age_range_check' AS rule_name, 'silver' AS scope,
         (SELECT COUNT(*) FROM ({S.SILVER_USERS_SQL})) AS checked, (SELECT COUNT(*) FROM ({AGE_RANGE_CHECK_SQL})) AS flagged
  UNION ALL SELECT 'silver.content', 'duration_check', 'silver', (SELECT COUNT(*) FROM ({S.SILVER_CONTENT_SQL})),
         (SELECT COUNT(*) FROM ({DURATION_CHECK_SQL}))
  UNION ALL SELECT 'silver.subscriptions', 'fk_user_check', 'silver', (SELECT COUNT(*) FROM ({S.SILVER_SUBSCRIPTIONS_SQL})),
         (SELECT COUNT(*) FROM ({FK_USER_CHECK_SQL}))
  UNION ALL SELECT 'silver.payments', 'amount_check', 'silver', (SELECT COUNT(*) FROM ({S.SILVER_PAYMENTS_SQL})),
         (SELECT COUNT(*) FROM ({AMOUNT_CHECK_SQL}))
  UNION ALL SELECT 'silver.viewing_logs', 'watch_time_check', 'silver', (SELECT COUNT(*) FROM ({S.SILVER_VIEWING_LOGS_SQL})),
         (SELECT COUNT(*) FROM ({WATCH_TIME_CHECK_SQL}))
  UNION ALL SELECT 'silver.users', 'age_range_check', 'bronze', (SELECT COUNT(*) FROM users),
         (SELECT COUNT(*) FROM users WHERE round_even(age, 0) < 5 OR round_even(age, 0) > 120)
  UNION ALL SELECT 'silver.content', 'duration_check', 'bronze', (SELECT COUNT(*) FROM titles),
         (SELECT COUNT(*) FROM titles WHERE round_even(duration_min, 0) <= 0)
  UNION ALL SELECT 'silver.subscriptions', 'fk_user_check', 'bronze', (SELECT COUNT(*) FROM subscriptions),
         (SELECT COUNT(*) FROM subscriptions s WHERE NOT EXISTS (SELECT 1 FROM ({S.SILVER_USERS_SQL}) su WHERE su.user_id = s.user_id))
  UNION ALL SELECT 'silver.payments', 'amount_check', 'bronze', (SELECT COUNT(*) FROM payments),
         (SELECT COUNT(*) FROM payments WHERE amount < 0)
  UNION ALL SELECT 'silver.viewing_logs', 'watch_time_check', 'bronze', (SELECT COUNT(*) FROM viewing_logs),
         (SELECT COUNT(*) FROM viewing_logs WHERE round_even(watch_time_m, 0) < 0))
SELECT table_name, rule_name, scope, checked, flagged,
       CASE WHEN checked > 0 THEN CAST(flagged AS DOUBLE) / checked END AS share FROM c
"""
