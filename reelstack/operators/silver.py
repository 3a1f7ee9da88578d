"""Silver cleaning: typed, de-noised copies of the five bronze tables.

Cleaning removes only rows without a usable key (and, for users, impossible ages). Rows
that break a data-quality rule stay in silver; the rules in ``reelstack.operators.quality``
log them to the audit table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.functions.expressions import completed_flag, round_int
from reelstack.schemas import MONEY
from reelstack.sources.tables import read_bronze_table


def silver_users(users: DataFrame) -> DataFrame:
    """Drop NULL ids and ages, round the age half to even, keep 0..150, remove exact repeats.

    Conflicting rows of one id all stay. The duplicate removal is a whole-row distinct, which
    Spark pre-aggregates on the map side, so heavily repeated rows collapse before the shuffle.
    """
    age = round_int("age")
    return (
        users.where(F.col("user_id").isNotNull() & F.col("age").isNotNull())
        .select("user_id", "signup_date", "country", age.alias("age"), "device_type")
        .where(F.col("age").between(0, 150))
        .distinct()
    )


def silver_content(content: DataFrame) -> DataFrame:
    """Keep rows with a content id; type the release year and round the duration to an int."""
    return content.where(F.col("content_id").isNotNull()).select(
        "content_id",
        "content_type",
        "genre",
        F.col("release_date").try_cast("int").alias("release_year"),
        round_int("duration_min").alias("duration_min"),
    )


def silver_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Keep rows with a subscription id; every snapshot, repeat and orphan stays."""
    return subscriptions.where(F.col("subscription_id").isNotNull()).select(
        "subscription_id", "user_id", "plan", "start_date", "end_date", "status"
    )


def silver_payments(payments: DataFrame) -> DataFrame:
    """Keep rows with a payment id; drop the payer column; amounts stay exact decimals."""
    return payments.where(F.col("payment_id").isNotNull()).select(
        "payment_id",
        "subscription_id",
        F.col("amount").cast(MONEY).alias("amount"),
        "payment_date",
        "payment_status",
        "payment_method",
    )


def silver_viewing_logs(viewing_logs: DataFrame) -> DataFrame:
    """Keep rows with a log id; round minutes half to even; derive ``completed``."""
    return viewing_logs.where(F.col("log_id").isNotNull()).select(
        "log_id",
        "user_id",
        "content_id",
        "genre",
        round_int("watch_time_m").alias("watch_time_m"),
        "date",
        "completion_flag",
        completed_flag("completion_flag").alias("completed"),
    )


# Cleaning function per bronze table name.
SILVER_BUILDERS = {
    "users": silver_users,
    "titles": silver_content,
    "subscriptions": silver_subscriptions,
    "payments": silver_payments,
    "viewing_logs": silver_viewing_logs,
}

# Audit name of the silver table built from each bronze table.
SILVER_NAMES = {
    "users": "silver.users",
    "titles": "silver.content",
    "subscriptions": "silver.subscriptions",
    "payments": "silver.payments",
    "viewing_logs": "silver.viewing_logs",
}


def silver_users_query(spark: SparkSession, folder: str) -> DataFrame:
    return silver_users(read_bronze_table(spark, folder, "users"))


def silver_content_query(spark: SparkSession, folder: str) -> DataFrame:
    return silver_content(read_bronze_table(spark, folder, "titles"))


def silver_subscriptions_query(spark: SparkSession, folder: str) -> DataFrame:
    return silver_subscriptions(read_bronze_table(spark, folder, "subscriptions"))


def silver_payments_query(spark: SparkSession, folder: str) -> DataFrame:
    return silver_payments(read_bronze_table(spark, folder, "payments"))


def silver_viewing_logs_query(spark: SparkSession, folder: str) -> DataFrame:
    return silver_viewing_logs(read_bronze_table(spark, folder, "viewing_logs"))


# Reference SQL (DuckDB) for each cleaned table, over views named after the bronze tables.
SILVER_USERS_SQL = """
SELECT DISTINCT user_id, signup_date, country, CAST(round_even(age, 0) AS INTEGER) AS age, device_type
FROM users
WHERE user_id IS NOT NULL AND age IS NOT NULL AND round_even(age, 0) BETWEEN 0 AND 150
"""

SILVER_CONTENT_SQL = """
SELECT content_id, content_type, genre, CAST(release_date AS INTEGER) AS release_year,
       CAST(round_even(duration_min, 0) AS INTEGER) AS duration_min
FROM titles WHERE content_id IS NOT NULL
"""

SILVER_SUBSCRIPTIONS_SQL = """
SELECT subscription_id, user_id, plan, start_date, end_date, status
FROM subscriptions WHERE subscription_id IS NOT NULL
"""

SILVER_PAYMENTS_SQL = """
SELECT payment_id, subscription_id, CAST(amount AS DECIMAL(18,2)) AS amount, payment_date,
       payment_status, payment_method
FROM payments WHERE payment_id IS NOT NULL
"""

SILVER_VIEWING_LOGS_SQL = """
SELECT log_id, user_id, content_id, genre, CAST(round_even(watch_time_m, 0) AS INTEGER) AS watch_time_m,
       date, completion_flag,
       CASE WHEN substr(completion_flag, 1, 1) IN ('y', 'Y') THEN TRUE
            WHEN substr(completion_flag, 1, 1) IN ('n', 'N') THEN FALSE END AS completed
FROM viewing_logs WHERE log_id IS NOT NULL
"""
