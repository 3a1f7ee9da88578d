"""Declared schemas of the bronze, silver, gold and audit tables.

Every column is nullable and no key is unique, so joins keep bag semantics throughout.
"""

from __future__ import annotations

from pyspark.sql import types as T

BRONZE_USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("device_type", T.StringType()),
])

BRONZE_CONTENT = T.StructType([
    T.StructField("content_id", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("release_date", T.LongType()),
    T.StructField("duration_min", T.DoubleType()),
])

BRONZE_SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

BRONZE_PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("subscription_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("payment_date", T.DateType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("user_id", T.StringType()),
])

BRONZE_VIEWING_LOGS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("content_id", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("watch_time_m", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("completion_flag", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Bronze table name -> schema. The content catalogue is stored as "titles".
BRONZE_SCHEMAS = {
    "users": BRONZE_USERS,
    "titles": BRONZE_CONTENT,
    "subscriptions": BRONZE_SUBSCRIPTIONS,
    "payments": BRONZE_PAYMENTS,
    "viewing_logs": BRONZE_VIEWING_LOGS,
}

# Landing entity (CSV base name without "_raw.csv") -> bronze table it loads into.
ENTITY_TABLES = {
    "users": "users",
    "content": "titles",
    "subscriptions": "subscriptions",
    "payments": "payments",
    "viewing_logs": "viewing_logs",
}

# Columns a landing file of each entity may carry, in target order. Views files carry no
# arrival time; it is stamped at load.
ENTITY_COLUMNS = {
    "users": ["user_id", "signup_date", "country", "age", "device_type"],
    "content": ["content_id", "content_type", "genre", "release_date", "duration_min"],
    "subscriptions": ["subscription_id", "user_id", "plan", "start_date", "end_date", "status"],
    "payments": ["payment_id", "subscription_id", "amount", "payment_date", "payment_status",
                 "payment_method", "user_id"],
    "viewing_logs": ["log_id", "user_id", "content_id", "genre", "watch_time_m", "date",
                     "completion_flag"],
}

REJECTED_ROWS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("rejection_reason", T.StringType()),
    T.StructField("rejected_at", T.TimestampNTZType()),
    T.StructField("row_data", T.StringType()),
])

LOAD_LOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("status", T.StringType()),
])

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(38, 2)
