"""Integrity reports over the bronze tables: repeated keys, broken references, quarantine.

The key and reference reports first collapse their input to one row per distinct value (key,
reference, or whole row with a count). A key, reference or group of copies holding a large share
of a table is then a single row in every shuffle that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstack.session import cut_lineage, new_run_dir
from reelstack.sources.tables import Bronze, read_bronze_table, write_table

# Table -> key column of the duplicate-key report.
TABLE_KEYS = {
    "users": "user_id",
    "titles": "content_id",
    "subscriptions": "subscription_id",
    "payments": "payment_id",
    "viewing_logs": "log_id",
}

# (relation name, child table, child column, parent table, parent column)
RELATIONS = [
    ("viewing_logs.user_id -> users.user_id", "viewing_logs", "user_id", "users", "user_id"),
    ("viewing_logs.content_id -> titles.content_id", "viewing_logs", "content_id", "titles", "content_id"),
    ("subscriptions.user_id -> users.user_id", "subscriptions", "user_id", "users", "user_id"),
    ("payments.subscription_id -> subscriptions.subscription_id", "payments", "subscription_id", "subscriptions",
     "subscription_id"),
    ("payments.user_id -> users.user_id", "payments", "user_id", "users", "user_id"),
]


def _tables(bronze: Bronze) -> dict[str, DataFrame]:
    return {"users": bronze.users, "titles": bronze.content, "subscriptions": bronze.subscriptions,
            "payments": bronze.payments, "viewing_logs": bronze.viewing_logs}


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Keys found in more than one row, with the number of distinct full rows among them."""
    per_row = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_row.groupBy(key).agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_key.where(F.col("n_rows") > 1).select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        F.when(F.col("n_distinct") == 1, F.lit("exact")).otherwise(F.lit("conflict")).alias("kind"),
    )


def duplicate_key_report(bronze: Bronze) -> DataFrame:
    out = None
    for table, df in _tables(bronze).items():
        part = duplicate_keys(df, table, TABLE_KEYS[table])
        out = part if out is None else out.unionByName(part)
    return out


def orphan_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str) -> DataFrame:
    """Child rows, NULL references, orphan rows and orphan keys of one relation."""
    refs = child.groupBy(F.col(child_col).alias("ref")).agg(F.count(F.lit(1)).alias("c"))
    parents = parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("ref")).distinct() \
        .withColumn("_found", F.lit(True))
    j = refs.join(parents, "ref", "left")
    orphan = F.col("ref").isNotNull() & F.col("_found").isNull()
    return j.agg(
        F.sum("c").alias("child_rows"),
        F.sum(F.when(F.col("ref").isNull(), F.col("c"))).alias("null_rows"),
        F.sum(F.when(orphan, F.col("c"))).alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_keys"),
    ).select(
        F.lit(relation).alias("relation"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("child_rows", "null_rows", "orphan_rows", "orphan_keys")],
    )


def orphan_reference_report(bronze: Bronze) -> DataFrame:
    t = _tables(bronze)
    out = None
    for name, child, ccol, parent, pcol in RELATIONS:
        part = orphan_references(t[child], ccol, t[parent], pcol, name)
        out = part if out is None else out.unionByName(part)
    return out


VIEW_KEY_COLUMNS = ["log_id", "user_id", "content_id", "genre", "watch_time_m", "date", "completion_flag"]


def classify_viewing_logs(viewing_logs: DataFrame, users: DataFrame, titles: DataFrame) -> DataFrame:
    """Every viewing-log row with its sorted list of failure reasons (empty when clean).

    A row is a 'repeat' when an identical row (all columns but received_at) was received
    earlier; of identical rows received at the same instant one stays first. Identical rows are
    brought together once and ordered by arrival, so the logs are shuffled a single time for it.
    """
    arrival = Window.partitionBy(*VIEW_KEY_COLUMNS).orderBy("received_at")
    marked = viewing_logs.select(*VIEW_KEY_COLUMNS, "received_at", (F.row_number().over(arrival) > 1).alias("_repeat"))
    known_users = users.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_u", F.lit(True))
    known_titles = titles.where(F.col("content_id").isNotNull()).select("content_id").distinct().withColumn("_t", F.lit(True))
    j = marked.join(known_users, "user_id", "left").join(known_titles, "content_id", "left")
    w = F.col("watch_time_m")
    reasons = F.array_compact(F.array(
        F.when(F.col("log_id").isNull(), F.lit("null_log_id")),
        F.when(F.col("user_id").isNull(), F.lit("null_user")).when(F.col("_u").isNull(), F.lit("unknown_user")),
        F.when(F.col("content_id").isNull(), F.lit("null_content")).when(F.col("_t").isNull(), F.lit("unknown_content")),
        F.when(F.col("date").isNull(), F.lit("null_date")),
        F.when(w.isNull(), F.lit("null_watch_time")).when(w < 0, F.lit("negative_watch_time")).when(w > 1440, F.lit("over_one_day")),
        F.when(F.col("_repeat"), F.lit("repeat")),
    ))
    return j.select(*VIEW_KEY_COLUMNS, "received_at", F.array_sort(reasons).alias("reasons"))


def quarantine_viewing_logs(viewing_logs: DataFrame, users: DataFrame, titles: DataFrame) -> DataFrame:
    """Rows failing at least one check, with every reason."""
    c = classify_viewing_logs(viewing_logs, users, titles)
    return c.where(F.size("reasons") > 0).select("log_id", "user_id", "content_id", "date", "received_at", "reasons")


def split_viewing_logs(viewing_logs: DataFrame, users: DataFrame, titles: DataFrame, clean_dir: str,
                       quarantine_dir: str) -> tuple[str, str]:
    """Write clean rows and the quarantine to their own tables; return the two paths."""
    c = cut_lineage(classify_viewing_logs(viewing_logs, users, titles))
    clean = write_table(c.where(F.size("reasons") == 0).drop("reasons"), clean_dir, "viewing_logs")
    bad = write_table(c.where(F.size("reasons") > 0).select("log_id", "user_id", "content_id", "date",
                                                           "received_at", "reasons"),
                      quarantine_dir, "viewing_logs_quarantine")
    return clean, bad


def catalogue_conflicts(titles: DataFrame) -> DataFrame:
    """Content ids whose catalogue rows disagree, with every conflicting value.

    A column with fewer than two different values gives an empty list; NULL is no value.
    """
    columns = {"genres": "genre", "types": "content_type", "years": "release_date", "durations": "duration_min"}
    found = titles.where(F.col("content_id").isNotNull()).groupBy("content_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.array_sort(F.collect_set(c)).alias(name) for name, c in columns.items()])
    conflicting = [F.when(F.size(name) > 1, F.col(name)).otherwise(F.slice(name, 1, 0)).alias(name) for name in columns]
    return found.select("content_id", "n_rows", *conflicting).where(
        F.greatest(*[F.size(name) for name in columns]) > 0)


def catalogue_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue_conflicts(read_bronze_table(spark, folder, "titles"))


def duplicate_key_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_key_report(Bronze.read(spark, folder))


def orphan_reference_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_reference_report(Bronze.read(spark, folder))


def quarantine_viewing_logs_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean rows and the quarantine as tables of a new run; return the quarantine."""
    b = Bronze.read(spark, folder)
    run = new_run_dir(spark, "quarantine_viewing_logs")
    _, quarantine = split_viewing_logs(b.viewing_logs, b.users, b.content, f"{run}/clean", f"{run}/quarantine")
    return spark.read.parquet(quarantine)


# Reference SQL (DuckDB).
DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS n_rows,
       COUNT(DISTINCT t) AS n_distinct, CASE WHEN COUNT(DISTINCT t) = 1 THEN 'exact' ELSE 'conflict' END AS kind
FROM {t} AS t WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1"""
    for t, k in TABLE_KEYS.items()
)

ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS relation, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE c.{cc} IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT c.{cc}) FILTER (WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_keys
FROM {ch} c"""
    for name, ch, cc, p, pc in RELATIONS
)

CATALOGUE_CONFLICTS_SQL = """
WITH v AS (SELECT content_id, COUNT(*) AS n_rows, COALESCE(list_sort(list(DISTINCT genre) FILTER (WHERE genre IS NOT NULL)), []) AS genres,
                  COALESCE(list_sort(list(DISTINCT content_type) FILTER (WHERE content_type IS NOT NULL)), []) AS types,
                  COALESCE(list_sort(list(DISTINCT release_date) FILTER (WHERE release_date IS NOT NULL)), []) AS years,
                  COALESCE(list_sort(list(DISTINCT duration_min) FILTER (WHERE duration_min IS NOT NULL)), []) AS durations
           FROM titles WHERE content_id IS NOT NULL GROUP BY content_id)
SELECT content_id, n_rows, CASE WHEN len(genres) > 1 THEN genres ELSE [] END AS genres,
       CASE WHEN len(types) > 1 THEN types ELSE [] END AS types, CASE WHEN len(years) > 1 THEN years ELSE [] END AS years,
       CASE WHEN len(durations) > 1 THEN durations ELSE [] END AS durations
FROM v WHERE greatest(len(genres), len(types), len(years), len(durations)) > 1
"""

QUARANTINE_VIEWING_LOGS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY log_id, user_id, content_id, genre, watch_time_m, date, completion_flag
                                        ORDER BY received_at) AS rn FROM viewing_logs),
     c AS (SELECT r.log_id, r.user_id, r.content_id, r.date, r.received_at,
                  list_sort(list_filter([
                    CASE WHEN r.log_id IS NULL THEN 'null_log_id' END,
                    CASE WHEN r.user_id IS NULL THEN 'null_user'
                         WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id) THEN 'unknown_user' END,
                    CASE WHEN r.content_id IS NULL THEN 'null_content'
                         WHEN NOT EXISTS (SELECT 1 FROM titles t WHERE t.content_id = r.content_id) THEN 'unknown_content' END,
                    CASE WHEN r.date IS NULL THEN 'null_date' END,
                    CASE WHEN r.watch_time_m IS NULL THEN 'null_watch_time' WHEN r.watch_time_m < 0 THEN 'negative_watch_time'
                         WHEN r.watch_time_m > 1440 THEN 'over_one_day' END,
                    CASE WHEN r.rn > 1 THEN 'repeat' END], lambda x: x IS NOT NULL)) AS reasons
           FROM r)
SELECT * FROM c WHERE len(reasons) > 0
"""
