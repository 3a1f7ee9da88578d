"""Keep the dashboard up to date while rows are inserted into and deleted from its tables.

The dashboard joins users, subscriptions, payments and views, so one new row can change many groups.
But every figure is a sum over users. A change therefore takes the users it touches, works out their
share of the dashboard before and after, and adds the difference.

Of each table only what the dashboard needs is stored, summed up per key and with a sign: a deleted
row counts minus one. Sums do not depend on the order of batches or on how rows are split into them.
The new dashboard and the list of batches in it are published together, so a run that stops before that
has changed nothing, and a batch that is in it already is not applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.functions.expressions import age_group, month_start_ts
from reelstack.operators import silver as S
from reelstack.operators.gold import MONEY_TOTAL
from reelstack.session import cut_lineage, new_run_dir
from reelstack.sources.tables import current_folder, publish, read_if_exists, read_table, write_table

USER_COLUMNS = ["user_id", "signup_date", "country", "age", "device_type"]
KEYS = {  # what the stored sums of each table are kept by
    "users": USER_COLUMNS,
    "subscriptions": ["subscription_id", "user_id"],
    "payments": ["subscription_id", "month"],
    "viewing_logs": ["user_id"],
}
GROUP = ["month", "country", "age_group"]
FIGURES = {"total_users": "bigint", "paying_users": "bigint", "total_revenue": MONEY_TOTAL, "total_watch_time": "bigint"}


def _summary(table: str, rows: DataFrame, sign: int) -> DataFrame:
    """Rows of a bronze table summed up by key: how many there are, and their amount or minutes."""
    value = F.lit(0)
    if table == "users":
        rows = rows.select(USER_COLUMNS).where("user_id IS NOT NULL")
    elif table == "subscriptions":
        rows = S.silver_subscriptions(rows).where("user_id IS NOT NULL")
    elif table == "payments":
        rows = S.silver_payments(rows).where("subscription_id IS NOT NULL").withColumn("month", month_start_ts("payment_date"))
        value = F.coalesce("amount", F.lit(0))
    else:
        rows, value = S.silver_viewing_logs(rows).where("user_id IS NOT NULL"), F.coalesce("watch_time_m", F.lit(0))
    return rows.select(*KEYS[table], F.lit(sign).cast("bigint").alias("n"), (value * sign).cast(MONEY_TOTAL).alias("value"))


def _summed(table: str, rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS[table]).agg(F.sum("n").alias("n"), F.sum("value").cast(MONEY_TOTAL).alias("value"))


def _stored(spark: SparkSession, root: str, batches: list[str]) -> dict[str, DataFrame]:
    """What the tables hold after ``batches``."""
    parts = {t: spark.read.parquet(*[f"{root}/sums/{t}/batch={b}" for b in batches]) for t in KEYS}
    return {t: _summed(t, rows).where("n > 0") for t, rows in parts.items()}


def shares(held: dict[str, DataFrame], touched: DataFrame | None) -> DataFrame:
    """The figures that the ``touched`` users (all, if None) add to the dashboard.

    Stands for the join of single rows: a payment counts once per view of its user, and the user's
    minutes once per payment, for every subscription row and every users row.
    """
    users, subscriptions, views = held["users"], held["subscriptions"], held["viewing_logs"]
    if touched is not None:
        users, subscriptions, views = (t.join(touched, "user_id", "left_semi") for t in (users, subscriptions, views))
    users = S.silver_users(users).groupBy("user_id", "country", age_group("age").alias("age_group")).agg(
        F.count(F.lit(1)).alias("user_rows"))
    subscriptions = subscriptions.select("user_id", "subscription_id", F.col("n").alias("subscription_rows"))
    payments = held["payments"].select("subscription_id", "month", F.col("n").alias("payment_rows"), F.col("value").alias("amount"))
    views = views.select("user_id", F.col("n").alias("view_rows"), F.col("value").alias("minutes"))
    paid = subscriptions.join(payments, "subscription_id", "left")
    rows = users.join(paid, "user_id", "left").join(views, "user_id", "left")
    times = F.col("user_rows") * F.coalesce("subscription_rows", F.lit(1))
    revenue = F.col("amount").cast("decimal(20,2)") * (times * F.coalesce("view_rows", F.lit(1)))
    minutes = F.col("minutes").cast("bigint") * times * F.coalesce("payment_rows", F.lit(1))
    return rows.groupBy(*GROUP).agg(
        F.count_distinct("user_id").alias("total_users"),
        F.count_distinct(F.when(F.col("subscription_rows").isNotNull(), F.col("user_id"))).alias("paying_users"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast(MONEY_TOTAL).alias("total_revenue"),
        F.coalesce(F.sum(minutes), F.lit(0)).cast("bigint").alias("total_watch_time"),
    )


def apply_changes(spark: SparkSession, root: str, batch_id: str, inserted: dict[str, DataFrame],
                  deleted: dict[str, DataFrame] | None = None) -> DataFrame:
    """Apply one batch of inserted and deleted rows (per bronze table) to the dashboard under ``root``.

    The first batch builds it. Deleted rows are those that left a table; each copy counts. Returns the
    whole dashboard.
    """
    applied = read_if_exists(spark, f"{current_folder(spark, root)}/batches.parquet")
    done = [r.batch for r in applied.collect()] if applied is not None else []
    if batch_id in done:
        return read_table(spark, root, "dashboard")
    for table in KEYS:
        changes = [_summary(table, frames[table], sign) for frames, sign in ((inserted, 1), (deleted or {}, -1)) if table in frames]
        rows = changes[0] if len(changes) == 1 else changes[0].unionByName(changes[1])
        _summed(table, rows).write.mode("overwrite").parquet(f"{root}/sums/{table}/batch={batch_id}")

    after = _stored(spark, root, [*done, batch_id])
    if not done:
        total = shares(after, None)
    else:
        batch = {t: spark.read.parquet(f"{root}/sums/{t}/batch={batch_id}").where("n != 0 OR value != 0") for t in KEYS}
        known = spark.read.parquet(*[f"{root}/sums/subscriptions/batch={b}" for b in [*done, batch_id]])
        payers = known.join(batch["payments"], "subscription_id", "left_semi").select("user_id")
        touched = payers
        for table in ("users", "subscriptions", "viewing_logs"):
            touched = touched.unionByName(batch[table].select("user_id"))
        touched = cut_lineage(touched.distinct())
        before = shares(_stored(spark, root, done), touched)
        before = before.select(*GROUP, *[(-F.col(c)).cast(kind).alias(c) for c, kind in FIGURES.items()])
        parts = read_table(spark, root, "dashboard").unionByName(shares(after, touched)).unionByName(before)
        total = parts.groupBy(*GROUP).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in FIGURES.items()]).where("total_users > 0")

    version = new_run_dir(spark, "dashboard")
    write_table(total, version, "dashboard")
    write_table(spark.createDataFrame([(b,) for b in [*done, batch_id]], "batch string").coalesce(1), version, "batches")
    publish(spark, root, version)
    return read_table(spark, root, "dashboard")
