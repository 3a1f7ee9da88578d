"""Subscription lifecycle analytics: churn, month-end snapshots, plan changes, overlaps.

Period questions ("active at the start of month M") are answered by expanding each
subscription row into the months it covers with ``sequence`` + ``explode``; a row expands
to at most the number of months in the data's range, never into pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstack.functions.expressions import month_start, norm_text, status_norm
from reelstack.plans.merge import SUBSCRIPTIONS_UPSERT_SQL, one_row_per_subscription
from reelstack.session import cut_lineage
from reelstack.sources.tables import read_bronze_table

# Plans in ascending order of rank (1 to 4), as plan changes compare them.
PLAN_RANKS = ["basic", "standard", "premium", "family"]


def _month_range(df: DataFrame) -> tuple[Column, Column]:
    """First and last start_date month of ``df`` as literals (one small aggregate job).

    Using the bounds as constants keeps every later step a plain per-row expression
    instead of a join against a one-row table.
    """
    lo, hi = df.agg(month_start(F.min("start_date")), month_start(F.max("start_date"))).first()
    if lo is None:
        return F.lit(None).cast("date"), F.lit(None).cast("date")
    return F.lit(lo).cast("date"), F.lit(hi).cast("date")


def _months(lo: Column, hi: Column) -> Column:
    return F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))


def monthly_churn(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions active at the start of each month and how many were cancelled during it."""
    subs = subscriptions.where(F.col("subscription_id").isNotNull() & F.col("start_date").isNotNull()).select(
        "subscription_id", "start_date", "end_date", status_norm("status").alias("status"))
    lo, hi = _month_range(subs)
    # A row is active at month start F when start_date < F <= end_date (or open): F runs
    # from the month after the start's month to the end's month, clipped to the range.
    first = F.add_months(month_start("start_date"), 1)
    last = F.when(F.col("end_date").isNull(), hi).otherwise(F.least(month_start("end_date"), hi))
    active = (
        subs.where(first <= last)
        .select("subscription_id", F.explode(_months(first, last)).alias("month"))
        .distinct()
    )
    churn = (
        subs.where((F.col("status") == "cancelled") & F.col("end_date").isNotNull())
        .select("subscription_id", month_start("end_date").alias("month"))
        .distinct()
    )
    counts = active.join(churn.withColumn("_c", F.lit(1)), ["subscription_id", "month"], "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("active_start"), F.count("_c").alias("churned"))
    months = subs.sparkSession.range(1).select(F.explode(_months(lo, hi)).alias("month"))
    return months.join(counts, "month", "left").select(
        "month",
        F.coalesce("active_start", F.lit(0)).cast("bigint").alias("active_start"),
        F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned"),
        F.when(F.col("active_start") > 0, F.col("churned").cast("double") / F.col("active_start")).alias("churn_rate"),
    )


def subscription_month_snapshot(subscriptions: DataFrame) -> DataFrame:
    """Active subscriptions per (normalised) plan at every month end of the data's range."""
    subs = subscriptions.where(F.col("subscription_id").isNotNull() & F.col("start_date").isNotNull()).select(
        "subscription_id", "start_date", "end_date", norm_text("plan").alias("plan"))
    lo, hi = _month_range(subs)
    # Active at month end E when start_date <= E <= end_date (or open). In month-start
    # terms: from the start's month to the last month whose end is on or before end_date.
    first = month_start("start_date")
    end_month = F.when(F.last_day("end_date") == F.col("end_date"), month_start("end_date")).otherwise(
        F.add_months(month_start("end_date"), -1))
    last = F.when(F.col("end_date").isNull(), hi).otherwise(F.least(end_month, hi))
    rows = subs.where(first <= last)
    return (
        rows.select("subscription_id", "plan", F.explode(_months(first, last)).alias("m"))
        .groupBy(F.last_day("m").alias("month_end"), "plan")
        .agg(F.count_distinct("subscription_id").alias("active"))
    )


def previous_in_order(df: DataFrame, key: str, order: list[str], carry: list[str]) -> DataFrame:
    """Each row with ``prev``: the ``carry`` columns of the row before it within its key.

    A lag over a window partitioned by ``key`` would put all rows of one key in one task.
    Here rows are range-partitioned by (key, order), so a large key spans many partitions;
    the predecessor is found inside each partition, and a partition's first row of a key
    takes the last row of that key in the nearest earlier partition (a table of one row
    per partition and key).
    """
    ranged = df.repartitionByRange(key, *order).withColumn("_pid", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    sort_key = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in carry])
    w = Window.partitionBy("_pid", key).orderBy(*order)
    local = ranged.withColumn("prev", F.lag(payload).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    tails = ranged.groupBy("_pid", key).agg(F.max_by(payload, sort_key).alias("_tail"))
    tw = Window.partitionBy(key).orderBy("_pid")
    carried = tails.select("_pid", key, F.lag("_tail").over(tw).alias("_carried"))
    joined = local.join(carried, ["_pid", key], "left")
    return joined.withColumn("prev", F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("prev"))).drop(
        "_pid", "_first", "_carried")


def plan_changes(subscriptions: DataFrame) -> DataFrame:
    """Upgrades and downgrades between a user's consecutive subscriptions."""
    rank = F.array_position(F.array(*[F.lit(p) for p in PLAN_RANKS]), norm_text("plan")).cast("int")
    subs = subscriptions.where(
        F.col("subscription_id").isNotNull() & F.col("user_id").isNotNull() & F.col("start_date").isNotNull()
    ).select("subscription_id", "user_id", "start_date", norm_text("plan").alias("plan"), rank.alias("rank")).where(
        F.col("rank") > 0)
    # One row per subscription: least start date, then lowest rank. A min over a struct
    # picks it without a sort.
    one = subs.groupBy("subscription_id").agg(
        F.min(F.struct("start_date", "rank", "user_id", "plan")).alias("r")
    ).select("subscription_id", "r.*")
    prev = previous_in_order(one, "user_id", ["start_date", "subscription_id"], ["subscription_id", "plan", "rank"])
    seq = prev.select(
        "user_id",
        F.col("prev.subscription_id").alias("from_subscription"),
        F.col("subscription_id").alias("to_subscription"),
        F.col("prev.plan").alias("from_plan"),
        F.col("plan").alias("to_plan"),
        F.col("prev.rank").alias("from_rank"),
        F.col("rank").alias("to_rank"),
        F.col("start_date").alias("change_date"),
    )
    return seq.where(F.col("from_subscription").isNotNull() & (F.col("from_plan") != F.col("to_plan"))).select(
        "user_id", "from_subscription", "to_subscription", "from_plan", "to_plan", "change_date",
        F.when(F.col("to_rank") > F.col("from_rank"), F.lit("upgrade")).otherwise(F.lit("downgrade")).alias("change"),
    )


def overlapping_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Pairs of one user's subscriptions whose active periods overlap.

    A range join, not a self-join on user: each period is expanded to the months it spans
    and joined, on (user, month), to the periods that start in that month. Only periods
    whose start falls inside another's span become candidates, so the work is bounded by
    the real overlaps plus one month of neighbours, even for a user with very many
    subscriptions. Both sides hold every subscription, so they are merged on the executors
    and never collected for a broadcast.
    """
    base = subscriptions.where(
        F.col("subscription_id").isNotNull() & F.col("user_id").isNotNull() & F.col("start_date").isNotNull())
    periods = base.groupBy("user_id", "subscription_id").agg(
        F.min("start_date").alias("start"),
        F.max("end_date").alias("end"),
    )
    horizon = F.lit(periods.agg(F.max("start")).first()[0]).cast("date")
    span_end = F.coalesce(F.col("end"), horizon)
    a = (
        periods.where(F.col("start") <= span_end)
        .select(
            "user_id", F.col("subscription_id").alias("a_id"), F.col("start").alias("a_start"), F.col("end").alias("a_end"),
            F.explode(_months(month_start("start"), month_start(span_end))).alias("month"),
        )
    )
    b = periods.select(
        "user_id", F.col("subscription_id").alias("b_id"), F.col("start").alias("b_start"), F.col("end").alias("b_end"),
        month_start("start").alias("month"),
    )
    # b starts inside a's span; when both start the same day the smaller id plays a.
    cand = a.join(b.hint("merge"), ["user_id", "month"]).where(
        (F.col("a_id") != F.col("b_id"))
        & ((F.col("b_start") > F.col("a_start")) | ((F.col("b_start") == F.col("a_start")) & (F.col("a_id") < F.col("b_id"))))
        & (F.col("a_end").isNull() | (F.col("b_start") <= F.col("a_end")))
        & (F.col("b_end").isNull() | (F.col("a_start") <= F.col("b_end")))
    )
    overlap_end = F.when(F.col("a_end").isNull(), F.col("b_end")).when(F.col("b_end").isNull(), F.col("a_end")).otherwise(
        F.least("a_end", "b_end"))
    return cand.select(
        "user_id",
        F.least("a_id", "b_id").alias("subscription_a"),
        F.greatest("a_id", "b_id").alias("subscription_b"),
        F.greatest("a_start", "b_start").alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        (F.datediff(overlap_end, F.greatest("a_start", "b_start")) + 1).cast("int").alias("overlap_days"),
    )


def _subs(spark: SparkSession, folder: str) -> DataFrame:
    return read_bronze_table(spark, folder, "subscriptions")


def monthly_churn_query(spark, folder):
    return monthly_churn(_subs(spark, folder))


def subscription_month_snapshot_query(spark, folder):
    return subscription_month_snapshot(_subs(spark, folder))


def plan_changes_query(spark, folder):
    return plan_changes(_subs(spark, folder))


def overlapping_subscriptions_query(spark, folder):
    return overlapping_subscriptions(_subs(spark, folder))


# Reference SQL (DuckDB): direct, row-by-row statements of the same definitions.
_SUBS = """(SELECT subscription_id, start_date, end_date,
              CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END AS status,
              lower(trim(plan)) AS plan
            FROM subscriptions WHERE subscription_id IS NOT NULL AND start_date IS NOT NULL)"""

MONTHLY_CHURN_SQL = f"""
WITH s AS {_SUBS},
     m AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', MIN(start_date)) AS DATE),
                                              CAST(date_trunc('month', MAX(start_date)) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
     a AS (SELECT DISTINCT m.month, s.subscription_id FROM m JOIN s
           ON s.start_date < m.month AND (s.end_date IS NULL OR s.end_date >= m.month)),
     c AS (SELECT DISTINCT a.month, a.subscription_id FROM a JOIN s ON s.subscription_id = a.subscription_id
           AND s.status = 'cancelled' AND s.end_date >= a.month AND s.end_date < a.month + INTERVAL 1 MONTH)
SELECT m.month, (SELECT COUNT(*) FROM a WHERE a.month = m.month) AS active_start,
       (SELECT COUNT(*) FROM c WHERE c.month = m.month) AS churned,
       CASE WHEN (SELECT COUNT(*) FROM a WHERE a.month = m.month) > 0 THEN
         CAST((SELECT COUNT(*) FROM c WHERE c.month = m.month) AS DOUBLE) / (SELECT COUNT(*) FROM a WHERE a.month = m.month) END AS churn_rate
FROM m
"""

SUBSCRIPTION_MONTH_SNAPSHOT_SQL = f"""
WITH s AS {_SUBS},
     e AS (SELECT CAST(last_day(unnest(generate_series(CAST(date_trunc('month', MIN(start_date)) AS DATE),
                                                       CAST(date_trunc('month', MAX(start_date)) AS DATE), INTERVAL 1 MONTH))) AS DATE) AS month_end FROM s)
SELECT e.month_end, s.plan, COUNT(DISTINCT s.subscription_id) AS active
FROM e JOIN s ON s.start_date <= e.month_end AND (s.end_date IS NULL OR s.end_date >= e.month_end)
GROUP BY 1, 2
"""

PLAN_CHANGES_SQL = """
WITH s AS (SELECT subscription_id, user_id, start_date, lower(trim(plan)) AS plan,
                  list_position(['basic', 'standard', 'premium', 'family'], lower(trim(plan))) AS rank
           FROM subscriptions WHERE subscription_id IS NOT NULL AND user_id IS NOT NULL AND start_date IS NOT NULL),
     k AS (SELECT * FROM s WHERE rank IS NOT NULL AND rank > 0),
     one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY start_date, rank, user_id, plan) rn FROM k) WHERE rn = 1),
     q AS (SELECT user_id, lag(subscription_id) OVER w AS from_subscription, subscription_id AS to_subscription,
                  lag(plan) OVER w AS from_plan, plan AS to_plan, lag(rank) OVER w AS from_rank, rank AS to_rank,
                  start_date AS change_date
           FROM one WINDOW w AS (PARTITION BY user_id ORDER BY start_date, subscription_id))
SELECT user_id, from_subscription, to_subscription, from_plan, to_plan, change_date,
       CASE WHEN to_rank > from_rank THEN 'upgrade' ELSE 'downgrade' END AS change
FROM q WHERE from_subscription IS NOT NULL AND from_plan <> to_plan
"""

OVERLAPPING_SUBSCRIPTIONS_SQL = """
WITH p AS (SELECT user_id, subscription_id, MIN(start_date) AS s, MAX(end_date) AS e FROM subscriptions
           WHERE subscription_id IS NOT NULL AND user_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2),
     x AS (SELECT a.user_id, a.subscription_id AS subscription_a, b.subscription_id AS subscription_b,
                  greatest(a.s, b.s) AS overlap_start,
                  CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END AS overlap_end
           FROM p a JOIN p b ON a.user_id = b.user_id AND a.subscription_id < b.subscription_id
           WHERE (a.e IS NULL OR b.s <= a.e) AND (b.e IS NULL OR a.s <= b.e))
SELECT user_id, subscription_a, subscription_b, overlap_start, overlap_end,
       CAST(overlap_end - overlap_start + 1 AS INTEGER) AS overlap_days FROM x
"""


# ---------------------------------------------------------------------------------------
# Survival


def subscription_survival(subscriptions: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per plan: the share of subscriptions not cancelled after each length.

    Subscriptions that still run, or ended in another way, count as at risk for as long as they
    are known to have lasted. The windows hold one row per plan and day count.
    """
    s = one_row_per_subscription(subscriptions).where(
        F.col("start_date").isNotNull() & F.coalesce(F.col("end_date") >= F.col("start_date"), F.lit(True)))
    last = F.lit(s.agg(F.greatest(F.max("start_date"), F.max("end_date"))).first()[0]).cast("date")
    ended = (status_norm("status") == "cancelled") & F.col("end_date").isNotNull()
    lengths = s.groupBy(
        norm_text("plan").alias("plan"), F.datediff(F.coalesce("end_date", last), "start_date").alias("days")
    ).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(ended, 1)).alias("cancelled"))
    plan = Window.partitionBy("plan")
    at_risk = lengths.withColumn("at_risk", F.sum("n").over(plan.orderBy(F.desc("days")))).where(F.col("cancelled") > 0)
    survival = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(plan.orderBy("days"))
    return at_risk.select("plan", "days", "at_risk", "cancelled", survival.alias("survival"))


def subscription_survival_query(spark: SparkSession, folder: str) -> DataFrame:
    return subscription_survival(read_bronze_table(spark, folder, "subscriptions"))


SUBSCRIPTION_SURVIVAL_SQL = f"""
WITH s AS (SELECT * FROM ({SUBSCRIPTIONS_UPSERT_SQL}) WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
     t AS (SELECT lower(trim(plan)) AS plan,
                  CAST(COALESCE(end_date, (SELECT greatest(MAX(start_date), MAX(end_date)) FROM s)) - start_date AS INTEGER) AS days,
                  lower(trim(status)) IN ('cancelled', 'canceled') AND end_date IS NOT NULL AS gone FROM s),
     g AS (SELECT plan, days, COUNT(*) AS n, COUNT(*) FILTER (WHERE gone) AS cancelled FROM t GROUP BY 1, 2),
     r AS (SELECT *, SUM(n) OVER (PARTITION BY plan ORDER BY days DESC) AS at_risk FROM g)
SELECT plan, days, CAST(at_risk AS BIGINT) AS at_risk, cancelled,
       product(1 - cancelled / at_risk) OVER (PARTITION BY plan ORDER BY days) AS survival
FROM r WHERE cancelled > 0
"""


# ---------------------------------------------------------------------------------------
# Unbilled periods


def unbilled_periods(subscriptions: DataFrame, payments: DataFrame, longest: int = 45) -> DataFrame:
    """Stretches of more than ``longest`` days in which a running subscription was not charged.

    A failed charge counts as one: it was tried. A subscription without an end runs to the latest payment.
    """
    charges = payments.where("payment_date IS NOT NULL")
    latest = F.lit(charges.agg(F.max("payment_date")).first()[0]).cast("date")
    runs = one_row_per_subscription(subscriptions).where("start_date IS NOT NULL")
    runs = runs.withColumn("last", F.coalesce("end_date", latest)).where("last >= start_date")
    runs = runs.select("subscription_id", "user_id", "plan", "start_date", "last")
    charged = charges.select("subscription_id", F.col("payment_date").alias("day")).distinct().join(
        runs.select("subscription_id", "start_date", "last"), "subscription_id").where("day BETWEEN start_date AND last")
    # The days just before and after the run close its first and last stretch.
    edges = runs.select("subscription_id", F.explode(F.array(F.date_sub("start_date", 1), F.date_add("last", 1))).alias("day"))
    following = F.lead("day").over(Window.partitionBy("subscription_id").orderBy("day"))
    gaps = charged.select("subscription_id", "day").unionByName(edges).withColumn("next", following)
    days = (F.datediff("next", "day") - 1).alias("days")
    gaps = gaps.select("subscription_id", F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"), days)
    return gaps.where(F.col("days") > longest).join(runs, "subscription_id").select(
        "subscription_id", "user_id", "plan", "first_day", "last_day", "days")


def unbilled_periods_query(spark: SparkSession, folder: str) -> DataFrame:
    return unbilled_periods(read_bronze_table(spark, folder, "subscriptions"), read_bronze_table(spark, folder, "payments"))


UNBILLED_PERIODS_SQL = f"""
WITH r AS (SELECT subscription_id, user_id, plan, start_date,
                  COALESCE(end_date, (SELECT MAX(payment_date) FROM payments)) AS last
           FROM ({SUBSCRIPTIONS_UPSERT_SQL}) WHERE start_date IS NOT NULL),
     d AS (SELECT subscription_id, start_date - 1 AS day FROM r WHERE last >= start_date
           UNION SELECT subscription_id, last + 1 FROM r WHERE last >= start_date
           UNION SELECT subscription_id, payment_date FROM payments JOIN r USING (subscription_id)
           WHERE payment_date BETWEEN start_date AND last),
     g AS (SELECT subscription_id, day, lead(day) OVER (PARTITION BY subscription_id ORDER BY day) AS next FROM d)
SELECT subscription_id, user_id, plan, day + 1 AS first_day, next - 1 AS last_day, (next - day - 1)::INT AS days
FROM g JOIN r USING (subscription_id) WHERE next - day - 1 > 45
"""
