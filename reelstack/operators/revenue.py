"""Revenue analytics over payments, subscriptions and users.

Conventions shared by these reports:

* payment exports repeat rows when retried, so reports that say so count exact repeated
  payment rows once (a whole-row distinct, pre-aggregated map-side);
* status, plan and method labels are compared trimmed and lower-cased;
* a payment is attributed through every distinct (subscription_id, user_id) or
  (subscription_id, plan) pair its subscription shows, so a subscription listed under two
  users or plans credits both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstack.functions.expressions import month_start, norm_text, norm_upper
from reelstack.plans.merge import (PAYMENTS_UPSERT_SQL, SUBSCRIPTIONS_UPSERT_SQL, one_row_per_payment,
                                   one_row_per_subscription)
from reelstack.schemas import MONEY_TOTAL
from reelstack.session import tasks_for
from reelstack.sources.tables import read_bronze_table, read_table

PAYMENT_COLUMNS = ["payment_id", "subscription_id", "amount", "payment_date", "payment_status",
                   "payment_method", "user_id"]


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments with exact repeated rows counted once, plus the normalised status."""
    return payments.select(*PAYMENT_COLUMNS).distinct().withColumn("status", norm_text("payment_status"))


def paid_payments(payments: DataFrame) -> DataFrame:
    """Distinct 'paid' payments with an amount and a date."""
    return (
        payments.where(F.col("amount").isNotNull() & F.col("payment_date").isNotNull()
                       & (norm_text("payment_status") == "paid"))
        .select(*PAYMENT_COLUMNS).distinct()
    )


def subscription_users(subscriptions: DataFrame, non_null: bool = False) -> DataFrame:
    pairs = subscriptions.select("subscription_id", "user_id")
    if non_null:
        pairs = pairs.where(F.col("user_id").isNotNull())
    return pairs.distinct()


def subscription_plans(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.select("subscription_id", norm_text("plan").alias("plan")).distinct()


def user_countries(users: DataFrame) -> DataFrame:
    return users.where(F.col("user_id").isNotNull()).select(
        "user_id", norm_upper("country").alias("country")).distinct()


def attributed_paid(payments: DataFrame, subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Paid payments with the user(s) and country(ies) they are attributed to.

    Users missing from the users table get a NULL country.
    """
    return (
        paid_payments(payments)
        .join(subscription_users(subscriptions).withColumnRenamed("user_id", "subscriber"), "subscription_id")
        .join(user_countries(users).withColumnRenamed("user_id", "subscriber"), "subscriber", "left")
        .withColumn("month", month_start("payment_date"))
    )


def arpu_by_country(payments: DataFrame, subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Average revenue per paying user per month and country."""
    a = attributed_paid(payments, subscriptions, users)
    return a.groupBy("month", "country").agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("revenue"),
        F.count_distinct("subscriber").alias("paying_users"),
    ).withColumn("arpu", F.when(F.col("paying_users") > 0, F.col("revenue").cast("double") / F.col("paying_users")))


def revenue_running_total(payments: DataFrame, subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly paid revenue per country with its cumulative total (NULL country its own series).

    The running sum runs over the already aggregated (country, month) rows, so each window
    partition holds one row per month.
    """
    monthly = attributed_paid(payments, subscriptions, users).groupBy("country", "month").agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("revenue"))
    w = Window.partitionBy("country").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_total", F.sum("revenue").over(w).cast(MONEY_TOTAL))


def revenue_cube(payments: DataFrame, subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Paid revenue by year, country and plan with every subtotal combination.

    grouping_id has bit 4 for year, 2 for country and 1 for plan when that dimension is
    totalled over. ``payments`` counts distinct payment rows in the cell.

    All payments of a subscription share its countries and plans, so they are first added up per
    subscription and year. A cell then counts each of these sums once.
    """
    tasks = tasks_for(payments)
    paid = paid_payments(payments.where(F.col("subscription_id").isNotNull()).repartition(tasks, "subscription_id"))
    yearly = paid.groupBy("subscription_id", F.year("payment_date").alias("year")).agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("amount"), F.count(F.lit(1)).alias("n"))
    places = (
        subscription_users(subscriptions).join(user_countries(users), "user_id", "left")
        .join(subscription_plans(subscriptions), "subscription_id")
        .groupBy("subscription_id", "country", "plan").agg(F.count(F.lit(1)).alias("times"))
    )
    names = {"year": 4, "country": 2, "plan": 1}
    cells = F.array(*[
        F.struct(*[(F.when(F.lit(not grouping_id & bit), F.col(name))).alias(name) for name, bit in names.items()],
                 F.lit(grouping_id).alias("grouping_id")) for grouping_id in range(8)])
    cell = [*names, "grouping_id"]
    sums = yearly.join(places, "subscription_id").select(
        "subscription_id", F.col("year").alias("paid_year"), (F.col("amount") * F.col("times")).alias("amount"), "n",
        F.inline(cells))
    return sums.groupBy("subscription_id", "paid_year", *cell).agg(F.sum("amount").alias("amount"), F.max("n").alias("n")).groupBy(
        *cell).agg(F.sum("amount").cast(MONEY_TOTAL).alias("revenue"), F.sum("n").alias("payments"))


def customer_lifetime_value(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Net revenue, paid months and first and last payment per subscriber."""
    p = distinct_payments(payments).where(F.col("status").isin("paid", "refunded") & F.col("amount").isNotNull())
    a = p.join(subscription_users(subscriptions, non_null=True).withColumnRenamed("user_id", "subscriber"),
               "subscription_id")
    paid_month = F.when((F.col("status") == "paid"), month_start("payment_date"))
    return a.groupBy(F.col("subscriber").alias("user_id")).agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("net_revenue"),
        F.count_distinct(paid_month).alias("paid_months"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
    )


def monthly_recurring_revenue(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Collected revenue per calendar month and plan from paid payments."""
    a = paid_payments(payments).join(subscription_plans(subscriptions), "subscription_id")
    return a.groupBy(month_start("payment_date").alias("month"), "plan").agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("revenue"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("subscription_id").alias("subscriptions"),
    )


def payment_failure_rate(payments: DataFrame) -> DataFrame:
    """Share of failed payment attempts per month and payment method."""
    p = distinct_payments(payments).where(F.col("payment_date").isNotNull())
    return p.groupBy(month_start("payment_date").alias("month"), norm_text("payment_method").alias("method")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
    ).withColumn("failure_rate", F.col("failed").cast("double") / F.col("attempts"))


def refund_rate_by_plan(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Gross paid revenue, refunded amount and refund share per plan."""
    a = distinct_payments(payments).join(subscription_plans(subscriptions), "subscription_id")
    gross = F.sum(F.when(F.col("status") == "paid", F.col("amount"))).cast(MONEY_TOTAL)
    refunded = (-F.sum(F.when(F.col("status") == "refunded", F.col("amount")))).cast(MONEY_TOTAL)
    out = a.groupBy("plan").agg(gross.alias("gross"), refunded.alias("refunded"))
    return out.withColumn(
        "refund_rate",
        F.when(F.col("gross") != 0, F.col("refunded").cast("double") / F.col("gross").cast("double")),
    )


def dormant_payers(payments: DataFrame, subscriptions: DataFrame, viewing_logs: DataFrame) -> DataFrame:
    """Users who paid in a month but watched nothing in that month."""
    paid = payments.where((norm_text("payment_status") == "paid") & F.col("payment_date").isNotNull())
    paying = (
        paid.select(*PAYMENT_COLUMNS)
        .join(subscription_users(subscriptions, non_null=True).withColumnRenamed("user_id", "subscriber"),
              "subscription_id")
        .select(F.col("subscriber").alias("user_id"), month_start("payment_date").alias("month"),
                F.struct(*PAYMENT_COLUMNS).alias("_row"), "amount")
        .distinct()
        .groupBy("user_id", "month")
        .agg(F.sum("amount").cast(MONEY_TOTAL).alias("paid_amount"))
    )
    watching = (
        viewing_logs.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
        .select("user_id", month_start("date").alias("month")).distinct()
    )
    return paying.join(watching, ["user_id", "month"], "left_anti")


def payments_outside_subscription(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Payment-subscription pairs where the payment falls before the start or after the end."""
    p = payments.where(F.col("payment_date").isNotNull()).select(
        "payment_id", "subscription_id", "payment_date")
    s = subscriptions.where(F.col("start_date").isNotNull()).select("subscription_id", "start_date", "end_date")
    j = p.join(s, "subscription_id")
    before = F.col("payment_date") < F.col("start_date")
    after = F.col("end_date").isNotNull() & (F.col("payment_date") > F.col("end_date"))
    return j.where(before | after).select(
        "payment_id", "subscription_id", "payment_date", "start_date", "end_date",
        F.when(before, F.lit("before_start")).otherwise(F.lit("after_end")).alias("side"),
        F.when(before, F.datediff("start_date", "payment_date"))
        .otherwise(F.datediff("payment_date", "end_date")).cast("int").alias("days_outside"),
    )


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_bronze_table(spark, folder, n) for n in names]


def arpu_by_country_query(spark, folder):
    return arpu_by_country(*_read(spark, folder, "payments", "subscriptions", "users"))


def revenue_running_total_query(spark, folder):
    return revenue_running_total(*_read(spark, folder, "payments", "subscriptions", "users"))


def revenue_cube_query(spark, folder):
    return revenue_cube(*_read(spark, folder, "payments", "subscriptions", "users"))


def customer_lifetime_value_query(spark, folder):
    return customer_lifetime_value(*_read(spark, folder, "payments", "subscriptions"))


def monthly_recurring_revenue_query(spark, folder):
    return monthly_recurring_revenue(*_read(spark, folder, "payments", "subscriptions"))


def payment_failure_rate_query(spark, folder):
    return payment_failure_rate(*_read(spark, folder, "payments"))


def refund_rate_by_plan_query(spark, folder):
    return refund_rate_by_plan(*_read(spark, folder, "payments", "subscriptions"))


def dormant_payers_query(spark, folder):
    return dormant_payers(*_read(spark, folder, "payments", "subscriptions", "viewing_logs"))


def payments_outside_subscription_query(spark, folder):
    return payments_outside_subscription(*_read(spark, folder, "payments", "subscriptions"))


# Reference SQL (DuckDB).
_PAID = """(SELECT DISTINCT * FROM payments WHERE lower(trim(payment_status)) = 'paid'
            AND amount IS NOT NULL AND payment_date IS NOT NULL)"""
_ATTR = f"""
  SELECT p.*, s.user_id AS subscriber, uc.country, CAST(date_trunc('month', p.payment_date) AS DATE) AS month
  FROM {_PAID} p
  JOIN (SELECT DISTINCT subscription_id, user_id FROM subscriptions) s ON p.subscription_id = s.subscription_id
  LEFT JOIN (SELECT DISTINCT user_id, upper(trim(country)) AS country FROM users WHERE user_id IS NOT NULL) uc
    ON s.user_id = uc.user_id"""

ARPU_BY_COUNTRY_SQL = f"""
WITH a AS ({_ATTR})
SELECT month, country, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue, COUNT(DISTINCT subscriber) AS paying_users,
       CASE WHEN COUNT(DISTINCT subscriber) > 0 THEN CAST(SUM(amount) AS DOUBLE) / COUNT(DISTINCT subscriber) END AS arpu
FROM a GROUP BY month, country
"""

REVENUE_RUNNING_TOTAL_SQL = f"""
WITH a AS ({_ATTR}), m AS (SELECT country, month, SUM(amount) AS revenue FROM a GROUP BY country, month)
SELECT country, month, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(revenue) OVER (PARTITION BY country ORDER BY month) AS DECIMAL(38,2)) AS running_total
FROM m
"""

REVENUE_CUBE_SQL = f"""
WITH a AS ({_ATTR}),
     ap AS (SELECT a.*, sp.plan FROM a JOIN (SELECT DISTINCT subscription_id, lower(trim(plan)) AS plan FROM subscriptions) sp
            ON a.subscription_id = sp.subscription_id)
SELECT CAST(year(payment_date) AS INTEGER) AS year, country, plan,
       CAST(GROUPING(year(payment_date), country, plan) AS INTEGER) AS grouping_id,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT (payment_id, subscription_id, amount, payment_date, payment_status, payment_method, user_id)) AS payments
FROM ap GROUP BY CUBE (year(payment_date), country, plan)
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
     a AS (SELECT p.*, lower(trim(p.payment_status)) AS st, s.user_id AS subscriber FROM p
           JOIN (SELECT DISTINCT subscription_id, user_id FROM subscriptions WHERE user_id IS NOT NULL) s
           ON p.subscription_id = s.subscription_id)
SELECT subscriber AS user_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS net_revenue,
       COUNT(DISTINCT CASE WHEN st = 'paid' THEN date_trunc('month', payment_date) END) AS paid_months,
       MIN(payment_date) AS first_payment, MAX(payment_date) AS last_payment
FROM a WHERE st IN ('paid', 'refunded') AND amount IS NOT NULL GROUP BY subscriber
"""

MONTHLY_RECURRING_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, s.plan, CAST(SUM(p.amount) AS DECIMAL(38,2)) AS revenue,
       COUNT(*) AS payments, COUNT(DISTINCT p.subscription_id) AS subscriptions
FROM {_PAID} p JOIN (SELECT DISTINCT subscription_id, lower(trim(plan)) AS plan FROM subscriptions) s
  ON p.subscription_id = s.subscription_id
GROUP BY 1, 2
"""

PAYMENT_FAILURE_RATE_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, lower(trim(payment_method)) AS method,
       COUNT(*) AS attempts, COUNT(*) FILTER (WHERE lower(trim(payment_status)) = 'failed') AS failed,
       CAST(COUNT(*) FILTER (WHERE lower(trim(payment_status)) = 'failed') AS DOUBLE) / COUNT(*) AS failure_rate
FROM (SELECT DISTINCT * FROM payments) WHERE payment_date IS NOT NULL GROUP BY 1, 2
"""

REFUND_RATE_BY_PLAN_SQL = """
WITH a AS (SELECT p.*, lower(trim(p.payment_status)) AS st, s.plan FROM (SELECT DISTINCT * FROM payments) p
           JOIN (SELECT DISTINCT subscription_id, lower(trim(plan)) AS plan FROM subscriptions) s
           ON p.subscription_id = s.subscription_id),
     g AS (SELECT plan, CAST(SUM(amount) FILTER (WHERE st = 'paid') AS DECIMAL(38,2)) AS gross,
                  CAST(-SUM(amount) FILTER (WHERE st = 'refunded') AS DECIMAL(38,2)) AS refunded FROM a GROUP BY plan)
SELECT plan, gross, refunded, CASE WHEN gross <> 0 THEN CAST(refunded AS DOUBLE) / CAST(gross AS DOUBLE) END AS refund_rate FROM g
"""

DORMANT_PAYERS_SQL = """
WITH pay AS (SELECT DISTINCT s.user_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
                    p.payment_id, p.subscription_id, p.amount, p.payment_date, p.payment_status, p.payment_method, p.user_id AS payer
             FROM payments p JOIN subscriptions s ON p.subscription_id = s.subscription_id
             WHERE lower(trim(p.payment_status)) = 'paid' AND p.payment_date IS NOT NULL AND s.user_id IS NOT NULL),
     w AS (SELECT DISTINCT user_id, CAST(date_trunc('month', date) AS DATE) AS month FROM viewing_logs
           WHERE user_id IS NOT NULL AND date IS NOT NULL)
SELECT user_id, month, CAST(SUM(amount) AS DECIMAL(38,2)) AS paid_amount FROM pay
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.user_id = pay.user_id AND w.month = pay.month)
GROUP BY user_id, month
"""

PAYMENTS_OUTSIDE_SUBSCRIPTION_SQL = """
SELECT p.payment_id, p.subscription_id, p.payment_date, s.start_date, s.end_date,
       CASE WHEN p.payment_date < s.start_date THEN 'before_start' ELSE 'after_end' END AS side,
       CAST(CASE WHEN p.payment_date < s.start_date THEN s.start_date - p.payment_date
                 ELSE p.payment_date - s.end_date END AS INTEGER) AS days_outside
FROM payments p JOIN subscriptions s ON p.subscription_id = s.subscription_id
WHERE p.payment_date IS NOT NULL AND s.start_date IS NOT NULL
  AND (p.payment_date < s.start_date OR (s.end_date IS NOT NULL AND p.payment_date > s.end_date))
"""


# ---------------------------------------------------------------------------------------
# Retries of failed charges

RETRY_DAYS = 30


def payment_retry_outcomes(payments: DataFrame, retries: DataFrame) -> DataFrame:
    """For each failed payment, its retries within ``RETRY_DAYS`` and the first that was paid.

    The join also matches on blocks of days as long as the window, so that a subscription with
    very many attempts is compared only around the date of each payment.
    """
    def block(day: str) -> Column:
        return F.floor(F.unix_date(day) / (RETRY_DAYS + 1))

    kept = ["payment_id", "subscription_id", "payment_date", "payment_method"]
    failed = one_row_per_payment(payments).where(norm_text("payment_status") == "failed").select(
        *kept, F.explode(F.array(block("payment_date"), block("payment_date") + 1)).alias("block"))
    tries = retries.dropDuplicates(["retry_id"]).select(
        "retry_id", F.col("subscription_id").alias("tried"), "attempt_date",
        (norm_text("status") == "paid").alias("paid"), block("attempt_date").alias("tried_block"))
    within = ((F.col("subscription_id") == F.col("tried")) & (F.col("block") == F.col("tried_block"))
              & F.col("attempt_date").between(F.col("payment_date"), F.date_add("payment_date", RETRY_DAYS)))
    first_paid = F.min(F.when(F.col("paid"), F.struct("attempt_date", "retry_id")))
    return failed.join(tries, within, "left").groupBy(*kept).agg(
        F.count("retry_id").alias("attempts"), first_paid.alias("p")
    ).select(*kept, "attempts", F.col("p").isNotNull().alias("recovered"), F.col("p.retry_id").alias("paid_by"),
             F.datediff("p.attempt_date", "payment_date").alias("days_to_success"))


def payment_retry_outcomes_query(spark: SparkSession, folder: str) -> DataFrame:
    return payment_retry_outcomes(read_bronze_table(spark, folder, "payments"), read_table(spark, folder, "payment_retries"))


PAYMENT_RETRY_OUTCOMES_SQL = f"""
WITH f AS (SELECT * FROM ({PAYMENTS_UPSERT_SQL}) WHERE lower(trim(payment_status)) = 'failed'),
     r AS (SELECT DISTINCT retry_id, subscription_id, attempt_date, lower(trim(status)) = 'paid' AS paid FROM payment_retries)
SELECT f.payment_id, f.subscription_id, f.payment_date, f.payment_method, COUNT(r.retry_id) AS attempts,
       COALESCE(bool_or(r.paid), FALSE) AS recovered,
       arg_min(r.retry_id, (r.attempt_date, r.retry_id)) FILTER (WHERE r.paid) AS paid_by,
       CAST(MIN(r.attempt_date) FILTER (WHERE r.paid) - f.payment_date AS INTEGER) AS days_to_success
FROM f LEFT JOIN r ON r.subscription_id = f.subscription_id AND r.attempt_date BETWEEN f.payment_date AND f.payment_date + 30
GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------------------------------
# Payouts to rights holders


def title_payouts(payments: DataFrame, subscriptions: DataFrame, viewing_logs: DataFrame) -> DataFrame:
    """Each subscriber's paid money of a month, shared among the titles they watched by minutes.

    Money of an unknown subscriber, or of one who watched nothing that month, is kept under a NULL
    title, so that the payouts of a month add up to its money. A viewing event that was delivered
    again counts once. Views are summed per user, month and title before they meet the money, so a
    shared account is at most one row per title and month.
    """
    owners = one_row_per_subscription(subscriptions).select("subscription_id", "user_id")
    paid = one_row_per_payment(payments).where(
        (norm_text("payment_status") == "paid") & F.col("amount").isNotNull() & F.col("payment_date").isNotNull())
    money = paid.drop("user_id").join(owners, "subscription_id", "left").groupBy(
        "user_id", month_start("payment_date").alias("month")).agg(F.sum("amount").cast("double").alias("money"))

    views = viewing_logs.where("user_id IS NOT NULL AND content_id IS NOT NULL AND date IS NOT NULL AND watch_time_m > 0")
    watched = views.drop("received_at").distinct().groupBy("user_id", month_start("date").alias("month"), "content_id").agg(
        F.sum("watch_time_m").alias("minutes"))
    share = F.col("minutes") / F.sum("minutes").over(Window.partitionBy("user_id", "month"))
    shares = watched.select("user_id", "month", "content_id", share.alias("share"))
    return money.join(shares, ["user_id", "month"], "left").groupBy("month", "content_id").agg(
        F.sum(F.col("money") * F.coalesce("share", F.lit(1.0))).alias("payout"), F.count("user_id").alias("payers"))


def title_payouts_query(spark: SparkSession, folder: str) -> DataFrame:
    return title_payouts(*[read_bronze_table(spark, folder, t) for t in ("payments", "subscriptions", "viewing_logs")])


TITLE_PAYOUTS_SQL = f"""
WITH m AS (SELECT s.user_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month, CAST(SUM(p.amount) AS DOUBLE) AS money
           FROM ({PAYMENTS_UPSERT_SQL}) p LEFT JOIN ({SUBSCRIPTIONS_UPSERT_SQL}) s USING (subscription_id)
           WHERE lower(trim(p.payment_status)) = 'paid' AND p.amount IS NOT NULL AND p.payment_date IS NOT NULL GROUP BY 1, 2),
     v AS (SELECT DISTINCT * EXCLUDE (received_at) FROM viewing_logs
           WHERE user_id IS NOT NULL AND content_id IS NOT NULL AND date IS NOT NULL AND watch_time_m > 0),
     t AS (SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, content_id, SUM(watch_time_m) AS minutes
           FROM v GROUP BY 1, 2, 3),
     a AS (SELECT user_id, month, SUM(minutes) AS total FROM t GROUP BY 1, 2)
SELECT m.month, t.content_id, SUM(CASE WHEN a.total IS NULL THEN m.money ELSE m.money * t.minutes / a.total END) AS payout,
       COUNT(DISTINCT m.user_id) AS payers
FROM m LEFT JOIN a ON a.user_id = m.user_id AND a.month = m.month
LEFT JOIN t ON t.user_id = m.user_id AND t.month = m.month
GROUP BY 1, 2
"""
