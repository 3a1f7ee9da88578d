"""Where rows that break a data-quality rule come from.

Rows are counted once per full combination of attributes. All smaller combinations are sums of these
counts, so the search reads each table once, however many combinations there are.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.functions.expressions import month_start
from reelstack.operators import quality as Q
from reelstack.plans.merge import one_row_per_subscription
from reelstack.session import cut_lineage
from reelstack.sources.tables import Bronze

ATTRIBUTES = ["month", "country", "device_type", "plan"]
TABLES = {  # date and attributes of each table
    "users": ("signup_date", ["month", "country", "device_type"]),
    "subscriptions": ("start_date", ["month", "plan"]),
    "payments": ("payment_date", ATTRIBUTES),
    "viewing_logs": ("date", ["month", "country", "device_type"]),
}


def judged_rows(bronze: Bronze) -> dict[str, DataFrame]:
    """Silver rows of each table with their attributes and whether a rule flags them."""
    silver = Q.silver_tables(bronze)
    users = cut_lineage(silver["users"])
    least = F.min(F.struct("signup_date", "country", "age", "device_type")).alias("u")
    people = users.groupBy("user_id").agg(least).select("user_id", "u.country", "u.device_type")
    subscribers = one_row_per_subscription(bronze.subscriptions).select("subscription_id", "user_id", "plan")
    known = people.select("user_id", F.lit(False).alias("unknown"))
    tables = {
        "users": users,
        "subscriptions": silver["subscriptions"].join(known, "user_id", "left"),
        "payments": silver["payments"].join(subscribers, "subscription_id", "left").join(people, "user_id", "left"),
        "viewing_logs": silver["viewing_logs"].join(people, "user_id", "left"),
    }
    judged = {}
    for rule in Q.RULES:
        if rule.table in tables:
            broken = rule.violates(F.col(rule.checked_column)) if rule.violates else F.coalesce("unknown", F.lit(True))
            day, attributes = TABLES[rule.table]
            rows = tables[rule.table].withColumn("month", month_start(day))
            judged[rule.table] = rows.select(*attributes, F.coalesce(broken, F.lit(False)).cast("bigint").alias("rejected"))
    return judged


def _key(used: Column) -> Column:
    """A text that tells combinations apart; NULL is a value like others."""
    values = [F.when(F.array_contains(used, a), F.col(a)).alias(a) for a in ATTRIBUTES]
    return F.to_json(F.struct("table_name", F.array_sort(used).alias("used"), *values), {"ignoreNullFields": "false"})


def _subsets(names: list[str]) -> list[list[str]]:
    return [sorted(c) for size in range(1, len(names) + 1) for c in combinations(names, size)]


def hotspots(tables: dict[str, DataFrame], least_rows: int = 100, factor: int = 2) -> DataFrame:
    """The smallest combinations of attributes whose rejected share is at least ``factor`` times that of
    the whole table, among those with ``least_rows`` rows or more. No result contains a smaller one."""
    counts = None
    for name, rows in tables.items():
        attributes = [c for c in rows.columns if c != "rejected"]
        full = rows.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"), F.sum("rejected").alias("rejected"))
        choices = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in _subsets(attributes)]))
        kinds = {"month": "date"}
        values = {a: F.col(a) if a in attributes else F.lit(None).cast(kinds.get(a, "string")) for a in ATTRIBUTES}
        part = full.withColumns({"table_name": F.lit(name), **values}).withColumn("attributes", choices)
        counts = part if counts is None else counts.unionByName(part)
    masked = [F.when(F.array_contains("attributes", a), F.col(a)).alias(a) for a in ATTRIBUTES]
    sums = counts.select("table_name", "attributes", *masked, "n", "rejected").groupBy("table_name", "attributes", *ATTRIBUTES).agg(
        F.sum("n").alias("n_rows"), F.sum("rejected").alias("rejected"))
    sums = cut_lineage(sums)
    # Every row is in one combination of the month alone.
    whole = sums.where(F.col("attributes") == F.array(F.lit("month"))).groupBy("table_name").agg(
        F.sum("n_rows").alias("all_rows"), F.sum("rejected").alias("all_rejected"))
    share = F.col("rejected").cast("decimal(38,0)") * F.col("all_rows") >= F.col("all_rejected").cast("decimal(38,0)") * F.col("n_rows") * factor
    hot = sums.join(whole, "table_name").where((F.col("n_rows") >= least_rows) & (F.col("rejected") > 0) & share)
    hot = hot.withColumn("key", _key(F.col("attributes")))
    parts = F.array(*[F.array(*map(F.lit, s)) for s in _subsets(ATTRIBUTES)])
    smaller = F.filter(parts, lambda p: (F.size(p) < F.size("attributes")) & (F.size(F.array_except(p, F.col("attributes"))) == 0))
    inside = hot.withColumn("part", F.explode(smaller)).select("key", _key(F.col("part")).alias("part"))
    covered = inside.join(hot.select(F.col("key").alias("part")), "part", "left_semi").select("key").distinct()
    return hot.join(covered, "key", "left_anti").select(
        "table_name", "attributes", *ATTRIBUTES, "n_rows", "rejected", (F.col("rejected") / F.col("n_rows")).alias("share"))


def reject_hotspots_query(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots(judged_rows(Bronze.read(spark, folder)))
