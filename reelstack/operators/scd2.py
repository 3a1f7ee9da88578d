"""Type-2 history of user attributes: one version per change of country, age or device.

A version holds from ``valid_from`` (first day) to ``valid_to`` (first day it no longer held;
NULL while current).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstack.functions.expressions import norm_text, norm_upper, round_int
from reelstack.sources.tables import read_table

ATTRIBUTES = ["country", "age", "device_type"]


def user_history(exports: DataFrame) -> DataFrame:
    """Versions of each user's attributes from dated account exports.

    The last export of a day gives the day's values. Spelling (case, surrounding space) is no
    change, and an age outside 0 to 150 counts as unknown. Exports without a user are left out.

    Exports shrink to one row per user and day before the windows, so that even an account with
    a large share of all exports has no more rows there than the history has days.
    """
    age = round_int("age")
    values = F.struct(norm_upper("country").alias("country"), F.when(age.between(0, 150), age).alias("age"),
                      norm_text("device_type").alias("device_type"))
    days = exports.where(F.col("user_id").isNotNull()).groupBy("user_id", "export_date").agg(
        F.max_by(values, "change_no").alias("v"))
    in_order = Window.partitionBy("user_id").orderBy("export_date")
    changes = days.withColumn("_changed", ~F.col("v").eqNullSafe(F.lag("v").over(in_order))).where("_changed")
    until = F.lead("export_date").over(in_order)
    return changes.select(
        "user_id", *[F.col(f"v.{c}").alias(c) for c in ATTRIBUTES],
        F.row_number().over(in_order).alias("version"), F.col("export_date").alias("valid_from"),
        until.alias("valid_to"), until.isNull().alias("is_current"))


def user_history_query(spark: SparkSession, folder: str) -> DataFrame:
    return user_history(read_table(spark, folder, "user_exports"))
