"""One standard spelling for each value of a category, so that reports do not split groups."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstack.session import ship_by_value
from reelstack.sources.tables import read_bronze_table

ship_by_value(__name__)

# Columns of each category.
CATEGORIES = {
    "country": [("users", "country")],
    "device_type": [("users", "device_type")],
    "genre": [("titles", "genre"), ("viewing_logs", "genre")],
    "plan": [("subscriptions", "plan")],
    "status": [("subscriptions", "status")],
    "payment_status": [("payments", "payment_status")],
    "payment_method": [("payments", "payment_method")],
}


def letters_and_digits(text: str) -> str:
    """What spellings of one word have in common: letters and digits, composed and in lower case."""
    text = unicodedata.normalize("NFKC", text).lower()
    return "".join(c for c in text if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def category_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """Every spelling of each category with its rows and its standard: the commonest of the spellings
    that belong together, ties going to the smallest.

    Rows are counted per spelling first; only distinct spellings are compared.
    """
    counts = None
    for category, columns in CATEGORIES.items():
        for table, column in columns:
            part = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(
                F.count(F.lit(1)).alias("n_rows")).withColumn("category", F.lit(category))
            counts = part if counts is None else counts.unionByName(part)
    counts = counts.groupBy("category", "spelling").agg(F.sum("n_rows").alias("n_rows"))

    def run(batches):
        for batch in batches:
            # A spelling without letters and digits stands alone, under itself.
            words = [letters_and_digits(s) for s in batch.column("spelling").to_pylist()]
            alone = [None if w else s for w, s in zip(words, batch.column("spelling").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(words, pa.string()), pa.array(alone, pa.string())],
                                             [*batch.schema.names, "word", "alone"])

    named = counts.mapInArrow(run, "category string, spelling string, n_rows bigint, word string, alone string")
    together = Window.partitionBy("category", "word", "alone").orderBy(F.desc("n_rows"), "spelling")
    return named.select("category", "spelling", F.first("spelling").over(together).alias("standard"), "n_rows")


def category_spellings_query(spark: SparkSession, folder: str) -> DataFrame:
    names = {table for columns in CATEGORIES.values() for table, _ in columns}
    return category_spellings({name: read_bronze_table(spark, folder, name) for name in names})
