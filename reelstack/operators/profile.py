"""Profile of every column of the bronze tables, to see what a new load contains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstack.functions.expressions import strip_space
from reelstack.schemas import BRONZE_SCHEMAS
from reelstack.sources.tables import read_bronze_table


def _profile(table: str, df: DataFrame, field: T.StructField) -> DataFrame:
    """The measures of one column, as one row."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        value = value + F.lit(0.0)  # -0.0 becomes 0.0
    counted = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    value, n, filled = F.col("value"), F.col("n"), F.col("value").isNotNull()
    number = value.cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
    is_day = isinstance(field.dataType, (T.DateType, T.TimestampNTZType))
    day = value.cast("date") if is_day else F.lit(None).cast("date")
    none, blank, length = F.lit(0).cast("bigint"), F.lit(None).cast("bigint"), F.lit(None).cast("int")
    if isinstance(field.dataType, T.StringType):
        blank = F.coalesce(F.sum(F.when(filled & (strip_space("value") == ""), n)), none)
        length = F.max(F.char_length("value"))
    return counted.agg(
        F.coalesce(F.sum("n"), none).alias("n_rows"),
        F.coalesce(F.sum(F.when(~filled, n)), none).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.coalesce(F.max(F.when(filled, n)), none).alias("top_rows"),
        F.min(number).alias("least"), F.max(number).alias("greatest"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        blank.alias("n_blank"), length.alias("max_length"),
    ).select(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), "*")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Gaps, distinct values, ranges and the most frequent value's rows of every column.

    Each column is read and counted by itself, in its own type: a task then holds the different values of
    one column, not those of all. Columns of empty tables are listed with zero counts.
    """
    rows = [_profile(name, df, field) for name, df in tables.items() for field in df.schema.fields]
    return reduce(DataFrame.unionByName, rows)


def column_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile({name: read_bronze_table(spark, folder, name) for name in BRONZE_SCHEMAS})


def _profile_sql(table: str, field: T.StructField) -> str:
    c = f'"{field.name}"'
    number = isinstance(field.dataType, T.NumericType)
    day = isinstance(field.dataType, (T.DateType, T.TimestampNTZType))
    text = isinstance(field.dataType, T.StringType)
    return f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT({c}) AS n_null,
       COUNT(DISTINCT {c}) AS n_distinct,
       COALESCE((SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c})), 0) AS top_rows,
       {f'CAST(MIN({c}) AS DOUBLE)' if number else 'NULL'} AS least, {f'CAST(MAX({c}) AS DOUBLE)' if number else 'NULL'} AS greatest,
       {f'CAST(MIN({c}) AS DATE)' if day else 'NULL'} AS first_day, {f'CAST(MAX({c}) AS DATE)' if day else 'NULL'} AS last_day,
       {f"COUNT(*) FILTER (WHERE trim({c}) = '')" if text else 'NULL'} AS n_blank,
       {f'MAX(length({c}))' if text else 'NULL'} AS max_length FROM {table}"""


# Reference SQL (DuckDB): one aggregate per column.
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(table, field) for table, schema in BRONZE_SCHEMAS.items() for field in schema.fields)
