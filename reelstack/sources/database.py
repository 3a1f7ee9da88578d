"""Publishing a gold table to a relational database for serving reports.

The write truncates the target table and inserts the new rows over JDBC, keeping the
table's definition, grants and indexes. Every partition commits by itself, so readers may see
part of the new rows while it runs; where that matters, write to a second table and swap the two
in the database. The URL, table and credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  partitions: int = 8) -> None:
    """Replace the contents of ``table`` with ``df``.

    ``partitions`` bounds the number of concurrent database connections.
    """
    props = dict(properties or {})
    (df.coalesce(partitions).write.mode("overwrite")
     .option("truncate", "true")
     .jdbc(url, table, properties=props))


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read the published table back."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
