"""Reading and writing the layer tables as Parquet folders.

A layer is a folder holding one Parquet dataset per table (``<folder>/<name>.parquet``).
Reads are lazy, so Catalyst pushes filters and column pruning into each scan.

A job that replaces a whole layer writes the tables into a new version folder and then publishes it:
it adds a row to the layer's ``_published`` table. Every reader and every later load goes through
``current_folder``, so all jobs find the same tables, and nobody sees a mix of old and new ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstack.schemas import BRONZE_SCHEMAS, LOAD_LOG, REJECTED_ROWS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    Any other error is raised, so a storage fault is never taken for an absent table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def publish(spark: SparkSession, root: str, version_dir: str) -> None:
    """Point a layer at a fully written version folder."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(version_dir, now)], "version string, published_at timestamp_ntz") \
        .coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_published")


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder that holds a layer's tables now: the version published last, or the layer's own
    folder while no job has replaced it."""
    published = read_if_exists(spark, f"{root.rstrip('/')}/_published")
    return root if published is None else published.agg(F.max_by("version", "published_at")).first()[0]


def rejects_folder(spark: SparkSession, audit_dir: str) -> str:
    """The folder of the reject audit's runs."""
    return current_folder(spark, f"{audit_dir.rstrip('/')}/rejected_rows")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a layer folder."""
    return spark.read.parquet(table_path(current_folder(spark, folder), name))


def conform(df: DataFrame, schema, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns by name, casting each; absent columns become NULL.

    Columns named in ``keep`` follow unchanged.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)


def read_bronze_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a bronze table conformed to its declared schema."""
    return conform(read_table(spark, folder, name), BRONZE_SCHEMAS[name])


@dataclass(frozen=True)
class Bronze:
    """The five bronze tables. ``content`` is the catalogue, stored as ``titles``."""

    users: DataFrame
    content: DataFrame
    subscriptions: DataFrame
    payments: DataFrame
    viewing_logs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Bronze":
        folder = current_folder(spark, folder)
        return cls(
            users=read_bronze_table(spark, folder, "users"),
            content=read_bronze_table(spark, folder, "titles"),
            subscriptions=read_bronze_table(spark, folder, "subscriptions"),
            payments=read_bronze_table(spark, folder, "payments"),
            viewing_logs=read_bronze_table(spark, folder, "viewing_logs"),
        )


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite") -> str:
    """Write ``df`` as ``<folder>/<name>.parquet`` and return the path."""
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


def create_table(df: DataFrame, folder: str, name: str) -> str:
    """Materialise ``df`` as a new table; fails when the table already exists."""
    path = table_path(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def ensure_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """The table at ``folder/name``, created empty with ``schema`` when absent."""
    path = table_path(folder, name)
    if read_if_exists(spark, path) is None:
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def ensure_audit_tables(spark: SparkSession, audit_dir: str) -> None:
    """Create the reject audit and load log as empty tables if they do not exist yet."""
    load_log = T.StructType(LOAD_LOG.fields + [T.StructField("load_timestamp", T.TimestampNTZType())])
    # The reject audit is partitioned by run; an empty first partition fixes its schema.
    rejects = rejects_folder(spark, audit_dir)
    if read_if_exists(spark, rejects) is None:
        spark.createDataFrame([], REJECTED_ROWS).write.mode("append").parquet(f"{rejects}/run=created")
    ensure_table(spark, audit_dir, "bronze_load_log", load_log)
