"""Spark session settings and shared storage locations.

Jobs that cut lineage or publish tables need a folder that every executor can reach. That
folder is the cluster's ``spark.checkpoint.dir``. A session on one machine (a notebook or a
unit test) may have none and then uses its SQL warehouse folder; on a cluster the setting is
required, since a local folder would be another one on each machine.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"

# Settings every job relies on: UTC dates, adaptive execution with skew-join splitting, and
# no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to Python
    workers, so executors run them without having this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def build_session(master: str | None = None, app_name: str = "reelstack", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, read from the session.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Without it, a session on one
    machine falls back to a ``_checkpoints`` folder under the SQL warehouse and registers it as
    the checkpoint folder, so ``DataFrame.checkpoint()`` works; any other session is refused.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and not spark.conf.get("spark.master", "local").startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
    if not root:
        warehouse = spark.conf.get(WAREHOUSE_CONF, "spark-warehouse")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set(CHECKPOINT_CONF, root)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/reelstack/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def tasks_for(table, task_rows: int = 1_000_000) -> int:
    """How many tasks the rows of ``table`` need, so that none holds many more than ``task_rows``.

    Spark packs rows into tasks by their compressed size. A step that keeps its rows in memory (a hash table,
    a sort) is dealt out by this number instead.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, table.count() // task_rows + 1)


def run_concurrently(tasks) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent jobs.

    Spark schedules the jobs' tasks side by side, so several small writes share the
    executors instead of queueing one after another. The first failure is raised after all
    tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(8, len(tasks))) as pool:
        futures = [pool.submit(copy_context().run, t) for t in tasks]
    return [f.result() for f in futures]


_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


@contextmanager
def temporary_tables(spark: SparkSession):
    """Delete the tables that ``cut_lineage`` writes inside the ``with`` block when it ends.

    Write the block's results inside it: frames that were made there may need the deleted tables.
    """
    staged: list[str] = []
    token = _staged.set(staged)
    try:
        yield
    finally:
        _staged.reset(token)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in staged:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


def cut_lineage(df, *partition_by: str):
    """Materialise ``df`` once as Parquet under the shared checkpoint folder; return the
    re-read frame.

    The written table survives the loss of the executors that computed it, is computed
    exactly once (an RDD checkpoint computes its input a second time unless cached), and
    later readers get column pruning and filter pushdown. It stays until the end of a surrounding
    ``temporary_tables`` block, or for good without one. With ``partition_by`` columns, a
    reader that filters on them opens only the files it needs.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/reelstack/staged/{uuid.uuid4().hex}"
    staged = _staged.get()
    if staged is not None:
        staged.append(path)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path)
