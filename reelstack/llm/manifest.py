"""A Merkle manifest of a data set: one hash vouches for all rows, and a short proof for each.

Leaves are cut into runs (one per language, say). In a run, neighbouring hashes are hashed together,
level by level, until one is left; the runs' hashes make up a last run that gives the root.

A run is built in aligned blocks of ``2 ** HEIGHT`` leaves, each by a task of its own. A builder
appends a node to its block's log as soon as the node is complete, which is postorder. The size of
the subtrees before a node gives its place in the log, so the siblings that prove a leaf are read
by position and no link between nodes is stored. The blocks' last nodes are built on in the same way.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstack.llm.wordhash import map_batches
from reelstack.session import cut_lineage

HEIGHT = 12  # levels in a block


def row_hash(*values: str | Column) -> Column:
    """Hash of a row. Every value is written with its length and NULL as ``-``, so no two rows
    give the same text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def place(level: int, index: int, leaves: int) -> int:
    """Where the log of a block with ``leaves`` leaves holds node ``index`` of a level.

    A node is written right after its last leaf and the nodes below it; before that leaf stand as
    many nodes as there are complete subtrees.
    """
    last = min((index + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def postorder_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a block in the order in which they are complete. A node without a right
    neighbour is hashed alone."""
    log, waiting = [], [None] * height
    for number, node in enumerate(leaves, 1):
        log.append(node)
        for level in range(height):
            if waiting[level] is None and number < len(leaves):
                waiting[level] = node
                break
            node, waiting[level] = _hash((waiting[level] or "") + node), None
            log.append(node)
    return log


def siblings(log: list[str], index: int, leaves: int, height: int) -> list[str]:
    """What has to be hashed on the way from a leaf up, with ``.`` for the hash of the step before."""
    steps = []
    for level in range(height):
        own = index >> level
        other = own ^ 1
        if other << level >= leaves:
            steps.append(".")
        else:
            node = log[place(level, other, leaves)]
            steps.append(node + "." if other < own else "." + node)
    return steps


def _height(leaves: int) -> int:
    """Levels of a block in a run of ``leaves`` leaves: all of them, if the run goes on above it."""
    return min(HEIGHT, (leaves - 1).bit_length())


def numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's place ``at`` in its run and the run's number of leaves ``n``.

    Rows are dealt to ranges of (run, id). A place is that in the range plus the sizes of the ranges
    before it, so a run that holds most rows is spread like any other.
    """
    order = ["id", "hash", "found"]
    ranges = leaves.repartitionByRange("run", *order).withColumn("part", F.spark_partition_id())
    ranges = cut_lineage(ranges)
    run = Window.partitionBy("run").orderBy("part")
    sizes = ranges.groupBy("run", "part").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.select(
        F.col("run").alias("_run"),
        F.col("part").alias("_part"),
        (F.sum("size").over(run) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy("run")).alias("n"),
    )
    at = F.row_number().over(Window.partitionBy("run", "part").orderBy(*order)) - 1
    rows = ranges.withColumn("at", at).join(sizes, F.col("run").eqNullSafe(F.col("_run")) & (F.col("part") == F.col("_part")))
    return rows.select("run", "id", "hash", "found", (F.col("at") + F.col("before")).alias("at"), "n")


def write_logs(nodes: DataFrame) -> DataFrame:
    """One row per block: what it is built from and its log."""
    block = F.shiftright("at", HEIGHT).alias("block")
    members = F.sort_array(F.collect_list(F.struct("at", "id", "found", "hash"))).alias("members")
    blocks = nodes.groupBy("run", block, "n").agg(members)
    blocks = blocks.select("run", "block", "n", *[F.col(f"members.{c}").alias(c) for c in ("id", "found", "hash")])

    def run(batches):
        for batch in batches:
            sizes = batch.column("n").to_pylist()
            logs = [postorder_log(h, _height(n)) for h, n in zip(batch.column("hash").to_pylist(), sizes)]
            kept = [batch.column(c) for c in ("run", "block", "n", "id", "found")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(logs, pa.list_(pa.string()))], names)

    names = ["run", "block", "n", "id", "found", "log"]
    kinds = {f.name: f.dataType.simpleString() for f in blocks.schema}
    schema = ", ".join(f"{c} {kinds[c]}" for c in names[:-1]) + ", log array<string>"
    return map_batches(blocks, run, schema)


def read_proofs(logs: DataFrame, above: DataFrame) -> DataFrame:
    """One row per leaf with the steps to the root of its run. ``above`` holds those of the blocks."""
    above = above.select(F.col("run").alias("_run"), F.col("at").alias("_at"), F.col("proof").alias("above"), "top")
    blocks = logs.join(above, F.col("run").eqNullSafe(F.col("_run")) & (F.col("block") == F.col("_at"))).drop("_run", "_at")
    names = ["run", "at", "id", "found", "hash", "proof", "top"]

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.slice(row, 1)
                log, above, n = (own.column(c)[0].as_py() for c in ("log", "above", "n"))
                ids, found = own.column("id").flatten(), own.column("found").flatten()
                first, height = own.column("block")[0].as_py() << HEIGHT, _height(n)
                for low in range(0, len(ids), 512):
                    part = range(low, min(low + 512, len(ids)))
                    columns = [
                        own.column("run").take(pa.array([0] * len(part))),
                        pa.array([first + i for i in part], pa.int64()),
                        ids.slice(low, len(part)),
                        found.slice(low, len(part)),
                        pa.array([log[place(0, i, len(ids))] for i in part], pa.string()),
                        pa.array([siblings(log, i, len(ids), height) + above for i in part], pa.list_(pa.string())),
                        own.column("top").take(pa.array([0] * len(part))),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names)

    kinds = {f.name: f.dataType for f in blocks.schema}
    schema = (
        f"run {kinds['run'].simpleString()}, at bigint, id {kinds['id'].elementType.simpleString()}, "
        "found string, hash string, proof array<string>, top string"
    )
    return map_batches(blocks, run, schema)


def run_proofs(nodes: DataFrame) -> DataFrame:
    """Build every run of ``nodes`` (run, at, n, id, found, hash); one row per node with its ``proof``
    and the hash ``top`` at which its run ends."""
    logs = cut_lineage(write_logs(nodes))
    tops = logs.select(
        "run", F.col("block").alias("at"), F.ceil(F.col("n") / (1 << HEIGHT)).alias("n"),
        F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("found"),
        F.element_at("log", -1).alias("hash"),
    )
    if logs.where(F.col("n") > 1 << HEIGHT).limit(1).count():
        above = run_proofs(tops)
    else:
        above = tops.select("run", "at", F.array().cast("array<string>").alias("proof"), F.col("hash").alias("top"))
    return read_proofs(logs, above)


def proofs(leaves: DataFrame) -> DataFrame:
    """``run``, ``id``, ``found``, ``hash``, ``subroot``, ``root``, ``proof`` for each leaf of ``leaves``.

    ``leaves`` has a ``run``, an ``id`` that orders the run, the leaf's ``hash``, and ``found``, the hash
    that the row has now (for ``fold``; it may be NULL). Runs are ordered by their value, NULL first, and
    so are ids; rows that repeat an id are ordered by hash. Every row is a leaf, whatever it holds. An
    empty table has no proofs and no root.
    """
    nodes = run_proofs(numbered(leaves.select("run", "id", "hash", "found")))
    nodes = nodes.select("run", "id", "found", "hash", F.col("top").alias("subroot"), "proof")
    nodes = cut_lineage(nodes)
    tops = nodes.groupBy("run").agg(F.first("subroot").alias("hash"))
    tops = tops.select(F.lit(0).alias("run"), F.col("run").alias("id"), "hash", F.lit(None).cast("string").alias("found"))
    last = run_proofs(numbered(tops)).select(F.col("id").alias("_run"), F.col("proof").alias("above"), F.col("top").alias("root"))
    rows = nodes.join(last, F.col("run").eqNullSafe(F.col("_run")))
    return rows.select("run", "id", "found", "hash", "subroot", "root", F.concat("proof", "above").alias("proof"))


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's hash and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda done, step: F.sha2(F.replace(step, F.lit("."), done), 256))


def proof_digest(proof: str | Column) -> Column:
    """Hash of the proof's siblings in order."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit("."), F.lit("")), 256)
