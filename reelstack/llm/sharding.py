"""Consistent placement of rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized table. Shards take
turns, each claiming the first slot of its order that is still free, until the table is full. So
every shard owns an equal share of slots, and adding or removing a shard moves few rows. Rows are
placed by hashing their key to a slot: one broadcast lookup, no shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537  # prime, and at least a hundred times the number of shards


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (as its index) that owns each slot. ``slots`` must be prime, so that every step size
    walks through all slots."""
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not shards or len(shards) > slots:
        raise ValueError("between one shard and one per slot is needed")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                return owner


def assign_shards(rows: DataFrame, shards: list[str], key: str, slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``. Rows with a NULL key are placed by their other values,
    so that they spread; equal keys always share a shard. Columns already named ``slot`` or
    ``shard`` are replaced."""
    spark = rows.sparkSession
    rows = rows.drop("slot", "shard")
    owners = slot_owners(shards, slots)
    listed = F.from_json(F.lit(str(owners)), "array<int>")
    table = spark.range(1).select(F.posexplode(listed).alias("slot", "owner"))
    table = table.select("slot", F.get(F.array(*map(F.lit, shards)), "owner").alias("shard"))
    every = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    hashed = F.when(F.col(f"`{key}`").isNull(), every).otherwise(F.xxhash64(F.col(f"`{key}`")))
    placed = rows.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*rows.columns, "slot", "shard")


def write_shards(rows: DataFrame, shards: list[str], key: str, path: str) -> None:
    """Write ``rows`` as Parquet with one folder per shard. The rebalance hint gives each shard a few
    files of even size however large it is."""
    assign_shards(rows, shards, key).drop("slot").hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its slot and its place on 64 shards, by document id."""
    names = [f"shard-{i:02d}" for i in range(64)]
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), names, "doc_id")
