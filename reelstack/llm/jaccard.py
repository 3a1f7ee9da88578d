"""Exact Jaccard join of documents on word shingles, by a grouped prefix join.

Two sets whose similarity reaches the threshold share a shingle in their prefixes: the first few of
their shingles in one order that holds for all documents. The order puts rare shingles first, by
counts over the whole corpus, so boilerplate stays out of the prefixes.

Documents with the same prefix and the same number of shingles form one group, and the join pairs
groups. Two groups are candidates if they share a prefix shingle and their sizes and the shingle's
positions still allow the threshold. Candidates are expanded into their members, one for each
different shingle set, and these are verified on their whole sets.

Only links that can change the result are verified. In each bucket of a prefix shingle all groups
are first paired with the bucket's leader, the one with the fewest rare shingles before it, which
is the common original among edited copies, and the members of a group with its smallest one.
Groups that this leaves in different components are then expanded and verified member by member.
So no link between components is lost, and a group of thousands of copies does not become millions
of pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstack.llm.components import components
from reelstack.llm.wordhash import WordHasher, map_batches, shingle_sets, slices, text_bytes
from reelstack.session import cut_lineage

COUNTERS = 18  # log2 of the number of shingle counters
FILTER = 23  # log2 of the number of bits that mark candidate documents


def _total(parts: DataFrame, size: int, kind: type, combine) -> np.ndarray:
    """Combine one fixed-size array per task, by a tree of tasks."""
    arrays = parts.rdd.map(lambda row: np.frombuffer(row[0], kind))
    return arrays.treeAggregate(np.zeros(size, kind), combine, combine, depth=3)


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How often shingles fall on each of a fixed number of counters, over all documents."""

    def run(batches):
        hasher, counts = WordHasher(), np.zeros(1 << COUNTERS, np.int64)
        for batch in slices(batches, "text"):
            hashes, _, _, first = hasher(*text_bytes(batch.column("text")))
            for grams in shingle_sets(hashes, first, words):
                counts += 0 if not len(grams) else np.bincount(grams >> np.uint64(64 - COUNTERS), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    return _total(map_batches(docs.select("text"), run, "counts binary"), 1 << COUNTERS, np.int64, np.add)


def shingle_prefixes(docs: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """Per document: number of shingles, digest of the set, its prefix, rare shingles first, and
    ``form``, a digest of prefix and size."""
    ranks = np.unique(shingle_counts(docs, words), return_inverse=True)[1]  # below 2**COUNTERS for any corpus
    rank = ranks.astype(np.uint64) << np.uint64(40)

    def run(batches):
        hasher = WordHasher()
        for batch in slices(batches, "text"):
            hashes, _, _, first = hasher(*text_bytes(batch.column("text")))
            sizes, digests, prefixes, forms = [], [], [], []
            for grams in shingle_sets(hashes, first, words):
                n = len(grams)
                sizes.append(n)
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                length = n - -(-num * n // den) + 1 if n else 0
                order = rank[(grams >> np.uint64(64 - COUNTERS)).astype(np.int64)] | (grams >> np.uint64(24))
                chosen = np.argpartition(order, length - 1)[:length] if 0 < length < n else np.arange(length)
                prefixes.append(grams[chosen[np.argsort(order[chosen], kind="stable")]].view(np.int64))
                forms.append(hashlib.blake2b(prefixes[-1].tobytes() + n.to_bytes(8), digest_size=16).digest())
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, prefixes)]).astype(np.int32), np.concatenate(prefixes))
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists, pa.array(forms, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n", "digest", "prefix", "form"])

    kind = docs.schema["id"].dataType.simpleString()
    return map_batches(docs, run, f"id {kind}, n bigint, digest binary, prefix array<bigint>, form binary")


def candidate_sets(docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """Whole shingle sets of the documents in ``pairs``. A bit array of fixed size marks them, so the
    other texts are passed over as they are read; it may let a few others through."""

    def mark(batches):
        bits = np.zeros(1 << FILTER >> 3, np.uint8)
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            np.bitwise_or.at(bits, slot >> 3, (1 << (slot & 7)).astype(np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array([bits.tobytes()], pa.binary())], ["bits"])

    slot = F.pmod(F.xxhash64("id"), F.lit(1 << FILTER)).alias("slot")
    marks = map_batches(pairs.select(F.explode(F.array("a", "b")).alias("id")).select(slot), mark, "bits binary")
    bits = _total(marks, 1 << FILTER >> 3, np.uint8, np.bitwise_or)

    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            at = batch.column("slot").to_numpy()
            for part in slices([batch.filter(pa.array((bits[at >> 3] >> (at & 7)) & 1 > 0))], "text"):
                hashes, _, _, first = hasher(*text_bytes(part.column("text")))
                sets = [grams.tobytes() for grams in shingle_sets(hashes, first, words)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], ["id", "grams"])

    kind = docs.schema["id"].dataType.simpleString()
    return map_batches(docs.select("id", "text", slot), run, f"id {kind}, grams binary")


def verify(pairs: DataFrame, docs: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""
    sets = cut_lineage(candidate_sets(docs, pairs, words))
    left = sets.select(F.col("id").alias("a"), F.col("grams").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("grams").alias("y"))

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                same = int((both[1:] == both[:-1]).sum())
                keep.append(den * same >= num * (len(both) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_batches(pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y"), run, pairs.schema)


def prune(pairs: DataFrame, groups: DataFrame, num: int, den: int) -> DataFrame:
    """Drop pairs whose prefixes rule the threshold out: beyond the shingles that the prefixes share,
    the sets can only share what lies behind one of them."""
    x, y = (groups.select(*[F.col(c).alias(f"{s}_{c}") for c in ("id", "n", "prefix")]) for s in "xy")
    joined = pairs.join(x, F.col("a") == F.col("x_id")).join(y, F.col("b") == F.col("y_id"))
    behind = F.greatest(F.col("x_n") - F.size("x_prefix"), F.col("y_n") - F.size("y_prefix"))
    most = F.size(F.array_intersect("x_prefix", "y_prefix")) + behind
    return cut_lineage(joined.where((num + den) * most >= num * (F.col("x_n") + F.col("y_n"))).select("a", "b"))


def _possible(a: str, b: str, num: int, den: int) -> Column:
    """Whether sizes and positions of a shared prefix shingle allow the threshold."""
    n, m, i, j = F.col(f"{a}n"), F.col(f"{b}n"), F.col(f"{a}at"), F.col(f"{b}at")
    sizes = num * F.greatest(n, m) <= den * F.least(n, m)
    return sizes & ((num + den) * F.least(n - i, m - j) >= num * (n + m))


def expand(pairs: DataFrame, members: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of groups (a, b) as pairs of their members that lie in different components. A group that
    is not in ``members`` has only itself; a group paired with itself has its members paired."""
    for end in ("a", "b"):
        named = members.select(F.col("leader").alias(end), F.col("id").alias("member"))
        pairs = pairs.join(named, end, "left").withColumn(end, F.coalesce("member", end)).drop("member")
        named = labels.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label"))
        pairs = pairs.join(named, end, "left").withColumn(f"{end}_label", F.coalesce(f"{end}_label", end))
    return pairs.where("a_label != b_label").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, num: int = 80, den: int = 100
) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id``: the smallest id that links lead to.

    Two texts link when their sets of ``words``-word shingles have a similarity of at least
    ``num / den``. A shorter text is one shingle. NULL, empty and blank texts have no shingles and
    link with nothing. Rows with a NULL id are left out; ids are taken to be unique.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    rows = cut_lineage(shingle_prefixes(docs, words, num, den))
    sets = rows.where("n > 0").groupBy("digest").agg(F.min(F.struct("id", "n", "prefix", "form")).alias("one"))
    sets = cut_lineage(sets.select("digest", "one.*"))
    groups = sets.groupBy("form").agg(F.min(F.struct("id", "n", "prefix")).alias("one"), F.count("*").alias("sets"))
    groups = cut_lineage(groups.select("form", "sets", "one.*"))
    several = groups.where("sets > 1").select("form", F.col("id").alias("leader"))
    members = cut_lineage(sets.select("form", "id").join(several, "form").select("leader", "id"))

    placed = groups.select("id", "n", F.posexplode("prefix").alias("at", "gram"))
    bucket = Window.partitionBy("gram").orderBy("at", "id")
    leader = {f"leader_{c}": F.first(c).over(bucket) for c in ("id", "n", "at")}
    shared = placed.withColumns({**leader, "next": F.lead("id").over(bucket)})
    shared = cut_lineage(shared.where("next IS NOT NULL OR leader_id != id").drop("next"))
    led = shared.where("id != leader_id").where(_possible("", "leader_", num, den))
    pair = [F.least("id", "leader_id").alias("a"), F.greatest("id", "leader_id").alias("b")]
    first = prune(led.select(*pair).distinct(), groups, num, den)
    first = first.unionByName(members.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")))
    links = cut_lineage(verify(first, docs, words, num, den))

    # Groups that share a bucket, or members of one group, that still lie in different components.
    labels = components(links).withColumnRenamed("component_id", "label")
    inside = members.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    inside = cut_lineage(inside.groupBy("leader").agg(F.min("label").alias("low"), F.max("label").alias("high")))
    named = shared.join(labels.withColumnRenamed("node", "id"), "id", "left")
    named = named.join(inside.withColumnRenamed("leader", "id"), "id", "left")
    named = named.select("gram", "id", "n", "at", *[F.coalesce(c, "label", "id").alias(c) for c in ("low", "high")])
    mixed = named.groupBy("gram").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least != most")
    open_rows = cut_lineage(named.join(mixed.select("gram"), "gram"))
    x, y = (open_rows.select("gram", *[F.col(c).alias(f"{s}_{c}") for c in ("id", "n", "at", "low", "high")]) for s in "xy")
    across = x.join(y, "gram").where("x_id < y_id AND least(x_low, y_low) != greatest(x_high, y_high)")
    across = across.where(_possible("x_", "y_", num, den)).select(F.col("x_id").alias("a"), F.col("y_id").alias("b"))
    split = inside.where("low != high").select(F.col("leader").alias("a"), F.col("leader").alias("b"))
    rest = expand(prune(across.distinct(), groups, num, den).unionByName(split), members, labels)
    rest = cut_lineage(rest.join(first, ["a", "b"], "left_anti"))
    more = cut_lineage(verify(rest, docs, words, num, den))
    if more.limit(1).count():
        labels = components(links.unionByName(more)).withColumnRenamed("component_id", "label")

    found = sets.select("digest", F.col("id").alias("node")).join(labels, "node", "left")
    found = found.select("digest", F.coalesce("label", "node").alias("component_id"))
    return rows.join(found, "digest", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates. Rows with a NULL id stay."""
    copies = near_duplicates(docs, id, text, **limits).where(F.col(id) != F.col("component_id"))
    return docs.join(copies.select(id), id, "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all documents that share at least 85 % of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, num=85)
