"""Hard negatives: for an anchor and a row of its label, the most similar rows of other labels that are
still clearly less similar than the positive.

Vectors are rotated at random and coded by signs: one bit per component says on which side of zero
it lies, and the code's alignment with the vector is stored beside it. What a code leaves over is coded
again, ``LEVELS`` times. A score is first estimated from bit counts between codes and an anchor's bit
planes. By the Cauchy-Schwarz inequality the estimate is off by at most the length of what is left
over times the anchor's length, so only rows whose interval reaches the anchor's current limits are
scored with their whole integer vectors. No row that belongs in a result is passed over.

Anchors are taken in blocks of fixed size. Each block goes to all tasks, and each task reads its share of
the rows and hands on its best few per anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstack.llm.wordhash import map_batches
from reelstack.session import cut_lineage

LEVELS = 4  # codes per vector
PLANES = 7  # bits of an anchor's component
ANCHORS = 4096  # in a block
PAIRS = 1 << 20  # scored at a time

CODED = "id bigint, label bigint, anchor boolean, vector array<bigint>, codes binary, alignments array<double>, rest double, length double"


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows, LEVELS, 64-bit words), alignments, and the length of what the codes leave over."""
    left = vectors @ rotation(vectors.shape[1])
    codes, alignments = [], []
    for _ in range(LEVELS):
        alignment = np.abs(left).mean(axis=1)
        bits = np.packbits(left > 0, axis=1, bitorder="little")
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))
        codes.append(np.ascontiguousarray(bits).view(np.uint64))
        left = left - np.where(left > 0, 1.0, -1.0) * alignment[:, None]
        alignments.append(alignment)
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(left, axis=1)


class Anchors:
    """A block of anchors as bit planes."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        turned = vectors @ rotation(vectors.shape[1])
        self.step = np.maximum(np.abs(turned).max(axis=1), 1e-300) * 2 / ((1 << PLANES) - 1)
        self.low = -np.abs(turned).max(axis=1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        kept = levels * self.step[:, None] + self.low[:, None]
        self.total, self.size = kept.sum(axis=1), vectors.shape[1]
        self.error, self.length = np.linalg.norm(turned - kept, axis=1), np.linalg.norm(turned, axis=1)
        planes = [np.packbits(levels >> p & 1 > 0, axis=1, bitorder="little") for p in range(PLANES)]
        planes = [np.pad(p, ((0, 0), (0, -p.shape[1] % 8))) for p in planes]
        self.planes = [np.ascontiguousarray(p).view(np.uint64) for p in planes]

    def bounds(self, codes, alignments, rest, length):
        """Lowest and highest possible score of each row with each anchor."""
        estimate = np.zeros((len(codes), len(self.total)))
        for level in range(LEVELS):
            # The sum over components where the code is 1, less the sum where it is 0.
            code = codes[:, level]
            count = sum(np.bitwise_count(code[:, w, None]).astype(np.float64) for w in range(code.shape[1])) * self.low
            for p, plane in enumerate(self.planes):
                both = sum(np.bitwise_count(code[:, w, None] & plane[:, w]).astype(np.float64) for w in range(code.shape[1]))
                count += both * (self.step * (1 << p))
            estimate += (2 * count - self.total) * alignments[:, level, None]
        # A vector is no longer than the codes' share plus the rest; 1 covers rounding.
        slack = rest[:, None] * self.length + (length + rest)[:, None] * self.error + 1e-9 * length[:, None] * self.length + 1
        return estimate - slack, estimate + slack


class Best:
    """The best ``k`` rows of each slot found so far: highest score, then smallest id."""

    def __init__(self, slots: int, k: int):
        self.k, self.limit = k, np.full(slots, -np.inf)
        self.slot = self.id = self.score = np.zeros(0, np.int64)

    def add(self, slot, id, score):
        slot, id, score = (np.concatenate(x) for x in ((self.slot, slot), (self.id, id), (self.score, score)))
        order = np.lexsort((id, -score, slot))
        slot, id, score = slot[order], id[order], score[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = rank < self.k
        self.slot, self.id, self.score = slot[keep], id[keep], score[keep]
        full = rank == self.k - 1
        self.limit[slot[full]] = score[full]


def coded(rows: DataFrame) -> DataFrame:
    """The codes of all rows that take part (see ``hard_negatives``), as a table."""
    whole = F.forall("vector", lambda x: x.isNotNull())
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(whole)
    size = max(rows.agg(F.max(F.size("vector"))).first()[0] or 1, 1)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("vector")
            lengths = lists.value_lengths().to_numpy()
            vectors = np.zeros((batch.num_rows, size), np.int64)
            vectors[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
            codes, alignments, rest = encode(vectors.astype(np.float64))
            flat = [pa.array(x.reshape(-1)) for x in (vectors, alignments)]
            lists = [pa.ListArray.from_arrays(np.arange(0, len(x) + 1, len(x) // len(vectors), dtype=np.int32), x) for x in flat]
            packed = pa.array([c.tobytes() for c in codes], pa.binary())
            length = pa.array(np.linalg.norm(vectors.astype(np.float64), axis=1))
            columns = [batch.column(c) for c in ("id", "label", "anchor")] + [lists[0], packed, lists[1], pa.array(rest), length]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in CODED.split(", ")])

    rows = rows.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<bigint>"), "anchor")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("one")).select("id", "one.*")
    return cut_lineage(map_batches(rows, run, CODED))


def _tiles(batches, anchors: Anchors):
    """Rows in pieces, with the bounds of their scores."""
    most, rows = max(1, PAIRS // len(anchors.total)), 32
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            # Few rows at first: their scores set the limits for the others.
            part = batch.slice(start, min(rows, most))
            n, start, rows = part.num_rows, start + min(rows, most), min(2 * rows, most)
            ids, labels, rest, length = (part.column(c).to_numpy() for c in ("id", "label", "rest", "length"))
            vectors = part.column("vector").flatten().to_numpy().reshape(n, -1)
            alignments = part.column("alignments").flatten().to_numpy().reshape(n, LEVELS)
            codes = np.frombuffer(b"".join(part.column("codes").to_pylist()), np.uint64).reshape(n, LEVELS, -1)
            yield ids, labels, vectors, *anchors.bounds(codes, alignments, rest, length)


def _scores(vectors: np.ndarray, anchors: np.ndarray, row: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Integer inner products of chosen pairs."""
    out = np.empty(len(row), np.int64)
    for a in range(0, len(row), 1 << 16):
        b = a + (1 << 16)
        out[a:b] = np.einsum("ij,ij->i", vectors[row[a:b]], anchors[anchor[a:b]])
    return out


def _top(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _best_positives(table: DataFrame, ids, labels, vectors, k: int) -> DataFrame:
    """The ``k`` nearest rows of an anchor's label."""

    def run(batches):
        anchors, best = Anchors(vectors.astype(np.float64)), Best(len(ids), k)
        for row_ids, row_labels, rows, low, high in _tiles(batches, anchors):
            fits = (row_labels[:, None] == labels) & (row_ids[:, None] != ids)
            row, anchor = np.nonzero(fits & (high >= best.limit))
            best.add(anchor, row_ids[row], _scores(rows, vectors, row, anchor))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[best.slot], best.id, best.score)], ["anchor_id", "id", "score"])

    return _top(map_batches(table, run, "anchor_id bigint, id bigint, score bigint"), ["anchor_id"], k)


def _best_negatives(table: DataFrame, ids, labels, vectors, pairs: np.ndarray, k: int, low_pct: int, high_pct: int) -> DataFrame:
    """For each pair (anchor's place, positive, its score) the ``k`` nearest rows of other labels inside
    its range of scores."""
    slot_anchor, positive, score = pairs.T
    floor, ceiling = -(-low_pct * score // 100), high_pct * score // 100

    def run(batches):
        anchors, best = Anchors(vectors.astype(np.float64)), Best(len(pairs), k)
        ranks = [np.flatnonzero(slot_rank == r) for r in range(slot_rank.max() + 1)]
        for row_ids, row_labels, rows, low, high in _tiles(batches, anchors):
            other, found = row_labels[:, None] != labels, []
            for slots in ranks:  # one positive of each anchor at a time
                at = slot_anchor[slots]
                least = np.maximum(floor[slots], best.limit[slots])
                row, i = np.nonzero(other[:, at] & (low[:, at] <= ceiling[slots]) & (high[:, at] >= least))
                exact = _scores(rows, vectors, row, at[i])
                keep = (exact >= floor[slots][i]) & (exact <= ceiling[slots][i])
                found.append((slots[i[keep]], row_ids[row[keep]], exact[keep]))
            best.add(*(np.concatenate(x) for x in zip(*found)))
        columns = [ids[slot_anchor[best.slot]], positive[best.slot], score[best.slot], best.id, best.score]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    first = np.searchsorted(slot_anchor, slot_anchor)
    slot_rank = np.arange(len(pairs)) - first
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    return _top(map_batches(table, run, ", ".join(f"{c} bigint" for c in names)), ["anchor_id", "positive_id"], k)


def hard_negatives(
    rows: DataFrame, positives: int = 5, negatives: int = 10, low_pct: int = 30, high_pct: int = 90
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``rows`` has ``id``, ``label``, ``vector`` (whole numbers) and ``anchor``, which marks the rows to mine
    for. A score is the inner product with the anchor. An anchor's positives are its nearest rows of the
    same label; a positive's negatives are the nearest rows of other labels that score between
    ``low_pct`` and ``high_pct`` percent of it. Ties go to the smaller id.

    Rows without id or label, and vectors that are NULL or hold a NULL, take no part. A vector shorter
    than others is filled up with zeros. Of rows that repeat an id, the one with the smallest label and
    vector counts. An anchor without a positive, or a positive without a negative, has no row.
    """
    table = coded(rows)
    anchors = table.where("anchor").select("id", "label", "vector")
    results, after = [], None
    while True:
        block = anchors if after is None else anchors.where(F.col("id") > after)
        block = block.orderBy("id").limit(ANCHORS).toArrow().combine_chunks()
        if not block.num_rows:
            break
        ids, labels = (block.column(c).to_numpy() for c in ("id", "label"))
        vectors = block.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        after = int(ids[-1])
        found = _best_positives(table, ids, labels, vectors, positives).select("anchor_id", "id", "score").toArrow()
        pairs = np.stack([found.column(c).to_numpy() for c in ("anchor_id", "id", "score")], axis=1)
        pairs = pairs[(pairs[:, 2] >= 0)]  # below zero, no score lies between the two limits
        if len(pairs):
            pairs[:, 0] = np.searchsorted(ids, pairs[:, 0])
            pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
            results.append(cut_lineage(_best_negatives(table, ids, labels, vectors, pairs, negatives, low_pct, high_pct)))
    columns = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint, rank int"
    out = results[0] if results else rows.sparkSession.createDataFrame([], columns)
    for part in results[1:]:
        out = out.unionByName(part)
    return out.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
