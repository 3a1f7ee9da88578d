"""Pack tokenised documents into fixed-length training windows by multiway differencing.

A document's tokens, closed by an end token, fill whole windows first. What is left is cut into
short pieces, and each batch of pieces is spread over windows by Karmarkar-Karp differencing: the
two partial partitions with the largest imbalances are merged, heavy windows of one onto light
windows of the other, until one near-equal partition remains. When a window exceeds its capacity,
the batch is packed again over one window more.

Packing needs no shuffle: each task packs the rows it reads, so a lost task is simply run again.
"""

from __future__ import annotations

import heapq
import os
import sys
import types
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.llm.wordhash import SPACE, WordHasher, map_batches, slices, text_bytes

CAPACITY = 2048
END_TOKEN = 1
PIECES = 1000  # pieces packed together
VOCABULARY = "byte_bpe_50k.json"

# A letter never shares a token with a mark after it, but for the apostrophe of contractions.
LETTER, STOP = np.zeros(256, bool), np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
STOP[list(b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~')] = True


def differencing(sizes: list[int], windows: int) -> tuple[np.ndarray, int]:
    """The window of each size, and the largest window's total."""
    heap, merged = [], []
    for i, size in enumerate(sizes):
        loads = np.zeros(windows, np.int64)
        loads[-1] = size
        heap.append((-int(size if windows > 1 else 0), i, loads, 0))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, left, left_base = heapq.heappop(heap)
        _, b, right, right_base = heapq.heappop(heap)
        loads = left + right[::-1]
        order = np.argsort(loads, kind="stable")
        loads = loads[order]
        least = int(loads[0])
        node = len(sizes) + len(merged)
        merged.append((a, b, order))
        loads -= least
        heapq.heappush(heap, (-int(loads[-1]), node, loads, left_base + right_base + least))
    _, root, loads, base = heap[0]
    places = {root: np.arange(windows)}
    for node in range(len(sizes) + len(merged) - 1, len(sizes) - 1, -1):
        a, b, order = merged[node - len(sizes)]
        mine = places.pop(node)
        at = np.empty(windows, np.int64)
        at[order] = mine
        places[a], places[b] = at, at[::-1]
    return np.array([places[i][-1] for i in range(len(sizes))]), int(loads[-1]) + base


def pack(sizes: list[int], capacity: int) -> np.ndarray:
    """Spread sizes (each at most ``capacity``) over as few near-equal windows as fit."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        place, largest = differencing(sizes, windows)
        if largest <= capacity:
            return place
        windows += 1


class Encoder:
    """Token ids of whole texts, a word at a time.

    The vocabulary's split rule never joins a word to the white space or mark after it, so a
    text's ids are those of its words and marks, each with the white space before it. Each distinct word is encoded
    once per worker; the rest is a table lookup by word hash.
    """

    LIMIT = 1_000_000  # distinct words kept; the table starts afresh beyond that

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.hasher = WordHasher(lower=False)
        self.clear()

    def clear(self):
        self.keys = np.zeros(1 << 16, np.uint64)
        self.where = np.full(1 << 16, -1, np.int64)
        self.starts, self.counts = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)
        self.pool, self.used, self.words = np.zeros(1 << 16, np.uint32), 0, 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each known word, -1 for others (open addressing, all words at once)."""
        found = np.full(len(hashes), -1, np.int64)
        mask = np.uint64(len(self.keys) - 1)
        slot, left = (hashes & mask).astype(np.int64), np.arange(len(hashes))
        while len(left):
            number = self.where[slot]
            hit = (self.keys[slot] == hashes[left]) & (number >= 0)
            found[left[hit]] = number[hit]
            on = (number >= 0) & ~hit
            left, slot = left[on], (slot[on] + 1) & int(mask)
        return found

    def place(self, hashes: np.ndarray, numbers: np.ndarray):
        mask = len(self.keys) - 1
        slot, left = (hashes & np.uint64(mask)).astype(np.int64), np.arange(len(hashes))
        while len(left):
            free = np.flatnonzero(self.where[slot] < 0)
            _, first = np.unique(slot[free], return_index=True)
            won = free[first]
            self.keys[slot[won]], self.where[slot[won]] = hashes[left[won]], numbers[left[won]]
            on = np.ones(len(left), bool)
            on[won] = False
            left, slot = left[on], (slot[on] + 1) & mask

    def learn(self, hashes: np.ndarray, words: list[str]):
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum()))
        if self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(2 * (self.used + len(flat)), np.uint32)])
        self.pool[self.used : self.used + len(flat)] = flat
        numbers = np.arange(self.words, self.words + len(words))
        if numbers[-1] >= len(self.starts):
            more = np.zeros(2 * (self.words + len(words)), np.int64)
            self.starts = np.concatenate([self.starts[: self.words], more])
            self.counts = np.concatenate([self.counts[: self.words], more])
        self.starts[numbers] = self.used + np.cumsum(counts) - counts
        self.counts[numbers] = counts
        self.used += len(flat)
        self.words += len(words)
        if 2 * self.words > len(self.keys):
            known, size = self.where >= 0, 4 * len(self.keys)
            while 2 * self.words > size:
                size *= 2
            old, at = self.keys[known], self.where[known]
            self.keys, self.where = np.zeros(size, np.uint64), np.full(size, -1, np.int64)
            self.place(old, at)
        self.place(hashes, numbers)

    def __call__(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of each text of a column."""
        if self.words > self.LIMIT:
            self.clear()
        raw, at = text_bytes(column)
        if not len(raw):
            return [np.zeros(0, np.uint32)] * len(column)
        # A word reaches from the end of the one before it, so it carries its white space.
        space = SPACE[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[1:-1] = (~space[:-1] & space[1:]) | (LETTER[raw[:-1]] & STOP[raw[1:]])
        edge[at] = True
        cut = np.flatnonzero(edge)
        starts, ends = cut[:-1], cut[1:]
        hashes = self.hasher.spans(raw, starts, ends)
        number = self.find(hashes)
        new = np.flatnonzero(number < 0)
        if len(new):
            fresh, first = np.unique(hashes[new], return_index=True)
            pick, data = new[first], raw.tobytes()
            self.learn(fresh, [data[a:b].decode() for a, b in zip(starts[pick].tolist(), ends[pick].tolist())])
            number[new] = self.find(hashes[new])
        counts = self.counts[number]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.pool[np.repeat(self.starts[number] - total[:-1], counts) + np.arange(total[-1])]
        edges = total[np.searchsorted(starts, at)]
        return [ids[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def _encoder(vocabulary: str) -> Encoder:
    """This worker process's encoder; it outlives single tasks, so words stay known."""
    kept = sys.modules.setdefault("_reelstack_encoders", types.ModuleType("_reelstack_encoders")).__dict__
    key = f"e{hash(vocabulary)}"
    if key not in kept:
        kept[key] = Encoder(vocabulary)
    return kept[key]


SCHEMA = "{id} {type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, id: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece: ``start`` and ``length`` within the document's tokens, its place
    (``sequence_id``, ``offset``) and the token ids as little-endian unsigned 32-bit integers.

    NULL and empty texts are an end token alone. Rows with equal or NULL ids are packed like any
    other. An empty table gives no rows.
    """
    with open(os.path.join(tokenizer_dir, VOCABULARY)) as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    short = max(1, capacity // 4)

    def run(batches):
        encode = _encoder(vocabulary.value)
        base, made = TaskContext.get().partitionId() << 40, 0
        full, waiting = [], []

        def rows(pieces):
            names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            columns = list(zip(*pieces))
            kinds = [id_type] + [pa.int64()] * 5 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        def spread(pieces):
            nonlocal made
            place = pack([p[2] for p in pieces], capacity)
            filled: dict[int, int] = {}
            out = []
            for window, (key, start, length, tokens, ids) in zip(place.tolist(), pieces):
                at = filled.get(window, 0)
                filled[window] = at + length
                out.append((key, start, length, tokens, base + made + window, at, ids))
            made += max(filled) + 1
            return rows(out)

        for batch in slices(batches, "text"):
            id_type = batch.column("id").type
            for key, ids in zip(batch.column("id").to_pylist(), encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(END_TOKEN)).astype("<u4")
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    piece = ids[start : start + capacity].tobytes()
                    full.append((key, start, capacity, len(ids), base + made, 0, piece))
                    made += 1
                for start in range(whole, len(ids), short):
                    piece = ids[start : start + short]
                    waiting.append((key, start, len(piece), len(ids), piece.tobytes()))
                if len(full) >= PIECES:
                    yield rows(full)
                    full = []
                if len(waiting) >= PIECES:
                    yield spread(waiting)
                    waiting = []
        if full:
            yield rows(full)
        if waiting:
            yield spread(waiting)

    rows = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, run, SCHEMA.format(id="id", type=kind)).withColumnRenamed("id", id)


def pack_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into windows of 2048 tokens; one row per piece, with the CRC-32 of its
    ids. The vocabulary is read from the folder that ``TOKENIZER_DIR`` names."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
