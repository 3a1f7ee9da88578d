"""Vectorised word hashing over Arrow text columns.

Words are runs of non-space bytes (space is ``[\\x20\\x09-\\x0D]``) with A-Z lower-cased. All
words of a slice of rows are hashed at once with numpy, so a worker never loops over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BATCH = 4 << 20  # bytes of a batch that goes to a Python worker
SEGMENT = 1 << 20  # bytes hashed at a time: bounds the temporary arrays
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; NULL counts as empty."""
    column = column.fill_null("") if column.null_count else column
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batches, column: str, limit: int = 2 << 20):
    """Cut record batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, at = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(at, at[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def map_batches(rows: DataFrame, run, schema) -> DataFrame:
    """``mapInArrow`` with batches bounded in bytes for this session: by default Spark bounds only
    their number of rows, and ten thousand long texts would not fit a worker."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH))
    return rows.mapInArrow(run, schema)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values (a plain sort is faster here than ``np.unique``)."""
    x = np.sort(x)
    keep = np.ones(len(x), dtype=bool)
    keep[1:] = x[1:] != x[:-1]
    return x[keep]


def _powers(n: int, base: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


class WordHasher:
    """Hashes words; keeps its power tables between slices."""

    def __init__(self, lower: bool = True):
        self.table = (LOWER if lower else np.arange(256, dtype=np.uint8)).astype(np.uint64) + np.uint64(1)
        self.up = self.down = np.zeros(0, np.uint64)

    def _tables(self, n: int):
        if len(self.up) < n:
            self.up, self.down = _powers(n, BASE), _powers(n, pow(BASE, -1, 1 << 64))
        return self.up, self.down

    def __call__(self, raw: np.ndarray, at: np.ndarray):
        """Hashes, starts and ends of all words, and each row's first word (plus the total)."""
        n = len(raw)
        if n == 0:
            none = np.zeros(0, np.int64)
            return np.zeros(0, np.uint64), none, none, np.zeros(len(at), np.int64)
        word = ~SPACE[raw]
        cut = np.zeros(n + 1, dtype=bool)
        cut[at] = True
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1] | cut[1:n]
        last[:-1] &= ~word[1:] | cut[1:n]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return self.spans(raw, starts, ends), starts, ends, np.searchsorted(starts, at)

    def spans(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``starts``..``ends``, which are in order and disjoint."""
        hashes = np.empty(len(starts), np.uint64)
        a = 0
        while a < len(starts):  # whole ranges up to SEGMENT bytes, or one longer range
            b = max(a + 1, int(np.searchsorted(ends, starts[a] + SEGMENT, side="right")))
            lo, hi = int(starts[a]), int(ends[b - 1])
            up, down = self._tables(hi - lo + 1)
            total = np.zeros(hi - lo + 1, np.uint64)
            np.cumsum(self.table[raw[lo:hi]] * up[: hi - lo], out=total[1:])
            hashes[a:b] = (total[ends[a:b] - lo] - total[starts[a:b] - lo]) * down[starts[a:b] - lo]
            a = b
        return mix(hashes)


def shingle_sets(hashes: np.ndarray, firsts: np.ndarray, k: int):
    """For each row its sorted distinct ``k``-word shingles; a shorter row is one shingle."""
    n = max(0, len(hashes) - k + 1)
    grams = np.zeros(n, np.uint64)
    for j in range(k):
        grams = grams * np.uint64(BASE) + hashes[j : j + n]
    grams = mix(grams)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= k:
            yield distinct(grams[a : b - k + 1])
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for h in hashes[a:b]:
                    whole = whole * np.uint64(BASE) + h
            yield mix(np.array([whole], np.uint64))
        else:
            yield hashes[:0]
