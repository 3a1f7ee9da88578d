"""Find benchmark items inside training texts: BM25 retrieval with block-max WAND, then overlap.

The test items form an inverted index whose terms are pairs of neighbouring words: single words of a
test item are too common in texts to tell passages apart. A term's impact on an item is its BM25 weight as a share of
the item's total, so a passage that holds a whole item scores 1 whatever the item's length. Every
passage of every text is a query for all items above a threshold. Postings are kept in blocks with
their largest impact: items are only scored where the block maxima could still reach the threshold,
and most passages end at the first test, the sum of their terms' largest impacts.

Items that are found are verified: enough of the question's and of the answer's word runs must stand
in the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelstack.llm.wordhash import WordHasher, distinct, map_batches, mix, slices, text_bytes

WINDOW = 64  # words in an item's part, and half of a passage
BLOCK = 16  # postings per block
SHARD = 20_000  # items indexed at a time; bounds what each task holds
K1, B = 1.2, 0.75
THRESHOLD = 0.5
OVERLAP = 0.5


def split_item(text: str | None, least: int = 4) -> tuple[str, str]:
    """Question and answer of an item that has only one text: the answer is its last sentence, or as
    many of its last sentences as hold ``least`` words."""
    parts = re.split(r"(?<=[.!?:])\s+", (text or "").strip())
    for cut in range(len(parts) - 1, 0, -1):
        if len(" ".join(parts[cut:]).split()) >= least:
            return " ".join(parts[:cut]), " ".join(parts[cut:])
    return " ".join(parts), ""


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct runs of ``size`` words, or of all words where there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    grams = np.zeros(len(words) - size + 1, np.uint64)
    for j in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[j : j + len(grams)]
    return distinct(grams)


def word_pairs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one; 0 for the last word of a text."""
    pairs = np.zeros(len(hashes), np.uint64)
    pairs[:-1] = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])
    pairs[first[1:][first[1:] > 0] - 1] = 0
    return pairs


def _folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts in lower case, accented letters included."""
    return text_bytes(pc.utf8_lower(texts))


class Index:
    """Inverted index of test items, cut into parts of at most ``WINDOW`` word pairs."""

    def __init__(self, items: list[tuple[object, str, str]]):
        hasher = WordHasher()
        self.ids, self.questions, self.answers, parts, self.item = [], [], [], [], []
        for key, question, answer in items:
            hashes, _, _, first = hasher(*_folded(pa.array([question or "", answer or ""])))
            if len(hashes) < 2:
                continue
            self.questions.append(hashes[: first[1]])
            self.answers.append(hashes[first[1] :])
            terms = word_pairs(hashes, np.array([0, len(hashes)]))[:-1]
            for part in np.array_split(terms, -(-len(terms) // WINDOW)):
                parts.append(part)
                self.item.append(len(self.ids))
            self.ids.append(key)
        every = np.concatenate([distinct(p) for p in parts]) if parts else np.zeros(0, np.uint64)
        self.terms, where, held = np.unique(every, return_inverse=True, return_counts=True)
        idf = np.log1p((len(parts) - held + 0.5) / (held + 0.5))
        mean = np.mean([len(p) for p in parts]) if parts else 1.0
        postings: list[list] = [[] for _ in self.terms]
        at = 0
        for n, part in enumerate(parts):
            _, times = np.unique(part, return_counts=True)
            slot = where[at : at + len(times)]
            at += len(times)
            weight = idf[slot] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(part) / mean))
            for t, w in zip(slot.tolist(), (weight / weight.sum()).tolist()):
                postings[t].append((n, w))
        self.items = [[n for n, _ in p] for p in postings]
        self.weights = [[w for _, w in p] for p in postings]
        self.blocks = [[max(w[i : i + BLOCK]) for i in range(0, len(w), BLOCK)] for w in self.weights]
        self.largest = np.array([max(b) for b in self.blocks], np.float32)
        self.maybe = np.zeros(1 << 16, bool)  # quick test before the binary search
        self.maybe[(self.terms >> np.uint64(48)).astype(np.int64)] = True

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each term, -1 for terms of no item."""
        found = np.full(len(hashes), -1, np.int64)
        some = np.flatnonzero(self.maybe[(hashes >> np.uint64(48)).astype(np.int64)])
        if len(self.terms):
            slot = np.minimum(np.searchsorted(self.terms, hashes[some]), len(self.terms) - 1)
            hit = self.terms[slot] == hashes[some]
            found[some[hit]] = slot[hit]
        return found

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All item parts that score at least ``threshold`` (block-max WAND)."""
        out, floor = [], threshold - 1e-6
        lists = [[self.items[t][0], 0, t] for t in terms]  # next part, position, term
        while lists:
            lists.sort()
            total, pivot = 0.0, -1
            for i, (_, _, t) in enumerate(lists):
                total += float(self.largest[t])
                if total >= floor:
                    pivot = i
                    break
            if pivot < 0:
                return out
            target = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == target:
                pivot += 1
            # Blocks that could hold the target, and the first part after the shortest of them.
            bound, after = 0.0, 1 << 62
            for _, at, t in lists[: pivot + 1]:
                items = self.items[t]
                block = bisect_left(items, target, at) // BLOCK
                if block < len(self.blocks[t]):
                    bound += self.blocks[t][block]
                    end = (block + 1) * BLOCK
                    after = min(after, items[end] if end < len(items) else 1 << 62)
            if bound >= floor:
                score = 0.0
                for _, at, t in lists[: pivot + 1]:
                    at = bisect_left(self.items[t], target, at)
                    if at < len(self.items[t]) and self.items[t][at] == target:
                        score += self.weights[t][at]
                if score >= floor:
                    out.append((target, score))
                after = target + 1
            elif pivot + 1 < len(lists):
                after = min(after, lists[pivot + 1][0])
            after = max(after, target + 1)
            ahead = []
            for n, (part, at, t) in enumerate(lists):
                if n <= pivot:
                    at = bisect_left(self.items[t], after, at)
                    if at == len(self.items[t]):
                        continue
                    part = self.items[t][at]
                ahead.append([part, at, t])
            lists = ahead
        return out

    def overlaps(self, item: int, words: np.ndarray) -> list[float]:
        """Shares of the question's and of the answer's word runs that stand in ``words``."""
        shares = []
        for side in (self.questions[item], self.answers[item]):
            size = 3 if len(side) >= 6 else min(1, len(side))  # few words: one by one
            wanted = runs(side, size)
            here = runs(words, size) if len(words) >= size else words[:0]
            shares.append(float(np.isin(wanted, here).mean()) if size else 1.0)
        return shares

    def find(self, column: pa.Array, hasher: WordHasher):
        """(row, item id, score, question overlap, answer overlap) of all verified items."""
        hashes, _, _, first = hasher(*_folded(column))
        if not len(hashes):
            return
        term = self.lookup(word_pairs(hashes, first))
        hits = np.flatnonzero(term >= 0)
        if not len(hits):
            return
        # Passages of two windows start at every window, so each part lies whole in one of them.
        row = np.searchsorted(first, hits, side="right") - 1
        step = (hits - first[row]) // WINDOW
        passage = (row.astype(np.int64) << 32) | step
        key = np.concatenate([passage, passage[step > 0] - 1])
        pairs = distinct_pairs(key, np.concatenate([term[hits], term[hits][step > 0]]))
        starts = np.flatnonzero(np.concatenate([[True], pairs[0][1:] != pairs[0][:-1]]))
        bound = np.add.reduceat(self.largest[pairs[1]], starts)
        ends = np.append(starts[1:], len(pairs[0]))
        seen: dict[int, dict[int, dict[int, float]]] = {}  # score of each passage per text and item
        for i in np.flatnonzero(bound >= THRESHOLD - 1e-4).tolist():
            text, step = divmod(int(pairs[0][starts[i]]), 1 << 32)
            for part, score in self.search(pairs[1][starts[i] : ends[i]].tolist(), THRESHOLD):
                passages = seen.setdefault(text, {}).setdefault(self.item[part], {})
                passages[step] = max(score, passages.get(step, 0.0))
        for text, items in seen.items():
            a, b = int(first[text]), int(first[text + 1])
            for item, passages in sorted(items.items()):
                # Best passage first: a later one counts if the item is not whole there.
                for score, step in sorted(((s, p) for p, s in passages.items()), reverse=True):
                    # The overlap counts around the passage only, as far as the item can reach.
                    reach = len(self.questions[item]) + len(self.answers[item])
                    shares = self.overlaps(item, hashes[max(a, a + step * WINDOW - reach) : min(b, a + (step + 2) * WINDOW + reach)])
                    if min(shares) >= OVERLAP:
                        yield text, self.ids[item], score, shares[0], shares[1]
                        break


def distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    keep = np.ones(len(a), bool)
    keep[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[keep], b[keep]


def indexes(items: DataFrame, id: str, question: str, answer: str | None) -> list[Index]:
    """Indexes over all items, each of at most ``SHARD`` items. Without an answer column an item's
    last sentence is its answer. Items of fewer than two words match nothing."""
    columns = [F.col(id), F.col(question), F.col(answer) if answer else F.lit(None).cast("string")]
    made, held = [], []
    for row in items.select(*columns).toLocalIterator():
        held.append((row[0], row[1], row[2]) if answer else (row[0], *split_item(row[1])))
        if len(held) == SHARD:
            made.append(Index(held))
            held = []
    return [*made, Index(held)] if held or not made else made


def find_items(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", question: str = "text", answer: str | None = None
) -> DataFrame:
    """One row per text and item that it contains. NULL and empty texts contain nothing."""
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kinds = [rows.schema["id"].dataType.simpleString(), items.schema[item_id].dataType.simpleString()]
    schema = f"id {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, answer_overlap double"
    found, item_type = None, to_arrow_type(items.schema[item_id].dataType)
    for index in indexes(items, item_id, question, answer):

        def run(batches, index=index):
            hasher = WordHasher()
            for batch in slices(batches, "text"):
                hits = list(index.find(batch.column("text"), hasher))
                if hits:
                    at, *rest = zip(*hits)
                    keys = pa.array(rest[0], item_type)
                    columns = [batch.column("id").take(pa.array(at)), keys, *map(pa.array, rest[1:])]
                    names = ["id", "item_id", "score", "question_overlap", "answer_overlap"]
                    yield pa.RecordBatch.from_arrays(columns, names)

        part = map_batches(rows, run, schema)
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id)


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", question: str = "text", answer: str | None = None) -> DataFrame:
    """``docs`` without the rows whose text contains an item; one pass over the texts per index,
    without a shuffle."""
    for index in indexes(items, item_id, question, answer):

        def run(batches, index=index):
            hasher = WordHasher()
            for batch in slices(batches, text):
                clean = np.ones(batch.num_rows, bool)
                clean[[hit[0] for hit in index.find(batch.column(text), hasher)]] = False
                yield batch.filter(pa.array(clean))

        docs = map_batches(docs, run, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its score and overlaps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
