"""Language identification with spans for mixed-language text.

Every word is scored under every learned language by the byte trigrams it covers. The word's
script first narrows the candidates to languages that are written in it. The labels of a text are
the best path through its words (Viterbi), where changing language costs a fixed penalty, so a
single odd word does not break a span.

Most texts are in one language throughout. A text needs no path search when no stretch of it
favours another language by more than half the cost of a switch: a path through several other
languages pays at least half a switch for each. That is checked for all texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.llm.quality import fold
from reelstack.llm.wordhash import LOWER, WordHasher, map_batches, slices, text_bytes

BITS = 16
SAMPLE = 2000  # expected number of texts a fit uses per language
SWITCH = 15.0  # cost of changing language, in log-likelihood

# Script of a character by the first byte of its UTF-8 form: the blocks' lead bytes.
SCRIPTS = {"latin": (0xC3, 0xCA), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7),
           "arabic": (0xD8, 0xDB), "indic": (0xE0, 0xE0), "cjk": (0xE3, 0xE9), "hangul": (0xEA, 0xED)}
SCRIPT = np.zeros(256, np.uint8)
SCRIPT[65:91] = SCRIPT[97:123] = 1
for _i, (_a, _b) in enumerate(SCRIPTS.values()):
    SCRIPT[_a : _b + 1] = _i + 1


def trigrams(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Slot of the trigram around each byte, letters in lower case, other ASCII as one class. Texts
    start at ``at``; no trigram reaches into another text."""
    low = LOWER[raw].astype(np.uint32)
    low[(low < 128) & ((low < 97) | (low > 122))] = 32
    before, after = np.roll(low, 1), np.roll(low, -1)
    filled = at[1:] > at[:-1]
    before[at[:-1][filled]] = after[at[1:][filled] - 1] = 32
    code = (before << np.uint32(16)) | (low << np.uint32(8)) | after
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BITS)


class LanguageModel:
    """Log-likelihood of each trigram slot per language, and the scripts each is written in."""

    def __init__(self, counts: dict[str, np.ndarray], scripts: dict[str, np.ndarray]):
        self.names = sorted(counts)
        table = np.stack([np.log((counts[n] + 0.5) / (counts[n].sum() + 0.5 * (1 << BITS))) for n in self.names], 1)
        self.table = (table - table.mean(1, keepdims=True)).astype(np.float32)
        share = np.stack([scripts[n] / max(1, scripts[n].sum()) for n in self.names], 1)
        self.written = share >= 0.01
        self.written[~self.written.any(1)] = True  # an unknown script rules nothing out
        self.written[0] = True


def word_scores(
    model: LanguageModel, raw: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Score of each word under each language."""
    script = SCRIPT[raw]
    slots = trigrams(raw, at)
    edges = np.stack([starts, ends], 1).ravel()
    last = edges[-1] == len(raw)
    total = np.empty((len(starts), len(model.names)), np.float32)
    for j in range(len(model.names)):
        total[:, j] = np.add.reduceat(model.table[slots, j], edges[:-1] if last else edges)[::2]
    kind = np.maximum.reduceat(script, edges[:-1] if last else edges)[::2]
    return np.where(model.written[kind], total, total.min(1, keepdims=True) - 2 * SWITCH)


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Language of each word on the best path."""
    n, k = scores.shape
    back = np.empty((n, k), np.int32)
    best = scores[0].astype(float)
    own = np.arange(k)
    for i in range(1, n):
        top = int(best.argmax())
        moved = best[top] - switch
        stay = best >= moved
        back[i] = np.where(stay, own, top)
        best = np.where(stay, best, moved) + scores[i]
    path = np.empty(n, np.int32)
    path[-1] = int(best.argmax())
    for i in range(n - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def label(model: LanguageModel, column: pa.Array, hasher: WordHasher):
    """For each text: language, score, and spans as (first word, end word, language)."""
    raw, at = text_bytes(column)
    _, starts, ends, first = hasher(raw, at)
    n, k = len(at) - 1, len(model.names)
    letters = np.concatenate([[0], np.cumsum(((raw >= 65) & (raw <= 90)) | ((raw >= 97) & (raw <= 122)))])
    ascii_letters = letters[at[1:]] > letters[at[:-1]]
    if not len(starts) or not k:
        return [("und", 0.0, [])] * n
    scores = word_scores(model, raw, at, starts, ends)
    sums = np.concatenate([np.zeros((1, k)), np.cumsum(scores, 0, dtype=np.float64)])
    totals = sums[first[1:]] - sums[first[:-1]]
    top = totals.argmax(1)
    # Largest advantage of any other language over a stretch of each text. Texts are set apart by a
    # step larger than any sum, so one running minimum serves all of them.
    doc = np.repeat(np.arange(n), first[1:] - first[:-1])
    apart = 2 * (np.abs(scores).max(1).sum() + 1.0)
    steady = np.ones(n, bool)
    for j in range(k):
        lead = np.cumsum(scores[:, j] - scores[np.arange(len(doc)), top[doc]], dtype=np.float64) - doc * apart
        before = np.concatenate([[0.0], lead[:-1]])
        fresh = np.zeros(len(doc), bool)
        fresh[first[:-1][first[1:] > first[:-1]]] = True
        before[fresh] -= np.where(np.flatnonzero(fresh) > 0, apart * np.diff(np.concatenate([[0], doc[fresh]])), 0)
        gain = lead - np.minimum.accumulate(before)
        steady[doc[gain > SWITCH / 2]] = False
    out = []
    for i in range(n):
        a, b = int(first[i]), int(first[i + 1])
        text = None if ascii_letters[i] else column[i].as_py()
        if a == b or not (ascii_letters[i] or any(map(str.isalpha, text or ""))):
            out.append(("und", 0.0, []))
            continue
        chance = np.exp(totals[i] - totals[i].max())
        if steady[i]:
            name = int(top[i])
            out.append((model.names[name], float(chance[name] / chance.sum()), [(0, b - a, model.names[name])]))
            continue
        path = best_path(scores[a:b])
        turns = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), b - a]
        spans = [(s, e, model.names[path[s]]) for s, e in zip(turns[:-1], turns[1:])]
        size = np.bincount(path, (ends - starts)[a:b], k)
        name = int(size.argmax())
        out.append((model.names[name], float(size[name] / size.sum()), spans))
    return out


def train(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn from about ``sample`` texts of each language, drawn by text hash. Rows with a NULL
    language or text are not used."""
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    share = {r["lang"]: min(1.0, sample / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel({"und": np.zeros(1 << BITS)}, {"und": np.zeros(len(SCRIPTS) + 1)})
    odds = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.get(F.array(F.element_at(odds, F.col("lang"))), F.lit(0)) * 1_000_000

    def run(batches):
        counts, scripts = {}, {}
        for batch in slices(batches, "text"):
            raw, at = text_bytes(batch.column("text"))
            for name, a, b in zip(batch.column("lang").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                if name not in counts:
                    counts[name], scripts[name] = np.zeros(1 << BITS, np.int64), np.zeros(len(SCRIPTS) + 1, np.int64)
                counts[name] += np.bincount(trigrams(raw[a:b], np.array([0, b - a])), minlength=1 << BITS)
                found = np.bincount(SCRIPT[raw[a:b]], minlength=len(SCRIPTS) + 1)
                found[0] = 0
                scripts[name] += found
        if counts:
            columns = [list(counts), [c.tobytes() for c in counts.values()], [s.tobytes() for s in scripts.values()]]
            kinds = [pa.string(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["lang", "counts", "scripts"])

    # The sample has a fixed size, so a few tasks count it and their tables fit the driver.
    found = map_batches(rows.where(drawn).repartition(4), run, "lang string, counts binary, scripts binary")
    counts, scripts = {}, {}
    for r in found.toLocalIterator():
        counts[r["lang"]] = counts.get(r["lang"], 0) + np.frombuffer(r["counts"], np.int64)
        scripts[r["lang"]] = scripts.get(r["lang"], 0) + np.frombuffer(r["scripts"], np.int64)
    return LanguageModel(counts, scripts)


def identify(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang_pred``, ``score`` and ``spans`` of words per text. A text that is NULL or has
    no letter is ``und`` with score 0 and no spans."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def run(batches):
        hasher = WordHasher()
        for batch in slices(batches, "text"):
            names, scores, spans = zip(*label(model, batch.column("text"), hasher))
            spans = [[{"start": a, "end": b, "lang": n} for a, b, n in s] for s in spans]
            columns = [batch.column("id"), pa.array(names), pa.array(scores, pa.float64()), pa.array(spans, span)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
    return map_batches(rows, run, schema).withColumnRenamed("id", id)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document. A third of the ids, by their CRC-32, is held out of
    training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held = fold(F.col("doc_id"), 3) == 1
    found = identify(docs, train(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "spans")
