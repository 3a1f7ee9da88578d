"""Quality classifier: naive Bayes support vectors over n-gram indicators.

A text's features say which byte trigrams and words occur in it. Each feature is scaled by the
logarithm of how much likelier it is in good texts than in bad ones, and a linear hinge-loss
model on the scaled features is fitted by dual coordinate descent. The margin is turned into a
probability on labelled texts that the fit has not seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from reelstack.llm.wordhash import WordHasher, distinct, map_batches, slices, text_bytes

BITS = 17  # each kind of feature has 2**BITS slots
SAMPLE = 6000  # most labelled texts a fit uses
THRESHOLD = 0.3


def features(column: pa.Array, hasher: WordHasher) -> list[np.ndarray]:
    """Sorted distinct feature slots of each text; empty for an empty text."""
    raw, at = text_bytes(column)
    hashes, _, _, first = hasher(raw, at)
    words = (hashes >> np.uint64(64 - BITS)).astype(np.uint32) | np.uint32(1 << BITS)
    b = raw.astype(np.uint32)
    grams = np.zeros(len(b), np.uint32)
    if len(b) > 2:
        grams[:-2] = ((b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]) * np.uint32(2654435761)
    grams >>= np.uint32(32 - BITS)
    return [
        distinct(np.concatenate([grams[a : max(a, z - 2)], words[f:g]]))
        for a, z, f, g in zip(at[:-1].tolist(), at[1:].tolist(), first[:-1].tolist(), first[1:].tolist())
    ]


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Weight per feature slot (the ratio folded in) and bias; ``labels`` are +1 or -1."""
    size = 2 << BITS
    good, bad = np.ones(size), np.ones(size)
    for row, y in zip(rows, labels):
        (good if y > 0 else bad)[row] += 1
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    scaled = [_unit(ratio[row]) for row in rows]
    weight, bias, alpha = np.zeros(size), 0.0, np.zeros(len(rows))
    # The rarer class costs as much in total as the commoner one.
    share = np.array([np.mean(labels == y) for y in labels])
    cap = cost * 0.5 / share
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)).tolist():
            row, x, y = rows[i], scaled[i], labels[i]
            slope = y * (float(weight[row] @ x) + bias) - 1.0
            new = min(max(alpha[i] - slope / 2.0, 0.0), cap[i])  # |x|^2 + 1 for the bias is 2
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weight[row] += step * x
                bias += step
                alpha[i] = new
    return np.stack([weight, ratio]), bias


def _unit(x: np.ndarray) -> np.ndarray:
    return x / max(float(np.sqrt(x @ x)), 1e-9)


def margins(rows: list[np.ndarray], model: np.ndarray, bias: float) -> np.ndarray:
    return np.array([float(model[0][r] @ _unit(model[1][r])) + bias for r in rows])


def calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into chances (Newton steps)."""
    a, b = 1.0, 0.0
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        gap, w = p - target, p * (1 - p) + 1e-6
        haa, hab, hbb = (w * margin * margin).sum() + 1e-3, (w * margin).sum(), w.sum()
        ga, gb = (gap * margin).sum() + 1e-3 * a, gap.sum()
        det = haa * hbb - hab * hab
        a, b = a - (hbb * ga - hab * gb) / det, b - (haa * gb - hab * ga) / det
    return a, b


class QualityModel:
    def __init__(self, model: np.ndarray, bias: float, slope: float, shift: float):
        self.model, self.bias, self.slope, self.shift = model.astype(np.float32), bias, slope, shift

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        z = self.slope * margins(rows, self.model, self.bias) + self.shift
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE
) -> QualityModel:
    """Fit on at most ``sample`` labelled texts, those with the smallest id hash. Rows with a NULL
    label or id are not used; without examples of both classes every text scores alike."""
    spark = docs.sparkSession
    chosen = labels.where(F.col(label).isin(0, 1)).select(F.col(id).alias("id"), F.col(label).cast("int").alias("y"))
    chosen = chosen.dropna().orderBy(F.xxhash64("id"), "id").limit(sample)
    # At most ``sample`` rows of two numbers, whatever the tables' size.
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def run(batches):
        hasher = WordHasher()
        for batch in slices(batches, "text"):
            rows = [r.tobytes() for r in features(batch.column("text"), hasher)]
            columns = [batch.column("id").cast(pa.string()), batch.column("y"), pa.array(rows, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "y", "row"])

    found = map_batches(texts, run, "id string, y int, row binary").toArrow().sort_by("id")
    rows = [np.frombuffer(r, np.uint32) for r in found.column("row").to_pylist()]
    y = np.array(found.column("y").to_pylist(), dtype=np.int64) * 2 - 1
    if len(set(y.tolist())) < 2:
        return QualityModel(np.zeros((2, 2 << BITS)), 0.0, 0.0, 0.0 if not len(y) else 3.0 * float(y[0]))
    held = np.arange(len(rows)) % 4 == 0
    if len(set(y[~held].tolist())) < 2 or len(set(y[held].tolist())) < 2:
        held[:] = False
    kept = np.flatnonzero(~held)
    model, bias = fit([rows[i] for i in kept], y[kept])
    tested = np.flatnonzero(held) if held.any() else kept
    slope, shift = calibrate(margins([rows[i] for i in tested], model, bias), y[tested] > 0)
    return QualityModel(model, bias, slope, shift)


def score_documents(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``, the chance that a text is good; NULL counts as empty. A
    column that already has this name is replaced."""
    docs = docs.drop(score)

    def run(batches):
        hasher = WordHasher()
        for batch in slices(batches, text):
            chance = model.score(features(batch.column(text), hasher))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, score])

    return map_batches(docs, run, StructType([*docs.schema.fields]).add(score, DoubleType()))


def fold(id: Column, folds: int) -> Column:
    return F.crc32(id.cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document. A fifth of the ids, by their CRC-32, is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    scored = score_documents(docs, train(docs, labels))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
