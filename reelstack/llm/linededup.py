"""Delete runs of lines that an earlier text already holds, found by winnowing.

A gram is the shortest stretch of lines from a given line on that has ``NOISE`` words. Of the grams
inside each stretch of ``SURE`` words the one with the least hash is a fingerprint. So any repeated
run of ``SURE`` words shares a fingerprint with its source, and no match is shorter than ``NOISE``.

Each fingerprint is joined with its first position in the corpus only, so a passage that a third of
all texts repeats costs one row per repeat. A match is then extended line by line in both
directions: every fingerprint carries the hashes of the lines around it, as far as the next one can
be. Lines are compared without the white space around them, and blank lines are passed over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.llm.wordhash import WordHasher, map_batches, mix, slices, text_bytes
from reelstack.session import cut_lineage

NOISE = 40  # no repeat of fewer words is deleted
SURE = 50  # every repeat of this many words in whole lines is found


def fingerprint_lines(column: pa.Array, hasher: WordHasher):
    """Per fingerprint: row, gram hash, first and last line number, and hashes and numbers of the
    lines before (nearest first) and after."""
    raw, at = text_bytes(column)
    _, starts, ends, first = hasher(raw, at)
    if not len(starts):
        return
    # A line starts at each word that has a line break, or a text's start, before it.
    breaks = np.concatenate([[0], np.cumsum(raw == 10)])
    row_of_word = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
    number = breaks[starts] - breaks[at[row_of_word]]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (number[1:] != number[:-1]) | (row_of_word[1:] != row_of_word[:-1])
    head = np.flatnonzero(fresh)
    tail = np.append(head[1:], len(starts)) - 1
    line_hash = hasher.spans(raw, starts[head], ends[tail])
    row, number = row_of_word[head], number[head]
    count = len(head)
    words = np.append(head, len(starts))  # words before each line
    stop = np.searchsorted(row, row, side="right")  # end of the line's text
    short = np.searchsorted(words, words[:-1] + NOISE)  # end of the gram from each line
    long = np.searchsorted(words, words[:-1] + SURE)
    sums = np.zeros(count + 1, np.uint64)
    up, down = hasher._tables(count + 1)
    np.cumsum(line_hash * up[:count], out=sums[1:])
    end = np.minimum(short, count)
    gram = mix((sums[end] - sums[:-1]) * down[:count] + (end - np.arange(count)).astype(np.uint64))
    # In each long stretch, the gram with the least hash among those that end inside it.
    whole = long <= stop
    reach = np.searchsorted(short, np.minimum(long, count), side="right") - 1
    best = np.arange(count)
    for ahead in range(1, int((reach - np.arange(count))[whole].max(initial=0)) + 1):
        other = np.minimum(np.arange(count) + ahead, count - 1)
        better = (np.arange(count) + ahead <= reach) & (gram[other] <= gram[best])
        best = np.where(better, other, best)
    chosen = np.zeros(count, bool)
    chosen[best[whole]] = True
    begin = np.searchsorted(row, row)
    signed = line_hash.astype(np.int64).tolist()
    numbers = number.tolist()
    picked = np.flatnonzero(chosen)
    # A run goes on for fewer than SURE words beyond its outermost fingerprint.
    low = np.maximum(begin, np.searchsorted(words, words[:-1] - SURE, side="right") - 1)
    high = np.minimum(stop, np.searchsorted(words, words[np.minimum(short, count)] + SURE))
    for i in picked.tolist():
        a, b, c, d = int(low[i]), i, int(short[i]), int(high[i])
        before, after = slice(a, b), slice(c, d)
        yield (int(row[i]), int(gram[i].astype(np.int64)), numbers[i], numbers[c - 1],
               signed[before][::-1], numbers[before][::-1], signed[after], numbers[after])


FINGERPRINT = (
    "id {type}, gram bigint, first int, last int, before array<bigint>, before_at array<int>, "
    "after array<bigint>, after_at array<int>"
)


def fingerprints(docs: DataFrame, id: str, text: str) -> DataFrame:
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")

    def run(batches):
        hasher = WordHasher(lower=False)
        for batch in slices(batches, "text"):
            found = list(fingerprint_lines(batch.column("text"), hasher))
            if found:
                at, *rest = zip(*found)
                longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
                kinds = [pa.int64(), pa.int32(), pa.int32(), longs, ints, longs, ints]
                columns = [batch.column("id").take(pa.array(at)), *[pa.array(c, k) for c, k in zip(rest, kinds)]]
                names = ["id", "gram", "first", "last", "before", "before_at", "after", "after_at"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return map_batches(rows, run, FINGERPRINT.format(type=rows.schema["id"].dataType.simpleString()))


def _shared(a: str, b: str) -> Column:
    """How many elements two arrays have in common from their start on."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size(same)).cast("int")


def repeated_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``runs``: the ranges of line numbers that repeat an earlier run, for each text
    with any. Earlier means a smaller id, or the same text further up."""
    marks = cut_lineage(fingerprints(docs, id, text))  # read twice: for the sources and for their repeats
    place = F.struct("id", "first", "last", "before", "after")
    source = marks.groupBy("gram").agg(F.min(place).alias("source"), F.count(F.lit(1)).alias("n")).where("n > 1")
    source = source.select(
        "gram",
        F.col("source.id").alias("source_id"),
        F.col("source.first").alias("source_first"),
        F.col("source.last").alias("source_last"),
        F.col("source.before").alias("source_before"),
        F.col("source.after").alias("source_after"),
    )
    later = marks.join(source, "gram").where("id != source_id OR first != source_first")
    up, down = _shared("before", "source_before"), _shared("after", "source_after")
    # Within one text a run goes back only as far as the end of its own source.
    behind = F.size(F.filter("before_at", lambda line: line > F.col("source_last")))
    up = F.when(F.col("id") == F.col("source_id"), F.least(up, behind)).otherwise(up)
    run = F.struct(
        F.when(up > 0, F.get("before_at", up - 1)).otherwise(F.col("first")).alias("first"),
        F.when(down > 0, F.get("after_at", down - 1)).otherwise(F.col("last")).alias("last"),
    )
    return later.select("id", run.alias("run")).groupBy("id").agg(F.collect_set("run").alias("runs"))


def remove_repeated_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later repeated runs deleted from their texts, and ``removed_lines``.

    No row is dropped: a text that is wholly repeated becomes empty. NULL texts stay NULL, and rows
    with a NULL id stay as they are. Ids are taken to be unique.
    """
    docs = docs.drop("removed_lines")
    spare = "_" + max(docs.columns, key=len)  # starts names that no column has
    key, runs, left = (spare + name for name in ("id", "runs", "kept"))
    found = repeated_runs(docs, id, text).select(F.col("id").alias(key), F.col("runs").alias(runs))
    joined = docs.join(found, F.col(id) == F.col(key), "left").drop(key)
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists(runs, lambda r: i.between(r["first"], r["last"])))
    joined = joined.withColumn(left, F.when(F.col(runs).isNotNull(), kept))
    return joined.withColumns(
        {
            text: F.when(F.col(runs).isNull(), F.col(text)).otherwise(F.array_join(left, "\n")),
            "removed_lines": F.when(F.col(runs).isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(left)),
        }
    ).drop(runs, left)


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the runs of lines that earlier documents hold."""
    return remove_repeated_runs(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
