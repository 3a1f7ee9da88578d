"""Licence notices in texts, found by a positional index of rare words.

A notice is known by its key phrases. Each phrase is listed in the index under its rarest words, those
with the highest inverse document frequency over all texts, with their positions in it. A text's words
are looked up there; two rare words of a phrase that stand the same distance apart as in the phrase
give a place, and the phrase is compared word by word. A notice is reported where all its key phrases
stand in order, about as far apart as in the notice. Every place of a phrase is found, because each
of its words has to stand there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.llm.wordhash import WordHasher, map_batches, slices, text_bytes

# Notices (label, words, key phrases). A notice of one line is its own key phrase.
LINES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("gpl", "gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("mpl-2", "mozilla public license v 2"),
    ("public-domain", "released into the public domain"),
    ("all-rights-reserved", "all rights reserved"),
]
PARAGRAPHS = [
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction",
        ["permission is hereby granted free of charge", "deal in the software without restriction"],
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ["permission to use copy modify", "for any purpose with or without fee is hereby granted"],
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
        ["redistribution and use in source and binary forms", "permitted provided that the following conditions are met"],
    ),
]
NOTICES = [(label, line, [line]) for label, line in LINES] + PARAGRAPHS
SHIFT = 8  # words that may be missing or added between two key phrases

# Bytes that words are made of: digits, letters and everything beyond ASCII.
WORD = np.zeros(256, dtype=bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True

PLACES = "places array<struct<label: string, notice: string, start: bigint, score: double>>"


def _words(hasher: WordHasher, column: pa.Array):
    """Hashes of all words, and each row's first word."""
    raw, at = text_bytes(column)
    hashes, _, _, first = hasher(np.where(WORD[raw], raw, np.uint8(32)), at)
    return hashes, first


def _known(hashes: np.ndarray, vocabulary: np.ndarray):
    """Places of the words that notices use, and which these are."""
    token = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    place = np.flatnonzero(vocabulary[token] == hashes)
    return place, token[place]


def _hashes(text: str) -> np.ndarray:
    return _words(WordHasher(), pa.array([text]))[0]


def document_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many texts each word of the notices stands."""

    def run(batches):
        hasher, counts = WordHasher(), np.zeros(len(vocabulary), np.int64)
        for batch in slices(batches, "text"):
            hashes, first = _words(hasher, batch.column("text"))
            place, token = _known(hashes, vocabulary)
            row = np.searchsorted(first, place, side="right")
            counts += np.bincount(np.unique(row * len(vocabulary) + token) % len(vocabulary), minlength=len(vocabulary))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])

    parts = map_batches(docs.select("text"), run, "token bigint, n bigint")
    counts = np.zeros(len(vocabulary), np.int64)
    for token, n in parts.groupBy("token").agg(F.sum("n")).collect():
        counts[token] = n
    return counts


class Phrase:
    """A key phrase with the two rarest of its words."""

    def __init__(self, text: str, vocabulary: np.ndarray, counts: np.ndarray):
        self.hashes = _hashes(text)
        tokens = np.searchsorted(vocabulary, self.hashes)
        self.rare = [(tokens[i], i) for i in np.argsort(counts[tokens], kind="stable")[:2]]

    def starts(self, hashes, first, postings) -> np.ndarray:
        """Where the phrase stands, by word number over all rows."""
        found = None
        for token, at in self.rare:
            here = postings(token) - at
            found = here if found is None else np.intersect1d(found, here, assume_unique=True)
        row = np.searchsorted(first, found, side="right")
        found = found[(found >= 0) & (row < len(first))]
        found = found[found + len(self.hashes) <= first[np.searchsorted(first, found, side="right")]]
        for i, word in enumerate(self.hashes):
            found = found[hashes[found + i] == word]
        return found


class Notice:
    def __init__(self, label: str, text: str, keys: list[str], vocabulary: np.ndarray, counts: np.ndarray):
        self.label, self.text, self.hashes = label, text, _hashes(text)
        self.keys = [(Phrase(k, vocabulary, counts), len(_hashes(text[: text.index(k)]))) for k in keys]

    def places(self, hashes, first, postings) -> tuple[np.ndarray, np.ndarray]:
        """Where the notice starts, and the share of its words that stand in their place."""
        begin, offset = self.keys[0]
        starts = begin.starts(hashes, first, postings)
        for phrase, at in self.keys[1:]:
            if not len(starts):
                break
            others = np.append(phrase.starts(hashes, first, postings), 1 << 62)
            lowest = starts + at - offset - SHIFT
            other = others[np.searchsorted(others, lowest)]
            same_row = np.searchsorted(first, other, side="right") == np.searchsorted(first, starts, side="right")
            starts = starts[(other <= lowest + 2 * SHIFT) & same_row]
        starts = starts - offset
        end = first[np.searchsorted(first, starts + offset, side="right")]
        equal = np.zeros(len(starts))
        for i, word in enumerate(self.hashes):
            at = starts + i
            equal += (at >= 0) & (at < end) & (hashes[np.clip(at, 0, len(hashes) - 1)] == word)
        return np.maximum(starts, first[np.searchsorted(first, starts + offset, side="right") - 1]), equal / len(self.hashes)


def find_notices(docs: DataFrame, id: str = "doc_id", text: str = "text", notices=NOTICES) -> DataFrame:
    """``id``, ``n_words`` and ``places``: each place of a notice with its label, its first word's number
    in the text (from 0) and ``score``, the share of the notice's words that stand where they should.

    Words are runs of letters, digits and characters beyond ASCII; A-Z and a-z are the same. One row comes
    back for each row, also where the id is NULL or repeated. NULL and empty texts have no words.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    vocabulary = np.unique(np.concatenate([_hashes(words) for _, words, _ in notices]))
    counts = document_counts(docs, vocabulary)
    index = [Notice(*notice, vocabulary, counts) for notice in notices]

    def run(batches):
        hasher = WordHasher()
        for batch in slices(batches, "text"):
            hashes, first = _words(hasher, batch.column("text"))
            place, token = _known(hashes, vocabulary)
            order = np.argsort(token, kind="stable")
            place, edges = place[order], np.searchsorted(token[order], np.arange(len(vocabulary) + 1))
            found = []
            for number, notice in enumerate(index):
                starts, scores = notice.places(hashes, first, lambda t: place[edges[t] : edges[t + 1]])
                found.append((starts, np.full(len(starts), number), scores))
            starts, number, scores = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((number, starts))
            starts, number, scores = starts[order], number[order], scores[order]
            row = np.searchsorted(first, starts, side="right") - 1
            fields = [
                pa.array([index[i].label for i in number], pa.string()),
                pa.array([index[i].text for i in number], pa.string()),
                pa.array(starts - first[row], pa.int64()),
                pa.array(scores, pa.float64()),
            ]
            places = pa.StructArray.from_arrays(fields, ["label", "notice", "start", "score"])
            edges = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            columns = [batch.column("id"), pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(edges, places)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "places"])

    kind = docs.schema["id"].dataType.simpleString()
    return map_batches(docs, run, f"id {kind}, n_words bigint, {PLACES}").withColumnRenamed("id", id)


# Lines that decide whether a text may be used; reports count their places.
BASE_LINES = [line for _, line in LINES[:3]]


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels of every document, and where it names one of the three commonest licences."""
    rows = find_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.filter("places", lambda p: p["notice"].isin(BASE_LINES))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform("base", lambda p: p["start"])
    return rows.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )
