"""Licence notices against a word-by-word search. All texts are made up for the test."""

import random
import re

from reelstack.llm.licences import LINES, find_notices

WORDS = r"[0-9a-z\x80-\U0010ffff]+"


def test_places_equal_a_plain_search(spark):
    rng = random.Random(3)
    vocabulary = sorted({w for _, line in LINES for w in line.split()}) + ["été", "x"]
    texts = []
    for _ in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(LINES)[1].upper().replace(" ", rng.choice([" ", ", ", "-\n"])))
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in find_notices(rows).collect()}
    found = 0
    for i, text in enumerate(texts):
        words = re.findall(WORDS, text.lower())
        want = set()
        for label, line in LINES:
            line = line.split()
            want |= {(label, at) for at in range(len(words)) if words[at : at + len(line)] == line}
        found += len(want)
        assert got[i].n_words == len(words)
        assert {(p.label, p.start) for p in got[i].places} == want
    assert found > 300


def test_a_notice_needs_all_its_key_phrases_near_each_other(spark):
    start, end = "Permission is hereby granted, free of charge, ", "to deal in the Software without restriction"
    middle = "to any person obtaining a copy of this software and associated documentation files (the Software), "
    texts = [start + middle + end, start + "to any nice person" + middle[13:] + end, start + middle, end + " " + start, start + "x " * 200 + end]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.places for r in find_notices(rows).collect()}
    assert [[p.label for p in got[i]] for i in range(5)] == [["mit"], ["mit"], [], [], []]
    assert got[0][0].score == 1.0 and got[1][0].score < 1.0


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "under the MIT License"), (3, "... ---"), (3, "CC BY-NC"), (4, "gnu " * 30000)]
    got = [(r.doc_id, r.n_words, len(r.places)) for r in find_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()]
    assert sorted(got, key=str) == sorted([(1, 0, 0), (2, 0, 0), (None, 4, 1), (3, 0, 0), (3, 3, 1), (4, 30000, 0)], key=str)
    assert find_notices(spark.createDataFrame([], "doc_id int, text string")).count() == 0
