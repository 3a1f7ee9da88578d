"""Groups of linked documents and near fingerprints, against a plain search."""

import random

import numpy as np
import pytest

from reelstack.llm import jaccard
from reelstack.llm.components import components


def plain_groups(nodes, links):
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("kind", ["chain", "star", "random", "none"])
def test_components(spark, kind):
    rng = random.Random(6)
    links = {
        "chain": [(i, i + 1) for i in range(300)],
        "star": [(7, i) for i in range(300)],
        "random": [(rng.randrange(500), rng.randrange(500)) for _ in range(260)],
        "none": [],
    }[kind]
    got = {r.node: r.component_id for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    links = [(a, b) for a, b in links if a != b]
    assert got == plain_groups({n for link in links for n in link}, links)


def test_documents_with_equal_prefix_and_size(spark):
    """Different texts that share their rare shingles and their size are one group, but only link if they are alike."""
    run = lambda name, n: [f"{name}{i}" for i in range(n)]
    common = {name: run(name, 60) for name in "abc"}
    common["d"] = common["a"][:57] + ["other"] * 3  # nearly the same as "a"
    texts = [run("rare", 24) + common[name] for name in "abcd"]
    # Longer texts repeat all but the rare words, so these are common to more documents.
    texts += [run("rare", 24)[-4:] + common[name] + run(f"tail{name}{i}", 200) for name in "abcd" for i in range(5)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id bigint, text string")
    forms = {r.id: (r.form, r.digest) for r in jaccard.shingle_prefixes(docs, 5, 80, 100).collect()}
    assert len({forms[i][0] for i in (0, 1, 2)}) == 1 and len({forms[i][1] for i in range(4)}) == 4

    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in texts]
    links = [(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    assert (0, 3) in links and (0, 1) not in links
    got = {r.id: r.component_id for r in jaccard.near_duplicates(docs, "id").collect()}
    assert got == plain_groups(range(len(texts)), links)
