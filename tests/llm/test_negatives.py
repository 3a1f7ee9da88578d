"""Hard negatives against scoring every pair."""

import numpy as np
import pytest

from reelstack.llm import negatives

SCHEMA = "id bigint, label int, vector array<bigint>, anchor boolean"


def every_pair(rows, k, n):
    """The same result from the scores of all pairs."""
    out = set()
    for a in (r for r in rows if r[3]):
        score = {r[0]: sum(x * y for x, y in zip(r[2], a[2])) for r in rows}
        best = sorted(rows, key=lambda r: (-score[r[0]], r[0]))
        for p in [r for r in best if r[1] == a[1] and r[0] != a[0]][:k]:
            s = score[p[0]]
            fits = [r for r in best if r[1] != a[1] and 30 * s <= 100 * score[r[0]] <= 90 * s][:n]
            out |= {(a[0], p[0], rank, r[0], s, score[r[0]]) for rank, r in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("size,block", [(8, 4096), (70, 7)])
def test_equals_scoring_every_pair(spark, monkeypatch, size, block):
    monkeypatch.setattr(negatives, "ANCHORS", block)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-40, 60, (400, size)).tolist()
    vectors[30:60] = [vectors[30]] * 30  # repeated vectors tie
    rows = [(i, i % 3, v, i % 20 == 0) for i, v in enumerate(vectors)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), 4, 6).collect()
    assert len(got) == len(set(got)) > 100
    assert {tuple(r) for r in got} == every_pair(rows, 4, 6)


def test_bounds_hold_the_scores():
    rows = np.random.default_rng(2).integers(-300, 300, (200, 64))
    rows[0] = 0
    low, high = negatives.Anchors(rows[:20].astype(float)).bounds(*negatives.encode(rows.astype(float)), np.linalg.norm(rows, axis=1))
    scores = rows @ rows[:20].T
    assert ((low <= scores) & (scores <= high)).all()


def test_odd_rows(spark):
    rows = [
        (1, 0, [10, 0], True),
        (2, 0, [10], False),  # filled up with a zero
        (3, 1, [5, 5], False),
        (3, 1, [5, 5], False),
        (4, None, [6, 0], False),
        (None, 1, [6, 0], False),
        (5, 1, None, False),
        (6, 1, [6, None], False),
        (7, 1, [], True),
    ]
    got = [tuple(r) for r in negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert (1, 2, 1, 3, 100, 50) in got and {r[3] for r in got if r[0] == 1} == {3}
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
