"""Reject hotspots against trying all combinations."""

import pytest

from collections import Counter
from itertools import combinations

from reelstack.operators import hotspots as H
from reelstack.sources.tables import Bronze


def trying_all(rows, names, least, factor):
    total, bad = len(rows), sum(r["rejected"] for r in rows)
    hot = {}
    for size in range(1, len(names) + 1):
        for used in combinations(sorted(names), size):
            n, rejected = Counter(), Counter()
            for r in rows:
                key = tuple((a, r[a]) for a in used)
                n[key] += 1
                rejected[key] += r["rejected"]
            for key, count in n.items():
                smaller = any(set(h) < set(key) for h in hot)
                if count >= least and rejected[key] and rejected[key] * total >= factor * bad * count and not smaller:
                    hot[key] = (count, rejected[key])
    return hot


@pytest.mark.parametrize("folder,least", [("sf001", 100), ("odd", 20)])
def test_equals_trying_all(spark, request, folder, least):
    tables = H.judged_rows(Bronze.read(spark, request.getfixturevalue(folder)))
    got = {}
    for r in H.hotspots(tables, least).collect():
        assert all(r[a] is None for a in H.ATTRIBUTES if a not in r.attributes) and r.share == r.rejected / r.n_rows
        got.setdefault(r.table_name, {})[tuple((a, r[a]) for a in r.attributes)] = (r.n_rows, r.rejected)
    for name, rows in tables.items():
        rows = [r.asDict() for r in rows.collect()]
        assert got.get(name, {}) == trying_all(rows, [c for c in rows[0] if c != "rejected"], least, 2)
    assert got
