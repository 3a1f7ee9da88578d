"""Merkle proofs against a tree that is built level by level."""

from hashlib import sha256

import pytest

from pyspark.sql import functions as F

from reelstack.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def level_by_level(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_places_in_the_log_are_those_of_the_nodes():
    for leaves in range(1, 40):
        level = [digest(str(i)) for i in range(leaves)]
        height = (leaves - 1).bit_length()
        log = manifest.postorder_log(level, height)
        for h in range(height + 1):
            assert [log[manifest.place(h, j, leaves)] for j in range(len(level))] == level
            level = [digest("".join(level[i : i + 2])) for i in range(0, len(level), 2)]


@pytest.mark.parametrize("height", [2, 12])
def test_every_leaf_folds_to_the_root_and_a_changed_one_does_not(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    runs = {None: [4, None, 9], "de": [7], "en": list(range(37)) + [5, 5], "é": [1, 2]}
    rows = [(run, i, digest(f"{run} {i}")) for run, ids in runs.items() for i in ids]
    leaves = spark.createDataFrame(rows, "run string, id int, hash string")
    leaves = leaves.withColumn("found", F.when(F.col("id") == 7, F.sha2(F.lit("changed"), 256)).otherwise(F.col("hash")))
    got = manifest.proofs(leaves).withColumn("folded", manifest.fold("found", "proof")).collect()
    assert len(got) == len(rows)

    def ordered(ids):
        return sorted(ids, key=lambda i: (i is not None, i or 0))

    subroots = {run: level_by_level([digest(f"{run} {i}") for i in ordered(ids)]) for run, ids in runs.items()}
    root = level_by_level(list(subroots.values()))
    assert {r.root for r in got} == {root}
    assert all(r.subroot == subroots[r.run] for r in got)
    assert {r.id for r in got if r.folded != root} == {7}


def test_row_hash_tells_values_nulls_and_columns_apart(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("é", "1")], "x string, y string")
    hashes = [r[0] for r in rows.select(manifest.row_hash("x", "y")).collect()]
    assert len(set(hashes)) == 5
    assert hashes[2] == digest("2:ab-") and hashes[4] == digest("2:é1:1")


def test_an_empty_table_has_no_proofs(spark):
    empty = spark.createDataFrame([], "run string, id int, hash string, found string")
    assert manifest.proofs(empty).count() == 0
