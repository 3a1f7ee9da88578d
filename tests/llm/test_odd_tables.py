"""Clashing column names, impossible table sizes and accented capitals. All texts are made up."""

import pytest

from reelstack.llm import contamination, linededup, sharding


def test_line_deduplication_keeps_columns_named_like_its_own(spark):
    passage = "\n".join(f"line {i} with a few more words in it" for i in range(12))
    rows = [(1, passage, "a", 1), (2, passage, "b", 2), (3, None, "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, _kept int")
    got = {r.doc_id: r for r in linededup.remove_repeated_runs(docs).collect()}
    assert [got[i].text for i in (1, 2, 3)] == [passage, "", None]
    assert [(got[i].runs, got[i]._kept) for i in (1, 2, 3)] == [("a", 1), ("b", 2), ("c", 3)]


@pytest.mark.parametrize("slots", [0, 1, 4, 65536])
def test_a_number_of_slots_that_is_not_prime_is_refused(slots):
    with pytest.raises(ValueError):
        sharding.slot_owners(["a"], slots)


def test_slots_are_dealt_evenly_by_preference():
    owners = sharding.slot_owners([f"s{i}" for i in range(7)], 701)
    counts = [owners.count(i) for i in range(7)]
    assert sum(counts) == 701 and max(counts) - min(counts) <= 1


def test_items_are_found_in_accented_capitals(spark):
    item = "Où se trouve l'été le café préféré des élèves de la vieille école? Derrière l'église près du marché."
    docs = spark.createDataFrame([(1, "x " * 20 + item.upper()), (2, "y " * 50), (3, None)], "doc_id int, text string")
    items = spark.createDataFrame([(9, item)], "item_id int, text string")
    assert [(r.doc_id, r.item_id) for r in contamination.find_items(docs, items).collect()] == [(1, 9)]
