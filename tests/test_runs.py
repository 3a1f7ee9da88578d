"""Compacted payments and subscriptions against one merge of all rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from reelstack.plans import merge as M
from reelstack.plans import runs

PAYMENTS = ("payment_id bigint, subscription_id bigint, amount decimal(18,2), payment_date date, payment_status string, "
            "payment_method string, user_id string")
SUBSCRIPTIONS = "subscription_id bigint, user_id string, plan string, start_date date, end_date date, status string"


def _payment(rng, ids):
    day = rng.choice([None, dt.date(2024, 1, rng.randrange(1, 28))])
    status = rng.choice([None, "paid", "pending", " Pending"])
    return rng.choice([None, *range(ids)]), 7, rng.choice([None, Decimal(rng.randrange(9))]), day, status, "card", None


def _subscription(rng, ids):
    end = rng.choice([None, dt.date(2024, 1, rng.randrange(1, 28))])
    return rng.choice([None, *range(ids)]), rng.choice([None, "A"]), "basic", None, end, rng.choice(["active", "cancelled"])


@pytest.mark.parametrize("make, schema, merge, compact, current", [
    (_payment, PAYMENTS, M.merge_payments, M.compact_payments, M.current_payments),
    (_subscription, SUBSCRIPTIONS, M.merge_subscriptions, M.compact_subscriptions, M.current_subscriptions),
])
def test_compacting_at_any_time_changes_no_row(spark, tmp_path, monkeypatch, make, schema, merge, compact, current):
    rng, table, seen = random.Random(3), str(tmp_path / "table"), []

    def rows(path):
        return sorted(map(repr, current(spark, path).collect()))

    # Ids of digits, of which one reads as the number of another.
    for number, (batch, size) in enumerate([("01", 120), ("1", 6), ("c", 90)]):
        new = [make(rng, 60) for _ in range(size)]
        seen += new
        frame = spark.createDataFrame(new, schema).coalesce(1)
        merge(table, frame, batch)
        merge(f"{tmp_path}/plain{number}", spark.createDataFrame(seen, schema).coalesce(1), "all")
        want = rows(f"{tmp_path}/plain{number}")
        if number == 1:
            with monkeypatch.context() as m:  # stopped before the last step
                m.setattr(runs, "STATE", "no schema")
                with pytest.raises(Exception):
                    compact(spark, table)
            assert rows(table) == want
        compact(spark, table)
        assert len(runs.current_runs(spark, table).runs) == [1, 2, 1][number]
        merge(table, frame, batch)  # a repeated batch adds nothing
        assert rows(table) == want


def test_a_large_run_is_cut_into_ranges_of_the_key(spark, tmp_path):
    table, rng = str(tmp_path / "payments"), random.Random(4)
    M.merge_payments(table, spark.createDataFrame([_payment(rng, 500) for _ in range(2000)], PAYMENTS), "a")
    runs.compact(spark, table, M._reduce_payments, file_rows=100)
    spans = M.current_payments(spark, table).selectExpr("payment_id", "_metadata.file_path AS file").groupBy("file")
    spans = sorted(tuple(r) for r in spans.agg({"payment_id": "min"}).join(spans.agg({"payment_id": "max"}), "file").drop("file").collect())
    assert len(spans) == 5 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
