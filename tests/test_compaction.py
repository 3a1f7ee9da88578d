"""The compacted viewing table against a full merge."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from reelstack.plans import compaction as C
from reelstack.plans import merge as M

SCHEMA = "log_id bigint, user_id string, content_id string, watch_time_m double, date date, received_at timestamp_ntz, batch_no string"


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_days_match_reference_sql(spark, name, request):
    folder = request.getfixturevalue(name)
    assert assert_same(C.viewing_logs_compaction_query(spark, folder), C.VIEWING_DAYS_SQL, folder) > 100


def test_compacting_at_any_time_changes_no_row(spark, tmp_path, monkeypatch):
    rng, table, seen = random.Random(5), str(tmp_path / "views"), []

    def batch(number):
        return [(rng.choice([None, *range(40)]), rng.choice("AB"), "C", 1.5, rng.choice([None, *(dt.date(2024, 1, d) for d in range(1, 6))]),
                 dt.datetime(2024, 1, rng.randrange(1, 28)), f"b{number}") for _ in range(25)]

    def current():
        return sorted(map(tuple, C.read_viewing_days(spark, table).select(*names).collect()))

    names = ["log_id", "user_id", "content_id", "watch_time_m", "date", "received_at", "n_deliveries"]
    for number in range(4):
        rows = batch(number)
        seen += rows
        C.merge_batches(table, spark.createDataFrame(rows, SCHEMA), "batch_no")
        C.merge_batches(table, spark.createDataFrame(rows, SCHEMA), "batch_no")  # again
        M.merge_viewing_logs(f"{tmp_path}/plain", spark.createDataFrame(seen, SCHEMA), "all")
        want = sorted(map(tuple, M.current_viewing_logs(spark, f"{tmp_path}/plain").select(*names).collect()))
        assert current() == want
        if number == 2:  # stopped before the last step
            with monkeypatch.context() as m:
                m.setattr(C, "STATE", "no schema")
                with pytest.raises(Exception):
                    C.compact(spark, table)
            assert current() == want
        if number != 1:
            C.compact(spark, table)
            C.compact(spark, table)
            assert current() == want
            files = C.read_viewing_days(spark, table).groupBy("date").agg(F.count_distinct("_metadata.file_path").alias("n"))
            assert {r.n for r in files.collect()} == {1}
