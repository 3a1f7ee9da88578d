"""Upserts: equal to the reference SQL, independent of batching, idempotent on re-merge."""

import pytest
from pyspark.sql import functions as F

from reelstack.plans import merge as M
from reelstack.sources.tables import read_bronze_table

from compare import assert_same

CASES = [
    (M.payments_upsert_query, M.PAYMENTS_UPSERT_SQL),
    (M.subscriptions_upsert_query, M.SUBSCRIPTIONS_UPSERT_SQL),
    (M.viewing_logs_late_merge_query, M.VIEWING_LOGS_LATE_MERGE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_upsert_matches_reference_sql(spark, query, sql, folder_name, sf001, odd):
    folder = {"sf0.01": sf001, "odd": odd}[folder_name]
    assert assert_same(query(spark, folder), sql, folder) > 0


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_payments_batches_and_replays(spark, odd, tmp_path):
    pay = read_bronze_table(spark, odd, "payments")
    one = str(tmp_path / "one")
    M.merge_payments(one, pay, "all")
    expected = _rows(M.current_payments(spark, one))
    many = str(tmp_path / "many")
    parts = pay.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts):
        M.merge_payments(many, part, f"b{i}")
    # Replaying batches, in another order, changes nothing.
    M.merge_payments(many, parts[1], "b1")
    M.merge_payments(many, parts[0], "b0")
    assert _rows(M.current_payments(spark, many)) == expected


def test_subscriptions_batches_and_replays(spark, odd, tmp_path):
    subs = read_bronze_table(spark, odd, "subscriptions")
    one = str(tmp_path / "one")
    M.merge_subscriptions(one, subs, "all")
    expected = _rows(M.current_subscriptions(spark, one))
    many = str(tmp_path / "many")
    parts = subs.randomSplit([1.0, 1.0], seed=3)
    for i, part in enumerate(parts + parts[::-1]):
        M.merge_subscriptions(many, part, f"b{i}")
    assert _rows(M.current_subscriptions(spark, many)) == expected


def test_late_merge_batches_in_arrival_order(spark, odd, tmp_path):
    views = read_bronze_table(spark, odd, "viewing_logs")
    one = str(tmp_path / "one")
    M.merge_viewing_logs(one, views, "all")
    expected = _rows(M.current_viewing_logs(spark, one))
    many = str(tmp_path / "many")
    cut1, cut2 = "2023-01-01", "2024-06-01"
    batches = [
        ("early", views.where(F.col("received_at") < cut1)),
        ("mid", views.where((F.col("received_at") >= cut1) & (F.col("received_at") < cut2))),
        ("late", views.where(F.col("received_at") >= cut2)),
    ]
    for name, b in batches + batches:
        M.merge_viewing_logs(many, b, name)
    assert _rows(M.current_viewing_logs(spark, many)) == expected
    # Stored by viewing day.
    assert all("/date=" in f for f in spark.read.parquet(many).inputFiles())


def test_moved_winner_leaves_one_row(spark, tmp_path):
    schema = "log_id bigint, user_id string, content_id string, watch_time_m double, date date, received_at timestamp_ntz"
    view = lambda day, hour: spark.sql(f"SELECT 1L log_id, 'U' user_id, 'C' content_id, 5D watch_time_m, "
                                       f"DATE'{day}' date, TIMESTAMP_NTZ'2024-03-05 {hour}:00:00' received_at").to(
        spark.createDataFrame([], schema).schema)
    table = str(tmp_path / "views")
    M.merge_viewing_logs(table, view("2024-03-04", "10"), "first")
    M.merge_viewing_logs(table, view("2024-03-02", "09"), "second")
    rows = M.current_viewing_logs(spark, table).collect()
    assert [(str(r.date), r.n_deliveries) for r in rows] == [("2024-03-02", 2)]


def test_versions_that_differ_only_in_where_a_null_stands(spark, tmp_path):
    subs = spark.sql("""SELECT 1L subscription_id, 'U' user_id, 'basic' plan, DATE'2024-01-01' start_date,
                               CAST(NULL AS DATE) end_date, 'active' status
                        UNION ALL SELECT 1L, 'U', 'basic', NULL, DATE'2024-01-01', 'active'""")
    M.merge_subscriptions(str(tmp_path / "subs"), subs, "all")
    assert M.current_subscriptions(spark, str(tmp_path / "subs")).first().n_versions == 2


def test_compacted_table_equals_its_deltas(spark, odd, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    for i, part in enumerate(read_bronze_table(spark, odd, "payments").randomSplit([1.0, 1.0], seed=1)):
        M.merge_payments(old, part, f"b{i}")
    M.write_delta(M.current_payments(spark, old), new, "compacted")
    assert _rows(M.current_payments(spark, new)) == _rows(M.current_payments(spark, old))
