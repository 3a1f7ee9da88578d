"""Reports compared with their DuckDB reference statements on sf0.01 and the odd-rows copy."""

import pytest

from reelstack.operators import integrity as IN
from reelstack.operators import profile as P
from reelstack.operators import revenue as RV
from reelstack.operators import subscriptions as SB
from reelstack.operators import viewing as VW

from compare import assert_same


# Reports that find nothing in the shared tables; they are also run on built tables below.
RARE = {VW.trending_titles_query, VW.unwatched_titles_query}


def _write_views(spark, folder, rows):
    from reelstack.schemas import BRONZE_VIEWING_LOGS
    spark.createDataFrame(rows, BRONZE_VIEWING_LOGS).write.parquet(f"{folder}/viewing_logs.parquet")


def test_trending_and_unwatched_on_built_tables(spark, tmp_path):
    import datetime as dt
    from reelstack.schemas import BRONZE_CONTENT

    folder = str(tmp_path)
    d0 = dt.date(2024, 3, 1)
    ts = dt.datetime(2024, 3, 20)
    rows = []
    log = 1
    # C1: 2 views a day for a week, then 30 on day 8 (trending), 5 on day 9 (not).
    for day, n in [(i, 2) for i in range(7)] + [(7, 30), (8, 5)]:
        for _ in range(n):
            rows.append((log, "U1", "C1", "Drama", 10.0, d0 + dt.timedelta(days=day), "y", ts))
            log += 1
    # C2: 25 views on its first day (baseline 0, ratio NULL); odd rows with NULL keys.
    rows += [(1000 + i, "U2", "C2", None, None, d0, None, ts) for i in range(25)]
    rows += [(None, None, None, None, None, None, None, ts), (5000, "U3", "C1", "x", 1.0, None, "n", ts)]
    _write_views(spark, folder, rows)
    spark.createDataFrame(
        [("C1", "movie", "Drama", 2020, 90.0), ("C3", "series", "Comedy", 2019, 30.0),
         ("C3", "short", None, None, None), (None, "movie", "x", 1, 1.0), ("C4", None, None, None, None)],
        BRONZE_CONTENT,
    ).write.parquet(f"{folder}/titles.parquet")
    assert assert_same(VW.trending_titles_query(spark, folder), VW.TRENDING_TITLES_SQL, folder) == 2
    assert assert_same(VW.unwatched_titles_query(spark, folder), VW.UNWATCHED_TITLES_SQL, folder) == 2


INTEGRITY = [
    (IN.duplicate_key_report_query, IN.DUPLICATE_KEY_REPORT_SQL),
    (IN.orphan_reference_report_query, IN.ORPHAN_REFERENCE_REPORT_SQL),
    (IN.quarantine_viewing_logs_query, IN.QUARANTINE_VIEWING_LOGS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", INTEGRITY, ids=[c[0].__name__ for c in INTEGRITY])
def test_integrity_matches_reference_sql(spark, query, sql, folder_name, sf001, odd):
    folder = {"sf0.01": sf001, "odd": odd}[folder_name]
    assert assert_same(query(spark, folder), sql, folder) > 0


def test_quarantine_repeats_and_split(spark, tmp_path):
    import datetime as dt
    from reelstack.schemas import BRONZE_CONTENT, BRONZE_USERS, BRONZE_VIEWING_LOGS

    t1, t2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 10)
    d = dt.date(2024, 1, 1)
    good = (1, "U1", "C1", "Drama", 10.0, d, "y")
    views = spark.createDataFrame(
        [good + (t1,), good + (t1,), good + (t2,), (2, "U9", None, None, -1.0, None, None, t1),
         (3, "U1", "C1", "Drama", 2000.0, d, "n", t1)],
        BRONZE_VIEWING_LOGS)
    users = spark.createDataFrame([("U1", d, "IN", 20.0, "tv")], BRONZE_USERS)
    titles = spark.createDataFrame([("C1", "movie", "Drama", 2020, 90.0)], BRONZE_CONTENT)
    q = sorted((r.log_id, r.received_at, tuple(r.reasons)) for r in IN.quarantine_viewing_logs(views, users, titles).collect())
    assert q == [
        (1, t1, ("repeat",)), (1, t2, ("repeat",)),
        (2, t1, ("negative_watch_time", "null_content", "null_date", "unknown_user")),
        (3, t1, ("over_one_day",)),
    ]
    clean, bad = IN.split_viewing_logs(views, users, titles, f"{tmp_path}/clean", f"{tmp_path}/q")
    assert spark.read.parquet(clean).count() == 1
    assert spark.read.parquet(bad).count() == 4


def test_payouts_worked_out_by_hand(spark):
    import datetime as dt
    from decimal import Decimal
    from reelstack.schemas import BRONZE_PAYMENTS, BRONZE_SUBSCRIPTIONS, BRONZE_VIEWING_LOGS

    day, seen = dt.date(2024, 3, 5), dt.datetime(2024, 3, 6)
    subs = [(1, "A", "basic", day, None, "active"), (2, "B", "basic", day, None, "active"), (3, None, None, None, None, None)]
    pay = [(10 + i, s, Decimal(m), day, st, "card", "X") for i, (s, m, st) in enumerate(
        [(1, "9.00", "paid"), (1, "3.00", " PAID"), (2, "5.00", "paid"), (3, "2.00", "paid"), (99, "1.00", "paid"), (1, "7.00", "failed")])]
    view = lambda log, user, title, minutes, at=seen: (log, user, title, "Drama", minutes, day, "y", at)
    views = [view(1, "A", "C1", 30.0), view(1, "A", "C1", 30.0, seen + dt.timedelta(days=1)), view(2, "A", "C2", 10.0),
             view(3, "B", "C1", 0.0), view(4, "B", None, 5.0), view(5, "Z", "C3", 5.0)]
    got = RV.title_payouts(spark.createDataFrame(pay, BRONZE_PAYMENTS), spark.createDataFrame(subs, BRONZE_SUBSCRIPTIONS),
                           spark.createDataFrame(views, BRONZE_VIEWING_LOGS)).collect()
    month = dt.date(2024, 3, 1)
    assert {tuple(r) for r in got} == {(month, "C1", 9.0, 1), (month, "C2", 3.0, 1), (month, None, 8.0, 1)}


def test_plan_changes_with_one_dominant_user(spark, tmp_path):
    """One account holds most subscriptions; small partitions split it across many tasks."""
    import datetime as dt
    from reelstack.schemas import BRONZE_SUBSCRIPTIONS

    plans = ["basic", "standard", "premium", "family", " Premium", "gold"]
    rows = [(1000 + i, "U1", plans[(i * 7) % 6], dt.date(2023, 1, 1) + dt.timedelta(days=i // 3), None, "active")
            for i in range(600)]
    rows += [(5000 + i, f"U{2 + i % 5}", plans[i % 4], dt.date(2024, 1, 1) + dt.timedelta(days=i), None, "x")
             for i in range(40)]
    rows += [(None, "U1", "basic", dt.date(2023, 1, 1), None, None), (7000, None, "basic", dt.date(2023, 1, 1), None, None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, BRONZE_SUBSCRIPTIONS).write.parquet(f"{folder}/subscriptions.parquet")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        n = assert_same(SB.plan_changes_query(spark, folder), SB.PLAN_CHANGES_SQL, folder)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert n > 300


def test_overlaps_are_not_broadcast(spark, sf001):
    plan = SB.overlapping_subscriptions_query(spark, sf001)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_viewing_days_are_dealt_out_by_row_count(spark, sf001, monkeypatch):
    monkeypatch.setattr(VW, "tasks_for", lambda table: 13)
    logs = VW.read_bronze_table(spark, sf001, "viewing_logs")
    assert VW.viewing_streaks(logs).rdd.getNumPartitions() == 13


def test_active_viewers_follow_the_dealt_days(spark, sf001, monkeypatch):
    monkeypatch.setattr(VW, "tasks_for", lambda table: 13)
    plan = VW.daily_active_viewers_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan and ", 13), REPARTITION_BY_NUM" in plan


def test_cube_keeps_no_sets_of_payments(spark, sf001):
    assert "distinct" not in RV.revenue_cube_query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().lower()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_active_viewers_go_through_each_viewers_days_once(spark, sf001):
    assert _optimized(VW.daily_active_viewers_query(spark, sf001)).count("Window [") == 1


def test_profile_counts_each_column_by_itself(spark, sf001):
    plan = _optimized(P.column_profile_query(spark, sf001))
    assert "Generate" not in plan and plan.count("Relation [") > 20


def test_viewing_logs_are_classified_in_one_pass(spark, sf001):
    views, users, titles = (VW.read_bronze_table(spark, sf001, t) for t in ("viewing_logs", "users", "titles"))
    assert _optimized(IN.classify_viewing_logs(views, users, titles)).count("Relation [log_id") == 1
