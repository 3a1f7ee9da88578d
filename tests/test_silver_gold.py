import datetime as dt
from decimal import Decimal

import pytest
from reelstack.operators import quality as Q
from reelstack.operators import silver as S
from reelstack.sources.tables import Bronze

from compare import assert_same

CASES = [
    (S.silver_users_query, S.SILVER_USERS_SQL, ()),
    (S.silver_content_query, S.SILVER_CONTENT_SQL, ()),
    (S.silver_subscriptions_query, S.SILVER_SUBSCRIPTIONS_SQL, ()),
    (S.silver_payments_query, S.SILVER_PAYMENTS_SQL, ()),
    (S.silver_viewing_logs_query, S.SILVER_VIEWING_LOGS_SQL, ()),
    (Q.age_range_check_query, Q.AGE_RANGE_CHECK_SQL, ("row_data",)),
    (Q.duration_check_query, Q.DURATION_CHECK_SQL, ("row_data",)),
    (Q.fk_user_check_query, Q.FK_USER_CHECK_SQL, ("row_data",)),
    (Q.amount_check_query, Q.AMOUNT_CHECK_SQL, ("row_data",)),
    (Q.watch_time_check_query, Q.WATCH_TIME_CHECK_SQL, ("row_data",)),
    (Q.bronze_scope_query, Q.BRONZE_SCOPE_SQL, ("row_data",)),
    (Q.dq_rule_summary_query, Q.DQ_RULE_SUMMARY_SQL, ()),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, json_cols, folder_name, sf001, odd):
    folder = {"sf0.01": sf001, "odd": odd}[folder_name]
    assert_same(query(spark, folder), sql, folder, json_cols=json_cols)


@pytest.fixture
def silver(spark):
    """Two users, one subscription with two payments, and two views of one title."""
    day = dt.date
    return {
        "users": spark.createDataFrame(
            [("U1", day(2023, 1, 1), "US", 30, "tv"), ("U2", day(2023, 1, 1), "US", 17, "tv")],
            "user_id string, signup_date date, country string, age int, device_type string",
        ),
        "subscriptions": spark.createDataFrame(
            [(1, "U1", "basic", day(2023, 1, 1), None, "active")],
            "subscription_id bigint, user_id string, plan string, start_date date, end_date date, status string",
        ),
        "payments": spark.createDataFrame(
            [(1, 1, Decimal("10.00"), day(2024, 1, 5), "paid", "card"), (2, 1, Decimal("5.00"), day(2024, 1, 20), "paid", "card")],
            "payment_id bigint, subscription_id bigint, amount decimal(18,2), payment_date date, payment_status string, "
            "payment_method string",
        ),
        "viewing_logs": spark.createDataFrame(
            [(1, "U1", "C1", 10, day(2024, 1, 6)), (2, "U1", "C1", 20, day(2024, 2, 7))],
            "log_id bigint, user_id string, content_id string, watch_time_m int, date date",
        ),
        "titles": spark.createDataFrame([("C1", "drama")], "content_id string, genre string"),
    }


def _rows(df):
    return {tuple(float(v) if isinstance(v, Decimal) else str(v)[:10] if hasattr(v, "year") else v for v in r) for r in df.collect()}


def test_rejects_are_appended_run_by_run(spark, odd, tmp_path):
    rows = Q.rule_rows(Q.RULES_BY_NAME["amount_check"], Bronze.read(spark, odd), Q.FIXED_RUN_TS)
    first, second = Q.log_rejects(rows, str(tmp_path)), Q.log_rejects(rows, str(tmp_path))
    assert first.count() == second.count() > 0
    assert spark.read.parquet(f"{tmp_path}/rejected_rows").count() == 2 * first.count()
