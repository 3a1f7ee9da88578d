"""Distinct viewers from stored bitmaps against direct counts."""

import datetime as dt

import pytest

from compare import assert_same
from reelstack.plans import audience as A


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_every_span_matches_reference_sql(spark, name, request):
    folder = request.getfixturevalue(name)
    assert assert_same(A.audience_rollup_query(spark, folder), A.AUDIENCE_ROLLUP_SQL, folder) > 1000


def test_any_set_of_genres_and_batches(spark, tmp_path):
    titles = spark.createDataFrame([("A", "Drama"), ("A", "Crime"), ("B", None), ("C", "Crime")], "content_id string, genre string")
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 4, 9)]
    views = [(f"u{i % 50}" if i % 9 else None, "ABCX"[i % 4], days[i // 4 % 3] if i % 7 else None) for i in range(400)]
    root = str(tmp_path)
    for batch, low in (("a", 0), ("b", 150), ("b", 150), ("c", 100)):  # repeated and overlapping batches
        rows = views[low : low + 250] if batch != "a" else views[:150]
        A.add_views(spark.createDataFrame(rows, "user_id string, content_id string, date date"), titles, root, batch)
    genres = {"A": {"Drama", "Crime"}, "B": {None}, "C": {"Crime"}, "X": set()}
    for first, last in ((0, 0), (0, 1), (1, 2), (0, 2)):
        for chosen in (None, ["Drama"], [None], ["Drama", None], ["Crime", None], []):
            wanted = {None, "Drama", "Crime"} if chosen is None else set(chosen)
            want = {u for u, c, d in views if u and d and days[first] <= d <= days[last] and genres[c] & wanted}
            months = [days[i].replace(day=1) for i in (first, last)]
            assert A.distinct_viewers(spark, root, *months, chosen) == len(want)
