"""Spellings of categories, countries as of the day of viewing, and unbilled periods."""

from collections import Counter

import pytest

from compare import assert_same
from reelstack.operators import spellings as SP
from reelstack.operators import subscriptions as SB
from reelstack.operators import viewing as V


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_reports_match_reference_sql(spark, name, request):
    folder = request.getfixturevalue(name)
    assert assert_same(V.country_viewing_as_of_query(spark, folder), V.COUNTRY_VIEWING_AS_OF_SQL, folder) > 100
    assert assert_same(SB.unbilled_periods_query(spark, folder), SB.UNBILLED_PERIODS_SQL, folder) > 10


def test_spellings(spark):
    genres = ["Sci Fi"] * 2 + ["sci-fi"] * 3 + ["Sci-Fi"] * 3 + ["Ｓｃｉ－ｆｉ", "Comédie", "Comedie", "--", "-", None, "Ⅳ", "iv"]
    columns = {t: {c for cs in SP.CATEGORIES.values() for u, c in cs if u == t} for t in ("users", "subscriptions", "payments")}
    tables = {t: spark.createDataFrame([], ", ".join(f"{c} string" for c in cs)) for t, cs in columns.items()}
    half = len(genres) // 2
    for table, values in (("titles", genres[:half]), ("viewing_logs", genres[half:])):
        tables[table] = spark.createDataFrame([(g,) for g in values], "genre string")
    rows = SP.category_spellings(tables).collect()
    assert {r.spelling: r.n_rows for r in rows} == Counter(g for g in genres if g is not None)
    standard = {r.spelling: r.standard for r in rows}
    assert {standard[g] for g in ("Sci Fi", "sci-fi", "Sci-Fi", "Ｓｃｉ－ｆｉ")} == {"Sci-Fi"}
    assert standard["iv"] == standard["Ⅳ"] == "iv"
    assert all(standard[g] == g for g in ("Comédie", "Comedie", "--", "-"))


def test_a_standard_is_its_own_standard(spark, sf001):
    rows = SP.category_spellings_query(spark, sf001).collect()
    standard = {(r.category, r.spelling): r.standard for r in rows}
    assert all(standard[c, s] == s for (c, _), s in standard.items()) and len({r.category for r in rows}) == 7
