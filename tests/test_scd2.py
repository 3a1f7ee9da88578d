"""Type-2 history of user attributes against a replay of the exports in Python."""

import datetime as dt
import random

from reelstack.operators.scd2 import user_history

SCHEMA = "change_no bigint, export_date date, user_id string, country string, age double, device_type string"


def replay(rows):
    """Walk the exports in order, keeping every version of every user."""
    days = {}
    for _, day, user, *values in sorted(set(rows), key=lambda r: r[0]):
        if user is not None:
            days.setdefault(user, {})[day] = tuple(values)
    out = []
    for user, by_day in days.items():
        versions = []
        for day in sorted(by_day):
            if not versions or versions[-1][0] != by_day[day]:
                versions.append((by_day[day], day))
        for i, (values, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            out.append((user, *values, i + 1, start, end, end is None))
    return sorted(out, key=repr)


def test_history_matches_replay(spark):
    rng = random.Random(5)
    rows = [(n, dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(40)), rng.choice(["U1", "U2", "U3", None]),
             rng.choice(["IN", "US", None]), rng.choice([30.0, 31.0, None]), rng.choice(["tv", "web"])) for n in range(300)]
    rows += rows[:20]
    got = sorted((tuple(r) for r in user_history(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    assert got == replay(rows)


def test_spelling_and_impossible_ages_are_no_change(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, day, "U1", "in ", 200.0, "TV"), (2, day + dt.timedelta(days=1), "U1", "IN", None, "tv ")]
    got = [tuple(r) for r in user_history(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [("U1", "IN", None, "tv", 1, day, None, True)]
    assert user_history(spark.createDataFrame([], SCHEMA)).count() == 0
