import datetime as dt
import math

import pytest

from washbay.jobs import ratings
from washbay.operators.history import record_versions


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rolling_profiles(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    events = spark.read.parquet(f"{folder}/ratings.parquet").select("rated_at", "rating", "user_id", "movie_id").collect()
    days = [r["rated_at"].date() for r in events]
    got = {r["day"]: r for r in ratings.ratings_rolling_profile(spark, folder).collect()}
    assert sorted(got) == [min(days) + dt.timedelta(i) for i in range((max(days) - min(days)).days + 1)]
    by_day = {}
    for day, event in zip(days, events):
        by_day.setdefault(day, []).append(event)
    far = 0
    for day, row in got.items():
        window = [e for i in range(28) for e in by_day.get(day - dt.timedelta(i), [])]
        present = sorted(e["rating"] for e in window if e["rating"] is not None and not math.isnan(e["rating"]))
        assert (row["row_count"], row["missing_ratings"]) == (len(window), len(window) - len(present))
        assert (row["min_rating"], row["max_rating"]) == ((present[0], present[-1]) if present else (None, None))
        if present:
            median = row["median_rating"]
            assert median in present
            assert min(sum(v <= median for v in present), sum(v >= median for v in present)) >= 0.48 * len(present)
        for name, column in (("active_users", "user_id"), ("rated_films", "movie_id")):
            exact = len({e[column] for e in window} - {None})
            assert abs(row[name] - exact) <= 0.15 * exact
            far += abs(row[name] - exact) > 0.05 * exact
    assert far <= 0.05 * 2 * len(got)


def test_versions_of_records(spark):
    rows = [(1, 1, "a", None), (1, 2, "a", None), (1, 3, "b", None), (1, 4, "a", 5), (2, 9, None, None)]
    got = record_versions(spark.createDataFrame(rows, "film int, seen int, title string, minutes int"), "film", "seen").collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, 1, 3, [], "a", None), (1, 3, 4, ["title"], "b", None), (1, 4, None, ["title", "minutes"], "a", 5), (2, 9, None, [], None, None),
    ]
