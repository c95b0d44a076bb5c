import datetime as dt

from washbay.operators import dedup, validate
from washbay.operators.lookup import flag_known

D = dt.datetime(2024, 3, 2, 10, 0)


def test_first_failing_reason_wins(spark):
    movies = spark.createDataFrame([(1,), (2,)], "movie_id bigint")
    rows = [
        (10, None, 3.0, D, None),
        (11, 9, 3.0, D, None),
        (12, 1, 10.5, D, None),
        (13, 1, 2.25, D, None),
        (14, 1, float("nan"), D, None),
        (15, 2, 3.0, D, dt.date(2024, 3, 3)),
        (16, 2, 3.0, D, dt.date(2024, 3, 2)),
        (17, 9, None, D, dt.date(2025, 1, 1)),
    ]
    ratings = spark.createDataFrame(rows, "rating_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, watched_on date")
    got = {r["rating_id"]: r["reason"] for r in validate.rating_checks(ratings, movies).collect()}
    assert got == {
        10: "missing_movie",
        11: "unknown_movie",
        12: "bad_rating",
        13: "bad_rating",
        14: "bad_rating",
        15: "watched_after_rating",
        16: None,
        17: "unknown_movie",
    }


def test_split_lookup_matches_broadcast_lookup(spark):
    keys = spark.createDataFrame([(k,) for k in range(50)], "movie_id bigint")
    # Key 1 holds a third of the probe rows; 99 is unknown; some keys are NULL.
    rows = [(i, 1 if i % 3 == 0 else (None if i % 17 == 0 else (99 if i % 5 == 0 else i % 40))) for i in range(300)]
    probe = spark.createDataFrame(rows, "rating_id bigint, movie_id bigint")
    a = flag_known(probe, keys, "movie_id", "known").collect()
    b = flag_known(probe, keys, "movie_id", "known", broadcast_limit=0, hot_share=0.2).collect()
    c = flag_known(probe, keys, "movie_id", "known", broadcast_limit=0, hot_share=1.0).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) == sorted(map(tuple, c))
    want = sum(1 for _, m in rows if m is not None and m < 50)
    assert sum(r["known"] for r in a) == want and len(a) == 300


def test_latest_versions_keep_the_newest_row(spark):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [(1, "old", t0), (1, None, t1), (1, None, t1), (2, "only", t0)]
    df = spark.createDataFrame(rows, "movie_id bigint, title string, loaded_at timestamp_ntz")
    got = sorted(map(tuple, dedup.latest_versions(df, "movie_id", "loaded_at").collect()))
    assert got == [(1, None, t1), (2, "only", t0)]
