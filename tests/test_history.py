import datetime as dt

from washbay.operators import history

T0, T1, T2, T3 = (dt.datetime(2020 + i, 1, 1) for i in range(4))


def test_each_column_takes_its_newest_present_value(spark):
    df = spark.createDataFrame(
        [(1, "old", 5.0, T0), (1, None, float("nan"), T2), (1, "newer", None, T1), (2, None, float("nan"), T0)],
        "film bigint, title string, score double, loaded timestamp_ntz",
    )
    got = sorted(tuple(r) for r in history.consolidate(df, "film", "loaded").collect())
    assert got == [(1, "newer", 5.0, T2), (2, None, None, T0)]


def test_events_see_the_record_of_their_time_whether_keys_are_spread_or_not(spark):
    records = spark.createDataFrame(
        [(1, "a", T1), (1, "a", T1), (1, "b", T2), (2, "c", T0), (None, "d", T0)], "film bigint, title string, loaded timestamp_ntz"
    )
    events = spark.createDataFrame(
        [(1, 1, T0), (2, 1, T1), (3, 1, T1 + dt.timedelta(days=3)), (4, 1, T3), (5, 2, T3), (6, None, T3), (7, 9, T3)],
        "id bigint, film bigint, seen timestamp_ntz",
    )
    want = {1: None, 2: "a", 3: "a", 4: "b", 5: "c", 6: None, 7: None}
    for hot_share in (0.0, 0.5, 2.0):
        rows = history.attach_as_known(events, records, "film", "seen", "loaded", hot_share, spread=3).collect()
        assert len(rows) == len(want) and {r["id"]: r["title"] for r in rows} == want
