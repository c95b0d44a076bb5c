import datetime as dt

import pytest

from washbay.operators import dates


@pytest.fixture
def screenings(spark):
    rows = [
        (dt.date(2023, 12, 30), dt.datetime(2023, 12, 30, 21, 45), dt.date(2024, 1, 2)),
        (dt.date(2024, 2, 28), dt.datetime(2024, 2, 28, 9, 5), dt.date(2024, 3, 1)),
        (dt.date(2024, 7, 15), dt.datetime(2024, 7, 15, 0, 30), dt.date(2024, 7, 5)),
    ]
    return spark.createDataFrame(rows, "watched_on date, rated_at timestamp_ntz, returned_on date")


def col(df, name):
    return [r[name] for r in df.collect()]


def test_parts_durations_and_day_types(screenings):
    assert col(dates.extract(screenings, ["watched_on"], "year"), "watched_on_year_extracted") == [2023, 2024, 2024]
    assert col(dates.extract(screenings, ["rated_at"], "hour"), "rated_at_hour_extracted") == [21, 9, 0]
    # Over New Year, over a leap day, and backwards.
    duration = dates.duration(screenings, "watched_on", "returned_on")
    assert col(duration, "watched_on_returned_on_duration") == [3, 2, -10]
    # A Saturday, a Wednesday and a Monday.
    assert col(dates.extract(screenings, ["watched_on"], "weekday"), "watched_on_weekday_extracted") == [
        "weekend",
        "weekday",
        "weekday",
    ]


def test_date_text_with_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2013-02-28\n",), ("2013-02-28",)], "d string")
    assert col(dates.extract(df, "d", "day"), "d_day_extracted") == [None, 28]


def test_weekend_days_friday_to_monday_and_null(spark):
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 3, 4), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert col(dates.extract(df, "d", "weekday"), "d_weekday_extracted") == [
        "weekday", "weekend", "weekend", "weekday", None
    ]
    shifted = dates.extract(df, "d", "weekday", weekend_days=(5, 6))
    assert col(shifted, "d_weekday_extracted") == ["weekend", "weekend", "weekday", "weekday", None]


def test_hour_of_a_date_is_zero_and_second_drops_fraction(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 2), dt.datetime(2024, 3, 2, 12, 0, 7, 999000))], "d date, t timestamp_ntz"
    )
    assert col(dates.extract(df, "d", "hour"), "d_hour_extracted") == [0]
    assert col(dates.extract(df, "t", "second"), "t_second_extracted") == [7]


def test_duration_ignores_time_of_day_and_negates_when_swapped(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), dt.datetime(2024, 3, 2, 23, 59))], "s date, e timestamp_ntz")
    assert col(dates.duration(df, "s", "e"), "s_e_duration") == [1]
    assert col(dates.duration(df, "e", "s"), "e_s_duration") == [-1]


def test_strict_parsing_of_date_text(spark):
    # Made-up premiere texts: good forms, then malformed dates, bare years and times.
    good = {
        "2013-02-28": dt.datetime(2013, 2, 28),
        "2001-07-27 20:01": dt.datetime(2001, 7, 27, 20, 1),
        "2001-07-27T20:01:05": dt.datetime(2001, 7, 27, 20, 1, 5),
    }
    bad = ["2013-02-30", " 2013-02-28", "2013-02-28 ", "1950-12-06T18:00:00Z", "31/12/2001", "1976", "12:30", "", "TBA",
           "2013-02-28 24:00", "2013-2-3", "2013-02-28 10:00:60", "2013-02-28 10:60"]
    df = spark.createDataFrame([(s,) for s in list(good) + bad] + [(None,)], "s string")
    out = {r["s"]: r["s_parsed"] for r in dates.parse_dates(df, "s").collect()}
    for s, want in good.items():
        assert out[s] == want
    for s in bad:
        assert out[s] is None, s
    assert out[None] is None


def test_text_columns_are_parsed_before_extraction(spark):
    df = spark.createDataFrame([("2020-05-06 07:08",), ("junk",)], "s string")
    assert col(dates.extract(df, "s", "minute"), "s_minute_extracted") == [8, None]


def test_unknown_parts_and_columns_fail(spark, screenings):
    with pytest.raises(ValueError):
        dates.extract(screenings, ["watched_on"], "fortnight")
    with pytest.raises(ValueError):
        dates.extract(screenings, ["nope"], "year")
    df = spark.createDataFrame([(2000,)], "y int")
    with pytest.raises(ValueError):
        dates.extract(df, "y", "year")
