import math

import pytest
from pyspark.sql import types as T

from washbay.functions.columns import select_by_type
from washbay.operators import profile

# Films with gaps: country in 2 of 8 rows, colour in 7, running time in 5.
GAPPY_FILMS = [
    ("France", "Color", 104.0),
    (None, "Color", None),
    (None, "Black and White", 88.5),
    (None, "Color", 131.0),
    ("Japan", None, None),
    (None, "Color", 88.5),
    (None, "Black and White", None),
    (None, "Color", 97.0),
]


def by_name(df):
    return {r["column_name"]: r for r in df.collect()}


def test_missing_profile_of_gappy_films(spark):
    df = spark.createDataFrame(GAPPY_FILMS, "country string, color string, duration double").selectExpr("*", "7 AS votes")
    p = by_name(profile.profile_missing(df))
    assert {c: r["null_pct"] for c, r in p.items()} == {"country": 75.0, "color": 12.5, "duration": 37.5, "votes": 0.0}
    assert p["country"]["row_count"] == 8 and p["country"]["null_count"] == 6


def test_nan_is_missing_and_empty_string_is_not(spark):
    df = spark.createDataFrame([(float("nan"), ""), (1.0, None), (None, "a")], "x double, s string")
    p = by_name(profile.profile_missing(df))
    assert p["x"]["null_count"] == 2
    assert p["s"]["null_count"] == 1
    p = by_name(profile.profile_missing(df, nan_is_missing=False))
    assert p["x"]["null_count"] == 1


def test_empty_table_gives_null_ratio(spark):
    df = spark.createDataFrame([], "x int, y string")
    p = by_name(profile.profile_missing(df))
    assert p["x"]["row_count"] == 0 and p["x"]["null_ratio"] is None


def test_threshold_must_lie_within_unit_interval(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        profile.drop_candidates(df, 1.5)


def test_ratio_equal_to_threshold_is_not_a_drop_candidate(spark):
    df = spark.createDataFrame([(1, None), (None, 2)], "x int, y int")
    assert profile.drop_candidates(df, 0.5).count() == 0
    assert profile.drop_candidates(df, 0.49).count() == 2


def test_numeric_profile_of_durations_and_votes(spark):
    # Deviations from the means 100 and 6: squares add up to 200 and 32, over n - 1 = 2.
    df = spark.createDataFrame([(90, 2, "ios"), (100, 6, "web"), (110, 10, "tv")], "duration int, votes int, device string")
    p = by_name(profile.profile_numeric(df))
    assert set(p) == {"duration", "votes"}
    assert (p["duration"]["mean"], p["duration"]["stddev"]) == (100, 10)
    assert p["votes"]["mean"] == 6 and math.isclose(p["votes"]["stddev"], 4)


def test_numeric_profile_covers_every_numeric_type_and_skips_nan(spark):
    schema = "a tinyint, b smallint, c bigint, d decimal(10,2), e float, f double"
    df = spark.createDataFrame([(1, 2, 3, None, float("nan"), 1.0), (3, 4, 5, None, 2.0, None)], schema)
    p = by_name(profile.profile_numeric(df))
    assert set(p) == set("abcdef")
    assert p["d"]["n"] == 0 and p["d"]["mean"] is None
    assert p["e"]["n"] == 1 and p["e"]["stddev"] is None and p["e"]["max_value"] == 2.0


def test_profiles_of_tables_without_matching_columns_are_empty(spark):
    df = spark.createDataFrame([(1,)], "x int")
    out = profile.profile_text(df)
    assert out.count() == 0 and out.columns[0] == "column_name"
    df = spark.createDataFrame([("a",)], "s string")
    assert profile.profile_numeric(df).count() == 0


def test_text_profile_counts(spark):
    # Made-up text values covering accents, digits, tabs, newlines and a value with no letter.
    rows = [("plain words",), ("café",), ("tab\there",), ("line\nbreak",), ("12345",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    (p,) = profile.profile_text(df).collect()
    assert p["null_count"] == 1
    assert p["non_alpha_count"] == 4
    assert p["with_letter_count"] == 4
    (u,) = profile.profile_text(df, unicode_letters=True).collect()
    assert u["non_alpha_count"] == 3


def test_dotted_and_spaced_names(spark):
    df = spark.createDataFrame([(1, None), (None, "x")], "`a.b` int, `c d` string")
    p = by_name(profile.profile_missing(df))
    assert p["a.b"]["null_count"] == 1 and p["c d"]["null_count"] == 1
    assert select_by_type(df, "numeric").columns == ["a.b"]


def test_select_by_type_keeps_top_level_types(spark):
    schema = T.StructType(
        [
            T.StructField("n", T.ShortType()),
            T.StructField("s", T.StringType()),
            T.StructField("st", T.StructType([T.StructField("x", T.StringType())])),
            T.StructField("arr", T.ArrayType(T.StringType())),
            T.StructField("b", T.BinaryType()),
            T.StructField("d", T.DecimalType(5, 1)),
        ]
    )
    df = spark.createDataFrame([], schema)
    assert select_by_type(df, "numeric").columns == ["n", "d"]
    assert select_by_type(df, "string").columns == ["s"]
    with pytest.raises(ValueError):
        select_by_type(df, "dates")


def test_profile_all_columns_distinct_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "a")], "x int, s string")
    p = by_name(profile.profile_all_columns(df))
    assert p["x"]["distinct_count"] == 2 and p["x"]["data_type"] == "int"
    assert p["s"]["distinct_count"] == 2 and p["s"]["mean"] is None
    assert p["s"]["with_letter_count"] == 3


def test_missing_profile_by_month(spark):
    from datetime import datetime

    rows = [(datetime(2024, 1, 5), None), (datetime(2024, 1, 9), 1.0), (datetime(2024, 2, 1), float("nan"))]
    df = spark.createDataFrame(rows, "t timestamp_ntz, v double")
    out = {(str(r["month_start"]), r["column_name"]): r for r in profile.missing_profile_by_period(df, "t").collect()}
    assert out[("2024-01-01", "v")]["null_count"] == 1 and out[("2024-01-01", "v")]["row_count"] == 2
    assert out[("2024-02-01", "v")]["null_ratio"] == 1.0
