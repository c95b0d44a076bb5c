import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from washbay.operators import impute
from tests.test_profile import GAPPY_FILMS


def test_minimum_fills_gaps_and_sparse_columns_go(spark):
    df = spark.createDataFrame(GAPPY_FILMS, "country string, color string, duration double")
    out = impute.impute(df, 0.5, "min")
    assert out.columns == ["color", "duration"]
    rows = out.collect()
    assert Counter(r["color"] for r in rows) == {"Color": 6, "Black and White": 2}  # text takes its most frequent value
    assert sorted(r["duration"] for r in rows) == [88.5, 88.5, 88.5, 88.5, 88.5, 97.0, 104.0, 131.0]


def test_mode_ties_go_to_the_smallest_value_compared_by_type(spark):
    rows = [(9, "b", dt.date(2020, 1, 2)), (9, "a", dt.date(2020, 1, 2)), (10, "b", dt.date(2020, 1, 1)),
            (10, "a", dt.date(2020, 1, 1)), (None, None, None)]
    df = spark.createDataFrame(rows, "n int, s string, d date")
    out = impute.impute(df, None, "mode").collect()[-1]
    assert out["n"] == 9  # 9 < 10 as numbers, though "10" < "9" as text
    assert out["s"] == "a"
    assert out["d"] == dt.date(2020, 1, 1)


def test_fill_values_of_all_types_keep_column_types(spark):
    schema = T.StructType(
        [
            T.StructField("f", T.FloatType()),
            T.StructField("sm", T.ShortType()),
            T.StructField("dec", T.DecimalType(6, 2)),
            T.StructField("b", T.BooleanType()),
            T.StructField("bin", T.BinaryType()),
            T.StructField("d", T.DateType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("ntz", T.TimestampNTZType()),
            T.StructField("arr", T.ArrayType(T.IntegerType())),
            T.StructField("m", T.MapType(T.StringType(), T.IntegerType())),
        ]
    )
    full = (1.5, 3, Decimal("1.25"), True, b"\x00\xff", dt.date(2021, 5, 6), dt.datetime(2021, 1, 1, 10, 0),
            dt.datetime(2021, 1, 1, 11, 30, 0, 5), [1], {"a": 1})
    df = spark.createDataFrame([full, full, tuple([None] * 10)], schema)
    out = impute.impute(df, None, "mode")
    assert out.schema.simpleString() == df.schema.simpleString()
    last = [r for r in out.collect()][2]
    assert last["f"] == 1.5 and last["sm"] == 3 and last["dec"] == Decimal("1.25")
    assert last["b"] is True and bytes(last["bin"]) == b"\x00\xff"
    assert last["d"] == dt.date(2021, 5, 6) and last["ntz"] == dt.datetime(2021, 1, 1, 11, 30, 0, 5)
    assert last["arr"] is None and last["m"] is None  # nested columns are never filled


def test_nan_is_filled_and_all_missing_column_stays(spark):
    df = spark.createDataFrame([(float("nan"), None), (2.0, None), (2.0, None)], "x double, y int")
    out = impute.impute(df, 1.0, "max").collect()
    assert [r["x"] for r in out] == [2.0, 2.0, 2.0]
    assert all(r["y"] is None for r in out)


def test_ratio_equal_to_threshold_is_kept(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "x int, y int")
    assert impute.impute(df, 0.5, "min").columns == ["x", "y"]
    assert impute.impute(df, 0.4, "min").columns == ["x"]


def test_empty_table_drops_and_fills_nothing(spark):
    df = spark.createDataFrame([], "x int, y string")
    out = impute.impute(df, 0.1, "mode")
    assert out.columns == ["x", "y"] and out.count() == 0


def test_bad_options_fail_before_any_job(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        impute.impute(df, 0.5, "median")
    with pytest.raises(ValueError):
        impute.impute(df, 2.0, "min")


def test_extreme_integers_and_decimals_round_trip(spark):
    big = 9223372036854775807
    df = spark.createDataFrame([(big, Decimal("99999999.99")), (None, None)], "x bigint, d decimal(10,2)")
    out = impute.impute(df, None, "max").collect()
    assert out[1]["x"] == big and out[1]["d"] == Decimal("99999999.99")


def test_stored_fill_values_round_trip(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), (None, 3.0)], "s string, x double")
    fitted = impute.fit_imputation(df, None, "mode", only_missing=False)
    loaded = impute.load_imputation(fitted.to_frame(spark))
    assert loaded.transform(df).collect() == fitted.transform(df).collect()


def test_categorical_only_leaves_numbers(spark):
    df = spark.createDataFrame([("a", None), (None, 1)], "s string, n int")
    out = impute.impute(df, None, "mode", numeric=False).collect()
    assert out[1]["s"] == "a" and out[0]["n"] is None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=30))
def test_mode_matches_brute_force_and_keeps_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    out = [r["x"] for r in impute.impute(df, None, "mode").collect()]
    present = [v for v in values if v is not None]
    assert len(out) == len(values)
    if not present:
        assert out == values
        return
    counts = Counter(present)
    best = min(counts, key=lambda v: (-counts[v], v))
    assert out == [best if v is None else v for v in values]


def test_text_modes_by_fingerprint_break_ties_by_value(spark):
    rows = [
        # two values tied at count 2: the smaller one wins
        ("pear", "u1", b"\x02", "solo"),
        ("pear", "u2", b"\x02", None),
        ("apple", "u3", b"\x01", None),
        ("apple", "u4", b"\x01", None),
        ("zebra", "u5", b"\xff", None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "fruit string, unique_text string, raw binary, single string")
    fitted = {s.column_name: s for s in impute.fit_imputation(df, None, "mode").values}
    assert fitted["fruit"].value_text == "apple" and fitted["fruit"].value_count == 2
    assert fitted["unique_text"].value_text == "u1" and fitted["unique_text"].value_count == 1
    assert fitted["raw"].value_text == "01" and fitted["raw"].value_count == 2
    assert fitted["single"].value_text == "solo"
    last = impute.impute(df, None, "mode").collect()[-1]
    assert (last["fruit"], last["unique_text"], bytes(last["raw"]), last["single"]) == ("apple", "u1", b"\x01", "solo")


def test_exact_distinct_counts_by_fingerprint(spark):
    from washbay.operators.values import distinct_counts

    df = spark.createDataFrame([("a", 1), ("b", 1), ("a", None), (None, 2)], "s string, n int")
    got = {r["column_name"]: r["distinct_count"] for r in distinct_counts(df, ["s", "n"]).collect()}
    assert got == {"s": 2, "n": 2}
