"""Correlation, drift and number recovery on small rows with values worked out by hand."""

import datetime as dt

import pytest

from washbay.operators import correlation, drift, recover


def test_correlation_uses_each_pairs_own_rows(spark):
    df = spark.createDataFrame(
        [(1, 2.0, 7, None), (2, 4.0, 7, 3), (3, float("nan"), 7, 1), (4, 8.0, 7, None)], "a int, b double, same int, few int"
    )
    got = {(r["column_a"], r["column_b"]): (r["n"], r["correlation"]) for r in correlation.correlate(df).collect()}
    assert got["a", "b"] == (3, pytest.approx(1.0))
    assert got["a", "same"] == (4, None)
    assert got["a", "few"] == (2, pytest.approx(-1.0))
    assert got["b", "few"] == (1, None)
    assert len(got) == 6
    assert [r["n"] for r in correlation.correlate(df.limit(0), ["a", "b"]).collect()] == [0]


def test_drift_is_the_share_of_rows_that_changed_value(spark):
    before = spark.createDataFrame([(dt.date(2020, 1, 1), v) for v in ("x", "x", "y", None)], "day date, v string")
    after = spark.createDataFrame(
        [(dt.date(2021, 5, 2), v) for v in ("x", None, "y", "x")] + [(dt.date(2021, 6, 2), v) for v in ("new", "x")], "day date, v string"
    )
    got = {r["month_start"].month: tuple(r)[2:] for r in drift.drift_by_month(before, after, "day", ["v"]).collect()}
    assert got == {5: (4, 0.0, 0), 6: (2, 0.5, 1)}
    alone = drift.drift_by_month(before.limit(0), after, "day", ["v"]).collect()
    assert {r["month_start"].month: (r["distance"], r["new_values"]) for r in alone} == {5: (None, 2), 6: (None, 2)}


def test_mostly_numeric_text_becomes_numbers_and_the_rest_is_listed(spark):
    likes = [str(i) for i in range(6)] + ['"12"', " -3 ", "9223372036854775807", "n/a", None]
    df = spark.createDataFrame([(i, v, "7" if i % 2 else "seven") for i, v in enumerate(likes)], "id int, likes string, word string")
    assert recover.numeric_text_columns(df) == ["likes"]
    assert [r["likes"] for r in recover.to_numbers(df, ["likes"]).orderBy("id").collect()] == [*range(6), 12, -3, 2**63 - 1, None, None]
    assert [tuple(r) for r in recover.unconverted_values(df, ["likes"], "id").collect()] == [(9, "likes", "n/a")]
    assert recover.unconverted_values(df, [], "id").count() == 0
    odd = spark.createDataFrame([("9223372036854775808",), ("1\n",), ("+1",), ("",), ("1 2",)], "v string")
    assert odd.select(recover.whole_number(odd["v"]).alias("n")).where("n IS NOT NULL").count() == 0
