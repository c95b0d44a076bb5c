import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from washbay.operators import text

# Made-up values with accents, digits, tabs, newlines, emoji and a value with no letter.
ODD = ["Café au lait", "tab\there", "two\nlines", "année 2024 ✨", "12345", "", "  spaced  ", None, "東京 Tokyo"]


def test_strip_keeps_ascii_letters_and_spaces(spark):
    df = spark.createDataFrame([(s,) for s in ODD], "s string")
    out = [r["s"] for r in text.strip_text(df, "s").collect()]
    assert out == ["Caf au lait", "tabhere", "twolines", "anne  ", "", "", "  spaced  ", None, " Tokyo"]


def test_unicode_letters_keep_any_script(spark):
    df = spark.createDataFrame([(s,) for s in ODD], "s string")
    out = [r["s"] for r in text.strip_text(df, "s", unicode_letters=True).collect()]
    assert out[0] == "Café au lait" and out[3] == "année  " and out[8] == "東京 Tokyo"


def test_drop_nulls_keeps_empty_strings(spark):
    df = spark.createDataFrame([(s,) for s in ODD], "s string")
    assert text.drop_null_text(df, "s").count() == len(ODD) - 1


def test_clean_columns_combines_row_filters_with_and(spark):
    rows = [("a1", None, "x"), (None, "b", "y2"), ("c", "d", None), ("e!", "f", "g")]
    df = spark.createDataFrame(rows, "t string, u string, v string")
    out = text.clean_text(df, {"t": "both", "u": "drop_nulls", "v": "strip"}).collect()
    assert [(r["t"], r["u"], r["v"]) for r in out] == [("c", "d", None), ("e", "f", "g")]


def test_bad_operations_fail_before_any_job(spark):
    df = spark.createDataFrame([("a", 1)], "s string, n int")
    with pytest.raises(ValueError):
        text.clean_text(df, {"s": "4"})
    with pytest.raises(ValueError):
        text.clean_text(df, {"nope": "strip"})
    with pytest.raises(ValueError):
        text.clean_text(df, {"n": "strip"})


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=12), min_size=1, max_size=8))
def test_stripping_is_idempotent_and_letters_only(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = text.strip_text(df, "s")
    twice = text.strip_text(once, "s")
    got = [r["s"] for r in once.collect()]
    assert got == [r["s"] for r in twice.collect()]
    assert all(re.fullmatch("[A-Za-z ]*", g) for g in got)
