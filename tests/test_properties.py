"""Laws that hold for any input: repartitioning changes no result, imputation keeps rows,
types and present values, and durations negate when their columns swap."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import rows_of
from washbay.operators import dates, impute, profile, scale

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
cells = st.tuples(
    st.one_of(st.none(), st.integers(-5, 5)),
    st.one_of(st.none(), st.sampled_from(["a", "b", "", " c"])),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-10, 10)),
    st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 9))),
)
SCHEMA = "n int, s string, x double, d date"


@SETTINGS
@given(st.lists(cells, min_size=1, max_size=25))
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    spread = df.repartition(5)
    for job in (
        lambda t: profile.profile_missing(t),
        lambda t: profile.profile_numeric(t),
        lambda t: impute.impute(t, 0.9, "mode"),
        lambda t: scale.scale(t, ["x", "n"], "standard"),
    ):
        assert rows_of(job(df).collect(), 6) == rows_of(job(spread).collect(), 6)


@SETTINGS
@given(st.lists(cells, min_size=1, max_size=25), st.sampled_from(["mode", "min", "max"]))
def test_imputation_keeps_rows_types_and_present_values(spark, rows, strategy):
    df = spark.createDataFrame(rows, SCHEMA)
    out = impute.impute(df, None, strategy)
    assert out.schema.simpleString() == df.schema.simpleString()
    got = out.collect()
    assert len(got) == len(rows)
    for before, after in zip(rows, got):
        for i, v in enumerate(before):
            if v is not None and not (isinstance(v, float) and v != v):
                assert after[i] == v


@SETTINGS
@given(st.lists(st.tuples(st.dates(dt.date(1990, 1, 1), dt.date(2030, 1, 1)),
                          st.one_of(st.none(), st.dates(dt.date(1990, 1, 1), dt.date(2030, 1, 1)))), min_size=1, max_size=10))
def test_swapping_duration_columns_negates_it(spark, rows):
    df = spark.createDataFrame(rows, "a date, b date")
    forward = [r[-1] for r in dates.duration(df, "a", "b").collect()]
    backward = [r[-1] for r in dates.duration(df, "b", "a").collect()]
    assert forward == [None if v is None else -v for v in backward]
