import datetime as dt

from washbay.operators.merge import merge_newer

T0, T1, T2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1)
TARGET = "id bigint, title string, n int, extra string, loaded_at timestamp_ntz"
INCOMING = "id bigint, title string, n int, arrived_at timestamp_ntz"


def test_newer_rows_replace_older_new_keys_insert_and_rerun_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a", 10, "keep", T1), (2, "b", 20, "keep", T1), (3, "c", 30, "keep", T1), (5, "e", 50, "keep", T1)], TARGET)
    incoming = spark.createDataFrame([(2, "B", None, T2), (3, "C", 33, T0), (4, "D", 40, T2), (5, "E", 55, T1)], INCOMING)
    merged = merge_newer(target, incoming, "id", "loaded_at", "arrived_at", ["title", "n"])
    assert merged.dtypes == target.dtypes
    want = [(1, "a", 10, "keep", T1), (2, "B", None, "keep", T2), (3, "c", 30, "keep", T1), (4, "D", 40, None, T2), (5, "e", 50, "keep", T1)]
    assert sorted(tuple(r) for r in merged.collect()) == want
    again = merge_newer(merged, incoming, "id", "loaded_at", "arrived_at", ["title", "n"])
    assert sorted(tuple(r) for r in again.collect()) == want


def test_empty_sides(spark):
    row, nothing = spark.createDataFrame([(1, "a", 1, T1)], INCOMING), spark.createDataFrame([], TARGET)
    first = merge_newer(nothing, row, "id", "loaded_at", "arrived_at", ["title", "n"])
    assert [tuple(r) for r in first.collect()] == [(1, "a", 1, None, T1)]
    assert merge_newer(first, row.where("false"), "id", "loaded_at", "arrived_at", ["title", "n"]).collect() == first.collect()
