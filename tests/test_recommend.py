import datetime as dt

from washbay.operators import dates, impute, recommend, scale


def by_name(df):
    return {r["column_name"]: r for r in df.collect()}


def test_scaling_advice_skips_identifiers_unit_ranges_and_constants(spark):
    rows = [(i, i * 10, 0.1 * (i % 5), 7, 100 + i, -i) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, user_Key int, share double, constant int, budget int, delta int")
    got = by_name(recommend.recommend_scaling(df))
    assert set(got) == {"budget", "delta"}
    assert got["budget"]["action"] == "minmax" and got["budget"]["explanation"]


def test_threshold_advice(spark):
    rows = [(1, None, None, [1]), (2, None, "a", None), (3, 5, None, None), (4, 6, "b", [2])]
    df = spark.createDataFrame(rows, "a int, b int, c string, arr array<int>")
    got = {r["threshold"]: r for r in recommend.recommend_thresholds(df).collect()}
    assert set(got) == {0.0, 0.5, 0.8}
    assert got[0.0]["n_dropped"] == 3 and got[0.0]["dropped_columns"] == "arr,b,c"
    assert got[0.0]["cells_to_fill"] == 0
    assert got[0.5]["n_dropped"] == 0 and got[0.5]["dropped_columns"] == ""
    assert got[0.5]["cells_to_fill"] == 4  # the array column's gaps are never filled


def test_date_column_advice(spark):
    rows = [(dt.date(2020, 1, i + 1), "2020-01-0%d" % (i + 1) if i < 9 else "junk", "x", 2000 + i) for i in range(10)]
    df = spark.createDataFrame(rows, "d date, s string, t string, year int")
    got = by_name(recommend.recommend_date_columns(df))
    assert set(got) == {"d", "s"}
    assert all(r["duration_possible"] and r["action"] == "year" for r in got.values())
    only = by_name(recommend.recommend_date_columns(df.drop("s")))
    assert set(only) == {"d"} and not only["d"]["duration_possible"]


def test_text_cleaning_advice_spares_numbers_stored_as_text(spark):
    rows = [("Alpha one", "12", "clean", None), (None, "13", "words", "x"), ("Beta!", "\"475\"", "more", "y")]
    df = spark.createDataFrame(rows, "title string, likes string, plain string, tag string")
    got = by_name(recommend.recommend_text_cleaning(df))
    assert got["title"]["action"] == "both"
    assert got["tag"]["action"] == "drop_nulls"
    assert "likes" not in got and "plain" not in got


def test_dotted_names_work_in_every_transform(spark):
    df = spark.createDataFrame([(1.0, dt.date(2020, 1, 1)), (None, None), (3.0, dt.date(2020, 1, 5))], "`a.b` double, `c d` date")
    filled = impute.impute(df, None, "mode")
    assert filled.columns == ["a.b", "c d"] and filled.where("`a.b` is null").count() == 0
    scaled = scale.scale(df, ["a.b"], "minmax")
    assert [r["normalized_a.b"] for r in scaled.collect()] == [0.0, None, 1.0]
    assert [r[-1] for r in dates.extract(df, ["c d"], "day").collect()] == [1, None, 5]
