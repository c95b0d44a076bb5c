import pytest

from washbay.jobs import plans as stored
from washbay.plans.steps import PlanError, Step, plan_from_json, plan_to_json, run_plan, validate_plan


@pytest.fixture
def table(spark):
    rows = [(1, "Ab1", "2020-01-04", 3.0, None), (2, None, "2020-01-05", None, 2), (3, "Cd", None, 5.0, 2)]
    return spark.createDataFrame(rows, "id int, title string, day string, score double, n int")


@pytest.mark.parametrize(
    "steps",
    [
        [Step("impute", {"threshold": 0.9, "strategy": "median"})],
        [Step("impute", {"threshold": 1.5, "strategy": "min"})],
        [Step("impute", {"threshold": True, "strategy": "min"})],
        [Step("scale", {"columns": ["score"], "method": "zscore"})],
        [Step("scale", {"columns": ["title"], "method": "minmax"})],
        [Step("scale", {"columns": ["score"], "method": "minmax", "range": [1, 1]})],
        [Step("date_features", {"columns": ["missing"], "part": "month"})],
        [Step("date_features", {"columns": ["day"], "part": "week"})],
        [Step("date_features", {"part": "duration", "start": "day"})],
        [Step("clean_text", {"operations": {"title": "4"}})],
        [Step("clean_text", {"operations": {"score": "strip"}})],
        [Step("shuffle", {})],
        [],
    ],
)
def test_invalid_plans_are_rejected_from_the_schema_alone(table, steps):
    with pytest.raises(PlanError):
        validate_plan(table.schema, steps)


def test_columns_added_by_a_step_can_be_used_later(table):
    steps = [
        Step("date_features", {"columns": ["day"], "part": "day"}),
        Step("scale", {"columns": ["day_day_extracted"], "method": "minmax"}),
    ]
    out = run_plan(table, steps)
    assert out.columns[-1] == "normalized_day_day_extracted"
    assert [r[-1] for r in out.orderBy("id").collect()] == [0.0, 1.0, None]


def test_chained_steps_fit_on_the_previous_output(table):
    steps = [
        Step("impute", {"threshold": 0.8, "strategy": "max"}),
        Step("clean_text", {"operations": {"title": "both"}}),
        Step("scale", {"columns": ["score"], "method": "minmax"}),
    ]
    out = run_plan(table, steps).orderBy("id").collect()
    assert [r["title"] for r in out] == ["Ab", "Ab", "Cd"]
    assert [r["score"] for r in out] == [3.0, 5.0, 5.0]
    assert [r["normalized_score"] for r in out] == [0.0, 1.0, 1.0]
    assert plan_from_json(plan_to_json(steps)) == steps


def test_stored_plans(spark, sf001):
    out = {r["plan_id"]: r for r in stored.run_stored_plans(spark, sf001).collect()}
    assert len(out) == 8
    assert sorted(p for p, r in out.items() if not r["valid"]) == [6, 7]
    assert out[6]["output_rows"] is None and out[7]["output_columns"] is None
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    assert out[1]["output_rows"] == movies.count() and out[1]["output_columns"] == len(movies.columns) + 2


def test_a_plan_that_loses_a_column_it_needs_leaves_the_others_alone(spark, tmp_path):
    spark.createDataFrame([(1, None, 2.0), (2, None, 4.0)], "id int, gap int, score double").write.parquet(f"{tmp_path}/films.parquet")
    rows = [
        (1, 1, "impute", "films", '{"threshold": 0.5, "strategy": "max"}'),
        (1, 2, "scale", "films", '{"columns": ["gap"], "method": "minmax"}'),
        (2, 1, "scale", "films", '{"columns": ["score"], "method": "minmax"}'),
    ]
    spark.createDataFrame(rows, "plan_id int, step_no int, step string, table_name string, params string").write.parquet(f"{tmp_path}/plans.parquet")
    out = {r["plan_id"]: tuple(r)[1:] for r in stored.run_stored_plans(spark, str(tmp_path)).collect()}
    assert out == {1: (False, None, None), 2: (True, 2, 4)}


def test_a_plan_for_an_unknown_table_leaves_the_others_alone(spark, tmp_path):
    spark.createDataFrame([(1.0,), (3.0,)], "x double").write.parquet(f"{tmp_path}/movies.parquet")
    step = '{"columns": ["x"], "method": "minmax"}'
    rows = [(1, 1, "scale", "nowhere", step), (2, 1, "scale", "movies", step)]
    spark.createDataFrame(rows, "plan_id int, step_no int, step string, table_name string, params string").write.parquet(f"{tmp_path}/plans.parquet")
    out = {r["plan_id"]: tuple(r)[1:] for r in stored.run_stored_plans(spark, str(tmp_path)).collect()}
    assert out == {1: (False, None, None), 2: (True, 2, 2)}
