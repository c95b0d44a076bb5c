from tests.compare import rows_of
from washbay.plans.advise import clean_as_advised, plan_rows
from washbay.plans.steps import run_plan, steps_from_rows
from washbay.storage import RunFolder


def test_later_advice_follows_earlier_steps_and_the_plan_runs_again(spark):
    rows = [(i, None if i < 9 else 1, None if i == 3 else f"Film {i % 2}", f"20{i + 10}-02-03") for i in range(10)]
    films = spark.createDataFrame(rows, "film_id int, rare int, title string, premiere string")
    cleaned, steps = clean_as_advised(films, RunFolder(spark, "advice_test").write)
    assert [(s.step, s.params) for s in steps] == [
        ("impute", {"threshold": 0.8, "strategy": "mode"}),
        ("date_features", {"columns": ["premiere"], "part": "year"}),
        # Imputation left no NULL title, so rows need not be dropped.
        ("clean_text", {"operations": {"title": "strip"}}),
        # The sparse column is gone, and the new year column is worth scaling.
        ("scale", {"columns": ["premiere_year_extracted"], "method": "minmax"}),
    ]
    assert cleaned.columns == ["film_id", "title", "premiere", "premiere_year_extracted", "normalized_premiere_year_extracted"]
    again = run_plan(films, steps_from_rows(plan_rows(films, steps, "films").collect()))
    assert rows_of(again.collect()) == rows_of(cleaned.collect())
