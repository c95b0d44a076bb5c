"""A cleaning plan written from the recommenders' advice, each step advised on what the steps before it left."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from washbay.operators import recommend
from washbay.plans.steps import Step, apply_step, validate_plan

PLAN_SCHEMA = "plan_id int, step_no int, step string, table_name string, params string"


def _advised(df: DataFrame, advice: DataFrame) -> dict[str, str]:
    """Action of each advised column, in the table's column order."""
    actions = {r["column_name"]: r["action"] for r in advice.select("column_name", "action").collect()}
    return {c: actions[c] for c in df.columns if c in actions}


def impute_step(df: DataFrame) -> Step:
    return Step("impute", {"threshold": 0.8, "strategy": "mode"})


def date_step(df: DataFrame) -> Step | None:
    found = _advised(df, recommend.recommend_date_columns(df))
    return Step("date_features", {"columns": list(found), "part": "year"}) if found else None


def text_step(df: DataFrame) -> Step | None:
    found = _advised(df, recommend.recommend_text_cleaning(df))
    return Step("clean_text", {"operations": found}) if found else None


def scaling_step(df: DataFrame) -> Step | None:
    found = _advised(df, recommend.recommend_scaling(df))
    return Step("scale", {"columns": list(found), "method": "minmax"}) if found else None


def clean_as_advised(df: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, list[Step]]:
    """Clean ``df`` by the advice on it; return the cleaned table and the plan that leads there.

    Each step is validated before it runs. ``store`` takes a step's output and a name, writes it
    and returns it read back, so the next profile doesn't repeat the work. A step for which no column is
    advised is left out.
    """
    steps = []
    for advise in (impute_step, date_step, text_step, scaling_step):
        step = advise(df)
        if step is not None:
            validate_plan(df.schema, [step])
            df = store(apply_step(df, step), step.step)
            steps.append(step)
    return df, steps


def plan_rows(df: DataFrame, steps: list[Step], table_name: str, plan_id: int = 1) -> DataFrame:
    """The plan as rows of a table of stored plans."""
    rows = [(plan_id, i, s.step, table_name, json.dumps(s.params)) for i, s in enumerate(steps, 1)]
    return df.sparkSession.createDataFrame(rows, PLAN_SCHEMA)
