"""Running the stored cleaning plans (``plans``) on the tables they name."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from washbay.jobs.tables import load
from washbay.plans.steps import PlanError, plan_to_json, run_plan, steps_from_rows, validate_plan
from washbay.storage import RunFolder

OUTCOME_SCHEMA = "plan_id int, valid boolean, output_rows bigint, output_columns int, error string"


def run_stored_plans(spark: SparkSession, folder: str, parallel_plans: int = 4) -> DataFrame:
    """Validate every stored plan against its table's schema, then run the valid ones.

    All plans are validated before any job starts. Each valid plan's result is written
    with the plan beside it; the outcome row gives its row and column counts. An invalid
    plan runs nothing and has NULL counts; the written outcomes table also keeps the reason.
    """
    rows = load(spark, folder, "plans").collect()
    by_plan = defaultdict(list)
    for r in rows:
        by_plan[r["plan_id"]].append(r)
    schemas: dict[str, object] = {}
    checked = {}
    for plan_id, plan_rows in sorted(by_plan.items()):
        tables = {r["table_name"] for r in plan_rows}
        try:
            if len(tables) != 1:
                raise PlanError(f"a plan runs on one table, not {sorted(tables)}")
            (table,) = tables
            if table not in schemas:
                try:
                    schemas[table] = load(spark, folder, table).schema
                except AnalysisException as e:
                    raise PlanError(f"no table {table!r} can be read") from e
            steps = steps_from_rows(plan_rows)
            validate_plan(schemas[table], steps)
            checked[plan_id] = (table, steps, None)
        except PlanError as e:
            checked[plan_id] = (None, None, str(e))
    run = RunFolder(spark, "stored_plans")

    def execute(plan_id: int):
        table, steps, error = checked[plan_id]
        if error is not None:
            return (plan_id, False, None, None, error)
        try:
            planned = run_plan(load(spark, folder, table), steps)
        except PlanError as e:  # such as a step on a column that an earlier one found too sparse to keep
            return (plan_id, False, None, None, str(e))
        result = run.write(planned, f"plan_{plan_id}/table")
        run.write_json(plan_to_json(steps), f"plan_{plan_id}/plan")
        return (plan_id, True, result.count(), len(result.columns), None)

    # Plans are independent, so their jobs are submitted side by side and share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_plans, len(checked)))) as pool:
        outcomes = list(pool.map(execute, sorted(checked)))
    report = run.write(spark.createDataFrame(outcomes, OUTCOME_SCHEMA), "outcomes")
    return report.select("plan_id", "valid", "output_rows", "output_columns").orderBy("plan_id")
