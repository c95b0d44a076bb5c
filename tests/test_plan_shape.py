"""Plan checks: no Python in the hot path, and a job count that does not grow with columns."""

import uuid

from washbay.jobs import catalogue, ratings
from washbay.operators import impute, profile


def jobs_run(spark, action):
    """Spark jobs launched by ``action``; adaptive execution is paused, since it submits
    every shuffle stage as a job of its own."""
    sc = spark.sparkContext
    group = f"count-{uuid.uuid4().hex}"
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    sc.setJobGroup(group, group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return len(sc.statusTracker().getJobIdsForGroup(group))


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_no_python_udf_or_pairwise_join_in_the_plans(spark, sf001):
    jobs = (
        catalogue.catalogue_imputation,
        catalogue.catalogue_current_records,
        catalogue.catalogue_threshold_advice,
        catalogue.catalogue_date_column_advice,
        catalogue.guided_scaling,
        ratings.ratings_calendar_features,
        ratings.ratings_full_profile,
        ratings.ratings_distinct_events,
        ratings.checked_ratings,
        ratings.ratings_mode_fill_values,
        ratings.ratings_approx_distinct,
        catalogue.catalogue_text_cleaning,
    )
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        found = [node for node in FORBIDDEN if node in plan]
        assert not found, (job.__name__, found)


def test_imputation_jobs_do_not_grow_with_columns(spark):
    def table(width):
        cols = ", ".join(f"c{i} int" for i in range(width))
        rows = [tuple((r + i) % 3 if (r + i) % 4 else None for i in range(width)) for r in range(20)]
        return spark.createDataFrame(rows, cols)

    narrow, wide = table(3), table(24)
    assert jobs_run(spark, lambda: impute.fit_imputation(narrow, 0.9, "mode")) == jobs_run(
        spark, lambda: impute.fit_imputation(wide, 0.9, "mode")
    )
    assert jobs_run(spark, lambda: profile.profile_missing(narrow).collect()) == jobs_run(
        spark, lambda: profile.profile_missing(wide).collect()
    )
