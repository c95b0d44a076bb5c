"""Jobs over the film catalogue (``movies``): profiles, imputation, scaling, dates, text,
recommendations, guided cleaning and current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washbay.functions.columns import select_by_type
from washbay.jobs.tables import load
from washbay.operators import correlation, dates, dedup, history, impute, profile, ranks, recommend, recover, scale, text
from washbay.plans.advise import clean_as_advised, plan_rows
from washbay.plans.steps import Step, plan_to_json, run_plan
from washbay.storage import RunFolder


def movies(spark: SparkSession, folder: str) -> DataFrame:
    """The film catalogue table."""
    return load(spark, folder, "movies")


def catalogue_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Only the numeric columns of the catalogue, rows unchanged."""
    return select_by_type(movies(spark, folder), "numeric")


def catalogue_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Only the top-level text columns of the catalogue, rows unchanged."""
    return select_by_type(movies(spark, folder), "string")


def catalogue_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Present count, mean, sample deviation, min and max of every numeric catalogue column."""
    return profile.profile_numeric(movies(spark, folder))


def catalogue_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, missing count, ratio and percentage of every catalogue column."""
    return profile.profile_missing(movies(spark, folder))


def catalogue_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs and character quality of every catalogue text column (titles, colours, dates as text)."""
    return profile.profile_text(movies(spark, folder))


def catalogue_imputation_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue columns with at least one missing value, which imputation must fill."""
    return profile.imputation_candidates(movies(spark, folder))


def catalogue_drop_candidates(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Catalogue columns more than ``threshold`` missing, which imputation would drop."""
    return profile.drop_candidates(movies(spark, folder), threshold)


def catalogue_sparse_column_drop(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Decide which columns are too sparse, write the table without them, and return the
    decisions (position, ratio, kept), which describe the written table's schema."""
    df = movies(spark, folder)
    run = RunFolder(spark, "sparse_column_drop")
    report = run.write(impute.sparse_column_report(df, threshold), "decisions")
    dropped = [r["column_name"] for r in report.where(~F.col("kept")).select("column_name").collect()]
    run.write(df.drop(*dropped), "table")
    return report.orderBy("position")


def catalogue_numeric_mode_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric catalogue columns with gaps filled by their mode; other columns untouched."""
    return impute.impute(movies(spark, folder), None, "mode", categorical=False)


def catalogue_numeric_min_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric catalogue columns with gaps filled by their minimum; other columns untouched."""
    return impute.impute(movies(spark, folder), None, "min", categorical=False)


def catalogue_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Drop columns over 80% missing; fill numeric ones by minimum, the rest by mode."""
    return impute.impute(movies(spark, folder), 0.8, "min")


def catalogue_budget_minmax(spark: SparkSession, folder: str) -> DataFrame:
    """The budget min-max scaled to -1..1, appended as ``normalized_budget``."""
    return scale.scale(movies(spark, folder), ["budget"], "minmax", (-1.0, 1.0))


def catalogue_standardised_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Duration, gross and score standardised in one fit, appended as ``normalized_<c>``."""
    return scale.scale(movies(spark, folder), ["duration", "gross", "imdb_score"], "standard")


def catalogue_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """The release year of each record, from ``title_date``."""
    return dates.extract(movies(spark, folder), ["title_date"], "year")


def catalogue_release_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each release date falls on a weekend (ISO Saturday, Sunday) or a weekday."""
    return dates.extract(movies(spark, folder), ["title_date"], "weekday", weekend_days=(6, 7))


def catalogue_premiere_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text premiere dates parsed strictly to TIMESTAMP_NTZ; bad text gives NULL."""
    return dates.parse_dates(movies(spark, folder), ["premiere_text"])


def catalogue_titled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue records that have a title."""
    return text.drop_null_text(movies(spark, folder), "movie_title")


def catalogue_stripped_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles stripped to ASCII letters and spaces, in place."""
    return text.strip_text(movies(spark, folder), "movie_title")


def catalogue_text_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaning operation per text column in one job: titles both, colour drop_nulls, premiere text strip."""
    ops = {"movie_title": "both", "color": "drop_nulls", "premiere_text": "strip"}
    return text.clean_text(movies(spark, folder), ops)


def catalogue_scaling_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric catalogue columns worth min-max scaling, with the reason."""
    return recommend.recommend_scaling(movies(spark, folder))


def catalogue_threshold_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate drop thresholds and what each would drop and leave to fill."""
    return recommend.recommend_thresholds(movies(spark, folder))


def catalogue_date_column_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue columns holding dates, and whether a duration between two is possible."""
    return recommend.recommend_date_columns(movies(spark, folder))


def catalogue_text_cleaning_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue text columns to clean, and how."""
    return recommend.recommend_text_cleaning(movies(spark, folder))


def catalogue_cleaning_advice(spark: SparkSession, folder: str) -> DataFrame:
    """All advice on one table: which columns to impute (thresholds), parse as dates, clean
    as text or scale, each with its reason. A deterministic stand-in for asking a person
    or an assistant: every rule is a query over full-table profiles."""
    df = movies(spark, folder)
    thresholds = recommend.recommend_thresholds(df).select(
        F.lit("impute").alias("area"),
        F.lit(None).cast("string").alias("column_name"),
        F.format_string("threshold %s", F.col("threshold").cast("string")).alias("action"),
        "explanation",
    )
    dated = recommend.recommend_date_columns(df).select(
        F.lit("date_features").alias("area"), "column_name", "action", "explanation"
    )
    texts = recommend.recommend_text_cleaning(df).select(F.lit("clean_text").alias("area"), "column_name", "action", "explanation")
    scaled = recommend.recommend_scaling(df).select(F.lit("scale").alias("area"), "column_name", "action", "explanation")
    return thresholds.unionByName(dated).unionByName(texts).unionByName(scaled)


def guided_date_features(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the date-like columns, record the advice, and append each one's year."""
    df = movies(spark, folder)
    run = RunFolder(spark, "guided_date_features")
    advice = run.write(recommend.recommend_date_columns(df), "date_column_advice").collect()
    order = {c: i for i, c in enumerate(df.columns)}
    chosen = sorted((r["column_name"] for r in advice), key=order.get)
    return dates.extract(df, chosen, "year") if chosen else df


def guided_text_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Profile text columns, record the advice, and apply each recommended action."""
    df = movies(spark, folder)
    run = RunFolder(spark, "guided_text_cleaning")
    run.write(profile.profile_text(df), "text_profile")
    advice = run.write(recommend.recommend_text_cleaning(df), "text_cleaning_advice").collect()
    ops = {r["column_name"]: r["action"] for r in advice}
    return text.clean_text(df, ops) if ops else df


def guided_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Profile numeric columns, record the advice, and append min-max values of each pick."""
    df = movies(spark, folder)
    run = RunFolder(spark, "guided_scaling")
    run.write(profile.profile_numeric(df), "numeric_profile")
    advice = run.write(recommend.recommend_scaling(df), "scaling_advice").collect()
    order = {c: i for i, c in enumerate(df.columns)}
    chosen = sorted((r["column_name"] for r in advice), key=order.get)
    return scale.scale(df, chosen, "minmax") if chosen else df


def catalogue_current_records(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered version of each film; exact re-sends collapse."""
    return dedup.latest_versions(movies(spark, folder), "movie_id", "loaded_at")


# The cleaning steps in the order an interactive session takes them.
CHAINED_PLAN = [
    Step("impute", {"threshold": 0.8, "strategy": "mode"}),
    Step("date_features", {"columns": ["title_date"], "part": "year"}),
    Step("clean_text", {"operations": {"movie_title": "strip"}}),
    Step("scale", {"columns": ["imdb_score"], "method": "minmax"}),
]


def catalogue_chained_cleaning(spark: SparkSession, folder: str, steps=None) -> DataFrame:
    """Impute, add the release year, strip titles and min-max the score, from a plan that
    is validated first and stored beside the cleaned table."""
    steps = steps or CHAINED_PLAN
    df = movies(spark, folder)
    cleaned = run_plan(df, steps)
    run = RunFolder(spark, "chained_cleaning")
    run.write_json(plan_to_json(steps), "plan")
    return run.write(cleaned, "table")


def catalogue_advised_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the catalogue as the recommenders advise, each step on the output of the one before;
    the plan is stored as rows of the plans table, so it can be run again."""
    run = RunFolder(spark, "advised_cleaning")
    cleaned, steps = clean_as_advised(movies(spark, folder), run.write)
    run.write(plan_rows(cleaned, steps, "movies"), "plan")
    return cleaned


def catalogue_consolidated_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per film, each gap filled with the newest value that the film ever had."""
    return history.consolidate(movies(spark, folder), "movie_id", "loaded_at")


def catalogue_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each pair of numeric catalogue columns, which shows columns that repeat each other."""
    numbers = [c for c in catalogue_numeric_columns(spark, folder).columns if c != "movie_id"]
    return correlation.correlate(movies(spark, folder), numbers)


def catalogue_recovered_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with number columns that arrived as text turned into numbers; values that
    are no numbers are written apart with their column and film."""
    df = movies(spark, folder)
    found = recover.numeric_text_columns(df)
    RunFolder(spark, "recovered_numbers").write(recover.unconverted_values(df, found, "movie_id"), "unconverted")
    return recover.to_numbers(df, found)


def catalogue_rank_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with its heavy-tailed columns scaled by rank, appended."""
    return ranks.scale_by_rank(movies(spark, folder), ["gross", "budget", "num_voted_users", "cast_total_likes"])
