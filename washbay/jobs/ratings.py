"""Jobs over rating events (``ratings``, the largest table): profiles, fills fitted on
earlier events, scaling, calendar features, review cleaning, de-duplication and
validation against the catalogue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washbay.functions.columns import col
from washbay.functions.dates import SATURDAY_SUNDAY, day_difference, extract_part
from washbay.jobs.tables import load
from washbay.operators import dates, dedup, drift, history, impute, profile, recommend, rolling, scale, sketches, text, validate
from washbay.operators.impute import load_imputation, plan_json
from washbay.storage import RunFolder
from pyspark.sql import types as T

# Events rated before this instant fit the statistics that later events are cleaned with.
FIT_CUTOFF = datetime(2023, 1, 1)


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The rating events table."""
    return load(spark, folder, "ratings")


def wall_clock(moment: datetime):
    """A TIMESTAMP_NTZ literal from text, so neither the driver's nor the session's zone applies."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def fit_rows(df: DataFrame, cutoff: datetime = FIT_CUTOFF) -> DataFrame:
    """Events rated before the cutoff: the ones statistics are fitted on."""
    return df.where(F.col("rated_at") < wall_clock(cutoff))


def apply_rows(df: DataFrame, cutoff: datetime = FIT_CUTOFF) -> DataFrame:
    """Events rated at or after the cutoff: the ones fitted statistics are applied to."""
    return df.where(F.col("rated_at") >= wall_clock(cutoff))


def ratings_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, values with a non-letter and values with a letter per rating text column."""
    return profile.profile_text(ratings(spark, folder))


def ratings_full_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, gaps, exact distinct count, numeric spread and text quality of every rating column."""
    return profile.profile_all_columns(ratings(spark, folder))


def ratings_missing_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per rating column and calendar month of the event, to watch quality drift."""
    return profile.missing_profile_by_period(ratings(spark, folder), "rated_at", "month")


def ratings_mode_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """The mode of each rating column with gaps, in the typed column matching it."""
    return impute.fill_values(ratings(spark, folder), "mode")


def ratings_categorical_mode_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Non-numeric rating columns filled by their mode; numbers untouched."""
    return impute.impute(ratings(spark, folder), None, "mode", numeric=False)


def ratings_numeric_max_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric rating columns filled by their maximum, outliers included."""
    return impute.impute(ratings(spark, folder), None, "max", categorical=False)


def fit_earlier_fill_values(spark: SparkSession, folder: str, run: RunFolder) -> DataFrame:
    """Fit every column's mode on earlier events and store it as a reusable table."""
    df = ratings(spark, folder)
    fitted = impute.fit_imputation(fit_rows(df), None, "mode", only_missing=False)
    return run.write(fitted.to_frame(spark), "fill_values")


def ratings_fill_from_earlier_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fill later events' gaps with modes fitted on earlier events, read back from storage."""
    run = RunFolder(spark, "fill_from_earlier_fit")
    stored = fit_earlier_fill_values(spark, folder, run)
    return load_imputation(stored).transform(apply_rows(ratings(spark, folder)))


def ratings_standardised(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings standardised by mean and sample deviation, appended as ``normalized_rating``."""
    return scale.scale(ratings(spark, folder), ["rating"], "standard")


def ratings_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating wrapped in a one-element ML vector for model libraries."""
    return scale.feature_vector(ratings(spark, folder).select("rating_id", "rating"), "rating")


def ratings_minmax_from_earlier_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max statistics of earlier events, stored, then applied to later events as they are."""
    df = ratings(spark, folder)
    run = RunFolder(spark, "minmax_from_earlier_fit")
    stats = scale.fit_scaler(fit_rows(df), ["rating"], "minmax")
    stored = run.write(scale.scaler_frame(spark, stats), "scaler")
    return scale.apply_scaler(apply_rows(df), scale.load_scaler(stored))


def ratings_watch_month(spark: SparkSession, folder: str) -> DataFrame:
    """The month of the watch date of each event."""
    return dates.extract(ratings(spark, folder), ["watched_on"], "month")


def ratings_event_day(spark: SparkSession, folder: str) -> DataFrame:
    """The day of the month of each event."""
    return dates.extract(ratings(spark, folder), ["rated_at"], "day")


def ratings_event_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The hour of each event."""
    return dates.extract(ratings(spark, folder), ["rated_at"], "hour")


def ratings_arrival_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The minute of each event's arrival."""
    return dates.extract(ratings(spark, folder), ["received_at"], "minute")


def ratings_event_second(spark: SparkSession, folder: str) -> DataFrame:
    """The whole second of each event, fraction dropped."""
    return dates.extract(ratings(spark, folder), ["rated_at"], "second")


def ratings_watch_to_rating_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days from watching a film to rating it."""
    return dates.duration(ratings(spark, folder), "watched_on", "rated_at")


def ratings_time_column_months(spark: SparkSession, folder: str) -> DataFrame:
    """The month of every rating time column, in one projection."""
    return dates.extract(ratings(spark, folder), ["rated_at", "received_at", "watched_on"], "month")


def ratings_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar feature of each event in one projection over the largest table."""
    df = ratings(spark, folder)
    ts = T.TimestampNTZType()
    rated = col("rated_at")
    parts = {p: extract_part(rated, ts, p) for p in ("year", "month", "day", "hour", "minute", "second")}
    return df.select(
        "rating_id",
        "rated_at",
        *[parts[p].alias(p) for p in parts],
        extract_part(rated, ts, "weekday", SATURDAY_SUNDAY).alias("day_type"),
        day_difference(col("watched_on"), T.DateType(), rated, ts).alias("days_since_watched"),
    )


def ratings_reviewed_stripped(spark: SparkSession, folder: str) -> DataFrame:
    """Events with a review, the review stripped to ASCII letters and spaces."""
    return text.drop_and_strip(ratings(spark, folder), "review_text")


def ratings_reviews_any_script(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews stripped to letters of any script and spaces."""
    return text.strip_text(ratings(spark, folder), "review_text", unicode_letters=True)


def guided_imputation(spark: SparkSession, folder: str, threshold: float = 0.8, strategy: str = "mode") -> DataFrame:
    """Profile gaps, record the threshold advice and the choice, then impute and store."""
    df = ratings(spark, folder)
    run = RunFolder(spark, "guided_imputation")
    run.write(profile.profile_missing(df), "missing_profile")
    run.write(recommend.recommend_thresholds(df), "threshold_advice")
    run.write_json(plan_json(threshold=threshold, strategy=strategy), "choice")
    return run.write(impute.impute(df, threshold, strategy), "table")


def ratings_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rating event; repeated deliveries collapse."""
    return dedup.drop_repeated_events(ratings(spark, folder), "rating_id")


def checked_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events with the first failing check, NULL when every check passes."""
    events = dedup.drop_repeated_events(ratings(spark, folder), "rating_id")
    return validate.rating_checks(events, load(spark, folder, "movies"))


def ratings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Events that cannot be used, with the first failing reason; passing events are
    written as the validated table beside the quarantine."""
    run = RunFolder(spark, "rating_validation")
    checked = run.write(checked_ratings(spark, folder), "checked")
    run.write(checked.where(F.col("reason").isNull()).drop("reason"), "validated")
    return run.write(checked.where(F.col("reason").isNotNull()).select("rating_id", "reason"), "quarantine")


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events to an analysis table: one row per event, invalid events quarantined,
    gaps in watch date, device and review filled by mode, reviews stripped to letters,
    and the rating min-max scaled over the rows left."""
    run = RunFolder(spark, "clean_ratings")
    checked = run.write(checked_ratings(spark, folder), "checked")
    run.write(checked.where(F.col("reason").isNotNull()).select("rating_id", "reason"), "quarantine")
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    filled = impute.impute(valid, None, "mode", columns=["watched_on", "device", "review_text"])
    stripped = text.strip_text(filled, "review_text")
    return run.write(scale.scale(stripped, ["rating"], "minmax"), "clean")


def ratings_approx_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values per rating column, exact for small counts."""
    return sketches.approx_distinct(ratings(spark, folder))


def ratings_outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric rating column: quartiles, Tukey fences and counts of values beyond them,
    which flags out-of-range ratings and implausible vote counts before any scaling."""
    return sketches.outlier_report(ratings(spark, folder), ["rating", "helpful_votes"])


def ratings_outliers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The rating outlier report per calendar month of the event time, to watch drift in
    out-of-range ratings and vote counts."""
    return sketches.outlier_report_by_period(ratings(spark, folder), "rated_at", ["rating", "helpful_votes"])


def ratings_approx_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the rating and helpful-vote columns."""
    return sketches.approx_quartiles(ratings(spark, folder), ["rating", "helpful_votes"])


def ratings_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per month after the fit period, how far rating values moved from those the fills were fitted on,
    which tells when to fit again."""
    df = ratings(spark, folder)
    return drift.drift_by_month(fit_rows(df), apply_rows(df), "rated_at", ["rating", "device", "helpful_votes"])


def ratings_with_known_film(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating event with the film's catalogue record as it stood when the rating was made."""
    events = dedup.drop_repeated_events(ratings(spark, folder), "rating_id")
    return history.attach_as_known(events, load(spark, folder, "movies"), "movie_id", "rated_at", "loaded_at")


def ratings_rolling_profile(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Profile of the ratings of every day and the 27 before it, merged from stored profiles of single days."""
    distinct = {"users": "user_id", "films": "movie_id"}
    daily = rolling.daily_profiles(load(spark, folder, "ratings"), "rated_at", "rating", distinct)
    stored = RunFolder(spark, "daily_rating_profiles").write(daily, "profiles")
    merged = rolling.rolling_profiles(stored, days, list(distinct))
    count = lambda name: F.coalesce(F.hll_sketch_estimate(name).cast("double"), F.lit(0.0))
    return merged.select(
        F.col("window_end").alias("day"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce(F.col("row_count") - F.col("present"), F.lit(0)).alias("missing_ratings"),
        F.col("low").alias("min_rating"),
        F.col("high").alias("max_rating"),
        rolling.quantile("quantiles", "present", 0.5).alias("median_rating"),
        count("users").alias("active_users"),
        count("films").alias("rated_films"),
    )


def ratings_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating event with the number and mean of the valid ratings of its user and its film that were known when it was made."""
    events = dedup.drop_repeated_events(load(spark, folder, "ratings"), "rating_id")
    events = RunFolder(spark, "rating_history").write(events, "events")
    valid = events.where(validate.valid_rating(F.col("rating"))).select("user_id", "movie_id", "received_at", "rating")
    out = events.select("rating_id", "movie_id", "user_id", "rating", "rated_at")
    for key, name in (("user_id", "user"), ("movie_id", "film")):
        known = history.totals_as_known(out.select("rating_id", key, "rated_at"), valid, key, "rated_at", "received_at", "rating")
        known = known.select("rating_id", F.col("n").alias(f"{name}_count"), (F.col("total") / F.col("n")).alias(f"{name}_mean"))
        out = out.join(known, "rating_id", "left").withColumn(f"{name}_count", F.coalesce(f"{name}_count", F.lit(0)))
    return out
