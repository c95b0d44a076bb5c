"""Streaming jobs over rating events read in arrival order, with checkpointed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from washbay.jobs.ratings import FIT_CUTOFF, apply_rows, fit_rows, ratings
from washbay.jobs.tables import table_path
from washbay.operators import impute
from washbay.operators.impute import load_imputation
from washbay.storage import RunFolder
from washbay.streaming import bursts
from washbay.streaming import running as streams


def _events(spark: SparkSession, folder: str, files_per_batch: int | None) -> DataFrame:
    schema = ratings(spark, folder).schema
    return streams.read_stream(spark, table_path(folder, "ratings"), schema, files_per_batch)


def _running(spark: SparkSession, folder: str, kind: str, files_per_batch: int | None) -> DataFrame:
    run = RunFolder(spark, f"stream_{kind}_profile")
    q = streams.start_running_profile(
        _events(spark, folder, files_per_batch), kind, run.path("profile"), run.path("checkpoint")
    )
    streams.run_to_end(q)
    return run.read("profile")


def stream_missing_profile(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Running missing-value profile of the rating stream."""
    return _running(spark, folder, "missing", files_per_batch)


def stream_numeric_profile(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Running numeric profile of the rating stream."""
    return _running(spark, folder, "numeric", files_per_batch)


def stream_text_profile(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Running text-quality profile of the rating stream."""
    return _running(spark, folder, "text", files_per_batch)


def stream_daily_profile(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Per event day: events, missing ratings and mean rating, updated as late events arrive."""
    run = RunFolder(spark, "stream_daily_profile")
    q = streams.start_daily_profile(
        _events(spark, folder, files_per_batch), "rated_at", "rating", run.path("daily"), run.path("checkpoint")
    )
    streams.run_to_end(q)
    return streams.read_daily_profile(spark, run.path("daily")).selectExpr(
        "event_day", "row_count", "missing_values as missing_ratings", "mean_value as mean_rating"
    )


def stream_distinct_events(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The rating stream with each event emitted once."""
    run = RunFolder(spark, "stream_distinct_events")
    q = streams.start_dedup(
        _events(spark, folder, files_per_batch), "rating_id", run.path("events"), run.path("checkpoint")
    )
    streams.run_to_end(q)
    return run.read("events")


def stream_fill_from_earlier_fit(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Fit modes on earlier events and store them before the stream starts; the stream of
    later events is filled from the stored values only."""
    run = RunFolder(spark, "stream_fill")
    df = ratings(spark, folder)
    fitted = impute.fit_imputation(fit_rows(df, FIT_CUTOFF), None, "mode", only_missing=False)
    stored = load_imputation(run.write(fitted.to_frame(spark), "fill_values"))
    later = apply_rows(_events(spark, folder, files_per_batch), FIT_CUTOFF)
    q = streams.start_fill(later, stored, run.path("filled"), run.path("checkpoint"))
    streams.run_to_end(q)
    return run.read("filled")


def stream_bursts(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Each user's bursts of ratings: at least three, each less than a day after the one before.

    Bursts are written as soon as no event up to 90 days late can change them. When the table has streamed to its
    end, the query goes on from its checkpoint with the stream declared over, which closes the runs still open.
    """
    run = RunFolder(spark, "stream_bursts")
    spark.createDataFrame([], bursts.MARK_SCHEMA).write.parquet(run.path("marks"))

    def go_on() -> None:
        marks = streams.read_stream(spark, run.path("marks"), bursts.MARK_SCHEMA)
        events = _events(spark, folder, files_per_batch)
        streams.run_to_end(bursts.start_bursts(events, marks, run.path("bursts"), run.path("checkpoint")))

    go_on()
    bursts.end_stream(spark, run.path("marks"))
    go_on()
    return spark.read.schema(bursts.BURST_SCHEMA).parquet(run.path("bursts"))  # may be empty
