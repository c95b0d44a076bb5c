"""Rapid runs of events per user, reported from a live stream once nothing can change them any more.

Runs are session windows: an event belongs to the run of the one before it if it comes less than the
gap later, and a late event may extend a run or join two. The watermark closes a run when no event within the allowed
lateness can reach it; only then is it written, once, by the exactly-once parquet sink.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from washbay.streaming.running import claim_outputs, start

#: A session also takes an event that comes exactly when it ends, so it ends one microsecond before the day is over.
GAP = "23 hours 59 minutes 59.999999 seconds"
#: One second more than 90 days, as an event exactly as old as the watermark is already too late.
LATENESS = "90 days 1 second"
BURST_SCHEMA = "user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, rating_count long, film_count long"
MARK_SCHEMA = T.StructType([T.StructField("until", T.TimestampNTZType())])


def _instant(time: str) -> Column:
    """The instant at which clocks in UTC show ``time``. A cast would follow the session's zone, whose days may have 23 or 25 hours."""
    parts = (F.date_part(F.lit(part), F.col(time)) for part in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND"))
    return F.make_timestamp(*parts, F.lit("UTC"))


def start_bursts(
    events: DataFrame,
    marks: DataFrame,
    out_path: str,
    checkpoint: str,
    gap: str = GAP,
    lateness: str = LATENESS,
    min_events: int = 3,
    available_now: bool = True,
) -> StreamingQuery:
    """Write each user's runs of at least ``min_events`` ratings to ``out_path``.

    ``events`` needs user_id, rating_id, movie_id and rated_at, the first, second and last never NULL; copies of an event count once.
    ``marks`` is a stream of ``MARK_SCHEMA``: a mark (see ``end_stream``) says that no event up to its time is
    still to come. State holds the events' ids within the lateness and one row per open run, with the run's distinct films.
    """
    claim_outputs(events.sparkSession, checkpoint, out_path)
    rated = events.select("user_id", "rating_id", "movie_id", "rated_at")
    ends = marks.select(*(F.lit(None).cast(rated.schema[c].dataType).alias(c) for c in rated.columns[:3]), F.col("until").alias("rated_at"))
    timed = rated.unionByName(ends).withColumn("instant", _instant("rated_at")).withWatermark("instant", lateness)
    runs = timed.dropDuplicates(["rating_id", "instant"]).groupBy("user_id", F.session_window("instant", gap)).agg(
        F.min("rated_at").alias("started_at"),
        F.max("rated_at").alias("ended_at"),
        F.count("rating_id").alias("rating_count"),
        F.size(F.collect_set("movie_id")).cast("long").alias("film_count"),
    )
    bursts = runs.where(F.col("rating_count") >= min_events).drop("session_window")
    return start(bursts.writeStream.outputMode("append").format("parquet").option("path", out_path), checkpoint, available_now)


def end_stream(spark: SparkSession, marks_path: str) -> None:
    """Say that the stream is over, so that its next run closes all open runs. Events that still come are ignored."""
    spark.createDataFrame([(datetime(9999, 1, 1),)], MARK_SCHEMA).coalesce(1).write.mode("append").parquet(marks_path)
