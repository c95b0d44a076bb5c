"""Profiles of days, stored once and merged into profiles of any longer span."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the quantile sketches (rank error under 0.5 %) and of the distinct-count sketches (standard error 1.6 %).
QUANTILE_SIZE, DISTINCT_LOG_SIZE = 1000, 12


def daily_profiles(events: DataFrame, time: str, value: str, distinct: dict[str, str]) -> DataFrame:
    """One row per day of ``time``: row and missing counts, range and quantile sketch of ``value``, and a sketch of the distinct
    values of each column of ``distinct`` (name: column). NULL and NaN are missing."""
    number = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    return events.groupBy(F.col(time).cast("date").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count(number).alias("present"),
        F.min(number).alias("low"),
        F.max(number).alias("high"),
        F.kll_sketch_agg_double(number, QUANTILE_SIZE).alias("quantiles"),
        *(F.hll_sketch_agg(column, DISTINCT_LOG_SIZE).alias(name) for name, column in distinct.items()),
    )


def merge_profiles(profiles: DataFrame, keys: list[str], distinct: list[str]) -> DataFrame:
    """Profiles of spans from the ``profiles`` of their days, grouped by ``keys``; no event is read again."""
    return profiles.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("present").alias("present"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.kll_merge_agg_double("quantiles").alias("quantiles"),
        *(F.hll_union_agg(name).alias(name) for name in distinct),
    )


def rolling_profiles(profiles: DataFrame, days: int, distinct: list[str]) -> DataFrame:
    """A merged profile for every calendar day from the first to the last: that day and the ``days`` - 1 before it."""
    bounds = profiles.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every = bounds.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("window_end"))
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("window_end")
    merged = merge_profiles(profiles.select("*", ends), ["window_end"], distinct)
    return every.join(merged, "window_end", "left")


def quantile(sketch: str, present: str, share: float) -> Column:
    """A quantile of a stored profile, NULL if it has no present value."""
    return F.when(F.col(present) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(share)))
