"""Scaling by rank: each value becomes the share of present values below it."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washbay.functions.columns import col, is_missing, require_columns
from washbay.storage import RunFolder


def values_below(df: DataFrame, column: str, folder: RunFolder) -> DataFrame:
    """(value, below, total) for each distinct present value of ``column``: how many rows are smaller, and how many there are.

    Values are counted, dealt out by range and summed up within each range; the totals of the ranges before come from the driver. So
    no task sees more than its range, and a value that fills half the table is one row.
    """
    present = df.where(~is_missing(col(column), df.schema[column].dataType)).groupBy(col(column).alias("value")).agg(F.count("*").alias("n"))
    ranged = folder.write(present.repartitionByRange("value").withColumn("part", F.spark_partition_id()), f"values-{column}")
    sizes = ranged.groupBy("part").agg(F.sum("n")).orderBy("part").collect()  # one row per range
    ends = list(accumulate((n for _, n in sizes), initial=0))
    before = df.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(sizes, ends)], "part int, before long")
    own = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn("through", F.sum("n").over(own)).join(F.broadcast(before), "part")
    return summed.select("value", (F.col("before") + F.col("through") - F.col("n")).alias("below"), F.lit(ends[-1]).cast("long").alias("total"))


def scale_by_rank(df: DataFrame, columns: list[str], prefix: str = "normalized_") -> DataFrame:
    """``df`` with ``<prefix><column>`` appended for each column: present values strictly smaller, divided by present values less one.

    The smallest value gets 0, equal values share one result, and a missing value gets NULL. A single present value gets 0.
    """
    require_columns(df, columns)
    folder, out = RunFolder(df.sparkSession, "rank-scaling"), df
    for column in columns:
        ranks = values_below(df, column, folder)
        share = F.col("below") / F.greatest(F.col("total") - 1, F.lit(1))
        ranks = ranks.select(F.col("value").alias("__value"), share.alias(f"{prefix}{column}"))
        out = out.join(ranks, col(column) == F.col("__value"), "left").drop("__value")
    return out
