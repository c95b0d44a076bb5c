"""How far the values of later periods have moved from those of a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washbay.functions.columns import col, field_map, is_floating, is_missing, require_columns


def value_counts(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """Rows per value of each column, within each group of ``by``: ``column_name, missing, value, n``.

    Values are in text form. All missing ones count together as one value with an empty text.
    """
    fields = field_map(df)
    cells = []
    for name in columns:
        value, kind = col(name), fields[name].dataType
        missing = is_missing(value, kind)
        if is_floating(kind):
            value = value + F.lit(0).cast(kind)  # makes -0.0 the same text as 0.0
        text = F.when(missing, "").otherwise(value.cast("string"))
        cells.append(F.struct(F.lit(name).alias("column_name"), missing.alias("missing"), text.alias("value")))
    unpivoted = df.select(*[col(c) for c in by], F.inline(F.array(*cells)))
    return unpivoted.groupBy(*by, "column_name", "missing", "value").agg(F.count(F.lit(1)).alias("n"))


def drift_by_month(baseline: DataFrame, later: DataFrame, time: str, columns: list[str]) -> DataFrame:
    """Per month of ``later`` and column: rows, distance from the baseline, and values new to it.

    ``distance`` is the total variation distance of the two distributions of values: 0 when all shares
    are equal, 1 when no value is shared, NULL when the baseline has no rows. Columns hold numbers,
    text, dates or booleans.
    """
    require_columns(later, [time, *columns])
    baseline_rows = baseline.count()
    known = value_counts(baseline, columns, []).withColumnRenamed("n", "n_baseline")
    dated = later.withColumn("month_start", F.trunc(col(time), "month"))
    months = dated.groupBy("month_start").agg(F.count(F.lit(1)).alias("row_count"))
    compared = (
        value_counts(dated, columns, ["month_start"])
        .join(known, ["column_name", "missing", "value"], "left")
        .join(months, "month_start")
    )
    # The shared part of two shares, times both row counts: whole numbers, so equal distributions give exactly 0.
    shared = F.least(F.col("n") * F.lit(float(baseline_rows)), F.col("n_baseline") * F.col("row_count").cast("double"))
    summed = compared.groupBy("month_start", "column_name", "row_count").agg(
        F.sum(F.when(F.col("n_baseline").isNotNull(), shared).otherwise(0.0)).alias("shared"),
        F.count_if(F.col("n_baseline").isNull() & ~F.col("missing")).alias("new_values"),
    )
    distance = 1 - F.try_divide(F.col("shared"), F.col("row_count") * F.lit(float(baseline_rows)))
    return summed.select("month_start", "column_name", "row_count", distance.alias("distance"), "new_values")
