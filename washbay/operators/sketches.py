"""Approximate statistics with stated error bounds, for tables too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from washbay.functions.columns import col, field_map, is_numeric, present, require_columns

# Theta sketches keep 2^14 hashes: counts below that are exact, and the standard error beyond is 0.8 %.
LOG_SKETCH_SIZE = 14


def approx_distinct(df: DataFrame, columns=None, log_size: int = LOG_SKETCH_SIZE) -> DataFrame:
    """Estimated distinct present values per column (NULL, and NaN in floats, left out), in one pass."""
    names = require_columns(df, columns) if columns is not None else [
        f.name for f in df.schema.fields if not isinstance(f.dataType, T.MapType)
    ]
    fmap = field_map(df)
    rows = []
    for n in names:
        value = present(col(n), fmap[n].dataType)
        sketch = F.theta_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), log_size)
        estimate = F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))
        rows.append(F.struct(F.lit(n).alias("column_name"), estimate.alias("approx_distinct")))
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def approx_quartiles(df: DataFrame, columns=None, accuracy: int = 10000) -> DataFrame:
    """p25, p50, p75 of numeric columns over present values; rank error about 1/accuracy of n."""
    fmap = field_map(df)
    names = require_columns(df, columns) if columns is not None else [
        f.name for f in df.schema.fields if is_numeric(f.dataType)
    ]
    aggs = [
        F.percentile_approx(present(col(n), fmap[n].dataType).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")
        for i, n in enumerate(names)
    ]
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"q{i}")[0].alias("p25"),
            F.col(f"q{i}")[1].alias("p50"),
            F.col(f"q{i}")[2].alias("p75"),
        )
        for i, n in enumerate(names)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def outlier_report(df: DataFrame, columns=None, whisker: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Per numeric column: quartiles, Tukey fences (``whisker`` interquartile ranges beyond
    them) and how many present values fall below and above.

    Two aggregations whatever the column count: approximate quartiles, then exact counts
    against fences embedded as literals.
    """
    quartiles = {r["column_name"]: r for r in approx_quartiles(df, columns, accuracy).collect()}
    fmap = field_map(df)
    names = [n for n in quartiles if quartiles[n]["p25"] is not None]
    schema = (
        "column_name string, n bigint, p25 double, p75 double, low_fence double, high_fence double, "
        "below bigint, above bigint"
    )
    if not names:
        return df.sparkSession.createDataFrame([], schema)
    fences = {}
    for n in names:
        q1, q3 = quartiles[n]["p25"], quartiles[n]["p75"]
        fences[n] = (q1, q3, q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1))
    aggs = []
    for i, n in enumerate(names):
        v = present(col(n), fmap[n].dataType).cast("double")
        lo, hi = fences[n][2], fences[n][3]
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v < F.lit(lo)).alias(f"b{i}"),
            F.count_if(v > F.lit(hi)).alias(f"a{i}"),
        ]
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("n"),
            F.lit(fences[n][0]).alias("p25"),
            F.lit(fences[n][1]).alias("p75"),
            F.lit(fences[n][2]).alias("low_fence"),
            F.lit(fences[n][3]).alias("high_fence"),
            F.col(f"b{i}").cast("bigint").alias("below"),
            F.col(f"a{i}").cast("bigint").alias("above"),
        )
        for i, n in enumerate(names)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def outlier_report_by_period(
    df: DataFrame, time_column: str, columns, unit: str = "month", whisker: float = 1.5, accuracy: int = 1000
) -> DataFrame:
    """The outlier report per calendar period of a time column, to watch drift.

    Pass 1 groups by period for approximate quartiles of every column (rank error about
    1/accuracy of each period's count; every period keeps its own sketch, so the default
    is coarser than for a whole table); the fences (one
    row per period and column, bounded by the calendar span) are broadcast to pass 2,
    which counts the values beyond them exactly. Both passes aggregate partially before
    their shuffle, so a busy period costs no more than a quiet one.
    """
    if unit not in ("month", "quarter", "year", "week"):
        raise ValueError(f"unit must be month, quarter, year or week, not {unit!r}")
    names = require_columns(df, columns)
    fmap = field_map(df)
    bad = [n for n in names if not is_numeric(fmap[n].dataType)]
    if bad:
        raise ValueError(f"outlier reports need numeric columns; {bad} are not")
    period = F.trunc(col(time_column), unit).alias("period_start")
    values = {n: present(col(n), fmap[n].dataType).cast("double") for n in names}
    quartiles = df.groupBy(period).agg(
        *[F.percentile_approx(values[n], [0.25, 0.75], accuracy).alias(f"q{i}") for i, n in enumerate(names)]
    )
    fences = quartiles.select(
        "period_start",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.col(f"q{i}")[0].alias("p25"),
                        F.col(f"q{i}")[1].alias("p75"),
                    )
                    for i, n in enumerate(names)
                ]
            )
        ),
    ).where(F.col("p25").isNotNull())
    iqr = F.col("p75") - F.col("p25")
    fences = fences.select(
        "period_start",
        "column_name",
        "p25",
        "p75",
        (F.col("p25") - F.lit(whisker) * iqr).alias("low_fence"),
        (F.col("p75") + F.lit(whisker) * iqr).alias("high_fence"),
    )
    pairs = df.select(
        F.trunc(col(time_column), unit).alias("period_start"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), values[n].alias("v")) for n in names])),
    ).where(F.col("v").isNotNull())
    joined = pairs.join(F.broadcast(fences), ["period_start", "column_name"])
    counts = joined.groupBy("period_start", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("v") < F.col("low_fence")).alias("below"),
        F.count_if(F.col("v") > F.col("high_fence")).alias("above"),
    )
    return counts.join(fences, ["period_start", "column_name"]).select(
        "period_start",
        "column_name",
        F.col("n").cast("bigint"),
        "p25",
        "p75",
        "low_fence",
        "high_fence",
        F.col("below").cast("bigint"),
        F.col("above").cast("bigint"),
    )
