"""Scaling: min-max to a range, or standardisation by mean and sample deviation.

A fit is one aggregation for all listed columns; the statistics return as a few
doubles per column and the scaled columns are appended in one projection of plain
arithmetic, which stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from washbay.functions.columns import col, field_map, is_numeric, present, require_columns

METHODS = ("minmax", "standard")


@dataclass(frozen=True)
class ScaleStats:
    column_name: str
    method: str
    n: int
    a: float | None  # minimum, or mean
    b: float | None  # maximum, or sample standard deviation


def check_scaling(df: DataFrame, columns, method: str, feature_range=(0.0, 1.0)) -> list[str]:
    """Validate before any job: known method, existing numeric columns, ``lo < hi``."""
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not {method!r}")
    names = require_columns(df, columns)
    fmap = field_map(df)
    bad = [n for n in names if not is_numeric(fmap[n].dataType)]
    if bad:
        raise ValueError(f"scaling needs numeric columns; {bad} are not")
    lo, hi = feature_range
    if not float(lo) < float(hi):
        raise ValueError(f"feature range needs lo < hi, not {feature_range!r}")
    return names


def fit_scaler(df: DataFrame, columns, method: str = "minmax") -> list[ScaleStats]:
    """Statistics of each column over its present values (NULL and NaN left out), one job."""
    names = check_scaling(df, columns, method)
    fmap = field_map(df)
    aggs = []
    for i, n in enumerate(names):
        v = present(col(n), fmap[n].dataType).cast("double")
        aggs.append(F.count(v).alias(f"n{i}"))
        if method == "minmax":
            aggs += [F.min(v).alias(f"a{i}"), F.max(v).alias(f"b{i}")]
        else:
            aggs += [F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"b{i}")]
    r = df.agg(*aggs).collect()[0]
    return [ScaleStats(n, method, r[f"n{i}"], r[f"a{i}"], r[f"b{i}"]) for i, n in enumerate(names)]


def scaled(c: Column, dtype: T.DataType, s: ScaleStats, feature_range=(0.0, 1.0)) -> Column:
    x = present(c, dtype).cast("double")
    if s.n == 0 or s.a is None:
        return F.lit(None).cast("double")
    if s.method == "minmax":
        lo, hi = float(feature_range[0]), float(feature_range[1])
        if s.b == s.a:
            return F.when(x.isNotNull(), F.lit((lo + hi) / 2.0))
        return (x - F.lit(s.a)) / F.lit(s.b - s.a) * F.lit(hi - lo) + F.lit(lo)
    if s.b is None or s.b == 0.0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(s.a)) / F.lit(s.b)


def apply_scaler(df: DataFrame, stats: list[ScaleStats], feature_range=(0.0, 1.0), names=None) -> DataFrame:
    """Append ``normalized_<c>`` (or the given names) as DOUBLE; missing input gives NULL."""
    lo, hi = feature_range
    if not float(lo) < float(hi):
        raise ValueError(f"feature range needs lo < hi, not {feature_range!r}")
    fmap = field_map(df)
    out_names = list(names) if names is not None else [f"normalized_{s.column_name}" for s in stats]
    if len(out_names) != len(stats):
        raise ValueError("one output name is needed per scaled column")
    return df.withColumns(
        {
            o: scaled(col(s.column_name), fmap[s.column_name].dataType, s, feature_range)
            for o, s in zip(out_names, stats)
        }
    )


def scale(df: DataFrame, columns, method: str = "minmax", feature_range=(0.0, 1.0), names=None) -> DataFrame:
    """Fit and append scaled columns. A constant column min-max scales to the range's middle
    and standardises to 0.0, as does a single present value; ``lo >= hi`` is an error."""
    check_scaling(df, columns, method, feature_range)
    return apply_scaler(df, fit_scaler(df, columns, method), feature_range, names)


SCALER_SCHEMA = "column_name string, method string, n bigint, stat_a double, stat_b double"


def scaler_frame(spark: SparkSession, stats: list[ScaleStats]) -> DataFrame:
    """Fitted statistics as a reusable table: min/max or mean/stddev per column."""
    return spark.createDataFrame([(s.column_name, s.method, s.n, s.a, s.b) for s in stats], SCALER_SCHEMA)


def load_scaler(table: DataFrame) -> list[ScaleStats]:
    return [ScaleStats(r["column_name"], r["method"], r["n"], r["stat_a"], r["stat_b"]) for r in table.collect()]


def feature_vector(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Append a dense one-element ML vector of the column as DOUBLE; NULL for NULL or NaN."""
    from pyspark.ml.functions import array_to_vector

    (column,) = check_scaling(df, [column], "minmax")
    x = present(col(column), field_map(df)[column].dataType).cast("double")
    return df.withColumn(name or f"{column}_vector", F.when(x.isNotNull(), array_to_vector(F.array(x))))
