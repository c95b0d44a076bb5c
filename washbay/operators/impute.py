"""Missing-value treatment: drop sparse columns, then fill gaps with a mode, min or max.

Imputation is fitted with two jobs whatever the column count: one missing-value
profile (to decide what to drop and what needs filling) and one fit of every fill
value (``fit_column_values``). The fitted values come back to the driver as O(columns)
text and are embedded as typed literals in a single projection, so applying them adds
no join and no second read of the fitted input.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from washbay.functions.columns import (
    INTEGRAL_TYPES,
    col,
    field_map,
    is_categorical,
    is_floating,
    is_missing,
    is_numeric,
    require_columns,
)
from washbay.operators.profile import check_threshold, profile_missing
from washbay.operators.values import ColumnStats, fit_column_values, from_text

STRATEGIES = ("mode", "min", "max")


def check_strategy(strategy: str) -> str:
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    return strategy


@dataclass
class Imputation:
    """Fitted imputation: which columns to drop and the fill value of each column to fill."""

    dropped: list[str] = field(default_factory=list)
    values: list[ColumnStats] = field(default_factory=list)
    nan_is_missing: bool = True

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the sparse columns and fill the rest in one projection; rows and order kept."""
        return apply_fill_values(df.drop(*[c for c in self.dropped if c in df.columns]), self.values, self.nan_is_missing)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The fitted state as a reusable table (see ``load_imputation``)."""
        rows = [
            (s.column_name, s.data_type.json(), s.strategy, s.value_count, s.value_text, False) for s in self.values
        ]
        rows += [(c, None, None, None, None, True) for c in self.dropped]
        return spark.createDataFrame(rows, FITTED_SCHEMA)


FITTED_SCHEMA = (
    "column_name string, data_type string, strategy string, value_count bigint, fill_text string, dropped boolean"
)


def load_imputation(table: DataFrame, nan_is_missing: bool = True) -> Imputation:
    """Read a stored fitted-values table back; only the stored values are used."""
    values, dropped = [], []
    for r in table.collect():
        if r["dropped"]:
            dropped.append(r["column_name"])
        else:
            dtype = T._parse_datatype_json_string(r["data_type"])
            values.append(ColumnStats(r["column_name"], dtype, r["strategy"], r["value_count"], r["fill_text"]))
    return Imputation(dropped, values, nan_is_missing)


def apply_fill_values(df: DataFrame, values: list[ColumnStats], nan_is_missing: bool = True) -> DataFrame:
    """Replace missing values by fitted ones; each literal takes its column's own type."""
    fills = {s.column_name: s for s in values if s.value_text is not None and s.column_name in df.columns}
    if not fills:
        return df
    exprs = []
    for f in df.schema.fields:
        s = fills.get(f.name)
        if s is None:
            exprs.append(col(f.name))
            continue
        c = col(f.name)
        fill = from_text(s.value_text, f.dataType)
        if nan_is_missing and is_floating(f.dataType):
            exprs.append(F.when(is_missing(c, f.dataType), fill).otherwise(c).alias(f.name))
        else:
            exprs.append(F.coalesce(c, fill).alias(f.name))
    return df.select(*exprs)


def _targets(df: DataFrame, columns, numeric: bool, categorical: bool) -> list[T.StructField]:
    fmap = field_map(df)
    names = require_columns(df, columns) if columns is not None else list(fmap)
    out = []
    for n in names:
        f = fmap[n]
        if (numeric and is_numeric(f.dataType)) or (categorical and is_categorical(f.dataType)):
            out.append(f)
    return out


def fit_imputation(
    df: DataFrame,
    threshold: float | None = 0.8,
    strategy: str = "mode",
    columns=None,
    numeric: bool = True,
    categorical: bool = True,
    nan_is_missing: bool = True,
    only_missing: bool = True,
) -> Imputation:
    """Decide drops and fit fill values.

    Columns whose missing ratio is strictly above ``threshold`` are dropped (``None``
    drops nothing). Numeric columns of the rest are filled with ``strategy``; non-numeric
    ones (strings, booleans, dates, timestamps, binary) always with their mode; arrays,
    maps and structs are never filled. With ``only_missing`` a profile first limits the fit
    to columns that have a gap; otherwise every target column is fitted, so the values
    can be reused on later data.
    """
    check_strategy(strategy)
    t = check_threshold(threshold) if threshold is not None else None
    targets = _targets(df, columns, numeric, categorical)
    dropped: list[str] = []
    wanted = {f.name for f in targets}
    if only_missing or t is not None:
        profile = {r["column_name"]: r for r in profile_missing(df, nan_is_missing).collect()}
        if t is not None:
            dropped = [
                n for n, r in profile.items() if r["null_ratio"] is not None and r["null_ratio"] > t
            ]
        if only_missing:
            wanted = {n for n in wanted if profile[n]["null_count"] > 0}
    wanted -= set(dropped)
    strategies = {
        f.name: (strategy if is_numeric(f.dataType) else "mode") for f in targets if f.name in wanted
    }
    return Imputation(dropped, fit_column_values(df, strategies, nan_is_missing), nan_is_missing)


def impute(
    df: DataFrame,
    threshold: float | None = 0.8,
    strategy: str = "mode",
    columns=None,
    numeric: bool = True,
    categorical: bool = True,
    nan_is_missing: bool = True,
) -> DataFrame:
    """Whole-table imputation: drop sparse columns, fill the others; rows and order kept."""
    return fit_imputation(df, threshold, strategy, columns, numeric, categorical, nan_is_missing).transform(df)


def sparse_column_report(df: DataFrame, threshold: float = 0.8, nan_is_missing: bool = True) -> DataFrame:
    """One row per column in schema order: position, null ratio, and whether it is kept.

    A column is dropped exactly when its ratio is strictly above the threshold.
    """
    t = check_threshold(threshold)
    positions = F.create_map(*[x for i, n in enumerate(df.columns) for x in (F.lit(n), F.lit(i + 1))])
    prof = profile_missing(df, nan_is_missing)
    return prof.select(
        "column_name",
        positions[F.col("column_name")].cast("int").alias("position"),
        "null_ratio",
        (~F.coalesce(F.col("null_ratio") > F.lit(t), F.lit(False))).alias("kept"),
    )


def drop_sparse_columns(df: DataFrame, threshold: float = 0.8, nan_is_missing: bool = True) -> DataFrame:
    """The input rows without the columns whose missing ratio is strictly above the threshold."""
    report = sparse_column_report(df, threshold, nan_is_missing).where(~F.col("kept")).collect()
    return df.drop(*[r["column_name"] for r in report])


FILL_VALUES_SCHEMA = (
    "column_name string, strategy string, value_count bigint, fill_bigint bigint, fill_double double, "
    "fill_string string, fill_date date, fill_timestamp timestamp_ntz"
)


def fill_values_frame(spark: SparkSession, values: list[ColumnStats]) -> DataFrame:
    """Fitted values as a typed table: each value in the one column matching its type."""
    rows = []
    for s in values:
        kind = (
            "bigint"
            if isinstance(s.data_type, INTEGRAL_TYPES)
            else "double"
            if is_numeric(s.data_type)
            else "date"
            if isinstance(s.data_type, T.DateType)
            else "timestamp"
            if isinstance(s.data_type, (T.TimestampType, T.TimestampNTZType))
            else "string"
        )
        rows.append((s.column_name, s.strategy, s.value_count, s.value_text, kind))
    raw = spark.createDataFrame(rows, "column_name string, strategy string, value_count bigint, t string, kind string")

    def typed(kind: str, dtype: str):
        return F.when(F.col("kind") == kind, F.col("t").cast(dtype))

    return raw.select(
        "column_name",
        "strategy",
        "value_count",
        typed("bigint", "bigint").alias("fill_bigint"),
        typed("double", "double").alias("fill_double"),
        typed("string", "string").alias("fill_string"),
        typed("date", "date").alias("fill_date"),
        typed("timestamp", "timestamp_ntz").alias("fill_timestamp"),
    )


def fill_values(df: DataFrame, strategy: str = "mode", columns=None, nan_is_missing: bool = True) -> DataFrame:
    """Fill value of each column holding a gap, by ``strategy`` (mode for non-numeric columns)."""
    fitted = fit_imputation(df, None, strategy, columns, nan_is_missing=nan_is_missing)
    return fill_values_frame(df.sparkSession, fitted.values)


def plan_json(**params) -> str:
    return json.dumps(params, sort_keys=True)


__all__ = [
    "Imputation",
    "fit_imputation",
    "impute",
    "apply_fill_values",
    "load_imputation",
    "sparse_column_report",
    "drop_sparse_columns",
    "fill_values",
    "fill_values_frame",
]
