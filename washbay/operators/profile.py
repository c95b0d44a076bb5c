"""Column profiles: missing values, numeric spread and text quality.

Every profile is one aggregation over the whole table, however many columns it has:
Spark combines partial aggregates map-side and sends one small row per task to the
final aggregate, so the cost is one scan. The single statistics row is then turned
into one row per column with ``inline``. Results stay lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from washbay.functions.columns import col, empty_frame, is_missing, is_numeric, present, type_name
from washbay.functions.text import has_letter, has_non_letter

MISSING_SCHEMA = "column_name string, row_count bigint, null_count bigint, null_ratio double, null_pct double"
NUMERIC_SCHEMA = "column_name string, n bigint, mean double, stddev double, min_value double, max_value double"
TEXT_SCHEMA = (
    "column_name string, row_count bigint, null_count bigint, non_alpha_count bigint, with_letter_count bigint"
)


def _unpivot(stats: DataFrame, rows: list[Column], keep: list[str] = ()) -> DataFrame:
    return stats.select(*[F.col(k) for k in keep], F.inline(F.array(*rows)))


def ratio(count: Column, total: Column) -> Column:
    """count / total as DOUBLE, NULL when there are no rows."""
    return F.try_divide(count.cast("double"), total.cast("double"))


def percent(r: Column) -> Column:
    """A ratio as a percentage rounded half up to two decimals."""
    return F.round(r * F.lit(100.0), 2)


def missing_spec(schema: T.StructType, nan_is_missing: bool = True):
    """Aggregates of the missing-value profile, and the step that turns their single row
    into one row per column. Shared by batch profiles and running (streaming) ones."""
    fields = schema.fields
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [
        F.count_if(is_missing(col(f.name), f.dataType, nan_is_missing)).alias(f"m{i}")
        for i, f in enumerate(fields)
    ]
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("null_count"))
        for i, f in enumerate(fields)
    ]

    def finish(stats: DataFrame) -> DataFrame:
        out = _unpivot(stats, rows, ["row_count"])
        r = ratio(F.col("null_count"), F.col("row_count"))
        return out.select(
            "column_name",
            F.col("row_count").cast("bigint"),
            F.col("null_count").cast("bigint"),
            r.alias("null_ratio"),
            percent(r).alias("null_pct"),
        )

    return aggs, finish


def profile_missing(df: DataFrame, nan_is_missing: bool = True) -> DataFrame:
    """Per column: row count, missing count, missing ratio and percentage.

    Missing means NULL, and NaN in FLOAT and DOUBLE columns unless ``nan_is_missing`` is
    False. Empty strings, empty lists and structs holding NULL fields are values.
    """
    if not df.schema.fields:
        return empty_frame(df.sparkSession, MISSING_SCHEMA)
    aggs, finish = missing_spec(df.schema, nan_is_missing)
    return finish(df.agg(*aggs))


def imputation_candidates(df: DataFrame, nan_is_missing: bool = True) -> DataFrame:
    """Columns with at least one missing value."""
    return profile_missing(df, nan_is_missing).where(F.col("null_ratio") > 0)


def check_threshold(threshold: float) -> float:
    t = float(threshold)
    if not 0.0 <= t <= 1.0:
        raise ValueError(f"threshold must lie within 0..1, not {threshold!r}")
    return t


def drop_candidates(df: DataFrame, threshold: float = 0.8, nan_is_missing: bool = True) -> DataFrame:
    """Columns whose missing ratio is strictly above ``threshold``."""
    t = check_threshold(threshold)
    return profile_missing(df, nan_is_missing).where(F.col("null_ratio") > F.lit(t))


def numeric_aggregates(name: str, dtype: T.DataType, tag: str) -> list[Column]:
    v = present(col(name), dtype).cast("double")
    return [
        F.count(v).alias(f"n{tag}"),
        F.avg(v).alias(f"a{tag}"),
        F.stddev_samp(v).alias(f"s{tag}"),
        F.min(v).alias(f"lo{tag}"),
        F.max(v).alias(f"hi{tag}"),
    ]


def numeric_row(name: str, tag: str) -> Column:
    return F.struct(
        F.lit(name).alias("column_name"),
        F.col(f"n{tag}").cast("bigint").alias("n"),
        F.col(f"a{tag}").alias("mean"),
        F.col(f"s{tag}").alias("stddev"),
        F.col(f"lo{tag}").alias("min_value"),
        F.col(f"hi{tag}").alias("max_value"),
    )


def numeric_fields(schema: T.StructType, columns=None) -> list[T.StructField]:
    fields = [f for f in schema.fields if is_numeric(f.dataType)]
    if columns is not None:
        wanted = set(columns)
        fields = [f for f in fields if f.name in wanted]
    return fields


def numeric_spec(schema: T.StructType, columns=None):
    """Aggregates of the numeric profile and the step that unpivots their row."""
    fields = numeric_fields(schema, columns)
    aggs = [a for i, f in enumerate(fields) for a in numeric_aggregates(f.name, f.dataType, str(i))]
    rows = [numeric_row(f.name, str(i)) for i, f in enumerate(fields)]
    return aggs, lambda stats: _unpivot(stats, rows)


def profile_numeric(df: DataFrame, columns=None) -> DataFrame:
    """Per numeric column: present count, mean, sample standard deviation, min and max.

    NULL and NaN are left out. Statistics are DOUBLE; the deviation is NULL below two
    values and every statistic is NULL when no value is present.
    """
    if not numeric_fields(df.schema, columns):
        return empty_frame(df.sparkSession, NUMERIC_SCHEMA)
    aggs, finish = numeric_spec(df.schema, columns)
    return finish(df.agg(*aggs))


def text_aggregates(name: str, tag: str, unicode_letters: bool = False) -> list[Column]:
    c = col(name)
    return [
        F.count_if(c.isNull()).alias(f"z{tag}"),
        F.count_if(has_non_letter(c, unicode_letters)).alias(f"x{tag}"),
        F.count_if(has_letter(c, unicode_letters)).alias(f"l{tag}"),
    ]


def profile_text(df: DataFrame, unicode_letters: bool = False) -> DataFrame:
    """Per top-level STRING column: NULLs, values with a non-letter, values with a letter.

    A non-letter is any character other than an ASCII letter or the space (or, with
    ``unicode_letters``, any letter of any script or the space). NULLs count in neither
    of the last two counts and an empty string in neither.
    """
    if not [f for f in df.schema.fields if isinstance(f.dataType, T.StringType)]:
        return empty_frame(df.sparkSession, TEXT_SCHEMA)
    aggs, finish = text_spec(df.schema, unicode_letters)
    return finish(df.agg(*aggs))


def text_spec(schema: T.StructType, unicode_letters: bool = False):
    """Aggregates of the text profile and the step that unpivots their row."""
    fields = [f for f in schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [a for i, f in enumerate(fields) for a in text_aggregates(f.name, str(i), unicode_letters)]
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"z{i}").cast("bigint").alias("null_count"),
            F.col(f"x{i}").cast("bigint").alias("non_alpha_count"),
            F.col(f"l{i}").cast("bigint").alias("with_letter_count"),
        )
        for i, f in enumerate(fields)
    ]

    def finish(stats: DataFrame) -> DataFrame:
        out = _unpivot(stats, rows, ["row_count"])
        return out.select(
            "column_name",
            F.col("row_count").cast("bigint"),
            "null_count",
            "non_alpha_count",
            "with_letter_count",
        )

    return aggs, finish


def missing_profile_by_period(
    df: DataFrame, time_column: str, unit: str = "month", nan_is_missing: bool = True
) -> DataFrame:
    """Missing-value profile per calendar period of a time column, to watch quality drift.

    One grouped aggregation keyed by the period start: partial aggregates collapse every
    period to one row per task before the shuffle, so a busy period costs no more than a
    quiet one.
    """
    fields = df.schema.fields
    period = F.trunc(col(time_column), unit) if unit in ("month", "year", "quarter", "week") else None
    if period is None:
        raise ValueError(f"unit must be month, quarter, year or week, not {unit!r}")
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [
        F.count_if(is_missing(col(f.name), f.dataType, nan_is_missing)).alias(f"m{i}")
        for i, f in enumerate(fields)
    ]
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("null_count"))
        for i, f in enumerate(fields)
    ]
    stats = df.groupBy(period.alias(f"{unit}_start")).agg(*aggs)
    out = _unpivot(stats, rows, [f"{unit}_start", "row_count"])
    return out.select(
        f"{unit}_start",
        "column_name",
        F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        ratio(F.col("null_count"), F.col("row_count")).alias("null_ratio"),
    )


ALL_COLUMNS_SCHEMA = (
    "column_name string, data_type string, row_count bigint, null_count bigint, null_ratio double, "
    "distinct_count bigint, mean double, stddev double, min_value double, max_value double, "
    "non_alpha_count bigint, with_letter_count bigint"
)


def profile_all_columns(df: DataFrame, unicode_letters: bool = False) -> DataFrame:
    """Type, missing values, exact distinct count, numeric spread and text quality per column.

    Two aggregations: one statistics row over the whole table, and an exact distinct
    count per column computed from (column, value) pairs (see ``distinct_counts``). The
    two C-row results are joined on the column name.
    """
    from washbay.operators.values import distinct_counts

    fields = df.schema.fields
    if not fields:
        return empty_frame(df.sparkSession, ALL_COLUMNS_SCHEMA)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    rows = []
    for i, f in enumerate(fields):
        tag = str(i)
        aggs.append(F.count_if(is_missing(col(f.name), f.dataType)).alias(f"m{tag}"))
        fields_of_row = [
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col(f"m{tag}").cast("bigint").alias("null_count"),
        ]
        if is_numeric(f.dataType):
            aggs += numeric_aggregates(f.name, f.dataType, tag)
            fields_of_row += [
                F.col(f"a{tag}").alias("mean"),
                F.col(f"s{tag}").alias("stddev"),
                F.col(f"lo{tag}").alias("min_value"),
                F.col(f"hi{tag}").alias("max_value"),
            ]
        else:
            fields_of_row += [F.lit(None).cast("double").alias(k) for k in ("mean", "stddev", "min_value", "max_value")]
        if isinstance(f.dataType, T.StringType):
            aggs += text_aggregates(f.name, tag, unicode_letters)[1:]
            fields_of_row += [
                F.col(f"x{tag}").cast("bigint").alias("non_alpha_count"),
                F.col(f"l{tag}").cast("bigint").alias("with_letter_count"),
            ]
        else:
            fields_of_row += [F.lit(None).cast("bigint").alias(k) for k in ("non_alpha_count", "with_letter_count")]
        rows.append(F.struct(*fields_of_row))
    stats = _unpivot(df.agg(*aggs), rows, ["row_count"])
    distinct = distinct_counts(df, [f.name for f in fields if not isinstance(f.dataType, T.MapType)])
    out = stats.join(distinct, "column_name", "left")
    return out.select(
        "column_name",
        "data_type",
        F.col("row_count").cast("bigint"),
        "null_count",
        ratio(F.col("null_count"), F.col("row_count")).alias("null_ratio"),
        # Maps can't be compared, so their distinct values are unknown, not zero.
        F.when(~F.col("data_type").startswith("map<"), F.coalesce("distinct_count", F.lit(0))).cast("bigint").alias("distinct_count"),
        "mean",
        "stddev",
        "min_value",
        "max_value",
        "non_alpha_count",
        "with_letter_count",
    )


__all__ = [
    "profile_missing",
    "imputation_candidates",
    "drop_candidates",
    "profile_numeric",
    "profile_text",
    "missing_profile_by_period",
    "profile_all_columns",
    "check_threshold",
]
