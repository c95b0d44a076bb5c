"""Deterministic recommendations: what to scale, drop, parse or clean, and why.

Each recommender is a query over a full-table profile, so it reads every row once and
returns one row per recommended column with a fixed-phrase explanation. Nothing is
applied: a caller puts the chosen actions into a cleaning plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from washbay.functions.columns import col, empty_frame, is_nested
from washbay.functions.dates import parse_datetime_text
from washbay.operators.profile import missing_spec, profile_numeric, profile_text

# Names of identifier-like columns, which are never worth scaling (ignoring case).
ID_NAME_PATTERN = "(?i)(^id$|_id$|key$)"


def recommend_scaling(df: DataFrame, id_pattern: str = ID_NAME_PATTERN) -> DataFrame:
    """Numeric columns that vary (stddev > 0), lie outside 0..1, and are not identifiers."""
    prof = profile_numeric(df)
    chosen = prof.where(
        (F.col("stddev") > 0)
        & ((F.col("min_value") < 0) | (F.col("max_value") > 1))
        & ~F.col("column_name").rlike(id_pattern)
    )
    return chosen.select(
        "column_name",
        F.lit("minmax").alias("action"),
        F.format_string(
            "values span %s to %s with standard deviation %s over %d present values; "
            "min-max scaling maps them onto 0..1",
            F.col("min_value").cast("string"),
            F.col("max_value").cast("string"),
            F.format_number(F.col("stddev"), 4),
            F.col("n"),
        ).alias("explanation"),
    )


def recommend_thresholds(df: DataFrame, default: float = 0.8) -> DataFrame:
    """Candidate drop thresholds: each distinct null ratio, plus ``default``, once each.

    For a candidate t, ``n_dropped`` counts columns with a ratio strictly above t and
    ``cells_to_fill`` the missing cells left in kept columns that can be filled (arrays,
    maps and structs excluded). Everything follows from the one-row missing-value
    aggregate: its columns become an array, and array functions evaluate every candidate
    against it, so no window, join or second pass is needed.
    """
    fields = df.schema.fields
    schema = "threshold double, n_dropped bigint, dropped_columns string, cells_to_fill bigint, explanation string"
    if not fields:
        return empty_frame(df.sparkSession, schema)
    aggs, _ = missing_spec(df.schema)
    stats = df.agg(*aggs)
    rows = F.col("row_count").cast("double")
    columns = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("name"),
                F.try_divide(F.col(f"m{i}").cast("double"), rows).alias("ratio"),
                (F.lit(0) if is_nested(f.dataType) else F.col(f"m{i}")).cast("bigint").alias("fillable"),
            )
            for i, f in enumerate(fields)
        ]
    )
    with_columns = stats.select(F.filter(columns, lambda c: c["ratio"].isNotNull()).alias("cols"))
    candidates = with_columns.select(
        "cols",
        F.explode(
            F.array_distinct(F.concat(F.transform("cols", lambda c: c["ratio"]), F.array(F.lit(float(default)))))
        ).alias("threshold"),
    )
    t = F.col("threshold")
    dropped = F.filter("cols", lambda c: c["ratio"] > t)
    kept = F.filter("cols", lambda c: c["ratio"] <= t)
    cells = F.aggregate(kept, F.lit(0).cast("bigint"), lambda acc, c: acc + c["fillable"])
    out = candidates.select(
        t.alias("threshold"),
        F.size(dropped).cast("bigint").alias("n_dropped"),
        F.array_join(F.array_sort(F.transform(dropped, lambda c: c["name"])), ",").alias("dropped_columns"),
        cells.alias("cells_to_fill"),
    )
    return out.withColumn(
        "explanation",
        F.format_string(
            "dropping columns over %s missing removes %d column(s) and leaves %d missing cell(s) to fill",
            F.col("threshold").cast("string"),
            F.col("n_dropped"),
            F.col("cells_to_fill"),
        ),
    )


def recommend_date_columns(df: DataFrame, min_parsed_share: float = 0.9) -> DataFrame:
    """DATE and TIMESTAMP columns, and STRING columns whose present values mostly parse as
    dates (strict ``yyyy-MM-dd`` with an optional time). Integer year columns never qualify.
    ``duration_possible`` is true on every row once two or more columns qualify."""
    typed = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))]
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    schema = "column_name string, action string, explanation string, duration_possible boolean"
    if not typed and not texts:
        return empty_frame(df.sparkSession, schema)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, n in enumerate(texts):
        aggs += [F.count(col(n)).alias(f"p{i}"), F.count(parse_datetime_text(col(n))).alias(f"d{i}")]
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.lit(True).alias("qualifies"),
            F.lit(f"column {n} has a date or timestamp type").alias("explanation"),
        )
        for n in typed
    ]
    for i, n in enumerate(texts):
        share = F.try_divide(F.col(f"d{i}").cast("double"), F.col(f"p{i}").cast("double"))
        rows.append(
            F.struct(
                F.lit(n).alias("column_name"),
                ((F.col(f"p{i}") > 0) & (share >= F.lit(float(min_parsed_share)))).alias("qualifies"),
                F.format_string(
                    "%d of %d present text values of column %s parse as dates", F.col(f"d{i}"), F.col(f"p{i}"), F.lit(n)
                ).alias("explanation"),
            )
        )
    # The qualifying count is read off the same single statistics row, before unpivoting.
    candidates = F.array(*rows)
    qualifying = F.size(F.filter(candidates, lambda c: c["qualifies"]))
    found = df.agg(*aggs).select(qualifying.alias("n_qualifying"), F.inline(candidates)).where("qualifies")
    return found.select(
        "column_name",
        F.lit("year").alias("action"),
        "explanation",
        (F.col("n_qualifying") >= 2).alias("duration_possible"),
    )


def recommend_text_cleaning(df: DataFrame, min_letter_share: float = 0.5, unicode_letters: bool = False) -> DataFrame:
    """Real text columns (at least half the present values hold a letter) that need cleaning:
    'both' with NULLs and non-letters, 'drop_nulls' with NULLs only, 'strip' with non-letters
    only. Numbers and dates stored as text are spared."""
    prof = profile_text(df, unicode_letters)
    present_count = F.col("row_count") - F.col("null_count")
    real = (present_count > 0) & (F.col("with_letter_count") >= present_count * F.lit(float(min_letter_share)))
    action = (
        F.when((F.col("null_count") > 0) & (F.col("non_alpha_count") > 0), F.lit("both"))
        .when(F.col("null_count") > 0, F.lit("drop_nulls"))
        .when(F.col("non_alpha_count") > 0, F.lit("strip"))
    )
    return (
        prof.where(real)
        .select(
            "column_name",
            action.alias("action"),
            F.format_string(
                "%d of %d present values hold a letter; %d are NULL and %d hold other characters",
                F.col("with_letter_count"),
                present_count,
                F.col("null_count"),
                F.col("non_alpha_count"),
            ).alias("explanation"),
        )
        .where(F.col("action").isNotNull())
    )
