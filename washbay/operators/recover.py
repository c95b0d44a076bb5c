"""Numbers that arrived as text because of a few dirty values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from washbay.functions.columns import col


def whole_number(text: Column) -> Column:
    """The text as BIGINT, spaces and double quotes around it ignored; NULL if it is no whole number."""
    bare = F.btrim(text, F.lit(' "'))
    return F.when(bare.rlike(r"^-?[0-9]+\z"), bare.try_cast("bigint"))


def numeric_text_columns(df: DataFrame, min_share: float = 0.9) -> list[str]:
    """Text columns of whose non-NULL values at least ``min_share`` are whole numbers."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not names:
        return []
    counts = [c for n in names for c in (F.count(col(n)), F.count(whole_number(col(n))))]
    row = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first()
    return [n for i, n in enumerate(names) if row[2 * i] and row[2 * i + 1] / row[2 * i] >= min_share]


def to_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """The named text columns as BIGINT in their places, NULL where a value is no whole number."""
    return df.withColumns({n: whole_number(col(n)) for n in columns}) if columns else df


def unconverted_values(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """``key, column_name, value`` of each non-NULL value that ``to_numbers`` leaves empty."""
    cells = [
        F.struct(F.lit(n).alias("column_name"), F.when(whole_number(col(n)).isNull(), col(n)).alias("value")) for n in columns
    ]
    cells = F.array(*cells) if cells else F.lit(None).cast("array<struct<column_name: string, value: string>>")
    return df.select(col(key), F.inline(cells)).where("value IS NOT NULL")
