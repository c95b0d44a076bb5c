"""Text cleaning: drop rows with NULL text, strip non-letters in place, or both."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from washbay.functions.columns import col, field_map, require_columns
from washbay.functions.text import strip_non_letters

OPERATIONS = ("drop_nulls", "strip", "both")


def check_operations(df: DataFrame, operations: dict) -> dict:
    if not isinstance(operations, dict) or not operations:
        raise ValueError("operations must be a non-empty mapping from column to operation")
    require_columns(df, list(operations))
    fmap = field_map(df)
    for c, op in operations.items():
        if op not in OPERATIONS:
            raise ValueError(f"unknown text operation {op!r} for {c!r}; expected one of {OPERATIONS}")
        if not isinstance(fmap[c].dataType, T.StringType):
            raise ValueError(f"text cleaning needs a STRING column; {c!r} is {fmap[c].dataType.simpleString()}")
    return operations


def clean_text(df: DataFrame, operations: dict, unicode_letters: bool = False) -> DataFrame:
    """Apply one operation per column: one filter (row removals combine with AND), then one
    projection that strips in place. Stripping keeps ASCII letters and the space, or letters
    of any script with ``unicode_letters``; no trimming or case change; NULL stays NULL."""
    check_operations(df, operations)
    drops = [c for c, op in operations.items() if op in ("drop_nulls", "both")]
    strips = [c for c, op in operations.items() if op in ("strip", "both")]
    out = df
    if drops:
        out = out.where(reduce(lambda a, b: a & b, [col(c).isNotNull() for c in drops]))
    if strips:
        out = out.withColumns({c: strip_non_letters(col(c), unicode_letters) for c in strips})
    return out


def drop_null_text(df: DataFrame, column: str) -> DataFrame:
    return clean_text(df, {column: "drop_nulls"})


def strip_text(df: DataFrame, column: str, unicode_letters: bool = False) -> DataFrame:
    return clean_text(df, {column: "strip"}, unicode_letters)


def drop_and_strip(df: DataFrame, column: str, unicode_letters: bool = False) -> DataFrame:
    return clean_text(df, {column: "both"}, unicode_letters)
