"""Column helpers shared by every operator: quoting, type classes and the missing-value test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)
DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)
NESTED_TYPES = (T.ArrayType, T.MapType, T.StructType)
# Types whose gaps can be filled with one of their own values by the mode.
CATEGORICAL_TYPES = (T.StringType, T.BooleanType, T.BinaryType) + DATETIME_TYPES


def col(name: str) -> Column:
    """A top-level column by its exact name, even when it holds dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING_TYPES)


def is_categorical(dtype: T.DataType) -> bool:
    return isinstance(dtype, CATEGORICAL_TYPES)


def is_nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, NESTED_TYPES)


def is_datetime(dtype: T.DataType) -> bool:
    return isinstance(dtype, DATETIME_TYPES)


def is_fillable(dtype: T.DataType) -> bool:
    return is_numeric(dtype) or is_categorical(dtype)


def type_name(dtype: T.DataType) -> str:
    """Lower-case SQL name of a type, e.g. ``bigint`` or ``timestamp_ntz``."""
    return dtype.simpleString().lower()


def is_missing(c: Column, dtype: T.DataType, nan_is_missing: bool = True) -> Column:
    """NULL, and NaN in FLOAT and DOUBLE columns. Empty strings and empty lists are values."""
    if nan_is_missing and is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(c: Column, dtype: T.DataType, nan_is_missing: bool = True) -> Column:
    """The value itself where it is present, NULL where it is missing."""
    if nan_is_missing and is_floating(dtype):
        return F.when(~F.isnan(c), c)
    return c


def field_map(df: DataFrame) -> dict[str, T.StructField]:
    return {f.name: f for f in df.schema.fields}


def require_columns(df: DataFrame, names, what: str = "column") -> list[str]:
    """Validate that every name is a top-level column of ``df``; return them as a list."""
    if isinstance(names, str):
        names = [names]
    names = list(names)
    known = field_map(df)
    unknown = [n for n in names if n not in known]
    if unknown:
        raise ValueError(f"unknown {what}(s) {unknown}; table has {list(known)}")
    return names


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the top-level columns of one kind, in schema order, rows unchanged.

    ``kind`` is ``numeric`` (any integer, floating or decimal type) or ``string``
    (top-level STRING only: struct fields, arrays and binary are not text).
    """
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    elif kind == "string":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"kind must be 'numeric' or 'string', not {kind!r}")
    return df.select(*[col(n) for n in keep])


def empty_frame(spark, schema: str | T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
