"""Date features appended to a table: calendar parts, day type, durations and parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from washbay.functions.columns import col, field_map, require_columns
from washbay.functions.dates import (
    PARTS,
    SATURDAY_SUNDAY,
    as_datetime,
    day_difference,
    extract_part,
)
from pyspark.sql import types as T


def check_date_columns(df: DataFrame, columns) -> list[str]:
    names = require_columns(df, columns)
    fmap = field_map(df)
    for n in names:
        t = fmap[n].dataType
        if not isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)):
            raise ValueError(f"column {n!r} of type {t.simpleString()} holds no dates")
    return names


def extract(df: DataFrame, columns, part: str, names=None, weekend_days=SATURDAY_SUNDAY) -> DataFrame:
    """Append one part of each listed column as ``<c>_<part>_extracted``, in one projection.

    ``part`` is one of year, month, day, hour, minute, second (INT) or weekday, which gives
    'weekend' for the ISO days in ``weekend_days`` and 'weekday' otherwise. Strings are
    parsed strictly first; TIMESTAMP_NTZ parts are read from the stored wall clock.
    """
    if part not in PARTS:
        raise ValueError(f"unknown date part {part!r}; expected one of {PARTS}")
    if isinstance(columns, str):
        columns = [columns]
    cols = check_date_columns(df, columns)
    bad_days = [d for d in weekend_days if int(d) not in range(1, 8)]
    if bad_days:
        raise ValueError(f"weekend days are ISO numbers 1..7, not {bad_days}")
    fmap = field_map(df)
    out = list(names) if names is not None else [f"{c}_{part}_extracted" for c in cols]
    if len(out) != len(cols):
        raise ValueError("one output name is needed per column")
    return df.withColumns(
        {o: extract_part(col(c), fmap[c].dataType, part, weekend_days) for o, c in zip(out, cols)}
    )


def duration(df: DataFrame, start: str, end: str, name: str | None = None) -> DataFrame:
    """Append ``<start>_<end>_duration``: calendar days of end minus start, as INT."""
    check_date_columns(df, [start, end])
    fmap = field_map(df)
    return df.withColumn(
        name or f"{start}_{end}_duration",
        day_difference(col(start), fmap[start].dataType, col(end), fmap[end].dataType),
    )


def parse_dates(df: DataFrame, columns, names=None) -> DataFrame:
    """Append ``<c>_parsed`` TIMESTAMP_NTZ for each text column; bad text gives NULL."""
    if isinstance(columns, str):
        columns = [columns]
    cols = check_date_columns(df, columns)
    fmap = field_map(df)
    out = list(names) if names is not None else [f"{c}_parsed" for c in cols]
    return df.withColumns({o: as_datetime(col(c), fmap[c].dataType) for o, c in zip(out, cols)})
