"""Date expressions: strict parsing of date text and extraction of calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = ("year", "month", "day", "hour", "minute", "second", "weekday")
# ISO day numbers, Monday = 1 to Sunday = 7.
SATURDAY_SUNDAY = (6, 7)

# yyyy-MM-dd, optionally followed by one space or a T and HH:mm or HH:mm:ss; digits only.
DATETIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?\z"


def parse_datetime_text(c: Column) -> Column:
    """TIMESTAMP_NTZ from strict date text; anything else, impossible dates included, gives NULL."""

    def group(i: int) -> Column:
        return F.regexp_extract(c, DATETIME_TEXT, i)

    def part(i: int) -> Column:
        g = group(i)
        return F.when(g != "", g.cast("int")).otherwise(F.lit(0))

    # make_timestamp turns second 60 into the next minute; valid text stops at 59.
    ok = c.rlike(DATETIME_TEXT) & (part(6) < 60)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            group(1).cast("int"),
            group(2).cast("int"),
            group(3).cast("int"),
            part(4),
            part(5),
            part(6).cast("decimal(8,6)"),
        ),
    ).cast(T.TimestampNTZType())


def as_datetime(c: Column, dtype: T.DataType) -> Column:
    """A DATE or TIMESTAMP column as it is; STRING text parsed strictly."""
    if isinstance(dtype, T.StringType):
        return parse_datetime_text(c)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return c
    raise ValueError(f"date features need a DATE, TIMESTAMP or STRING column, not {dtype.simpleString()}")


def calendar_date(c: Column, dtype: T.DataType) -> Column:
    """The calendar date of a value; wall clock for TIMESTAMP_NTZ, session zone for TIMESTAMP."""
    v = as_datetime(c, dtype)
    if isinstance(dtype, T.DateType):
        return v
    return F.to_date(v)


def extract_part(
    c: Column, dtype: T.DataType, part: str, weekend_days=SATURDAY_SUNDAY
) -> Column:
    """One calendar part as INT, or 'weekend'/'weekday' for ``weekday``. NULL stays NULL."""
    if part not in PARTS:
        raise ValueError(f"unknown date part {part!r}; expected one of {PARTS}")
    v = as_datetime(c, dtype)
    is_date = isinstance(dtype, T.DateType)
    if part == "year":
        return F.year(v).cast("int")
    if part == "month":
        return F.month(v).cast("int")
    if part == "day":
        return F.dayofmonth(v).cast("int")
    if part in ("hour", "minute", "second"):
        if is_date:
            return F.when(v.isNotNull(), F.lit(0))
        fn = {"hour": F.hour, "minute": F.minute, "second": F.second}[part]
        return fn(v).cast("int")
    iso_day = F.weekday(v) + 1
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        iso_day.isin(*[int(d) for d in weekend_days]), F.lit("weekend")
    ).otherwise(F.lit("weekday"))


def day_difference(start: Column, start_type: T.DataType, end: Column, end_type: T.DataType) -> Column:
    """Signed calendar days from start to end (end minus start), ignoring time of day."""
    return F.datediff(calendar_date(end, end_type), calendar_date(start, start_type)).cast("int")
