"""Records that were delivered several times: combined into one, or looked up as of a past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washbay.functions.columns import col, is_missing, require_columns

HOT_SHARE = 0.001
SPREAD = 32


def consolidate(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key; each column holds its newest present value, by ``version``.

    A column missing in all rows of a key stays NULL. Structs, arrays and maps are taken whole.
    Rows that share key and version must be copies. Partial aggregation reduces a
    key with many rows before the shuffle.
    """
    require_columns(df, [key, version])
    newest = [
        F.max_by(col(f.name), F.when(~is_missing(col(f.name), f.dataType), col(version))).alias(f.name)
        for f in df.schema.fields
        if f.name != key
    ]
    return df.groupBy(col(key)).agg(*newest).select(*[col(c) for c in df.columns])


def attach_as_known(
    events: DataFrame,
    records: DataFrame,
    key: str,
    event_time: str,
    version: str,
    hot_share: float = HOT_SHARE,
    spread: int = SPREAD,
) -> DataFrame:
    """Append to each event the record of its key as it stood at the event's time.

    That is the record with the greatest ``version`` not later than ``event_time``; without one,
    the record's columns are NULL. Records sharing key and version must be copies. No event is lost or
    repeated.

    Each record is valid until the key's next version, so an event meets at most one. Keys holding
    at least ``hot_share`` of the events are dealt over ``spread`` parts, for which only the
    records of those keys are repeated; events without a key are dealt out the same way.
    """
    require_columns(events, [key, event_time])
    require_columns(records, [key, version])
    added = [c for c in records.columns if c != key]
    clashing = sorted(set(added) & set(events.columns))
    if clashing:
        raise ValueError(f"events and records share the column(s) {clashing}")
    counts = events.where(col(key).isNotNull()).groupBy(col(key).alias("k")).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    # At most 1 / hot_share keys.
    hot = [r["k"] for r in counts.where(F.col("count") >= max(2.0, hot_share * total)).collect()]

    # Of copies, all but one get an empty span, since their next version is their own.
    until = F.lead(col(version)).over(Window.partitionBy(col(key)).orderBy(col(version)))
    parts = F.when(col(key).isin(hot), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    spans = records.where(col(key).isNotNull()).withColumn("__until", until)
    spans = spans.select(col(key).alias("__key"), *[col(c) for c in added], "__until", F.explode(parts).alias("__record_part"))
    dealt = F.pmod(F.xxhash64(col(event_time)), F.lit(spread))
    placed = events.withColumn("__part", F.when(col(key).isNull() | col(key).isin(hot), dealt).otherwise(0).cast("int"))
    known = (
        (col(key) == F.col("__key"))
        & (F.col("__part") == F.col("__record_part"))
        & (col(version) <= col(event_time))
        & (F.col("__until").isNull() | (col(event_time) < F.col("__until")))
    )
    return placed.join(spans, known, "left").select(*[col(c) for c in events.columns], *[col(c) for c in added])


def totals_as_known(asked: DataFrame, facts: DataFrame, key: str, asked_at: str, known_at: str, value: str) -> DataFrame:
    """``asked`` with n and total: number and sum of ``value`` over the ``facts`` of the same key known strictly before ``asked_at``.

    Without such facts n is 0 and total NULL; rows of ``asked`` without a key are left out. A key's time line is cut into days: sums of whole days add up over few rows, and
    only the facts of the same day are ordered one by one. So a key with a tenth of all rows is spread over its days.
    """
    kept = [col(c).alias(c) for c in asked.columns]
    points = asked.where(col(key).isNotNull()).select(col(key).alias("k"), col(asked_at).alias("t"), F.lit(0).alias("is_fact"), F.lit(None).cast("double").alias("v"), F.struct(*kept).alias("row"))
    nothing = F.lit(None).cast(points.schema["row"].dataType)
    both = points.unionAll(facts.where(col(key).isNotNull()).select(col(key), col(known_at), F.lit(1), col(value).cast("double"), nothing))
    both = both.withColumn("day", F.col("t").cast("date"))
    days = both.groupBy("k", "day").agg(F.sum("is_fact").alias("n"), F.sum("v").alias("total"))
    before = Window.partitionBy("k").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("k", "day", F.sum("n").over(before).alias("n_before"), F.sum("total").over(before).alias("total_before"))
    # At the same moment questions come first, so a fact known just then doesn't count.
    today = Window.partitionBy("k", "day").orderBy("t", "is_fact").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = both.select("k", "day", "row", F.sum("is_fact").over(today).alias("n_today"), F.sum("v").over(today).alias("total_today"))
    joined = counted.where("row IS NOT NULL").join(earlier, ["k", "day"])
    n = F.coalesce("n_before", F.lit(0)) + F.col("n_today")
    total = F.coalesce("total_before", F.lit(0.0)) + F.coalesce("total_today", F.lit(0.0))
    return joined.select("row.*", n.alias("n"), F.when(n > 0, total).alias("total"))


def record_versions(records: DataFrame, key: str, time: str) -> DataFrame:
    """How each key's record changed: one row for every stretch of successive equal records.

    ``records`` has at most one row per key and ``time``. All other columns make up the record, NULL equal to NULL; a record that returns after
    a change is a new version. Appends valid_from (the version's first ``time``), valid_to (the next version's valid_from, NULL for the last) and
    changed_columns (those that differ from the version before, empty for the first).
    """
    require_columns(records, [key, time])
    columns = [c for c in records.columns if c not in (key, time)]
    order = Window.partitionBy(col(key)).orderBy(col(time))
    staged = records.withColumn("__before", F.lag(F.struct(*map(col, columns))).over(order))
    changed = F.array_compact(F.array(*(F.when(~col(c).eqNullSafe(F.col("__before")[c]), F.lit(c)) for c in columns)))
    first = F.col("__before").isNull()
    staged = staged.withColumn("changed_columns", F.when(first, F.array().cast("array<string>")).otherwise(changed))
    versions = staged.where(first | (F.size("changed_columns") > 0)).withColumn("valid_to", F.lead(col(time)).over(order))
    return versions.select(col(key), col(time).alias("valid_from"), "valid_to", "changed_columns", *map(col, columns))
