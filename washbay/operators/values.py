"""Exact value statistics per column: mode, minimum, maximum and distinct counts.

A global ``mode()`` or ``countDistinct`` per column either merges every distinct value
in one task or multiplies the input once per column. Instead, each row is unpivoted
into ``(column index, value)`` pairs and counted by both keys. Partial aggregation
runs before the shuffle, so a value held by a third of all rows arrives at its reducer
as one row per map task, and a second grouping by column index picks each column's
winner the same way. One job serves every column.

Values of different types travel in one struct with one field ("slot") per distinct
source type, so ties compare as numbers, dates or bytes of their own type, never as text.

Text and binary values can be long (reviews of tens of thousands of characters), so they
are counted by a 128-bit fingerprint instead: the shuffle carries 16 bytes per distinct
value whatever its length. Only the winning value is then read back, by a scan that
keeps the rows whose fingerprint won and takes their minimum, with no shuffle at all.
With 2^128 fingerprints, a collision among even 10^12 distinct values has a probability
below 10^-14.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from washbay.functions.columns import col, field_map, present


def slot_layout(fields: list[T.StructField]) -> tuple[T.StructType, dict[str, int]]:
    """One struct field per distinct type among ``fields``; maps each column to its slot."""
    types: list[T.DataType] = []
    index: dict[str, int] = {}
    for f in fields:
        if f.dataType not in types:
            types.append(f.dataType)
        index[f.name] = types.index(f.dataType)
    struct = T.StructType([T.StructField(f"s{j}", t, True) for j, t in enumerate(types)])
    return struct, index


def slot_value(f: T.StructField, struct: T.StructType, slot: int, nan_is_missing: bool = True) -> Column:
    """The column's value in its slot of ``struct``, or NULL when the value is missing."""
    v = present(col(f.name), f.dataType, nan_is_missing)
    parts = [
        (v if j == slot else F.lit(None).cast(sf.dataType)).alias(sf.name) for j, sf in enumerate(struct.fields)
    ]
    return F.when(v.isNotNull(), F.struct(*parts)).otherwise(F.lit(None).cast(struct))


def slot_text(value: Column, struct: T.StructType) -> Column:
    """Text form of a slotted value that casts back to the source type exactly (hex for binary)."""
    texts = []
    for sf in struct.fields:
        v = value.getField(sf.name)
        texts.append(F.hex(v) if isinstance(sf.dataType, T.BinaryType) else v.cast("string"))
    return F.coalesce(*texts)


def from_text(text: str, dtype: T.DataType) -> Column:
    """A typed literal from ``slot_text`` output; the column's type never changes."""
    if isinstance(dtype, T.BinaryType):
        return F.unhex(F.lit(text))
    return F.lit(text).cast(dtype)


TEXT_TYPES = (T.StringType, T.BinaryType)
FINGERPRINT = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def fingerprint(c: Column) -> Column:
    """Two 64-bit hashes of a value from different seeds; NULL for NULL."""
    return F.when(c.isNotNull(), F.struct(F.xxhash64(c).alias("a"), F.xxhash64(F.lit("washbay"), c).alias("b")))


def is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, TEXT_TYPES)


@dataclass(frozen=True)
class ColumnStats:
    column_name: str
    data_type: T.DataType
    strategy: str
    value_count: int | None
    value_text: str | None


def fit_column_values(df: DataFrame, strategies: dict[str, str], nan_is_missing: bool = True) -> list[ColumnStats]:
    """Fit a mode, min or max for each named column; O(columns) values return.

    The number of jobs is fixed, whatever the column count: one for values compared by
    value, and two or three for text and binary modes counted by fingerprint.

    ``strategies`` maps a column name to ``mode``, ``min`` or ``max``. The mode is the most
    frequent present value, ties going to the smallest in the column's own type order;
    ``value_count`` is how many rows hold it. Minimum and maximum are plain aggregates.
    """
    if not strategies:
        return []
    fmap = field_map(df)
    text = {n: s for n, s in strategies.items() if s == "mode" and is_text(fmap[n].dataType)}
    modes = [n for n, s in strategies.items() if s == "mode" and n not in text]
    extremes = {n: s for n, s in strategies.items() if s != "mode"}
    # The fits read the same input independently, so their jobs are submitted together.
    with ThreadPoolExecutor(max_workers=3) as pool:
        fits = [
            pool.submit(_modes_by_value, df, modes, nan_is_missing),
            pool.submit(_text_modes, df, list(text)),
            pool.submit(_extremes, df, extremes, nan_is_missing),
        ]
        found = {c.column_name: c for fit in fits for c in fit.result()}
    return [found[n] for n in strategies]


def _extremes(df: DataFrame, strategies: dict[str, str], nan_is_missing: bool = True) -> list[ColumnStats]:
    """Minimum or maximum of each column, all in one aggregate over one scan."""
    if not strategies:
        return []
    fmap = field_map(df)
    found = []
    for i, (name, strategy) in enumerate(strategies.items()):
        value = present(col(name), fmap[name].dataType, nan_is_missing)
        value = F.min(value) if strategy == "min" else F.max(value)
        text = F.hex(value) if isinstance(fmap[name].dataType, T.BinaryType) else value.cast("string")
        found.append(text.alias(f"c{i}"))
    row = df.agg(*found).first()
    return [ColumnStats(n, fmap[n].dataType, s, None, row[i]) for i, (n, s) in enumerate(strategies.items())]


def _modes_by_value(df: DataFrame, names: list[str], nan_is_missing: bool = True) -> list[ColumnStats]:
    """Mode of each column by grouping on the values themselves (one job)."""
    if not names:
        return []
    fmap = field_map(df)
    struct, _ = slot_layout([fmap[n] for n in names])
    counted = value_pairs(df, names, nan_is_missing).groupBy("ci", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("ci").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("val"))).alias("best"))
    rows = best.select("ci", (-F.col("best.neg")).alias("n"), slot_text(F.col("best.val"), struct).alias("text")).collect()
    found = {r["ci"]: (r["n"], r["text"]) for r in rows}
    return [ColumnStats(n, fmap[n].dataType, "mode", *found.get(i, (None, None))) for i, n in enumerate(names)]


def _text_modes(df: DataFrame, names: list[str]) -> list[ColumnStats]:
    """Modes of text and binary columns, counted by fingerprint.

    Job 1 counts each (column, fingerprint) pair and, per column, the highest count, how
    many fingerprints share it, and the smallest such fingerprint. When the highest count
    is 1 every present value ties, so the mode is simply the column's minimum. Otherwise
    a last scan takes the smallest value among the rows that carry a tied fingerprint (one,
    usually).
    """
    if not names:
        return []
    fmap = field_map(df)
    elements = [
        F.struct(F.lit(i).alias("ci"), fingerprint(col(n)).alias("fp")) for i, n in enumerate(names)
    ]
    counted = (
        df.select(F.inline(F.array(*elements)))
        .where(F.col("fp").isNotNull())
        .groupBy("ci", "fp")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = counted.groupBy("ci").agg(F.max("n").alias("m"))
    ties = (
        counted.join(F.broadcast(top), "ci")
        .where(F.col("n") == F.col("m"))
        .groupBy("ci")
        .agg(
            F.first("m").alias("m"),
            F.count(F.lit(1)).alias("ties"),
            # Read only when a single fingerprint wins; scalar minimums keep the hash path.
            F.min(F.col("fp.a")).alias("fa"),
            F.min(F.col("fp.b")).alias("fb"),
        )
    )
    summary = {r["ci"]: r for r in ties.collect()}
    out: dict[str, ColumnStats] = {}
    need_min: list[int] = []
    need_ties: list[int] = []
    for i, n in enumerate(names):
        r = summary.get(i)
        if r is None:
            out[n] = ColumnStats(n, fmap[n].dataType, "mode", None, None)
        elif r["m"] == 1 or r["ties"] == 1:
            need_min.append(i)
        else:
            need_ties.append(i)
    winners = []
    for i in need_min:
        r = summary[i]
        if r["ties"] == 1 and r["m"] > 1:
            winners.append((i, r["fa"], r["fb"]))
    if need_ties:
        tied = (
            counted.join(F.broadcast(top), "ci")
            .where((F.col("n") == F.col("m")) & F.col("ci").isin(need_ties))
            .select("ci", "fp", F.lit(True).alias("won"))
        )
    every = [i for i in need_min if summary[i]["m"] == 1]
    if winners or need_ties or every:
        struct, slots = slot_layout([fmap[n] for n in names])
        rows = [
            F.struct(
                F.lit(i).alias("ci"),
                fingerprint(col(names[i])).alias("fp"),
                slot_value(fmap[names[i]], struct, slots[names[i]]).alias("v"),
            )
            for i in sorted({*every, *need_ties, *(w[0] for w in winners)})
        ]
        values = df.select(F.inline(F.array(*rows))).where(F.col("v").isNotNull())
        if winners or need_ties:
            chosen = df.sparkSession.createDataFrame(winners, "ci int, a bigint, b bigint").select(
                "ci", F.struct("a", "b").alias("fp"), F.lit(True).alias("won")
            )
            if need_ties:
                chosen = chosen.union(tied)
            values = values.join(chosen, ["ci", "fp"], "left").where(
                F.col("won") | F.col("ci").isin(every) if every else F.col("won")
            )
        else:
            values = values.where(F.col("ci").isin(every))
        smallest = values.groupBy("ci").agg(F.min("v").alias("v"))
        for r in smallest.select("ci", slot_text(F.col("v"), struct).alias("t")).collect():
            n = names[r["ci"]]
            out[n] = ColumnStats(n, fmap[n].dataType, "mode", summary[r["ci"]]["m"], r["t"])
    return [out[n] for n in names]


def value_pairs(df: DataFrame, names: list[str], nan_is_missing: bool = True) -> DataFrame:
    """``(ci, v)`` rows: one per row and column whose value is present."""
    fmap = field_map(df)
    fields = [fmap[n] for n in names]
    struct, slots = slot_layout(fields)
    elements = [
        F.struct(F.lit(i).alias("ci"), slot_value(f, struct, slots[f.name], nan_is_missing).alias("v"))
        for i, f in enumerate(fields)
    ]
    return df.select(F.inline(F.array(*elements))).where(F.col("v").isNotNull())


def column_name_of(index: Column, names: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index + 1)


def distinct_counts(df: DataFrame, names: list[str], nan_is_missing: bool = True) -> DataFrame:
    """Number of distinct present values per column: ``column_name, distinct_count``.

    Text and binary columns are counted by fingerprint, the others by value.
    """
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_count bigint")
    fmap = field_map(df)
    text = [n for n in names if is_text(fmap[n].dataType)]
    others = [n for n in names if n not in text]
    parts = []
    if others:
        pairs = value_pairs(df, others, nan_is_missing)
        counted = pairs.select("ci", "v").distinct().groupBy("ci").agg(F.count(F.lit(1)).alias("distinct_count"))
        parts.append(counted.select(column_name_of(F.col("ci"), others).alias("column_name"), "distinct_count"))
    if text:
        elements = [F.struct(F.lit(i).alias("ci"), fingerprint(col(n)).alias("fp")) for i, n in enumerate(text)]
        fps = df.select(F.inline(F.array(*elements))).where(F.col("fp").isNotNull())
        counted = fps.distinct().groupBy("ci").agg(F.count(F.lit(1)).alias("distinct_count"))
        parts.append(counted.select(column_name_of(F.col("ci"), text).alias("column_name"), "distinct_count"))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select("column_name", F.col("distinct_count").cast("bigint"))
