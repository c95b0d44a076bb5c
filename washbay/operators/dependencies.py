"""Columns that determine other columns, all but a few rows.

The search goes up the lattice of column sets: single determinants first, then pairs. Three things keep it small. A determinant whose values hardly
repeat can't reach the rows that a rule needs per value, nor can any larger one with it. Pairs aren't asked what one of their columns answers alone. And a
rule that a few thousand rows break far too often isn't counted in all, nor is one that all rows of a part of the determinant's values break far too
often. What is left is counted exactly, over all rows, so only the few rules that hold or nearly do move the whole table between tasks.
"""

from __future__ import annotations

from itertools import combinations
from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from washbay.functions.columns import col, is_missing

#: Rows of the sample, and by how many standard deviations they must break a rule to rule it out.
SAMPLE, DEVIATIONS = 5_000, 8
#: Rows of the first part of all determinant values, how much larger each next part is, and for how many rows one value may count there.
PART_ROWS, GROWTH, CAPS = 10_000, 8, (1, 8, 64)
Rule = tuple[tuple[int, ...], int]


def _code(name: str, kind) -> Column:
    """A hash of a value, NULL if it is missing. Lists and structs count as whole values, NULLs inside included."""
    nested = isinstance(kind, (ArrayType, MapType, StructType))
    value = F.to_json(F.struct(col(name).alias("v")), {"ignoreNullFields": "false"}) if nested else col(name)
    return F.when(~is_missing(col(name), kind), F.xxhash64(value))


def _exploded(codes: DataFrame, rules: list[Rule], parts: int = 1) -> DataFrame:
    """(rule, x, y) for each row and rule of which no column is missing; ``codes`` has one array of hashes per row.

    Only one in ``parts`` determinant values takes part, with all of its rows.
    """
    sets = sorted({r[0] for r in rules})
    asked = [[i for i, r in enumerate(rules) if r[0] == s] for s in sets]
    at = lambda numbers, which: F.get("codes", F.get(F.lit(numbers), F.col(which)))
    first, last = at([s[0] for s in sets], "set"), at([s[-1] for s in sets], "set")
    rows = codes.select("codes", F.explode(F.sequence(F.lit(0), F.lit(len(sets) - 1))).alias("set"))
    rows = rows.where(first.isNotNull() & last.isNotNull()).select("codes", "set", F.xxhash64(first, last).alias("x"))
    rows = rows.where(F.pmod("x", F.lit(parts)) == 0)
    rows = rows.select("codes", "x", F.explode(F.get(F.array(*(F.lit(numbers) for numbers in asked)), F.col("set"))).alias("rule"))
    return rows.select("rule", "x", at([r[1] for r in rules], "rule").alias("y")).where("y IS NOT NULL")


def _counted(codes: DataFrame, rules: list[Rule], parts: int = 1) -> dict[Rule, tuple[int, int, int, list[int]]]:
    """Rows, rows that may stay and distinct determinant values of each rule, and the rows that must go if no value counts for more than each of ``CAPS``."""
    if not rules:
        return {}
    values = _exploded(codes, rules, parts).groupBy("rule", "x", "y").count()
    groups = values.groupBy("rule", "x").agg(F.sum("count").alias("n"), F.max("count").alias("most"))
    capped = [F.sum(F.least(F.col("n") - F.col("most"), F.lit(cap))) for cap in CAPS]
    found = groups.groupBy("rule").agg(F.sum("n"), F.sum("most"), F.count("*"), F.array(*capped)).collect()
    return {rules[r[0]]: tuple(r[1:]) for r in found}


def _distinct(codes: DataFrame, sets: list[tuple[int, ...]], parts: int) -> dict[tuple[int, ...], int]:
    """Distinct values of each column set among one in ``parts`` of all values."""
    if not sets:
        return {}
    values = _exploded(codes, [(s, s[0]) for s in sets], parts).select("rule", "x").distinct()
    return dict.fromkeys(sets, 0) | {sets[r[0]]: r[1] for r in values.groupBy("rule").count().collect()}


def _too_many(found: float, expected: float, each: int = 1) -> bool:
    """Whether a part holds more than chance allows if ``expected`` is the most that it holds on average, in lots of ``each`` at most."""
    return found > expected + DEVIATIONS * sqrt(each * expected) + DEVIATIONS * each


def _broken(sample: np.ndarray, rule: Rule, limit: float) -> bool:
    """Whether the sample (small codes, -1 if missing) breaks a rule so often that all rows can't keep it."""
    columns, y = rule
    rows = sample[(sample[:, [*columns, y]] >= 0).all(1)]
    x, size = np.zeros(len(rows), np.int64), len(sample) + 1
    for c in columns:
        x = x * size + rows[:, c]
    x = np.unique(x, return_inverse=True)[1]
    pairs, counts = np.unique(x * size + rows[:, y], return_counts=True)
    most = np.zeros(len(rows) + 1, np.int64)
    np.maximum.at(most, pairs // size, counts)
    return _too_many(len(rows) - most.sum(), len(rows) * limit)


def find_dependencies(df: DataFrame, max_violations: float = 0.05, rows_per_value: int = 5) -> list[tuple[list[str], str, int, float]]:
    """(determinant, dependent, row_count, violation_share) of the rules that hold in ``df``.

    A determinant has one or two columns. Only rows without a missing value in the rule's columns count. ``violation_share`` is the smallest share of
    them that must go so that equal determinant values always come with equal dependent values. A rule holds up to ``max_violations``, and only with
    ``rows_per_value`` rows for each distinct determinant value on average, which keeps out keys. Pairs are left out if one of their columns is enough.
    """
    fields = df.schema.fields
    codes = df.select(F.array(*(_code(f.name, f.dataType) for f in fields)).alias("codes")).persist()
    try:
        n_rows, *present = codes.agg(F.count("*"), *(F.count(F.get("codes", F.lit(i))) for i in range(len(fields)))).first()
        missing = [n_rows - n for n in present]
        parts = max(1, n_rows // PART_ROWS)

        def may_repeat(rule: Rule, columns: tuple[int, ...]) -> bool:
            """Rows without the rule's other columns take one value each with them at most."""
            others = {*rule[0], rule[1]}
            most = (n_rows - max(missing[c] for c in others)) / rows_per_value + sum(missing[c] for c in others - {*columns})
            return values[columns] <= most if parts == 1 else not _too_many(values[columns], most / parts)

        def holding(rules: list[Rule]) -> dict[Rule, tuple[int, float]]:
            some = parts
            while some > 1:  # ever larger parts of the values, for ever fewer rules
                counted = _counted(codes, rules, some)
                rules = [r for r in rules if r not in counted or may_hold(r, counted[r], some)]
                some //= GROWTH
            return {
                rule: (n, (n - kept) / n)
                for rule, (n, kept, distinct, _) in _counted(codes, rules).items()
                if n - kept <= max_violations * n and n >= rows_per_value * distinct
            }

        def may_hold(rule: Rule, counted: tuple[int, int, int, list[int]], parts: int) -> bool:
            most = (n_rows - max(missing[c] for c in {*rule[0], rule[1]})) / parts
            if _too_many(counted[2], most / rows_per_value):
                return False
            return not any(_too_many(gone, most * max_violations, cap) for gone, cap in zip(counted[3], CAPS))

        columns = range(len(fields))
        drawn = [r["codes"] for r in codes.sample(min(1.0, SAMPLE / max(1, n_rows)), seed=1).collect()]
        sample = np.empty((len(drawn), len(fields)), np.int64)
        for c in columns:
            numbers = {None: -1}
            sample[:, c] = [numbers.setdefault(row[c], len(numbers)) for row in drawn]
        values = _distinct(codes, [(c,) for c in columns], parts) if n_rows else {}
        singles = [((x,), y) for x in columns for y in columns if x != y and n_rows]
        found = holding([r for r in singles if may_repeat(r, r[0]) and not _broken(sample, r, max_violations)])
        pairs = [(x, y) for x in combinations(columns, 2) for y in columns if y not in x and n_rows]
        pairs = [r for r in pairs if not any(((c,), r[1]) in found for c in r[0]) and all(may_repeat(r, (c,)) for c in r[0])]
        values |= _distinct(codes, sorted({r[0] for r in pairs}), parts)
        found |= holding([r for r in pairs if may_repeat(r, r[0]) and not _broken(sample, r, max_violations)])
    finally:
        codes.unpersist()
    return [([fields[c].name for c in x], fields[y].name, n, share) for (x, y), (n, share) in sorted(found.items())]
