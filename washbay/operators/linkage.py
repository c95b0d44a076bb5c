"""Record linkage: which rows describe the same thing although they share no key.

Rows that agree in a blocking key are compared column by column. Each comparison gives a level, 0 for the closest agreement, or NULL if
either side is missing. How much a level speaks for a match is not set by hand: expectation maximisation splits all compared pairs into matches and
others by how often levels occur together, and gives each level its chance in both groups.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washbay.functions.columns import col

Side = Callable[[str], Column]


@dataclass(frozen=True)
class Comparison:
    """A named agreement of two rows; ``level`` gets the columns of either side and returns 0 up to ``levels`` - 1, or NULL."""

    name: str
    levels: int
    level: Callable[[Side, Side], Column]


@dataclass(frozen=True)
class MatchModel:
    """What each level adds to the log odds that two rows match; missing comparisons add nothing."""

    prior: float
    weights: dict[str, list[float]]

    def log_odds(self) -> Column:
        total = F.lit(self.prior)
        for name, weights in self.weights.items():
            levels = F.array(*(F.lit(w) for w in weights))
            total = total + F.coalesce(F.get(levels, col(name)), F.lit(0.0))
        return total


def candidate_pairs(rows: DataFrame, key: str, blocks: list[list[str]]) -> DataFrame:
    """Distinct pairs (a, b), a < b, of the ``key`` values of rows that agree in all columns of a block, none missing."""
    keys = [
        F.when(~F.greatest(*(col(c).isNull() for c in block), F.lit(False)), F.xxhash64(F.lit(i), *map(col, block))) for i, block in enumerate(blocks)
    ]
    keyed = rows.select(col(key).alias("a"), F.explode(F.array_compact(F.array(*keys))).alias("block"))
    shared = keyed.groupBy("block").count().where("count > 1").select("block")
    keyed = keyed.join(shared, "block")
    return keyed.join(keyed.withColumnRenamed("a", "b"), "block").where("a < b").select("a", "b").distinct()


def compare(rows: DataFrame, key: str, pairs: DataFrame, comparisons: list[Comparison]) -> DataFrame:
    """``pairs`` (a, b) with one level for each comparison."""
    sides = {side: rows.select(F.struct("*").alias(f"{side}_row"), col(key).alias(side)) for side in "ab"}
    both = pairs.join(sides["a"], "a").join(sides["b"], "b")
    levels = [c.level(lambda name: F.col("a_row")[name], lambda name: F.col("b_row")[name]).alias(c.name) for c in comparisons]
    return both.select("a", "b", *levels)


def fit_matches(compared: DataFrame, comparisons: list[Comparison], steps: int = 200, start: float = 0.9) -> MatchModel:
    """Fit the model to all ``compared`` pairs. Only the counts of level patterns reach the driver, however many pairs there are.

    It starts from matches that mostly agree: level 0 has the chance ``start``. One pair is added to each level, so none is impossible.
    """
    names = [c.name for c in comparisons]
    patterns = [(r[:-1], r[-1]) for r in compared.groupBy(*names).count().orderBy(*names).collect()]
    total = sum(n for _, n in patterns)
    share = 0.5
    match = {c.name: [start, *([(1 - start) / max(1, c.levels - 1)] * (c.levels - 1))] for c in comparisons}
    other = {c.name: list(reversed(match[c.name])) for c in comparisons}
    for _ in range(steps if total else 0):
        sums = {name: ([1.0] * len(match[name]), [1.0] * len(match[name])) for name in names}
        matched = 0.0
        for levels, n in patterns:
            odds = log(share / (1 - share)) + sum(log(match[c][v] / other[c][v]) for c, v in zip(names, levels) if v is not None)
            chance = 1 / (1 + exp(-max(-500.0, min(500.0, odds))))
            matched += n * chance
            for c, v in zip(names, levels):
                if v is not None:
                    sums[c][0][v] += n * chance
                    sums[c][1][v] += n * (1 - chance)
        before, share = share, min(1 - 1e-9, max(1e-9, matched / total))
        match = {c: [x / sum(sums[c][0]) for x in sums[c][0]] for c in names}
        other = {c: [x / sum(sums[c][1]) for x in sums[c][1]] for c in names}
        if abs(share - before) < 1e-9:
            break
    return MatchModel(log(share / (1 - share)), {c: [log(m / o) for m, o in zip(match[c], other[c])] for c in names})
