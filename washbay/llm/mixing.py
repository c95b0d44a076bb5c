"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source is due the same expected number of copies: the source's target
over its size. The whole part is given outright; the fraction is a probability that pivotal
rounding turns into nothing or one more copy. Two documents' fractions meet, and words move from
one to the other, in a random direction that keeps both expectations, until one
fraction is 0 or 1. The other goes on to meet the next document. Words never get lost on
the way, so a source ends within one document of its target. Documents are rounded in small
groups side by side, and what each group leaves over is combined in a tree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washbay.llm.common import row_key
from washbay.storage import RunFolder

#: Documents that one task rounds together, and groups whose leftovers meet in one task.
GROUP, FAN_IN = 4096, 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    gaps = F.trim(F.translate(text, "\t\n\u000b\f\r", "     "))
    return F.when(F.length(gaps) > 0, F.size(F.split(gaps, " +"))).otherwise(0).cast("long")


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, where no source gets above ``most`` times its size.

    What lies above is shared anew by weight among the others until none is above.
    """
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        weight = sum(weights[i] for i in free)
        left = total - sum(t for i, t in enumerate(targets) if i not in free)
        for i in free:
            targets[i] = left * weights[i] / weight
        above = {i for i in free if targets[i] > most * sizes[i]}
        if not above:
            break
        for i in above:
            targets[i] = float(most * sizes[i])
        free -= above
    return targets


def pivotal_round(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int | None]:
    """Round ``chances`` to 0 or 1 and keep sum(size * chance), but for one member left over.

    Returns the chances and the index of the one that may still lie between, if any.
    """
    chances = chances.astype(float).copy()
    held = None
    for i in np.flatnonzero((chances > 0) & (chances < 1) & (sizes > 0)).tolist():
        if held is None:
            held = i
            continue
        here, there = chances[held] * sizes[held], chances[i] * sizes[i]
        give, take = min(here, sizes[i] - there), min(there, sizes[held] - here)
        if draws[i] * (give + take) < take:  # the likelier, the less it moves: expectations stay
            here, there = here - give, there + give
        else:
            here, there = here + take, there - take
        chances[held], chances[i] = here / sizes[held], there / sizes[i]
        for j in (held, i):
            if min(chances[j], 1 - chances[j]) < 1e-9:
                chances[j] = round(chances[j])
        held = next((j for j in (held, i) if 0 < chances[j] < 1), None)
    return chances, held


def _draws(keys: np.ndarray, salt: int) -> np.ndarray:
    """Evenly spread numbers in [0, 1) that depend on the keys and ``salt`` alone."""
    x = keys.view(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


def source_sizes(docs: DataFrame) -> DataFrame:
    """(source, size, n_docs): words and rows of each source."""
    return docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("size"), F.count("*").alias("n_docs"))


def mix(docs: DataFrame, targets: Mapping[str | None, float], seed: int = 0) -> DataFrame:
    """How many copies of each document a mix takes so that sources come to their ``targets``, in words.

    ``docs``: doc_id, text, source (others are ignored). Returns one row per distinct doc_id, text and source:
    doc_id, key, source, size, n_rows, source_size, target and copies. Repeated rows are rounded as one and have equal copies.
    NULL text has size 0, NULL is a source like any other, and a source without a target gets none. A document
    of size 0 is taken by the whole part of its source's rate. The same documents and ``seed`` give the same mix, however the
    table is split. An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, RunFolder(docs.sparkSession, "mixing")
    sized = docs.select("doc_id", row_key("doc_id", "text").alias("key"), "source", word_count(F.col("text")).alias("size"))
    units = folder.write(sized.groupBy("doc_id", "key", "source", "size").agg(F.count("*").alias("n_rows")), "documents")
    totals = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count("*").alias("n"))
    # One row per source, as the targets have; the caller states those one by one.
    known = [(i, r.source, r.source_size, float(targets.get(r.source, 0.0)), -(-r.n // GROUP)) for i, r in enumerate(totals.collect())]
    rates = spark.createDataFrame(known, "number int, source string, source_size long, target double, n_groups long")
    due = units.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    due = due.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))

    def settle(last: bool, level: int):
        def run(group: pa.Table) -> pa.Table:
            group = group.sort_by([("key", "ascending"), ("words", "ascending")])
            draws = _draws(group.column("key").to_numpy(), seed * 64 + level)
            chances, held = pivotal_round(group.column("words").to_numpy(), group.column("chance").to_numpy(), draws)
            if last and held is not None:
                chances[held], held = float(draws[held] < chances[held]), None
            left = np.zeros(len(chances), bool)
            left[[] if held is None else [held]] = True
            return group.set_column(group.schema.get_field_index("chance"), "chance", pa.array(chances)).set_column(
                group.schema.get_field_index("open"), "open", pa.array(left)
            )

        return run

    shape = "number int, part long, doc_id long, key long, words long, chance double, open boolean"
    rows = due.select(
        "number",
        F.pmod(F.xxhash64("key"), F.col("n_groups")).alias("part"),
        "doc_id",
        "key",
        (F.col("size") * F.col("n_rows")).alias("words"),
        (F.col("rate") - F.floor("rate")).alias("chance"),
        F.lit(True).alias("open"),
    ).where("words > 0")
    parts, level, done = max((k[-1] for k in known), default=1), 0, []
    while True:
        rounded = folder.write(rows.groupBy("number", "part").applyInArrow(settle(parts <= 1, level), shape), f"level-{level}")
        done.append(rounded.where("NOT open"))
        if parts <= 1:
            break
        rows = rounded.where("open").withColumn("part", F.floor(F.col("part") / FAN_IN))
        parts, level = -(-parts // FAN_IN), level + 1
    chosen = done[0]
    for more in done[1:]:
        chosen = chosen.union(more)
    more = chosen.select("number", "key", F.col("chance").cast("long").alias("more"))
    return due.join(more, ["number", "key"], "left").select(
        "doc_id", "key", "source", "size", "n_rows", "source_size", "target",
        (F.floor("rate") + F.coalesce("more", F.lit(0))).alias("copies"),
    )


def take(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` found for it."""
    copies = mixed.where("copies > 0").select(F.col("key").alias("__key"), F.col("source").alias("__source"), "copies")
    same = (row_key("doc_id", "text") == F.col("__key")) & docs["source"].eqNullSafe(F.col("__source"))
    return docs.join(copies.withColumnRenamed("copies", "__copies"), same).select(
        *(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(True), F.col("__copies").cast("int"))).alias("__each")
    ).drop("__each")
