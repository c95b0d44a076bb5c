"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washbay.storage import RunFolder


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    tied = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame, folder: RunFolder, name: str = "components") -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b) that isn't the smallest of its component.

    Each pass is written to the run folder, which cuts the lineage and lets a lost
    executor's part be read again. Passes grow with the logarithm of the longest chain.
    """
    current = folder.write(links.select("a", "b").where("a <> b").distinct(), f"{name}-0")
    seen, step = None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, step = state, step + 1
        current = folder.write(_small_star(_large_star(current)), f"{name}-{step}")
