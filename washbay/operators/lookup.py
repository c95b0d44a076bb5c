"""Key-existence lookups that stay balanced when one key holds a large share of rows.

The key side is broadcast only after its size has been counted and found under a
limit. Beyond it, the probe side is split: keys holding at least ``hot_share`` of the
probe rows are found with one grouped count (partial aggregation keeps it cheap), and
their rows are matched against a broadcast of just those keys, which number at most
``1 / hot_share``. The remaining rows, whose keys are each small, take an ordinary
shuffle join. No replica of the key side is made, so its size never multiplies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washbay.functions.columns import col

BROADCAST_KEY_LIMIT = 2_000_000
HOT_SHARE = 0.001


def flag_known(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    flag: str,
    broadcast_limit: int = BROADCAST_KEY_LIMIT,
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """Append BOOLEAN ``flag``: whether ``df[key]`` occurs in ``keys[key]`` (NULL key: false)."""
    distinct_keys = keys.select(col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    marked = distinct_keys.withColumn("__known", F.lit(True))

    def finish(joined: DataFrame) -> DataFrame:
        return joined.withColumn(flag, F.coalesce(F.col("__known"), F.lit(False))).drop("__k", "__known")

    if distinct_keys.count() <= broadcast_limit:
        return finish(df.join(F.broadcast(marked), col(key) == F.col("__k"), "left"))
    counts = df.where(col(key).isNotNull()).groupBy(col(key).alias("__hk")).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot = [r["__hk"] for r in counts.where(F.col("count") >= F.lit(max(1.0, hot_share * total))).collect()]
    if not hot:
        return finish(df.join(marked, col(key) == F.col("__k"), "left"))
    is_hot = col(key).isin(hot)
    hot_part = df.where(is_hot).join(F.broadcast(marked.where(F.col("__k").isin(hot))), col(key) == F.col("__k"), "left")
    rest = df.where(~is_hot | col(key).isNull()).join(marked, col(key) == F.col("__k"), "left")
    return finish(hot_part.unionByName(rest))
