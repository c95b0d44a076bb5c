"""Current records and repeated deliveries.

Both reductions are keyed aggregations, not windows: ``max_by`` and ``first`` have
partial aggregates, so a key holding a large share of the rows is reduced inside each
map task before the shuffle instead of being sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washbay.functions.columns import col, require_columns


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (all columns unchanged).

    Rows that share key and version must be copies, so no tie is left to break.
    """
    require_columns(df, [key, version])
    others = [c for c in df.columns if c != key]
    payload = F.struct(*[col(c) for c in others])
    latest = df.groupBy(col(key).alias(key)).agg(F.max_by(payload, col(version)).alias("r"))
    return latest.select(col(key), *[F.col("r").getField(c).alias(c) for c in others]).select(*[col(c) for c in df.columns])


def drop_repeated_events(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key``; rows sharing a key are copies, so any one is kept."""
    require_columns(df, [key])
    return df.dropDuplicates([key])
