"""Merging newer records into a table by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washbay.functions.columns import col


def merge_newer(current: DataFrame, incoming: DataFrame, key: str, version: str, incoming_version: str, replaced: list[str]) -> DataFrame:
    """``current`` with the newer rows of ``incoming`` merged in by one join; both hold each key once.

    A key present in both is updated only when ``incoming_version`` is strictly newer than the row's
    ``version``: the ``replaced`` columns take the incoming values (NULLs included) and ``version`` becomes the incoming version.
    A new key is inserted with the incoming columns and NULL elsewhere. Merging the same rows again therefore changes nothing.
    """
    news = incoming.select(
        col(key).alias("__key"), col(incoming_version).alias("__version"), F.struct(*[col(c) for c in replaced]).alias("__new")
    )
    joined = current.join(news, col(key) == F.col("__key"), "full_outer")
    newer = F.col("__key").isNotNull() & (col(key).isNull() | (F.col("__version") > col(version)))

    def merged(name: str) -> Column:
        if name == key:
            return F.coalesce(col(key), F.col("__key"))
        if name == version:
            return F.when(newer, F.col("__version")).otherwise(col(name))
        return F.when(newer, F.col("__new").getField(name)).otherwise(col(name)) if name in replaced else col(name)

    return joined.select(*[merged(f.name).cast(f.dataType).alias(f.name) for f in current.schema])
