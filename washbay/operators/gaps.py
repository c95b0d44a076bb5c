"""Columns whose values go missing together."""

from __future__ import annotations


from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washbay.functions.columns import col, is_missing


def missing_together(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Sets of two or more columns that are missing in the same rows: column_names, row_count, support and lift.

    Each row is the set of its missing columns, and the sets that at least ``min_support`` of all rows contain are mined in parallel. A set
    is left out if a further column is missing in all of its rows too. ``lift`` compares its share of rows with that of independent gaps.
    """
    fields = df.schema.fields
    gaps = F.array_compact(F.array(*(F.when(is_missing(col(f.name), f.dataType), F.lit(i)) for i, f in enumerate(fields))))
    rows = df.select(gaps.alias("items"))
    total = rows.count()
    # Slightly below the share, which is then tested exactly: rounding must not lose a set at the limit.
    found = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9)).fit(rows).freqItemsets
    sets = found.where(F.col("freq") >= min_support * (1 - 1e-12) * total).select(F.array_sort("items").alias("items"), "freq")
    single = {r["items"][0]: r["freq"] / total for r in sets.where(F.size("items") == 1).collect()}  # one per column
    without = F.explode(F.transform("items", lambda one: F.array_remove("items", one)))
    covered = sets.select(without.alias("items"), "freq").distinct()
    closed = sets.where(F.size("items") > 1).join(covered, ["items", "freq"], "left_anti")
    names, shares = F.lit([f.name for f in fields]), F.lit([float(single.get(i, 0.0)) for i in range(len(fields))])
    expected = F.aggregate("items", F.lit(1.0), lambda product, i: product * F.get(shares, i))
    support = F.col("freq") / F.lit(total)
    return closed.select(
        F.transform("items", lambda i: F.get(names, i)).alias("column_names"), F.col("freq").alias("row_count"), support.alias("support"), (support / expected).alias("lift")
    )
