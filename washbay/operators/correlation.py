"""Correlation of every pair of numeric columns."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washbay.functions.columns import col, field_map, is_numeric, present, require_columns


def correlate(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of each unordered pair of columns: ``column_a, column_b, n, correlation``.

    ``n`` counts the rows in which both values are present, and only those enter the pair's
    correlation. It is NULL for fewer than two rows or when either column is constant in them.
    All pairs are computed in one scan.
    """
    fields = field_map(df)
    names = [n for n in fields if is_numeric(fields[n].dataType)] if columns is None else require_columns(df, columns)
    pairs = [(i, a, b) for i, (a, b) in enumerate(combinations(names, 2))]
    named = df.sparkSession.createDataFrame(pairs, "pair int, column_a string, column_b string")
    if not pairs:
        return named.select("column_a", "column_b", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("correlation"))
    value = {n: present(col(n), fields[n].dataType).cast("double") for n in names}
    cells = F.array(*[F.struct(F.lit(i).alias("pair"), value[a].alias("a"), value[b].alias("b")) for i, a, b in pairs])
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    found = (
        df.select(F.inline(cells))
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.when(varies, F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))).alias("correlation"),
        )
    )
    return named.join(found, "pair", "left").select("column_a", "column_b", F.coalesce("n", F.lit(0)).alias("n"), "correlation")
