"""Formats that the values of text columns follow."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washbay.functions.columns import col

#: A run of digits or of letters in any script.
_RUN = r"([0-9]+|\p{L}+)"


def _shape(value: str):
    return F.regexp_replace(F.regexp_replace(value, "[0-9]+", "9"), r"\p{L}+", "A")


def named_format(shape: str, lengths: list[tuple[int, int]]) -> str:
    """``shape`` with the shortest and longest length of each run behind its 9 or A."""
    spans = iter(lengths)
    return re.sub("[9A]", lambda run: "{0}{{{1}}}".format(run[0], ",".join(map(str, sorted(set(next(spans)))))), shape)


def text_formats(df: DataFrame, min_share: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Formats of all top-level text columns, and the values that follow none.

    Values share a shape when they are equal after each run of digits and each run of letters is cut to one sign. A shape that at least ``min_share`` of a
    column's present values have is a format. Returns (column_name, format, row_count, share), where the row with format NULL stands for all other values, and
    (column_name, value, row_count) with the distinct ones among those.
    """
    names = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    spark = df.sparkSession
    none = spark.createDataFrame([], "column_name string, format string, row_count long, share double"), spark.createDataFrame([], "column_name string, value string, row_count long")
    if not names:
        return none
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in names)))
    # Distinct values first: a value that fills a third of all rows is parsed once for each task.
    values = df.select(pairs.alias("p")).select("p.*").where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    shaped = values.withColumn("shape", _shape("value"))
    totals = {r[0]: r[1] for r in values.groupBy("column_name").agg(F.sum("n")).collect()}
    if not totals:
        return none
    total = F.create_map(*(x for c, n in totals.items() for x in (F.lit(c), F.lit(n))))[F.col("column_name")]
    common = shaped.groupBy("column_name", "shape").agg(F.sum("n").alias("row_count")).where(F.col("row_count") >= min_share * (1 - 1e-12) * total)
    shapes = {(r["column_name"], r["shape"]): r["row_count"] for r in common.collect()}  # 1 / min_share per column at most
    listed = F.broadcast(spark.createDataFrame([*shapes], "column_name string, shape string"))
    runs = shaped.join(listed, ["column_name", "shape"]).select("column_name", "shape", F.posexplode(F.regexp_extract_all("value", F.lit(_RUN), 1)).alias("at", "run"))
    spans: dict[tuple[str, str], list[tuple[int, int]]] = {key: [] for key in shapes}
    length = F.length("run")
    for r in runs.groupBy("column_name", "shape", "at").agg(F.min(length).alias("low"), F.max(length).alias("high")).orderBy("at").collect():
        spans[r["column_name"], r["shape"]].append((r["low"], r["high"]))
    rows = [(c, named_format(shape, spans[c, shape]), n, n / totals[c]) for (c, shape), n in shapes.items()]
    for c, n in totals.items():
        rest = n - sum(count for (name, _), count in shapes.items() if name == c)
        if rest:
            rows.append((c, None, rest, rest / n))
    others = shaped.join(listed, ["column_name", "shape"], "left_anti").select("column_name", "value", F.col("n").alias("row_count"))
    return spark.createDataFrame(rows, none[0].schema), others
