"""Keys of a set of tables, and the columns that refer to them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from washbay.functions.columns import col
from washbay.storage import RunFolder

#: Sketches this large miss a share by 0.02 at most, but for one in many thousands.
SKETCH_LOG_SIZE, MARGIN = 14, 0.1
#: Distinct values that a task counts or joins, about. Left to their bytes, which are few, a task would get many more in large tables.
TASK_VALUES = 1_000_000


def _count_values(values: DataFrame, distinct: float) -> DataFrame:
    """(v, n) of the column v, which has about so many ``distinct`` values."""
    if distinct <= TASK_VALUES:
        return values.groupBy("v").agg(F.count("*").alias("n"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in chain(batches, [None]):
            if held and (batch is None or sum(map(len, held)) >= TASK_VALUES):
                found = pa.chunked_array(held).value_counts()
                yield pa.record_batch([found.field("values"), found.field("counts")], names=["v", "n"])
                held = []
            if batch is not None:
                held.append(batch.column("v"))

    # Counted in parts first, so that a frequent value is few rows to the task that gets it.
    parts = values.mapInArrow(count, "v long, n long").repartition(1 + int(distinct // TASK_VALUES), "v")
    return parts.groupBy("v").agg(F.sum("n").alias("n"))


def find_links(
    tables: dict[str, DataFrame], min_distinct: float = 0.8, min_known: float = 0.95, min_covered: float = 0.4
) -> list[tuple[str, str, str, str, float, float]]:
    """(table, column, key table, key column, unknown share, covered share) of every integer column that refers to a key of another table.

    A key is never NULL and has at least ``min_distinct`` distinct values for each row. A column refers to it if at least ``min_known`` of its
    present rows hold a value of the key, and they cover at least ``min_covered`` of the key's values; of several keys the best covered one counts.

    One pass over each table sketches all columns. Only pairs whose sketches overlap enough are counted exactly, by joining distinct values.
    """
    spark = next(iter(tables.values())).sparkSession
    columns, sketches = [], None
    for table, df in tables.items():
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, IntegralType)]
        if not names:
            continue
        values = F.explode(F.array(*(F.struct(F.lit(i + len(columns)).alias("c"), col(c).cast("long").alias("v")) for i, c in enumerate(names))))
        columns += [(table, c) for c in names]
        one = df.select(values.alias("x")).groupBy("x.c").agg(F.count("*").alias("n"), F.count("x.v").alias("present"), F.theta_sketch_agg("x.v", SKETCH_LOG_SIZE).alias("sketch"))
        sketches = one if sketches is None else sketches.unionAll(one)
    if sketches is None:
        return []
    folder = RunFolder(spark, "table-links")
    sketches = folder.write(sketches.where("present > 0").withColumn("size", F.theta_sketch_estimate("sketch")), "sketches")
    keys = sketches.where((F.col("present") == F.col("n")) & (F.col("size") >= (min_distinct - MARGIN) * F.col("n")))
    keys = keys.select(F.col("c").alias("k"), F.col("sketch").alias("key_sketch"), F.col("size").alias("key_size"))
    owner = F.lit([t for t, _ in columns])
    asked = keys.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(len(columns) - 1))))
    pairs = asked.join(sketches, "c").where(F.get(owner, F.col("c")) != F.get(owner, F.col("k")))
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch", "key_sketch"))
    likely = [(r["c"], r["k"]) for r in pairs.where(shared >= (min_covered - MARGIN) * F.col("key_size")).select("c", "k").collect()]
    if not likely:
        return []
    wanted, counts = {c for pair in likely for c in pair}, None
    about = {r["c"]: r["size"] for r in sketches.select("c", "size").collect()}
    for i, (table, c) in enumerate(columns):
        if i in wanted:
            present = tables[table].where(col(c).isNotNull()).select(col(c).cast("long").alias("v"))
            one = _count_values(present, about[i]).select(F.lit(i).alias("c"), "v", "n")
            counts = one if counts is None else counts.unionAll(one)
    counts = folder.write(counts, "values")
    sizes = {r["c"]: (r["rows"], r["distinct"]) for r in counts.groupBy("c").agg(F.sum("n").alias("rows"), F.count("*").alias("distinct")).collect()}
    tied = spark.createDataFrame(likely, "c int, k int")
    keyed = counts.select(F.col("c").alias("k"), "v").join(F.broadcast(tied), "k")
    if (tasks := 1 + sum(distinct for _, distinct in sizes.values()) // TASK_VALUES) > 1:
        counts, keyed = counts.repartition(tasks, "c", "v"), keyed.repartition(tasks, "c", "v")
    met = counts.join(keyed, ["c", "v"]).groupBy("c", "k").agg(F.sum("n").alias("rows"), F.count("*").alias("distinct")).collect()
    best: dict[int, tuple] = {}
    for r in met:
        (rows, _), (key_rows, key_distinct) = sizes[r["c"]], sizes[r["k"]]
        covered = r["distinct"] / key_distinct
        if key_distinct >= min_distinct * key_rows and r["rows"] >= min_known * rows and covered >= min_covered:
            best[r["c"]] = min(best.get(r["c"], (1,)), (-covered, *columns[r["k"]], (rows - r["rows"]) / rows))
    return [(*columns[c], table, key, unknown, -covered) for c, (covered, table, key, unknown) in sorted(best.items())]
