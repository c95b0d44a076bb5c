"""Exact top-k inner-product search by tiled matrix products.

Vectors are packed into tiles: one row holds the ids and the matrix of a few thousand
vectors. Every query tile meets every candidate tile once, one matrix product scores the
pair, and only each query's k best leave the tile. These partial lists are merged in a
tree, so no task ever sees more than a fan-in's worth of lists for a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a candidate and in a query tile; partial lists that one merge step takes.
CANDIDATE_TILE, QUERY_TILE, FAN_IN = 8192, 1024, 16

_TILE = "ids binary, matrix binary, width int"


def tiles(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack ``vectors`` (id, vector array<bigint>) into tiles of at most ``rows`` vectors.

    Shorter vectors of a tile are filled up with zeros, which add nothing to a product.
    """

    def pack(ids: list[np.ndarray], parts: list[np.ndarray]) -> pa.RecordBatch:
        width = max(p.shape[1] for p in parts)
        matrix = np.vstack([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts])
        all_ids = np.concatenate(ids)
        order = np.argsort(all_ids, kind="stable")
        return pa.record_batch(
            [pa.array([all_ids[order].tobytes()]), pa.array([matrix[order].tobytes()]), pa.array([width], pa.int32())],
            names=["ids", "matrix", "width"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                some = batch.slice(at, rows)
                lengths = pc.list_value_length(some.column("vector")).to_numpy()
                flat = pc.list_flatten(some.column("vector")).to_numpy()
                matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flat
                if held and held + len(lengths) > rows:
                    yield pack(ids, parts)
                    ids, parts, held = [], [], 0
                ids.append(some.column("id").to_numpy())
                parts.append(matrix)
                held += len(lengths)
        if held:
            yield pack(ids, parts)

    return vectors.select("id", "vector").mapInArrow(run, _TILE)


def tile_top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int):
    """Each query's k best candidates of one tile: (query index, candidate index, score).

    ``ids`` ascend, so that candidate order settles ties. A query's own id is left out.
    """
    width = min(queries.shape[1], candidates.shape[1])
    queries, candidates = queries[:, :width], candidates[:, :width]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * width
    exact = np.float64 if largest < 2**53 else np.int64  # floating-point products are exact below 2^53
    scores = (queries.astype(exact) @ candidates.astype(exact).T).astype(np.int64)
    own = query_ids[:, None] == ids[None, :]
    floor = np.iinfo(np.int64).min
    scores[own] = floor
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), floor)
    q, c = np.nonzero((scores >= least[:, None]) & ~own)
    s = scores[q, c]
    order = np.lexsort((c, -s, q))
    q, c, s = q[order], c[order], s[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], c[place < k], s[place < k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query: (query_id, rank, id, score).

    ``vectors`` and ``queries`` have columns id and vector (array<bigint>; others are ignored).
    Ties go to the smaller id. Rows with a NULL id or vector, or a NULL component, take no part.
    A vector never matches rows of its own id. Repeated query ids are asked once, with one of their
    vectors; repeated candidate rows take a rank each. Vectors of unequal length are compared over
    the components both have. Without queries or candidates the result is empty.
    """
    whole = "id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    asked = queries.where(whole).groupBy("id").agg(F.min("vector").alias("vector"))
    # More lanes than candidate tiles would only copy the queries.
    lanes = max(1, min(int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-vectors.count() // CANDIDATE_TILE)))
    # Each candidate tile lies in one lane and query tiles are dealt to all, as they are far fewer.
    left = tiles(vectors.where(whole), CANDIDATE_TILE).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    right = tiles(asked, QUERY_TILE).select(
        F.col("ids").alias("query_ids"),
        F.col("matrix").alias("query_matrix"),
        F.col("width").alias("query_width"),
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
    )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}
                view = lambda name: np.frombuffer(at[name].as_buffer(), np.int64)
                query_ids, ids = view("query_ids"), view("ids")
                q, c, s = tile_top(
                    query_ids,
                    view("query_matrix").reshape(-1, at["query_width"].as_py()),
                    ids,
                    view("matrix").reshape(-1, at["width"].as_py()),
                    k,
                )
                lane = np.full(len(q), at["lane"].as_py(), np.int32)
                yield pa.record_batch(
                    [pa.array(lane), pa.array(query_ids[q]), pa.array(ids[c]), pa.array(s)],
                    names=["part", "query_id", "id", "score"],
                )

    # Spark can't estimate the size of a tile, and would take all copies of the queries through the driver for a broadcast.
    lists = left.join(right.hint("merge"), "lane").mapInArrow(multiply, "part int, query_id long, id long, score long")
    while True:
        lanes = -(-lanes // FAN_IN)
        lists = lists.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
        best = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "id")
        lists = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if lanes == 1:
            return lists.select("query_id", "rank", "id", "score")
        lists = lists.drop("rank")
