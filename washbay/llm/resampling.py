"""Importance resampling of documents towards the word use of a target table.

Runs of words fall into hash buckets. A bucket's gain says how much more often its runs occur in the
target than in the corpus, and a document's weight is the mean gain of its runs. Weight plus
seeded Gumbel noise makes a score whose highest values are a draw without replacement in
proportion to the weights. No sort of all documents finds them: scores are written once, exact counts halve
the range of scores until the last one drawn is known, and the same goes for ids tied at it. Only the
drawn rows are then sorted, by range, to get their ranks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washbay.llm.common import plain_columns, text_slices
from washbay.storage import RunFolder

#: ASCII letters in lower case; of the other ASCII characters only digits belong to words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Halvings of a range that one count job decides.
HALVINGS = 4
_LAST_ID = 2**63 - 1


def word_runs(text: bytes | None, longest: int) -> tuple[int, list[bytes]]:
    """Number of words of a UTF-8 text, and its runs of 1 to ``longest`` words, joined by one space."""
    words = (text or b"").translate(_WORD_BYTES).split()
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return len(words), runs


def _hashed(runs: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(crc32, runs), np.uint32, len(runs)) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all ``texts`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for rows in text_slices(batches):
            for text in rows.column("text").cast(pa.binary()):
                counts += np.bincount(_hashed(word_runs(text.as_py(), longest)[1], buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counted = plain_columns(texts, text="text").mapInArrow(run, "bucket long, n long")
    found = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, one run added to each bucket."""
    in_corpus, in_target, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    ratios = ((t + 1) * (in_corpus + buckets) / ((s + 1) * (in_target + buckets)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and the document's id alone."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((drawn + 0.5) / 2**32)))


def scores(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """(row, doc_id, n_words, n_features, weight, score) per row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for rows in text_slices(batches):
            n_words, n_features, weights, noises = [], [], [], []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").cast(pa.binary())):
                words, runs = word_runs(text.as_py(), longest)
                n_words.append(words)
                n_features.append(len(runs))
                weights.append(int(gains[_hashed(runs, len(gains))].sum()) // max(1, len(runs)))
                noises.append(noise(doc_id, seed))
            numbers = np.arange(row, row + rows.num_rows)
            row += rows.num_rows
            columns = [numbers, rows.column("doc_id"), n_words, n_features, weights, np.array(weights) + np.array(noises)]
            yield pa.record_batch([pa.array(c, pa.int64()) if isinstance(c, list) else pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    names = ["row", "doc_id", "n_words", "n_features", "weight", "score"]
    return plain_columns(docs, doc_id="doc_id", text="text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def smallest_reaching(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The smallest v such that at least ``wanted`` rows have ``value`` <= v, and how many rows lie below v.

    Each count job tells where v lies among the points that the next few halvings could ask for.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    below = 0
    while low < high:
        points = sorted({low + (high - low) * i // 2**HALVINGS for i in range(1, 2**HALVINGS)} - {high} | {(low + high) // 2})
        counts = rows.agg(*(F.count_if(value <= point) for point in points)).first()
        reached = next((i for i, n in enumerate(counts) if n >= wanted), len(points))
        if reached:
            low, below = points[reached - 1] + 1, counts[reached - 1]
        if reached < len(points):
            high = points[reached]
    return low, below


def _ranked(drawn: DataFrame, folder: RunFolder) -> DataFrame:
    """``drawn`` with ``rank``: its place by falling score, then doc_id. No task sees more than its own range."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            places = pa.array(np.arange(at + 1, at + 1 + batch.num_rows))
            at += batch.num_rows
            yield batch.append_column("part", pa.array(np.full(batch.num_rows, part))).append_column("place", places)

    order = [F.col("score").desc(), F.coalesce("doc_id", F.lit(_LAST_ID)), F.col("row")]
    sorted_ = drawn.repartitionByRange(*order).sortWithinPartitions(*order)
    shape = ", ".join(f"{c} long" for c in [*drawn.columns, "part", "place"])
    placed = folder.write(sorted_.mapInArrow(number, shape), "placed")
    sizes = placed.groupBy("part").agg(F.max("place").alias("n")).orderBy("part").collect()  # one row per task
    before = dict(zip([r["part"] for r in sizes], np.cumsum([0, *(r["n"] for r in sizes)]).tolist()))
    offsets = folder.spark.createDataFrame([*before.items()], "part long, before long")
    return placed.join(F.broadcast(offsets), "part").withColumn("rank", F.col("before") + F.col("place"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: Callable[[int], int],
    longest: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw documents of ``docs`` (doc_id, text) that read like the ``target`` texts (text).

    ``share`` tells how many to draw of the documents with at least ``min_words`` words. Words are runs of
    ASCII letters, digits and all characters beyond ASCII, in lower case for A-Z. Returns doc_id, n_features (runs of up to ``longest``
    words), weight, score and rank per row of ``docs``; rank is NULL for those not drawn.

    NULL and empty texts have no features, weight 0 and no rank if ``min_words`` is positive. Ties go to the smaller doc_id, NULL last.
    Rows that repeat a doc_id get the same noise and are drawn each for itself. An empty target weighs
    rare words higher; an empty table gives an empty result. Other columns are ignored.
    """
    folder = RunFolder(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = folder.write(scores(docs, gains, longest, seed), "scores")
    eligible = scored.where(F.col("n_words") >= min_words)
    number = share(eligible.count())
    undrawn = F.lit(None).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    if number < 1:
        return scored.select(*columns, undrawn)
    cut, above = smallest_reaching(eligible, -F.col("score"), number)
    tie = F.coalesce("doc_id", F.lit(_LAST_ID))
    last_id, ids_before = smallest_reaching(eligible.where(F.col("score") == -cut), tie, number - above)
    tied = eligible.where((F.col("score") == -cut) & (tie == last_id))
    last_row, _ = smallest_reaching(tied, F.col("row"), number - above - ids_before)  # rows may repeat an id
    places = F.struct(-F.col("score"), tie, F.col("row"))
    last = F.struct(*(F.lit(v).cast("long") for v in (cut, last_id, last_row)))
    is_drawn = (F.col("n_words") >= min_words) & (places <= last)
    ranked = _ranked(scored.where(is_drawn), folder)
    return ranked.select(*columns, "rank").union(scored.where(~is_drawn).select(*columns, undrawn))
