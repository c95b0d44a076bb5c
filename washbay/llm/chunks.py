"""Exact de-duplication of texts by content-defined chunk recipes.

A text is cut where a rolling hash of its last bytes meets a mask, so equal passages are
cut alike wherever they lie. A dictionary gives each distinct chunk, told apart by its whole
SHA-256 digest, one 64-bit identifier. A text's recipe is the ordered list of its chunks'
identifiers, and texts are equal exactly if their recipes are. After the first scan only
digests and recipes move between tasks, never the texts, however long they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washbay.llm.common import plain_columns, text_slices
from washbay.storage import RunFolder

#: Chunks hold about 2^MASK_BITS bytes, at least SHORTEST and at most LONGEST.
MASK_BITS, SHORTEST, LONGEST = 12, 1024, 65_536
#: One random 32-bit value per byte value, from a fixed seed.
_GEAR = np.random.default_rng(20_011).integers(0, 2**32, 256, dtype=np.uint32)


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``; a chunk's end depends on the 32 bytes before it alone."""
    if len(data) <= SHORTEST:
        return [len(data)]
    rolling = _GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):  # sums over 2, 4, 8, 16 and 32 bytes, older ones shifted further
        rolling[width:] += rolling[:-width].copy() << np.uint32(width)
    marks = np.flatnonzero(rolling >> np.uint32(32 - MASK_BITS) == 0) + 1
    ends, start = [], 0
    for mark in [*marks.tolist(), len(data)]:
        while mark - start > LONGEST:
            start += LONGEST
            ends.append(start)
        if mark - start >= SHORTEST or mark == len(data) > start:
            ends.append(mark)
            start = mark
    return ends


def digests(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text_sha256, chunks) per row of ``docs`` (doc_id, text); chunks: SHA-256 digests in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for rows in text_slices(batches):
            whole, chunks = [], []
            for text in rows.column("text").to_pylist():
                data = (text or "").encode()
                ends = cut_points(data)
                digest = sha256(data)
                whole.append(digest.hexdigest())
                parts = [data[a:b] for a, b in zip([0, *ends], ends)]
                chunks.append([digest.digest()] if len(parts) == 1 else [sha256(p).digest() for p in parts])
            numbers = np.arange(row, row + rows.num_rows)
            row += rows.num_rows
            columns = [pa.array(numbers), rows.column("doc_id"), pa.array(whole, pa.string()), pa.array(chunks, pa.list_(pa.binary()))]
            yield pa.record_batch(columns, names=["row", "doc_id", "text_sha256", "chunks"])

    source = plain_columns(docs, doc_id="doc_id", text="text")
    return source.mapInArrow(run, "row long, doc_id long, text_sha256 string, chunks array<binary>")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stays of each group of equal texts, per row of ``docs`` (doc_id, text).

    Returns doc_id, keep_id (largest doc_id of the group), group_size, kept and text_sha256.
    NULL text counts as empty, and all empty texts are equal. A row with a NULL doc_id only
    stays if its whole group has none. Rows repeated with their doc_id stay or go together.
    Other columns are ignored; an empty table gives an empty result.
    """
    folder = RunFolder(docs.sparkSession, "exact-dedup")
    rows = folder.write(digests(docs), "digests")
    parts = rows.select("row", F.posexplode("chunks").alias("position", "chunk"))
    # Numbered once and written, so that every later read sees the same identifiers.
    numbered = parts.select("chunk").distinct().withColumn("chunk_id", F.monotonically_increasing_id())
    dictionary = folder.write(numbered, "dictionary")
    recipes = (
        parts.join(dictionary, "chunk")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("position", "chunk_id"))).alias("placed"))
        .select("row", F.col("placed.chunk_id").alias("recipe"))
    )
    recipes = folder.write(rows.select("row", "doc_id", "text_sha256").join(recipes, "row"), "recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
