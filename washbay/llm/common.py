"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that one step inside a task holds at a time.
SLICE_BYTES = 8_000_000
#: What a Python worker keeps from one task to the next, for the operator that it serves.
_KEPT: dict[str, Any] = {}


def kept_by_worker(name: str, make: Callable[[], Any]) -> Any:
    """An object that later tasks of the same operator find again. It goes as soon as the worker serves another one."""
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = make()
    return _KEPT[name]


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES, keeps: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``limit`` bytes of text (one row at least).

    Of the objects kept by the worker, only the one named ``keeps`` stays.
    """
    for name in _KEPT.keys() - {keeps}:
        del _KEPT[name]
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()  # executors count what a worker holds on to


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words between ASCII white space: number per text, distinct words, and each word's index in them."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = pc.dictionary_encode(pc.list_flatten(words))
    return counts, coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)


def row_key(*columns: str) -> Column:
    """64-bit key of a row's values; NULL and empty text differ."""
    parts = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(*parts)


def plain_columns(df, **renamed):
    """Only the named columns under fixed names, so that other columns can never clash."""
    return df.select(*(F.col(f"`{source}`").alias(name) for name, source in renamed.items()))
