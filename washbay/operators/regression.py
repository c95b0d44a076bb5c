"""Filling gaps in related numeric columns from each other, by least squares fitted until fills and fits agree.

Each column is predicted from all others, whose own gaps are filled the same way. The fits depend on the fills and the fills on the fits, so
they must settle together. That needs few passes over the rows: rows with the same gaps are filled by the same linear map, so one
job adds up products of columns for each pattern of gaps, and the fits settle on these sums alone. Only fills that would leave a
column's range, and are moved to its end, need the rows again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washbay.functions.columns import col, is_missing, require_columns

#: Relative change of the fits below which they count as settled, and the most steps to get there.
SETTLED, STEPS = 1e-12, 10_000
PASSES = 50


@dataclass(frozen=True)
class Fits:
    """Coefficients of each column (row) on a constant and all columns, for values in units of ``scale`` away from ``centre``."""

    centre: np.ndarray
    scale: np.ndarray
    low: np.ndarray
    high: np.ndarray
    coefficients: np.ndarray

    def fill_map(self, present: np.ndarray) -> np.ndarray:
        """The linear map from (1, present values, 0 for gaps) to (1, all values) for rows with these columns ``present``."""
        k = len(present)
        whole = np.eye(k + 1)
        gaps = np.flatnonzero(~present)
        if len(gaps):
            slopes = self.coefficients[gaps]
            known = np.append(True, present)
            right = np.where(known, slopes, 0)
            whole[gaps + 1] = np.linalg.lstsq(np.eye(len(gaps)) - slopes[:, gaps + 1], right, rcond=None)[0]
        return whole

    def fill(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows (1, scaled values) with gaps (NaN) filled, and the same before fills were moved into their column's range."""
        gaps = np.isnan(values)
        start = np.column_stack([np.ones(len(values)), np.where(gaps, 0, (values - self.centre) / self.scale)])
        free = start.copy()
        for pattern in np.unique(gaps, axis=0):
            if pattern.any() and not pattern.all():
                some = (gaps == pattern).all(1)
                free[some] = start[some] @ self.fill_map(~pattern).T
        low, high = (np.append(1, (end - self.centre) / self.scale) for end in (self.low, self.high))
        filled = np.where(np.column_stack([np.zeros(len(gaps), bool), gaps]), np.clip(free, low, high), free)
        moved = (filled != free).any(1) & (gaps.sum(1) > 1)  # a moved fill changes what others are predicted from
        for _ in range(STEPS if moved.any() else 0):
            again = np.where(gaps[moved], np.clip(filled[moved] @ self.coefficients.T, low[1:], high[1:]), filled[moved, 1:])
            change = np.abs(again - filled[moved, 1:]).max()
            filled[moved, 1:] = 0.5 * (again + filled[moved, 1:])
            if change < SETTLED:
                break
        return filled, free


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns])


def _sums(values: DataFrame, products) -> dict[int, np.ndarray]:
    """Sums over all rows of the matrices that ``products`` makes of a batch, by key: a few numbers however many rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, matrix in products(_matrix(batch)) if batch.num_rows else ():
                flat = matrix.ravel()
                yield pa.record_batch([pa.array(np.full(len(flat), key)), pa.array(np.arange(len(flat))), pa.array(flat)], names=["key", "at", "total"])

    size = len(values.columns) + 1
    found: dict[int, np.ndarray] = {}
    for row in values.mapInArrow(run, "key long, at long, total double").groupBy("key", "at").agg(F.sum("total").alias("total")).collect():
        found.setdefault(row["key"], np.zeros(size * size))[row["at"]] = row["total"]
    return {key: flat.reshape(size, size) for key, flat in found.items()}


def _settle(fits: Fits, by_pattern: dict[int, np.ndarray], moved: dict[int, np.ndarray]) -> Fits:
    """Fit and fill in turn on sums of products alone; ``moved`` corrects them for fills at the end of their range."""
    k = len(fits.centre)
    for _ in range(STEPS):
        sums = [np.zeros((k + 1, k + 1)) + moved.get(c, 0) for c in range(k)]
        for pattern, products in by_pattern.items():
            present = np.array([bool(pattern >> c & 1) for c in range(k)])
            whole = fits.fill_map(present)
            for c in np.flatnonzero(present):
                sums[c] += whole @ products @ whole.T
        coefficients = np.zeros((k, k + 1))
        for c in range(k):
            others = np.delete(np.arange(k + 1), c + 1)
            coefficients[c, others] = np.linalg.lstsq(sums[c][np.ix_(others, others)], sums[c][others, c + 1], rcond=1e-13)[0]
        change = np.abs(coefficients - fits.coefficients).max()
        fits = Fits(fits.centre, fits.scale, fits.low, fits.high, coefficients)
        if change < SETTLED:
            break
    return fits


def fit_columns(df: DataFrame, columns: list[str]) -> tuple[list[str], Fits | None]:
    """Fits for those ``columns`` that have present values."""
    numbers = [F.when(~is_missing(col(c), df.schema[c].dataType), col(c).cast("double")).alias(c) for c in columns]
    values = df.select(*numbers)
    stats = values.agg(*(f(col(c)) for c in columns for f in (F.count, F.avg, F.stddev_pop, F.min, F.max))).first()
    used = [i for i in range(len(columns)) if stats[5 * i]]
    if len(used) < 2:
        return [columns[i] for i in used], None
    centre, scale, low, high = (np.array([stats[5 * i + j] for i in used], np.float64) for j in range(1, 5))
    k = len(used)
    fits = Fits(centre, np.where(scale > 0, scale, 1), low, high, np.zeros((k, k + 1)))
    values = values.select(*(col(columns[i]) for i in used))

    def by_pattern(rows: np.ndarray):
        present = ~np.isnan(rows)
        patterns = present @ (1 << np.arange(k))
        scaled = np.column_stack([np.ones(len(rows)), np.where(present, (rows - fits.centre) / fits.scale, 0)])
        for pattern in np.unique(patterns[patterns > 0]):
            some = scaled[patterns == pattern]
            yield int(pattern), some.T @ some

    patterns, moved = _sums(values, by_pattern), {}
    for _ in range(PASSES):
        before = fits.coefficients
        fits = settled = _settle(fits, patterns, moved)

        def corrections(rows: np.ndarray):
            filled, free = settled.fill(rows)
            some = (filled != free).any(1)
            for c in range(k):
                own = some & ~np.isnan(rows[:, c])
                if own.any():
                    yield c, filled[own].T @ filled[own] - free[own].T @ free[own]

        if np.abs(fits.coefficients - before).max() < 1e-10:
            break
        moved = _sums(values, corrections)
        if not moved:
            break
    return [columns[i] for i in used], fits


def fill_from_others(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with gaps in the numeric ``columns`` (then DOUBLE) filled by what the row's other columns predict.

    Present values stay. A row with none of the columns keeps its gaps and takes no part. A prediction outside the range of its
    column's present values becomes the nearer end. Columns without any value stay NULL. NaN in FLOAT and DOUBLE columns counts as a gap.
    """
    require_columns(df, columns)
    used, fits = fit_columns(df, columns)
    numbers = {c: F.when(~is_missing(col(c), df.schema[c].dataType), col(c).cast("double")) for c in columns}
    plain = df.withColumns(numbers)
    if fits is None:
        return plain
    shape = plain.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.select(used))
            filled = fits.fill(values)[0][:, 1:] * fits.scale + fits.centre
            filled = np.clip(np.where(np.isnan(values), filled, values), fits.low, fits.high)  # scaling back may round past an end
            none = np.isnan(values).all(1)
            new = {c: pa.array(filled[:, i], mask=none) for i, c in enumerate(used)}
            yield pa.record_batch([new.get(name, batch.column(name)) for name in shape.names], names=shape.names)

    return plain.mapInArrow(run, shape)
