"""Stretches of text that repeat themselves: maximal periodic runs of words, and texts with each run cut to one period.

Generated or scraped text often gets stuck and says the same few words over and over. Such a run is found
through an enhanced suffix array of the document's words. A run of period q that ends at e has a square, two equal halves of q words,
which ends at e and can't be shifted right. Its halves are suffixes that share exactly q words, so both lie in one LCP interval of depth q
but in different children of it. Every suffix i of the smaller child therefore looks up whether the ranks of i + q and i - q lie in the
other child. Each square found is rotated left as far as it goes, and squares that cover the same stretch merge into one run
of the smallest period. Intervals are ranges of the array; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from washbay.llm.common import plain_columns, text_slices

#: Bytes of text whose suffixes are sorted at once; a longer text is sorted alone.
SORTED_BYTES = 3_000_000
#: Suffixes of smaller children that are looked up at once.
LOOKED_UP = 1_000_000


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes of many coded documents in order; those of one document lie together."""

    words: np.ndarray
    """The code of each position's word, different for each document."""
    order: np.ndarray
    rank: np.ndarray
    lcp: np.ndarray
    """Words that each suffix shares with the next in order."""

    @classmethod
    def build(cls, codes: np.ndarray, doc: np.ndarray) -> SuffixArray:
        """``codes``: word codes of all documents, each closed by a code that it has nowhere else. ``doc``: its number."""
        n, size = len(codes), int(codes.max()) + 1
        words = doc * size + codes
        key = words * size + np.append(codes[1:], 0)
        order = np.argsort(key)
        open_, at, key = np.arange(n), order, key[order]
        rank, shared, ranks = np.zeros(n, np.int32), 2, [(1, words)]
        while len(open_):  # positions in ``order`` whose suffixes share so many words with a neighbour
            first = np.append(True, key[1:] != key[:-1])
            rank = rank.copy()
            rank[at] = open_[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
            ranks.append((shared, rank))
            open_ = open_[~(first & np.append(first[1:], True))]
            at = order[open_]
            key = rank[at].astype(np.int64) * n + rank[at + shared]
            by = np.argsort(key)
            at, key = at[by], key[by]
            order[open_] = at
            shared *= 2
        lcp = np.zeros(n - 1, np.int64)
        for shared, some in reversed(ranks):
            lcp += shared * (some[order[:-1] + lcp] == some[order[1:] + lcp])
        return cls(words, order, rank, lcp)


def _last_lower(values: np.ndarray, ties: bool) -> np.ndarray:
    """For each value above 0, the last position before it with a lower value (or an equal one, if ``ties``), or -1."""
    padded = np.append(-1, values)
    to = np.arange(-1, len(values))
    to[0] = 0
    todo = np.flatnonzero(padded > 0)
    while len(todo):
        before = padded[to[todo]]
        todo = todo[before > padded[todo] if ties else before >= padded[todo]]
        to[todo] = to[to[todo]]
    return to[1:] - 1


def right_squares(suffixes: SuffixArray, min_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square that can't be shifted right and may end a run of ``min_periods`` periods."""
    lcp = suffixes.lcp
    left = _last_lower(lcp, ties=False) + 1
    right = len(lcp) - 1 - _last_lower(lcp[::-1], ties=True)[::-1]
    # A run has as many suffixes in its interval as it has periods.
    at = np.flatnonzero((lcp > 0) & (right - left + 1 >= min_periods))
    depth, middle, left, right = lcp[at], at + 1, left[at], right[at] + 1
    small_left = middle - left <= right - middle
    start, size = np.where(small_left, left, middle), np.where(small_left, middle - left, right - middle)
    other, other_end = np.where(small_left, middle, left), np.where(small_left, right, middle)
    found, period = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    part = np.cumsum(size) // LOOKED_UP
    for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
        total = np.cumsum(size[some])
        child = np.repeat(some, size[some])
        i = suffixes.order[start[child] + np.arange(len(child)) - np.repeat(total - size[some], size[some])]
        for first, second in ((i, i + depth[child]), (i - depth[child], i)):
            partner = second if first is i else first
            rank = suffixes.rank[np.clip(partner, 0, len(suffixes.rank) - 1)]
            hit = (partner >= 0) & (partner < len(suffixes.rank)) & (rank >= other[child]) & (rank < other_end[child])
            found.append(first[hit])
            period.append(depth[child][hit])
    start, period = np.concatenate(found), np.concatenate(period)
    for periods in (0, min_periods - 2) if min_periods > 2 else ():  # rotated back so far, and by one word, a run's square still fits
        at = start - np.maximum(1, periods * period)
        fits = (at >= 0) & (suffixes.words[at] == suffixes.words[at + period])
        start, period = start[fits], period[fits]
    return start, period


def find_runs(codes: np.ndarray, doc: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in closed, coded documents, by start and period."""
    suffixes = SuffixArray.build(codes, doc)
    start, period = right_squares(suffixes, min_periods)
    words, runs, last_end, here = suffixes.words, [], -1, []
    for k in np.lexsort((period, start + 2 * period)):
        q, i = int(period[k]), int(start[k])
        end = i + 2 * q
        if end != last_end:
            last_end, here = end, []
        if any(q % other == 0 and i >= begin for begin, other in here):
            continue  # a multiple of a period already found
        step = 64
        while i:
            low = max(0, i - step)
            other = np.flatnonzero(words[low:i] != words[low + q : i + q])
            if len(other):
                i = low + int(other[-1]) + 1
                break
            i, step = low, 2 * step
        here.append((i, q))
        if end - i >= max(min_length, min_periods * q):
            runs.append((i, end - i, q))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeated_stretches(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """Runs of every document of ``docs`` (doc_id, text), and its text with each run cut to its first period.

    A run is a stretch of words in which words ``period`` apart are equal, with the smallest such period, at least
    ``min_length`` words and ``min_periods`` (2 or more) periods long, that no word beside it extends. Words lie between ASCII white space.

    Returns doc_id, n_words, runs (start, length and period, by start, then period) and collapsed: the words outside runs and those of each
    run's first period, joined by one space; a word that another run repeats goes. NULL and empty texts have no words, no runs and an empty collapsed text. Every row counts for
    itself, repeated ones too; other columns are ignored, and an empty table gives an empty result.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=SORTED_BYTES):
            texts = [(text.as_py() or b"").split() for text in rows.column("text").cast(pa.binary())]
            n_words = [len(words) for words in texts]
            runs: list[list[dict]] = [[] for _ in texts]
            long = [i for i, n in enumerate(n_words) if n >= max(min_length, min_periods)]
            if long:
                closed = pa.array([word for i in long for word in (*texts[i], b" ")], pa.binary())  # no word is a space
                codes = closed.dictionary_encode().indices.to_numpy().astype(np.int64)
                starts = np.cumsum([0, *(n_words[i] + 1 for i in long)])
                doc = np.repeat(np.arange(len(long)), np.diff(starts))
                for start, length, period in find_runs(codes, doc, min_length, min_periods):
                    k = doc[start]
                    runs[long[k]].append({"start": start - int(starts[k]), "length": length, "period": period})
            for i, found in enumerate(runs):
                if found:
                    stays = np.ones(n_words[i], bool)
                    for at in found:
                        stays[at["start"] + at["period"] : at["start"] + at["length"]] = False
                    texts[i] = [texts[i][word] for word in np.flatnonzero(stays)]
            collapsed = pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())
            columns = [rows.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(runs, run_type), collapsed]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    shape = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return plain_columns(docs, doc_id="doc_id", text="text").mapInArrow(run, shape)
