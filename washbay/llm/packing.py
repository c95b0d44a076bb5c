"""Packing documents into training sequences together with their lexical neighbours.

Texts become token ids once. Documents longer than a window are cut into whole windows
and a rest. Shards hold a few thousand documents of similar vocabulary and an inverted index of
their tokens, weighted by BM25 with the statistics of all documents. The longest unused piece seeds
a window, the index returns its unused neighbours, and those that fit fill the window
greedily, best match first. The last gap goes to the longest piece that fits, which keeps padding small.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from math import ceil
from string import punctuation
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from washbay.llm.common import kept_by_worker, plain_columns, split_words, text_slices
from washbay.storage import RunFolder

#: Documents in a shard, words that a worker remembers, and the gap that goes to the longest fit.
SHARD, REMEMBERED, LAST_GAP = 2048, 600_000, 1024
#: Bytes of text tokenized at a time: the more, the more often a word repeats.
TEXT_BYTES = 16_000_000
#: BM25's usual constants for term saturation and document length.
K1, B = 1.2, 0.75


class Remembered:
    """Token ids of many strings, of which a worker tokenizes each distinct one once while it remembers it."""

    def __init__(self, tokenizer: Tokenizer, most: int):
        self.tokenizer, self.most = tokenizer, most
        self.strings, self.ids, self.sizes = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _learn(self, strings: pa.Array) -> None:
        ids, sizes = [self.ids], [self.sizes]
        for at in range(0, len(strings), 2000):  # an encoding takes far more memory than its ids
            found = [e.ids for e in self.tokenizer.encode_batch_fast(strings[at : at + 2000].to_pylist(), add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            sizes.append(np.fromiter(map(len, found), np.int64))
        self.strings = pa.concat_arrays([self.strings, strings])
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)

    def __call__(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids remembered, and where those of each of ``strings`` start and how many they are."""
        coded = pc.dictionary_encode(strings)
        at = pc.index_in(coded.dictionary, value_set=self.strings)
        new = coded.dictionary.filter(pc.is_null(at))
        if len(new):
            if len(self.strings) + len(new) > self.most:
                kept = np.sort(at.drop_null().to_numpy())
                self.ids, self.sizes = take_runs(self.ids, (np.cumsum(self.sizes) - self.sizes)[kept], self.sizes[kept]), self.sizes[kept]
                self.strings = self.strings.take(pa.array(kept))
            self._learn(new)
            at = pc.index_in(coded.dictionary, value_set=self.strings)
        at = at.to_numpy()[coded.indices.to_numpy()]
        return self.ids, (np.cumsum(self.sizes) - self.sizes)[at], self.sizes[at]


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    shift = (starts - np.cumsum(sizes) + sizes).astype(np.int32)
    at = np.repeat(shift, sizes)
    at += np.arange(len(at), dtype=np.int32)
    return values[at]


def word_parts(words: pa.Array) -> pa.Array:
    """Two strings for each of ``words``: its letters, and the punctuation after them. Where that isn't all, the first is empty and the second the word."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset :][: len(words) + 1]
    stems = pc.ascii_rtrim(words, characters=punctuation)
    plain = pc.ascii_is_alpha(stems).to_numpy(zero_copy_only=False)
    others = np.flatnonzero(~plain & ~pc.string_is_ascii(stems).to_numpy(zero_copy_only=False))
    # A sigma's lower case depends on its place, and some letters' lower case is more than letters.
    plain[others] = [s.lower().isalpha() and is_normalized("NFC", s) and "\u03a3" not in s for s in stems.take(pa.array(others)).to_pylist()]
    cuts = np.empty(2 * len(words) + 1, np.int32)
    cuts[::2] = ends
    cuts[1::2] = ends[:-1] + np.where(plain, pc.binary_length(stems).to_numpy(zero_copy_only=False), 0)
    return pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), data)


class WordTokens:
    """Token ids of texts by way of their distinct words, which are far fewer.

    Exact for tokenizers that ignore case, drop white space, and never merge letters with punctuation or
    across white space. Words of letters alone skip the normalization once they are in lower case.
    """

    def __init__(self, path: str, remembered: int | None = None):
        remembered = remembered or REMEMBERED
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        full = Tokenizer.from_file(path)
        bare = Tokenizer(full.model)
        bare.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters, self.others = Remembered(bare, remembered), Remembered(full, remembered)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of ``texts`` in a row, and how many each text has."""
        n_words, words, index = split_words(texts)
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        parts = word_parts(words)
        even = pa.array(np.arange(0, len(parts), 2))
        letters, *first = self.letters(pc.utf8_lower(parts.take(even)))
        others, *last = self.others(parts.take(pc.add(even, 1)))
        starts, sizes = np.stack([first[0], last[0] + len(letters)], axis=1), np.stack([first[1], last[1]], axis=1)
        ids, sizes = take_runs(np.append(letters, others), starts.ravel(), sizes.ravel()), sizes.sum(axis=1)
        counts = sizes[index]
        bounds = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(n_words))]
        return take_runs(ids, (np.cumsum(sizes) - sizes)[index], counts), np.diff(bounds)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, window: int, remembered: int | None = None) -> DataFrame:
    """Pieces and token counts of every document.

    Columns: doc_id, n_tokens (with the end id), crcs (CRC-32 of each piece's ids), terms and counts (distinct ids and
    how often each occurs), near (a hash that documents of similar vocabulary tend to share).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{tokenizer} {remembered}"
        encode = kept_by_worker(name, lambda: WordTokens(tokenizer, remembered))  # one memory of words per worker
        for rows in text_slices(batches, limit=TEXT_BYTES, keeps=name):
            ids, sizes = encode(rows.column("text"))
            crcs, terms, counts, near = [], [], [], []
            for part in np.split(ids, np.cumsum(sizes)[:-1]):
                data = np.append(part, np.uint32(end_id)).astype("<u4").tobytes()
                crcs.append([crc32(data[at : at + 4 * window]) for at in range(0, len(data), 4 * window)])
                distinct, times = np.unique(part, return_counts=True)
                terms.append(distinct.tobytes())
                counts.append(np.minimum(times, 65_535).astype(np.uint16).tobytes())  # BM25 is flat long before
                near.append(int((distinct * np.uint32(2_654_435_761)).min(initial=2**32 - 1)))
            columns = [
                rows.column("doc_id"),
                pa.array(sizes + 1),
                pa.array(crcs, pa.list_(pa.int64())),
                pa.array(terms, pa.binary()),
                pa.array(counts, pa.binary()),
                pa.array(near, pa.int64()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "crcs", "terms", "counts", "near"])

    shape = "doc_id long, n_tokens long, crcs array<long>, terms binary, counts binary, near long"
    return plain_columns(docs, doc_id="doc_id", text="text").mapInArrow(run, shape)


def token_weights(documents: DataFrame, n_docs: int) -> np.ndarray:
    """Inverse document frequency of every token id over all documents; 0 for those in half of them or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint32))
            if len(counts) > len(found):
                counts[: len(found)] += found
                found = counts
            else:
                found[: len(counts)] += counts
        terms = np.flatnonzero(found)
        yield pa.record_batch([pa.array(terms), pa.array(found[terms])], names=["term", "n"])

    # One row per id of the vocabulary at most.
    summed = documents.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    weights = np.zeros(int(summed["term"].max()) + 1 if len(summed) else 1, np.float32)
    n = summed["n"].to_numpy(np.float64)
    weights[summed["term"].to_numpy(np.int64)] = np.maximum(0, np.log((n_docs - n + 0.5) / (n + 0.5)))
    return weights


class Index:
    """BM25 inverted index of one shard."""

    def __init__(self, terms: list[np.ndarray], counts: list[np.ndarray], sizes: np.ndarray, idf: np.ndarray, mean_size: float):
        self.terms = [t[idf[t] > 0] for t in terms]
        doc = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        term, times = np.concatenate(terms), np.concatenate(counts).astype(np.float32)
        useful = idf[term] > 0
        doc, term, times = doc[useful], term[useful], times[useful]
        norm = (K1 * (1 - B + B * sizes / mean_size)).astype(np.float32)[doc]
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], (idf[term] * times * (K1 + 1) / (times + norm))[order]
        self.ends = np.cumsum(np.bincount(term, minlength=len(idf)))

    def scores(self, seed: int, n: int) -> np.ndarray:
        """BM25 score of every document of the shard for the seed's terms."""
        terms = self.terms[seed]
        ends = self.ends[terms]
        counts = ends - np.where(terms > 0, self.ends[terms - 1], 0)
        stops = np.cumsum(counts)
        at = np.repeat(ends - stops, counts) + np.arange(stops[-1] if len(stops) else 0)
        return np.bincount(self.doc[at], self.weight[at], n)


def fill_windows(sizes: np.ndarray, scores, window: int) -> Iterator[list[int]]:
    """Groups of pieces whose sizes fit a window; ``scores(seed)`` rates all pieces as company for one."""
    unused = sizes > 0
    for seed in np.argsort(-sizes, kind="stable").tolist():
        if not unused[seed]:
            continue
        group, free, rated = [seed], window - sizes[seed], None
        unused[seed] = False
        while free > 0 and len(fits := np.flatnonzero(unused & (sizes <= free))):
            if free > LAST_GAP:
                rated = scores(seed) if rated is None else rated
                chosen = int(fits[rated[fits].argmax()])
            else:
                chosen = int(fits[sizes[fits].argmax()])
            group.append(chosen)
            unused[chosen] = False
            free -= sizes[chosen]
        yield group


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, remembered: int | None = None) -> DataFrame:
    """Pack all documents (doc_id, text; other columns are ignored) into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that drops white space, readable on every machine;
    ``end_id`` closes each document. A worker keeps the ids of about ``remembered`` words (default: ``REMEMBERED``): fewer take less memory and
    more time, and give the same result. Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset. NULL and empty texts are documents of the end id alone. Repeated rows are packed
    each for itself, and an empty table gives an empty result.
    """
    folder = RunFolder(docs.sparkSession, "packing")
    documents = folder.write(tokenized(docs, tokenizer, end_id, window, remembered), "documents")
    n_docs, n_tokens = documents.agg(F.count("*"), F.sum("n_tokens")).first()
    mean_size = (n_tokens or 0) / max(1, n_docs)
    idf = docs.sparkSession.sparkContext.broadcast(token_weights(documents, n_docs))  # bounded by the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        # Sorted, so that a task that runs again packs alike.
        shard = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in ("near", "doc_id", "n_tokens")])
        doc_id, n_tokens, crcs = (shard.column(c).to_pylist() for c in ("doc_id", "n_tokens", "crcs"))
        terms = [np.frombuffer(t, np.uint32) for t in shard.column("terms").to_pylist()]
        counts = [np.frombuffer(t, np.uint16) for t in shard.column("counts").to_pylist()]
        sizes = np.array(n_tokens)
        index = Index(terms, counts, sizes, idf.value, mean_size)
        sequence, out = TaskContext.get().partitionId() << 32, []
        for i, size in enumerate(n_tokens):
            for piece in range(size // window):
                out.append((doc_id[i], piece * window, window, crcs[i][piece], size, sequence, 0))
                sequence += 1
        for group in fill_windows(sizes % window, lambda seed: index.scores(seed, len(sizes)), window):
            offset = 0
            for i in group:
                rest = n_tokens[i] % window
                out.append((doc_id[i], n_tokens[i] - rest, rest, crcs[i][-1], n_tokens[i], sequence, offset))
                offset += rest
            sequence += 1
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*out)], names=names)

    shape = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    tie = F.xxhash64("doc_id", "n_tokens", "crcs")
    return documents.repartitionByRange(max(1, ceil(n_docs / SHARD)), "near", tie).mapInArrow(run, shape)
