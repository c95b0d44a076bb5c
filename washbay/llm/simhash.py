"""Near-duplicate documents by SimHash fingerprints and an exact Hamming-distance join.

A fingerprint has 64 bits: bit i is set if more than half of the XXH64 hashes of the
text's word shingles have it set. Fingerprints within a few bits of each other are
found with a vantage-point tree. Each inner node holds a vantage fingerprint and the
median distance to it; nearer fingerprints go to one branch, farther ones to the other.
By the triangle inequality a fingerprint can only have partners across the boundary if
its own distance lies within the search radius of it, so only those visit both sides.
The upper tree deals fingerprints out to shards; within a shard the same rule goes on
until few enough are left to compare directly. No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from washbay.llm.common import plain_columns, text_slices
from washbay.operators.components import connected_components
from washbay.storage import RunFolder

SEED = 42
#: Distinct fingerprints that a shard is meant to own, and those drawn to place the boundaries.
SHARD_SIZE, TREE_SAMPLE = 4096, 100_000
#: Fingerprints of a branch that are compared directly, and comparisons held in memory at once.
DIRECT, AT_ONCE = 192, 2_000_000


def fingerprint(text: str | None, shingle_words: int = 3) -> bytes:
    """The 8 bytes of a text's fingerprint, most significant first; zero for a text without words."""
    words = (text or "").encode().lower().split()  # ASCII letters and ASCII white space only
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxh64_digest(joined, SEED)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[shingle_words:]
    hashes = b"".join([xxh64_digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends)])
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 * 255 * 256):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8, min(8 * 255 * 256, len(hashes) - at), at)).reshape(-1, 64)
        whole = len(bits) // 255 * 255  # 255 one-bit values add up within a byte
        counts += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        counts += bits[whole:].sum(0, dtype=np.uint8)
    return np.packbits(2 * counts > len(ends)).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) per row of ``docs`` (doc_id, text); fp holds the 64 bits as a signed integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            prints = b"".join(fingerprint(t, shingle_words) for t in rows.column("text").to_pylist())
            fp = np.frombuffer(prints, ">i8").astype(np.int64)
            yield pa.record_batch([rows.column("doc_id"), pa.array(fp)], names=["doc_id", "fp"])

    return plain_columns(docs, doc_id="doc_id", text="text").mapInArrow(run, "doc_id long, fp long")


@dataclass(frozen=True)
class Vantage:
    """An inner node: fingerprints at most ``boundary`` bits from ``point`` belong to ``near``."""

    point: np.uint64
    boundary: int
    near: Vantage | int
    far: Vantage | int


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """Vantage point and boundary that part ``points`` best, or None if they can't be parted."""
    best = None
    for point in points[:: max(1, len(points) // 4)][:4]:
        away = np.bitwise_count(points ^ point)
        boundary = int(np.median(away))
        if boundary == away.max():
            boundary -= 1
        near = int((away <= boundary).sum())
        edge = int((np.abs(away.astype(np.int16) - boundary) <= 3).sum())
        if 0 < near < len(points) and (best is None or edge < best[0]):
            best = edge, point, boundary
    return best and best[1:]


def vantage_tree(points: np.ndarray, shards: int) -> tuple[Vantage | int, int]:
    """A tree with about ``shards`` leaves of equal shares of ``points``, and its number of leaves."""
    leaves = 0

    def grow(points: np.ndarray, shards: float) -> Vantage | int:
        nonlocal leaves
        split = _split(points) if shards > 1 and len(points) > 1 else None
        if split is None:
            leaves += 1
            return leaves - 1
        near = np.bitwise_count(points ^ split[0]) <= split[1]
        return Vantage(*split, grow(points[near], shards / 2), grow(points[~near], shards / 2))

    return grow(points, shards), leaves


def _sides(away: np.ndarray, home: np.ndarray, boundary: int, radius: int):
    """Who goes near and far. Owned fingerprints have one home; across the boundary they only visit.

    Visits from the near side to the far side suffice: every pair is then seen once.
    """
    near = away <= boundary
    go_near = np.where(home, near, away <= boundary + radius)
    go_far = np.where(home, ~near | (away > boundary - radius), away > boundary - radius)
    return go_near, go_far, home & ~near


def route(tree: Vantage | int, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, indices of fingerprints sent there, whether each is at home there)."""
    todo = [(tree, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, index, home = todo.pop()
        if not len(index):
            continue
        if not isinstance(node, Vantage):
            yield node, index, home
            continue
        away = np.bitwise_count(points[index] ^ node.point)
        go_near, go_far, far_home = _sides(away, home, node.boundary, radius)
        todo.append((node.near, index[go_near], home[go_near]))
        todo.append((node.far, index[go_far], far_home[go_far]))


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members the smallest label of their component."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        open_ = labels[a] != labels[b]
        a, b = a[open_], b[open_]


def local_components(points: np.ndarray, home: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a shard, the index of its component's first member.

    All pairs of a home fingerprint and any other within ``radius`` are linked. Memory stays
    bounded however many pairs a dense group has, as links go into labels block by block.
    """
    labels = np.arange(len(points))
    todo = [(np.arange(len(points)), home)]
    while todo:
        index, home = todo.pop()
        own = index[home]
        if not len(own) or len(index) < 2:
            continue
        split = _split(points[own]) if len(own) > DIRECT else None
        if split is None:
            step = max(1, AT_ONCE // len(own))
            for at in range(0, len(index), step):
                some = index[at : at + step]
                x, y = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[own][None, :]) <= radius)
                _join(labels, some[x], own[y])
            continue
        away = np.bitwise_count(points[index] ^ split[0])
        go_near, go_far, far_home = _sides(away, home, split[1], radius)
        todo.append((index[go_near], home[go_near]))
        todo.append((index[go_far], far_home[go_far]))
    return labels


def close_links(prints: DataFrame, radius: int, total: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``fp`` within ``radius`` bits of each other.

    Each shard returns a spanning set of links, at most one per member, never all pairs.
    """
    share = min(1.0, TREE_SAMPLE / max(1, total))
    drawn = prints.where(F.pmod(F.xxhash64("fp"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    sample = np.sort(np.array([r[0] for r in drawn.collect()], np.int64).view(np.uint64))
    np.random.default_rng(0).shuffle(sample)
    tree, _ = vantage_tree(sample, ceil(total / SHARD_SIZE))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy()
            for shard, index, home in route(tree, fp.view(np.uint64), radius):
                columns = [pa.array(np.full(len(index), shard, np.int32)), pa.array(fp[index]), pa.array(home)]
                yield pa.record_batch(columns, names=["shard", "fp", "home"])

    def link(shard: pa.Table) -> pa.Table:
        fp, home = shard.column("fp").to_numpy(), shard.column("home").to_numpy()
        order = np.argsort(fp)
        fp, home = fp[order], home[order]
        labels = local_components(fp.view(np.uint64), home, radius)
        tied = labels != np.arange(len(fp))
        return pa.table({"a": fp[tied], "b": fp[labels[tied]]})

    dealt = prints.select("fp").mapInArrow(deal, "shard int, fp long, home boolean")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) per row of ``docs`` (doc_id, text; other columns are ignored).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id that links lead to. NULL and empty texts have
    fingerprint zero and are linked like any other, texts of fewer words than a shingle are
    hashed whole, repeated rows share a component, and a NULL doc_id never names one unless
    the component has no other. An empty table gives an empty result.
    """
    folder = RunFolder(docs.sparkSession, "simhash")
    by_doc = folder.write(fingerprints(docs, shingle_words), "fingerprints")
    distinct = folder.write(by_doc.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = close_links(distinct, max_bits, distinct.count())
    roots = connected_components(links, folder)
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.where("root <> fp").groupBy("root").agg(F.min("first_id").alias("linked_id"))
    # A root's own fingerprint and those tied to it: two grouped sides, neither with a hot key.
    firsts = distinct.join(named, F.col("fp") == F.col("root"), "left").select(
        F.col("fp").alias("root"), F.least("first_id", "linked_id").alias("component_id")
    )
    components = rooted.join(firsts, "root").select("fp", "component_id")
    return by_doc.join(components, "fp").select("doc_id", "fp", "component_id")
