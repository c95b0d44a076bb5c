"""Near-duplicate documents by the Jaccard similarity of their word shingles: an exact, grouped prefix join.

Shingles get one order for all documents, rare ones first. Two sets that are similar enough must then share a shingle
within a short prefix of each. Documents with the same prefix and size form one group, and only groups meet over the
shingles of their prefixes. Shingles that one group alone has go; for the others, groups expand to their members. Pairs that sizes,
positions or small signatures of the sets rule out are dropped, and all others are verified on whole sets.

A thousand near copies of one text share prefixes with each other, but half a million pairs are not needed to tie them together. So the first
member of each shingle meets all others first. What these links join needs no more links within, and only members
of different components go on to meet the next few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from washbay.llm.common import plain_columns, text_slices
from washbay.operators.components import connected_components
from washbay.storage import RunFolder

#: One document in so many tells which shingles are common; it only sets their order.
SAMPLED = 16
#: Bits of a set's signature.
SIGNATURE = 1024
#: Members of a shingle that meet all later ones in the next step, as a multiple of those before.
STEP = 16
#: Documents whose ids and digests may be broadcast (24 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 500_000


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Distinct 64-bit hashes of a UTF-8 text's word shingles in ascending order; fewer words are one shingle."""
    parts = (text or b"").lower().split()  # ASCII letters and ASCII white space only
    if not parts:
        return np.zeros(0, np.uint64)
    joined = b" ".join(parts)
    starts = [0, *accumulate(len(w) + 1 for w in parts)]
    ends = starts[min(words, len(parts)) :]
    hashes = b"".join([xxh3_64_digest(joined[a : b - 1]) for a, b in zip(starts, ends)])
    return np.unique(np.frombuffer(hashes, np.uint64))


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """How common shingles are in a sample of the documents, by the first 20 bits of their hash: 0, or the count's number of bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            sets = [shingle_set(text.as_py(), words) for text in rows.column("text").cast(pa.binary())]
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.record_batch([pa.array(shingles.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

    some = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLED)) == 0).select("text")
    often = some.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
    slots = often.groupBy(F.shiftrightunsigned("shingle", 44).alias("slot")).agg(F.max("n").alias("n")).toPandas()  # 2^20 at most
    table = np.zeros(2**20, np.uint8)
    table[slots["slot"].to_numpy(np.int64)] = np.ceil(np.log2(slots["n"].to_numpy(np.float64) + 1))
    return table


def signature(shingles: np.ndarray) -> bytes:
    """One bit for each slot: whether it holds an odd number of shingles. Sets differ in as many shingles as signatures in bits, or more."""
    return np.packbits(np.bincount((shingles % np.uint64(SIGNATURE)).view(np.int64), minlength=SIGNATURE) & 1).tobytes()


def _described(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """A numbered row for each document: size, digest and signature of its set, its prefix, and the key of its group."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for rows in text_slices(batches):
            sizes, digests, signatures, prefixes, groups = [], [], [], [], []
            for text in rows.column("text").cast(pa.binary()):
                shingles = shingle_set(text.as_py(), words)
                size = len(shingles)
                by = np.argsort(common.value[(shingles >> np.uint64(44)).view(np.int64)], kind="stable")
                prefix = shingles[by[: size - -(-size * percent // 100) + 1]]
                sizes.append(size)
                digests.append(xxh3_128_digest(shingles.tobytes()))
                signatures.append(signature(shingles))
                prefixes.append(prefix.view(np.int64))
                groups.append(xxh3_128_digest(prefix.tobytes(), size))
            numbers = np.arange(row, row + rows.num_rows)
            row += rows.num_rows
            columns = [
                pa.array(numbers),
                rows.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(signatures, pa.binary()),
                pa.array(prefixes, pa.list_(pa.int64())),
                pa.array(groups, pa.binary()),
            ]
            yield pa.record_batch(columns, names=["row", "doc_id", "size", "digest", "signature", "prefix", "group"])

    shape = "row long, doc_id long, size long, digest binary, signature binary, prefix array<long>, group binary"
    return docs.mapInArrow(run, shape)


def _postings(described: DataFrame, sets: DataFrame, folder: RunFolder) -> DataFrame:
    """(shingle, set, size, place) for each prefix shingle that several groups have, and for each group of several sets."""
    firsts = described.where("size > 0").groupBy("group").agg(F.min(F.struct("row", "size", "prefix")).alias("first"))
    groups = folder.write(firsts.select("group", "first.*"), "groups")
    tokens = groups.select(F.col("row").alias("group_row"), "size", F.posexplode("prefix").alias("place", "shingle"))
    shared = tokens.groupBy("shingle").count().where("count > 1").select("shingle")
    met = tokens.join(shared, "shingle")
    members = sets.join(groups.select("group", F.col("row").alias("group_row")), "group").select("group_row", F.col("row").alias("set"), "size")
    several = members.groupBy("group_row").count().where("count > 1").select("group_row")
    inside = members.join(several, "group_row").select(F.col("group_row").alias("shingle"), "set", "size", F.lit(0).alias("place"))
    across = met.join(members.drop("size"), "group_row").select("shingle", "set", "size", "place")
    return folder.write(across.unionAll(inside), "postings")


def _candidates(open_: DataFrame, sets: DataFrame, first: int, last: int, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components, a among the ``first`` to ``last`` of a shingle that both have, that may be similar."""
    place = F.row_number().over(Window.partitionBy("shingle").orderBy("set"))
    leading = open_.withColumn("nth", place).where(F.col("nth") <= last).where(F.col("nth") >= first)
    leaders = leading.select("shingle", *(F.col(c).alias(f"a_{c}") for c in ("set", "size", "place", "root")))
    total = F.col("size") + F.col("a_size")
    left = F.least(F.col("size") - F.col("place"), F.col("a_size") - F.col("a_place"))
    fits = (F.col("set") > F.col("a_set")) & (F.col("root") != F.col("a_root")) & ((100 + percent) * left >= percent * total)
    pairs = open_.join(leaders, "shingle").where(fits).select(F.col("a_set").alias("a"), F.col("set").alias("b")).distinct()
    marks = sets.select("row", "size", "signature")
    for side in "ab":
        pairs = pairs.join(marks.select(*(F.col(c).alias(f"{side}_{c}") for c in marks.columns)), F.col(side) == F.col(f"{side}_row"))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(f"{s}_signature").to_pylist()), np.uint64).reshape(-1, SIGNATURE // 64) for s in "ab")
            differ = np.bitwise_count(a ^ b).sum(1, dtype=np.int64)
            total = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * (total - differ) >= 2 * percent * total))

    return pairs.select("a", "b", "a_size", "b_size", "a_signature", "b_signature").mapInArrow(alike, "a long, b long")


def _whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(row, shingles) of the ``wanted`` sets (row, doc_id, digest), read again from the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            data = [shingle_set(text.as_py(), words).tobytes() for text in rows.column("text").cast(pa.binary())]
            yield pa.record_batch([pa.array([xxh3_128_digest(d) for d in data], pa.binary()), pa.array(data, pa.binary())], names=["digest", "shingles"])

    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    ids = wanted.select(F.coalesce("doc_id", F.lit(-1)).alias("id"))
    texts = docs.join(ids, F.coalesce("doc_id", F.lit(-1)) == F.col("id"), "left_semi").select("text")
    return texts.mapInArrow(run, "digest binary, shingles binary").join(wanted, "digest").select("row", "shingles")


def _similar(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose whole sets (row, shingles) are similar."""
    for side in "ab":
        pairs = pairs.join(shingles.select(F.col("row").alias(side), F.col("shingles").alias(f"{side}_shingles")), side)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column("a_shingles"), batch.column("b_shingles")):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.select("a", "b", "a_shingles", "b_shingles").mapInArrow(verify, "a long, b long").distinct()


def _components(postings: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int, folder: RunFolder) -> DataFrame | None:
    """(node, root) for every set that isn't the first of its component; None if no two sets are similar."""
    open_, links, roots, first, last = postings.withColumn("root", F.col("set")), None, None, 1, 1
    while not open_.isEmpty():
        pairs = folder.write(_candidates(open_, sets, first, last, percent), f"candidates-{last}")
        rows = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
        wanted = folder.write(sets.select("row", "doc_id", "digest").join(rows, "row"), f"wanted-{last}")
        shingles = folder.write(_whole_sets(docs, wanted, words), f"sets-{last}")
        found = folder.write(_similar(pairs, shingles, percent), f"links-{last}")
        links = found if links is None else links.unionAll(found)
        roots = connected_components(links, folder, f"components-{last}")
        tied = postings.join(roots, F.col("set") == F.col("node"), "left").select(*postings.columns, F.coalesce("root", "set").alias("root"))
        # The last of a shingle's members has met all before it once these have led.
        state = tied.groupBy("shingle").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
        apart = state.where((F.col("n") > last + 1) & (F.col("low") < F.col("high"))).select("shingle")
        open_ = folder.write(tied.join(apart, "shingle"), f"open-{last}")
        first, last = last + 1, last * STEP
    return roots


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text; other columns are ignored).

    A document's set holds its distinct shingles of ``words`` words, in lower case for A-Z, between ASCII white space; a shorter text is one
    shingle. Two documents are linked if their sets share at least ``percent`` in a hundred (1 to 100) of all shingles that either has.
    ``component_id`` is the smallest doc_id that links lead to, its own included.

    NULL texts and those without words have no shingles and are linked with nothing. Equal texts and repeated rows share a component. A NULL doc_id
    never names a component unless it has no other. An empty table gives an empty result.
    """
    folder = RunFolder(docs.sparkSession, "jaccard")
    source = plain_columns(docs, doc_id="doc_id", text="text")
    described = folder.write(_described(source, words, percent), "described")
    same = described.where("size > 0").groupBy("digest").agg(
        F.min(F.struct("row", "doc_id", "size", "group", "signature")).alias("first"), F.min("doc_id").alias("first_id")
    )
    sets = folder.write(same.select("digest", "first.*", "first_id"), "distinct")
    roots = _components(_postings(described, sets, folder), sets, source, words, percent, folder)
    result = described.select("doc_id", "digest", F.col("size").alias("n_shingles"))
    if roots is None:
        named = sets.select("digest", F.col("first_id").alias("component_id"))
    else:
        rooted = sets.join(roots, F.col("row") == F.col("node"), "left").select("digest", "first_id", F.coalesce("root", "row").alias("root"))
        names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        named = rooted.join(names, "root").select("digest", "component_id")
    linked = result.where("n_shingles > 0").join(named, "digest").select("doc_id", "n_shingles", "component_id")
    return linked.unionAll(result.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
