"""De-duplication of lines that are equal or a few words apart, across all documents.

Long lines may differ in more words than short ones: one, or one in ``WORDS_PER_EDIT``.

Two lines one word apart become equal when the right word is deleted from each, or from the longer one.
So every line emits a hashed key for each of its deletions, and lines that share a key are one word
apart. Emitting that for every line would multiply the table by the length of its lines. But one edit
leaves either the first or the last half of a line as it was, so only lines that share a half with
another line emit their deletions; no pair is lost by that. Equal lines are met first by a digest of the
whole line. The earliest line stays. Digests and deletion keys have 128 bits and stand for what they were made of.

Lines that may differ in more words are met by their runs of ``RUN`` words. An edit changes ``RUN`` of them at
most, so under any common order of all runs, the first that two near lines share is among the
first ``RUN`` times the edits, and one, of each. Frequent runs come last in that order. Equal runs of a line
are told apart by their number, or lines that say a common word over and over would all meet. The edit distance of lines that
meet is then verified.

Keys of all lines of a slice of texts are computed together, by column.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from washbay.llm.common import plain_columns, row_key, text_slices
from washbay.storage import RunFolder

#: Odd factors of the polynomial hashes over a line's words.
FACTORS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
#: Words of a line for each that may differ, and words in a run.
WORDS_PER_EDIT, RUN = 20, 3
#: Bytes of a word from which on it is hashed by itself.
LONG_WORD = 64
#: Bits of a run's key, and of those the ones that tell how frequent it may be.
RUN_BITS, SLOT_BITS = 37, 20
#: Bytes of text whose lines are keyed at a time.
KEYED_BYTES = 1_000_000
#: Lines whose places may be broadcast to the texts (about 40 bytes each); more are joined by a shuffle.
BROADCAST_LINES = 100_000
#: One document in so many tells which runs are frequent: those in so many of its lines, more so in more lines.
SAMPLED, FREQUENT = 16, (8, 64, 512)
#: Pairs of lines that a task compares.
TASK_PAIRS = 10_000


def split_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All lines of ``texts``: the index of each one's text, its number there, and the line. NULL is one empty line."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    return text, np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text], pc.list_flatten(split)


def word_hashes(words: pa.StringArray, factor: int) -> np.ndarray:
    """A 64-bit hash of each word. Eight bytes of all words are mixed in at a time; the few long words are hashed one by one."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset :][: len(words) + 1]
    start, size = ends[:-1], np.diff(ends)
    data = np.frombuffer(data, np.uint8)[: ends[-1]] if len(words) and data else np.zeros(0, np.uint8)
    eights = np.ndarray(len(data) + 1, np.uint64, np.append(data, np.zeros(8, np.uint8)), strides=(1,))  # from every byte on
    masks = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
    factor = np.uint64(factor)
    hashes = (size.astype(np.uint64) + np.uint64(1)) * factor
    some = slice(None)
    for done in range(0, LONG_WORD, 8):
        if done:
            some = np.flatnonzero((size > done) & (size <= LONG_WORD))
        mixed = (hashes[some] ^ (eights[np.minimum(start[some] + done, len(data))] & masks[np.minimum(size[some] - done, 8)])) * factor
        hashes[some] = (mixed ^ (mixed >> np.uint64(32))) * factor
    for i in np.flatnonzero(size > LONG_WORD).tolist():
        hashes[i] = xxh64_intdigest(data[ends[i] : ends[i + 1]].tobytes(), int(factor))
    return hashes ^ (hashes >> np.uint64(29))


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def numbered(line: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) of all ``keys`` of ``RUN_BITS`` bits, by line. The second of equal keys in a line gets another key than the first, and so on."""
    found = np.sort((line.astype(np.uint64) << np.uint64(RUN_BITS)) | keys)
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
    nth = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
    mixed = ((found & np.uint64(2**RUN_BITS - 1)) + (nth.astype(np.uint64) << np.uint64(RUN_BITS)) + np.uint64(1)) * np.uint64(FACTORS[1])
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(FACTORS[0])
    return (found >> np.uint64(RUN_BITS)).astype(np.int64), mixed >> np.uint64(64 - RUN_BITS)


class Words:
    """The words of many lines as one array of hashes; ``starts`` and ``sizes`` tell each line's part of it."""

    def __init__(self, lines: pa.Array):
        words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines))
        self.sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self._words = pc.list_flatten(words)
        self.codes = word_hashes(self._words, FACTORS[0])

    def sums(self, which: int = 0) -> Sums:
        return Sums(word_hashes(self._words, FACTORS[which]) if which else self.codes, FACTORS[which])

    def runs(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(line, key) of all runs of ``RUN`` words in ``lines``, as indices into it. Equal runs of a line have different keys."""
        count = np.maximum(self.sizes[lines] - RUN + 1, 0)
        line = np.repeat(np.arange(len(lines)), count)
        at = np.arange(len(line)) + (self.starts[lines] - (np.cumsum(count) - count))[line]
        keys = np.zeros(len(at), np.uint64)
        for i in range(RUN):
            keys = (keys ^ self.codes[at + i]) * np.uint64(FACTORS[0])
            keys ^= keys >> np.uint64(32)
        return numbered(line, keys >> np.uint64(64 - RUN_BITS))

    def signs(self, lines: np.ndarray) -> np.ndarray:
        """One bit for each of 64 slots: whether an odd number of words falls there. A word inserted or deleted flips one bit, a replaced word two at most.

        Equal words of a line fall in slots of their own, as they would cancel out in one.
        """
        sizes = self.sizes[lines]
        ends = np.cumsum(sizes)
        line = np.repeat(np.arange(len(lines)), sizes)
        at = np.arange(len(line)) + (self.starts[lines] - (ends - sizes))[line]
        keys = numbered(line, self.codes[at] >> np.uint64(64 - RUN_BITS))[1]
        bits = np.append(np.uint64(0), np.bitwise_xor.accumulate(np.uint64(1) << (keys & np.uint64(63))))
        return bits[ends - sizes] ^ bits[ends]


class Sums:
    """Hashes of any stretches of words, from running sums of a polynomial over all of them."""

    def __init__(self, codes: np.ndarray, factor: int):
        self.inverse = np.uint64(pow(factor, -1, 2**64))
        powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(len(codes), base, np.uint64)), dtype=np.uint64)
        self.sums = np.append(np.uint64(0), np.cumsum(codes * powers(np.uint64(factor))[:-1], dtype=np.uint64))
        self.back = powers(self.inverse)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def without(self, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` to ``end`` but for the one ``at``."""
        return (self.sums[at] - self.sums[start] + (self.sums[end] - self.sums[at + 1]) * self.inverse) * self.back[start]


def half_keys(words: Words, lines: np.ndarray) -> np.ndarray:
    """Four keys for each of ``lines``: its first (even) and last half (odd), for its own length and that of a line one word shorter."""
    sums, start, n, keys = words.sums(), words.starts[lines], words.sizes[lines], []
    for half in (n // 2, (n - 1) // 2):
        keys += [sums.between(start, start + half) & ~np.uint64(1), sums.between(start + n - half, start + n) | np.uint64(1)]
    return np.stack(keys, axis=1)


def deletion_keys(words: Words, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(line, position, key, second key) of every line without one of its words, and of the whole line at position 0.

    Words are deleted only where an edit may be: outside the ``first`` or ``last`` half if another line shares that.
    The whole line's keys equal those of a longer line without the word that the two differ by.
    """
    half = (words.sizes - 1) // 2
    low, high = np.where(last, 0, half), np.where(first, words.sizes, words.sizes - half)
    count = np.maximum(high - low, 0)
    line = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(line)) + (words.starts + low - (np.cumsum(count) - count))[line]
    start, end = words.starts, words.starts + words.sizes
    keys = [np.append(s.without(start[line], end[line], at), s.between(start, end)) for s in (words.sums(0), words.sums(1))]
    position = np.append(at - start[line] + 1, np.zeros(len(count), np.int64))
    return np.append(line, np.arange(len(count))), position, *keys


def allowed_edits(n_words: int) -> int:
    """How many words may differ between a line of ``n_words`` words and a longer one."""
    return max(1, n_words // WORDS_PER_EDIT)


def within_edits(a: list[bytes], b: list[bytes], most: int) -> bool:
    """Whether at most ``most`` inserted, deleted or replaced words make ``a`` equal ``b``."""
    surplus = (Counter(a) - Counter(b)).total()  # an edit takes one word away at most, and adds one
    if max(surplus, surplus + len(b) - len(a)) > most:
        return False
    reach: dict[int, int] = {}  # by diagonal: words of ``a`` that are matched with the edits so far
    for edits in range(most + 1):
        now = {}
        for shift in range(-edits, edits + 1):
            at = max(reach.get(shift, -1) + 1, reach.get(shift - 1, -1), reach.get(shift + 1, -1) + 1) if edits else 0
            at = min(at, len(a), len(b) - shift)
            if at < 0 or at + shift < 0:
                continue
            while at < len(a) and at + shift < len(b) and a[at] == b[at + shift]:
                at += 1
            now[shift] = at
        if now.get(len(b) - len(a)) == len(a):
            return True
        reach = now
    return False


def _frequent_runs(docs: DataFrame) -> np.ndarray:
    """A table by the first bits of a run's key: how frequent such runs are in a sample of the documents, from 0 to 3.

    It only sets the order of runs, so any table gives the same result, at another cost.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=KEYED_BYTES):
            words = Words(pc.unique(split_lines(rows.column("text"))[2]))
            runs, counts = np.unique(words.runs(np.flatnonzero(words.sizes >= 2 * WORDS_PER_EDIT))[1], return_counts=True)
            yield pa.record_batch([pa.array(runs.view(np.int64)), pa.array(counts)], names=["run", "n"])

    some = docs.where(F.pmod("key", F.lit(SAMPLED)) == 0).select("text").mapInArrow(run, "run long, n long")
    often = some.groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT[0])
    slots = often.groupBy(F.shiftright("run", RUN_BITS - SLOT_BITS).alias("slot")).agg(F.max("n").alias("n")).toPandas()  # 2^20 at most
    table = np.zeros(2**SLOT_BITS, np.uint8)
    table[slots["slot"].to_numpy(np.int64)] = np.searchsorted(FREQUENT, slots["n"].to_numpy(np.int64), side="right")
    return table


def first_runs(words: Words, lines: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) of the runs of which near lines share one at least, by line; ``lines`` may all differ in two words or more."""
    line, keys = words.runs(lines)
    late = frequent[keys >> np.uint64(RUN_BITS - SLOT_BITS)].astype(np.uint64)
    # Sorted as one number: line, how frequent, key. A text has no room for 2^25 lines that are long enough.
    found = distinct((line.astype(np.uint64) << np.uint64(RUN_BITS + 2)) | (late << np.uint64(RUN_BITS)) | keys)
    line = (found >> np.uint64(RUN_BITS + 2)).astype(np.int64)
    place = np.arange(len(line)) - np.searchsorted(line, np.arange(len(lines)))[line]
    kept = place <= RUN * (words.sizes[lines] // WORDS_PER_EDIT)[line]
    return line[kept], (found[kept] & np.uint64(2**RUN_BITS - 1)).view(np.int64)


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """``n`` lists of ``values``, each with those of its ``owner``, which ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), pa.array(values))


def _lines(docs: DataFrame, min_chars: int, min_words: int) -> DataFrame:
    """Every line that takes part: its digest, place, and half keys and first runs if it is long enough for near matches."""
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_runs(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=KEYED_BYTES):
            text, number, lines = split_lines(rows.column("text"))
            taking = np.flatnonzero(pc.utf8_length(pc.utf8_trim_whitespace(lines)).to_numpy(zero_copy_only=False) >= min_chars)
            lines, at = lines.take(pa.array(taking)), pa.array(text[taking])
            words = Words(lines)
            # A line of the shortest that may differ in two words still meets shorter ones by a half.
            halved = np.flatnonzero((words.sizes >= min_words) & (words.sizes <= 2 * WORDS_PER_EDIT))
            long = np.flatnonzero(words.sizes >= max(min_words, 2 * WORDS_PER_EDIT))
            line, runs = first_runs(words, long, frequent.value)
            signs = np.zeros(len(lines), np.uint64)
            signs[long] = words.signs(long)
            columns = [
                rows.column("doc_id").take(at),
                rows.column("key").take(at),
                pa.array(number[taking].astype(np.int32)),
                pa.array([xxh3_128_digest(one) for one in lines.cast(pa.binary()).to_pylist()], pa.binary()),
                _lists(np.repeat(halved, 4), half_keys(words, halved).ravel().view(np.int64), len(lines)),
                _lists(long[line], runs, len(lines)),
                pa.array(words.sizes.astype(np.int32)),
                pa.array(signs.view(np.int64)),
            ]
            yield pa.record_batch(columns, names=["doc_id", "key", "line", "digest", "halves", "runs", "n_words", "sign"])

    shape = "doc_id long, key long, line int, digest binary, halves array<long>, runs array<long>, n_words int, sign long"
    return docs.mapInArrow(run, shape)


def _holding(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without most of those whose key isn't among ``keys``, told by a table of 2^24 bits, however many there are."""
    at = F.shiftrightunsigned("key", 6).bitwiseAND(F.lit(2**18 - 1)).alias("at")
    bit = F.expr("shiftleft(1L, CAST(key & 63 AS INT))")
    marked = keys.groupBy(at).agg(F.bit_or(bit).alias("marks"))
    return docs.withColumn("at", at).join(F.broadcast(marked), "at").where(F.col("marks").bitwiseAND(bit) != 0).drop("at", "marks")


def _asked(docs: DataFrame, lines: DataFrame, *columns: str) -> DataFrame:
    """(text, asked) of the documents that hold some of ``lines`` (place and ``columns``); asked: line number and columns of each.

    Each document is read once, however many of its lines are asked for.
    """
    asked = lines.groupBy(F.col("place.key").alias("key")).agg(F.collect_list(F.struct("place.line", *columns)).alias("asked"))
    docs = docs.select("key", "text")
    if lines.count() <= BROADCAST_LINES:
        asked = F.broadcast(asked)
    else:
        docs = _holding(docs, asked)
    return docs.join(asked, "key").select("text", "asked")


def _asked_lines(rows: pa.RecordBatch) -> tuple[pa.Array, pa.StructArray]:
    """The lines that a batch of ``_asked`` rows asks for, and what was asked with each."""
    _, _, lines = found = split_lines(rows.column("text"))
    first = np.searchsorted(found[0], np.arange(rows.num_rows))
    sizes = pc.list_value_length(rows.column("asked")).to_numpy(zero_copy_only=False)
    asked = pc.list_flatten(rows.column("asked"))
    return lines.take(pa.array(np.repeat(first, sizes) + asked.field("line").to_numpy(zero_copy_only=False))), asked


def _near_repeats(lines: DataFrame, docs: DataFrame, folder: RunFolder) -> DataFrame:
    """Ids of ``lines`` (id, place, halves) that are one word away from an earlier one."""
    halves = lines.select("id", F.explode(F.array_distinct("halves")).alias("key"))
    shared = halves.join(halves.groupBy("key").count().where("count > 1").select("key"), "key")
    odd = F.col("key").bitwiseAND(F.lit(1)) == 1
    sided = shared.groupBy("id").agg(F.max(~odd).alias("first"), F.max(odd).alias("last"))
    candidates = folder.write(lines.select("id", "place").join(sided, "id"), "shared-halves")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=KEYED_BYTES):
            texts, asked = _asked_lines(rows)
            side = lambda name: asked.field(name).to_numpy(zero_copy_only=False)
            line, position, key, second = deletion_keys(Words(texts), side("first"), side("last"))
            columns = [pa.array(key.view(np.int64)), pa.array(second.view(np.int64)), pa.array(position.astype(np.int32)), asked.field("id").take(pa.array(line))]
            yield pa.record_batch(columns, names=["key", "second", "position", "id"])

    keyed = _asked(docs, candidates, "id", "first", "last").mapInArrow(run, "key long, second long, position int, id long")
    keyed = folder.write(keyed, "deletions", hashes=["key", "second"])
    met = keyed.join(keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key"), "key")
    # Lines of one length differ by a replaced word, which stands at the same position in both. A whole line meets longer ones at any position.
    whole = F.col("position") == 0
    places = F.when(whole, F.array(F.lit(0))).otherwise(F.array(F.lit(0), "position"))
    met = folder.write(met.select("key", "second", F.explode(places).alias("at"), whole.alias("whole"), "id"), "shared-deletions")
    earliest = met.groupBy("key", "second", "at").agg(F.min("id").alias("any"), F.min(F.when(F.col("whole"), F.col("id"))).alias("own"))
    partner = F.when((F.col("at") > 0) | F.col("whole"), F.col("any")).otherwise(F.col("own"))
    return met.join(earliest, ["key", "second", "at"]).where(partner < F.col("id")).select("id").distinct()


def _meetings(asking: DataFrame, ranked: DataFrame, low: int, high: int) -> DataFrame:
    """(id, earlier_id) of lines in ``asking`` and those of rank ``low`` to ``high`` - 1 that share a run with them and may be near."""
    renamed = {c: f"earlier_{c}" for c in ("id", "n_words", "sign", "rank", "before")}
    earlier = ranked.where(F.col("rank").between(low, high - 1)).withColumnsRenamed(renamed)
    edits = F.floor(F.least("n_words", "earlier_n_words") / WORDS_PER_EDIT)
    alike = F.bit_count(F.col("sign").bitwiseXOR(F.col("earlier_sign"))) <= 2 * edits
    alike &= F.abs(F.col("n_words") - F.col("earlier_n_words")) <= edits
    if low > 1:
        # Lines with a long passage in common share many runs in a row. They meet by the first of these, now or at another rank.
        alike &= F.coalesce(F.col("before") != F.col("earlier_before"), F.lit(True))
    return asking.join(earlier, "key").where((F.col("earlier_rank") < F.col("rank")) & alike).select("id", "earlier_id")


def _far_repeats(lines: DataFrame, docs: DataFrame, folder: RunFolder) -> DataFrame:
    """Ids of long ``lines`` (id, place, runs, n_words, sign) that are as many words as allowed, or fewer, from an earlier one."""
    order = Window.partitionBy("key").orderBy("id")
    runs = lines.select("id", "n_words", "sign", "runs", F.posexplode("runs").alias("at", "key"))
    runs = runs.select("id", "n_words", "sign", "key", F.get("runs", F.col("at") - 1).alias("before"))
    ranked = runs.withColumns({"rank": F.row_number().over(order), "next": F.lead("id").over(order)})
    open_lines = folder.write(ranked.where("rank > 1 OR next IS NOT NULL").drop("next"), "ranked", hashes=["key", "before", "sign"])
    ranked, low, high, repeats = open_lines, 1, 2, lines.select("id").limit(0)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=KEYED_BYTES):
            texts, asked = _asked_lines(rows)
            yield pa.record_batch([asked.field("id"), texts], names=["id", "text"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column("text").to_pylist(), batch.column("earlier_text").to_pylist()):
                a, b = a.encode().split(), b.encode().split()
                near.append(within_edits(a, b, allowed_edits(min(len(a), len(b)))))
            yield pa.record_batch([batch.column("id").filter(pa.array(near, pa.bool_()))], names=["id"])

    # Most lines are near one of the first that share a run with them, so only the others meet the later ones.
    while not (asking := open_lines.where(F.col("rank") > low)).isEmpty():
        met = _meetings(asking, ranked, low, high)
        pairs = folder.write(met.distinct(), f"pairs-{low}")
        either = pairs.select("id").union(pairs.select("earlier_id")).distinct()
        places = folder.write(lines.select("id", "place").join(either, "id"), f"places-{low}")
        found = _asked(docs, places, "id").mapInArrow(pick, "id long, text string")
        text = folder.write(found.dropDuplicates(["id"]), f"texts-{low}")  # rows may repeat
        dealt = pairs.repartition(1 + pairs.count() // TASK_PAIRS)  # few bytes, but much work
        both = dealt.join(text, "id").join(text.toDF("earlier_id", "earlier_text"), "earlier_id")
        near = folder.write(both.select("id", "text", "earlier_text").mapInArrow(verify, "id long").distinct(), f"near-{low}")
        repeats = repeats.union(near)
        open_lines = folder.write(asking.where(F.col("rank") > high).join(near, "id", "left_anti"), f"open-{high}")
        low, high = high, high * 16
    return repeats


def drop_repeated_lines(docs: DataFrame, min_chars: int = 5, min_words: int = 8) -> DataFrame:
    """``docs`` (doc_id, text and any others) without lines that repeat an earlier one, plus n_lines and n_dropped.

    Lines are split at line breaks. The earliest is the one of the smallest doc_id (NULL last), then of the smallest line
    number. Lines of fewer than ``min_chars`` characters, blank ones among them, always stay: they are structure. Lines of
    at least ``min_words`` words are also dropped if an earlier line is one inserted, deleted or replaced word away, or one
    for every ``WORDS_PER_EDIT`` words of the shorter line.
    Words lie between ASCII white space, and differences in white space alone count as no edit.

    Rows that repeat both doc_id and text are one document and are treated alike. NULL and empty texts stay as they are, and an empty table
    gives an empty result. Columns of the input named n_lines or n_dropped are replaced.
    """
    folder = RunFolder(docs.sparkSession, "lines")
    keyed = plain_columns(docs, doc_id="doc_id", text="text").withColumn("key", row_key("doc_id", "text"))
    place = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "key", "line")
    every = _lines(keyed, min_chars, min_words).select("digest", place.alias("place"), "halves", "runs", "n_words", "sign")
    hashes = ["digest", "halves.list.element", "runs.list.element", "sign"]
    every = folder.write(every, "lines", hashes=hashes)
    firsts = every.groupBy("digest").agg(F.min(F.struct("place", "halves", "runs", "n_words", "sign")).alias("first")).select("digest", "first.*")
    # Numbered by place, so that an earlier line has a smaller id, and written, so that every later read sees the same ids.
    firsts = folder.write(firsts.orderBy("place").withColumn("id", F.monotonically_increasing_id()), "distinct", hashes=hashes)
    near, far = _near_repeats(firsts, keyed, folder), _far_repeats(firsts, keyed, folder)
    first = firsts.select("digest", F.col("place").alias("first"))
    copies = every.select("digest", "place").join(first, "digest").where("place <> first").select("place")
    gone = folder.write(copies.union(firsts.join(near.union(far).distinct(), "id").select("place")).distinct(), "dropped")
    dropped = gone.groupBy(F.col("place.key").alias("__key")).agg(F.collect_list("place.line").alias("__dropped"))
    if gone.count() <= BROADCAST_LINES:
        dropped = F.broadcast(dropped)
    added = {"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}
    shape = docs.limit(0).withColumns(added).schema
    whole = docs.withColumns(added).withColumn("__row", row_key("doc_id", "text"))
    joined = whole.join(dropped, F.col("__row") == F.col("__key"), "left").drop("__row", "__key")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, numbers in zip(rows.column("text").to_pylist(), rows.column("__dropped").to_pylist()):
                lines, gone = (text or "").split("\n"), set(numbers or ())
                texts.append("\n".join([line for i, line in enumerate(lines) if i not in gone]) if gone else text)
                n_lines.append(len(lines))
                n_dropped.append(len(gone))
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines), "n_dropped": pa.array(n_dropped)}
            yield pa.record_batch([new[f.name] if f.name in new else rows.column(f.name) for f in shape], names=shape.names)

    return joined.mapInArrow(strip, shape)
