"""Language of whole texts and of the spans of mixed-language texts.

Each word gets a score for every learned language from the letter triples it holds. The
script of its letters narrows the candidates first: a language only counts if it was learned from
text in that script. A Viterbi search then labels the words of a text, where each change
of language costs a penalty, so stray words don't break a span but real passages do. The text's own
language is the one that labels most letters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from washbay.llm.common import plain_columns, split_words, text_slices

UNDETERMINED = "und"
#: First code points of runs of letters in one script (Unicode blocks), and the scripts' names.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Latin"), (0x3040, "Kana"), (0x3100, "Han"), (0xA000, "Other"), (0xAC00, "Hangul"),
    (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, "Other"),
    (0xFF21, "Latin"), (0xFF66, "Kana"), (0x10000, "Other"), (0x20000, "Han"), (0x40000, "Other"),
]
_STARTS = np.array([start for start, _ in SCRIPTS], np.uint32)
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])
#: Letter triples are counted in this many buckets.
BUCKETS = 1 << 16
#: Bytes of text whose words are scored at once; the scores take many times their size.
SCORED_BYTES = 3_000_000


def _letters(texts: pa.Array) -> pa.Array:
    """Lower-case texts in which everything but letters and the marks behind them is a space."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+", " ")
    return pc.replace_substring_regex(spaced, r"(^| )\p{M}+", " ")


def _word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Triple buckets of all words one after another, each word's start among them, length and script."""
    joined = " " + "".join(f"{w} " for w in words.to_pylist())
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    mixed = code[:-2] * np.uint64(0x9E3779B97F4A7C15) + code[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + code[2:] * np.uint64(0x165667B19E3779F9)
    middle = code[1:-1] != 32
    buckets = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64)[middle]
    starts = np.cumsum(lengths) - lengths
    script = _SCRIPT[np.searchsorted(_STARTS, code[1:-1][middle][np.minimum(starts, max(0, len(buckets) - 1))], side="right") - 1]
    return buckets, starts, lengths, script


@dataclass(frozen=True)
class Model:
    """Log-likelihood of every letter triple, and the scripts in use, per language."""

    languages: tuple[str, ...]
    triples: np.ndarray  # BUCKETS x languages
    uses: np.ndarray  # scripts x languages


def learn(docs: DataFrame, sample: int = 20_000) -> Model:
    """Learn the languages named in ``docs`` (text, lang) from the whole texts of about ``sample`` rows.

    ``sample`` bounds the rows read for fitting, chosen by a hash of their text; fewer rows are all used.
    Rows without text or language are passed over. No more than languages times ``BUCKETS`` counts reach the driver.
    """
    given = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    share = min(1.0, sample / max(1, given.count()))
    drawn = given.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for rows in text_slices(batches):
            lang = rows.column("lang").dictionary_encode()
            n_words, words, index = split_words(_letters(rows.column("text")))
            if not len(words):
                continue
            of_row = np.repeat(lang.indices.to_numpy(), n_words)
            buckets, starts, lengths, script = _word_features(words)
            for i, name in enumerate(lang.dictionary.to_pylist()):
                times = np.bincount(index[of_row == i], minlength=len(words))
                held = counts.setdefault(name, np.zeros(BUCKETS + len(_NAMES), np.int64))
                held[:BUCKETS] += np.bincount(buckets, np.repeat(times, lengths), BUCKETS).astype(np.int64)
                held[BUCKETS:] += np.bincount(script, times * lengths, len(_NAMES)).astype(np.int64)
        for name, held in counts.items():
            slots = np.flatnonzero(held)
            yield pa.record_batch([pa.array([name] * len(slots), pa.string()), pa.array(slots), pa.array(held[slots])], names=["lang", "slot", "n"])

    summed = drawn.mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(summed["lang"].unique()))
    counts = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    counts[summed["slot"], [languages.index(name) for name in summed["lang"]]] = summed["n"]
    triples, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    uses = scripts >= 0.01 * np.maximum(1, scripts.sum(0))
    return Model(languages, np.log(triples / triples.sum(0)).astype(np.float32), uses)


def word_scores(model: Model, words: pa.Array, cap: float) -> np.ndarray:
    """Score of each word in each language, relative to its best one and at least ``-cap``.

    A language that doesn't use the word's script gets ``-cap``; if none does, all score 0.
    """
    buckets, starts, lengths, script = _word_features(words)
    scores = np.zeros((len(words), len(model.languages)), np.float32)
    real = lengths > 0
    if not real.any():
        return scores
    scores[real] = np.add.reduceat(model.triples[buckets], starts[real], axis=0)
    allowed = model.uses[script]
    allowed |= ~allowed.any(1, keepdims=True)
    scores = np.where(allowed, scores, -np.inf)
    scores = np.maximum(scores - scores.max(1, keepdims=True), -cap)
    scores[~real | ~model.uses[script].any(1)] = 0
    return scores


def viterbi(scores: np.ndarray, n_words: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word, for many texts at once; ``scores`` holds their words in a row.

    Texts advance side by side, one word a step, longest first so that those at their end drop out.
    """
    order = np.argsort(-n_words, kind="stable")
    starts = (np.cumsum(n_words) - n_words)[order]
    lengths = n_words[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # texts with more than t words
    came = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    own = np.arange(scores.shape[1], dtype=came.dtype)
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for t in range(longest):
        m = active[t]
        at, now = starts[:m] + t, best[:m]
        top = now.argmax(1)
        switch = now[np.arange(m), top] - penalty
        came[at] = np.where(switch[:, None] > now, top[:, None], own)
        best[:m] = np.maximum(now, switch[:, None]) + scores[at]
    labels = np.zeros(len(scores), came.dtype)
    last = best.argmax(1)
    for t in reversed(range(longest)):
        m = active[t]
        at = starts[:m] + t
        labels[at] = last[:m]
        last[:m] = came[at, last[:m]]
    return labels


def identify(docs: DataFrame, model: Model, penalty: float = 12.0, cap: float = 6.0, carry: Sequence[str] = ()) -> DataFrame:
    """Language of every text of ``docs`` (doc_id, text; of the other columns, those in ``carry`` are returned too).

    Returns doc_id, lang_pred, score (share of the letters that language labels, 0 to 1) and
    spans, an array of (first_word, n_words, lang) over the runs of letters, split by white space. Texts that are NULL or
    hold no letter are ``und`` with score 0 and no spans, as are all texts if no language was learned.
    Ties go to the language first by name. Repeated rows are kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by languages times BUCKETS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for rows in text_slices(batches, limit=SCORED_BYTES):
            n_words, words, index = split_words(_letters(rows.column("text")))
            lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)[index].astype(np.int64)
            row = np.repeat(np.arange(rows.num_rows), n_words)[lengths > 0]
            index, lengths = index[lengths > 0], lengths[lengths > 0]
            n_words = np.bincount(row, minlength=rows.num_rows)
            letters = np.zeros((rows.num_rows, max(1, len(model.languages))))
            labels = np.zeros(0, np.int64)
            if len(index) and model.languages:
                labels = viterbi(word_scores(model, words, cap)[index], n_words, penalty).astype(np.int64)
                np.add.at(letters, (row, labels), lengths)
            else:
                row = row[:0]
            total, top = letters.sum(1), letters.argmax(1)
            found = np.where(total > 0, top, len(model.languages))
            score = letters.max(1) / np.maximum(total, 1)
            first = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(labels, prepend=-1))
            ends = np.append(first[1:], len(row))
            offsets = np.searchsorted(row[first], np.arange(rows.num_rows + 1)).astype(np.int32)
            begins = np.cumsum(n_words) - n_words
            span = pa.StructArray.from_arrays(
                [
                    pa.array((first - begins[row[first]]).astype(np.int32)),
                    pa.array((ends - first).astype(np.int32)),
                    pa.array(names[labels[first]], pa.string()),
                ],
                names=["first_word", "n_words", "lang"],
            )
            result = [pa.array(names[found], pa.string()), pa.array(score), pa.ListArray.from_arrays(offsets, span)]
            kept = [rows.column(c) for c in ("doc_id", *carry)]
            yield pa.record_batch(kept + result, names=["doc_id", *carry, "lang_pred", "score", "spans"])

    result = "lang_pred string, score double, spans array<struct<first_word: int, n_words: int, lang: string>>"
    source = plain_columns(docs, **{c: c for c in ("doc_id", "text", *carry)})
    shape = source.select("doc_id", *carry).limit(0).schema
    for field in StructType.fromDDL(result):
        shape = shape.add(field)
    return source.mapInArrow(run, shape)
