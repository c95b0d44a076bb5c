"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over the terms that mark toxic examples, and the examples with the
highest cosine vote, the closer the heavier. The examples lie in an inverted index cut into
blocks. For each term a block keeps its largest weight, which bounds the cosine of everything in
it; blocks that can't beat the neighbours found so far are skipped, so the result is
exact. Votes are turned into probabilities by how often examples with such votes are toxic, where
each example is judged by the others alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washbay.llm.common import plain_columns, split_words, text_slices
from washbay.storage import RunFolder

#: Examples in a block of the index, and neighbours that vote.
BLOCK, NEIGHBOURS = 64, 25


def _terms(texts: pa.Array) -> pa.Array:
    """Lower-case texts with a space for everything but letters, marks and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}\p{N}]+", " ")


def term_counts(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) for each term of ``vocabulary`` in each text, by text and then term."""
    n_words, words, index = split_words(_terms(texts))
    term = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)[index]
    text = np.repeat(np.arange(len(texts)), n_words)[term >= 0]
    pairs, counts = np.unique(text * max(1, len(vocabulary)) + term[term >= 0], return_counts=True)
    return pairs // max(1, len(vocabulary)), pairs % max(1, len(vocabulary)), counts


@dataclass
class Examples:
    """Labelled vectors in an inverted index with block maxima."""

    place: np.ndarray  # position in the index of each example as given
    doc_id: np.ndarray  # per position
    toxic: np.ndarray  # per position
    posting: np.ndarray  # examples by term, then by position
    weight: np.ndarray
    ends: np.ndarray  # terms x (blocks + 1): where a term's postings of each block begin
    highest: np.ndarray  # terms x blocks: largest weight of a term in a block

    @classmethod
    def build(cls, example: np.ndarray, term: np.ndarray, weight: np.ndarray, doc_id: np.ndarray, toxic: np.ndarray, n_terms: int) -> Examples:
        """``weight`` of ``term`` in ``example``; vectors have length 1 or 0."""
        # Examples with the same strongest term lie together, which makes block maxima tight.
        strongest = np.full(len(toxic), n_terms)
        order = np.lexsort((-weight, example))
        first = order[np.flatnonzero(np.diff(example[order], prepend=-1))]
        strongest[example[first]] = term[first]
        placed = np.lexsort((np.arange(len(toxic)), strongest))
        place = np.argsort(placed)
        position = place[example]
        n_blocks = max(1, -(-len(toxic) // BLOCK))
        order = np.lexsort((position, term))
        position, term, weight = position[order], term[order], weight[order]
        cell = term * n_blocks + position // BLOCK
        highest = np.zeros(n_terms * n_blocks)
        np.maximum.at(highest, cell, weight)
        ends = np.searchsorted(cell, np.arange(n_terms * n_blocks + 1))
        return cls(place, doc_id[placed], toxic[placed], position, weight, ends, highest.reshape(n_terms, n_blocks))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the highest cosine above 0 and their cosines; ties go to the earlier one."""
        n_blocks = self.highest.shape[1]
        bound = weights @ self.highest[terms]
        found, cosines, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or bound[block] < least - 1e-12:
                break
            scores = np.zeros(min(BLOCK, len(self.toxic) - block * BLOCK))
            for term, weight in zip(terms.tolist(), weights.tolist()):
                a, b = self.ends[term * n_blocks + block], self.ends[term * n_blocks + block + 1]
                scores[self.posting[a:b] - block * BLOCK] += weight * self.weight[a:b]
            near = np.flatnonzero(scores > max(0.0, least - 1e-12))
            near = near[near + block * BLOCK != leave_out]
            found, cosines = np.append(found, near + block * BLOCK), np.append(cosines, scores[near])
            if len(found) > k:
                best = np.lexsort((found, -np.round(cosines, 12)))[:k]
                found, cosines = found[best], cosines[best]
            least = cosines.min() if len(found) == k else 0.0
        return found, cosines


@dataclass
class Model:
    """Terms with their weights, the labelled examples, and what votes are worth."""

    vocabulary: pa.Array
    idf: np.ndarray
    examples: Examples
    votes: np.ndarray  # vote at the start of each step, ascending
    chances: np.ndarray  # calibrated chance of each step
    unmarked: float  # chance for texts without any term

    def vote(self, terms: np.ndarray, counts: np.ndarray, leave_out: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """Weighted share of toxic neighbours (NaN without any), the neighbours and their cosines."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        near, cosines = self.examples.nearest(terms, weights / np.sqrt((weights**2).sum()), NEIGHBOURS, leave_out)
        closeness = 1 / (1.001 - np.minimum(cosines, 1))
        return float((closeness * self.examples.toxic[near]).sum() / closeness.sum()) if len(near) else np.nan, near, cosines

    def chance(self, vote: float) -> float:
        if np.isnan(vote):
            return self.unmarked
        return float(self.chances[max(0, np.searchsorted(self.votes, vote, side="right") - 1)])


def calibrate(votes: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from vote to share of toxic examples (pool adjacent violators), each with two rows of prior."""
    steps: list[list[float]] = []  # vote, toxic, rows
    for vote in np.unique(votes):
        here = toxic[votes == vote]
        steps.append([vote, float(here.sum()), float(len(here))])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, t, n = steps.pop()
            steps[-1][1] += t
            steps[-1][2] += n
    if not steps:
        return np.zeros(1), np.array([prior])
    return np.array([s[0] for s in steps]), np.array([(s[1] + 2 * prior) / (s[2] + 2) for s in steps])


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000, max_terms: int = 1000) -> Model:
    """Fit a model on about ``sample`` labelled documents.

    ``docs``: doc_id, text; ``labels``: doc_id, toxic (0 or 1; rows with NULLs are passed over, and a document is toxic if
    any of its labels says so). ``sample`` bounds the labelled documents that serve as examples, chosen by a hash of
    their id. Terms are those that raise the odds of toxicity at least fourfold, so surely that less than one of all
    terms would pass by chance; ``max_terms`` bounds them. Their document frequencies come from all of ``docs``.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = plain_columns(docs, doc_id="doc_id", text="text")
    folder = RunFolder(docs.sparkSession, "toxicity")
    examples = folder.write(texts.join(F.broadcast(drawn), "doc_id"), "examples")  # at most ``sample`` ids

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            n_words, words, index = split_words(_terms(rows.column("text")))
            pairs = np.unique(np.repeat(np.arange(rows.num_rows), n_words) * max(1, len(words)) + index)
            toxic = rows.column("toxic").to_numpy()[pairs // max(1, len(words))]
            in_toxic, in_all = (np.bincount(pairs % max(1, len(words)), w, len(words)).astype(np.int64) for w in (toxic, None))
            yield pa.record_batch([words, pa.array(in_toxic), pa.array(in_all)], names=["term", "toxic", "n"])

    counted = examples.mapInArrow(distinct_terms, "term string, toxic long, n long").where("term <> ''")
    totals = examples.agg(F.sum("toxic"), F.count("*")).first()
    n_toxic, n_all = totals[0] or 0, totals[1]
    prior = (n_toxic + 1) / (n_all + 2)
    tested = folder.write(
        counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where(F.col("n") >= 5), "terms"
    )
    share = F.col("toxic") / F.col("n")
    others = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - prior))).otherwise(0.0)
    # Chernoff's bound on the chance of such a share at random, as a negative logarithm.
    surprise = F.col("n") * (share * F.log(F.greatest(share, F.lit(1e-9)) / prior) + others)
    odds = share * (1 - prior) / F.greatest(1 - share, F.lit(1e-9)) / prior
    marking = tested.withColumn("surprise", surprise).where((odds >= 4) & (F.col("surprise") > float(np.log(max(1, tested.count())))))
    chosen = marking.orderBy(F.desc("surprise"), "term").limit(max_terms).collect()
    vocabulary = pa.array(sorted(r["term"] for r in chosen), pa.string())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows_seen = np.zeros(len(vocabulary), np.int64), 0
        for rows in text_slices(batches):
            found += np.bincount(term_counts(rows.column("text"), vocabulary)[1], minlength=len(vocabulary))
            rows_seen += rows.num_rows
        terms = np.arange(-1, len(vocabulary))
        yield pa.record_batch([pa.array(terms), pa.array(np.append(rows_seen, found))], names=["term", "n"])

    summed = texts.mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    n = dict((r[0], r[1]) for r in summed)
    idf = np.array([np.log(1 + n.get(-1, 0) / (1 + n.get(t, 0))) for t in range(len(vocabulary))])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            text, term, counts = term_counts(rows.column("text"), vocabulary)
            offsets = pa.array(np.searchsorted(text, np.arange(rows.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (term, counts)]
            yield pa.record_batch([rows.column("doc_id"), rows.column("toxic"), *lists], names=["doc_id", "toxic", "terms", "counts"])

    held = examples.mapInArrow(vectors, "doc_id long, toxic int, terms array<int>, counts array<int>").toArrow()
    held = held.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    toxic = held.column("toxic").to_numpy().astype(np.int64)
    sizes = pc.list_value_length(held.column("terms")).to_numpy().astype(np.int64)
    term, counts = (pc.list_flatten(held.column(c)).to_numpy().astype(np.int64) for c in ("terms", "counts"))
    example = np.repeat(np.arange(len(toxic)), sizes)
    weight = (1 + np.log(np.maximum(1, counts))) * idf[term] if len(term) else np.zeros(0)
    norms = np.sqrt(np.bincount(example, weight**2, len(toxic)))
    plain = sizes == 0
    unmarked = (toxic[plain].sum() + 2 * prior) / (plain.sum() + 2)
    index = Examples.build(example, term, weight / norms[example], held.column("doc_id").to_numpy(), toxic, len(vocabulary))
    model = Model(vocabulary, idf, index, np.zeros(1), np.array([prior]), float(unmarked))
    marked_rows = np.flatnonzero(~plain)
    pieces = zip(np.split(term, np.cumsum(sizes)[:-1]), np.split(counts, np.cumsum(sizes)[:-1]))
    votes = np.array([model.vote(t, c, index.place[i])[0] for i, (t, c) in enumerate(pieces) if len(t)])
    voted = ~np.isnan(votes) if len(votes) else np.zeros(0, bool)
    model.votes, model.chances = calibrate(votes[voted], toxic[marked_rows][voted], float(prior))
    return model


def score(docs: DataFrame, model: Model, evidence: int = 3) -> DataFrame:
    """Chance of every text of ``docs`` (doc_id, text; other columns are ignored) to be toxic.

    Returns doc_id, score (0 to 1) and evidence: the ``evidence`` closest examples as (doc_id, cosine, toxic). Texts that are
    NULL, empty or without any marking term get the share of toxic examples among those without one, and
    no evidence. Repeated rows are kept, and an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample and the terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        known: dict[bytes, tuple[float, list[dict]]] = {}
        for rows in text_slices(batches):
            text, term, counts = term_counts(rows.column("text"), model.vocabulary)
            scores, reasons = np.full(rows.num_rows, model.unmarked), [[]] * rows.num_rows
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(text)]):
                key = term[a:b].tobytes() + counts[a:b].tobytes()  # texts with the same terms score alike
                if key not in known:
                    if len(known) >= 100_000:
                        known.clear()
                    vote, near, cosines = model.vote(term[a:b], counts[a:b])
                    top = [
                        {"doc_id": int(model.examples.doc_id[i]), "cosine": float(c), "toxic": int(model.examples.toxic[i])}
                        for i, c in sorted(zip(near, cosines), key=lambda x: (-round(x[1], 12), x[0]))[:evidence]
                    ]
                    known[key] = model.chance(vote), top
                scores[text[a]], reasons[text[a]] = known[key]
            found = pa.array(reasons, pa.list_(pa.struct({"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.int32()})))
            yield pa.record_batch([rows.column("doc_id"), pa.array(scores), found], names=["doc_id", "score", "evidence"])

    shape = "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double, toxic: int>>"
    return plain_columns(docs, doc_id="doc_id", text="text").mapInArrow(run, shape)
