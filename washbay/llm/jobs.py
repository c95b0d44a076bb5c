"""Ready-made jobs: each applies one operator to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from washbay.jobs.tables import load
from washbay.llm import chat, chunks, html, jaccard, language, lines, mixing, packing, resampling, search, simhash, stretches, toxicity


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) and describe what is read back from the result.

    Rows follow each other by turn, those without one last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    replies = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    messages = replies.select(
        F.col("conv_id").alias("tree"), "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )
    done = chat.format_conversations(messages)
    turns = F.transform(chat.read_turns(F.col("formatted")), lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    read = done.select("tree", "formatted", turns.alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", "turns"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents and which one stays."""
    return chunks.exact_duplicates(load(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-matching vectors for every hundredth one, by integer inner product.

    Components are scaled by 1024 and rounded down, so that scores are exact.
    """
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    vectors = load(spark, folder, "embeddings").where(finite).select(F.col("vec_id").alias("id"), vector.alias("vector"))
    return search.top_k(vectors, vectors.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = simhash.near_duplicates(load(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_targets(docs: DataFrame) -> dict[str | None, float]:
    """Words to take from each source: weights 5, 2, 1 in turn share one and a half times all words.

    Sources count by name, NULL last. None gives more than twice its words.
    """
    found = sorted(mixing.source_sizes(docs).collect(), key=lambda r: (r.source is None, r.source or ""))
    sizes, weights = [r["size"] for r in found], [(5, 2, 1)[i % 3] for i in range(len(found))]
    return dict(zip([r.source for r in found], mixing.share_targets(sizes, weights, 1.5 * sum(sizes), 2.0)))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, repeats counted."""
    docs = load(spark, folder, "documents")
    mixed = mixing.mix(docs, source_targets(docs))
    rows = mixed.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract(load(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def learnable(docs: DataFrame) -> DataFrame:
    """Documents that classifiers may learn from; those without an id can't be told apart and are left out."""
    return docs.where(~held_out())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that aren't held out."""
    docs = load(spark, folder, "documents")
    found = language.identify(docs, language.learn(learnable(docs)))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into windows of 4096 tokens.

    ``tokenizers`` is the folder of tokenizer files; by default the one that TOKENIZER_DIR names.
    """
    return pack_documents(load(spark, folder, "documents"), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None, remembered: int | None = None) -> DataFrame:
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, path, end_id=2, window=4096, remembered=remembered)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents that aren't held out."""
    docs = load(spark, folder, "documents")
    model = toxicity.learn(docs, learnable(load(spark, folder, "labels")))
    scored = toxicity.score(docs, model)
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that repeat an earlier line or are a few words away from it."""
    return lines.drop_repeated_lines(load(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn for reading like the benchmark texts."""
    docs, target = load(spark, folder, "documents"), load(spark, folder, "benchmark")
    return resampling.resample(docs, target, lambda n: 10 * n // 100, longest=1, buckets=10_000, min_words=20, seed=2024)


def stretch_digests(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in each of ``docs`` (doc_id, text), and digests of all its runs and of the text without them."""
    found = stretches.repeated_stretches(docs, min_length=6, min_periods=4)
    # Greatest length, then smallest start, then smallest period.
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length, (-run.start).alias("before"), (-run.period).alias("short"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("top", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.before")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.short")).alias("period"),
        F.expr("1000 * top.length div -top.short").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard.similar_documents(load(spark, folder, "documents"), words=5, percent=80)
