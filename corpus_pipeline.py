"""From raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir) and works on all rows that the one before kept. ``run`` writes
each result as Parquet and reads it back for the next, so a lost executor costs no more
than a part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washbay.jobs.tables import load
from washbay.llm import jobs, language, lines, mixing, simhash
from washbay.llm.common import row_key
from washbay.storage import RunFolder

#: Documents sent to a Python worker at a time. Both sides of the pipe hold them whole, in memory outside of the heap.
SENT_ROWS = 250
#: Words whose token ids a worker keeps. Executors still hold what earlier stages left in memory, so packing has less room than alone.
REMEMBERED = 100_000
_SENT = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` with at most ``SENT_ROWS`` documents a batch, from then on in the whole session, as its result is computed later."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        now = int(spark.conf.get(_SENT))
        spark.conf.set(_SENT, min(now, SENT_ROWS) if now > 0 else SENT_ROWS)
        return stage(spark, docs, sf_dir)

    return bounded


@in_small_batches
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; those without a named language get the one found."""
    others = [c for c in docs.columns if c != "doc_id"]
    found = language.identify(docs, language.learn(jobs.learnable(docs)), carry=others)
    known = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


@in_small_batches
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents of which nothing else is left."""
    stripped = lines.drop_repeated_lines(docs)
    left = stripped.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    keyed = docs.withColumn("__row", row_key("doc_id", "text"))
    found = simhash.near_duplicates(keyed.select(F.col("__row").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    staying = found.where("doc_id = component_id").select(F.col("doc_id").alias("__row"))
    return keyed.join(staying, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.take(docs, mixing.mix(docs, jobs.source_targets(docs)))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 tokens."""
    return jobs.pack_documents(docs, remembered=REMEMBERED)


STAGES = [
    ("language identification", identify_language),
    ("line de-duplication", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder, docs = RunFolder(spark, "corpus"), load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = folder.write(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
