import random
import re
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from washbay.llm import jobs, resampling


def brute_force(docs, target, longest, buckets, min_words, seed, number):
    """(doc_id, n_features, weight, score, rank) of every document, in plain Python."""

    def runs(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def counts(texts):
        found = [0] * buckets
        for text in texts:
            for run in runs(text)[1]:
                found[crc32(run.encode()) % buckets] += 1
        return found

    s, t = counts(text for _, text in docs), counts(target)
    gain = [floor(1000 * log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        n_words, found = runs(text)
        weight = sum(gain[crc32(run.encode()) % buckets] for run in found) // len(found) if found else 0
        drawn = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([n_words, doc_id, len(found), weight, weight + floor(-1000 * log(-log((drawn + 0.5) / 2**32)))])
    order = sorted((r for r in rows if r[0] >= min_words), key=lambda r: (-r[4], r[1]))
    ranks = {r[1]: i for i, r in enumerate(order[: number(len(order))], 1)}
    return sorted((*r[1:], ranks.get(r[1])) for r in rows)


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_brute_force(spark, longest):
    draw = random.Random(5)
    vocabulary = ["Apfel", "birne", "ÉTÉ", "x1", "on-off", "naïve", "42", "the", "THE", "日本"]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(0, 12)))) for i in range(300)] + [(300, None), (301, ""), (302, "\x00 -- \x7f")]
    target = ["birne x1, birne!", "the the 42", None]
    got = resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
        lambda n: n // 3, longest=longest, buckets=50, min_words=4, seed=9,
    )
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == brute_force(docs, target, longest, 50, 4, 9, lambda n: n // 3)


def test_draw_of_the_documents_table(spark, sf0001):
    read = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    docs = [tuple(r) for r in read("documents").select("doc_id", "text").collect()]
    target = [r["text"] for r in read("benchmark").collect()]
    got = jobs.resampled_documents(spark, sf0001)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == brute_force(docs, target, 1, 10_000, 20, 2024, lambda n: 10 * n // 100)


def test_smallest_value_that_reaches_a_count(spark):
    draw = random.Random(6)
    values = sorted([draw.randint(-(10**6), 10**6) for _ in range(200)] + [77] * 90 + [-(2**63), 2**63 - 1])
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (1, 2, 150, 200, 292):
        assert resampling.smallest_reaching(rows, F.col("v"), wanted) == (values[wanted - 1], values.index(values[wanted - 1]))


def test_repeated_rows_and_odd_documents(spark, odd_docs, no_docs):
    repeated = spark.createDataFrame([(1, "a b c")] * 10 + [(None, "a b c")] * 3, "doc_id long, text string")
    got = resampling.resample(repeated, no_docs, lambda n: 7, min_words=1).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 8)) and len(got) == 13
    got = resampling.resample(odd_docs, odd_docs, lambda n: n, min_words=0).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, odd_docs.count() + 1))
    assert resampling.resample(odd_docs, odd_docs, lambda n: 0).where("rank IS NULL").count() == odd_docs.count()
    assert resampling.resample(no_docs, odd_docs, lambda n: n // 10).count() == 0
