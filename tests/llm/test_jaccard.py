import random

import numpy as np
import pytest

from washbay.llm import jaccard, jobs


def shingles_of(text, words):
    parts = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()


def by_all_pairs(docs, words, percent):
    """(doc_id, n_shingles, component_id) of every document, comparing each with each."""
    sets = {doc_id: shingles_of(text, words) for doc_id, text in docs}
    names = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while names[x] != x:
            x = names[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                names[high] = low
    return sorted((doc_id, len(found), root(doc_id)) for doc_id, found in sets.items())


def edited(words, draw, vocabulary, most):
    words = list(words)
    for _ in range(draw.randint(0, most)):
        at = draw.randrange(len(words))
        words[at : at + draw.randint(0, 1)] = [draw.choice(vocabulary)] * draw.randint(0, 1)
    return words


@pytest.mark.parametrize(("words", "percent", "step"), [(5, 80, 16), (2, 60, 2), (1, 100, 4)])
def test_components_equal_all_pairs(spark, monkeypatch, words, percent, step):
    monkeypatch.setattr(jaccard, "STEP", step)
    draw = random.Random(words)
    vocabulary = [f"w{i}" for i in range(200)] + ["Élan", "ÉLAN", "Word", "word"]
    common = draw.choices(vocabulary, k=30)  # a passage that many documents share
    texts = ["", " \n", None, "one two", "ONE  two", "three"]
    for _ in range(15):
        base = draw.choices(vocabulary, k=draw.randint(20, 90))
        for _ in range(draw.randint(1, 12)):
            text = edited(base, draw, vocabulary, 3) + (common if draw.random() < 0.4 else [])
            texts.append(" ".join(text))
    docs = list(enumerate(texts))
    draw.shuffle(docs)
    got = jaccard.similar_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), words, percent)
    assert sorted(map(tuple, got.collect())) == by_all_pairs(docs, words, percent)


def test_components_of_the_documents_table(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    got = jobs.similar_documents(spark, sf0001)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == by_all_pairs(docs, 5, 80)


def test_many_near_copies_need_few_links(spark):
    draw = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    docs = [(i, " ".join(edited(base, draw, ["x", "y"], 1))) for i in range(400)]
    folder = jaccard.RunFolder(spark, "jaccard-test")
    source = spark.createDataFrame(docs, "doc_id long, text string")
    described = folder.write(jaccard._described(source, 5, 80), "described")
    sets = folder.write(described.groupBy("digest").agg(jaccard.F.min(jaccard.F.struct("row", "doc_id", "size", "group", "signature")).alias("s")).select("digest", "s.*"), "sets")
    postings = jaccard._postings(described, sets, folder).withColumn("root", jaccard.F.col("set"))
    assert jaccard._candidates(postings, sets, 1, 1, 80).count() < 20 * len(docs)
    assert {r["component_id"] for r in jaccard.similar_documents(source).collect()} == {0}


def test_signatures_never_differ_in_more_than_the_sets():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 500, rng.integers(0, 300)).astype(np.uint64)) for _ in range(2))
        bits = np.bitwise_count(np.frombuffer(jaccard.signature(a), np.uint8) ^ np.frombuffer(jaccard.signature(b), np.uint8)).sum()
        assert bits <= len(np.setxor1d(a, b))


def test_similar_odd_documents(odd_docs, no_docs):
    got = sorted(map(tuple, jaccard.similar_documents(odd_docs).collect()), key=str)
    assert len(got) == odd_docs.count()
    assert [r for r in got if r[0] == 1] == [(1, 10, 1)] * 2 and (None, 0, None) in got and (3, 0, 3) in got
    assert jaccard.similar_documents(no_docs).count() == 0
