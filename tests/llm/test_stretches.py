import random
from hashlib import sha256

import pytest

from washbay.llm import jobs, stretches


def runs_by_every_period(words, min_length, min_periods):
    """(start, length, period) of all runs, trying every period in turn."""
    found = set()
    for period in range(1, len(words) // min_periods + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            known = any(s == start and n == length and period % p == 0 for s, n, p in found)
            if i > start and length >= max(min_length, min_periods * period) and not known:
                found.add((start, length, period))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def stuck_texts():
    """Made-up texts of few words, most with a part that repeats."""
    draw = random.Random(3)
    for _ in range(400):
        vocabulary = ["a", "bé", "c.", "日本"][: draw.randint(1, 4)]
        words = draw.choices(vocabulary, k=draw.randint(0, 40))
        at, period = draw.randint(0, len(words)), draw.randint(1, 6)
        yield draw.choice([" ", "\n", "\t  "]).join(words[:at] + (words[at : at + period] * 30)[: draw.randint(0, 60)] + words[at:])


@pytest.mark.parametrize(("min_length", "min_periods"), [(6, 4), (1, 2), (5, 3)])
def test_runs_equal_brute_force(spark, min_length, min_periods):
    texts = dict(enumerate(stuck_texts()))
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").coalesce(2)
    for row in stretches.repeated_stretches(docs, min_length, min_periods).collect():
        words = texts[row["doc_id"]].split()
        runs = runs_by_every_period(words, min_length, min_periods)
        assert [tuple(r) for r in row["runs"]] == runs
        assert (row["n_words"], row["collapsed"]) == (len(words), without_repeats(words, runs))


def test_digests_name_the_longest_run(spark):
    texts = ["x " + "a b " * 4 + "y " + "c " * 8, "no run here", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = [tuple(r) for r in jobs.stretch_digests(docs).orderBy("doc_id").collect()]
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert got == [
        (0, 2, 1, 8, 2, 4000, digest("1,8,2\n10,8,1\n"), digest("x a b y c")),
        (1, 0, None, None, None, None, digest(""), digest("no run here")),
        (2, 0, None, None, None, None, digest(""), digest("")),
    ]


def test_runs_of_odd_documents(odd_docs, no_docs):
    got = stretches.repeated_stretches(odd_docs)
    assert got.count() == odd_docs.count()
    [long] = got.where("doc_id = 5").collect()
    assert [tuple(r) for r in long["runs"]] == [(0, 100_000, 5)] and long["collapsed"] == "unwieldy prose without an end"
    assert stretches.repeated_stretches(no_docs).count() == 0
    with pytest.raises(ValueError):
        stretches.repeated_stretches(odd_docs, min_periods=1)
