"""Exact copies, near copies and repeated lines against brute force over small tables."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from washbay.llm import chunks, lines, simhash
from washbay.operators.components import connected_components
from washbay.storage import RunFolder


def components(n, links):
    group = list(range(n))
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    return group


def test_exact_copies_of_odd_documents(odd_docs):
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[r["text"] or ""].append(r["doc_id"])
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in chunks.exact_duplicates(odd_docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_changed_byte_changes_only_the_chunks_around_it():
    data = random.Random(5).randbytes(300_000)
    changed = data[:150_000] + b"?" + data[150_001:]
    cut = lambda d: {d[a:b] for a, b in zip([0, *chunks.cut_points(d)], chunks.cut_points(d))}
    assert b"".join(data[a:b] for a, b in zip([0, *chunks.cut_points(data)], chunks.cut_points(data))) == data
    assert len(cut(data)) > 30 and len(cut(data) - cut(changed)) <= 2
    assert max(map(len, cut(bytes(500_000)))) <= chunks.LONGEST


def test_fingerprint_majority_by_plain_counting():
    from xxhash import xxh64_intdigest

    text = "Aa bb\tcc  dd aa bb cc É"
    words = "aa bb cc dd aa bb cc É".split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > len(hashes))
    assert int.from_bytes(simhash.fingerprint(text)) == bits
    assert int.from_bytes(simhash.fingerprint("one two")) == xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == bytes(8)


@pytest.mark.parametrize("shards", [1, 6])
def test_vantage_tree_finds_every_close_pair(shards):
    rng = np.random.default_rng(7)
    points = rng.integers(0, 2**63, 900).astype(np.uint64)
    near = points[:500] ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64))
    dense = points[0] ^ (np.uint64(1) << np.arange(64).astype(np.uint64))  # all within two bits of each other
    points = np.unique(np.concatenate([points, near, dense]))
    tree, _ = simhash.vantage_tree(points, shards)
    links = []
    for _, index, home in simhash.route(tree, points, 3):
        labels = simhash.local_components(points[index], home, 3)
        links += [(index[i], index[j]) for i, j in enumerate(labels) if i != j]
    want = [tuple(p) for p in np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3) if p[0] < p[1]]
    assert components(len(points), links) == components(len(points), want)


def test_near_copies_of_odd_documents(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    prints = [int.from_bytes(simhash.fingerprint(r["text"])) for r in rows]
    group = components(len(rows), [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3])
    first = defaultdict(lambda: 10**9)
    for g, r in zip(group, rows):
        first[g] = min(first[g], 10**9 if r["doc_id"] is None else r["doc_id"])
    want = [(r["doc_id"], None if first[g] == 10**9 else first[g]) for g, r in zip(group, rows)]
    got = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(odd_docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert simhash.near_duplicates(no_docs).count() == 0 == chunks.exact_duplicates(no_docs).count()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), RunFolder(spark, "graph-test"))
    want = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}
    assert {r["node"]: r["root"] for r in found.collect()} == want


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_one_word_apart_go_but_for_the_earliest(spark):
    draw = random.Random(11)
    base = [[draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(draw.randint(8, 12))] for _ in range(12)]
    docs = []
    for doc_id in range(30):
        text = []
        for _ in range(draw.randint(1, 5)):
            words = list(draw.choice(base))
            for _ in range(draw.randint(0, 2)):
                at = draw.randrange(len(words))
                words[at : at + draw.randint(0, 1)] = [draw.choice("xyz")] * draw.randint(0, 1)
            text.append(" ".join(words))
        docs.append((doc_id, "\n".join([*text, "", "ok"])))
    seen, want = [], {}
    for doc_id, text in docs:
        left = []
        for line in text.split("\n"):
            words = line.split()
            near = len(words) >= 8 and any(len(s) >= 8 and distance(words, s) <= 1 for s in seen)
            if len(line) < 5 or not (near or words in seen):
                left.append(line)
            seen.append(words)
        want[doc_id] = "\n".join(left)
    got = lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want


def test_long_lines_may_differ_in_more_words(spark):
    draw = random.Random(12)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [draw.choices(vocabulary, k=draw.randint(30, 130)) for _ in range(8)]
    docs = []
    for doc_id in range(120):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 9)):
            at = draw.randrange(len(words))
            words[at : at + draw.randint(0, 1)] = [draw.choice(vocabulary)] * draw.randint(0, 1)
        docs.append((doc_id, " ".join(words)))
    seen, want = [], set()
    for doc_id, text in docs:
        words = text.split()
        if not any(distance(words, s) <= max(1, min(len(words), len(s)) // 20) for s in seen):
            want.add(doc_id)
        seen.append(words)
    got = lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"] for r in got.collect() if r["text"]} == want


def test_few_texts_are_shuffled_for_few_lines(spark):
    docs = spark.range(20_000).selectExpr("xxhash64(id) AS key", "concat('text ', id) AS text")
    keys = docs.where("text LIKE '%77'").select("key")
    left = lines._holding(docs, keys)
    assert left.columns == ["key", "text"]
    assert left.join(keys, "key").count() == keys.count() == 200
    assert left.count() < 250


def test_many_repeated_lines_are_found_without_broadcasts(spark, monkeypatch):
    draw = random.Random(14)
    docs = [(i, "\n".join(" ".join(draw.choices("abcdefgh", k=n)) for n in (9, 30, 60))) for i in range(40)]
    docs += [(i + 40, text.replace("a", "x", 1) + "\nnew line") for i, text in docs]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    want = {tuple(r) for r in lines.drop_repeated_lines(docs).collect()}
    monkeypatch.setattr(lines, "BROADCAST_LINES", 0)
    assert {tuple(r) for r in lines.drop_repeated_lines(docs).collect()} == want
    assert {r[3] for r in want if r[0] > 40} == {4} and {r[3] for r in want if r[0] < 40} == {0}


@pytest.mark.parametrize("words", [["a", "", "b" * 8, "b" * 9, "é" * 40, "z" * 500], []])
def test_word_hashes_depend_on_the_word_alone(words):
    found = lines.word_hashes(pa.array(words, pa.string()), lines.FACTORS[0]).tolist()
    assert len(set(found)) == len(words)
    for i, word in enumerate(words):
        assert lines.word_hashes(pa.array(["other", word, "words"]).slice(1), lines.FACTORS[0])[0] == found[i]


@pytest.mark.parametrize("most", [0, 1, 3])
def test_bounded_edits_by_the_whole_table(most):
    draw = random.Random(13)
    for _ in range(2000):
        a, b = ([draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 7))] for _ in range(2))
        assert lines.within_edits(a, b, most) == (distance(a, b) <= most)


def test_lines_meet_by_their_own_words_not_by_a_common_one_said_often():
    texts = [own * 20 + ["the"] * 20 for own in (["oak"], ["elm"])]
    texts.append([*texts[0][:30], "ash", *texts[0][31:]])
    words = lines.Words(pa.array([" ".join(text) for text in texts]))
    common = lines.Words(pa.array([" ".join(["the"] * 40)])).runs(np.arange(1))[1]
    frequent = np.zeros(2**lines.SLOT_BITS, np.uint8)
    frequent[common >> np.uint64(lines.RUN_BITS - lines.SLOT_BITS)] = 1
    line, runs = lines.first_runs(words, np.arange(3), frequent)
    oak, elm, near = (set(runs[line == i].tolist()) for i in range(3))
    assert oak & near and not oak & elm
    oak, elm, near = words.signs(np.arange(3)).tolist()
    assert (oak ^ near).bit_count() <= 2 and (oak ^ elm).bit_count() > 4


def test_lines_of_odd_documents(odd_docs, no_docs):
    got = lines.drop_repeated_lines(odd_docs)
    assert got.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
    # A row repeated with its id is the same document: its lines don't repeat an earlier one.
    assert sorted((str(r["doc_id"]), r["text"] or "") for r in got.collect()) == sorted(
        (str(r["doc_id"]), r["text"] or "") for r in odd_docs.collect()
    )
    assert lines.drop_repeated_lines(no_docs).count() == 0


def test_lines_with_a_long_passage_in_common_meet_once(spark, monkeypatch):
    draw = random.Random(15)
    passage = [f"p{i}" for i in range(560)]
    docs = [(i, " ".join([*(f"w{draw.randrange(10**6)}" for _ in range(40)), *passage])) for i in range(60)]
    docs.append((60, docs[50][1].replace("p7 ", "")))  # near one that isn't the first with the passage
    met, meetings = {}, lines._meetings

    def counted(asking, ranked, low, high):
        found = meetings(asking, ranked, low, high)
        met[low] = found.count(), found.distinct().count()
        return found

    monkeypatch.setattr(lines, "SAMPLED", 1)
    monkeypatch.setattr(lines, "_meetings", counted)
    got = lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"] for r in got.collect() if not r["text"]} == {60}
    assert all(rows <= 2 * pairs for low, (rows, pairs) in met.items() if low > 1) and met[2][1] > 1000
