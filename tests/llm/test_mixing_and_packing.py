import os
from zlib import crc32

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from washbay.llm import mixing, packing
from washbay.llm.common import kept_by_worker

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_targets_are_reshared_until_none_is_above():
    assert mixing.share_targets([100, 100, 1000], [5, 2, 1], 1800, 2) == [200, 200, 1400]
    assert mixing.share_targets([], [], 0, 2) == []


def test_pivotal_rounding_keeps_the_words_and_the_chances():
    rng = np.random.default_rng(3)
    sizes, chances = rng.integers(1, 500, 60), rng.random(60)
    taken = np.zeros(60)
    for _ in range(3000):
        got, held = mixing.pivotal_round(sizes, chances, rng.random(60))
        assert abs((got * sizes).sum() - (chances * sizes).sum()) < 1e-3
        assert set(np.delete(got, [] if held is None else held)) <= {0.0, 1.0}
        taken += got
    assert np.abs(taken / 3000 - chances).max() < 0.05


def test_mix_of_odd_documents(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 16)
    many = spark.range(3000).selectExpr("id + 100 AS doc_id", "repeat('word ', int(id % 40)) AS text", "'a' AS lang", "'big' AS source")
    docs = odd_docs.select(*many.columns).union(many)
    targets = {"a": 50_000.0, "big": 21_000.0, None: 7.0}
    mixed = mixing.mix(docs, targets)
    again = mixing.mix(docs.repartition(7), targets)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))
    rows = mixed.collect()
    assert abs(sum(r["size"] * r["copies"] * r["n_rows"] for r in rows if r["source"] == "big") - 21_000) <= 39
    assert all(r["copies"] == 0 for r in rows if r["source"] in ("b", "c"))
    assert mixing.take(docs, mixed).count() == sum(r["copies"] * r["n_rows"] for r in rows)
    assert mixing.mix(no_docs, {}).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB é É.,'sİΣ́\xa0!\n<|endoftext|>日3"), max_size=40), max_size=6))
def test_tokens_by_words_equal_those_of_whole_texts(texts):
    ids, sizes = kept_by_worker(TOKENIZER, lambda: packing.WordTokens(TOKENIZER))(pa.array(texts, pa.string()))
    whole = Tokenizer.from_file(TOKENIZER)
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])][: len(texts)] == want


def test_words_are_split_by_column_and_forgotten_in_time(monkeypatch):
    parts = packing.word_parts(pa.array(["x", "Don't", "end.)", "É!", "İ", "ΑΣ", "--", "a1", "ok"])[1:])
    assert parts.to_pylist() == ["", "Don't", "end", ".)", "É", "!", "", "İ", "", "ΑΣ", "", "--", "", "a1", "ok", ""]
    monkeypatch.setattr(packing, "REMEMBERED", 4)
    encode, whole = packing.WordTokens(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    for text in ["one two three", "Two, three four", "five two four. 7", "", "one five"]:
        assert encode(pa.array([text]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(encode.letters.strings) <= 4


def test_packing_with_room_for_few_words_gives_the_same(odd_docs):
    encode = packing.WordTokens(TOKENIZER, remembered=4)
    for text in ["one two three", "four five two", "six seven eight nine"]:
        encode(pa.array([text]))
        assert len(encode.letters.strings) <= 4
    few, many = (packing.pack(odd_docs, TOKENIZER, end_id=2, window=256, remembered=n).collect() for n in (3, None))
    assert sorted(map(str, few)) == sorted(map(str, many))


def test_every_token_of_odd_documents_is_packed_once(odd_docs, no_docs):
    rows = packing.pack(odd_docs, TOKENIZER, end_id=2, window=256).collect()
    whole = Tokenizer.from_file(TOKENIZER)
    docs = [(r["doc_id"], whole.encode(r["text"] or "", add_special_tokens=False).ids + [2]) for r in odd_docs.collect()]
    want = [
        (i, at, len(ids[at : at + 256]), crc32(np.array(ids[at : at + 256], "<u4").tobytes()), len(ids))
        for i, ids in docs
        for at in range(0, len(ids), 256)
    ]
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(want, key=str)
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 256
    assert packing.pack(no_docs, TOKENIZER, end_id=2).count() == 0
