import numpy as np

from washbay.llm import search


def test_top_lists_equal_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATE_TILE", 50)
    monkeypatch.setattr(search, "QUERY_TILE", 7)
    rng = np.random.default_rng(9)
    vectors = rng.integers(-3, 4, (400, 5))
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(400), vectors)]
    table = spark.createDataFrame([*rows, (None, [1] * 5), (900, None), (901, [1, None])], "id long, vector array<long>").repartition(6)
    got = {}
    for r in search.top_k(table, table.where("id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    for query, vector in rows:
        if query % 20 == 0:
            scored = [(i, int(np.dot(v, vector))) for i, v in rows if i != query]
            assert got.pop(query) == sorted(scored, key=lambda x: (-x[1], x[0]))[:10]
    assert not got


def test_few_and_large_vectors(spark):
    table = spark.createDataFrame([(1, [2**30, 1]), (2, [2**30, 3]), (3, [5])], "id long, vector array<long>")
    got = [tuple(r) for r in search.top_k(table, table.where("id = 1"), 10).collect()]
    assert sorted(got) == [(1, 1, 2, 2**60 + 3), (1, 2, 3, 5 * 2**30)]
    assert search.top_k(table, table.where("false")).count() == 0 == search.top_k(table.where("false"), table).count()


def test_copies_of_the_queries_are_not_broadcast(spark):
    vectors = spark.range(300).selectExpr("id", "array(id, 300 - id) AS vector")
    found = search.top_k(vectors, vectors.where("id % 100 = 0"), k=2)
    assert found.count() == 6
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
