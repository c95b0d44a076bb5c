import pytest

LONG = "unwieldy prose without an end " * 20_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with gaps, repeats, a very long text and columns named like those that operators use."""
    rows = [
        (1, "The quick brown fox jumps over the lazy dog again.\nSecond line of it.", "en", "a"),
        (1, "The quick brown fox jumps over the lazy dog again.\nSecond line of it.", "en", "a"),
        (2, None, "en", None),
        (3, "", None, "b"),
        (4, " \n\t ", "de", "b"),
        (5, LONG, "en", "a"),
        (None, "Ein Satz ohne Nummer, der trotzdem zählt.", "de", None),
        (None, None, None, None),
        (6, "1234 !!", "en", "c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.selectExpr("*", "7 AS key", "'x' AS row", "1.5 AS score", "2 AS size", "true AS kept", "3 AS fp", "'y' AS line", "4L AS copies")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
