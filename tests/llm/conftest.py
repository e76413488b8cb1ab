import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts made up for these tests: null, empty, blank, long, repeated, with clashing columns."""
    texts = [None, "", " \t\n", "one", "Two  words", "The same text stands here twice, word for word.",
             "The same text stands here twice, word for word.", "Ümläuts, 日本語 and 😀 with odd spaces 's it's",
             "long " * 3000 + "end", "x" * 5000]
    rows = [(i, t, "score", i, "ids", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, fingerprint string, block int, ids string, spans string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
