"""A small table of documents with every oddity; all texts are made up for the tests."""

import pytest

BODY = " ".join(f"w{i}" for i in range(60))
TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, BODY), (5, BODY), (6, BODY.replace(" ", "  ")), (7, BODY + " more"),
    (8, BODY.replace("w30", "W31")), (9, "one two"), (10, "One  two"), (11, "one two three"), (12, "é 你好 ñ"), (12, "é 你好 ñ"),
    (13, "x" * 30_000), (14, "word and word " * 3_000), (15, "ends with space "), (16, "a \n b"), (17, "!!! ... 123"), (None, "no id"),
    (18, "<|endoftext|> stays"), (19, "a"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Besides id and text, columns named like those that operators make."""
    rows = [(i, t, None, "s", 1, "x", 0.5, "y") for i, t in TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n long, class string, score double, _lang string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def sample_docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
