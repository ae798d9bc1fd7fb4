import os

import pytest

from tests.conftest import data_root, sf001, sf0001, spark

SCHEMA = "doc_id long, text string, lang string, source string, k string, t int"


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and long texts, repeats, and columns named as
    the operators name their own."""
    texts = [None, "", " ", "\n\n", "one", "Wörter und  mehr\tWörter", "same text here", "same text here",
             "漢字 かな 🙂 é é", "'s 'LL <|endoftext|> it's", "a" * 3000, "the cat sat on the mat. " * 700,
             "12345 67", "　wide space", "tail  "]
    rows = [(i * 3 - 6, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else "s", "k", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
