import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table of (doc_id, text) rows, with a column that an operator uses as well."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string").repartition(3)

    return make


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with the turns that upset text jobs."""
    return [
        None, "", " ", "\n\n\n", "word", "É à Été, ß. ÷ ×", "<|endoftext|> <|ENDOFTEXT|>\n  <|endoftext|>x", "日本語の文 🙂", "a\x1cb c",
        "DON'T stop!!, \"ok\"...  12345", "x" * 3000, "long text, with words. " * 3000, "word",
    ]
