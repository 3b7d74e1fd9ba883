"""Fixtures of the corpus operators' tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: null and empty texts, repeated rows and ids, a null id, and a column named like a result."""
    rows = [
        (1, "One plain line of text that says nothing much at all, but says it in full.", "x"),
        (1, "One plain line of text that says nothing much at all, but says it in full.", "x"),
        (2, None, "x"),
        (3, "", None),
        (None, "A document without an id has a text of ten words or more, as others do.", "x"),
        (2, "word " * 30_000, "x"),
        (4, "\n\n \t\n", "x"),
    ]
    columns = "doc_id long, text string, score string"
    return spark.createDataFrame(rows, columns).withColumnsRenamed({"score": "kept"})
