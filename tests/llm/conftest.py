import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Folder of the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark):
    """Builds a document table from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows):
        full = [(*row, None)[:3] for row in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string")

    return build
