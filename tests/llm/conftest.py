"""Shared helpers of the corpus tests."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, id STRING, component STRING"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents from (doc_id, text) pairs; the last two columns have names that operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, "web", None, "own id", None) for i, t in rows], DOCUMENTS)

    return make
