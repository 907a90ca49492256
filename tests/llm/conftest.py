"""Small document tables for the corpus operations; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

# Columns that the operators use inside themselves.
CLASHES = "row string, key string, doc string, words string, part string, found string, shard string, body string"


@pytest.fixture(scope="session")
def documents(spark):
    def build(rows):
        """(doc_id, text) rows with columns whose names clash with those inside the operators."""
        return spark.createDataFrame([(i, t, *["x"] * 8) for i, t in rows], f"doc_id long, text string, {CLASHES}")
    return build


@pytest.fixture(scope="session")
def prose():
    def build(n, seed=0, words=60):
        rng = random.Random(seed)
        vocabulary = ["".join(rng.choices("abcdeéilmnorstuß", k=rng.randint(2, 9))) for _ in range(400)]
        return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(n)]
    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
