"""Small tables of odd documents, and the public vocabularies."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for tests: null, empty, blank, repeated, long, unbroken and mixed scripts."""
    rng = random.Random(4)
    letters = [*"abcé　 \t\n  ZΣσ'sdon't12,.!漢字😀", "  ", "the ", " the", "<|endoftext|>", "a, b."]
    mixed = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 50))) for _ in range(150)]
    return [None, "", " \t\n", "x", "a" * 3000, "to be or not to be " * 400, *mixed, *mixed[:20]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with columns named like results."""
    rows = [(i * 3, t, "x", i) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, length int")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
