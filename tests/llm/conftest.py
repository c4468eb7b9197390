"""Small made-up corpora for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a table of documents from texts; ids count from 0, or are given as pairs."""

    def make(texts):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in rows], DOCUMENT)

    return make


@pytest.fixture(scope="session")
def prose():
    """A function giving ``n`` invented words, the same ones for the same seed."""

    def make(seed, n):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


ODD_TEXTS = [None, "", " \n\t ", "word", "é 漢字 ß", "a\x00b \x1c", "same words", "same words", "x" * 70_000, "many words " * 9_000]
