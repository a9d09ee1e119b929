"""Small corpora and work folders for the corpus operators."""

from __future__ import annotations

import itertools
import os

import pytest

from ledgerlake.session import run_folder

_runs = itertools.count()


@pytest.fixture
def work(spark):
    return run_folder(spark, f"test-{next(_runs)}")


@pytest.fixture(scope="session")
def tokenizer_file():
    def read(name: str) -> bytes:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            return f.read()
    return read


@pytest.fixture(scope="session")
def odd(spark):
    """Made-up rows: null and empty texts, a long text, repeats, and columns named like the operators' own."""
    texts = [None, "", " \n\t", "one", "One", "x " * 60000, "same words here again", "same words  here again", "a\nb\n\nc", "ü漢 😀 \x00 end"]
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "src1", 1, "w", 2.0) for i, t in enumerate(texts)]
    rows.append(rows[6])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, word string, score double")
