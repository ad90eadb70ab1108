import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder of public vocabulary files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang) rows."""

    def build(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", "made up", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


@pytest.fixture()
def prose():
    """Draws made-up texts of so many words from a fixed sequence."""
    source = random.Random(7)
    vocabulary = ["".join(source.choices("abcdefghijklmnoprstuvw", k=source.randint(2, 9))) for _ in range(900)]
    return lambda n: " ".join(source.choices(vocabulary, k=n))
