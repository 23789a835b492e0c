"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest

from tests.llm.support import DOCUMENT_SCHEMA, create_dataframe, generate_text


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_rows():
    """Edge-case documents: nulls in each column, blank and long texts, duplicate rows and IDs."""
    duplicate_text = generate_text(1, 60)
    return [
        (1, duplicate_text, "en", "a", len(duplicate_text)),
        (1, duplicate_text, "en", "a", len(duplicate_text)),
        (2, None, None, None, None),
        (3, "", "en", "b", 0),
        (4, " \n\t ", "en", "", 4),
        (5, generate_text(2, 60_000), "en", "c", None),
        (6, duplicate_text, None, "d", 7),
        (6, generate_text(3, 40), "fr", "d", 7),
        (None, generate_text(4, 40), "de", "e", 1),
        (None, duplicate_text, "de", None, 1),
        (
            -7,
            "\x00 Ünï\N{COMBINING ACUTE ACCENT} 漢字 \N{GRINNING FACE}\r\nİ",
            "xx",
            "f",
            15,
        ),
        (2**62, "x" * 3000, "en", "g", 3000),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return create_dataframe(spark, odd_rows, DOCUMENT_SCHEMA)
