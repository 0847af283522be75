"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, Shard int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, repeated rows and ids, an empty and a very long text, and columns with clashing names."""
    long_text = " ".join(f"word{i % 997}" for i in range(60_000))
    rows = [(1, "the cat sat on the mat and then it slept", "en", "a", 40, "x", 9),
            (2, "the cat sat on the mat and then it slept", "en", "a", 40, "x", 9),
            (2, "the cat sat on the mat and then it slept", "en", "a", 40, "x", 9),
            (None, "der Hund lief durch den Wald und bellte laut", "de", None, None, None, None),
            (None, None, None, None, None, None, None), (5, "", "en", "b", 0, "", 0), (6, None, None, "b", 0, "", 0),
            (7, long_text, "en", "b", len(long_text), "", 1), (8, "x", None, "c", 1, "", 1), (9, " \n\t ", "fr", "c", 4, "", 1)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
