"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def corpus(spark):
    """Build a table of documents from (doc_id, text) pairs, with columns that clash with results."""

    def build(rows):
        full = [(i, text, "en", "made up", None if text is None else len(text), 1.0, "x") for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, score double, element string")

    return build
