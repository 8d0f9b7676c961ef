"""Helpers for small document tables that the tests build themselves."""

from __future__ import annotations

import pytest

@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) rows, with an extra column of a clashing name."""

    def build(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, score string, node long"
        full = [(i, t, None, None if i is None else f"s{i % 2}", len(t or ""), "x", 7) for i, t in rows]
        return spark.createDataFrame(full, schema)

    return build
