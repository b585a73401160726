"""Fixtures for small tables of texts."""

from __future__ import annotations

import pytest


@pytest.fixture
def texts(spark):
    """Make a documents table of (doc_id, text) rows."""

    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    return make
