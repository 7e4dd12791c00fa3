"""Rows that the tests of text operators share."""

from __future__ import annotations

import os
import sys

import pytest

# Spark's Python workers import the package too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])
sys.path.insert(0, ROOT)


@pytest.fixture()
def odd_documents(spark):
    """Made-up documents with NULLs, an empty and a very long text, repeats and a clashing column."""
    long = " ".join(f"w{i % 997}x{i}" for i in range(60_000))
    rows = [(1, None, None, "a"), (2, "", "s", "b"), (3, " \n\t ", "s", None), (4, "one two", "s", "c"),
            (4, "one two", "s", "c"), (5, long, "s", "d"), (6, long, None, "d"), (7, "Ünïcode 漢字 text", "t", "e")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")
