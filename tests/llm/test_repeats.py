"""Repeated stretches of made-up texts against a search that tries every period."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from creasekit.llm import repeats
from creasekit.llm import words as W


def runs_by_trial(words: list[str], length: int, turns: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by comparing every pair of words."""
    found = set()
    for period in range(1, len(words) // turns + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end - start + period
            if size >= max(length, turns * period) and not any(
                    words[start:start + size - p] == words[start + p:start + size] for p in range(1, period)):
                found.add((start, size, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(rnd: random.Random) -> list[str]:
    words: list[str] = []
    while len(words) < rnd.randrange(100):
        words += [rnd.choice("abc") for _ in range(rnd.randrange(1, 6))] * rnd.randrange(1, 8)
    return words


@pytest.mark.parametrize("length, turns", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_those_found_by_trial(length, turns):
    rnd = random.Random(length)
    for _ in range(300):
        docs = [made_up_text(rnd) for _ in range(4)]
        found = repeats.find_runs(W.find_words(W.as_texts(pa.array(map(" ".join, docs))), W.SPACED), length, turns)
        for k, words in enumerate(docs):
            assert [tuple(r[1:]) for r in found.tolist() if r[0] == k] == runs_by_trial(words, length, turns)


def test_texts_keep_one_turn_of_each_run(spark, odd_documents):
    looped = spark.createDataFrame(
        [(10, "so it\twent on and on and on and\n on and on, and stop", "x"), (11, "no " * 50_000, "x"),
         (12, "one two three " * 4 + "é", "x"), (13, "one two three " * 3, "x")],
        "doc_id long, text string, source string")
    found = repeats.collapse_runs(odd_documents.unionByName(looped, allowMissingColumns=True)).collect()
    rows = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in found}
    assert len(found) == odd_documents.count() + 4
    assert rows[1] == rows[2] == rows[3] == ([], "")
    assert rows[7] == ([], "Ünïcode 漢字 text")
    assert rows[5] == rows[6] and rows[5][0] == [] and len(rows[5][1].split(" ")) == 60_000
    assert rows[10] == ([(3, 8, 2)], "so it went on and on, and stop")
    assert rows[11] == ([(0, 50_000, 1)], "no")
    assert rows[12] == ([(0, 12, 3)], "one two three é")
    assert rows[13] == ([], "one two three one two three one two three")


def test_an_empty_table_gives_an_empty_table(odd_documents):
    assert repeats.collapse_runs(odd_documents.where("false")).count() == 0
