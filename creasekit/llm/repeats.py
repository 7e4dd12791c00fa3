"""Find stretches of a text that repeat themselves, and cut them to one turn.

Machine-written and broken pages often end in a loop: the same word, phrase or
paragraph over and over. A run is a stretch of words in which words ``period``
apart are equal, as long as it goes.

A pair of equal suffixes that start ``period`` words apart and agree on at least as
many words gives a run. To find those pairs without comparing all, suffixes are
united by how many words they share, the longest agreement first. Every class keeps
its positions in order. When two classes meet, only positions that become neighbours
are new pairs, and they agree on exactly as many words as this step says.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.llm import words as W

RUN = "struct<start: long, length: long, period: long>"
_RUN_ARROW = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def suffix_order(code: np.ndarray) -> np.ndarray:
    """Positions of ``code`` so that suffixes with a common beginning are neighbours.

    The array must hold a value that occurs nowhere else after every text. Groups
    of suffixes that agree so far are split by what follows, twice as far each time;
    only groups of two and more are sorted again.
    """
    size = len(code)
    rank = np.empty(size, np.int64)
    members, key, width = np.arange(size), code, 0
    place = np.zeros(size, np.int64)  # where the group of each member begins
    while len(members):
        order = np.argsort(key, kind="stable")
        members, key, place = members[order], key[order], place[order]
        at = np.arange(len(members))
        new_group = np.r_[True, place[1:] != place[:-1]]
        new_part = np.r_[True, key[1:] != key[:-1]]
        place = place + at - np.maximum.accumulate(np.where(new_group, at, 0))
        place = place[np.maximum.accumulate(np.where(new_part, at, 0))]
        rank[members] = place
        alone = new_part & np.r_[new_part[1:], True]
        members, place = members[~alone], place[~alone]
        width = max(1, 2 * width)
        key = place * size + rank[members + width] if len(members) else key[:0]
    order = np.empty(size, np.int64)
    order[rank] = np.arange(size)
    return order


def common_words(code: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many values are equal from each ``a`` and each ``b`` on, told by hashes of stretches."""
    power = np.full(len(code) + 1, 0x9E3779B97F4A7C15, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    sums = np.r_[np.uint64(0), np.cumsum(code * power[:-1])]
    a, b = np.minimum(a, b), np.maximum(a, b)
    shift, same = power[b - a], np.zeros(len(a), np.int64)
    for step in (1 << k for k in reversed(range(len(code).bit_length()))):
        to = np.minimum(b + same + step, len(code)) - b
        equal = (sums[a + to] - sums[a]) * shift == sums[b + to] - sums[b]
        same = np.where(equal, to, same)
    return same


def new_neighbours(a: list[int], b: list[int], same: list[int], length: int, turns: int) -> list[tuple[int, int, int]]:
    """Unite the classes of every ``a`` and ``b`` in turn; positions that come to lie side by side.

    ``same``, the words on which they agree, must not rise. Only neighbours that give
    a run of ``length`` words and ``turns`` periods are returned, as (first, second, same).
    """
    parent = {p: p for p in (*a, *b)}
    positions = {p: [p] for p in parent}
    found = []

    def root(p: int) -> int:
        while parent[p] != p:
            parent[p] = p = parent[parent[p]]
        return p

    for p, q, agree in zip(a, b, same):
        p, q = root(p), root(q)
        large, small = positions[p], positions[q]
        if len(large) < len(small):
            p, q, large, small = q, p, small, large
        parent[q] = p
        del positions[q]
        last, end = -1, len(small) - 1
        at = 0
        for k, x in enumerate(small):
            at = bisect_left(large, x, at)
            if at and large[at - 1] > last:
                gap = x - large[at - 1]
                if gap + agree >= length and gap + agree >= turns * gap:
                    found.append((large[at - 1], x, agree))
            if at < len(large) and (k == end or large[at] < small[k + 1]):
                gap = large[at] - x
                if gap + agree >= length and gap + agree >= turns * gap:
                    found.append((x, large[at], agree))
            last = x
        if 16 * len(small) < len(large):
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()  # two sorted parts: merged in one pass
        positions[p] = large
    return found


def find_runs(words: W.Words, length: int, turns: int) -> np.ndarray:
    """Rows (text, start, length, period) of all runs of several texts, in this order.

    A run has its smallest period, at least ``length`` words and ``turns`` (2 or more)
    periods, and can't be extended to either side.
    """
    least = min(max(length, turns * period) - period for period in range(1, length + 1))
    none = np.empty((0, 4), np.int64)
    first, window = W.windows(words, least)
    own = W.mix(words.text[first].astype(np.uint64)) ^ window
    _, back, times = np.unique(own, return_inverse=True, return_counts=True)
    texts = np.unique(words.text[first[times[back] > 1]])
    if not len(texts):
        return none
    # Only texts with a repeated window can have a run. Each is followed by a value of its own.
    counts = words.counts[texts]
    begin = np.r_[0, np.cumsum(counts + 1)] + 1
    code = W.mix(np.arange(1, begin[-1] + 1, dtype=np.uint64))
    source = np.repeat(words.first[texts] - begin[:-1], counts)
    inside = np.delete(np.arange(1, begin[-1]), begin[1:] - 2)
    text = np.repeat(np.arange(len(texts)), counts)
    code[inside] = W.mix(words.code[source + inside] ^ W.mix(text.astype(np.uint64) + np.uint64(1 << 40)))

    order = suffix_order(code)
    a, b = order[:-1], order[1:]
    some = code[a] == code[b]
    a, b = a[some], b[some]
    same = common_words(code, a, b)
    some = np.flatnonzero(same >= least)
    some = some[np.argsort(-same[some], kind="stable")]
    found = new_neighbours(a[some].tolist(), b[some].tolist(), same[some].tolist(), length, turns)
    if not found:
        return none
    x, y, same = np.array(found, np.int64).T
    starts = code[x - 1] != code[y - 1]
    x, y, same = x[starts], y[starts], same[starts]
    own = np.searchsorted(begin, x, "right") - 1
    runs = np.stack([texts[own], x - begin[own], y - x + same, y - x], 1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def join_words(texts: W.Texts, words: W.Words, keep: np.ndarray) -> pa.Array:
    """The kept words of every text, one space apart."""
    start, end, text = words.start[keep], words.end[keep], words.text[keep]
    size = end - start + 1
    at = np.r_[0, np.cumsum(size)]
    data = np.r_[texts.data, np.uint8(0)][np.repeat(start - at[:-1], size) + np.arange(at[-1])]
    data[at[1:] - 1] = ord(" ")
    bounds = at[np.searchsorted(text, np.arange(len(words.first)))]
    last = np.flatnonzero(np.diff(bounds))
    data = np.delete(data, bounds[last + 1] - 1)
    bounds = bounds - np.r_[0, np.cumsum(np.diff(bounds) > 0)]
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def collapse_runs(docs: DataFrame, length: int = 6, turns: int = 4) -> DataFrame:
    """Runs of every row of ``docs`` (``doc_id``, ``text``), and its text with one turn of each.

    Words are separated by white space. Returns ``doc_id``, ``runs`` (first word from 0,
    number of words and period, by start and then period) and ``text``: its words, one
    space apart, without those that lie in a run beyond its first period. A NULL or
    empty text has no runs and an empty text; an empty table gives an empty one.
    """

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = W.as_texts(batch.column(1))
        words = W.find_words(texts, W.SPACED)
        runs = find_runs(words, length, turns)
        own, start, size, period = runs.T
        keep = ~W.covered(words.first[own] + start + period, size - period, len(words.code))
        rows = pa.StructArray.from_arrays([pa.array(c) for c in (start, size, period)], fields=list(_RUN_ARROW))
        bounds = pa.array(np.searchsorted(own, np.arange(batch.num_rows + 1)), pa.int32())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(bounds, rows), join_words(texts, words, keep)],
            ["doc_id", "runs", "text"])

    return W.map_texts(docs.select(F.col("doc_id").cast("long"), "text"), kernel,
                       f"doc_id long, runs array<{RUN}>, text string")
