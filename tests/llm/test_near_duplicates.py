"""Near duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from creasekit.llm.components import components
from creasekit.llm.near_duplicates import drop_near_duplicates, near_duplicates


def brute_force(docs, width, percent):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
        sets[doc_id] = shingles or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in sets}


def copies(seed, groups, size):
    """Made-up texts, each copied with a few changed words, copies of copies included."""
    rng = random.Random(seed)
    docs = []
    for _ in range(groups):
        family = [[rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(rng.choice([4, 40, 150]))]]
        while len(family) < size:
            text = list(rng.choice(family))
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = f"new{rng.randrange(60)}"
            family.append(text)
        docs += [" ".join(t) for t in family]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("groups, size, width, percent", [(12, 6, 3, 85), (2, 150, 5, 80)])
def test_components_equal_brute_force(spark, groups, size, width, percent):
    docs = copies(7, groups, size)
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(docs, width, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(odd_documents):
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(odd_documents).collect())
    assert [f[::2] for f in found] == [(1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (5, 5), (6, 5), (7, 7)]
    assert [n for _, n, _ in found[:5]] == [0, 0, 0, 1, 1]
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 7]
    assert near_duplicates(odd_documents.limit(0)).collect() == []


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 250), (9, 9)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 3 for i in [3, 7, *range(200, 260)]}}
