"""The tree of made-up conversations against one grown turn by turn, and running sums along made-up lists."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from creasekit.llm.conversation_tree import grow_tree
from creasekit.llm.linked_lists import sums_before

TURNS = "conv_id long, turn long, role string, text string, node string"


def grown_by_hand(turns: list[tuple], others: list[int]) -> dict[tuple[int, int], tuple]:
    talks = {c: [] for c in others}
    for conv, turn, role, text, _ in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members, total = defaultdict(list), {}
    for conv, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    for top in members:
        below = [n for n in members if n[:len(top)] == top]
        children = [n for n in below if len(n) == len(top) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        total[members[top][0], len(top)] = (
            members[top[:-1]][0] if top else None, len(members[top]), len(children), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            sorted(c for c, talk in talks.items() if tuple(talk) == top))
    return total


@pytest.mark.parametrize("items", [100_000, 5])
def test_tree_equals_one_grown_by_hand(spark, items):
    rnd = random.Random(items)
    turns = [(c, None if t == 0 and c % 3 else t, rnd.choice(["user", "user", None]), rnd.choice(["hi", "é漢", "", None, "so"]), "x")
             for c in range(40) for t in range(rnd.choice([1, 2, 2, 3, 5]))]
    turns += [(c, 0, "user", "hi", "x") for c in range(50, 70)] + [(c, 1, None, "so", "x") for c in range(60, 70)]
    tree = grow_tree(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(90,), (91,), (3,)], "conv_id long"), items)
    ends = defaultdict(list)
    for r in tree.ends.collect():
        ends[r.node].append(r.conv_id)
    nodes = tree.nodes.collect()
    found = {(n.conv_id, n.depth): (n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved_tokens, sorted(ends[n.node]))
             for n in nodes}
    want = grown_by_hand(turns, [90, 91])
    assert len(found) == len(nodes) == len(want)
    assert found == want
    for n in nodes:
        inside = [m for m in nodes if n.enter <= m.enter and m.leave <= n.leave]
        assert sum(m.n_children == 0 for m in inside) == n.n_leaves


def test_no_conversations_give_no_nodes(spark):
    tree = grow_tree(spark.createDataFrame([(None, 0, "user", "lost", "x")], TURNS))
    assert tree.nodes.count() == tree.ends.count() == 0


@pytest.mark.parametrize("items", [1, 20, 1000])
def test_sums_along_a_list(spark, items):
    order = random.Random(1).sample(range(10_000), 300)
    rows = [(item, follower, k) for k, (item, follower) in enumerate(zip(order, [*order[1:], None]))]
    found = sums_before(spark.createDataFrame(rows, "item long, next long, amount long"), ["amount"], items).collect()
    assert {r.item: r.amount for r in found} == {item: k * (k - 1) // 2 for item, _, k in rows}
