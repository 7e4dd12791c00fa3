"""What the data tells by itself: paths of files of unknown shape, and spellings of one venue."""

from __future__ import annotations

import json
from collections import defaultdict

import docs
from creasekit.plans import path_inventory, venue_aliases
from creasekit.sources import tables


def test_paths_of_odd_files(spark):
    """Made-up files: an unknown key, a list with mixed types, a bare list, broken JSON and a repeated upload."""
    one = {"meta": {"revision": 1, "new": None}, "info": {"teams": ["A", 2], "players": {"A": ["p"], "B.C": []}}, "innings": "none"}
    two = {"info": {"teams": "A"}, "extra": [[True]]}
    files = [("a", json.dumps(one)), ("a", json.dumps(one)), ("b", json.dumps([two, 5, two])), ("c", "{"), ("d", "[]"), ("e", '"text"')]
    rows = docs.landing_rows(spark, [(name, "2031-01-01T00:00:00", body) for name, body in files])
    found = {(r.path, r.json_type): (r.records, r.occurrences, r.declared) for r in path_inventory.path_inventory(rows).collect()}
    assert found == {
        ("meta", "object"): (1, 1, True), ("meta.revision", "number"): (1, 1, True), ("meta.new", "null"): (1, 1, False),
        ("info", "object"): (3, 3, True), ("info.teams", "array"): (1, 1, True), ("info.teams", "string"): (2, 2, True),
        ("info.teams[]", "string"): (1, 1, True), ("info.teams[]", "number"): (1, 1, True),
        ("info.players", "object"): (1, 1, True), ("info.players.A", "array"): (1, 1, True),
        ("info.players.A[]", "string"): (1, 1, True), ("info.players.B.C", "array"): (1, 1, True),
        ("innings", "string"): (1, 1, True), ("extra", "array"): (2, 2, False), ("extra[]", "array"): (2, 2, False),
        ("extra[][]", "boolean"): (2, 2, False)}


def test_aliases_are_those_of_the_rules(spark, odd, sf001):
    for data_dir in (odd, sf001):
        found = venue_aliases.find_venue_aliases(tables.match_docs(spark, data_dir))
        assert venue_aliases.judge(found, tables.venue_rules(spark, data_dir)) == (1.0, 1.0)
        grounds = defaultdict(list)
        for r in found.collect():
            grounds[r.ground].append((-r.matches, r.venue_name))
        assert all(min(names)[1] == ground for ground, names in grounds.items())


def test_chains_of_spellings_are_one_ground(spark):
    """Made-up venues; the first and last spelling have too few words in common, and another city has the same name."""
    names = ["Old Mill Lane Ground", "Old Mill Lane Cricket Ground", "New Mill Lane Cricket Ground"]
    rows = [(n, "Town", 5 - k) for k, n in enumerate(names)]
    rows += [("Old Mill Lane Ground ", "Town", 1), ("Mill Lane Ground, Far", "Far", 1), (None, "Town", 3), ("", None, 1)]
    raw = spark.createDataFrame(rows, "venue string, city string, n int").selectExpr(
        "struct(venue, city) info", "explode(sequence(1, n)) n").select("info")
    found = {r.venue_name: (r.ground, r.matches) for r in venue_aliases.find_venue_aliases(raw).collect()}
    assert found == {names[0]: (names[0], 6), names[1]: (names[0], 4), names[2]: (names[0], 3), "Mill Lane Ground": ("Mill Lane Ground", 1)}
