"""Venue and city repair rules apply in order, one projection per step."""

from __future__ import annotations

from creasekit.plans import venues
from creasekit.plans.venues import Rule

# made-up venues and cities
RULES = [
    Rule(1, "venue_alias", "Old Oval", None, "Middle Oval"),
    Rule(2, "venue_alias", "Middle Oval", None, "New Oval"),
    Rule(3, "city_alias", None, "Oldtown", "Newtown"),
    Rule(4, "city_for_venue", "New Oval", "Newtown", "Harbourside"),
    Rule(5, "city_for_venue", "Pier Park", None, "Pierton"),
]


def test_rules_apply_in_order(spark):
    rows = [("Old Oval, Oldtown", "Oldtown"),      # alias chain, city alias, city for venue
            ("  Old Oval", "Elsewhere"),           # padded: trimmed only after the aliases
            ("Pier Park", None),                   # city set whatever it was
            ("Pier Park, Quay", " Quay "),
            (None, "Oldtown")]
    df = spark.createDataFrame(rows, "venue string, city string")
    out = venues.apply_repair(df, venues.repair_steps(RULES)).collect()
    assert [tuple(r) for r in out] == [
        ("New Oval", "Harbourside"), ("Old Oval", "Elsewhere"), ("Pier Park", "Pierton"),
        ("Pier Park", "Pierton"), (None, "Newtown")]
    audit = {r.step: r.rows_changed for r in venues.count_step_changes(
        df, venues.repair_steps(RULES)).collect()}
    assert audit == {"cut_at_comma": 2, "1": 1, "2": 1, "3": 2, "trim_venue": 1, "trim_city": 1,
                     "4": 1, "5": 2}


def test_many_rules_make_one_expression(spark):
    rules = [Rule(i, "venue_alias", f"v{i}", None, f"v{i + 1}") for i in range(12_000)]
    df = spark.createDataFrame([("v0", "x"), ("other", None)], "venue string, city string")
    out = venues.apply_repair(df, venues.repair_steps(rules)).collect()
    assert [r.venue for r in out] == ["v12000", "other"]
