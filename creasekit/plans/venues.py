"""Rule-driven repair of venue and city names.

Rules come from a small table (``rule_id``, ``rule_kind``, ``match_venue``,
``match_city``, ``new_value``). Consecutive rules of a kind are folded over the
value as one array, so the plan doesn't grow with the number of rules and the
repair costs one pass over the matches.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: int
    kind: str
    match_venue: str | None
    match_city: str | None
    new_value: str


@dataclass(frozen=True)
class Step:
    label: str
    target: str  # "venue" or "city"
    apply: Callable[[Column, Column], Column]
    rule: Rule | None = None


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the rule table, ordered by ``rule_id``."""
    rows = rules.select("rule_id", "rule_kind", "match_venue", "match_city", "new_value").collect()
    return sorted((Rule(r.rule_id, r.rule_kind, r.match_venue, r.match_city, r.new_value)
                   for r in rows), key=lambda r: r.rule_id)


def repair_steps(rules: list[Rule]) -> list[Step]:
    """The repair steps in order: cut at comma, venue aliases, city aliases,
    trims, then city-for-venue rules (each group by rule id)."""
    steps = [Step("cut_at_comma", "venue",
                  lambda v, c: F.split_part(v, F.lit(","), F.lit(1)))]
    for r in rules:
        if r.kind == "venue_alias":
            steps.append(Step(str(r.rule_id), "venue", _venue_alias(r), r))
    for r in rules:
        if r.kind == "city_alias":
            steps.append(Step(str(r.rule_id), "city", _city_alias(r), r))
    steps.append(Step("trim_venue", "venue", lambda v, c: F.trim(v)))
    steps.append(Step("trim_city", "city", lambda v, c: F.trim(c)))
    for r in rules:
        if r.kind == "city_for_venue":
            steps.append(Step(str(r.rule_id), "city", _city_for_venue(r), r))
    return steps


def _venue_alias(r: Rule):
    return lambda v, c: F.when(v == F.lit(r.match_venue), F.lit(r.new_value)).otherwise(v)


def _city_alias(r: Rule):
    return lambda v, c: F.when(c == F.lit(r.match_city), F.lit(r.new_value)).otherwise(c)


def _city_for_venue(r: Rule):
    def apply(v: Column, c: Column) -> Column:
        cond = v == F.lit(r.match_venue)
        if r.match_city is not None:
            cond = cond & (c == F.lit(r.match_city))
        return F.when(cond, F.lit(r.new_value)).otherwise(c)
    return apply


def apply_repair(df: DataFrame, steps: list[Step], venue: str = "venue",
                 city: str = "city") -> DataFrame:
    """Rewrite the ``venue`` and ``city`` columns of ``df`` by every step.

    Rules of one kind that follow each other are applied by one expression.
    """
    for _, group in groupby(steps, key=lambda s: s.rule.kind if s.rule else s.label):
        group = list(group)
        target = venue if group[0].target == "venue" else city
        rules = [s.rule for s in group if s.rule]
        new = _fold(rules, F.col(venue), F.col(city)) if rules else group[0].apply(F.col(venue), F.col(city))
        df = df.withColumn(target, new)
    return df


def _fold(rules: list[Rule], venue: Column, city: Column) -> Column:
    """The value after all ``rules``, which are of one kind and apply in order."""
    table = F.from_json(F.lit(json.dumps([[r.match_venue, r.match_city, r.new_value] for r in rules])),
                        "array<array<string>>")
    if rules[0].kind == "venue_alias":
        return F.aggregate(table, venue, lambda v, r: F.when(v == r[0], r[2]).otherwise(v))
    if rules[0].kind == "city_alias":
        return F.aggregate(table, city, lambda c, r: F.when(c == r[1], r[2]).otherwise(c))
    return F.aggregate(table, city, lambda c, r: F.when(
        (venue == r[0]) & (r[1].isNull() | (c == r[1])), r[2]).otherwise(c))


def count_step_changes(df: DataFrame, steps: list[Step], venue: str = "venue",
                       city: str = "city") -> DataFrame:
    """One row per step with the number of rows whose value the step changed.

    A NULL that stays NULL is no change.
    """
    flags = []
    for i, s in enumerate(steps):
        target = venue if s.target == "venue" else city
        df = (df.withColumn("__new", s.apply(F.col(venue), F.col(city)))
                .withColumn(f"__chg{i}", ~F.col("__new").eqNullSafe(F.col(target)))
                .withColumn(target, F.col("__new")).drop("__new"))
        flags.append(F.count_if(F.col(f"__chg{i}")).alias(f"__chg{i}"))
    counts = df.agg(*flags)
    stack = ", ".join(f"{i + 1}, '{s.label}', __chg{i}" for i, s in enumerate(steps))
    return counts.selectExpr(
        f"stack({len(steps)}, {stack}) as (step_no, step, rows_changed)")
