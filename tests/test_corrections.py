"""Corrections between versions of a document, and disagreements inside one. All matches are made up."""

from __future__ import annotations

from copy import deepcopy

from creasekit.plans.corrections import redelivery_corrections
from creasekit.plans.scorekeeping import scorekeeping_audit
from creasekit.plans.seasons import batter_recent_form, season_fielding_leaders
from creasekit.sources import landing
from docs import WORKED_MATCH, body, landing_rows

FILE = "made/1.json"


def raw(spark, *versions, name=FILE):
    rows = landing_rows(spark, [(name, f"2031-04-{5 + i:02d}T10:00:00", body(v)) for i, v in enumerate(versions)])
    return landing.accepted_records(landing.parse_versions(landing.file_versions(rows)))


def edited(revision, change):
    doc = deepcopy(WORKED_MATCH)
    doc["meta"]["revision"] = revision
    change(doc)
    return doc


def test_only_changed_fields_are_reported(spark):
    def new_winner(doc):
        doc["info"]["outcome"]["winner"] = "Birch"
        doc["info"]["city"] = "null"
        doc["info"]["players"] = dict(reversed(doc["info"]["players"].items()))  # the order of a map is no change

    def new_run(doc):
        new_winner(doc)
        doc["info"]["city"] = ""  # like "null", this means that there is no value
        doc["info"]["teams"].reverse()
        doc["innings"][0]["overs"][0]["deliveries"][0]["runs"]["batter"] = 3

    table = raw(spark, WORKED_MATCH, edited(2, new_winner), edited(3, new_run))
    rows = redelivery_corrections(table, table).collect()
    assert sorted((r.field, r.old_value, r.new_value) for r in rows if r.field.startswith("info.o")) == [
        ("info.outcome.winner", "Amber", "Birch")]
    assert sorted((r.field, r.old_value, r.new_value) for r in rows if not r.field.startswith("info.o")) == [
        ("info.city", "Northport", None), ("info.teams", None, None), ("innings", None, None)]
    assert len({(r.old_hashkey, r.new_hashkey) for r in rows}) == 2


def test_a_single_version_has_no_corrections(spark):
    assert redelivery_corrections(raw(spark, WORKED_MATCH)).count() == 0


def test_audit_of_a_consistent_match(spark):
    found = {r.rule: (r.checked, r.failed) for r in scorekeeping_audit(raw(spark, WORKED_MATCH)).collect()}
    assert found == {"ball_total": (5, 0), "ball_extras": (5, 0), "batter_listed": (5, 0), "bowler_listed": (5, 0),
                     "ten_wickets": (2, 0), "winner_scored_more": (1, 0)}


def test_audit_finds_each_kind_of_disagreement(spark):
    def spoil(doc):
        first, extra, other = (b for o in doc["innings"][0]["overs"] for b in o["deliveries"])
        first["runs"]["total"] = 5
        extra["extras"]["byes"] = 7
        other["batter"], other["bowler"] = "B1", "A1"  # each on the wrong side
        last = doc["innings"][1]["overs"][0]["deliveries"]
        last[0]["batter"] = None
        last[1]["wickets"] = [{"player_out": "B1", "kind": "bowled"}] * 11 + [{"player_out": "B2", "kind": "retired hurt"}]
        doc["info"]["outcome"]["winner"] = "Birch"

    found = {r.rule: (r.checked, r.failed) for r in scorekeeping_audit(raw(spark, edited(1, spoil))).collect()}
    assert found == {"ball_total": (5, 1), "ball_extras": (5, 1), "batter_listed": (4, 1), "bowler_listed": (5, 1),
                     "ten_wickets": (2, 1), "winner_scored_more": (1, 1)}


def test_a_season_without_balls_has_all_rules(spark):
    def empty(doc):
        doc["innings"] = []

    rows = scorekeeping_audit(raw(spark, edited(1, empty))).collect()
    assert len(rows) == 6 and all((r.checked, r.failed) == (0, 0) for r in rows)


def test_fielders(spark):
    def field(doc):
        ball = doc["innings"][1]["overs"][0]["deliveries"][0]
        ball["wickets"] = [{"player_out": "B1", "kind": "caught and bowled"},
                           {"player_out": "B2", "kind": "run out",
                            "fielders": [{"name": "A2"}, {"name": "A1"}, {"name": "A2"}, {"name": None}]},
                           {"player_out": "B2", "kind": "bowled", "fielders": [{"name": "A2"}]}]

    rows = season_fielding_leaders(raw(spark, edited(1, field))).collect()
    assert {r.player_name: (r.catches, r.stumpings, r.run_outs) for r in rows} == {"A1": (1, 0, 1), "A2": (1, 0, 1)}


def test_form_looks_back_ten_innings(spark):
    scores = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 30]

    def scoring(day, runs):
        def change(doc):
            doc["info"]["dates"] = [f"2031-03-{day:02d}"]
            doc["innings"] = [{"team": "Amber", "overs": [{"over": 0, "deliveries": [
                {"batter": "A1", "bowler": "B1", "non_striker": "A2", "runs": {"batter": runs, "extras": 0, "total": runs}}]}]}]
        return change

    tables = [raw(spark, edited(1, scoring(day + 1, runs)), name=f"made/{99 - day}.json") for day, runs in enumerate(scores)]
    table = tables[0]
    for more in tables[1:]:
        table = table.union(more)
    rows = batter_recent_form(table).orderBy("career_innings").collect()
    assert [r.runs for r in rows] == scores
    assert [r.career_innings for r in rows] == list(range(1, 12))
    assert [r.form for r in rows] == [sum(scores[max(0, i - 9):i + 1]) / min(i + 1, 10) for i in range(11)]
