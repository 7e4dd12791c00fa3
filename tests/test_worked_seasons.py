"""Reports over two made-up seasons whose every result was worked out by hand.

Three matches between two teams: one that Amber won, delivered twice (the second
version corrects a four to a three), a tie that was loaded twice, and one that Birch won.
"""

from __future__ import annotations

import pytest

from creasekit.plans import profiles, seasons
from creasekit.sources import landing
from docs import body, landing_rows


def ball(batter, bowler, runs, extras=None, out=None, kind=None, fielder=None):
    """A delivery; ``extras`` maps kinds to runs."""
    more = sum((extras or {}).values())
    return {"batter": batter, "bowler": bowler, "non_striker": "X", "runs": {"batter": runs, "extras": more, "total": runs + more},
            "extras": extras, "wickets": [{"player_out": out, "kind": kind, "fielders": [{"name": fielder}] if fielder else None}] if out else None}


def match(season, date, revision, toss, outcome, umpires, *innings):
    return {"meta": {"data_version": "1", "created": date, "revision": revision},
            "info": {"season": season, "dates": [date], "teams": ["Amber", "Birch"], "venue": "Harbour Oval, Northport", "city": "Northport",
                     "toss": dict(zip(("winner", "decision"), toss)), "outcome": outcome, "event": {"match_number": 1},
                     "officials": {"match_referees": ["R"], "umpires": umpires}, "players": {"Amber": ["A1", "A2"], "Birch": ["B1", "B2"]}},
            "innings": [{"team": team, "overs": [{"over": over, "deliveries": balls}]} for team, over, balls in innings]}


def won(first_ball, revision):
    return match("2030", "2030-04-06", revision, ("Birch", "field"), {"winner": "Amber"}, ["U1", "U2"],
                 ("Amber", 0, [ball("A1", "B1", first_ball), ball("A1", "B1", 1), ball("A2", "B1", 0, {"wides": 1}), ball("A2", "B1", 6)]),
                 ("Birch", 0, [ball("B1", "A1", 2), ball("B1", "A1", 0, out="B1", kind="run out", fielder="A2"),
                               ball("B2", "A1", 0, out="B2", kind="bowled")]))


TIE = match("2030", "2030-04-08", 1, ("Amber", "bat"), {"result": "tie"}, ["U1", "U3"],
            ("Birch", 0, [ball("B2", "A2", 1)]), ("Amber", 6, [ball("A2", "B2", 1)]))
LOST = match("2031/32", "2031-05-04", 1, ("Birch", "bat"), {"winner": "Birch"}, ["U2", "U3"],
             ("Amber", 16, [ball("A2", "B1", 4)]), ("Birch", 0, [ball("B1", "A2", 6, {"noballs": 1})]))


@pytest.fixture(scope="module")
def raw(spark):
    def load(*files):
        rows = landing_rows(spark, [(name, f"2032-01-0{day}T00:00:00", body(document)) for name, day, document in files])
        return landing.accepted_records(landing.parse_versions(landing.file_versions(rows)))

    return load(("a", 1, won(4, 1)), ("a", 2, won(3, 2)), ("b", 1, TIE), ("c", 1, LOST)).union(load(("b", 1, TIE))).cache()


ONE, TWO = "2030", "2031/32"
EXPECTED = {
    seasons.season_points_table: [
        (ONE, "Amber", 2, 1, 0, 1, 0), (ONE, "Birch", 2, 0, 1, 1, 0), (TWO, "Amber", 1, 0, 1, 0, 0), (TWO, "Birch", 1, 1, 0, 0, 0)],
    # A wide is no ball faced, a no-ball is one.
    seasons.season_batting_leaders: [
        (ONE, "A1", 4, 2, 0, 0, 1), (ONE, "A2", 7, 2, 0, 1, 2), (ONE, "B1", 2, 2, 0, 0, 1), (ONE, "B2", 1, 2, 0, 0, 2),
        (TWO, "A2", 4, 1, 1, 0, 1), (TWO, "B1", 6, 1, 0, 1, 1)],
    # The run-out is nobody's wicket.
    seasons.season_bowling_leaders: [
        (ONE, "A1", 1, 3, 2), (ONE, "A2", 0, 1, 1), (ONE, "B1", 0, 3, 11), (ONE, "B2", 0, 1, 1), (TWO, "A2", 0, 0, 7), (TWO, "B1", 0, 1, 4)],
    seasons.toss_decision_effect: [(ONE, "field", 1, 0, 0.0), (TWO, "bat", 1, 1, 1.0)],
    seasons.head_to_head_record: [("Amber", "Birch", 3, 1, 1, 1)],
    seasons.phase_run_rates: [
        (ONE, "Amber", "middle", 1, 1, 6.0), (ONE, "Amber", "powerplay", 11, 3, 22.0), (ONE, "Birch", "powerplay", 3, 4, 4.5),
        (TWO, "Amber", "death", 4, 1, 24.0), (TWO, "Birch", "powerplay", 7, 0, None)],
    seasons.result_type_by_season: [(ONE, "Result Declared", 1), (ONE, "Tie", 1), (TWO, "Result Declared", 1)],
    seasons.umpire_workload: [(ONE, "U1", 2), (ONE, "U2", 1), (ONE, "U3", 1), (TWO, "U2", 1), (TWO, "U3", 1)],
    seasons.extras_breakdown: [(ONE, "wides", 1, 1), (TWO, "noballs", 1, 1)],
    seasons.dismissal_kinds: [(ONE, "bowled", 1), (ONE, "run out", 1)],
    seasons.runs_rollup_season_team: [
        (ONE, "Amber", 2, 12), (ONE, "Birch", 2, 3), (ONE, None, 1, 15), (TWO, "Amber", 2, 4), (TWO, "Birch", 2, 7), (TWO, None, 1, 11),
        (None, None, 0, 26)],
    seasons.bowler_batter_matchups: [
        ("A1", "B1", 2, 2, 0), ("A1", "B2", 1, 0, 1), ("A2", "B1", 1, 6, 0), ("A2", "B2", 1, 1, 0), ("B1", "A1", 2, 4, 0),
        ("B1", "A2", 2, 10, 0), ("B2", "A2", 1, 1, 0)],
    seasons.season_fielding_leaders: [(ONE, "A2", 0, 0, 1)],
    # These count every loaded record, repeats and old versions included.
    profiles.optional_path_profile: [(ONE, 4, 4, 0, 0, 0, 0, 2), (TWO, 1, 1, 0, 0, 0, 0, 0)],
}
TOP = {
    seasons.top_career_run_scorers: (1, [("A2", 11, 1)]),
    seasons.highest_innings_totals: (2, [("a", 1, 1, "Amber", 11, 1), ("c", 1, 2, "Birch", 7, 2)]),
    seasons.batter_strike_rates: (3, [("A2", 11, 3, 1100 / 3), ("B1", 8, 3, 800 / 3)]),
    seasons.bowler_economy_rates: (3, [("A1", 3, 2, 4.0), ("B1", 4, 15, 22.5)]),
}


def rows(report):
    return sorted(map(tuple, report.collect()), key=repr)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda r: r.__name__)
def test_report(raw, report):
    assert rows(report(raw)) == sorted(EXPECTED[report], key=repr)


@pytest.mark.parametrize("report", TOP, ids=lambda r: r.__name__)
def test_report_with_a_limit(raw, report):
    limit, expected = TOP[report]
    found = rows(report(raw, limit))
    assert [r[:-1] for r in found] == [r[:-1] for r in expected]
    assert [r[-1] for r in found] == pytest.approx([r[-1] for r in expected])


def test_versions_and_copies(raw):
    latest = {r.stg_file_name: (r.revision, r.versions, r.copies) for r in profiles.latest_revision_per_match(raw).collect()}
    assert latest == {"a": (2, 2, 2), "b": (1, 1, 2), "c": (1, 1, 1)}
    assert [(r.stg_file_name, r.copies) for r in profiles.duplicate_raw_records(raw).collect()] == [("b", 2)]
    assert sorted((r.stg_file_name, r.revision) for r in profiles.document_meta(raw).collect()) == [
        ("a", 1), ("a", 2), ("b", 1), ("b", 1), ("c", 1)]
