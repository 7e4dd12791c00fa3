"""A five-ball match whose every result was worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creasekit.plans import dims, facts, scorecards
from creasekit.plans.star import Star
from creasekit.sources import landing
from docs import WORKED_MATCH, body, landing_rows


@pytest.fixture(scope="module")
def star(spark):
    rows = landing_rows(spark, [("cricket/json/1.json", "2031-04-05T10:00:00", body(WORKED_MATCH))])
    raw = landing.accepted_records(landing.parse_versions(landing.file_versions(rows)))
    return Star(raw, rules=[])


def test_match_row(star):
    m = star.matches.first()
    assert (m.match_number, str(m.date), m.venue, m.tv_umpire, m.play_offs, m.toss_decision,
            m.match_result) == (1, "2031-04-01", "Harbour Oval", "NA", "NA", "Field",
                                "Result Declared")


def test_row_counts(star):
    assert star.rosters.count() == 4
    d = star.deliveries
    assert d.count() == 6
    assert {r.season for r in d.select("season").distinct().collect()} == {2030}
    assert star.delivery_fact.count() == 6


def test_team_dim_puts_na_last(star):
    assert [tuple(r) for r in star.dims["team_dim"].orderBy("team_id").collect()] == \
        [(1, "Amber"), (2, "Birch"), (3, "NA")]


def test_scorecards(spark, star):
    runs = {(r.team_name, r.batter): r.runs for r in
            star.deliveries.groupBy("team_name", "batter").agg(F.sum("runs").alias("runs")).collect()}
    assert runs == {("Amber", "A2"): 6, ("Birch", "B1"): 5, ("Amber", "A1"): 4}
    totals = {r.team_name: r.total for r in star.deliveries.groupBy("team_name")
              .agg((F.sum("runs") + F.sum("extra_runs")).alias("total")).collect()}
    assert totals == {"Birch": None, "Amber": 13}


def test_match_fact_measures(star):
    f = star.match_fact.first().asDict()
    a = [f[f"{m}_by_team_a"] for m in facts.MEASURES]
    b = [f[f"{m}_by_team_b"] for m in facts.MEASURES]
    assert a == [1, 4, 6, 3, 1, 1, 13, 0]
    assert b == [0, 2, 0, 0, 1, 0, 5, 1]
    assert (f["total_overs"], f["balls_per_over"]) == (20, 6)


def test_batting_and_bowling_cards(star):
    bat = {r.batter: (r.runs, r.balls, r.fours, r.sixes, r.out, r.dismissal_kind)
           for r in star.per_match(scorecards.batting_scorecard).collect()}
    assert bat == {"A1": (4, 2, 1, 0, False, None), "A2": (6, 1, 0, 1, False, None),
                   "B1": (5, 2, 0, 0, True, "caught")}
    bowl = {r.bowler: (r.legal_balls, r.runs_conceded, r.wickets, r.dots)
            for r in star.per_match(scorecards.bowling_scorecard).collect()}
    assert bowl == {"B1": (1, 5, 0, 0), "B2": (1, 6, 0, 0), "A1": (2, 5, 1, 1)}


def test_calendar_leap_week(spark):
    m = spark.createDataFrame([("2024-02-28",), ("2024-03-03",)], "d string").select(
        F.to_date("d").alias("date"))
    cal = dims.date_dim(m).orderBy("date_id").collect()
    assert len(cal) == 5 and str(cal[1].full_dt) == "2024-02-29"
    last = cal[-1]
    assert (last.date_id, last.dayofweek, last.dayofweekname, last.isweekend) == (5, 7, "Sun", True)


def test_an_empty_list_of_tv_umpires_counts_as_none(spark):
    officials = {"match_referees": ["R One"], "tv_umpires": [], "umpires": ["U One", "U Two"]}
    document = {**WORKED_MATCH, "info": {**WORKED_MATCH["info"], "officials": officials}}
    rows = landing_rows(spark, [("cricket/json/1.json", "2031-04-05T10:00:00", body(document))])
    raw = landing.accepted_records(landing.parse_versions(landing.file_versions(rows)))
    assert Star(raw, rules=[]).matches.first().tv_umpire == "NA"
