"""Reports and corrections on tables that are stored by season."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

import compare
import docs
from creasekit import jobs
from creasekit.plans import run_rates, stored_venues, venues
from creasekit.sources import landing, tables
from creasekit.sources.current import part_name, read_current, snapshot, write_parts


def test_later_rules_correct_only_their_seasons(spark, odd, scratch):
    rules = venues.load_rules(tables.venue_rules(spark, odd))
    stored_venues.store_matches(tables.match_docs(spark, odd), [r for r in rules if r.kind != "city_alias"], scratch)
    before = snapshot(spark, scratch)
    counts = {r.season: (r.matches, r.corrected) for r in stored_venues.correct_matches(spark, rules, scratch).collect()}
    after = snapshot(spark, scratch)
    expected = jobs.clean_match_details(spark, odd)
    stored = read_current(spark, after, "clean_match_details")
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
    assert {season: n for season, (n, _) in counts.items()} == Counter(r.season for r in expected.select("season").collect())
    moved = {part for part, path in after["clean_match_details"].items() if before["clean_match_details"][part] != path}
    assert moved == {part_name(season) for season, (_, corrected) in counts.items() if corrected}
    assert 0 < len(moved) < len(counts)
    again = stored_venues.correct_matches(spark, rules, scratch)
    assert again.where("corrected > 0").isEmpty() and snapshot(spark, scratch) == after


def test_a_report_on_one_season_reads_only_its_balls(spark, scratch):
    parts = run_rates.store_balls(docs.made_up_raw(spark, {"2030": 4, "2031": 6, "2032/33": 3}), f"{scratch}/balls")
    balls = run_rates.read_balls(spark, parts, "2031")
    assert all(parts[part_name("2031")].split("/")[-1] in file for file in balls.inputFiles())
    assert {r.season for r in run_rates.net_run_rates(balls).collect()} == {"2031"}
    assert {r.season for r in run_rates.net_run_rates(run_rates.read_balls(spark, parts)).collect()} == {"2030", "2031", "2032/33"}


def test_net_run_rates_on_odd_rows(spark, odd):
    assert compare.diff(jobs.season_net_run_rates(spark, odd), odd, "season_net_run_rates") is None


def test_net_run_rate_of_a_worked_match(spark):
    """10 runs from 2 legal balls against 5 runs from 2; the side that is all out is charged its full 20 overs."""
    match = json.loads(json.dumps(docs.WORKED_MATCH))

    def raw(document):
        rows = docs.landing_rows(spark, [("made/one.json", "2031-04-02T00:00:00", docs.body(document))])
        return landing.accepted_records(landing.parse_versions(landing.file_versions(rows)))

    rates = {r.team: tuple(r)[2:] for r in run_rates.net_run_rates(run_rates.innings_balls(raw(match))).collect()}
    assert rates == {"Amber": (13, 2, 5, 2, 24.0), "Birch": (5, 2, 13, 2, -24.0)}
    match["innings"][1]["overs"][0]["deliveries"][1]["wickets"] *= 10
    rates = {r.team: tuple(r)[2:6] for r in run_rates.net_run_rates(run_rates.innings_balls(raw(match))).collect()}
    assert rates == {"Amber": (13, 2, 5, 120), "Birch": (5, 120, 13, 2)}


def test_rows_stay_in_their_task_when_parts_are_written(spark, scratch):
    rows = spark.range(0, 400, 1, 4).selectExpr("id", "spark_partition_id() as task", "nullif(id % 3, 0) as season")
    parts = write_parts(rows, "season", f"{scratch}/parts")
    assert set(parts) == {part_name(None), part_name(1), part_name(2)}
    stored = spark.read.parquet(*parts.values())
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 400
    per_file = stored.groupBy("_metadata.file_path").agg(F.count_distinct("task").alias("tasks")).collect()
    assert len(per_file) == 12 and {row.tasks for row in per_file} == {1}
