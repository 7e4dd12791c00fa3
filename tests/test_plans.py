"""Physical plans: no Python evaluation, no pair-wise joins, pruned scans, broadcast lookups."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from creasekit import jobs
from creasekit.operators.lookup import sized
from creasekit.plans import clean, venues
from creasekit.plans.star import Star
from creasekit.sources import tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


# Jobs that store their table return a scan of it; their work is in the plan that was written.
STORED = {"clean_match_details": "matches", "clean_deliveries": "deliveries", "match_fact": "match_fact",
          "delivery_fact": "delivery_fact"}


def worked(spark, data_dir, job):
    if job not in STORED:
        return getattr(jobs, job)(spark, data_dir)
    rules = venues.load_rules(tables.venue_rules(spark, data_dir))
    return getattr(Star(tables.match_docs(spark, data_dir), rules), STORED[job])


@pytest.mark.parametrize("job", ["clean_match_details", "clean_deliveries", "match_fact",
                                 "delivery_fact", "batting_scorecard", "season_batting_leaders",
                                 "bowler_batter_matchups", "team_name_variant_pairs",
                                 "fall_of_wickets", "batting_partnerships"])
def test_no_python_and_no_pairwise_join(spark, sf0001, job):
    p = plan(worked(spark, sf0001, job))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, bad


def test_match_level_numbering_does_not_read_innings(spark, sf0001):
    raw = tables.match_docs(spark, sf0001)
    p = plan(clean.order_source(raw, *clean.MATCH_SOURCE))
    scans = [ln for ln in p.splitlines() if ln.startswith("ReadSchema")]
    assert scans and all("innings" not in s and "players" not in s for s in scans)


def test_lookups_are_broadcast(spark, sf0001):
    p = plan(worked(spark, sf0001, "match_fact"))
    assert p.count("BroadcastHashJoin") >= 13
    d = plan(worked(spark, sf0001, "delivery_fact"))
    assert "SortMergeJoin" not in d


def test_play_off_ranks_are_limited_before_the_shuffle(spark, sf0001):
    matches = Star(tables.match_docs(spark, sf0001), []).matches
    p = plan(clean.play_off_stages(matches))
    assert p.index("WindowGroupLimit") < p.rindex("WindowGroupLimit")  # partial and final


def test_filters_reach_the_scan(spark, sf0001):
    p = plan(jobs.preview_one_file(spark, sf0001, "cricket/json/x.json"))
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,cricket/json/x.json)]" in p


def test_only_small_dimensions_are_broadcast(spark):
    fact = spark.range(0, 1000).select((F.col("id") % 50).alias("k"))
    dim = sized(spark.range(0, 50).select(F.col("id").alias("k"), F.col("id").alias("v")))
    assert "BroadcastHashJoin" in plan(fact.join(dim, "k"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        assert "BroadcastHashJoin" not in plan(sized(fact).join(dim, "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", ["season_batting_leaders", "batting_scorecard", "match_fact"])
def test_innings_are_neither_shuffled_nor_sorted(spark, sf0001, job):
    nodes = plan(worked(spark, sf0001, job)).split("\n\n")
    moved = [n for n in nodes if re.match(r"\(\d+\) (Exchange|Sort)\b", n.strip())]
    assert moved and not any(re.search(r"\binnings#", n) for n in moved)
