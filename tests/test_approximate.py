"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from creasekit import jobs
from creasekit.plans import seasons
from creasekit.sources import tables


def test_distinct_players_within_five_percent(spark, sf001):
    raw = tables.match_docs(spark, sf001)
    exact = {r.season: r.n for r in raw.select(
        F.col("info.season").alias("season"),
        F.explode(F.flatten(F.map_values("info.players"))).alias("p"))
        .groupBy("season").agg(F.countDistinct("p").alias("n")).collect()}
    got = {r.season: r.players for r in jobs.approx_distinct_players_by_season(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    raw = tables.match_docs(spark, sf001)
    totals = {}
    for r in seasons.first_innings_totals(raw, "season").collect():
        totals.setdefault(r.season, []).append(r.total)
    got = jobs.approx_innings_total_quantiles(spark, sf001).collect()
    assert {r.season for r in got} == set(totals)
    for r in got:
        values = sorted(v for v in totals[r.season] if v is not None)
        n = len(values)
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (r.season, q, est)
            closest = min(abs(k - target) for k in ranks)
            assert closest <= max(1, 0.01 * n) + 1, (r.season, q, est)
