"""Elo ratings folded in small chunks equal a plain in-memory recurrence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from creasekit.plans import ratings
from creasekit.sources import tables


def brute_force(rows):
    rating, last = {}, {}
    for r in rows:
        a, b, s = r.team_a, r.team_b, r.score
        ra, rb = rating.get(a, 1500.0), rating.get(b, 1500.0)
        if a is not None and b is not None and s is not None:
            e = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
            ra, rb = ra + 20.0 * (s - e), rb - 20.0 * (s - e)
        for t, v in ((a, ra), (b, rb)):
            if t is not None:
                rating[t] = v
                last[(r.season, t)] = v
    return last


def test_chunked_fold_equals_brute_force(spark, sf0001, scratch):
    raw = tables.match_docs(spark, sf0001)
    res = ratings.results(raw)
    ordered = res.orderBy(F.col("date").asc_nulls_last(), F.col("number").asc_nulls_last(),
                          "stg_file_name", "stg_file_row_number").collect()
    want = brute_force(ordered)
    got = {(r.season, r.team): r.rating for r in
           ratings.team_elo_ratings(raw, os.path.join(scratch, "elo"), chunk_rows=7).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
