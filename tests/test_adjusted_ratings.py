"""Adjusted ratings solve the whole system of equations."""

from __future__ import annotations

import numpy as np

from creasekit.functions.text import has_key
from creasekit.plans import adjusted_ratings, seasons
from creasekit.sources.tables import read_table


def test_ratings_equal_a_direct_solution(spark, sf0001):
    raw = read_table(spark, sf0001, "league_docs")
    balls = [(r.batter, r.bowler, r.runs) for r in seasons.current_balls(raw).where("runs is not null").where(
        ~has_key(seasons.F.col("extras_map"), "wides")).select("batter", "bowler", "runs").collect() if r.batter and r.bowler]
    players = sorted({(0, b) for b, _, _ in balls} | {(1, b) for _, b, _ in balls})
    place = {p: i for i, p in enumerate(players)}
    mean = np.mean([r for _, _, r in balls])
    left, right = adjusted_ratings.PENALTY * np.eye(len(players)), np.zeros(len(players))
    for batter, bowler, runs in balls:
        pair = [place[0, batter], place[1, bowler]]
        left[np.ix_(pair, pair)] += 1
        right[pair] += runs - mean
    effects = np.linalg.solve(left, right)
    found = {(r.discipline == "bowling", r.player_name): r for r in adjusted_ratings.adjusted_ratings(raw).collect()}
    assert len(found) == len(players)
    for (side, name), effect in zip(players, effects):
        assert abs(found[side == 1, name].adjusted - mean - effect) < 1e-9
    assert sum(r.balls for r in found.values()) == 2 * len(balls)


def test_no_balls_give_no_ratings(spark, sf0001):
    assert adjusted_ratings.adjusted_ratings(read_table(spark, sf0001, "league_docs").where("false")).count() == 0
