"""The two facts of the match star.

``match_fact`` aggregates deliveries per match and team before any lookup, so
the thirteen dimension joins run on one row per match. ``delivery_fact``
resolves player keys on the delivery rows. Pass stored dimensions: Spark then
knows their size and broadcasts only the small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasekit.operators.lookup import lookup_key

TOTAL_OVERS = 20
BALLS_PER_OVER = 6
MEASURES = ("overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored",
            "fours", "sixes", "total_score", "wicket_lost")


def team_partials(deliveries: DataFrame) -> DataFrame:
    """Per (match, team): the partial aggregates behind the side measures."""
    return (deliveries.groupBy("match_id", "team_name").agg(
        F.max("over").alias("p_over"),
        F.count(F.lit(1)).alias("p_rows"),
        F.sum("extras").alias("p_extras"),
        F.sum("extra_runs").alias("p_extra_runs"),
        F.count_if(F.col("runs").isin(4, 5)).alias("p_fours"),
        F.count_if(F.col("runs") >= 6).alias("p_sixes"),
        F.sum("runs").alias("p_runs"),
        F.count_if(F.col("player_out").isNotNull()).alias("p_wickets"),
    ))


def _side(team: Column, col: str, agg) -> Column:
    """``agg(CASE WHEN team_name = team THEN col ELSE 0 END)`` over the match's groups.

    A group of the other side contributes 0, so a side that has no rows gets
    0, and a side's NULL sum stays NULL only when no other rows exist.
    """
    return agg(F.when(F.col("team_name") == team, F.col(col)).otherwise(F.lit(0)))


def side_measures(partials: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per match that has delivery rows, with eight measures per side."""
    teams = matches.select(F.col("match_number").alias("match_id"), "first_team", "second_team")
    j = partials.join(teams, "match_id")
    aggs = []
    for side, team in (("a", F.col("first_team")), ("b", F.col("second_team"))):
        runs = _side(team, "p_runs", F.sum)
        extra_runs = _side(team, "p_extra_runs", F.sum)
        aggs += [
            _side(team, "p_over", F.max).cast("long").alias(f"overs_played_by_team_{side}"),
            _side(team, "p_rows", F.sum).cast("long").alias(f"bowls_played_by_team_{side}"),
            _side(team, "p_extras", F.sum).cast("long").alias(f"extra_bowls_played_by_team_{side}"),
            extra_runs.cast("long").alias(f"extra_runs_scored_by_team_{side}"),
            _side(team, "p_fours", F.sum).cast("long").alias(f"fours_by_team_{side}"),
            _side(team, "p_sixes", F.sum).cast("long").alias(f"sixes_by_team_{side}"),
            (runs + extra_runs).cast("long").alias(f"total_score_by_team_{side}"),
            _side(team, "p_wickets", F.sum).cast("long").alias(f"wicket_lost_by_team_{side}"),
        ]
    return j.groupBy("match_id").agg(*aggs)


MATCH_FACT_COLUMNS = (
    ["match_id", "season_id", "season_match", "play_off_id", "date_id", "referee_id",
     "tv_umpire_id", "umpire_id1", "umpire_id2", "team_a_id", "team_b_id", "venue_id",
     "match_type_id", "total_overs", "balls_per_over"]
    + [f"{m}_by_team_{s}" for s in "ab" for m in MEASURES]
    + ["toss_winner_team_id", "toss_decision", "match_result", "winner_team_id"]
)


def match_fact(matches: DataFrame, partials: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Match fact: a match appears when it has delivery rows and every lookup matches.

    ``partials`` comes from :func:`team_partials`. ``dims`` maps dimension names (``season_dim``, ``play_off_dim``, ``date_dim``,
    ``referee_dim``, ``tv_umpire_dim``, ``umpires_dim``, ``team_dim``,
    ``venue_dim``, ``match_type_dim``) to DataFrames.
    """
    measures = side_measures(partials, matches)
    m = matches.select(F.col("match_number").alias("match_id"), "season", "season_match_number",
                       "play_offs", "date", "match_referee", "tv_umpire", "umpire1", "umpire2",
                       "first_team", "second_team", "venue", "city", "match_type", "toss_winner",
                       "toss_decision", "match_result", "winner")
    f = m.join(measures, "match_id")
    f = lookup_key(f, dims["season_dim"], "season", "season_id", "season", "season_id")
    f = lookup_key(f, dims["play_off_dim"], "play_offs", "play_off_id", "play_offs", "play_off_id")
    f = lookup_key(f, dims["date_dim"], "full_dt", "date_id", "date", "date_id")
    f = lookup_key(f, dims["referee_dim"], "referee", "referee_id", "match_referee", "referee_id")
    f = lookup_key(f, dims["tv_umpire_dim"], "tv_umpire", "tv_umpire_id", "tv_umpire", "tv_umpire_id")
    f = lookup_key(f, dims["umpires_dim"], "umpire", "umpire_id", "umpire1", "umpire_id1")
    f = lookup_key(f, dims["umpires_dim"], "umpire", "umpire_id", "umpire2", "umpire_id2")
    f = lookup_key(f, dims["team_dim"], "team_name", "team_id", "first_team", "team_a_id")
    f = lookup_key(f, dims["team_dim"], "team_name", "team_id", "second_team", "team_b_id")
    f = lookup_key(f, dims["team_dim"], "team_name", "team_id", "toss_winner", "toss_winner_team_id")
    f = lookup_key(f, dims["team_dim"], "team_name", "team_id", "winner", "winner_team_id")
    f = lookup_key(f, dims["match_type_dim"], "match_type", "match_type_id", "match_type",
                   "match_type_id")
    venue = dims["venue_dim"].select(F.col("venue_name").alias("__vn"), F.col("city").alias("__vc"),
                                     "venue_id")
    f = (f.join(venue, (F.col("venue") == F.col("__vn")) & (F.col("city") == F.col("__vc")))
          .drop("__vn", "__vc"))
    return f.select(
        *[F.col(c) for c in MATCH_FACT_COLUMNS[:2]],
        F.col("season_match_number").alias("season_match"),
        *[F.col(c) for c in MATCH_FACT_COLUMNS[3:13]],
        F.lit(TOTAL_OVERS).alias("total_overs"),
        F.lit(BALLS_PER_OVER).alias("balls_per_over"),
        *[F.col(c) for c in MATCH_FACT_COLUMNS[15:]],
    )


DELIVERY_FACT_COLUMNS = ["delivery_id", "match_id", "team_id", "bowler_id", "batter_id",
                         "non_striker_id", "over", "runs", "extra_runs", "extra_type",
                         "player_out", "player_out_kind"]


def delivery_fact(deliveries: DataFrame, team_dim: DataFrame, player_dim: DataFrame,
                  team_aware: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivery fact keyed to the batting team and three player roles.

    By default each role matches ``player_dim`` on name and season only, so a
    player listed for several teams in one season multiplies the row (the
    surplus is reported by the row-count reconciliation). With ``team_aware`` the batter and non-striker must
    also belong to the batting team and the bowler to the other listed team;
    each delivery row then appears at most once. ``deliveries`` must carry
    ``first_team`` and ``second_team`` in that mode. ``keep`` names columns of
    ``deliveries`` to add at the end.
    """
    d = deliveries.withColumn("__season", F.col("season").cast("string"))
    if team_aware:
        d = d.withColumn("__bowling", F.when(F.col("team_name") == F.col("first_team"),
                                             F.col("second_team"))
                                       .when(F.col("team_name") == F.col("second_team"),
                                             F.col("first_team")))
    d = lookup_key(d, team_dim, "team_name", "team_id", "team_name", "team_id")
    for role in ("bowler", "batter", "non_striker"):
        p = player_dim.select(F.col("player_name").alias("__pn"), F.col("season_name").alias("__ps"),
                           F.col("team_name").alias("__pt"), F.col("player_id").alias(f"{role}_id"))
        cond = (F.col(role) == F.col("__pn")) & (F.col("__season") == F.col("__ps"))
        if team_aware:
            side = F.col("__bowling") if role == "bowler" else F.col("team_name")
            cond = cond & (side == F.col("__pt"))
        d = d.join(p, cond).drop("__pn", "__ps", "__pt")
    return d.select(
        "delivery_id", "match_id", "team_id", "bowler_id", "batter_id", "non_striker_id",
        "over", "runs",
        F.coalesce(F.col("extra_runs"), F.lit(0)).alias("extra_runs"),
        F.coalesce(F.col("extra_type"), F.lit("None")).alias("extra_type"),
        F.coalesce(F.col("player_out"), F.lit("None")).alias("player_out"),
        F.coalesce(F.col("player_out_kind"), F.lit("None")).alias("player_out_kind"), *keep,
    )
