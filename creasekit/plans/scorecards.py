"""Per-innings scorecards and match summaries from the clean layer.

Inputs are balls (every ball once, with its extras map and wickets list
intact) or the fanned-out deliveries, with any ``match_id`` that tells the
documents apart. Windows are partitioned by match and innings, which the
game itself bounds to a few hundred balls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasekit.functions.text import has_key, key_value

# Dismissals that are not credited to the bowler.
NOT_BOWLER_WICKETS = ("run out", "retired hurt", "retired out", "obstructing the field")

INNINGS = ["match_id", "innings_no"]


def _ball_order():
    return [F.col("over").asc_nulls_last(), F.col("ball_no"), F.col("over_pos")]


def is_wide():
    """The ball is a wide."""
    return has_key(F.col("extras_map"), "wides")


def is_legal():
    """The ball is neither a wide nor a no-ball."""
    return ~has_key(F.col("extras_map"), "wides") & ~has_key(F.col("extras_map"), "noballs")


def credited_wickets():
    """Number of the ball's wickets credited to the bowler."""
    return F.coalesce(F.array_size(F.filter(F.col("wickets"),
                                      lambda w: ~F.coalesce(w["kind"].isin(*NOT_BOWLER_WICKETS),
                                                            F.lit(False)))), F.lit(0))


def conceded():
    """Runs charged to the bowler: batter runs plus wides and no-ball extras."""
    return (F.coalesce(F.col("runs"), F.lit(0)) + key_value(F.col("extras_map"), "wides")
            + key_value(F.col("extras_map"), "noballs"))


def batting_scorecard(balls: DataFrame) -> DataFrame:
    """Runs, balls, boundaries and dismissal per batter and innings.

    Batters who faced and batters who were dismissed are stacked and grouped
    once, so a run-out non-striker who never faced still gets a row.
    """
    faced = balls.select(*INNINGS, "team_name", "batter",
                         F.col("runs"), (~is_wide()).alias("__legal"),
                         (F.col("runs") == 4).alias("__four"), (F.col("runs") == 6).alias("__six"),
                         F.lit(None).cast("struct<o:int,b:int,p:int,w:int>").alias("__ord"),
                         F.lit(None).cast("string").alias("__kind"))
    w = balls.select(*INNINGS, "team_name", "over", "ball_no", "over_pos",
                     F.posexplode("wickets").alias("__wpos", "__w"))
    outs = w.where(F.col("__w.player_out").isNotNull()).select(
        *INNINGS, "team_name", F.col("__w.player_out").alias("batter"),
        F.lit(None).cast("int").alias("runs"), F.lit(False).alias("__legal"),
        F.lit(False).alias("__four"), F.lit(False).alias("__six"),
        F.struct(F.col("over").alias("o"), F.col("ball_no").alias("b"),
                 F.col("over_pos").alias("p"), F.col("__wpos").alias("w")).alias("__ord"),
        F.col("__w.kind").alias("__kind"))
    rows = faced.unionByName(outs)
    return (rows.groupBy(*INNINGS, "batter").agg(
        F.max("team_name").alias("team_name"),
        F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("runs"),
        F.count_if("__legal").alias("balls"),
        F.count_if("__four").alias("fours"),
        F.count_if("__six").alias("sixes"),
        (F.count("__ord") > 0).alias("out"),
        F.min_by("__kind", "__ord").alias("dismissal_kind"))
        .select(*INNINGS, "team_name", "batter", "runs", "balls", "fours", "sixes", "out",
                "dismissal_kind"))


def bowling_scorecard(balls: DataFrame) -> DataFrame:
    """Legal balls, runs conceded, credited wickets and dot balls per bowler and innings."""
    return (balls.groupBy(*INNINGS, "bowler").agg(
        F.count_if(is_legal()).alias("legal_balls"),
        F.sum(conceded()).cast("long").alias("runs_conceded"),
        F.sum(credited_wickets()).cast("long").alias("wickets"),
        F.count_if(F.col("total") == 0).alias("dots")))


def fall_of_wickets(balls: DataFrame) -> DataFrame:
    """Score at each fall of wicket: cumulative innings runs up to that ball."""
    w = Window.partitionBy(*INNINGS).orderBy(*_ball_order())
    scored = balls.withColumn(
        "score", F.sum(F.coalesce(F.col("total"), F.lit(0)))
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    wk = scored.select(*INNINGS, "over", "ball_no", "over_pos", "score",
                       F.posexplode("wickets").alias("__wpos", "__w"))
    ww = Window.partitionBy(*INNINGS).orderBy(*_ball_order(), "__wpos")
    return wk.select(*INNINGS, F.row_number().over(ww).alias("wicket_no"),
                     F.col("score").cast("long").alias("score"), "over", "ball_no",
                     F.col("__w.player_out").alias("player_out"),
                     F.col("__w.kind").alias("kind"))


def batting_partnerships(balls: DataFrame) -> DataFrame:
    """Runs and balls of each unbroken pair at the crease (gaps and islands)."""
    w = Window.partitionBy(*INNINGS).orderBy(*_ball_order())
    pair = balls.select(*INNINGS, "over", "ball_no", "over_pos", "total",
                        F.least("batter", "non_striker").alias("batter_1"),
                        F.greatest("batter", "non_striker").alias("batter_2"))
    prev = F.lag(F.struct("batter_1", "batter_2")).over(w)
    flagged = pair.withColumn("__new", F.when(prev.isNull() | (prev != F.struct("batter_1", "batter_2")), 1)
                                        .otherwise(0))
    numbered = flagged.withColumn(
        "partnership_no", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow)).cast("int"))
    return (numbered.groupBy(*INNINGS, "partnership_no").agg(
        F.first("batter_1").alias("batter_1"), F.first("batter_2").alias("batter_2"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("runs"),
        F.count(F.lit(1)).alias("balls"))
        .select(*INNINGS, "partnership_no", "batter_1", "batter_2", "runs", "balls"))


def cumulative_score_by_over(balls: DataFrame) -> DataFrame:
    """Runs in each over and the running score and wickets at its end."""
    per_over = balls.groupBy(*INNINGS, "over").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("over_runs"),
        F.sum(F.coalesce(F.array_size("wickets"), F.lit(0))).cast("long").alias("__w"))
    w = (Window.partitionBy(*INNINGS).orderBy(F.col("over").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_over.select(*INNINGS, "over", "over_runs",
                           F.sum("over_runs").over(w).cast("long").alias("score"),
                           F.sum("__w").over(w).cast("long").alias("wickets"))


def legal_ball_counts(deliveries: DataFrame) -> DataFrame:
    """True balls per match and team, undoing the fan-out of extras and wickets."""
    ball = deliveries.groupBy("match_id", "team_name", "innings_no", "over", "ball_no").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(F.col("extra_type").isin("wides", "noballs")).alias("__illegal"))
    return ball.groupBy("match_id", "team_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("__illegal") == 0).alias("legal_balls"),
        F.sum("__rows").cast("long").alias("fanned_rows"))


def innings_totals(balls: DataFrame) -> DataFrame:
    """Per (match, innings): batting team, runs and wickets (retired hurt excluded)."""
    return balls.groupBy(*INNINGS).agg(
        F.max("team_name").alias("team"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
        F.sum(F.coalesce(F.array_size(F.filter("wickets", lambda w: ~F.coalesce(
            w["kind"] == "retired hurt", F.lit(False)))), F.lit(0))).cast("long").alias("wickets"))


def match_margins(matches: DataFrame, totals: DataFrame) -> DataFrame:
    """Winning margin of each decided match: by runs when the winner batted
    first, by wickets (10 minus wickets fallen) when it batted second.

    ``totals`` comes from :func:`innings_totals`."""
    first = totals.where("innings_no = 1").select("match_id", F.col("team").alias("t1"),
                                             F.col("total").alias("r1"))
    second = totals.where("innings_no = 2").select("match_id", F.col("team").alias("t2"),
                                              F.col("total").alias("r2"),
                                              F.col("wickets").alias("w2"))
    decided = matches.where(F.col("match_result") == "Result Declared").select(
        F.col("match_number").alias("match_id"), "winner")
    j = decided.join(first, "match_id").join(second, "match_id")
    return (j.select("match_id", "winner",
                     F.when(F.col("winner") == F.col("t1"), F.lit("runs"))
                      .when(F.col("winner") == F.col("t2"), F.lit("wickets")).alias("margin_type"),
                     F.when(F.col("winner") == F.col("t1"), F.col("r1") - F.col("r2"))
                      .when(F.col("winner") == F.col("t2"), F.lit(10) - F.col("w2"))
                      .cast("int").alias("margin"))
             .where(F.col("margin_type").isNotNull()))


def innings_outline(match: DataFrame) -> DataFrame:
    """One row per innings of the given numbered raw row(s): team, overs, deliveries."""
    return match.select("match_number", F.posexplode("innings").alias("__p", "__i")).select(
        "match_number", (F.col("__p") + 1).alias("innings_no"),
        F.col("__i.team").alias("team"),
        F.coalesce(F.array_size("__i.overs"), F.lit(0)).alias("overs"),
        F.coalesce(F.aggregate(F.col("__i.overs"), F.lit(0),
                               lambda acc, o: acc + F.coalesce(F.array_size(o["deliveries"]), F.lit(0))),
                   F.lit(0)).alias("deliveries"))
