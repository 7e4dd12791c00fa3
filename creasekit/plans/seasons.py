"""Season and career reports over the current version of each match document.

Every report starts from :func:`current` (the latest revision of each raw
record) and, where it needs balls, :func:`current_balls`. All aggregations
are grouped with map-side partial aggregation, so a prolific player or a
crowded season is reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasekit.functions.text import first_date, has_key, match_result, null_if_token
from creasekit.plans import clean, venues
from creasekit.plans.scorecards import NOT_BOWLER_WICKETS, conceded, credited_wickets, is_legal

DOC = ["stg_file_name", "stg_file_row_number"]


def current(raw: DataFrame, *fields: str, innings: bool = False) -> DataFrame:
    """Current documents with the named ``info`` paths as top-level columns.

    ``fields`` are dotted paths under ``info`` (``outcome.winner`` becomes the
    column ``outcome_winner``).
    """
    payload: list[Column] = [F.col(f"info.{f}").alias(f.replace(".", "_")) for f in fields]
    return clean.current_documents(raw, payload + [F.col("innings")] * innings)


def current_balls(raw: DataFrame, *fields: str) -> DataFrame:
    """Every ball of the current documents once, with the named ``info`` fields."""
    keep = DOC + [f.replace(".", "_") for f in fields]
    return clean.explode_balls(current(raw, *fields, innings=True), keep)


def season_points_table(raw: DataFrame) -> DataFrame:
    """Played, won, lost, tied and no-result per season and team."""
    cur = current(raw, "season", "teams", "outcome.winner", "outcome.result")
    t = cur.select("season", "outcome_winner", "outcome_result",
                   F.explode(F.array_distinct("teams")).alias("team"))
    won = F.col("outcome_winner") == F.col("team")
    no_winner = F.col("outcome_winner").isNull()
    return t.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(won).alias("won"),
        F.count_if(~no_winner & ~won).alias("lost"),
        F.count_if(F.col("outcome_result") == "tie").alias("tied"),
        F.count_if(no_winner & ~F.coalesce(F.col("outcome_result") == "tie", F.lit(False)))
         .alias("no_result"))


def season_batting_leaders(raw: DataFrame) -> DataFrame:
    """Runs, balls, boundaries and innings per season and batter."""
    b = current_balls(raw, "season")
    per_innings = b.groupBy("season", "batter", *DOC, "innings_no").agg(
        F.sum("runs").alias("runs"),
        F.count_if(~has_key(F.col("extras_map"), "wides")).alias("balls"),
        F.count_if(F.col("runs") == 4).alias("fours"),
        F.count_if(F.col("runs") == 6).alias("sixes"))
    return per_innings.groupBy("season", "batter").agg(
        F.sum("runs").cast("long").alias("runs"),
        F.sum("balls").cast("long").alias("balls"),
        F.sum("fours").cast("long").alias("fours"),
        F.sum("sixes").cast("long").alias("sixes"),
        F.count(F.lit(1)).alias("innings"))


def season_bowling_leaders(raw: DataFrame) -> DataFrame:
    """Credited wickets, legal balls and runs conceded per season and bowler."""
    b = current_balls(raw, "season")
    return b.groupBy("season", "bowler").agg(
        F.sum(credited_wickets()).cast("long").alias("wickets"),
        F.count_if(is_legal()).alias("legal_balls"),
        F.sum(conceded()).cast("long").alias("runs_conceded"))


def ranked_top(df: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows with a greater ``value``) is at most ``k``.

    A distributed top-k (each task keeps its best k) gives the k-th largest
    value; every row at or above it is kept, so ties at the cut survive, and
    only those rows meet in the final ranking window.
    """
    cut = df.select(value).orderBy(F.col(value).desc_nulls_last()).limit(k).agg(F.min(value))
    kept = df.where(F.col(value) >= cut.scalar())
    return kept.withColumn(rank_name, F.rank().over(Window.orderBy(F.col(value).desc())))


def top_career_run_scorers(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest career run scorers, ties at the cut included."""
    b = current_balls(raw)
    career = b.groupBy("batter").agg(F.sum("runs").cast("long").alias("runs"))
    return ranked_top(career, "runs", k).withColumn("rank", F.col("rank").cast("int"))


def first_innings_totals(raw: DataFrame, *fields: str) -> DataFrame:
    """Total of innings 1 of each current document that has balls in it."""
    b = current_balls(raw, *fields).where(F.col("innings_no") == 1)
    keep = [f.replace(".", "_") for f in fields]
    return b.groupBy(*DOC, *keep).agg(F.sum("total").cast("long").alias("total"))


def venue_first_innings_average(raw: DataFrame, rules: list[venues.Rule]) -> DataFrame:
    """Number, mean and best of first-innings totals per repaired venue."""
    t = first_innings_totals(raw, "venue", "city")
    t = t.withColumn("city", null_if_token(F.col("city")))
    t = venues.apply_repair(t, venues.repair_steps(rules))
    return t.groupBy("venue").agg(
        F.count(F.lit(1)).alias("innings"),
        F.avg("total").alias("avg_first_innings"),
        F.max("total").alias("max_first_innings"))


def toss_decision_effect(raw: DataFrame) -> DataFrame:
    """How often the toss winner wins, per season and toss decision."""
    cur = current(raw, "season", "toss.winner", "toss.decision", "outcome.winner")
    c = cur.where(F.col("outcome_winner").isNotNull())
    agg = c.groupBy("season", F.lower("toss_decision").alias("decision")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("outcome_winner") == F.col("toss_winner")).alias("toss_winner_won"))
    return agg.withColumn("win_share", F.col("toss_winner_won") / F.col("matches"))


def head_to_head_record(raw: DataFrame) -> DataFrame:
    """Matches and wins between each unordered pair of teams."""
    cur = current(raw, "teams", "outcome.winner")
    a, b = F.get(F.col("teams"), 0), F.get(F.col("teams"), 1)
    p = cur.select(F.least(a, b).alias("team_1"), F.greatest(a, b).alias("team_2"),
                   "outcome_winner").where(F.col("team_1") < F.col("team_2"))
    return p.groupBy("team_1", "team_2").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("outcome_winner") == F.col("team_1")).alias("team_1_wins"),
        F.count_if(F.col("outcome_winner") == F.col("team_2")).alias("team_2_wins"),
        F.count_if(F.col("outcome_winner").isNull()).alias("no_decision"))


def phase(over: Column) -> Column:
    """Powerplay (overs 0-5), middle (6-14) or death (15 on), by zero-based over."""
    return (F.when(over <= 5, F.lit("powerplay")).when(over <= 14, F.lit("middle"))
             .when(over >= 15, F.lit("death")))


def phase_run_rates(raw: DataFrame) -> DataFrame:
    """Runs per over by phase, season and batting team, in innings 1 and 2."""
    b = current_balls(raw, "season").where(F.col("innings_no") <= 2)
    agg = b.groupBy("season", F.col("team_name").alias("team"), phase(F.col("over")).alias("phase")).agg(
        F.sum("total").cast("long").alias("runs"),
        F.count_if(is_legal()).alias("legal_balls"))
    return agg.withColumn("run_rate", F.when(F.col("legal_balls") > 0,
                                             F.lit(6.0) * F.col("runs") / F.col("legal_balls")))


def batter_strike_rates(raw: DataFrame, min_balls: int = 100) -> DataFrame:
    """Career strike rate of batters with at least ``min_balls`` balls faced."""
    b = current_balls(raw)
    agg = b.groupBy("batter").agg(
        F.sum("runs").cast("long").alias("runs"),
        F.count_if(~has_key(F.col("extras_map"), "wides")).alias("balls"))
    return (agg.where(F.col("balls") >= min_balls)
               .withColumn("strike_rate", F.lit(100.0) * F.col("runs") / F.col("balls")))


def bowler_economy_rates(raw: DataFrame, min_balls: int = 120) -> DataFrame:
    """Career economy of bowlers with at least ``min_balls`` legal balls."""
    b = current_balls(raw)
    agg = b.groupBy("bowler").agg(
        F.count_if(is_legal()).alias("legal_balls"),
        F.sum(conceded()).cast("long").alias("runs_conceded"))
    return (agg.where(F.col("legal_balls") >= min_balls)
               .withColumn("economy", F.lit(6.0) * F.col("runs_conceded") / F.col("legal_balls")))


def highest_innings_totals(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest totals of innings 1 and 2, ties at the cut included."""
    b = current_balls(raw).where(F.col("innings_no") <= 2)
    t = b.groupBy(*DOC, "innings_no").agg(F.max("team_name").alias("team"),
                                          F.sum("total").cast("long").alias("total"))
    return (ranked_top(t, "total", k).withColumn("rank", F.col("rank").cast("int"))
            .select(*DOC, "innings_no", "team", "total", "rank"))


def result_type_by_season(raw: DataFrame) -> DataFrame:
    cur = current(raw, "season", "outcome.winner", "outcome.result")
    return (cur.select("season", match_result(F.col("outcome_winner"), F.col("outcome_result"))
                       .alias("match_result"))
               .groupBy("season", "match_result").agg(F.count(F.lit(1)).alias("matches")))


def umpire_workload(raw: DataFrame) -> DataFrame:
    """Matches per on-field umpire and season (an umpire counts once per match)."""
    cur = current(raw, "season", "officials.umpires")
    u = cur.select("season", F.explode(F.array_distinct("officials_umpires")).alias("umpire"))
    return u.groupBy("season", "umpire").agg(F.count(F.lit(1)).alias("matches"))


def extras_breakdown(raw: DataFrame) -> DataFrame:
    """Deliveries and runs per extra kind and season."""
    b = current_balls(raw, "season")
    e = b.select("season", F.explode("extras_map").alias("extra_type", "__runs"))
    return e.groupBy("season", "extra_type").agg(F.count(F.lit(1)).alias("balls"),
                                                 F.sum("__runs").cast("long").alias("runs"))


def dismissal_kinds(raw: DataFrame) -> DataFrame:
    """Wicket entries per dismissal kind and season."""
    b = current_balls(raw, "season")
    w = b.select("season", F.explode("wickets").alias("__w")).select("season", F.col("__w.kind").alias("kind"))
    return w.groupBy("season", "kind").agg(F.count(F.lit(1)).alias("wickets"))


def season_fielding_leaders(raw: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs per season and fielder.

    A bowler who catches the ball off their own bowling has a catch. Several
    fielders may share a run-out, and each gets one; a fielder named twice for
    one wicket counts once.
    """
    b = current_balls(raw, "season")
    w = b.select("season", "bowler", F.explode("wickets").alias("__w"))
    kind = F.col("__w.kind")
    players = (F.when(kind == "caught and bowled", F.array("bowler"))
                .when(kind.isin("caught", "stumped", "run out"), F.col("__w.fielders.name")))
    f = w.select("season", kind.alias("kind"),
                 F.explode(F.array_distinct(F.array_compact(players))).alias("player_name"))
    return f.groupBy("season", "player_name").agg(
        F.count_if(F.col("kind").isin("caught", "caught and bowled")).alias("catches"),
        F.count_if(F.col("kind") == "stumped").alias("stumpings"),
        F.count_if(F.col("kind") == "run out").alias("run_outs"))


def batter_recent_form(raw: DataFrame, innings: int = 10) -> DataFrame:
    """Average runs over a batter's latest ``innings`` innings, after each of them.

    Runs are summed per innings before the shuffle by batter, so a window holds
    one short row for each innings of a career.
    """
    b = current_balls(raw, "dates", "event.match_number")
    scores = (b.where(F.col("batter").isNotNull())
               .groupBy(*DOC, "innings_no", "batter", first_date(F.col("dates")).alias("match_date"),
                        "event_match_number")
               .agg(F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("runs")))
    career = Window.partitionBy("batter").orderBy(
        F.col("match_date").asc_nulls_last(), F.col("event_match_number").asc_nulls_last(), *DOC, "innings_no")
    return scores.select(
        *DOC, F.col("innings_no").cast("int").alias("innings_no"), "batter", "match_date", "runs",
        F.row_number().over(career).cast("long").alias("career_innings"),
        F.avg("runs").over(career.rowsBetween(1 - innings, Window.currentRow)).alias("form"))


def runs_rollup_season_team(raw: DataFrame) -> DataFrame:
    """Runs by season and batting team with season subtotals and a grand total.

    ``level`` (2 detail, 1 season, 0 total) tells a subtotal from a NULL key.
    """
    b = current_balls(raw, "season")
    r = b.rollup("season", F.col("team_name").alias("team")).agg(
        F.sum("total").cast("long").alias("runs"), F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 0, 2).when(F.col("__g") == 1, 1).otherwise(0)
    return r.select("season", "team", level.cast("int").alias("level"), "runs")


def bowler_batter_matchups(raw: DataFrame) -> DataFrame:
    """Balls, runs and credited dismissals for every bowler and batter who met."""
    b = current_balls(raw)
    dismissed = F.coalesce(F.array_size(F.filter("wickets", lambda w: (w["player_out"] == F.col("batter"))
                                           & ~F.coalesce(w["kind"].isin(*NOT_BOWLER_WICKETS),
                                                         F.lit(False)))), F.lit(0))
    return b.groupBy("bowler", "batter").agg(
        F.count_if(~has_key(F.col("extras_map"), "wides")).alias("balls"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum(dismissed).cast("long").alias("dismissals"))


def approx_distinct_players_by_season(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct player names per season (HyperLogLog++, ``rsd`` error)."""
    p = raw.select(F.col("info.season").alias("season"),
                   F.explode(clean.flat(F.map_values("info.players"))).alias("player"))
    return p.groupBy("season").agg(F.approx_count_distinct("player", rsd).alias("players"))


def approx_innings_total_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated quartiles and 90th percentile of first-innings totals per season."""
    t = first_innings_totals(raw, "season")
    q = F.percentile_approx("total", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (t.groupBy("season").agg(q.alias("__q"))
             .select("season", *[F.col("__q")[i].cast("long").alias(n)
                                 for i, n in enumerate(("p25", "p50", "p75", "p90"))]))
