"""Do the scores, line-ups and results in the match documents agree with each other?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasekit.plans.seasons import current

MAX_WICKETS = 10


def _total(numbers: Column) -> Column:
    """Sum of an array of numbers; NULL elements and a NULL array add nothing."""
    return F.aggregate(F.coalesce(numbers, F.array().cast("array<int>")), F.lit(0).cast("long"),
                       lambda s, x: s + F.coalesce(x, F.lit(0)))


def _balls(innings: Column) -> Column:
    return F.flatten(F.filter(innings["overs"]["deliveries"], lambda balls: balls.isNotNull()))


def _count(balls: Column, test) -> Column:
    return F.coalesce(F.array_size(F.filter(balls, test)), F.lit(0))


def _checked_and_failed(balls: Column, holds) -> tuple[Column, Column]:
    return _count(balls, lambda b: holds(b).isNotNull()), _count(balls, lambda b: ~holds(b))


def _lists(players: Column, name: Column) -> Column:
    return F.coalesce(F.array_contains(players, name), F.lit(False))


def scorekeeping_audit(raw: DataFrame) -> DataFrame:
    """Cases checked and failed per season and rule, over the current documents.

    * ``ball_total``: the runs of a ball are those of the batter plus the extras.
    * ``ball_extras``: the extras of a ball are the sum of its kinds of extras.
    * ``batter_listed``, ``bowler_listed``: the line-ups list the batter under the
      batting team and the bowler under another one.
    * ``ten_wickets``: no innings has more than ten wickets, apart from batters who
      retired hurt.
    * ``winner_scored_more``: of the first two innings, the winner's has more runs.

    Balls with a NULL in what a rule compares are not cases of it. Balls are
    counted inside their innings, so one row per innings is aggregated.
    """
    docs = current(raw, "season", "players", "outcome.winner", innings=True)
    first, second = (F.get(F.col("innings"), i) for i in (0, 1))
    won_first, won_second = (F.coalesce(i["team"] == F.col("outcome_winner"), F.lit(False)) for i in (first, second))
    lead = _total(_balls(first)["runs"]["total"]) - _total(_balls(second)["runs"]["total"])
    decided = (F.array_size("innings") >= 2) & (won_first != won_second)
    rows = docs.select(
        "season", "players", decided.alias("decided"),
        F.when(decided, F.when(won_first, lead <= 0).otherwise(lead >= 0)).alias("upset"),
        F.posexplode_outer("innings").alias("pos", "inn"))
    rows = rows.withColumn("balls", _balls(F.col("inn"))).withColumn("team", F.col("inn.team"))

    others = F.flatten(F.map_values(F.map_filter(
        "players", lambda team, names: (team != F.col("team")) & names.isNotNull())))
    own = F.try_element_at("players", F.col("team"))
    # Each rule of a ball: NULL when the ball isn't a case, else whether it holds.
    holds = {
        "ball_total": lambda b: b["runs"]["total"] == b["runs"]["batter"] + b["runs"]["extras"],
        "ball_extras": lambda b: b["runs"]["extras"] == _total(F.map_values(b["extras"])),
        "batter_listed": lambda b: F.when(b["batter"].isNotNull() & F.col("team").isNotNull(), _lists(own, b["batter"])),
        "bowler_listed": lambda b: F.when(b["bowler"].isNotNull() & F.col("team").isNotNull(), _lists(others, b["bowler"])),
    }
    counts = {rule: _checked_and_failed(F.col("balls"), test) for rule, test in holds.items()}
    wickets = _total(F.transform("balls", lambda b: _count(
        b["wickets"], lambda w: ~w["kind"].eqNullSafe("retired hurt"))))
    counts["ten_wickets"] = (F.col("inn").isNotNull(), wickets > MAX_WICKETS)
    once = F.coalesce(F.col("pos"), F.lit(0)) == 0  # a document's own rule counts with its first innings
    counts["winner_scored_more"] = (once & F.col("decided"), once & F.col("upset"))

    sums = rows.groupBy("season").agg(*[
        F.struct(F.lit(rule).alias("rule"), *[F.coalesce(F.sum(n.cast("long")), F.lit(0)).alias(name)
                                              for name, n in zip(("checked", "failed"), pair)]).alias(rule)
        for rule, pair in counts.items()])
    return sums.select("season", F.inline(F.array(*counts)))
