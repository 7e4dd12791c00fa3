"""Ratings of batters and bowlers that allow for the opponents they faced.

Every batter and every bowler has an effect on the runs off a ball. The effects
minimise the squared error over all balls plus a penalty on large effects, which
keeps players with few balls near the mean. That is a linear system with one
equation per player. Balls are summed by batter and bowler once. With the
batters eliminated, conjugate gradients solve for the bowlers: each step is two
joins with the sums, and only a few totals reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasekit.functions.text import has_key
from creasekit.plans import seasons
from creasekit.session import run_folder
from creasekit.sources.layers import write_table

#: Weight of the penalty: a player with this many balls is moved halfway to the mean.
PENALTY = 60.0
#: The residual, as a share of the first one, at which the effects count as exact.
PRECISION = 1e-24
STEPS = 200


def _side(pairs: DataFrame, player: str) -> DataFrame:
    """Each player's balls, runs above the mean, and weight in the system."""
    return pairs.groupBy(player).agg(F.sum("n").alias("balls"), F.sum("runs").alias("runs"), F.sum("above").alias("above")).withColumn(
        "weight", F.col("balls") + PENALTY)


def _across(pairs: DataFrame, values: DataFrame, source: str, target: str) -> DataFrame:
    """For each ``target`` player, the sum of ``value`` over the balls against each ``source`` player."""
    return pairs.join(values, source).groupBy(target).agg(F.sum(F.col("n") * F.col("value")).alias("total"))


def adjusted_ratings(raw: DataFrame) -> DataFrame:
    """Runs per ball of every batter and bowler, plain and against an average opponent.

    Counts balls of current documents that were no wides. Without balls, the result is empty.
    """
    spark = raw.sparkSession
    folder = run_folder(spark, "ratings")
    balls = seasons.current_balls(raw).where(
        F.col("batter").isNotNull() & F.col("bowler").isNotNull() & F.col("runs").isNotNull() & ~has_key(F.col("extras_map"), "wides"))
    pairs = write_table(balls.groupBy("batter", "bowler").agg(F.count(F.lit(1)).alias("n"), F.sum("runs").alias("runs")), folder, "pairs")
    mean = pairs.agg(F.sum("runs") / F.sum("n")).first()[0] or 0.0
    pairs = pairs.withColumn("above", F.col("runs") - mean * F.col("n"))
    batters = write_table(_side(pairs, "batter"), folder, "batters")
    bowlers = write_table(_side(pairs, "bowler"), folder, "bowlers")

    def through_batters(values: DataFrame) -> DataFrame:
        """What bowlers with these values share with each other through the batters they faced."""
        met = _across(pairs, values, "bowler", "batter").join(batters, "batter")
        return _across(pairs, met.select("batter", (F.col("total") / F.col("weight")).alias("value")), "batter", "bowler")

    own = batters.select("batter", (F.col("above") / F.col("weight")).alias("value"))
    state = bowlers.join(_across(pairs, own, "batter", "bowler"), "bowler").select(
        "bowler", "weight", F.lit(0.0).alias("effect"), (F.col("above") - F.col("total")).alias("left"))
    state = write_table(state.withColumn("way", F.col("left") / F.col("weight")), folder, "step-0")

    def total(table: DataFrame, value: Column) -> float:
        return table.agg(F.sum(value)).first()[0] or 0.0

    squares = F.col("left") * F.col("left") / F.col("weight")
    first = error = total(state, squares)
    for step in range(1, STEPS):
        if error <= PRECISION * first:
            break
        shared = through_batters(state.select("bowler", F.col("way").alias("value")))
        moved = write_table(state.join(shared, "bowler").withColumn("pull", F.col("weight") * F.col("way") - F.col("total")).drop("total"),
                            folder, f"pull-{step}")
        length = error / total(moved, F.col("way") * F.col("pull"))
        moved = moved.withColumns({"effect": F.col("effect") + length * F.col("way"), "left": F.col("left") - length * F.col("pull")})
        before, error = error, total(moved, squares)
        state = write_table(moved.withColumn("way", F.col("left") / F.col("weight") + error / before * F.col("way")).drop("pull"),
                            folder, f"step-{step}")

    against = _across(pairs, state.select("bowler", F.col("effect").alias("value")), "bowler", "batter")
    batting = batters.join(against, "batter").withColumn("effect", (F.col("above") - F.col("total")) / F.col("weight"))
    bowling = bowlers.join(state.select("bowler", "effect"), "bowler")

    def shown(table: DataFrame, player: str, discipline: str) -> DataFrame:
        return table.select(F.col(player).alias("player_name"), F.lit(discipline).alias("discipline"), "balls",
                            (F.col("runs") / F.col("balls")).alias("runs_per_ball"), (F.col("effect") + mean).alias("adjusted"))

    return shown(batting, "batter", "batting").union(shown(bowling, "bowler", "bowling"))
