"""Net run rates of teams, from balls that are stored by season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.functions.text import has_key
from creasekit.plans import seasons
from creasekit.plans.clean import flat
from creasekit.sources.current import part_name, write_parts

#: Balls of an innings in which the whole side was out, however few it faced.
FULL_INNINGS = 120
ALL_OUT = 10
BALLS = ("stg_file_name string, stg_file_row_number long, season string, innings_no int, team string, opponent string, "
         "runs int, legal boolean, wickets int")


def innings_balls(raw: DataFrame) -> DataFrame:
    """Balls of the first two innings of all decided or tied current matches.

    Counts innings of the match's two teams only. One without balls gives a row without runs.
    """
    cur = seasons.current(raw, "season", "teams", "outcome.winner", "outcome.result", innings=True)
    cur = cur.where(F.col("outcome_winner").isNotNull() | (F.col("outcome_result") == "tie"))
    one, two = F.get("teams", F.lit(0)), F.get("teams", F.lit(1))
    innings = cur.select(*seasons.DOC, "season", one.alias("one"), two.alias("two"),
                         F.posexplode(F.slice("innings", 1, 2)).alias("at", "i"))
    innings = innings.where((F.col("i.team") == F.col("one")) | (F.col("i.team") == F.col("two")))
    other = F.when(F.col("i.team") == F.col("one"), F.col("two")).otherwise(F.col("one"))
    balls = innings.select(*seasons.DOC, "season", (F.col("at") + 1).alias("innings_no"), F.col("i.team").alias("team"),
                           other.alias("opponent"), F.explode_outer(flat(F.transform("i.overs", lambda o: o["deliveries"]))).alias("b"))
    out = F.filter("b.wickets", lambda w: ~w["kind"].eqNullSafe("retired hurt"))
    return balls.select(*seasons.DOC, "season", "innings_no", "team", "opponent", F.col("b.runs.total").alias("runs"),
                        (F.col("b").isNotNull() & ~has_key(F.col("b.extras"), "wides") & ~has_key(F.col("b.extras"), "noballs")).alias("legal"),
                        F.coalesce(F.array_size(out), F.lit(0)).alias("wickets"))


def store_balls(raw: DataFrame, folder: str) -> dict[str, str]:
    """Write the balls to a folder per season under the new ``folder``."""
    return write_parts(innings_balls(raw), "season", folder)


def read_balls(spark, parts: dict[str, str], *only: str | None) -> DataFrame:
    """Stored balls of all seasons, or of some; the files of others aren't opened."""
    wanted = [parts[part_name(season)] for season in only] if only else list(parts.values())
    return spark.read.schema(BALLS).parquet(*wanted) if wanted else spark.createDataFrame([], BALLS)


def net_run_rates(balls: DataFrame) -> DataFrame:
    """Runs and balls for and against every team and season, and the difference of the rates per over."""
    innings = balls.groupBy(*seasons.DOC, "season", "innings_no", "team", "opponent").agg(
        F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"),
        F.when(F.sum("wickets") >= ALL_OUT, FULL_INNINGS).otherwise(F.count_if("legal")).alias("balls"))
    none = F.lit(0).cast("long")
    sides = F.array(F.struct(F.col("team"), F.col("runs").alias("runs_for"), F.col("balls").alias("balls_for"),
                             none.alias("runs_against"), none.alias("balls_against")),
                    F.struct(F.col("opponent").alias("team"), none.alias("runs_for"), none.alias("balls_for"),
                             F.col("runs").alias("runs_against"), F.col("balls").alias("balls_against")))
    sums = (innings.select("season", F.explode(sides).alias("s")).select("season", "s.*").where("team is not null")
            .groupBy("season", "team").agg(*[F.sum(c).alias(c) for c in ("runs_for", "balls_for", "runs_against", "balls_against")]))
    return sums.withColumn("net_run_rate", F.try_divide(6 * F.col("runs_for"), "balls_for")
                           - F.try_divide(6 * F.col("runs_against"), "balls_against"))
