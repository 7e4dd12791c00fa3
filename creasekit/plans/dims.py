"""The ten dimensions of the match star.

Each dimension is the distinct set of a natural value, numbered 1..N in byte
order of that value with :func:`creasekit.operators.keys.with_dense_key`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.functions.calendar import calendar_columns
from creasekit.operators.keys import with_dense_key
from creasekit.operators.lookup import sized
from creasekit.schemas import NATURAL_KEYS, PRIMARY_KEYS, VENUE_ATTRIBUTES

NA = "NA"


def _distinct_numbered(values: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Number the distinct ``values`` 1..N in ``order`` (NULLs last)."""
    return with_dense_key(values.distinct(), key, order).select(key, *values.columns)


# Dimensions over one text value of the clean matches: name -> (key, value
# column, source columns). Built together by :func:`value_dimensions`.
VALUE_DIMENSIONS = {
    "team_dim": ("team_id", "team_name", ("first_team", "second_team")),
    "season_dim": ("season_id", "season", ("season",)),
    "referee_dim": ("referee_id", "referee", ("match_referee",)),
    "tv_umpire_dim": ("tv_umpire_id", "tv_umpire", ("tv_umpire",)),
    "umpires_dim": ("umpire_id", "umpire", ("umpire1", "umpire2")),
    "match_type_dim": ("match_type_id", "match_type", ("match_type",)),
    "play_off_dim": ("play_off_id", "play_offs", ("play_offs",)),
}


def value_dimensions(matches: DataFrame) -> dict[str, DataFrame]:
    """All single-value dimensions from one pass over the matches.

    The distinct (dimension, value) pairs are numbered together in that order;
    less the first number of its dimension, a pair's number is its key.
    ``team_dim`` gets its ``NA`` member last.
    """
    pairs = [F.struct(F.lit(name).alias("dim"), F.col(c).alias("value"))
             for name, (_, _, cols) in VALUE_DIMENSIONS.items() for c in cols]
    distinct = (matches.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
                       .where(F.col("value").isNotNull()).distinct())
    numbered = sized(with_dense_key(distinct, "n", ["dim", "value"]))
    # One row per dimension.
    first = F.broadcast(numbered.groupBy("dim").agg(F.min("n").alias("first")))
    keyed = sized(numbered.join(first, "dim").select("dim", "value", (F.col("n") - F.col("first") + 1).alias("id")))
    out = {name: keyed.where(F.col("dim") == name).select(F.col("id").alias(key), F.col("value").alias(value))
           for name, (key, value, _) in VALUE_DIMENSIONS.items()}
    out["team_dim"] = _with_na_team(out["team_dim"])
    return out


def _with_na_team(dim: DataFrame) -> DataFrame:
    na = (dim.agg((F.coalesce(F.max("team_id"), F.lit(0)) + 1).alias("team_id"),
                  F.count_if(F.col("team_name") == NA).alias("__has"))
             .where(F.col("__has") == 0)
             .select("team_id", F.lit(NA).alias("team_name")))
    return dim.unionByName(na)


def venue_dim(matches: DataFrame) -> DataFrame:
    """Repaired (venue, city) pairs with the descriptive attributes left NULL."""
    v = (matches.select(F.col("venue").alias("venue_name"), "city")
                .where(F.col("venue_name").isNotNull()))
    dim = _distinct_numbered(v, "venue_id", ["venue_name", "city"])
    return dim.select("venue_id", "venue_name", "city",
                      *[F.lit(None).cast(t).alias(n) for n, t in VENUE_ATTRIBUTES])


def enrich_venues(dim: DataFrame, reference: DataFrame) -> DataFrame:
    """Fill the venue attributes from a reference table matched on name and city."""
    ref = reference.select(F.col("venue_name").alias("__v"), F.col("city").alias("__c"),
                           *[F.col(n).cast(t).alias(n) for n, t in VENUE_ATTRIBUTES])
    base = dim.select("venue_id", "venue_name", "city")
    cond = (F.col("venue_name") == F.col("__v")) & (F.col("city") == F.col("__c"))
    return (base.join(sized(ref), cond, "left")
                .select("venue_id", "venue_name", "city", *[n for n, _ in VENUE_ATTRIBUTES]))


def player_dim(rosters: DataFrame) -> DataFrame:
    """Distinct (player, team, season year as text), by player, team, season."""
    v = rosters.select("player_name", F.col("team").alias("team_name"),
                       F.col("season").cast("string").alias("season_name"))
    return _distinct_numbered(v, "player_id", ["player_name", "team_name", "season_name"])


def date_dim(matches: DataFrame, first=None, last=None) -> DataFrame:
    """Every day from the first to the last match date, inclusive.

    ``first`` and ``last`` (ISO text) override the bounds. ``date_id`` is the
    number of days after the first day plus one, so no numbering pass is needed.
    """
    bounds = matches.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    if first is not None:
        bounds = bounds.withColumn("lo", F.to_date(F.lit(first)))
    if last is not None:
        bounds = bounds.withColumn("hi", F.to_date(F.lit(last)))
    days = bounds.select("lo", F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.select((F.datediff("d", "lo") + 1).cast("long").alias("date_id"),
                       *calendar_columns(F.col("d")))


def all_dimensions(matches: DataFrame, rosters: DataFrame) -> dict[str, DataFrame]:
    """The ten dimensions by name."""
    return {**value_dimensions(matches), "player_dim": player_dim(rosters), "venue_dim": venue_dim(matches),
            "date_dim": date_dim(matches)}


def members(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Every member of the dimensions: ``dimension``, ``id`` and ``member``, its natural key as text."""
    return reduce(DataFrame.unionByName, [
        dimensions[name].select(F.lit(name).alias("dimension"), F.col(PRIMARY_KEYS[name]).alias("id"),
                                F.array(*[F.col(c).cast("string") for c in natural]).alias("member"))
        for name, natural in NATURAL_KEYS.items()])
