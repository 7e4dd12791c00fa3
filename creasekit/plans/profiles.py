"""Profiles of the raw layer and the dimensions: data-quality and history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasekit.functions.text import first_date, null_if_token
from creasekit.operators.similarity import similar_pairs
from creasekit.plans import venues
from creasekit.schemas import LINEAGE_COLUMNS


def document_meta(raw: DataFrame) -> DataFrame:
    """The document header of every raw record."""
    return raw.select("meta.data_version", "meta.created", "meta.revision",
                      "stg_file_name", "stg_file_row_number")


def latest_revision_per_match(raw: DataFrame) -> DataFrame:
    """The current version of each record, with the number of versions and copies."""
    rank = F.struct(F.col("meta.revision"), F.col("stg_modified_ts"), F.col("stg_file_hashkey"))
    per_version = raw.groupBy("stg_file_name", "stg_file_row_number", "stg_file_hashkey").agg(
        F.max_by(F.struct(F.col("meta.revision").alias("revision"), "stg_modified_ts"), rank).alias("__v"),
        F.max(rank).alias("__rank"), F.count(F.lit(1)).alias("__copies"))
    return per_version.groupBy("stg_file_name", "stg_file_row_number").agg(
        F.max_by(F.struct(F.col("__v.revision").alias("revision"), F.col("__v.stg_modified_ts").alias("ts"),
                          F.col("stg_file_hashkey").alias("hash")), "__rank").alias("__best"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("__copies").cast("long").alias("copies")).select(
        "stg_file_name", "stg_file_row_number", F.col("__best.revision").alias("revision"),
        F.col("__best.ts").alias("stg_modified_ts"), F.col("__best.hash").alias("stg_file_hashkey"),
        "versions", "copies")


def duplicate_raw_records(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in all seven columns, with the group size.

    Rows are grouped on their lineage and a SHA-256 of the full document, so
    nested values are compared in full without grouping on maps.
    """
    content = F.sha2(F.to_json(F.struct("meta", "info", "innings")), 256)
    return (raw.groupBy(*LINEAGE_COLUMNS, content.alias("__content"))
               .agg(F.count(F.lit(1)).alias("copies"))
               .where(F.col("copies") > 1)
               .select(*LINEAGE_COLUMNS, "copies"))


def late_arriving_files(raw: DataFrame, lag_days: int = 365) -> DataFrame:
    """Raw rows loaded more than ``lag_days`` days after the match day."""
    r = raw.select("stg_file_name", "stg_file_row_number",
                   first_date(F.col("info.dates")).alias("match_date"), "stg_modified_ts")
    lag = F.datediff(F.to_date("stg_modified_ts"), F.col("match_date"))
    return (r.withColumn("lag_days", lag.cast("int"))
             .where(F.col("match_date").isNotNull() & (F.col("lag_days") > lag_days)))


def optional_path_profile(raw: DataFrame) -> DataFrame:
    """Per season: rows lacking optional fields or holding several values."""
    i = "info."
    has_ball = F.exists(F.col("innings"), lambda inn: F.exists(
        inn["overs"], lambda o: F.coalesce(F.array_size(o["deliveries"]), F.lit(0)) > 0))
    no_balls = ~F.coalesce(has_ball, F.lit(False))
    return raw.groupBy(F.col(i + "season").alias("season")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.coalesce(F.array_size(i + "officials.tv_umpires"), F.lit(0)) == 0).alias("no_tv_umpire"),
        F.count_if(null_if_token(F.col(i + "city")).isNull()).alias("no_city"),
        F.count_if(F.coalesce(F.array_size(i + "officials.umpires"), F.lit(0)) < 2).alias("one_umpire"),
        F.count_if(F.coalesce(F.array_size(i + "officials.match_referees"), F.lit(0)) > 1).alias("many_referees"),
        F.count_if(no_balls).alias("no_deliveries"),
        F.count_if(F.col(i + "outcome.winner").isNull()).alias("no_winner"))


def venue_profile(raw: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct venue and city pairs with their match counts, before and after repair."""
    before = raw.groupBy(F.col("info.venue").alias("venue"), F.col("info.city").alias("city")).agg(
        F.count(F.lit(1)).alias("matches")).select(F.lit("raw").alias("stage"), "venue", "city", "matches")
    after = matches.groupBy("venue", "city").agg(F.count(F.lit(1)).alias("matches")).select(
        F.lit("clean").alias("stage"), "venue", "city", "matches")
    return before.unionByName(after)


def venue_rule_audit(raw: DataFrame, rules: list[venues.Rule]) -> DataFrame:
    """Rows changed by each repair step, in the order the steps run."""
    m = raw.select(F.col("info.venue").alias("venue"), null_if_token(F.col("info.city")).alias("city"))
    out = venues.count_step_changes(m, venues.repair_steps(rules))
    return out.select(F.col("step_no").cast("int"), F.col("step").cast("string"),
                      F.col("rows_changed").cast("long"))


def player_season_appearances(rosters: DataFrame) -> DataFrame:
    """Matches per player, team and season from the rosters."""
    per_match = rosters.select("player_name", "team", "season", "match_number").distinct()
    return per_match.groupBy("player_name", "team", "season").agg(F.count(F.lit(1)).alias("matches"))


def player_team_moves(player_dim: DataFrame) -> DataFrame:
    """Seasons in which a player's set of teams differs from their previous season."""
    sets = player_dim.groupBy("player_name", "season_name").agg(
        F.array_sort(F.collect_set("team_name")).alias("to_teams"))
    w = Window.partitionBy("player_name").orderBy(F.col("season_name").asc_nulls_last())
    h = sets.select("player_name", "season_name", "to_teams",
                    F.lag("season_name").over(w).alias("previous_season"),
                    F.lag("to_teams").over(w).alias("from_teams"))
    return (h.where(F.col("previous_season").isNotNull() & (F.col("from_teams") != F.col("to_teams")))
             .select("player_name", "season_name", "previous_season", "from_teams", "to_teams"))


def team_name_variant_pairs(team_dim: DataFrame, max_distance: int = 2) -> DataFrame:
    """Team names that are probably spellings of one team (edit distance after
    lower-casing and removing spaces)."""
    names = team_dim.where(F.col("team_name") != "NA")
    norm = F.regexp_replace(F.lower(F.col("team_name")), " ", "")
    return similar_pairs(names, "team_name", norm, max_distance).select(
        "name_1", "name_2", F.col("distance").cast("int"))


def matches_by_weekday(match_fact: DataFrame, date_dim: DataFrame, season_dim: DataFrame) -> DataFrame:
    """Matches per season and weekday via the calendar dimension."""
    j = (match_fact.select("date_id", "season_id")
         .join(date_dim.select("date_id", "dayofweekname", "isweekend"), "date_id")
         .join(season_dim, "season_id"))
    return j.groupBy("season", "dayofweekname", "isweekend").agg(F.count(F.lit(1)).alias("matches"))
