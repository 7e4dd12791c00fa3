"""Repair rules that arrive after the match table has been stored.

The clean match table is stored in parts, one per season label, with the venue
and city that each document gave. New rules are applied to those, so the result
is that of applying all rules from the start. Only seasons in which a venue or
city changes are written again; the files of all others stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasekit.functions.text import null_if_token
from creasekit.plans import clean, venues
from creasekit.schemas import ddl
from creasekit.sources.current import part_name, publish, snapshot, write_parts

TABLE = "clean_match_details"
_GIVEN = {"given_venue": "venue", "given_city": "city"}


def store_matches(raw: DataFrame, rules: list[venues.Rule], root: str) -> None:
    """Build the clean match table and make it current under ``root``, by season."""
    numbered = clean.number_raw(raw, clean.MATCH_SOURCE, clean.match_numbers(raw))
    given = numbered.select("match_number", F.col("info.venue").alias("given_venue"), null_if_token(F.col("info.city")).alias("given_city"))
    matches = clean.match_details(numbered, rules).join(given, "match_number")
    publish(raw.sparkSession, root, {TABLE: write_parts(matches, "season", f"{root}/data/{uuid.uuid4().hex}")})


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(f"{ddl(TABLE)}, given_venue string, given_city string").parquet(*folders)


def correct_matches(spark: SparkSession, rules: list[venues.Rule], root: str) -> DataFrame:
    """Apply ``rules`` to the stored matches; per season, its matches and how many were corrected."""
    parts = snapshot(spark, root)[TABLE]

    def repaired(matches: DataFrame) -> DataFrame:
        fixed = matches.withColumns({f"new_{name}": F.col(given) for given, name in _GIVEN.items()})
        return venues.apply_repair(fixed, venues.repair_steps(rules), "new_venue", "new_city")

    if not parts:
        return spark.createDataFrame([], "season string, matches long, corrected long")
    differs = ~(F.col("venue").eqNullSafe(F.col("new_venue")) & F.col("city").eqNullSafe(F.col("new_city")))
    # One row per season.
    counts = repaired(_read(spark, list(parts.values()))).groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(differs).alias("corrected")).collect()
    outdated = [part_name(row.season) for row in counts if row.corrected]
    if outdated:
        rows = repaired(_read(spark, [parts[part] for part in outdated]))
        rows = rows.withColumns({name: F.col(f"new_{name}") for name in _GIVEN.values()}).drop("new_venue", "new_city")
        publish(spark, root, {TABLE: parts | write_parts(rows, "season", f"{root}/data/{uuid.uuid4().hex}")})
    return spark.createDataFrame(counts, "season string, matches long, corrected long")
