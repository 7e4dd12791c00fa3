"""One function per job: ``job(spark, data_dir, ...) -> DataFrame``.

``data_dir`` is a folder holding the project's tables as Parquet
(``match_docs``, ``league_docs``, ``landing_files``, ``venue_ref``, ``venue_rules``). Jobs that
write files put them in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from creasekit.operators import lasting_keys, quality
from creasekit.operators.lookup import sized
from creasekit.plans import (adjusted_ratings, clean, corrections, dims, incremental, models, path_inventory, profiles,
                             ratings, rebuild, refresh, run_rates, scorecards, scorekeeping, seasons, stored_venues,
                             venue_aliases, venues)
from creasekit.plans.star import Star, StarTables
from creasekit.schemas import FACT_LIMITS, FOREIGN_KEYS, PRIMARY_KEYS, RAW, REQUIRED_COLUMNS, TABLE_COLUMNS
from creasekit.session import run_folder
from creasekit.sources import csv_import, current, landing, resumable, tables
from creasekit.sources.layers import append_table, read_batches, write_table
from creasekit.streaming import landing_stream


log = logging.getLogger(__name__)

#: Files of the upload log that one micro-batch takes in, so that a backlog comes in parts.
MAX_FILES_PER_TRIGGER = 1_000


def _star(spark: SparkSession, data_dir: str) -> Star:
    rules = venues.load_rules(tables.venue_rules(spark, data_dir))
    return Star(tables.match_docs(spark, data_dir), rules)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table, check its required columns on what was written, and return that."""
    table = write_table(df, run_folder(df.sparkSession, "tables"), name)
    if name in REQUIRED_COLUMNS:
        for row in quality.check_not_null({name: table}, REQUIRED_COLUMNS).where("nulls > 0").collect():
            log.warning("%s: %d rows have no %s", name, row.nulls, row.column_name)
    return table


# ----------------------------------------------------------------- clean layer

def clean_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean match table, one numbered row per raw record."""
    return _stored(_star(spark, data_dir).matches, "clean_match_details")


def clean_player_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per match, team and listed player."""
    return _stored(_star(spark, data_dir).rosters, "clean_player_rosters")


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ball, extra kind and wicket."""
    return _stored(_star(spark, data_dir).deliveries, "clean_deliveries")


# ------------------------------------------------------------------ dimensions

def _dim(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _star(spark, data_dir).dims[name]
    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')}ension of the match star."
    return job


team_dim = _dim("team_dim")
season_dim = _dim("season_dim")
player_dim = _dim("player_dim")
referee_dim = _dim("referee_dim")
tv_umpire_dim = _dim("tv_umpire_dim")
umpires_dim = _dim("umpires_dim")
venue_dim = _dim("venue_dim")
match_type_dim = _dim("match_type_dim")
play_off_dim = _dim("play_off_dim")
date_dim = _dim("date_dim")


def venue_dim_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The venue dimension with its attributes filled from the venue reference table."""
    star = _star(spark, data_dir)
    return dims.enrich_venues(star.dims["venue_dim"], tables.venue_ref(spark, data_dir))


def lasting_dimension_keys(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Ids of all dimension members that stay valid when new match files arrive.

    The stored keys in ``folder`` first take in the members of the raw layer and then
    those of the raw layer with all landed files.
    """
    keys = f"{folder or run_folder(spark, 'keys')}/keys"
    for raw in (tables.match_docs(spark, data_dir), upsert_raw_matches(spark, data_dir)):
        star = Star(raw, venues.load_rules(tables.venue_rules(spark, data_dir)))
        lasting_keys.add_members(dims.members(dims.all_dimensions(star.matches, star.rosters)), keys)
    return lasting_keys.read_keys(spark, keys)


# ----------------------------------------------------------------------- facts

def match_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per played match with dimension keys and side measures.

    Every key comes out of an inner join with its dimension, so it has a parent row.
    """
    return _stored(_star(spark, data_dir).match_fact, "match_fact")


def delivery_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows keyed to team and players by name and season.

    The lookup can match several players, so the fact may have more rows than the
    deliveries; the surplus is logged.
    """
    star, balls = _star(spark, data_dir), Observation()
    star.deliveries = star.deliveries.observe(balls, F.count(F.lit(1)).alias("rows"))
    fact = _stored(star.delivery_fact, "delivery_fact")
    log.info("delivery_fact has %d rows more than the clean deliveries", fact.count() - balls.get["rows"])
    return fact


def delivery_fact_team_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows keyed to players of the right team, without fan-out."""
    return _star(spark, data_dir).delivery_fact_team_aware()


# ------------------------------------------------------------------ scorecards

def batter_runs_one_match(spark: SparkSession, data_dir: str, match_id: int = 1) -> DataFrame:
    """Runs per batter in one match, highest first (fanned-out rows counted each time)."""
    d = clean.fan_out(clean.explode_balls(_star(spark, data_dir).one_match(match_id), []))
    return (d.groupBy("team_name", "batter").agg(F.sum("runs").cast("long").alias("runs"))
             .orderBy(F.col("runs").desc_nulls_last(), "team_name", "batter"))


def team_totals_one_match(spark: SparkSession, data_dir: str, match_id: int = 1) -> DataFrame:
    """Batter runs plus extra runs per team in one match (NULL without any extras)."""
    d = clean.fan_out(clean.explode_balls(_star(spark, data_dir).one_match(match_id), []))
    return (d.groupBy("team_name")
             .agg((F.sum("runs") + F.sum("extra_runs")).cast("long").alias("total"))
             .orderBy(F.col("total").desc_nulls_last(), "team_name"))


def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting card of every innings."""
    return _star(spark, data_dir).per_match(scorecards.batting_scorecard)


def bowling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bowling card of every innings."""
    return _star(spark, data_dir).per_match(scorecards.bowling_scorecard)


def fall_of_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score at each fall of wicket."""
    return _star(spark, data_dir).per_match(scorecards.fall_of_wickets)


def batting_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and balls of every partnership."""
    return _star(spark, data_dir).per_match(scorecards.batting_partnerships)


def cumulative_score_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running score and wickets at the end of each over."""
    return _star(spark, data_dir).per_match(scorecards.cumulative_score_by_over)


def legal_ball_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and legal balls per match and team next to the fanned-out row count."""
    return _star(spark, data_dir).per_match(scorecards.legal_ball_counts, fanned=True)


def match_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning margin of each decided match."""
    star = _star(spark, data_dir)
    return scorecards.match_margins(star.matches, star.per_match(scorecards.innings_totals))


def match_innings_lookup(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The innings of the ``n``-th match in match order."""
    return scorecards.innings_outline(_star(spark, data_dir).one_match(n))


# ------------------------------------------------------------ season reports

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.match_docs(spark, data_dir)


def _season_job(fn, doc):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_raw(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = doc
    return job


season_points_table = _season_job(seasons.season_points_table,
                                  "Season standings per team.")
season_batting_leaders = _season_job(seasons.season_batting_leaders,
                                     "Runs, balls, boundaries and innings per season and batter.")
season_bowling_leaders = _season_job(seasons.season_bowling_leaders,
                                     "Wickets, legal balls and runs conceded per season and bowler.")
toss_decision_effect = _season_job(seasons.toss_decision_effect,
                                   "How often the toss winner wins, per season and decision.")
head_to_head_record = _season_job(seasons.head_to_head_record,
                                  "All-time record between each pair of teams.")
phase_run_rates = _season_job(seasons.phase_run_rates,
                              "Run rates by phase, season and batting team.")
result_type_by_season = _season_job(seasons.result_type_by_season,
                                    "Match result types per season.")
umpire_workload = _season_job(seasons.umpire_workload,
                              "Matches per on-field umpire and season.")
extras_breakdown = _season_job(seasons.extras_breakdown,
                               "Count and runs of each extra kind per season.")
dismissal_kinds = _season_job(seasons.dismissal_kinds,
                              "Wickets per dismissal kind and season.")
season_fielding_leaders = _season_job(seasons.season_fielding_leaders,
                                      "Catches, stumpings and run-outs per season and fielder.")
batter_recent_form = _season_job(seasons.batter_recent_form,
                                 "Average runs of each batter's latest ten innings, after every innings.")
scorekeeping_audit = _season_job(scorekeeping.scorekeeping_audit,
                                 "Whether scores, line-ups and results agree, per season and rule.")
runs_rollup_season_team = _season_job(seasons.runs_rollup_season_team,
                                      "Runs by season and team with subtotals.")
bowler_batter_matchups = _season_job(seasons.bowler_batter_matchups,
                                     "Head-to-head between bowlers and batters.")
approx_distinct_players_by_season = _season_job(seasons.approx_distinct_players_by_season,
                                                "Estimated distinct players per season.")
approx_innings_total_quantiles = _season_job(seasons.approx_innings_total_quantiles,
                                             "Estimated quantiles of first-innings totals.")


def top_career_run_scorers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten highest career run scorers, ties included."""
    return seasons.top_career_run_scorers(_raw(spark, data_dir), k)


def highest_innings_totals(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty highest innings totals, ties included."""
    return seasons.highest_innings_totals(_raw(spark, data_dir), k)


def batter_strike_rates(spark: SparkSession, data_dir: str, min_balls: int = 100) -> DataFrame:
    """Career strike rates of batters with enough balls faced."""
    return seasons.batter_strike_rates(_raw(spark, data_dir), min_balls)


def bowler_economy_rates(spark: SparkSession, data_dir: str, min_balls: int = 120) -> DataFrame:
    """Career economy rates of bowlers with enough legal balls."""
    return seasons.bowler_economy_rates(_raw(spark, data_dir), min_balls)


def venue_first_innings_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-innings scores per repaired venue."""
    rules = venues.load_rules(tables.venue_rules(spark, data_dir))
    return seasons.venue_first_innings_average(_raw(spark, data_dir), rules)


# -------------------------------------------------------------------- profiles

document_meta = _season_job(profiles.document_meta, "The document header of every raw record.")
latest_revision_per_match = _season_job(profiles.latest_revision_per_match,
                                        "The current version of each raw record.")
duplicate_raw_records = _season_job(profiles.duplicate_raw_records,
                                    "Raw records loaded more than once.")
optional_path_profile = _season_job(profiles.optional_path_profile,
                                    "Missing and multi-valued fields per season.")


def late_arriving_files(spark: SparkSession, data_dir: str, lag_days: int = 365) -> DataFrame:
    """Raw records loaded long after the match."""
    return profiles.late_arriving_files(_raw(spark, data_dir), lag_days)


def venue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue and city pairs before and after repair."""
    star = _star(spark, data_dir)
    return profiles.venue_profile(star.raw, star.matches)


def venue_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows changed by each venue repair step."""
    rules = venues.load_rules(tables.venue_rules(spark, data_dir))
    return profiles.venue_rule_audit(_raw(spark, data_dir), rules)


def player_season_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per player, team and season."""
    return profiles.player_season_appearances(_star(spark, data_dir).rosters)


def player_team_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose teams changed from their previous season."""
    return profiles.player_team_moves(_star(spark, data_dir).dims["player_dim"])


def team_name_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team names within edit distance 2 of each other."""
    return profiles.team_name_variant_pairs(_star(spark, data_dir).dims["team_dim"])


def matches_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per season and weekday through the calendar."""
    star = _star(spark, data_dir)
    return profiles.matches_by_weekday(star.match_fact, star.dims["date_dim"], star.dims["season_dim"])


def correct_stored_venues(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the matches without the rules for city names, and correct them when those arrive.

    Returns the matches of each season and how many the later rules corrected.
    """
    root = root or run_folder(spark, "venues")
    rules = venues.load_rules(tables.venue_rules(spark, data_dir))
    stored_venues.store_matches(tables.match_docs(spark, data_dir), [r for r in rules if r.kind != "city_alias"], root)
    return stored_venues.correct_matches(spark, rules, root)


def find_venue_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of one venue, from the match documents alone; logs how they agree with the repair rules."""
    found = sized(venue_aliases.find_venue_aliases(tables.match_docs(spark, data_dir)))
    log.info("venue aliases: precision %.2f, recall %.2f", *venue_aliases.judge(found, tables.venue_rules(spark, data_dir)))
    return found


def season_net_run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net run rate of every team per season, from balls stored by season."""
    parts = run_rates.store_balls(_raw(spark, data_dir), f"{run_folder(spark, 'balls')}/balls")
    return run_rates.net_run_rates(run_rates.read_balls(spark, parts))


# ----------------------------------------------------------------- data checks

def _star_tables(spark: SparkSession, data_dir: str) -> tuple[Star, dict[str, DataFrame]]:
    """Every clean and consumption table, written once under a run folder."""
    star = _star(spark, data_dir)
    folder = run_folder(spark, "star")
    cl = rebuild.build_clean(star.raw, star.rules, folder)
    return star, {**cl, **rebuild.build_consumption(cl, folder)}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every declared NOT NULL column."""
    return quality.check_not_null(StarTables(_star(spark, data_dir)), REQUIRED_COLUMNS)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that occur more than once."""
    return quality.check_unique(StarTables(_star(spark, data_dir)), PRIMARY_KEYS)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphaned child rows per relation."""
    return quality.check_references(StarTables(_star(spark, data_dir)), FOREIGN_KEYS)


def conform_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact values outside their declared digit limits or text lengths; logs columns of another type than declared."""
    found = StarTables(_star(spark, data_dir))
    for difference in quality.type_differences({name: found[name] for name in ("match_fact", "delivery_fact")}, TABLE_COLUMNS):
        log.warning("%s.%s is declared %s and is %s", *difference)
    return quality.check_limits(found, FACT_LIMITS)


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of raw, clean and fact tables against their parents."""
    star = _star(spark, data_dir)
    return rebuild.reconcile_counts(star.raw, StarTables(star))


def export_star_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten dimensions and two facts as CSV; rows written per table."""
    _, t = _star_tables(spark, data_dir)
    folder = run_folder(spark, "export")
    return rebuild.export_star(spark, t, folder)


def import_star_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported star back into typed tables, and profile every column.

    Values that don't fit their declared type are logged by table and column.
    """
    exported, folder = run_folder(spark, "export"), run_folder(spark, "import")
    rebuild.export_star(spark, _star_tables(spark, data_dir)[1], exported)
    profiles = []
    for name in rebuild.EXPORT_ORDER:
        table, misfits = csv_import.import_table(spark, f"{exported}/{name}", TABLE_COLUMNS[name], folder, name)
        for column, rows in misfits.items():
            log.warning("%s: %d values of %s don't fit its type", name, rows, column)
        profiles.append(csv_import.profile_columns(table, name))
    return reduce(DataFrame.union, profiles)


def refresh_current_star(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the current tables of the star, and again once new files have landed.

    Tables stand under fixed names in ``root`` (see :mod:`creasekit.sources.current`).
    Returns the rows that a reader finds under each name after both refreshes.
    """
    root = root or run_folder(spark, "current")
    rules = venues.load_rules(tables.venue_rules(spark, data_dir))
    refresh.refresh_star(tables.match_docs(spark, data_dir), rules, root)
    before = refresh.count_current(spark, root)
    refresh.refresh_star(upsert_raw_matches(spark, data_dir), rules, root)
    after = refresh.count_current(spark, root)
    return spark.createDataFrame([(name, before[name], rows) for name, rows in after.items()],
                                 "table_name string, rows_before long, rows_after long")


def update_star_incrementally(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring a stored star up to date with landed files; the match fact with names, and what changed in it.

    Innings of unchanged files are not read again (see :mod:`creasekit.plans.incremental`).
    """
    root = root or run_folder(spark, "star")
    rules = venues.load_rules(tables.venue_rules(spark, data_dir))
    incremental.update_star(tables.match_docs(spark, data_dir), rules, root)
    before = incremental.named_match_fact(spark, current.snapshot(spark, root))
    parsed = landing.stage(tables.landing_files(spark, data_dir), run_folder(spark, "landed"))
    incremental.update_star(landing.latest_versions(landing.accepted_records(parsed), parsed), rules, root)
    return incremental.compare_match_facts(before, incremental.named_match_fact(spark, current.snapshot(spark, root)))


def build_star_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files through raw, clean and consumption layers to the CSV export."""
    rules = venues.load_rules(tables.venue_rules(spark, data_dir))
    return rebuild.build_star(spark, tables.match_docs(spark, data_dir),
                               tables.landing_files(spark, data_dir), rules,
                               run_folder(spark, "star"))


# ---------------------------------------------------------------------- ingest

def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed files into raw records; quarantine rejects; append to the raw layer."""
    folder = run_folder(spark, "ingest")
    parsed = landing.stage(tables.landing_files(spark, data_dir), folder)
    write_table(landing.quarantine(parsed), folder, "quarantine")
    counts = landing.ingest_counts(parsed).first().asDict()
    logging.getLogger(__name__).info("ingest: %s", counts)
    return append_table(landing.accepted_records(parsed), folder, "raw", RAW)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed file versions rejected whole or in part, with the reason."""
    folder = run_folder(spark, "quarantine")
    parsed = landing.stage(tables.landing_files(spark, data_dir), folder)
    q = write_table(landing.quarantine(parsed), folder, "files")
    return q.drop("body")


def upsert_raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer with re-delivered files replaced by their latest records.

    The merged table takes the place of the given one in one step, for all who
    read ``match_docs`` as the current table of the run's folder.
    """
    root = run_folder(spark, "raw")
    current.publish(spark, root, {"match_docs": {"": tables.table_path(data_dir, "match_docs")}})
    raw = current.read_current(spark, current.snapshot(spark, root), "match_docs")
    parsed = landing.stage(tables.landing_files(spark, data_dir), root)
    write_table(landing.upsert(raw, landing.accepted_records(parsed), parsed), root, "merged")
    current.publish(spark, root, {"match_docs": {"": f"{root}/merged"}})
    return current.read_current(spark, current.snapshot(spark, root), "match_docs")


def redelivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each re-delivered match file corrected, field by field, over all loaded and landed versions."""
    return corrections.redelivery_corrections(tables.match_docs(spark, data_dir),
                                              ingest_landing_files(spark, data_dir))


def resume_ingest_after_stop(spark: SparkSession, data_dir: str, batch_size: int | None = None,
                             state: str | None = None) -> DataFrame:
    """Batch-wise ingest with a durable ledger, run to the end from its state folder.

    Pass the ``state`` folder of a stopped run to go on where it stopped. Without a
    ``batch_size`` batches grow with the backlog.
    """
    state = state or run_folder(spark, "resumable")
    merged = resumable.resume_ingest(spark, tables.match_docs(spark, data_dir),
                                     tables.landing_files(spark, data_dir), state, batch_size)
    return write_table(merged, run_folder(spark, "resumed"), "raw")


def preview_one_file(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """One landed file read in place: roots as JSON text, per record.

    Without ``file_name`` the first file name in byte order is shown.
    """
    rows = tables.landing_files(spark, data_dir)
    if file_name is None:
        file_name = rows.agg(F.min("file_name")).first()[0]
    return landing.preview(rows, file_name)


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the landing folder."""
    return landing.inventory(tables.landing_files(spark, data_dir))


def landing_path_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path in the landed JSON files, and whether the document schema has it."""
    return path_inventory.path_inventory(tables.landing_files(spark, data_dir))


# ------------------------------------------------------------------- streaming

def _landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table (a file or a folder of files) read as a stream."""
    return landing_stream.read_landing_stream(spark, tables.table_path(data_dir, "landing_files"),
                                              max_files_per_trigger=MAX_FILES_PER_TRIGGER)


def stream_ingest_landing_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Landed files ingested as a stream; the accepted records written so far.

    Pass the ``folder`` of an earlier run to take in only what has landed since.
    """
    folder = folder or run_folder(spark, "stream_ingest")
    landing_stream.stream_ingest(_landing_stream(spark, data_dir), f"{folder}/raw",
                                 f"{folder}/quarantine", f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/raw").drop("batch_id")


def stream_dedupe_upload_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload log as a stream with repeated rows dropped."""
    folder = run_folder(spark, "stream_dedupe")
    landing_stream.stream_dedupe(_landing_stream(spark, data_dir), f"{folder}/rows",
                                 f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/rows").drop("batch_id")


def _latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_latest")
    landing_stream.stream_latest_records(_landing_stream(spark, data_dir), f"{folder}/log",
                                         f"{folder}/checkpoint")
    return landing_stream.read_latest_records(spark, f"{folder}/log")


def stream_latest_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-record team totals of the latest version of each landed record."""
    return landing_stream.latest_match_totals(_latest_records(spark, data_dir))


def stream_season_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records per season, counting each record's latest version."""
    return landing_stream.season_match_counts(_latest_records(spark, data_dir))


# --------------------------------------------------------------------- ratings

def team_elo_ratings(spark: SparkSession, data_dir: str, chunk_rows: int = 200_000) -> DataFrame:
    """Elo rating of every team after each season, from results in match order."""
    return ratings.team_elo_ratings(_raw(spark, data_dir), run_folder(spark, "elo"), chunk_rows)


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per ball of league batters and bowlers, adjusted for the opponents they faced."""
    return adjusted_ratings.adjusted_ratings(tables.read_table(spark, data_dir, "league_docs"))


# ---------------------------------------------------------------------- models

def match_winner_model(spark: SparkSession, data_dir: str, holdout_seasons: int = 1) -> DataFrame:
    """Winner predictions for the latest season from a model of pre-match facts."""
    return models.match_winner_model(_raw(spark, data_dir), holdout_seasons)


def innings_total_projection(spark: SparkSession, data_dir: str, holdout_seasons: int = 1) -> DataFrame:
    """Projected first-innings totals after each over for the latest season."""
    return models.innings_total_projection(_raw(spark, data_dir), holdout_seasons)


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players grouped into batter, bowler, all-rounder and keeper roles."""
    return models.player_role_clusters(_raw(spark, data_dir))
