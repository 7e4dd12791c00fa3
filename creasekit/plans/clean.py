"""The clean layer: numbered matches, rosters and deliveries.

Matches are numbered once, by a total order on the raw rows (first date, match
number in the season, file name, record number, load time and content key,
NULLs last). The numbering sorts these light columns only and is stored by the
place of the raw row. Rosters and deliveries get their ids from the number of
rows in all earlier matches plus the position in their own, so no innings are
sorted or copied to number them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasekit.functions.text import (capitalize_first, first_date, match_result,
                                      null_if_token, season_year)
from creasekit.operators.keys import with_dense_key, with_sum_before
from creasekit.operators.lookup import sized
from creasekit.operators.places import PLACE, with_place
from creasekit.plans import venues
from creasekit.schemas import LINEAGE_COLUMNS

# Play-off stage labels by season, in the order the stages are played.
SEMI_FINAL_FORMAT = ("SemiFinal_1", "SemiFinal_2", "Final")
QUALIFIER_FORMAT = ("Qualifier_1", "Eliminator", "Qualifier_2", "Final")
# Seasons that used semi-finals; every other season used qualifiers.
SEMI_FINAL_SEASONS = ("2007/08", "2009")
NO_STAGE = "NA"

#: Raw rows whose numbers are sent to the tasks together.
GROUP_ROWS = 1_000_000

_DATE = "__first_date"
_NUM = "__event_number"


def match_order() -> list[Column]:
    """The total order that gives ``match_number``."""
    tail = ("stg_file_name", "stg_file_row_number", "stg_modified_ts", "stg_file_hashkey")
    return [F.col(_DATE).asc_nulls_last(), F.col(_NUM).asc_nulls_last()] + \
        [F.col(c).asc_nulls_last() for c in tail]


def match_numbers(raw: DataFrame) -> DataFrame:
    """``match_number`` 1..N of every raw row, by ``row_place``."""
    light = with_place(raw).select(PLACE, first_date(F.col("info.dates")).alias(_DATE),
                                   F.col("info.event.match_number").alias(_NUM), *LINEAGE_COLUMNS)
    numbered = with_dense_key(light, "match_number", [*match_order(), F.col(PLACE)])
    return sized(numbered.select(PLACE, "match_number"))


def order_source(raw: DataFrame, *cols: str) -> DataFrame:
    """The raw columns a consumer needs plus those of the match order."""
    need = ["info.dates", "info.event.match_number", *cols]
    info_fields = sorted({c.split(".", 1)[1].split(".")[0] for c in need if c.startswith("info.")})
    others = [c for c in cols if not c.startswith("info.")]
    info = F.struct(*[F.col(f"info.{f}").alias(f) for f in info_fields]).alias("info")
    return raw.select(info, *others, *LINEAGE_COLUMNS)


# ---------------------------------------------------------------- match details

MATCH_SOURCE = ("info.match_type", "info.season", "info.team_type", "info.overs",
                "info.city", "info.venue", "info.officials", "info.gender", "info.teams",
                "info.outcome", "info.toss")
ROSTER_SOURCE = ("info.season", "info.players")
BALL_SOURCE = ("info.season", "info.teams", "innings")


def number_raw(raw: DataFrame, source: tuple[str, ...], numbers: DataFrame) -> DataFrame:
    """Raw rows with the columns of ``numbers`` (by ``row_place``) and those named by ``source``."""
    return order_source(with_place(raw), *source, PLACE).join(numbers, PLACE)


def _file_groups(numbers: DataFrame) -> list[list[str]]:
    """The files of the numbered rows, in groups of about ``GROUP_ROWS`` rows."""
    groups, rows = [[]], 0
    for file, n in sorted(numbers.groupBy(f"{PLACE}.file").count().collect()):
        if groups[-1] and rows + n > GROUP_ROWS:
            groups, rows = [*groups, []], 0
        groups[-1].append(file)
        rows += n
    return groups


def number_in_place(raw: DataFrame, source: tuple[str, ...], numbers: DataFrame) -> DataFrame:
    """:func:`number_raw` for heavy columns such as the innings: no raw row is shuffled or sorted.

    The numbers go to the tasks that read the raw rows, one group of files at a time, so
    that what a task holds does not grow with the table.
    """
    rows = order_source(with_place(raw), *source, PLACE)

    def joined(files: list[str]) -> DataFrame:
        key = F.array_position(F.lit(files), F.col(PLACE)["file"]) * F.lit(1 << 40) + F.col(PLACE)["row"]
        here = F.col(PLACE)["file"].isin(files)
        own = numbers.where(here).withColumn("__key", key).drop(PLACE)
        # At most GROUP_ROWS light rows, or those of one file.
        return rows.where(here).withColumn("__key", key).join(F.broadcast(own), "__key").drop("__key")

    return reduce(DataFrame.union, map(joined, _file_groups(numbers)))


def first_ids(raw: DataFrame, numbers: DataFrame, rows: Column) -> DataFrame:
    """``numbers`` with ``rows_before``: the rows that all earlier matches give.

    ``rows`` is the number of rows that a raw row gives.
    """
    counts = with_place(raw).select(PLACE, rows.alias("__rows"))
    counted = sized(numbers.join(counts, PLACE))
    return sized(with_sum_before(counted, "rows_before", "match_number", "__rows").drop("__rows"))


def match_details(numbered: DataFrame, rules: list[venues.Rule],
                  semi_final_seasons=SEMI_FINAL_SEASONS) -> DataFrame:
    """The clean match table: one numbered row per raw row.

    ``numbered`` comes from :func:`number_raw` with ``MATCH_SOURCE``.
    Officials are flattened to text, the outcome is classified, the venue and
    city are repaired by ``rules`` and play-off matches get a stage label.
    """
    m = numbered
    i = "info."
    details = m.select(
        "match_number",
        F.col(i + "match_type").alias("match_type"),
        F.col(i + "event.match_number").alias("season_match_number"),
        F.col(i + "season").alias("season"),
        F.col(i + "team_type").alias("team_type"),
        F.col(i + "overs").alias("overs"),
        null_if_token(F.col(i + "city")).alias("city"),
        F.col(i + "venue").alias("venue"),
        F.array_join(F.col(i + "officials.match_referees"), ",").alias("match_referee"),
        F.when(F.size(F.col(i + "officials.tv_umpires")) > 0, F.array_join(F.col(i + "officials.tv_umpires"), ","))
         .otherwise(F.lit(NO_STAGE)).alias("tv_umpire"),
        F.get(F.col(i + "officials.umpires"), 0).alias("umpire1"),
        F.get(F.col(i + "officials.umpires"), 1).alias("umpire2"),
        first_date(F.col(i + "dates")).alias("date"),
        F.col(i + "gender").alias("gender"),
        F.get(F.col(i + "teams"), 0).alias("first_team"),
        F.get(F.col(i + "teams"), 1).alias("second_team"),
        match_result(F.col(i + "outcome.winner"), F.col(i + "outcome.result")).alias("match_result"),
        F.coalesce(F.col(i + "outcome.winner"), F.lit(NO_STAGE)).alias("winner"),
        F.col(i + "toss.winner").alias("toss_winner"),
        capitalize_first(F.col(i + "toss.decision")).alias("toss_decision"),
        *LINEAGE_COLUMNS,
    )
    details = venues.apply_repair(details, venues.repair_steps(rules))
    details = label_play_offs(details, semi_final_seasons)
    return details.select(*MATCH_DETAIL_COLUMNS)


MATCH_DETAIL_COLUMNS = [
    "match_number", "match_type", "season_match_number", "play_offs", "season",
    "team_type", "overs", "city", "venue", "match_referee", "tv_umpire", "umpire1",
    "umpire2", "date", "gender", "first_team", "second_team", "match_result", "winner",
    "toss_winner", "toss_decision", *LINEAGE_COLUMNS,
]


def stage_labels(season: Column, semi_final_seasons=SEMI_FINAL_SEASONS) -> Column:
    """The ordered stage labels of a season's play-off."""
    return (F.when(season.isin(*semi_final_seasons),
                   F.array(*[F.lit(x) for x in SEMI_FINAL_FORMAT]))
             .otherwise(F.array(*[F.lit(x) for x in QUALIFIER_FORMAT])))


def play_off_stages(matches: DataFrame, semi_final_seasons=SEMI_FINAL_SEASONS, order: str = "match_number") -> DataFrame:
    """The stage label of each play-off match: matches without a season match
    number are ranked by ``order`` within their season and take that season's
    label at their rank.

    Only ranks up to the longest format carry a label, and the rank window is
    filtered to them, so Spark limits each season to that many rows inside
    every task before the shuffle (a window group limit): even a season that
    holds most of the rows never lands whole in one task.
    """
    rounds = max(len(SEMI_FINAL_FORMAT), len(QUALIFIER_FORMAT))
    by_season = Window.partitionBy("season").orderBy("__order")
    ranked = (matches.where(F.col("season_match_number").isNull())
                     .select("match_number", "season", F.col(order).alias("__order"))
                     .withColumn("__rank", F.rank().over(by_season))
                     .where(F.col("__rank") <= rounds))
    return ranked.select(F.col("match_number").alias("__m"),
                         F.get(stage_labels(F.col("season"), semi_final_seasons),
                               F.col("__rank") - 1).alias("__stage"))


def label_play_offs(matches: DataFrame, semi_final_seasons=SEMI_FINAL_SEASONS, order: str = "match_number") -> DataFrame:
    """Add ``play_offs``: the stage of a play-off match, ``NA`` for every other row."""
    stages = sized(play_off_stages(matches, semi_final_seasons, order))
    return (matches.join(stages, F.col("match_number") == F.col("__m"), "left")
                   .withColumn("play_offs", F.coalesce(F.col("__stage"), F.lit(NO_STAGE)))
                   .drop("__m", "__stage"))


# --------------------------------------------------------------------- rosters

def flat(lists: Column) -> Column:
    """One array of the items of all ``lists``; a NULL list counts as empty."""
    return F.flatten(F.filter(lists, lambda x: x.isNotNull()))


def _listed_players() -> Column:
    return flat(F.transform(F.array_sort(F.map_entries(F.col("info.players"))), lambda t: F.transform(
        t["value"], lambda p: F.struct(t["key"].alias("team"), p.alias("player_name")))))


def player_rosters(raw: DataFrame, numbers: DataFrame) -> DataFrame:
    """One row per match, team and listed player, numbered by match, team, position.

    ``numbers`` comes from :func:`match_numbers`.
    """
    ids = first_ids(raw, numbers, F.coalesce(F.array_size(_listed_players()), F.lit(0)))
    players = number_raw(raw, ROSTER_SOURCE, ids).select(
        "match_number", "rows_before", season_year(F.col("info.season")).alias("season"),
        F.posexplode(_listed_players()).alias("__pos", "__p"), *LINEAGE_COLUMNS)
    return players.select((F.col("rows_before") + F.col("__pos") + 1).alias("id"), "match_number",
                          "season", "__p.team", "__p.player_name", *LINEAGE_COLUMNS)


# ------------------------------------------------------------------ deliveries

def _ball_rows(ball: Column) -> Column:
    """Rows that one ball gives in the clean deliveries."""
    return (F.greatest(F.array_size(F.map_keys(ball["extras"])), F.lit(1))
            * F.greatest(F.array_size(ball["wickets"]), F.lit(1)))


def _sum(items: Column, amount=lambda x: x) -> Column:
    return F.coalesce(F.aggregate(items, F.lit(0), lambda n, x: n + amount(x)), F.lit(0))


def _sum_first(items: str, n: str) -> Column:
    """The sum of the first ``n`` items."""
    return _sum(F.slice(items, F.lit(1), F.col(n)))


def _over_rows(over: Column) -> Column:
    return _sum(over["deliveries"], _ball_rows)


def _innings_rows(innings: Column) -> Column:
    return _sum(innings["overs"], _over_rows)


def explode_balls(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per ball of ``df.innings``, keeping the columns ``keep``.

    Adds ``innings_no`` and ``ball_no`` (1-based positions), ``over_pos``
    (0-based position of the over), ``over`` (the over value), ``team_name``,
    the ball's fields, and ``rows_earlier``: the clean delivery rows that the
    document's earlier balls give. Innings without overs give no rows.
    """
    docs = df.select(*keep, "innings", F.transform("innings", _innings_rows).alias("__rows"))
    inn = docs.select(*keep, "__rows", F.posexplode("innings").alias("__ipos", "__inn"))
    inn = inn.select(*keep, (F.col("__ipos") + 1).alias("innings_no"), F.col("__inn.team").alias("team_name"),
                     F.col("__inn.overs").alias("__overs"), _sum_first("__rows", "__ipos").alias("__before"),
                     F.transform("__inn.overs", _over_rows).alias("__rows"))
    ovs = inn.select(*keep, "innings_no", "team_name", "__before", "__rows", F.posexplode("__overs").alias("over_pos", "__ov"))
    # Balls carry the row counts of their over, not the over itself.
    ovs = ovs.select(*keep, "innings_no", "team_name", "over_pos", F.col("__ov.over").alias("over"),
                     F.col("__ov.deliveries").alias("__balls"),
                     (F.col("__before") + _sum_first("__rows", "over_pos")).alias("__before"),
                     F.transform("__ov.deliveries", _ball_rows).alias("__rows"))
    balls = ovs.select(*keep, "innings_no", "team_name", "over_pos", "over", "__before", "__rows",
                       F.posexplode("__balls").alias("__bpos", "__d"))
    earlier = F.when(F.array_max("__rows") == 1, F.col("__bpos")).otherwise(_sum_first("__rows", "__bpos"))
    return balls.select(
        *keep, "innings_no", "team_name", "over_pos", "over",
        (F.col("__bpos") + 1).alias("ball_no"),
        F.col("__d.bowler").alias("bowler"),
        F.col("__d.batter").alias("batter"),
        F.col("__d.non_striker").alias("non_striker"),
        F.col("__d.runs.batter").alias("runs"),
        F.col("__d.runs.extras").alias("extras"),
        F.col("__d.runs.total").alias("total"),
        F.col("__d.extras").alias("extras_map"),
        F.col("__d.wickets").alias("wickets"),
        (F.col("__before") + earlier).alias("rows_earlier"),
    )


def fan_out(balls: DataFrame) -> DataFrame:
    """One row per extra kind and wicket of each ball: a ball with k kinds and
    w wickets gives max(k,1) x max(w,1) rows, each repeating the ball's runs.
    Kinds come in key order, wickets in list order. ``row_no`` is the row's
    position in its document, from 0."""
    x = balls.select("*", F.posexplode_outer(F.sort_array(F.map_entries("extras_map"))).alias("__xpos", "__x"))
    w = x.select("*", F.posexplode_outer("wickets").alias("__wpos", "__w"))
    place = (F.coalesce("__xpos", F.lit(0)) * F.greatest(F.array_size("wickets"), F.lit(1))
             + F.coalesce("__wpos", F.lit(0)))
    return (w.withColumn("extra_type", F.col("__x.key"))
             .withColumn("extra_runs", F.col("__x.value"))
             .withColumn("player_out", F.col("__w.player_out"))
             .withColumn("player_out_kind", F.col("__w.kind"))
             .withColumn("player_out_fielders", F.col("__w.fielders"))
             .withColumn("row_no", F.col("rows_earlier") + place)
             .drop("__x", "__w", "__xpos", "__wpos"))


def deliveries(raw: DataFrame, numbers: DataFrame, internal: bool = False) -> DataFrame:
    """The clean delivery table, numbered by match, innings, over, ball, kind, wicket.

    ``numbers`` comes from :func:`match_numbers`. With ``internal`` the rows
    also carry the two teams of the match.
    """
    ids = first_ids(raw, numbers, _sum(F.col("innings"), _innings_rows))
    docs = number_in_place(raw, BALL_SOURCE, ids).select(
        "innings", "rows_before", F.col("match_number").alias("match_id"),
        season_year(F.col("info.season")).alias("season"),
        F.get(F.col("info.teams"), 0).alias("first_team"),
        F.get(F.col("info.teams"), 1).alias("second_team"), *LINEAGE_COLUMNS)
    rows = fan_out(explode_balls(docs, [c for c in docs.columns if c != "innings"]))
    rows = rows.withColumn("delivery_id", F.col("rows_before") + F.col("row_no") + 1)
    return rows.select(*DELIVERY_COLUMNS, *(["first_team", "second_team"] if internal else []))


DELIVERY_COLUMNS = [
    "delivery_id", "match_id", "season", "team_name", "innings_no", "over", "ball_no",
    "bowler", "batter", "non_striker", "runs", "extras", "total", "extra_type",
    "extra_runs", "player_out", "player_out_kind", "player_out_fielders", *LINEAGE_COLUMNS,
]


# ------------------------------------------------------------ current documents

def current_documents(raw: DataFrame, payload: list[Column] | None = None) -> DataFrame:
    """The current version of each raw record.

    For each (``stg_file_name``, ``stg_file_row_number``) keep the row with the
    highest ``meta.revision``, then the latest ``stg_modified_ts``, then the
    greatest ``stg_file_hashkey``; of exact repeats, one. ``payload`` lists the
    (aliased) columns to keep; by default all.

    The choice is made on these light columns. Only the places of outdated rows,
    which are few, meet the documents, so documents are read once and stay where
    they are.
    """
    keys = ["stg_file_name", "stg_file_row_number"]
    if payload is None:
        payload = [F.col(c) for c in raw.columns if c not in keys]
    rows = with_place(raw)
    rank = F.struct("meta.revision", "stg_modified_ts", "stg_file_hashkey", PLACE)
    repeated = (rows.groupBy(*keys).agg(F.max(rank)[PLACE].alias("__best"), F.count(F.lit(1)).alias("__n"))
                    .where(F.col("__n") > 1).select(*[F.col(k).alias(f"__{k}") for k in keys], "__best"))
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    outdated = rows.select(PLACE, *keys).join(repeated, [*same, F.col(PLACE) != F.col("__best")])
    return rows.join(sized(outdated.select(PLACE)), PLACE, "left_anti").select(*keys, *payload)
