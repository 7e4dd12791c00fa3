"""Document and table schemas of the match star.

The document schema is declared, never inferred: inference would turn team
names (roster keys) and extra kinds (extras keys) into struct fields.
"""

from pyspark.sql import types as T

FIELDER = T.StructType([T.StructField("name", T.StringType())])

WICKET = T.StructType([
    T.StructField("player_out", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fielders", T.ArrayType(FIELDER)),
])

DELIVERY = T.StructType([
    T.StructField("batter", T.StringType()),
    T.StructField("bowler", T.StringType()),
    T.StructField("non_striker", T.StringType()),
    T.StructField("runs", T.StructType([
        T.StructField("batter", T.IntegerType()),
        T.StructField("extras", T.IntegerType()),
        T.StructField("total", T.IntegerType()),
    ])),
    T.StructField("extras", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("wickets", T.ArrayType(WICKET)),
])

OVER = T.StructType([
    T.StructField("over", T.IntegerType()),
    T.StructField("deliveries", T.ArrayType(DELIVERY)),
])

INNINGS = T.ArrayType(T.StructType([
    T.StructField("team", T.StringType()),
    T.StructField("overs", T.ArrayType(OVER)),
]))

META = T.StructType([
    T.StructField("data_version", T.StringType()),
    T.StructField("created", T.DateType()),
    T.StructField("revision", T.LongType()),
])

INFO = T.StructType([
    T.StructField("match_type", T.StringType()),
    T.StructField("team_type", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("overs", T.IntegerType()),
    T.StructField("season", T.StringType()),
    T.StructField("event", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("match_number", T.IntegerType()),
    ])),
    T.StructField("dates", T.ArrayType(T.StringType())),
    T.StructField("city", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("teams", T.ArrayType(T.StringType())),
    T.StructField("toss", T.StructType([
        T.StructField("winner", T.StringType()),
        T.StructField("decision", T.StringType()),
    ])),
    T.StructField("outcome", T.StructType([
        T.StructField("winner", T.StringType()),
        T.StructField("result", T.StringType()),
    ])),
    T.StructField("officials", T.StructType([
        T.StructField("match_referees", T.ArrayType(T.StringType())),
        T.StructField("tv_umpires", T.ArrayType(T.StringType())),
        T.StructField("umpires", T.ArrayType(T.StringType())),
    ])),
    T.StructField("players", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])

LINEAGE = [
    T.StructField("stg_file_name", T.StringType()),
    T.StructField("stg_file_row_number", T.LongType()),
    T.StructField("stg_file_hashkey", T.StringType()),
    T.StructField("stg_modified_ts", T.TimestampNTZType()),
]
LINEAGE_COLUMNS = [f.name for f in LINEAGE]

RAW = T.StructType([
    T.StructField("meta", META),
    T.StructField("info", INFO),
    T.StructField("innings", INNINGS),
    *LINEAGE,
])
RAW_COLUMNS = RAW.fieldNames()

LANDING = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_ts", T.TimestampNTZType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("body", T.StringType()),
])

VENUE_ATTRIBUTES = [
    ("state", "string"), ("country", "string"), ("continent", "string"),
    ("end_names", "string"), ("capacity", "bigint"), ("pitch", "string"),
    ("flood_light", "boolean"), ("established_dt", "date"),
    ("playing_area", "string"), ("other_sports", "string"), ("curator", "string"),
    ("latitude", "decimal(10,6)"), ("longitude", "decimal(10,6)"),
]

# Declared keys of the clean and consumption tables (table -> key column).
PRIMARY_KEYS = {
    "clean_match_details": "match_number",
    "clean_player_rosters": "id",
    "clean_deliveries": "delivery_id",
    "date_dim": "date_id",
    "referee_dim": "referee_id",
    "tv_umpire_dim": "tv_umpire_id",
    "umpires_dim": "umpire_id",
    "team_dim": "team_id",
    "season_dim": "season_id",
    "player_dim": "player_id",
    "venue_dim": "venue_id",
    "match_type_dim": "match_type_id",
    "play_off_dim": "play_off_id",
    "match_fact": "match_id",
}

# What tells the members of a dimension apart, beside its key.
NATURAL_KEYS = {
    "date_dim": ["full_dt"],
    "referee_dim": ["referee"],
    "tv_umpire_dim": ["tv_umpire"],
    "umpires_dim": ["umpire"],
    "team_dim": ["team_name"],
    "season_dim": ["season"],
    "player_dim": ["player_name", "team_name", "season_name"],
    "venue_dim": ["venue_name", "city"],
    "match_type_dim": ["match_type"],
    "play_off_dim": ["play_offs"],
}

# Columns declared NOT NULL (table -> columns).
REQUIRED_COLUMNS = {
    "clean_match_details": ["match_number"],
    "clean_player_rosters": ["id", "match_number", "season", "team", "player_name"],
    "clean_deliveries": ["delivery_id", "match_id", "season", "team_name", "over",
                         "bowler", "batter", "non_striker"],
    "date_dim": ["date_id", "full_dt"],
    "referee_dim": ["referee_id", "referee"],
    "tv_umpire_dim": ["tv_umpire_id"],
    "umpires_dim": ["umpire_id", "umpire"],
    "team_dim": ["team_id", "team_name"],
    "season_dim": ["season_id", "season"],
    "player_dim": ["player_id", "player_name", "team_name", "season_name"],
    "venue_dim": ["venue_id", "venue_name", "city"],
    "match_type_dim": ["match_type_id", "match_type"],
    "play_off_dim": ["play_off_id"],
    "match_fact": ["match_id", "season_id", "play_off_id", "date_id", "referee_id",
                   "tv_umpire_id", "umpire_id1", "umpire_id2", "team_a_id", "team_b_id",
                   "venue_id", "match_type_id", "match_result"],
}

# Foreign keys: (child, child column, parent, parent key).
FOREIGN_KEYS = [
    ("clean_player_rosters", "match_number", "clean_match_details", "match_number"),
    ("clean_deliveries", "match_id", "clean_match_details", "match_number"),
    ("match_fact", "season_id", "season_dim", "season_id"),
    ("match_fact", "play_off_id", "play_off_dim", "play_off_id"),
    ("match_fact", "date_id", "date_dim", "date_id"),
    ("match_fact", "referee_id", "referee_dim", "referee_id"),
    ("match_fact", "tv_umpire_id", "tv_umpire_dim", "tv_umpire_id"),
    ("match_fact", "umpire_id1", "umpires_dim", "umpire_id"),
    ("match_fact", "umpire_id2", "umpires_dim", "umpire_id"),
    ("match_fact", "team_a_id", "team_dim", "team_id"),
    ("match_fact", "team_b_id", "team_dim", "team_id"),
    ("match_fact", "venue_id", "venue_dim", "venue_id"),
    ("match_fact", "match_type_id", "match_type_dim", "match_type_id"),
    ("match_fact", "toss_winner_team_id", "team_dim", "team_id"),
    ("match_fact", "winner_team_id", "team_dim", "team_id"),
    ("delivery_fact", "match_id", "match_fact", "match_id"),
    ("delivery_fact", "team_id", "team_dim", "team_id"),
    ("delivery_fact", "bowler_id", "player_dim", "player_id"),
    ("delivery_fact", "batter_id", "player_dim", "player_id"),
    ("delivery_fact", "non_striker_id", "player_dim", "player_id"),
]

# Declared digit limits and text lengths of the facts: (table, column, kind, low, high).
FACT_LIMITS = (
    [("match_fact", f"overs_played_by_team_{s}", "range", 0, 99) for s in "ab"]
    + [("match_fact", f"{m}_by_team_{s}", "range", 0, 999)
       for s in "ab" for m in ("fours", "sixes")]
    + [("match_fact", f"wicket_lost_by_team_{s}", "range", 0, 99) for s in "ab"]
    + [("match_fact", f"{m}_by_team_{s}", "range", 0, 999)
       for s in "ab" for m in ("total_score", "extra_bowls_played", "extra_runs_scored")]
    + [("match_fact", "toss_decision", "length", 0, 255),
       ("delivery_fact", "over", "range", 0, 99),
       ("delivery_fact", "runs", "range", 0, 9),
       ("delivery_fact", "extra_runs", "range", 0, 99),
       ("delivery_fact", "extra_type", "length", 0, 255),
       ("delivery_fact", "player_out_kind", "length", 0, 255)]
)


def _columns(text: str) -> list[tuple[str, str]]:
    """(name, type) pairs from alternating words."""
    words = text.split()
    return list(zip(words[::2], words[1::2]))


_FILE = "stg_file_name string stg_file_row_number bigint stg_file_hashkey string stg_modified_ts timestamp_ntz"

# Declared columns of every table of the star, in order.
TABLE_COLUMNS = {
    "match_docs": [(f.name, f.dataType.simpleString()) for f in RAW.fields],
    "clean_match_details": _columns(f"""
        match_number bigint match_type string season_match_number int play_offs string season string team_type string
        overs int city string venue string match_referee string tv_umpire string umpire1 string umpire2 string date date
        gender string first_team string second_team string match_result string winner string toss_winner string
        toss_decision string {_FILE}"""),
    "clean_player_rosters": _columns(f"id bigint match_number bigint season int team string player_name string {_FILE}"),
    "clean_deliveries": _columns(f"""
        delivery_id bigint match_id bigint season int team_name string innings_no int over int ball_no int bowler string
        batter string non_striker string runs int extras int total int extra_type string extra_runs int player_out string
        player_out_kind string player_out_fielders array<struct<name:string>> {_FILE}"""),
    "date_dim": _columns("""
        date_id bigint full_dt date day int month int year int quarter int dayofweek int dayofmonth int dayofyear int
        dayofweekname string isweekend boolean"""),
    "referee_dim": _columns("referee_id bigint referee string"),
    "tv_umpire_dim": _columns("tv_umpire_id bigint tv_umpire string"),
    "umpires_dim": _columns("umpire_id bigint umpire string"),
    "team_dim": _columns("team_id bigint team_name string"),
    "season_dim": _columns("season_id bigint season string"),
    "player_dim": _columns("player_id bigint player_name string team_name string season_name string"),
    "venue_dim": [("venue_id", "bigint"), ("venue_name", "string"), ("city", "string"), *VENUE_ATTRIBUTES],
    "match_type_dim": _columns("match_type_id bigint match_type string"),
    "play_off_dim": _columns("play_off_id bigint play_offs string"),
    "match_fact": [
        *_columns("""
            match_id bigint season_id bigint season_match int play_off_id bigint date_id bigint referee_id bigint
            tv_umpire_id bigint umpire_id1 bigint umpire_id2 bigint team_a_id bigint team_b_id bigint venue_id bigint
            match_type_id bigint total_overs int balls_per_over int"""),
        *[(f"{measure}_by_team_{side}", "bigint") for side in "ab" for measure in (
            "overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored", "fours", "sixes", "total_score",
            "wicket_lost")],
        *_columns("toss_winner_team_id bigint toss_decision string match_result string winner_team_id bigint")],
    "delivery_fact": _columns("""
        delivery_id bigint match_id bigint team_id bigint bowler_id bigint batter_id bigint non_striker_id bigint over int
        runs int extra_runs int extra_type string player_out string player_out_kind string"""),
}


def ddl(table: str) -> str:
    """The declared columns of a table as a schema for readers."""
    return ", ".join(f"`{name}` {kind}" for name, kind in TABLE_COLUMNS[table])
