"""Elo ratings of teams from results in match order."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creasekit.functions.text import first_date
from creasekit.operators.sequential import SEQ, ordered_fold
from creasekit.plans import clean

START = 1500.0
K_FACTOR = 20.0

RATING = T.StructType([
    T.StructField("season", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])


def results(raw: DataFrame) -> DataFrame:
    """Current matches that were won, tied or ended without result, with side A's score."""
    cur = clean.current_documents(raw, [
        F.col("info.season").alias("season"), F.col("info.teams").alias("teams"),
        F.col("info.dates").alias("dates"), F.col("info.event.match_number").alias("number"),
        F.col("info.outcome.winner").alias("winner"), F.col("info.outcome.result").alias("result")])
    a, b = F.get(F.col("teams"), 0), F.get(F.col("teams"), 1)
    score = (F.when(F.col("winner") == a, F.lit(1.0)).when(F.col("winner") == b, F.lit(0.0))
              .when(F.col("winner").isNull() & (F.col("result") == "tie"), F.lit(0.5)))
    kept = cur.where(F.col("winner").isNotNull() | F.col("result").isin("tie", "no result"))
    return kept.select("stg_file_name", "stg_file_row_number", "season",
                       first_date(F.col("dates")).alias("date"), "number",
                       a.alias("team_a"), b.alias("team_b"), score.alias("score"))


def elo_step(k: float = K_FACTOR, start: float = START):
    """One chunk of the Elo recurrence: update both sides of every match in order."""
    def step(state: dict, rows: pd.DataFrame):
        out = []
        for r in rows.itertuples(index=False):
            ta, tb = r.team_a, r.team_b
            ra = state.get(ta, start) if ta is not None else None
            rb = state.get(tb, start) if tb is not None else None
            if ra is not None and rb is not None and r.score is not None and not pd.isna(r.score):
                e = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
                delta = k * (float(r.score) - e)
                ra, rb = ra + delta, rb - delta
            for t, v in ((ta, ra), (tb, rb)):
                if t is not None:
                    state[t] = v
                    out.append((r.season, t, v, getattr(r, SEQ)))
        return state, pd.DataFrame(out, columns=RATING.fieldNames())
    return step


def team_elo_ratings(raw: DataFrame, folder: str, chunk_rows: int = 200_000) -> DataFrame:
    """Each team's rating after its last match of each season it played in."""
    order = [F.col("date").asc_nulls_last(), F.col("number").asc_nulls_last(),
             F.col("stg_file_name").asc_nulls_last(), F.col("stg_file_row_number").asc_nulls_last()]
    after = ordered_fold(results(raw), order, elo_step(), {}, RATING, folder, chunk_rows)
    return (after.groupBy("season", "team")
                 .agg(F.max_by("rating", "seq").alias("rating")))
