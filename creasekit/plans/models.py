"""Models learned from the match history with Spark MLlib.

Every model is trained and scored as distributed Spark jobs; features are
built with DataFrame aggregations, never collected. Each job holds out the
latest season(s) and reports predictions for them, so accuracy is measured
on matches the model has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creasekit.functions.text import first_date
from creasekit.operators.lookup import sized
from creasekit.plans import seasons
from creasekit.plans.scorecards import credited_wickets, is_legal
from creasekit.session import run_folder
from creasekit.sources.layers import write_table


def stored(features: DataFrame) -> DataFrame:
    """The features written once: every step of a fit reads them, and none computes them again."""
    return write_table(features, run_folder(features.sparkSession, "models"), "features")


def reloaded(model: PipelineModel) -> PipelineModel:
    """The model as stored: what tasks need to predict, without the summary of its training.

    The summary of a logistic regression refers to the session, which Spark can't send to
    tasks once any query of that session has been observed.
    """
    path = f"{run_folder(SparkSession.active(), 'models')}/model"
    model.save(path)
    return PipelineModel.load(path)


def _held_out(df: DataFrame, holdout_seasons: int) -> tuple[DataFrame, DataFrame]:
    """Split by season label: the latest ``holdout_seasons`` labels are held out."""
    labels = df.select("season").distinct()
    ranked = labels.withColumn("__r", F.dense_rank().over(Window.orderBy(F.col("season").desc())))
    tagged = df.join(sized(ranked), "season")
    return (tagged.where(F.col("__r") > holdout_seasons).drop("__r"),
            tagged.where(F.col("__r") <= holdout_seasons).drop("__r"))


# ------------------------------------------------------------------ match winner

def season_form(raw: DataFrame) -> DataFrame:
    """Each team's win share in its previous season (one row per team and season)."""
    pts = seasons.season_points_table(raw)
    share = pts.select("season", "team", (F.col("won") / F.col("played")).alias("share"))
    w = Window.partitionBy("team").orderBy("season")
    return share.select("season", "team", F.lag("share").over(w).alias("prev_share"))


def winner_features(raw: DataFrame) -> DataFrame:
    """Pre-match facts of decided current matches, with the label ``a_won``."""
    cur = seasons.current(raw, "season", "teams", "venue", "toss.winner", "toss.decision",
                          "outcome.winner", "dates")
    a, b = F.get(F.col("teams"), 0), F.get(F.col("teams"), 1)
    m = cur.select("stg_file_name", "stg_file_row_number", "season", a.alias("team_a"), b.alias("team_b"),
                   F.trim(F.split_part(F.col("venue"), F.lit(","), F.lit(1))).alias("venue"),
                   (F.col("toss_winner") == a).cast("double").alias("toss_a"),
                   F.lower("toss_decision").alias("decision"),
                   F.col("outcome_winner").alias("winner"), first_date(F.col("dates")).alias("date"))
    m = m.where(F.col("winner").isNotNull() & ((F.col("winner") == F.col("team_a"))
                                                | (F.col("winner") == F.col("team_b"))))
    form = season_form(raw)
    fa = form.select("season", F.col("team").alias("team_a"), F.col("prev_share").alias("form_a"))
    fb = form.select("season", F.col("team").alias("team_b"), F.col("prev_share").alias("form_b"))
    m = m.join(fa, ["season", "team_a"], "left").join(fb, ["season", "team_b"], "left")
    return m.select("*", (F.col("winner") == F.col("team_a")).cast("double").alias("a_won")).fillna(
        {"form_a": 0.5, "form_b": 0.5, "toss_a": 0.0, "decision": "unknown", "venue": "unknown"})


def match_winner_model(raw: DataFrame, holdout_seasons: int = 1) -> DataFrame:
    """Predicted winners of held-out matches with the probability that side A wins."""
    data = stored(winner_features(raw))
    train, test = _held_out(data, holdout_seasons)
    cats = ["team_a", "team_b", "venue", "decision"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["toss_a", "form_a", "form_b"],
                              outputCol="features"),
              LogisticRegression(labelCol="a_won", regParam=0.05, maxIter=50)]
    model = reloaded(Pipeline(stages=stages).fit(train))
    scored = model.transform(test)
    p = vector_to_array("probability")[1]
    return scored.select(
        "stg_file_name", "stg_file_row_number", "season", "team_a", "team_b", "winner",
        F.when(F.col("prediction") == 1.0, F.col("team_a")).otherwise(F.col("team_b"))
         .alias("predicted_winner"),
        p.alias("probability_team_a"))


# --------------------------------------------------------- first-innings totals

def over_states(raw: DataFrame) -> DataFrame:
    """Score and wickets at the end of each over of every current first innings,
    with the innings' final total."""
    b = seasons.current_balls(raw, "season").where(F.col("innings_no") == 1)
    per_over = b.groupBy("stg_file_name", "stg_file_row_number", "season", "over").agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("runs"),
        F.sum(F.coalesce(F.array_size("wickets"), F.lit(0))).alias("wkts"))
    w = Window.partitionBy("stg_file_name", "stg_file_row_number").orderBy("over")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per_over.select(
        "stg_file_name", "stg_file_row_number", "season", "over",
        F.sum("runs").over(run).cast("double").alias("score"),
        F.sum("wkts").over(run).cast("double").alias("wickets"),
        F.sum("runs").over(whole).cast("double").alias("final_total"))


def innings_total_projection(raw: DataFrame, holdout_seasons: int = 1) -> DataFrame:
    """Projected first-innings totals for held-out seasons after each over."""
    data = stored(over_states(raw).withColumn("over_d", F.col("over").cast("double")))
    train, test = _held_out(data, holdout_seasons)
    stages = [VectorAssembler(inputCols=["over_d", "score", "wickets"], outputCol="features"),
              GBTRegressor(labelCol="final_total", maxIter=30, maxDepth=4, seed=7)]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select(
        "stg_file_name", "stg_file_row_number", "season", "over", F.col("score").cast("long").alias("score"),
        F.col("wickets").cast("long").alias("wickets"),
        F.col("prediction").alias("projected_total"),
        F.col("final_total").cast("long").alias("final_total"))


# ----------------------------------------------------------------- player roles

ROLES = ("batter", "bowler", "all-rounder", "keeper")


def player_stats(raw: DataFrame) -> DataFrame:
    """Career batting, bowling and keeping figures per player name."""
    b = seasons.current_balls(raw)
    bat = b.groupBy(F.col("batter").alias("player_name")).agg(
        F.count(F.lit(1)).alias("balls_faced"), F.sum("runs").alias("runs_scored"))
    bowl = b.groupBy(F.col("bowler").alias("player_name")).agg(
        F.count_if(is_legal()).alias("balls_bowled"), F.sum(credited_wickets()).alias("wickets"))
    w = b.select(F.explode("wickets").alias("w")).where(F.col("w.kind") == "stumped")
    keep = w.select(F.explode("w.fielders").alias("f")).groupBy(F.col("f.name").alias("player_name")) \
        .agg(F.count(F.lit(1)).alias("stumpings"))
    stats = bat.join(bowl, "player_name", "full").join(keep, "player_name", "full")
    return stats.where(F.col("player_name").isNotNull()).fillna(0)


def player_role_clusters(raw: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Players grouped by k-means on per-player shares, each cluster named by its centre."""
    s = player_stats(raw)
    total = F.col("balls_faced") + F.col("balls_bowled")
    feats = stored(s.select("*",
                     (F.col("balls_faced") / F.greatest(total, F.lit(1))).alias("bat_share"),
                     (F.log1p("runs_scored")).alias("log_runs"),
                     (F.log1p("wickets")).alias("log_wickets"),
                     (F.log1p("stumpings") * 3).alias("keeping")))
    cols = ["bat_share", "log_runs", "log_wickets", "keeping"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw_features"),
                            StandardScaler(inputCol="raw_features", outputCol="features"),
                            KMeans(k=k, seed=seed)]).fit(feats)
    clustered = pipe.transform(feats)
    centres = (clustered.groupBy("prediction")
                        .agg(*[F.avg(c).alias(c) for c in cols]))
    named = centres.select("prediction", _role(F.col("bat_share"), F.col("log_wickets"),
                                               F.col("keeping")).alias("role"))
    # One row per cluster: k rows.
    return clustered.join(F.broadcast(named), "prediction").select(
        "player_name", "role", F.col("prediction").alias("cluster"), "balls_faced",
        F.col("runs_scored").cast("long").alias("runs_scored"), "balls_bowled",
        F.col("wickets").cast("long").alias("wickets"), F.col("stumpings").cast("long").alias("stumpings"))


def _role(bat_share, log_wickets, keeping):
    """Role of a cluster centre: keepers stump, bowlers mostly bowl, batters mostly bat."""
    return (F.when(keeping >= 0.5, F.lit("keeper"))
             .when(bat_share >= 0.8, F.lit("batter"))
             .when(bat_share <= 0.35, F.lit("bowler"))
             .otherwise(F.lit("all-rounder")))
