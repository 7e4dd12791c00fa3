"""Models recover patterns planted in made-up seasons, measured on held-out matches."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from creasekit.plans import models
from docs import made_up_raw


@pytest.fixture(scope="module")
def raw(spark):
    return made_up_raw(spark, {"2030": 40, "2031": 40, "2032": 20}).cache()


def test_winner_model_learns_the_toss(raw):
    p = models.match_winner_model(raw)
    assert p.select("season").distinct().collect()[0][0] == "2032"
    acc = p.agg(F.avg((F.col("winner") == F.col("predicted_winner")).cast("double"))).first()[0]
    assert acc >= 0.9


def test_winner_model_predicts_after_an_observed_query(spark, raw):
    rows = Observation()
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("n")).collect()
    assert rows.get == {"n": 3}
    assert {r.season for r in models.match_winner_model(raw).collect()} == {"2032"}


def test_projection_is_close_on_held_out_innings(raw):
    p = models.innings_total_projection(raw)
    assert p.agg(F.min("final_total"), F.max("final_total")).first() == (160, 160)
    err = p.agg(F.max(F.abs(F.col("projected_total") - F.col("final_total")))).first()[0]
    assert err < 5


def test_roles_are_recovered(raw):
    roles = {r.player_name: r.role for r in models.player_role_clusters(raw).collect()}
    assert roles["North Keeper"] == "keeper"
    assert roles["North Opener 0"] == "batter"
    assert roles["South Bowler 1"] == "bowler"
