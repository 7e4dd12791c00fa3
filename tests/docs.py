"""Small hand-made match documents for tests. All names and places are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from creasekit.schemas import LANDING

WORKED_MATCH = {
    "meta": {"data_version": "1.0.0", "created": "2031-04-03", "revision": 1},
    "info": {
        "match_type": "T20", "team_type": "club", "gender": "male", "overs": 20,
        "season": "2030/31", "event": {"match_number": 9}, "dates": ["2031-04-01", "2031-04-02"],
        "city": "Northport", "venue": "Harbour Oval, Northport", "teams": ["Amber", "Birch"],
        "toss": {"winner": "Birch", "decision": "field"}, "outcome": {"winner": "Amber"},
        "officials": {"match_referees": ["R One"], "umpires": ["U One", "U Two"]},
        "players": {"Amber": ["A1", "A2"], "Birch": ["B1", "B2"]}},
    "innings": [
        {"team": "Amber", "overs": [
            {"over": 0, "deliveries": [
                {"batter": "A1", "bowler": "B1", "non_striker": "A2",
                 "runs": {"batter": 4, "extras": 0, "total": 4}},
                {"batter": "A1", "bowler": "B1", "non_striker": "A2",
                 "runs": {"batter": 0, "extras": 3, "total": 3},
                 "extras": {"byes": 2, "noballs": 1}}]},
            {"over": 1, "deliveries": [
                {"batter": "A2", "bowler": "B2", "non_striker": "A1",
                 "runs": {"batter": 6, "extras": 0, "total": 6}}]}]},
        {"team": "Birch", "overs": [
            {"over": 0, "deliveries": [
                {"batter": "B1", "bowler": "A1", "non_striker": "B2",
                 "runs": {"batter": 5, "extras": 0, "total": 5}},
                {"batter": "B1", "bowler": "A1", "non_striker": "B2",
                 "runs": {"batter": 0, "extras": 0, "total": 0},
                 "wickets": [{"player_out": "B1", "kind": "caught",
                              "fielders": [{"name": "A2"}]}]}]}]}]}


def landing_rows(spark: SparkSession, files: list[tuple[str, str, str]]) -> DataFrame:
    """Upload-log rows from (file name, ISO time, body text)."""
    rows = [(n, dt.datetime.fromisoformat(t), len(b.encode("utf-8")), b) for n, t, b in files]
    return spark.createDataFrame(rows, LANDING)


def body(*docs) -> str:
    return json.dumps(docs[0]) if len(docs) == 1 else json.dumps(list(docs))


def made_up_season(season: str, matches: int, seed: int) -> list[dict]:
    """Made-up documents with planted patterns: the toss winner always wins;
    openers only bat, bowlers only bowl, and each team's keeper makes the stumpings;
    every team scores 8 runs an over."""
    import random
    rnd = random.Random(seed)
    teams = ["North", "South", "East", "West"]
    docs = []
    for i in range(matches):
        a, b = rnd.sample(teams, 2)
        toss = rnd.choice([a, b])
        d = {"meta": {"data_version": "1", "created": f"{season[:4]}-05-01", "revision": 1},
             "info": {"season": season, "dates": [f"{season[:4]}-04-{1 + i % 28:02d}"],
                      "event": {"match_number": i + 1}, "teams": [a, b], "venue": "Made Up Oval",
                      "toss": {"winner": toss, "decision": rnd.choice(["bat", "field"])},
                      "outcome": {"winner": toss}, "players": {}},
             "innings": []}
        for bat, bowl in ((a, b), (b, a)):
            overs = []
            for o in range(20):
                balls = []
                for k in range(6):
                    ball = {"batter": f"{bat} Opener {k % 2}", "bowler": f"{bowl} Bowler {o % 3}",
                            "non_striker": f"{bat} Opener {(k + 1) % 2}",
                            "runs": {"batter": 1, "extras": 0, "total": 1}}
                    if k == 5:
                        ball["runs"] = {"batter": 3, "extras": 0, "total": 3}
                    if o % 7 == 6 and k == 0:
                        ball["wickets"] = [{"player_out": ball["batter"], "kind": "stumped",
                                            "fielders": [{"name": f"{bowl} Keeper"}]}]
                    balls.append(ball)
                overs.append({"over": o, "deliveries": balls})
            d["innings"].append({"team": bat, "overs": overs})
        docs.append(d)
    return docs


def made_up_raw(spark: SparkSession, seasons: dict[str, int]) -> DataFrame:
    """A raw layer from :func:`made_up_season` documents, one file per document."""
    from creasekit.sources import landing
    files = []
    for s_i, (season, n) in enumerate(seasons.items()):
        for i, d in enumerate(made_up_season(season, n, seed=s_i)):
            files.append((f"made/{season[:4]}_{i}.json", f"{season[:4]}-06-01T00:00:00", json.dumps(d)))
    rows = landing_rows(spark, files)
    return landing.accepted_records(landing.parse_versions(landing.file_versions(rows)))
