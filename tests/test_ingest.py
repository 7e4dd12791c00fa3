"""Landed files: record splitting, rejection rules, lineage, quarantine and upsert."""

from __future__ import annotations

import copy
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from creasekit.sources import landing
from docs import WORKED_MATCH, body, landing_rows


def doc(**info):
    d = copy.deepcopy(WORKED_MATCH)
    d["info"].update(info)
    return d


@pytest.fixture(scope="module")
def files(spark):
    good = body(doc())
    pair = body(doc(season=2031), doc(city="null"))
    no_innings = copy.deepcopy(WORKED_MATCH)
    del no_innings["innings"]
    mixed = body(doc(venue="Pier Park"), no_innings)
    pretty = json.dumps(doc(city=""), indent=2, ensure_ascii=True)
    # made-up broken upload: the JSON text stops half way
    truncated = good[: len(good) // 2]
    return landing_rows(spark, [
        ("cricket/json/1.json", "2031-05-01T00:00:00", good),
        ("cricket/json/1.json", "2031-05-01T00:00:00", good),  # the same log row twice
        ("cricket/json/batch_2.json", "2031-05-02T00:00:00", pair),
        ("cricket/json/3.json", "2031-05-03T00:00:00", mixed),
        ("cricket/json/4.json", "2031-05-04T00:00:00", pretty),
        ("cricket/json/5.json", "2031-05-05T00:00:00", truncated),
        ("cricket/json/6.json", "2031-05-06T00:00:00", body(dict(doc(), innings=[]))),
    ])


@pytest.fixture(scope="module")
def parsed(files):
    return landing.parse_versions(landing.file_versions(files)).cache()


def test_records_and_lineage(parsed):
    acc = landing.accepted_records(parsed)
    got = sorted((r.stg_file_name, r.stg_file_row_number) for r in acc.collect())
    assert got == [("cricket/json/1.json", 1), ("cricket/json/3.json", 1),
                   ("cricket/json/4.json", 1), ("cricket/json/6.json", 1),
                   ("cricket/json/batch_2.json", 1), ("cricket/json/batch_2.json", 2)]
    key = acc.where("stg_file_name = 'cricket/json/1.json'").first().stg_file_hashkey
    assert key == hashlib.md5(body(doc()).encode("utf-8")).hexdigest()


def test_null_tokens_and_numeric_season(parsed):
    acc = landing.accepted_records(parsed)
    b = {r.stg_file_row_number: (r.season, r.city) for r in
         acc.where("stg_file_name = 'cricket/json/batch_2.json'")
            .select("stg_file_row_number", "info.season", "info.city").collect()}
    assert b == {1: ("2031", "Northport"), 2: ("2030/31", None)}
    pretty = acc.where("stg_file_name = 'cricket/json/4.json'").select("info.city").first()[0]
    assert pretty is None


def test_quarantine(parsed):
    q = {r.file_name: (r.reason, r.records_rejected, r.records_accepted)
         for r in landing.quarantine(parsed).collect()}
    assert q == {"cricket/json/3.json": ("missing_root", 1, 1),
                 "cricket/json/5.json": ("unparseable", 0, 0)}


def test_counts(parsed):
    c = landing.ingest_counts(parsed).first().asDict()
    assert c == {"records_seen": 7, "records_accepted": 6, "records_rejected": 1,
                 "files_unparseable": 1}


def test_a_newer_rejected_version_leaves_old_rows_in_place(spark):
    """The bodies after the first are deliberately broken or lack a root."""
    good = body(doc())
    landed = landing_rows(spark, [
        ("a.json", "2031-05-02T00:00:00", good), ("a.json", "2031-05-03T00:00:00", good + " rest"),
        ("b.json", "2031-05-02T00:00:00", good), ("b.json", "2031-05-04T00:00:00", "[{}]"),
        ("c.json", "2031-05-02T00:00:00", good)])
    parsed = landing.parse_versions(landing.file_versions(landed))
    acc = landing.accepted_records(parsed)
    old = acc.withColumn("stg_file_hashkey", F.lit("old")).where("stg_file_name <> 'c.json'")
    merged = landing.upsert(old, acc, parsed).collect()
    assert sorted((r.stg_file_name, r.stg_file_hashkey == "old") for r in merged) == [
        ("a.json", True), ("b.json", True), ("c.json", False)]


def test_only_whole_json_bodies_are_taken(spark):
    """Bodies with something before or after the value are broken on purpose."""
    good = body(doc())
    bodies = [good, f"\n[{good},{good}] ", f"{good}{good}", f"{good} text", f'{good},"seal":1', f'{good},"x":{good}',
              good[:-1], "", " "]
    landed = landing_rows(spark, [(f"{i}.json", "2031-05-02T00:00:00", b) for i, b in enumerate(bodies)])
    parsed = landing.parse_versions(landing.file_versions(landed)).groupBy("file_name").agg(
        F.max("status").alias("status"), F.count("record_no").alias("records")).orderBy("file_name").collect()
    assert [(r.status, r.records) for r in parsed] == [("accepted", 1), ("accepted", 2)] + [("unparseable", 0)] * 7
    assert landing.preview(landed, "1.json").where("info IS NOT NULL").count() == 2
    assert landing.preview(landed, "2.json").count() == 0


def test_upsert_replaces_whole_file_names(spark, parsed):
    acc = landing.accepted_records(parsed)
    raw = acc.where("stg_file_name <> 'cricket/json/3.json'")
    newer = (acc.where("stg_file_name = 'cricket/json/1.json'")
                .withColumn("stg_modified_ts", F.col("stg_modified_ts") + F.expr("INTERVAL 1 DAY"))
                .withColumn("stg_file_hashkey", F.lit("f" * 32)))
    merged = landing.upsert(raw.unionByName(raw.where("stg_file_name = 'cricket/json/4.json'")), newer,
                            newer.selectExpr(
                                "stg_file_name AS file_name", "stg_modified_ts AS modified_ts", "stg_file_hashkey"))
    got = sorted((r.stg_file_name, r.stg_file_hashkey == "f" * 32) for r in merged.collect())
    assert got == [("cricket/json/1.json", True), ("cricket/json/4.json", False),
                   ("cricket/json/4.json", False), ("cricket/json/6.json", False),
                   ("cricket/json/batch_2.json", False), ("cricket/json/batch_2.json", False)]


def test_preview_keeps_document_order(spark, files):
    p = landing.preview(files, "cricket/json/batch_2.json").orderBy("file_row_number").collect()
    assert [r.file_row_number for r in p] == [1, 2]
    assert p[0].meta == '{"data_version":"1.0.0","created":"2031-04-03","revision":1}'
    assert json.loads(p[1].info)["city"] == "null"
    assert landing.preview(files, "cricket/json/5.json").count() == 0
    assert landing.preview(files, "missing.json").count() == 0


def test_inventory(spark, files):
    inv = {r.file_name: r.uploads for r in landing.inventory(files).collect()}
    assert inv["cricket/json/1.json"] == 1 and len(inv) == 6


def test_documents_are_not_shuffled_to_replace_one_file(spark, scratch):
    """Many made-up versions of one file: the one name that they replace is sent to the documents."""
    rows = landing_rows(spark, [("made/one.json", "2031-04-02T00:00:00", body(doc(city=f"Town {i}"))) for i in range(300)])
    parsed = landing.stage(rows, scratch)
    raw = landing.accepted_records(parsed)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    try:
        merged = landing.upsert(raw, raw, parsed)
        assert merged.count() == 1
        assert "SortMergeJoin" not in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
