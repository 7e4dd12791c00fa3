"""Jobs that must agree: streaming with batch, resumable ingest with the upsert."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creasekit import jobs
from creasekit.sources import landing, tables

KEY = ["stg_file_name", "stg_file_row_number", "stg_file_hashkey", "stg_modified_ts"]


def _keys(df):
    return sorted(tuple(r) for r in df.select(*KEY).collect())


def _same_rows(a, b) -> bool:
    """Multiset equality of two raw-layer frames (maps compared through JSON)."""
    cols = b.columns
    ja = a.select(F.to_json(F.struct(*cols)).alias("j"))
    jb = b.select(F.to_json(F.struct(*cols)).alias("j"))
    return ja.exceptAll(jb).count() == 0 and jb.exceptAll(ja).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stream_ingest_equals_batch_ingest(spark, request, folder):
    d = request.getfixturevalue(folder)
    a = jobs.stream_ingest_landing_files(spark, d)
    b = jobs.ingest_landing_files(spark, d)
    assert _keys(a) == _keys(b)
    assert _same_rows(a, b)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_resumable_ingest_equals_upsert(spark, request, folder):
    d = request.getfixturevalue(folder)
    a = jobs.resume_ingest_after_stop(spark, d, batch_size=3)
    b = jobs.upsert_raw_matches(spark, d)
    assert a.count() == b.count()
    assert _same_rows(a, b)


def test_stream_dedupe_equals_distinct(spark, odd):
    a = jobs.stream_dedupe_upload_log(spark, odd)
    rows = tables.landing_files(spark, odd)
    b = rows.dropDuplicates(["file_name", "modified_ts", "body"])
    assert a.count() == b.count()
    assert a.select("file_name", "modified_ts", "body").exceptAll(
        b.select("file_name", "modified_ts", "body")).count() == 0


def test_stream_latest_totals_equal_batch(spark, odd):
    got = jobs.stream_latest_match_totals(spark, odd)
    acc = landing.accepted_records(landing.parse_versions(landing.file_versions(
        tables.landing_files(spark, odd))))
    best = acc.groupBy("stg_file_name", "stg_file_row_number").agg(
        F.max(F.struct("stg_modified_ts", "stg_file_hashkey")).alias("b"))
    latest = acc.join(best.select("stg_file_name", "stg_file_row_number",
                                  F.col("b.stg_modified_ts").alias("stg_modified_ts"),
                                  F.col("b.stg_file_hashkey").alias("stg_file_hashkey")),
                      ["stg_file_name", "stg_file_row_number", "stg_modified_ts", "stg_file_hashkey"])
    latest = latest.dropDuplicates(["stg_file_name", "stg_file_row_number"])
    inn = latest.select("stg_file_name", "stg_file_row_number", F.explode("innings").alias("i"))
    ov = inn.select("*", F.explode("i.overs").alias("o"))
    d = ov.select("stg_file_name", "stg_file_row_number", F.col("i.team").alias("team"),
                  F.explode("o.deliveries").alias("d"))
    want = d.groupBy(F.col("stg_file_name").alias("file_name"),
                     F.col("stg_file_row_number").alias("file_row_number"), "team").agg(
        F.sum(F.coalesce("d.runs.total", F.lit(0))).cast("long").alias("runs"),
        F.sum(F.coalesce(F.size("d.wickets"), F.lit(0))).cast("long").alias("wickets"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
