"""Streaming ingest over a landing folder: restarts, repeats and late rows."""

from __future__ import annotations

import copy

from pyspark.sql import functions as F

from creasekit.sources import landing
from creasekit.sources.layers import read_batches
from creasekit.streaming import landing_stream
from docs import WORKED_MATCH, body, landing_rows


def _files(spark):
    out = []
    for i in range(6):
        d = copy.deepcopy(WORKED_MATCH)
        d["info"]["season"] = "2030" if i % 2 else "2031"
        out.append((f"cricket/json/{i}.json", f"2031-05-0{i + 1}T00:00:00", body(d)))
    fixed = copy.deepcopy(WORKED_MATCH)
    fixed["info"]["season"] = "2032"
    fixed["innings"] = fixed["innings"][:1]
    out.append(("cricket/json/0.json", "2031-07-01T00:00:00", body(fixed)))  # a corrected file
    return out


def _drop(spark, folder, name, rows):
    landing_rows(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def test_stream_ingest_restarts_exactly_once(spark, scratch):
    src, out = f"{scratch}/landing", f"{scratch}/out"
    files = _files(spark)
    _drop(spark, src, "a", files[:3] + [files[1]])
    stream = landing_stream.read_landing_stream(spark, src, max_files_per_trigger=1)
    landing_stream.stream_ingest(stream, f"{out}/raw", f"{out}/q", f"{out}/ck")
    # later uploads: a repeat of an earlier row, a late old file and new files
    _drop(spark, src, "b", [files[0], files[4], files[3]])
    _drop(spark, src, "c", files[5:])
    stream = landing_stream.read_landing_stream(spark, src, max_files_per_trigger=1)
    landing_stream.stream_ingest(stream, f"{out}/raw", f"{out}/q", f"{out}/ck")
    got = read_batches(spark, f"{out}/raw").drop("batch_id")
    want = landing.accepted_records(landing.parse_versions(landing.file_versions(
        landing_rows(spark, files))))
    key = ["stg_file_name", "stg_file_row_number", "stg_file_hashkey"]
    assert sorted(tuple(r) for r in got.select(*key).collect()) == \
        sorted(tuple(r) for r in want.select(*key).collect())


def test_stream_latest_views(spark, scratch):
    src, out = f"{scratch}/landing", f"{scratch}/latest"
    files = _files(spark)
    _drop(spark, src, "a", files[:4])
    _drop(spark, src, "b", files[4:])
    stream = landing_stream.read_landing_stream(spark, src, max_files_per_trigger=1)
    landing_stream.stream_latest_records(stream, f"{out}/log", f"{out}/ck")
    latest = landing_stream.read_latest_records(spark, f"{out}/log")
    counts = {r.season: r.matches for r in landing_stream.season_match_counts(latest).collect()}
    assert counts == {"2030": 3, "2031": 2, "2032": 1}
    totals = landing_stream.latest_match_totals(latest)
    zero = {(r.team, r.runs, r.wickets) for r in
            totals.where(F.col("file_name") == "cricket/json/0.json").collect()}
    assert zero == {("Amber", 13, 0)}
    assert totals.count() == 11
