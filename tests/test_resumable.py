"""Incremental ingest stops and resumes without loading a file version twice."""

from __future__ import annotations

import copy

from creasekit.schemas import RAW
from creasekit.sources import landing, resumable
from docs import WORKED_MATCH, body, landing_rows


def _rows(spark):
    files = []
    for i in range(7):
        d = copy.deepcopy(WORKED_MATCH)
        d["info"]["season"] = str(2030 + i)
        files.append((f"cricket/json/{i}.json", f"2031-05-0{i + 1}T00:00:00", body(d)))
    files.append(files[2])  # a repeated log row
    files.append(("cricket/json/1.json", "2031-06-01T00:00:00", body(WORKED_MATCH)))  # re-delivery
    return landing_rows(spark, files)


def _canon(df):
    return sorted((r.stg_file_name, r.stg_file_row_number, r.stg_file_hashkey) for r in df.collect())


def test_stop_and_resume_equals_upsert(spark, scratch):
    rows = _rows(spark)
    raw = landing.accepted_records(landing.parse_versions(landing.file_versions(rows))).limit(0)
    parsed = landing.parse_versions(landing.file_versions(rows))
    expected = landing.upsert(raw, landing.accepted_records(parsed), parsed)
    state = f"{scratch}/state"
    assert resumable.run_batches(spark, rows, state, batch_size=3, max_batches=1) == 1
    # a stop in the middle of the next batch: its records exist but it was never committed
    half = landing.accepted_records(landing.parse_versions(landing.file_versions(rows)))
    half.write.parquet(f"{state}/records/batch_id=1/attempt=astopped")
    assert len(_canon(resumable.committed_records(spark, state))) == 3
    done = resumable.run_batches(spark, rows, state, batch_size=3)
    assert done == 2  # five versions left: batches of 3 and 2
    assert resumable.run_batches(spark, rows, state, batch_size=3) == 0
    got = resumable.resume_ingest(spark, raw, rows, state, batch_size=3)
    assert _canon(got) == _canon(expected)
    ledger = resumable.committed(spark, state)
    assert ledger.count() == ledger.dropDuplicates(landing.VERSION).count() == 8
    assert RAW.fieldNames() == ["meta", "info", "innings", "stg_file_name", "stg_file_row_number",
                                "stg_file_hashkey", "stg_modified_ts"]


def test_the_number_of_batches_does_not_grow_with_the_backlog(spark, scratch, monkeypatch):
    monkeypatch.setattr(resumable, "BATCHES", 2)
    monkeypatch.setattr(resumable, "SMALLEST_BATCH", 1)
    files = landing_rows(spark, [(f"{k}.json", "2030-01-01T00:00:00", body()) for k in range(7)])
    plan, first, last = resumable.plan_batches(spark, files, scratch, None)
    assert (first, last) == (0, 1)
    assert sorted(r["count"] for r in plan.groupBy("batch_id").count().collect()) == [3, 4]
