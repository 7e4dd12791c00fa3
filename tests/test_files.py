"""JSON files on disk: plain, gzipped, outer arrays and broken files."""

from __future__ import annotations

import gzip
import os

from creasekit.sources import files, landing
from docs import WORKED_MATCH, body


def test_folder_of_files(spark, scratch):
    root = os.path.join(scratch, "land")
    os.makedirs(os.path.join(root, "cricket", "json"))
    with open(os.path.join(root, "cricket", "json", "1.json"), "w") as f:
        f.write(body(WORKED_MATCH))
    with gzip.open(os.path.join(root, "cricket", "json", "batch_2.json.gz"), "wt") as f:
        f.write(body(WORKED_MATCH, WORKED_MATCH))
    with open(os.path.join(root, "cricket", "json", "3.json"), "w") as f:
        f.write(body(WORKED_MATCH)[:100])  # made-up broken upload
    rows = files.read_landed_files(spark, root)
    names = sorted(r.file_name for r in rows.collect())
    assert names == ["cricket/json/1.json", "cricket/json/3.json", "cricket/json/batch_2.json.gz"]
    parsed = landing.parse_versions(landing.file_versions(rows))
    acc = sorted((r.stg_file_name, r.stg_file_row_number)
                 for r in landing.accepted_records(parsed).collect())
    assert acc == [("cricket/json/1.json", 1), ("cricket/json/batch_2.json.gz", 1),
                   ("cricket/json/batch_2.json.gz", 2)]
    q = [(r.file_name, r.reason) for r in landing.quarantine(parsed).collect()]
    assert q == [("cricket/json/3.json", "unparseable")]
    assert files.list_files(spark, root).count() == 3
