"""The current version of a record, and match numbers of repeated records."""

from __future__ import annotations

from pyspark.sql import functions as F

from creasekit.plans import clean


def _raw(spark, rows):
    """Rows of (revision, file, hash, day of the load, note)."""
    df = spark.createDataFrame(rows, "rev bigint, file string, hash string, day string, note string")
    return df.select(
        F.struct(F.col("rev").alias("revision")).alias("meta"), F.col("file").alias("stg_file_name"),
        F.lit(1).cast("long").alias("stg_file_row_number"), F.col("hash").alias("stg_file_hashkey"),
        F.to_timestamp("day").alias("stg_modified_ts"),
        F.lit(None).cast("struct<dates:array<string>,event:struct<match_number:int>>").alias("info"), "note")


ROWS = [(1, "a", "h1", "2030-01-01", "old"), (2, "a", "h2", "2029-01-01", "revised"),
        (1, "b", "h3", "2030-01-01", "early"), (1, "b", "h4", "2030-01-02", "late"),
        (1, "c", "h5", "2030-01-01", "repeat"), (1, "c", "h5", "2030-01-01", "repeat"),
        (1, "d", "h6", "2030-01-01", "single"),
        (None, None, "h7", None, "nameless"), (1, None, "h8", None, "nameless, revised")]


def test_one_current_row_per_record(spark):
    got = clean.current_documents(_raw(spark, ROWS), [F.col("note")]).collect()
    assert sorted((r.stg_file_name or "", r.note) for r in got) == [
        ("", "nameless, revised"), ("a", "revised"), ("b", "late"), ("c", "repeat"), ("d", "single")]


def test_no_rows(spark):
    assert clean.current_documents(_raw(spark, ROWS).where("false"), [F.col("note")]).count() == 0


def test_each_repeat_has_its_own_match_number(spark):
    numbers = clean.match_numbers(_raw(spark, ROWS))
    assert sorted(r.match_number for r in numbers.collect()) == list(range(1, len(ROWS) + 1))
