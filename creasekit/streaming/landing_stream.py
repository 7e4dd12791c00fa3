"""Continuous ingest of landed files with Structured Streaming.

The landing folder is read as a file stream. Every sink is a
``foreachBatch`` that writes ``<out>/batch_id=<b>/attempt=<id>``: a
micro-batch replayed after a failure writes the same rows to a new attempt
folder, and readers take one attempt per batch, so together with the
checkpoint each batch counts exactly once and nothing is ever overwritten.
Results are read back from the sink folders as ordinary tables.

State is kept only where the answer needs it: version keys for the
de-duplication, and one row per record for the latest-version views. For
large state, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creasekit.schemas import LANDING
from creasekit.sources import landing
from creasekit.sources.layers import read_batches, write_attempt


def read_landing_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing upload log under ``folder`` (and its subfolders) as a stream of rows."""
    reader = spark.readStream.schema(LANDING).option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _batch_writer(out: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, out, batch_id)
    return sink


def run_to_end(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, resuming from ``checkpoint``, then stop."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def dedupe_versions(stream: DataFrame) -> DataFrame:
    """Drop repeated upload-log rows: one row per (name, time, content key)."""
    return (stream.withColumn("stg_file_hashkey", landing.content_key(F.col("body")))
                  .dropDuplicates(landing.VERSION))


def stream_ingest(stream: DataFrame, raw_out: str, quarantine_out: str, checkpoint: str) -> None:
    """Parse each new file version once; append accepted records and quarantine rejects."""
    parsed = landing.parse_versions(dedupe_versions(stream))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_attempt(landing.accepted_records(batch), raw_out, batch_id)
        write_attempt(landing.quarantine(batch), quarantine_out, batch_id)
        batch.unpersist()

    run_to_end(parsed, write, checkpoint)


def stream_dedupe(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Write each distinct upload-log row once."""
    rows = dedupe_versions(stream).select("file_name", "modified_ts", "file_size", "body")
    run_to_end(rows, _batch_writer(out), checkpoint)


def innings_summary(innings: Column) -> Column:
    """Per innings of a record: team, balls, runs (sum of totals), wicket entries."""
    def over_sum(o, f):
        return F.aggregate(o["deliveries"], F.lit(0).cast("long"),
                           lambda acc, d: acc + F.coalesce(f(d), F.lit(0)).cast("long"))

    def innings_sum(i, f):
        return F.coalesce(F.aggregate(i["overs"], F.lit(0).cast("long"),
                                      lambda acc, o: acc + F.coalesce(over_sum(o, f), F.lit(0))),
                          F.lit(0).cast("long"))
    return F.transform(innings, lambda i: F.struct(
        i["team"].alias("team"),
        innings_sum(i, lambda d: F.lit(1)).alias("balls"),
        innings_sum(i, lambda d: d["runs"]["total"]).alias("runs"),
        innings_sum(i, lambda d: F.array_size(d["wickets"])).alias("wickets")))


def stream_latest_records(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep, per (file name, record number), the latest accepted version's season
    and innings summary, as a change log of updated records per batch."""
    acc = landing.accepted_records(landing.parse_versions(
        stream.withColumn("stg_file_hashkey", landing.content_key(F.col("body")))))
    rec = acc.select("stg_file_name", "stg_file_row_number",
                     F.struct(F.col("stg_modified_ts"), F.col("stg_file_hashkey")).alias("version"),
                     F.col("info.season").alias("season"),
                     innings_summary(F.col("innings")).alias("innings"))
    latest = rec.groupBy("stg_file_name", "stg_file_row_number").agg(
        F.max_by(F.struct("season", "innings", "version"), "version").alias("latest"))
    run_to_end(latest, _batch_writer(out), checkpoint, output_mode="update")


def read_latest_records(spark: SparkSession, out: str) -> DataFrame:
    """The current state of :func:`stream_latest_records`: the last update per record."""
    log = read_batches(spark, out)
    return (log.groupBy("stg_file_name", "stg_file_row_number")
               .agg(F.max_by("latest", "batch_id").alias("latest"))
               .select("stg_file_name", "stg_file_row_number", "latest.*"))


def latest_match_totals(records: DataFrame) -> DataFrame:
    """Runs and wicket entries per record and innings team (teams with balls)."""
    t = records.select("stg_file_name", "stg_file_row_number", F.explode("innings").alias("i"))
    agg = t.groupBy("stg_file_name", "stg_file_row_number", F.col("i.team").alias("team")).agg(
        F.sum("i.balls").alias("__balls"), F.sum("i.runs").cast("long").alias("runs"),
        F.sum("i.wickets").cast("long").alias("wickets"))
    return agg.where(F.col("__balls") > 0).select(
        F.col("stg_file_name").alias("file_name"),
        F.col("stg_file_row_number").alias("file_row_number"), "team", "runs", "wickets")


def season_match_counts(records: DataFrame) -> DataFrame:
    """Number of current records per season label."""
    return records.groupBy("season").agg(F.count(F.lit(1)).alias("matches"))
