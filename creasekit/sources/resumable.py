"""Incremental ingest that can stop anywhere and resume without loading twice.

State lives in one folder:

* ``plan/run=<r>/batch_id=<b>``: the pending file versions of one run, each
  assigned to a batch in ``modified_ts`` order (written once per run, so a
  batch reads only its own partition instead of rescanning the landing table)
* ``records/batch_id=<b>/attempt=<a>``: accepted records of one attempt at batch ``b``
* ``ledger/batch_id=<b>/attempt=<a>``: the file versions of that attempt;
  written last, it is the commit point of the batch

Readers only trust attempts that have a ledger entry, so output of a
half-done batch is never visible, and a restart plans only versions that no
committed batch holds. Every write goes to a new folder; nothing is
overwritten or deleted. Spark's commit protocol publishes each write whole.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creasekit.operators.keys import with_dense_key
from creasekit.operators.lookup import sized
from creasekit.schemas import RAW
from creasekit.sources import landing

#: Without a given batch size, a backlog is taken in at most this many batches.
BATCHES = 20
#: Files of a batch at least, while there are as many.
SMALLEST_BATCH = 50

_SEQ = "__seq"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is there. Any other failure to read it is raised, not taken for a first run."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def committed(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = f"{state_dir}/ledger"
    return spark.read.parquet(path) if _exists(spark, path) else None


def plan_batches(spark: SparkSession, landing_rows: DataFrame, state_dir: str,
                 batch_size: int | None) -> tuple[DataFrame | None, int, int]:
    """Assign every uncommitted file version to a batch; return the plan and its batch range."""
    versions = landing.file_versions(landing_rows)
    ledger = committed(spark, state_dir)
    base = 0
    if ledger is not None:
        versions = versions.join(ledger.select(*landing.VERSION), landing.VERSION, "left_anti")
        base = (ledger.agg(F.max("batch_id")).first()[0] or 0) + 1
    order = [F.col("modified_ts").asc_nulls_last(), F.col("file_name").asc_nulls_last(),
             F.col("stg_file_hashkey").asc_nulls_last()]
    numbered = with_dense_key(versions, _SEQ, order)
    if batch_size is None:
        # Every batch has fixed costs, so their number must not grow with the backlog.
        batch_size = max(SMALLEST_BATCH, -(-numbered.count() // BATCHES))
    planned = numbered.withColumn(
        "batch_id", (F.lit(base) + F.floor((F.col(_SEQ) - 1) / F.lit(batch_size))).cast("long"))
    path = f"{state_dir}/plan/run={uuid.uuid4().hex}"
    planned.drop(_SEQ).write.partitionBy("batch_id").parquet(path)
    if not _exists(spark, path):
        return None, base, base - 1
    plan = spark.read.parquet(path)
    last = plan.agg(F.max("batch_id")).first()[0]
    return plan, base, (base - 1 if last is None else last)


def run_batches(spark: SparkSession, landing_rows: DataFrame, state_dir: str,
                batch_size: int | None = None, max_batches: int | None = None) -> int:
    """Ingest pending file versions batch by batch; return the batches done.

    ``max_batches`` stops early, as a stopped job would; calling again resumes.
    """
    plan, first, last = plan_batches(spark, landing_rows, state_dir, batch_size)
    done = 0
    for batch_id in range(first, last + 1):
        if max_batches is not None and done >= max_batches:
            break
        rows = plan.where(F.col("batch_id") == batch_id).drop("batch_id")
        attempt = "a" + uuid.uuid4().hex
        parsed = landing.stage(rows, f"{state_dir}/parse/batch_id={batch_id}/attempt={attempt}")
        landing.accepted_records(parsed).write.parquet(
            f"{state_dir}/records/batch_id={batch_id}/attempt={attempt}")
        rows.select(*landing.VERSION).write.parquet(
            f"{state_dir}/ledger/batch_id={batch_id}/attempt={attempt}")
        done += 1
    return done


def committed_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Accepted records of committed batches only."""
    ledger = committed(spark, state_dir)
    if ledger is None:
        return spark.createDataFrame([], RAW)
    attempts = ledger.select("batch_id", "attempt").distinct()
    schema = T.StructType(RAW.fields + [T.StructField("batch_id", T.LongType()),
                                        T.StructField("attempt", T.StringType())])
    recs = spark.read.schema(schema).parquet(f"{state_dir}/records")
    return (recs.join(sized(attempts), ["batch_id", "attempt"], "left_semi")
                .drop("batch_id", "attempt"))


def resume_ingest(spark: SparkSession, raw: DataFrame, landing_rows: DataFrame, state_dir: str,
                  batch_size: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Run pending batches, then merge every committed record into ``raw``."""
    run_batches(spark, landing_rows, state_dir, batch_size, max_batches)
    versions = committed(spark, state_dir)
    return raw if versions is None else landing.upsert(raw, committed_records(spark, state_dir), versions)
