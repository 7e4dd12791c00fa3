"""A fold over rows in a global order, in bounded chunks.

Some results are a recurrence over the whole history (a rating after each
match depends on every earlier match), so no two rows can be processed
independently. The rows are numbered in order, written in chunks of at most
``chunk_rows`` rows (partitioned by chunk, so each chunk is read alone), and
folded chunk by chunk: one task holds one chunk, and only the fold's state,
which must stay small (for example one number per team), passes from chunk
to chunk. Outputs of every chunk are written to the run folder.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creasekit.operators.keys import with_dense_key

SEQ = "fold_seq"
_CHUNK = "__chunk"
_STATE = "__state"

Step = Callable[[dict, pd.DataFrame], tuple[dict, pd.DataFrame]]


def ordered_fold(df: DataFrame, order: list, step: Step, init: dict, out_schema: T.StructType,
                 folder: str, chunk_rows: int = 200_000) -> DataFrame:
    """Apply ``step(state, rows) -> (state, out)`` to the rows of ``df`` in ``order``.

    ``rows`` is a pandas frame of one chunk sorted by ``fold_seq`` (the 1-based
    position in ``order``); ``out`` must follow ``out_schema``. The state must
    be JSON-serialisable and small.
    """
    spark: SparkSession = df.sparkSession
    keyed = with_dense_key(df, SEQ, order)
    keyed = keyed.withColumn(_CHUNK, ((F.col(SEQ) - 1) / F.lit(chunk_rows)).cast("long"))
    keyed.write.partitionBy(_CHUNK).parquet(f"{folder}/input")
    stored = spark.read.parquet(f"{folder}/input")
    last = stored.agg(F.max(_CHUNK)).first()[0]
    schema = T.StructType(list(out_schema.fields) + [T.StructField(_STATE, T.StringType())])
    state = init
    for chunk in range(0 if last is None else last + 1):
        rows = stored.where(F.col(_CHUNK) == chunk).drop(_CHUNK).coalesce(1)
        rows.mapInPandas(_runner(step, state, out_schema), schema) \
            .write.parquet(f"{folder}/output/chunk={chunk}")
        written = spark.read.parquet(f"{folder}/output/chunk={chunk}")
        state = json.loads(written.where(F.col(_STATE).isNotNull()).select(_STATE).first()[0])
    if last is None:
        return spark.createDataFrame([], out_schema)
    out = spark.read.parquet(f"{folder}/output")
    return out.where(F.col(_STATE).isNull()).select(*out_schema.fieldNames())


def _runner(step: Step, state: dict, out_schema: T.StructType):
    names = out_schema.fieldNames()

    def run(batches):
        frames = list(batches)
        rows = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()
        if len(rows):
            rows = rows.sort_values(SEQ, kind="stable").reset_index(drop=True)
        new_state, out = step(dict(state), rows)
        out = out.reindex(columns=names)
        out[_STATE] = None
        marker = pd.DataFrame([{**{n: None for n in names}, _STATE: json.dumps(new_state)}])
        yield pd.concat([out, marker], ignore_index=True)
    return run
