"""Writing and reading the raw, clean and consumption layers as Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.operators.lookup import sized

#: Jobs that one session runs side by side.
AT_ONCE = 6

T = TypeVar("T")


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to the new folder ``<folder>/<name>`` and return the stored table.

    The folder must not exist yet: nothing is ever replaced. Spark's commit
    protocol publishes the files only when the job commits, so a failed write
    never leaves a half-written table in place.
    """
    path = f"{folder.rstrip('/')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def at_once(steps: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent steps side by side; small jobs then fill the cores that others leave idle.

    If one fails, the others end and its error is raised.
    """
    with ThreadPoolExecutor(AT_ONCE) as pool:
        running = {name: pool.submit(step) for name, step in steps.items()}
    return {name: step.result() for name, step in running.items()}


def write_attempt(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write one batch to ``<folder>/batch_id=<b>/attempt=<new id>``; return the attempt id.

    A batch that is written again (a retry, a replayed micro-batch) lands in a
    new attempt folder beside the old one; nothing is overwritten or deleted.
    """
    attempt = "a" + uuid.uuid4().hex
    df.write.parquet(f"{folder.rstrip('/')}/batch_id={batch_id}/attempt={attempt}")
    return attempt


def read_batches(spark, folder: str, committed: DataFrame | None = None) -> DataFrame:
    """Rows of one committed attempt per batch written by :func:`write_attempt`.

    With ``committed`` (``batch_id``, ``attempt`` pairs) only those attempts are
    read; otherwise each batch's greatest attempt id, since every attempt of a
    batch holds the same rows.
    """
    rows = spark.read.parquet(folder)
    chosen = committed
    if chosen is None:
        chosen = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(sized(chosen.select("batch_id", "attempt").distinct()),
                     ["batch_id", "attempt"], "left_semi").drop("attempt")


def conform_columns(df: DataFrame, schema) -> DataFrame:
    """``df`` in the column order and types of ``schema``; absent columns are typed NULLs."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def append_table(df: DataFrame, folder: str, name: str, schema) -> DataFrame:
    """Append ``df`` to ``<folder>/<name>`` by column name, conformed to ``schema``."""
    path = f"{folder.rstrip('/')}/{name}"
    conform_columns(df, schema).write.mode("append").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
