"""Joins to dimension tables, broadcast only by their size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.session import run_folder


def sized(df: DataFrame) -> DataFrame:
    """``df`` stored under the shared folder, so that Spark knows its size.

    A join then broadcasts it below ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffles both sides above. The files are neither compressed nor
    dictionary-encoded: their size is close to that of the rows in memory.
    """
    path = f"{run_folder(df.sparkSession, 'sized')}/rows"
    df.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_key(df: DataFrame, dim: DataFrame, natural: str, key: str, left_col: str,
               out: str, how: str = "inner") -> DataFrame:
    """Attach ``dim.key`` as ``out`` where ``df[left_col] == dim[natural]``.

    The dimension's columns are renamed per call, so one dimension can play
    several roles on the same row. NULL values never match.
    """
    d = dim.select(F.col(natural).alias(f"__n_{out}"), F.col(key).alias(out))
    return (df.join(d, F.col(left_col) == F.col(f"__n_{out}"), how)
              .drop(f"__n_{out}"))
