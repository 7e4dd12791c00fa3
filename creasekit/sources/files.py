"""Landed JSON files read straight from a folder.

Each file (plain or gzip-compressed, found recursively) becomes one
upload-log row: its path, modification time, size in UTF-8 bytes and text.
The rows then go through the same parsing as the upload log
(:mod:`creasekit.sources.landing`), so a file holding an outer array yields
one record per element and a broken file is quarantined, not fatal.
Whole-file reads cannot be split, so parallelism comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed_files(spark: SparkSession, folder: str, relative: bool = True) -> DataFrame:
    """Upload-log rows (``file_name``, ``modified_ts``, ``file_size``, ``body``) for
    every file under ``folder``; with ``relative`` the names drop the folder prefix."""
    t = (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(folder)
              .select("value", F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_modification_time").alias("mtime")))
    name = F.col("path")
    if relative:
        prefix = folder.rstrip("/") + "/"
        name = F.regexp_replace(name, r"^.*?" + _quote(prefix.lstrip("/")), "")
    return t.select(name.alias("file_name"), F.col("mtime").cast("timestamp_ntz").alias("modified_ts"),
                    F.octet_length("value").cast("long").alias("file_size"),
                    F.col("value").alias("body"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path, size and modification time of every file under ``folder`` (contents unread)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
                 .select("path", "length", "modificationTime"))


def _quote(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)
