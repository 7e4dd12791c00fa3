"""Tables under fixed names that are replaced while others read them.

A table is a set of parts, each in a folder of its own; a small table has one.
A ledger says which folders are current. Every change writes its new parts to
new folders and then adds one file to the ledger, which names all parts of all
tables that it changes. That file appears as a whole or not at all, so readers
find either the old tables or the new ones, all together, and a change that
fails leaves the old ones current. Parts that a change doesn't touch keep their folders.

One change should run at a time. Of two that start from the same version, readers
see one as a whole.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creasekit.schemas import TABLE_COLUMNS, ddl

_LEDGER = "version long, change string, table_name string, part string, path string"

_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

#: Files that a task which writes parts keeps open, and the bytes that each holds in memory at most.
OPEN_FILES = 50
BLOCK_BYTES = 8 << 20

#: The current parts of each table: ``{table: {part: folder}}``.
Snapshot = dict[str, dict[str, str]]


def snapshot(spark: SparkSession, root: str) -> Snapshot:
    """The tables under ``root`` that are current now; empty before the first change.

    Read several tables from one snapshot to have them of the same version.
    """
    try:
        ledger = spark.read.schema(_LEDGER).parquet(f"{root}/ledger")
    except AnalysisException:
        return {}
    newest = ledger.groupBy("table_name").agg(F.max(F.struct("version", "change")).alias("newest"))
    rows = ledger.join(newest, "table_name").where(F.struct("version", "change") == F.col("newest")).collect()
    found: Snapshot = {}
    for row in rows:
        found.setdefault(row.table_name, {})[row.part] = row.path
    return found


def publish(spark: SparkSession, root: str, tables: Snapshot) -> None:
    """Make these parts current, all at once. Tables that aren't named stay as they are."""
    try:
        version = spark.read.schema(_LEDGER).parquet(f"{root}/ledger").agg(F.max("version")).first()[0]
    except AnalysisException:
        version = 0
    change = uuid.uuid4().hex
    rows = [(version + 1, change, table, part, path) for table, parts in tables.items() for part, path in parts.items()]
    # One task writes one file.
    spark.createDataFrame(rows, _LEDGER).coalesce(1).write.mode("append").parquet(f"{root}/ledger")


def read_current(spark: SparkSession, tables: Snapshot, name: str, parts: list[str] | None = None) -> DataFrame:
    """A table of a snapshot, or only some of its parts; no other folder is opened."""
    chosen = [path for part, path in tables[name].items() if parts is None or part in parts]
    if not chosen:
        return spark.createDataFrame([], ddl(name))
    reader = spark.read.schema(ddl(name)) if name in TABLE_COLUMNS else spark.read
    return reader.parquet(*chosen)


def part_name(value: str | int | None) -> str:
    """The name of the part that holds the rows of one value, fit for a folder."""
    return "null" if value is None else f"v{str(value).encode().hex()}"


def part_of(value: Column) -> Column:
    """:func:`part_name` of every row."""
    return F.when(value.isNull(), "null").otherwise(F.concat(F.lit("v"), F.lower(F.hex(F.encode(value.cast("string"), "UTF-8")))))


def read_with_part(spark: SparkSession, tables: Snapshot, name: str, parts: list[str]) -> DataFrame:
    """:func:`read_current` of a table stored in parts, with the name of each row's ``part``."""
    rows = read_current(spark, tables, name, parts)
    if not any(part in parts for part in tables[name]):
        return rows.withColumn("part", F.lit(None).cast("string"))
    return rows.withColumn("part", F.regexp_extract("_metadata.file_path", "/part=([^/]+)/[^/]+$", 1))


def write_parts(df: DataFrame, by: str, folder: str) -> dict[str, str]:
    """Write the rows of each value of the column ``by`` to a folder of its own under the new ``folder``.

    Returns the folder of each part. See :func:`write_named_parts`.
    """
    return write_named_parts(df.withColumn("part", part_of(F.col(by))), folder)


def write_named_parts(df: DataFrame, folder: str) -> dict[str, str]:
    """Write the rows of each ``part`` to a folder of its own under the new ``folder``.

    Every task keeps a file open for each part that it meets, so rows are neither
    shuffled nor sorted to bring a part together. A task that meets more parts than
    ``spark.sql.maxConcurrentOutputFileWriters`` sorts the rest of its rows; a session
    without that setting gets ``OPEN_FILES``. Returns the folder of each part.
    """
    conf = df.sparkSession.conf
    if conf.get(_WRITERS) == "0":
        conf.set(_WRITERS, str(OPEN_FILES))
    df.write.option("parquet.block.size", BLOCK_BYTES).partitionBy("part").parquet(folder)
    parts = df.sparkSession.read.parquet(folder)
    # Only the names of the folders are read.
    names = [row.part for row in parts.select("part").distinct().collect()] if "part" in parts.columns else []
    return {part: f"{folder}/part={part}" for part in names}


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Make every current table a temporary view under its name; returns the names."""
    tables = snapshot(spark, root)
    for name in tables:
        read_current(spark, tables, name).createOrReplaceTempView(name)
    return sorted(tables)
