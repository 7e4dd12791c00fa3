"""Read the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("match_docs", "landing_files", "venue_ref", "venue_rules")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def match_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_docs")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def venue_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "venue_rules")


def venue_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "venue_ref")
