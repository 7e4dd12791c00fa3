"""The operators of this package over whole tables: ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasekit.llm import (
    decontamination, main_text, near_duplicates, packing, personal_data, quality, sharding, token_files, toxicity)
from creasekit.sources.tables import read_table


SHARDS = 16


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return main_text.extract(read_table(spark, data_dir, "pages"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold addresses, card and phone numbers, and secrets."""
    return personal_data.summarize(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable shuffle of all documents into shards of equal counts.

    ``grown_shard`` is NULL: under this law another shard count moves most rows.
    """
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it and its host pass."""
    return quality.score(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, over links."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = decontamination.find_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids begin in the files written for all documents, and their checksum."""
    folder = token_files.write_token_files(read_table(spark, data_dir, "documents"))
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
