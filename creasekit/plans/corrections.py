"""What changed between the versions of a match document that was delivered again."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creasekit.functions.text import null_tokens_deep
from creasekit.schemas import INFO, INNINGS, RAW_COLUMNS

RECORD = ["stg_file_name", "stg_file_row_number"]


def _fields(value: Column, dtype: T.DataType, path: str) -> Iterator[tuple[str, Column, T.DataType]]:
    """Every path below a struct that ends in a plain value, a list or a map."""
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from _fields(value[f.name], f.dataType, f"{path}.{f.name}")
    else:
        yield path, value, dtype


def _ordered(value: Column, dtype: T.DataType) -> Column:
    """``value`` with its maps as entries in key order, so that equal maps look alike."""
    if isinstance(dtype, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_ordered(value[f.name], f.dataType).alias(f.name)
                                                    for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda e: _ordered(e, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform(F.array_sort(F.map_keys(value)), lambda k: F.struct(
            k.alias("key"), _ordered(F.element_at(value, k), dtype.valueType).alias("value")))
    return value


def _comparable(value: Column, dtype: T.DataType) -> Column:
    """Plain values as text; lists and maps as a digest of their content."""
    clean = null_tokens_deep(value, dtype)
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return F.sha2(F.to_json(_ordered(clean, dtype)), 256)
    return clean.cast("string")


def redelivery_corrections(*layers: DataFrame) -> DataFrame:
    """Fields in which a version of a record differs from the version before it.

    ``layers`` are tables of raw records; one version may occur in several of them
    and repeatedly. Versions follow each other by revision, load time and content
    key. Lists, maps and the innings are reported as changed, without their values.

    Documents are reduced to plain values and digests before the shuffle, so no
    innings move, and a window holds the few versions of one record.
    """
    rows = layers[0].select(*RAW_COLUMNS)
    for more in layers[1:]:
        rows = rows.unionByName(more.select(*RAW_COLUMNS))
    fields = [*_fields(F.col("info"), INFO, "info"), ("innings", F.col("innings"), INNINGS)]
    rank = F.struct(F.col("meta.revision").alias("revision"), F.col("stg_modified_ts").alias("ts"))
    values = F.array(*[_comparable(value, dtype) for _, value, dtype in fields])
    versions = (rows.select(*RECORD, "stg_file_hashkey", rank.alias("rank"), values.alias("new"))
                .groupBy(*RECORD, "stg_file_hashkey")
                .agg(F.max(F.struct("rank", "new")).alias("v"))
                .select(*RECORD, F.col("stg_file_hashkey").alias("new_hashkey"), "v.rank", "v.new"))

    in_turn = Window.partitionBy(*RECORD).orderBy("rank", "new_hashkey")
    pairs = (versions.withColumn("old", F.lag("new").over(in_turn))
                     .withColumn("old_hashkey", F.lag("new_hashkey").over(in_turn))
                     .where(F.col("old").isNotNull()))
    names = F.array(*[F.struct(F.lit(name).alias("field"),
                               F.lit(not isinstance(dtype, (T.ArrayType, T.MapType))).alias("plain"))
                      for name, _, dtype in fields])
    changed = (pairs.select(*RECORD, "old_hashkey", "new_hashkey",
                            F.explode(F.arrays_zip(names.alias("name"), "old", "new")).alias("f"))
                    .where(~F.col("f.old").eqNullSafe(F.col("f.new"))))
    return changed.select(*RECORD, "old_hashkey", "new_hashkey", "f.name.field",
                          *[F.when(F.col("f.name.plain"), F.col(f"f.{side}")).alias(f"{side}_value")
                            for side in ("old", "new")])
