"""Dense keys equal a global row number and do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from creasekit.operators.keys import with_dense_key, with_sum_before


def test_dense_key_equals_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"),
                                     (F.col("id") % 3).alias("g"))
    got = with_dense_key(df, "k", ["g", "v"], partitions=7)
    want = df.withColumn("k", F.row_number().over(Window.orderBy("g", "v")))
    assert got.select("g", "v", "k").exceptAll(want.select("g", "v", "k")).count() == 0
    assert got.count() == 5000


def test_dense_key_ignores_partition_count(spark):
    df = spark.range(0, 2000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b"))
    a = with_dense_key(df.repartition(3), "k", ["a", "b"], partitions=2)
    b = with_dense_key(df.repartition(11), "k", ["a", "b"], partitions=13)
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_dense_key_puts_nulls_last(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",)], "x string")
    got = [tuple(r) for r in with_dense_key(df, "k", ["x"]).orderBy("k").collect()]
    assert got == [("a", 1), ("b", 2), (None, 3)]


def test_hot_key_is_split_across_partitions(spark):
    # one value holds most rows; the full key still spreads them
    df = spark.range(0, 3000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("hot"),
                                     F.col("id"))
    got = with_dense_key(df, "k", ["hot", "id"], partitions=6)
    assert got.agg(F.min("k"), F.max("k"), F.countDistinct("k")).first() == (1, 3000, 3000)


def test_sums_before_cross_block_borders(spark, monkeypatch):
    monkeypatch.setattr("creasekit.operators.keys.BLOCK_ROWS", 7)
    df = spark.range(1, 51).select(F.col("id").alias("n"), (F.col("id") % 4).alias("rows"))
    got = {r.n: r.before for r in with_sum_before(df, "before", "n", "rows").collect()}
    assert got == {n: sum(k % 4 for k in range(1, n)) for n in range(1, 51)}
