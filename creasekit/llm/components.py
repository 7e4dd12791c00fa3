"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.session import run_folder
from creasekit.sources.layers import write_table


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of edges ``a``-``b``.

    Every step links nodes to the smallest node around them, first from above and
    then from below, until nothing changes; the number of edges never grows, and
    the number of steps grows with the logarithm of the longest path. No node's
    neighbours are gathered: only their minimum is. Minima are stored before the
    joins so that a node with very many neighbours can be split between tasks.
    """
    folder = run_folder(edges.sparkSession, "components")
    edges = write_table(edges.select("a", "b").where("a <> b"), folder, "edges")
    before, step = None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        low = write_table(both.groupBy("a").agg(F.min("b").alias("low"))
                          .select("a", F.least("a", "low").alias("low")), folder, f"low-{step}")
        above = write_table(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .distinct(), folder, f"above-{step}")
        low = write_table(above.groupBy("a").agg(F.min("b").alias("low")), folder, f"lower-{step}")
        edges = write_table(above.join(low, "a").where("b <> low").select("b", "low").union(low).distinct()
                            .toDF("a", "b"), folder, f"edges-{step}")
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, step = after, step + 1
