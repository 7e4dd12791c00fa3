"""Dense, repeatable surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the full sort key and sorted inside each
partition; a row's number is the count of rows in earlier partitions plus its
position in its own partition. Only one row per partition ever meets in a
single task (the offsets), so the numbering scales with the cluster while the
result depends on the sort order alone, not on how the rows were split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasekit.session import checkpoint_root

_PID = "__part"
_POS = "__pos"
_OFF = "__offset"

# Consecutive rows that one task sums.
BLOCK_ROWS = 100_000


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def range_sorted(df: DataFrame, order: Sequence[Column | str],
                 partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order`` and sort each partition.

    Partition i then holds only rows that precede those of partition i+1.
    The result is checkpointed, so every later use sees the same partitions.
    """
    cols = _as_columns(order)
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges into fewer partitions sized to the data; merged ranges keep the
    # order, and the checkpoint fixes the outcome for every later use.
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols).checkpoint(eager=True)


def number_sorted(df: DataFrame, name: str) -> DataFrame:
    """Number rows 1..N following partition order, then order within partitions.

    ``df`` must come from :func:`range_sorted` through narrow steps only
    (projections, filters, generators, broadcast joins), which keep both the
    partitioning and the row order.
    """
    tagged = (df.withColumn(_PID, F.spark_partition_id())
                .withColumn(_POS, F.monotonically_increasing_id()
                            - F.col(_PID).cast("long") * F.lit(1 << 33)))
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFF))
    # One row per partition of the sorted rows.
    return (tagged.join(F.broadcast(offsets), _PID)
                  .withColumn(name, F.col(_OFF) + F.col(_POS) + F.lit(1))
                  .drop(_PID, _POS, _OFF))


def with_dense_key(df: DataFrame, name: str, order: Sequence[Column | str],
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N in the total order ``order`` (NULLs last by default).

    Ties in ``order`` get distinct numbers in an arbitrary order, so pass a
    total order when the numbers must be repeatable.
    """
    return number_sorted(range_sorted(df, order, partitions), name)


def with_sum_before(df: DataFrame, name: str, position: str, amount: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows with a lower ``position``.

    ``position`` is a dense key 1..N. Sums run inside blocks of consecutive
    positions and over the totals of the blocks, so a task holds one block, or
    one row per block.
    """
    rows = df.withColumn(_PID, F.floor((F.col(position) - 1) / F.lit(BLOCK_ROWS)))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(_PID).orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(_PID).agg(F.sum(amount).alias("__n"))
    offsets = totals.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFF))
    return (rows.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
                .join(offsets, _PID)
                .withColumn(name, F.col(name) + F.col(_OFF))
                .drop(_PID, _OFF))
