"""Running sums along a linked list that is too long for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasekit.session import run_folder
from creasekit.sources.layers import write_table

#: Items that one task follows from link to link.
ITEMS = 100_000


def _coin(item: Column, toss: int) -> Column:
    """Whether the item shows tails; no item (NULL) shows heads."""
    return item.isNotNull() & (F.xxhash64(item, F.lit(toss)).bitwiseAND(F.lit(1)) == 1)


def _follow(links: DataFrame, amounts: list[str]) -> DataFrame:
    """The sums of a list that one task can hold, by steps twice as far each time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        item = rows["item"].to_numpy()
        order = np.argsort(item)
        follower = rows["next"].combine_chunks()
        has_next = np.flatnonzero(follower.is_valid().to_numpy(zero_copy_only=False))
        # The item before each; the first one is its own, and adds nothing.
        before = np.arange(len(item))
        to = order[np.searchsorted(item[order], follower.fill_null(0).to_numpy()[has_next])]
        before[to] = has_next
        sums = np.stack([rows[a].to_numpy() for a in amounts])
        sums = np.where(before == np.arange(len(item)), 0, sums[:, before])
        while (before[before] != before).any():
            sums, before = sums + sums[:, before], before[before]
        yield from pa.table([rows["item"], *map(pa.array, sums)], names=["item", *amounts]).to_batches(10_000)

    schema = ", ".join(f"{name} long" for name in ["item", *amounts])
    return links.select("item", "next", *amounts).coalesce(1).mapInArrow(run, schema)


def sums_before(links: DataFrame, amounts: list[str], items: int = ITEMS) -> DataFrame:
    """For every ``item`` of a list, the sums of ``amounts`` over all items before it.

    ``links`` holds each item once, with the ``next`` one (NULL for the last). While
    more than ``items`` are left, every item tosses a coin, and heads take in a next
    item that shows tails, with its amounts and its link: about a quarter goes each
    time. What is left is followed in one task. Then the items that were taken in
    get their sums from those that took them, the last ones first.
    """
    folder = run_folder(links.sparkSession, "links")
    links = write_table(links.select("item", "next", *amounts), folder, "links-0")
    taken: list[DataFrame] = []
    while links.count() > items:
        toss = len(taken)
        tails, next_tails = _coin(F.col("item"), toss), _coin(F.col("next"), toss)
        takers = links.where(~tails & next_tails).select(
            F.col("item").alias("taker"), F.col("next").alias("item"), *[F.col(a).alias(f"taker_{a}") for a in amounts])
        met = write_table(links.where(tails).join(takers, "item", "left"), folder, f"met-{toss}")
        taken.append(met.where("taker is not null"))
        merged = met.select(F.coalesce("taker", "item").alias("item"), "next",
                            *[(F.col(a) + F.coalesce(f"taker_{a}", F.lit(0))).alias(a) for a in amounts])
        links = write_table(links.where(~tails & ~next_tails).unionByName(merged), folder, f"links-{toss + 1}")
    sums = write_table(_follow(links, amounts), folder, "sums")
    for toss, met in reversed(list(enumerate(taken))):
        own = met.select("item", F.col("taker"), *[f"taker_{a}" for a in amounts]).join(
            sums.withColumnRenamed("item", "taker"), "taker")
        own = own.select("item", *[(F.col(a) + F.col(f"taker_{a}")).alias(a) for a in amounts])
        sums = write_table(sums.unionByName(own), folder, f"sums-{toss}")
    return sums
