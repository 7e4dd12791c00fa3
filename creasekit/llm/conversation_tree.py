"""The tree of conversation beginnings: what many conversations share, and what sharing saves.

Conversations that begin with the same turns share a node for each of them, so a
model that keeps its state at every node reads a shared turn once. Nodes are told by a hash
of all turns up to them. Totals over subtrees come from one walk around the tree:
it enters and leaves every node once, in an order that each node's own family tells.
The walk is a linked list, and the total of a subtree is what the running sum gains
between entering and leaving its top.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasekit.llm.linked_lists import ITEMS, sums_before
from creasekit.operators.keys import BLOCK_ROWS, with_dense_key
from creasekit.session import run_folder
from creasekit.sources.layers import write_table


class Tree(NamedTuple):
    """``nodes``, and in ``ends`` the ``node`` at which each conversation (``conv_id``) ends."""

    nodes: DataFrame
    ends: DataFrame


_CODES = ("a", "b")


def _codes(*values: Column) -> list[Column]:
    """Two independent 64-bit hashes: one alone would meet by chance among billions of nodes."""
    return [F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in enumerate(_CODES)]


def _running_codes(rows: DataFrame) -> DataFrame:
    """Turn ``a`` and ``b`` into the XOR of their values over all rows up to each ``row``.

    Runs inside blocks of consecutive rows and over the totals of the blocks, so
    no task holds more than a block, or a row per block.
    """
    rows = rows.withColumn("block", F.floor((F.col("row") - 1) / F.lit(BLOCK_ROWS)))
    inside = Window.partitionBy("block").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("block").agg(*[F.bit_xor(c).alias(f"all_{c}") for c in _CODES])
    totals = totals.select("block", *[F.coalesce(F.bit_xor(f"all_{c}").over(before), F.lit(0)).alias(f"all_{c}") for c in _CODES])
    rows = rows.select("*", *[F.bit_xor(c).over(inside).alias(f"in_{c}") for c in _CODES]).join(totals, "block")
    return rows.withColumns({c: F.col(f"in_{c}").bitwiseXOR(F.col(f"all_{c}")) for c in _CODES}).drop(
        "block", *[f"{k}_{c}" for k in ("in", "all") for c in _CODES])


def _beginnings(turns: DataFrame, folder: str) -> DataFrame:
    """Every turn with its ``depth`` from 1, and hashes of its conversation up to it and up to the turn before."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    light = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.char_length(text).cast("long").alias("chars"), *_codes(role, text))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")]
    rows = write_table(with_dense_key(light, "row", order), folder, "turns")
    spans = write_table(rows.groupBy("conv_id").agg(F.min("row").alias("first"), F.max("row").alias("last")), folder, "spans")
    rows = rows.join(spans, "conv_id").select(
        "conv_id", "row", "chars", (F.col("row") - F.col("first") + 1).alias("depth"),
        (F.col("row") == F.col("last")).alias("ends"), *[F.xxhash64(c, F.col("row") - F.col("first")).alias(f"own_{c}") for c in _CODES])
    rows = write_table(_running_codes(rows.withColumns({c: F.col(f"own_{c}") for c in _CODES})), folder, "running")
    # What all earlier conversations have added goes out again.
    earlier = rows.where("depth = 1").select(
        "conv_id", *[F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"old_{c}") for c in _CODES])
    rows = rows.join(earlier, "conv_id").withColumns({c: F.col(c).bitwiseXOR(F.col(f"old_{c}")) for c in _CODES})
    return write_table(rows.select("conv_id", "depth", "ends", "chars", *_CODES, *[
        F.when(F.col("depth") > 1, F.col(c).bitwiseXOR(F.col(f"own_{c}"))).otherwise(0).alias(f"up_{c}") for c in _CODES]),
        folder, "beginnings")


def grow_tree(turns: DataFrame, conversations: DataFrame | None = None, items: int = ITEMS) -> Tree:
    """The tree of all beginnings of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, NULL first; equal ones in an order that depends on
    their role and text alone. NULL roles and texts count as empty, and rows without ``conv_id``
    are left out. ``conversations`` (``conv_id``) may name more that have no turns.

    ``nodes`` has a row per node: ``node``, ``conv_id`` (its smallest conversation),
    ``depth`` (turns from the root, which has none), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of its subtree (the characters of
    each last turn, once for every conversation but one), and ``enter`` and ``leave``, its
    places in the walk. A node lies below another if its places lie between those.
    Without conversations both tables are empty.
    """
    folder = run_folder(turns.sparkSession, "tree")
    rows = _beginnings(turns, folder)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    ids = write_table(ids, folder, "conversations")

    key = ["depth", *_CODES]
    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
            .select(F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in _CODES], "conv_id", "n_convs",
                    *[F.lit(0).cast("long").alias(c) for c in ("chars", "up_a", "up_b")]))
    nodes = rows.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.max(c).alias(c) for c in ("chars", "up_a", "up_b")])
    # Numbered like this, the children of a node follow each other.
    nodes = write_table(with_dense_key(root.unionByName(nodes), "node", ["depth", "up_a", "up_b", "conv_id"]), folder, "nodes")

    families = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count(F.lit(1)).alias("n_children"))
    nodes = write_table(nodes.join(families, key, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), folder, "families")

    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    after = nodes.where("last is not null").select(F.col("last").alias("node"), leave.alias("up"))
    none = F.lit(0).cast("long")
    walk = nodes.select(
        enter.alias("item"), F.coalesce(F.col("first") * 2, leave).alias("next"), F.lit(1).cast("long").alias("place"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    walk = walk.union(nodes.join(after, "node", "left").select(
        leave, F.when(F.col("depth") > 0, F.coalesce("up", (F.col("node") + 1) * 2)), F.lit(1).cast("long"), none, none))
    sums = sums_before(walk, ["place", "n_leaves", "saved_tokens"], items)

    def gain(name: str) -> Column:
        return F.max(F.struct("item", name))[name] - F.min(F.struct("item", name))[name]

    totals = sums.groupBy(F.floor(F.col("item") / 2).alias("node")).agg(
        F.min("place").alias("enter"), F.max("place").alias("leave"),
        gain("n_leaves").alias("n_leaves"), gain("saved_tokens").alias("saved_tokens"))
    # A node may have very many children: it is one row here, and its children can be split.
    parents = write_table(nodes.where("first is not null").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
        F.col("conv_id").alias("parent_conv_id")), folder, "parents")
    out = nodes.join(parents, ["depth", "up_a", "up_b"], "left").join(totals, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "enter", "leave")
    ends = rows.where("ends").select("conv_id", *key).join(nodes.select("node", *key), key).select("conv_id", "node")
    silent = ids.join(rows.where("depth = 1"), "conv_id", "left_anti").select("conv_id", F.lit(1).cast("long").alias("node"))
    return Tree(out, ends.union(silent))
