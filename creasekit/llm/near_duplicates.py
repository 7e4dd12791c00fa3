"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every document keeps a sketch: the smallest hashes of its distinct shingles under
one hash function. Inverted lists of sketch values bring similar documents
together, the sketch of their union estimates the similarity, and full shingle
sets decide. Documents with equal sets are one node from the start.

*Short lists.* Two documents over the threshold share most of their sketches. If
each document's values are sorted from rare to frequent, such a pair shares one
of the first few, so only those are listed, and frequent phrases hardly occur in
lists at all.

*Crowded lists* are those of large groups of near copies. Comparing all their
pairs would take time with the square of the group. Members are compared with a
few hubs instead, the members with the fewest values that are rarer than the
listed one. The members of crowded lists are then listed again by their full
sets, where no link is left to chance: a copy with many changes has its own
changes among its rarest shingles, so it appears in short lists, and a copy with
few changes is close to a hub. Pairs of a crowded list that are still in
different components after that are compared one by one.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasekit.llm import words as W
from creasekit.llm.components import components
from creasekit.session import run_folder
from creasekit.sources.layers import write_table

SKETCH = 32
#: Up to this many documents in a list are all compared with each other.
SHORT_LIST = 32
HUBS = 4
#: Standard deviations of an estimate that are allowed for.
SAFETY = 4.5


def _least_shared(percent: int, size: int) -> int:
    """How many of ``size`` values of a union's sketch a pair at the threshold shares, at least."""
    share = percent / 100
    return max(1, math.floor(size * share - SAFETY * math.sqrt(size * share * (1 - share))))


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles (63-bit hashes) of every text.

    A text of fewer words than ``width`` has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words = W.find_words(W.as_texts(column), W.SPACED_LOWER)
    first, code = W.windows(words, width)
    bounds = np.searchsorted(first, words.first)
    sets = [np.unique(code[a:b] >> np.uint64(1)).astype(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
    for count in range(1, width):
        short = np.flatnonzero(words.counts == count)
        if len(short):
            first, code = W.windows(words, count)
            whole = code[np.searchsorted(first, words.first[short])] >> np.uint64(1)
            for i, value in zip(short, whole.astype(np.int64)):
                sets[i] = np.array([value])
    return sets


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([np.empty(0, np.int64), *values])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))


def _set_ids(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    pa.binary())


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts = batch.columns
        sets = shingle_sets(texts, width)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), _set_ids(sets), _lists([s[:SKETCH] for s in sets])],
            ["doc_id", "n_shingles", "node", "sketch"])

    return W.map_texts(docs.select(F.col("doc_id").cast("long"), "text"), kernel,
                       "doc_id long, n_shingles long, node binary, sketch array<long>")


def _full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node`` and ``shingles`` of the documents that stand for ``nodes``."""

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, texts = batch.columns
        sets = shingle_sets(texts, width)
        # With repeated ids, a document of another set may have come along.
        own = pa.array([a == b for a, b in zip(_set_ids(sets).to_pylist(), nodes.to_pylist())], pa.bool_())
        return pa.RecordBatch.from_arrays([nodes, _lists(sets)], ["node", "shingles"]).filter(own)

    rows = docs.select(F.col("doc_id").cast("long"), "text").join(nodes, "doc_id").select("node", "text")
    return W.map_texts(rows, kernel, "node binary, shingles array<long>")


def _listed(sets: DataFrame, values: str, least: Column) -> DataFrame:
    """Inverted lists: ``value``, ``node`` and ``place``, the number of rarer values of the node.

    A node that shares ``least`` of its values with another has a common one
    among its rarest ``size - least + 1``. Values of one node alone aren't listed.
    """
    each = sets.select("node", F.explode(values).alias("value"))
    common = each.groupBy("value").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    ranked = (each.join(common, "value").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("common")))
    size = F.size(values)
    return (sets.join(ranked, "node")
            .select("node", (size - least + 1).alias("listed"), (size - F.size("common")).alias("alone"), "common")
            .where("listed > alone")
            .select("node", "alone", F.posexplode(F.expr("slice(common, 1, listed - alone)")))
            .select("col.value", "node", (F.col("alone") + F.col("pos")).alias("place")))


def _similar(percent: int) -> Column:
    """Whether nodes ``x`` and ``y`` may reach the threshold, by their sizes and the sketch of their union."""
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    a, b = F.col("x.sketch"), F.col("y.sketch")
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    least = F.when(F.size(union) < SKETCH, F.ceil(F.size(union) * percent / 100)).otherwise(
        F.lit(_least_shared(percent, SKETCH)))
    return (100 * n >= percent * m) & (100 * m >= percent * n) & (shared >= least)


def _pairs(x: DataFrame, y: DataFrame, condition: Column) -> DataFrame:
    return (x.alias("x").join(y.alias("y"), (F.col("x.value") == F.col("y.value")) & condition)
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")))


def _compare(lists: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of nodes that lists bring together, and the rows of crowded lists."""
    lengths = lists.groupBy("value").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    lists = lists.join(lengths, "value")
    short, crowded = lists.where(F.col("length") <= SHORT_LIST), lists.where(F.col("length") > SHORT_LIST)
    lane = F.pmod(F.xxhash64("node"), F.lit(HUBS))
    hubs = (crowded.groupBy("value", lane.alias("lane"))
            .agg(F.min(F.struct("place", "node", "n_shingles", "sketch")).alias("hub")).select("value", "hub.*"))
    other = F.col("x.node") != F.col("y.node")
    pairs = _pairs(short, short, (F.col("x.node") < F.col("y.node")) & _similar(percent)).union(
        _pairs(crowded, hubs, other & _similar(percent)))
    return pairs.distinct(), crowded


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the threshold."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a similarity of at least ``percent`` in a hundred.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns for
    every row ``doc_id``, ``n_shingles`` (distinct shingles of ``width`` words),
    ``component_id`` (the smallest ``doc_id`` of the component) and ``kept``
    (whether the row's id is that). Documents with NULL, empty or blank text have
    no shingles and stay alone. Repeated rows share a component, and an empty
    table gives an empty result.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    rows = write_table(_signatures(docs, width), folder, "signatures")
    nodes = write_table(
        rows.where("node IS NOT NULL").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
            F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), folder, "nodes")
    light = nodes.select("node", "n_shingles", "sketch")

    least = F.when(F.size("sketch") < SKETCH, F.ceil(F.size("sketch") * percent / 100)).otherwise(
        F.lit(_least_shared(percent, SKETCH))).cast("int")
    lists = write_table(_listed(nodes, "sketch", least).join(light, "node"), folder, "lists")
    pairs, crowded = _compare(lists, percent)
    pairs = write_table(pairs, folder, "pairs")
    crowded = write_table(crowded.select("node").distinct(), folder, "crowded")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(crowded).distinct()
    sets = write_table(_full_sets(docs, nodes.select("node", "doc_id").join(wanted, "node"), width), folder, "sets")

    dense = sets.join(crowded, "node", "left_semi")
    least = F.ceil(F.size("shingles") * percent / 100).cast("int")
    full_lists = write_table(_listed(dense, "shingles", least).join(light, "node"), folder, "full-lists")
    more, packed = _compare(full_lists, percent)
    links = write_table(_links(pairs.union(more).distinct(), sets, percent), folder, "links")
    groups = write_table(components(links), folder, "groups")

    # What is left of crowded lists: pairs in different components that may still be similar.
    packed = write_table(packed.join(groups, "node", "left")
                         .withColumn("component", F.coalesce("component", "node")), folder, "packed")
    sizes = F.col("x.n_shingles") + F.col("y.n_shingles")
    reach = F.least(F.col("x.n_shingles") - F.col("x.place"), F.col("y.n_shingles") - F.col("y.place"))
    apart = (F.col("x.component") < F.col("y.component")) & (reach * (100 + percent) >= percent * sizes)
    late = write_table(_links(_pairs(packed, packed, apart & _similar(percent)).distinct(), sets, percent),
                       folder, "late-links")
    if not late.isEmpty():
        groups = write_table(components(links.union(late)), folder, "all-groups")

    linked = write_table(groups.join(nodes.select("node", "doc_id"), "node"), folder, "linked")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = write_table(
        linked.join(smallest, "component").select("node", "component_id").union(
            nodes.where("copies > 1").join(groups, "node", "left_anti").select("node", "doc_id")), folder, "classes")
    full = rows.where("node IS NOT NULL").join(classes, "node", "left")
    empty = rows.where("node IS NULL").withColumn("component_id", F.lit(None).cast("long"))
    own = F.coalesce("component_id", "doc_id")
    columns = ["doc_id", "n_shingles", own.alias("component_id"), (own == F.col("doc_id")).alias("kept")]
    return full.select(*columns).union(empty.select(*columns))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id, in the same columns.

    Of rows that repeat an id, one with the greatest text stays. Rows without an id
    stay.
    """
    found = near_duplicates(docs, width, percent)
    folder = run_folder(docs.sparkSession, "near-duplicates")
    dropped = write_table(found.where("NOT kept").select("doc_id").distinct(), folder, "dropped")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    again = write_table(found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
                        .select("doc_id"), folder, "repeated")
    if again.isEmpty():
        return kept
    one = (kept.join(again, "doc_id", "left_semi").groupBy("doc_id")
           .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), F.coalesce("text", F.lit(""))).alias("row")))
    return kept.join(again, "doc_id", "left_anti").select(*kept.columns).union(one.select("row.*"))
