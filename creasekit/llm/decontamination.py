"""Find and remove passages of benchmark items in documents.

The items' windows of ten words are hashed into a set that every task receives.
The set is sent in blocks of a fixed size: one block for usual benchmarks, more
for larger ones, and each block is held against all documents. A hash that is
found counts only if the words are the same.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.llm import words as W
from creasekit.session import run_folder
from creasekit.sources.layers import write_table

WINDOW = 10
#: Windows that are sent to the tasks at once, about 100 bytes each.
BLOCK = 500_000
#: A document with at least this share of its words in benchmark passages is dropped, not cut.
DROP_SHARE = 0.5
_FILTER_BITS = 22


class Grams(NamedTuple):
    """Windows of one width: sorted distinct hashes, and their words and items."""

    width: int
    code: np.ndarray
    words: list[bytes]
    items: list[list[str]]
    maybe: np.ndarray


def _window_text(data: bytes, words: W.Words, first: int, width: int) -> bytes:
    span = range(first, first + width)
    return b" ".join([data[words.start[i]:words.end[i]] for i in span]).lower()


def _item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Every distinct window of every item; a shorter item is one window."""

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        items, column = batch.columns
        texts = W.as_texts(column)
        words, data = W.find_words(texts, W.ALPHANUMERIC_LOWER), texts.data.tobytes()
        rows = []
        for item, a, b in zip(items.to_pylist(), words.first[:-1], words.first[1:]):
            size = min(width, b - a)
            rows += [(item, size, _window_text(data, words, i, size)) for i in range(a, b - size + 1) if size]
        return pa.RecordBatch.from_pylist([dict(zip(("item_id", "width", "words"), r)) for r in rows],
                                          pa.schema([("item_id", pa.string()), ("width", pa.int64()),
                                                     ("words", pa.binary())]))

    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL")
    return (W.map_texts(items, kernel, "item_id string, width long, words binary")
            .groupBy("width", "words").agg(F.sort_array(F.collect_set("item_id")).alias("items")))


def _grams(table: pa.Table) -> list[Grams]:
    found = []
    for width in sorted(set(table["width"].to_pylist())):
        rows = table.filter(pa.compute.equal(table["width"], width))
        spelled, items = rows["words"].to_pylist(), rows["items"].to_pylist()
        joined = W.find_words(W.as_texts(pa.array([w.decode() for w in spelled])), W.ALPHANUMERIC_LOWER)
        _, code = W.windows(joined, width)
        order = np.argsort(code)
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[code >> np.uint64(64 - _FILTER_BITS)] = True
        found.append(Grams(width, code[order], [spelled[i] for i in order], [items[i] for i in order], maybe))
    return found


def _hits(texts: W.Texts, words: W.Words, grams: list[Grams]) -> tuple[np.ndarray, list[set[str]]]:
    """Which words lie in a window of an item, and the items found in each text."""
    hit, data = np.zeros(len(words.code), bool), texts.data.tobytes()
    items: list[set[str]] = [set() for _ in texts.bounds[1:]]
    for g in grams:
        first, code = W.windows(words, g.width)
        maybe = np.flatnonzero(g.maybe[code >> np.uint64(64 - _FILTER_BITS)])
        at = np.searchsorted(g.code, code[maybe])
        same = (at < len(g.code)) & (g.code[np.minimum(at, len(g.code) - 1)] == code[maybe])
        true = [(i, k) for i, k in zip(first[maybe[same]], at[same]) if _window_text(data, words, i, g.width) == g.words[k]]
        if true:
            starts = np.array([i for i, _ in true])
            hit |= W.covered(starts, g.width, len(hit))
            for text, (_, k) in zip(np.searchsorted(words.first, starts, "right") - 1, true):
                items[text].update(g.items[k])
    return hit, items


def _blocks(benchmark: DataFrame, width: int):
    """The items' windows, a bounded block at a time, as broadcast variables."""
    spark = benchmark.sparkSession
    grams = write_table(_item_windows(benchmark, width), run_folder(spark, "benchmark"), "windows")
    count = max(1, -(-grams.count() // BLOCK))
    for k in range(count):
        block = grams.where(F.pmod(F.xxhash64("words"), F.lit(count)) == k)
        yield spark.sparkContext.broadcast(_grams(block.toArrow()))


def _marked(rows: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """``rows`` (some columns and ``text``, the last) with ``n_words``, ``spans`` and ``items`` before the text.

    ``spans`` lists the first word and the end of every stretch of words in benchmark
    windows, one after another.
    """
    others = rows.columns[:-1]
    names = [*others, "n_words", "spans", "items", "text"]

    def scan(rows: DataFrame, grams) -> DataFrame:
        def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
            *given, _, spans, before, column = batch.columns
            texts = W.as_texts(column)
            words = W.find_words(texts, W.ALPHANUMERIC_LOWER)
            hit, items = _hits(texts, words, grams.value)
            for first, old in zip(words.first, spans.to_pylist()):
                for a, b in zip(old[::2], old[1::2]):
                    hit[first + a:first + b] = True
            spans = [np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0)).tolist()
                     for a, b in zip(words.first[:-1], words.first[1:])]
            items = [sorted(new.union(old)) for new, old in zip(items, before.to_pylist())]
            return pa.RecordBatch.from_arrays(
                [*given, pa.array(words.counts), pa.array(spans, pa.list_(pa.int64())),
                 pa.array(items, pa.list_(pa.string())), column], names)

        return W.map_texts(rows, kernel, rows.schema)

    rows = rows.select(*others, F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<bigint>)").alias("spans"),
                       F.expr("cast(array() as array<string>)").alias("items"), "text")
    folder = run_folder(rows.sparkSession, "passages")
    for k, grams in enumerate(_blocks(benchmark, width)):
        # Between blocks the rows are stored, so that one block at a time is in memory.
        rows = scan(rows if k == 0 else write_table(rows, folder, f"block-{k}"), grams)
    return rows


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """How much of each document consists of benchmark passages.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns for every row ``doc_id``,
    ``n_words``, ``n_hit`` (words inside a window of an item) and ``items`` (the
    sorted ids, as strings, of the items with such windows). NULL, empty and
    wordless texts have no words; items without an id are ignored; repeated rows
    are each returned.
    """
    rows = _marked(docs.select(F.col("doc_id").cast("long"), "text"), benchmark, width)
    return rows.select("doc_id", "n_words", _length("spans").alias("n_hit"), "items")


def _length(spans: str):
    """The words in all spans: every end minus its beginning."""
    return F.aggregate(F.transform(spans, lambda edge, k: F.when(k % 2 == 1, edge).otherwise(-edge)),
                       F.lit(0).cast("long"), lambda total, edge: total + edge)


def remove_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Passages are cut out of the text. A document that consists of them to the
    share ``DROP_SHARE`` or more is left out. Documents without a passage keep
    their text as it is, NULL included.
    """
    others = [c for c in docs.columns if c != "text"]
    row = F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, spans, column = batch.columns
        out, spans = column.to_pylist(), spans.to_pylist()
        some = [i for i, edges in enumerate(spans) if edges]
        texts = W.as_texts(column.take(pa.array(some, pa.int64())))
        words = W.find_words(texts, W.ALPHANUMERIC_LOWER)
        for k, i in enumerate(some):
            at, pieces, first = texts.bounds[k], [], words.first[k]
            for a, b in zip(spans[i][::2], spans[i][1::2]):
                pieces.append(texts.data[at:words.start[first + a]].tobytes())
                at = words.end[first + b - 1]
            out[i] = b"".join([*pieces, texts.data[at:texts.bounds[k + 1]].tobytes()]).decode()
        return pa.RecordBatch.from_arrays([row, pa.array(out, column.type)], ["row", "text"])

    rows = _marked(docs.select(row, "text"), benchmark, width)
    kept = rows.where((F.size("spans") == 0) | (_length("spans") < DROP_SHARE * F.col("n_words")))
    rows = W.map_texts(kept.select("row", "spans", "text"), cut, rows.select("row", "text").schema)
    new = {"text": F.col("text")}
    if "n_chars" in others:
        new["n_chars"] = F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), F.col("row.n_chars"))
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
