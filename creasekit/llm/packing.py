"""Pack tokenized documents into sequences of a fixed length, best fit first.

Every task packs the pieces that it reads: the longest first, each into the
fullest sequence that still has room. Sequences that are nearly full are done.
The others go on as items of their own, met by those of neighbouring tasks, and
are packed again, until one task has seen all that is left or a round saves
nothing. A task holds a fixed number of items at a time. Only ids and lengths
travel; tokens don't.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.llm import words as W
from creasekit.llm.tokens import default_tokenizer, load_encoder
from creasekit.session import run_folder
from creasekit.sources.layers import write_table

LENGTH = 2048
END_OF_TEXT = 0
#: Items that one task packs at a time.
ITEMS = 250_000
#: Tokens that a finished sequence may lack.
SLACK = 8
FAN_IN = 8

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(size: int, length: int) -> list[tuple[int, int]]:
    """Start and end of the pieces of a document: all full but the first."""
    first = size - (-(-size // length) - 1) * length
    ends = [first, *range(first + length, size + 1, length)]
    return list(zip([0, *ends], ends))


def tokenize(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """One row per piece of every document, with the checksum of its token ids."""

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode, rows = load_encoder(tokenizer), []
        for doc, text in zip(*map(pa.Array.to_pylist, batch.columns)):
            ids = np.array([*encode(text or ""), END_OF_TEXT], "<u4")
            rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(cut(len(ids), length))]
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return W.map_texts(docs.select(F.col("doc_id").cast("long"), "text"), kernel, _PIECE)


def best_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """The bin of each item: longest first, into the fullest bin with room for it."""
    bins = np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(length + 1)]  # by room left
    some, used = 0, 0  # the bits of ``some`` say which rooms have bins
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = some >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = open_bins[room].pop()
            if not open_bins[room]:
                some ^= 1 << room
        else:
            own, room, used = used, length, used + 1
        bins[i] = own
        open_bins[room - size].append(own)
        some |= 1 << (room - size)
    return bins


def _pack_items(items: pa.Table, length: int) -> pa.Table:
    """Merge items (``size``, ``members``) into as few as fit."""
    bins = best_fit(items["size"].to_numpy(), length)
    order = np.argsort(bins, kind="stable")
    members = items["members"].combine_chunks().take(pa.array(order))
    if isinstance(members, pa.ChunkedArray):
        members = pa.concat_arrays(members.chunks)
    per_item = np.diff(members.offsets.to_numpy())
    per_bin = np.bincount(bins[order], weights=per_item).astype(np.int64)
    merged = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *per_bin]), pa.int32()), members.flatten())
    size = np.bincount(bins, weights=items["size"].to_numpy()).astype(np.int64)
    return pa.table({"size": pa.array(size), "members": merged})


def _round(items: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ITEMS:
                yield from _pack_items(pa.Table.from_batches(held), length).to_batches(max_chunksize=10_000)
                held = []
        if held:
            yield from _pack_items(pa.Table.from_batches(held), length).to_batches(max_chunksize=10_000)

    return items.mapInArrow(run, items.schema)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per member of every sequence, with what lies before it there as ``offset``."""
    for batch in batches:
        members = batch.column(1)
        rows, counts = members.flatten(), np.diff(members.offsets.to_numpy())
        ends = np.cumsum(rows.field("length").to_numpy())
        before = ends - rows.field("length").to_numpy()
        first = np.cumsum(counts) - counts
        sequence = np.repeat(batch.column(0).to_numpy(), counts)
        offset = before - np.repeat(before[first], counts)
        yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(sequence), pa.array(offset)],
                                         [*[f.name for f in rows.type], "sequence_id", "offset"])


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` (as from :func:`tokenize`) with ``sequence_id`` and ``offset``.

    No sequence is longer than ``length``. Offsets count from 0 without gaps.
    """
    folder = run_folder(pieces.sparkSession, "packing")
    names = [c.split()[0] for c in _PIECE.split(", ")]
    items = pieces.select(F.col("length").alias("size"), F.array(F.struct(*names)).alias("members"))
    full = [items.where(F.col("size") >= length - SLACK)]
    items = items.where(F.col("size") < length - SLACK)
    before = None
    for k in range(64):
        packed = write_table(_round(items, length), folder, f"round-{k}")
        full.append(packed.where(F.col("size") >= length - SLACK))
        items = packed.where(F.col("size") < length - SLACK)
        left, tasks = items.count(), items.rdd.getNumPartitions()
        if left == 0 or tasks == 1 and left <= ITEMS or before is not None and left > 0.999 * before:
            break
        before = left
        # Tasks shrink in number as long as each still holds no more than its share of items.
        tasks = max(-(-tasks // FAN_IN), -(-left // ITEMS))
        items = items.coalesce(tasks)
    sequences = items
    for done in full:
        sequences = sequences.union(done)
    sequences = write_table(sequences.withColumn("sequence_id", F.monotonically_increasing_id()), folder, "sequences")
    return sequences.select("sequence_id", "members").mapInArrow(_place, f"{_PIECE}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """Tokenize and pack every row of ``docs`` (``doc_id``, ``text``).

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``. A document is its tokens and an end
    token, so a NULL or empty text has one token; an empty table gives no rows.
    ``tokenizer`` is a tokenizer file, by default ``byte_bpe_50k.json`` in the folder
    ``TOKENIZER_DIR``.
    """
    pieces = write_table(tokenize(docs, tokenizer or default_tokenizer(), length), run_folder(docs.sparkSession, "packing"), "pieces")
    return pack(pieces, length)
