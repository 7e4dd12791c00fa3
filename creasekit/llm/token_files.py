"""Token ids of documents in binary files from which a reader can take any single document.

A file holds the documents of a range of ids, each compressed on its own, so that a
short one can be read without its neighbours. Alone, short texts compress badly;
all files therefore share a Zstandard dictionary trained on token ids of short documents.

A file is made up of, in little-endian numbers:

* the ids of each document, 2 or 4 bytes each, as a Zstandard frame without magic number;
* the index, four 64-bit numbers a document: its id, its position in the file, its
  size there, and the number of ids of all documents before it in the file;
* the foot: SHA-256 of the dictionary (zeros for none), bytes an id, documents,
  position of the index, and ``TOKENIDS``.

The folder also holds the dictionary under its checksum, and the table ``files``:
each file with its range of document ids and the ids before it in all files. Spark
commits that table when all files are written. What a lost task has left behind
isn't listed in it and is never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creasekit.llm import words as W
from creasekit.llm.tokens import default_tokenizer, load_encoder, load_whole
from creasekit.session import run_folder

END_OF_TEXT = 0
#: Documents that the dictionary is trained on, about; and the longest of them in characters.
SAMPLE = 4_000
SAMPLE_CHARS = 4_000
DICTIONARY_BYTES = 64 * 1024

_FOOT = "<32sqqq8s"
_MARK = b"TOKENIDS"
#: Stands for a missing document id in an index.
_NO_ID = -(1 << 63)
_FILE = "file string, part long, first_doc long, last_doc long, n_docs long, n_tokens long, n_bytes long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


@lru_cache(maxsize=2)
def load_dictionary(folder: str, checksum: bytes) -> zstandard.ZstdCompressionDict | None:
    """The dictionary with this checksum, or None for zeros."""
    if not any(checksum):
        return None
    files, path = _open(f"{folder}/dictionary-{checksum.hex()}")
    with files.open_input_stream(path) as source:
        data = source.read()
    if hashlib.sha256(data).digest() != checksum:
        raise ValueError(f"{path} is damaged")
    return zstandard.ZstdCompressionDict(data)


def train_dictionary(docs: DataFrame, folder: str, tokenizer: str, kind: str) -> bytes:
    """Store a dictionary for ``docs`` in ``folder``; its checksum, or zeros if they are too few for one."""
    short = docs.where(F.char_length("text").between(1, SAMPLE_CHARS))
    share = SAMPLE / max(1, short.count())
    by_chance = F.xxhash64("doc_id", "text").cast("double") < (share - 0.5) * 2.0**64
    texts = [row.text for row in short.where(by_chance).select("text").limit(2 * SAMPLE).collect()]
    encode = load_encoder(tokenizer)
    try:
        data = zstandard.train_dictionary(DICTIONARY_BYTES, [np.array([*encode(t), END_OF_TEXT], kind).tobytes() for t in texts])
    except zstandard.ZstdError:
        return bytes(32)
    data = data.as_bytes()
    checksum = hashlib.sha256(data).digest()
    files, path = _open(f"{folder}/dictionary-{checksum.hex()}")
    with files.open_output_stream(path) as out:
        out.write(data)
    return checksum


def _small_frames() -> zstandard.ZstdCompressionParameters:
    """Frames that don't each name their format and dictionary, which the foot of the file does."""
    return zstandard.ZstdCompressionParameters.from_level(3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_dict_id=0)


def _id_type(tokenizer: str) -> str:
    return "<u2" if load_whole(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None) -> str:
    """Write the token ids of every row of ``docs`` (``doc_id``, ``text``) to ``folder``; returns the folder.

    Documents come in the order of their ids, NULL first, and equal ids in one that depends
    on their texts alone. Each ends with an end token, so a NULL or empty text has one
    token; an empty table gives a folder without documents. ``folder`` must be new and shared by all
    machines, and is by default one under ``spark.checkpoint.dir``. ``tokenizer`` is a tokenizer
    file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or default_tokenizer()
    folder = folder or run_folder(docs.sparkSession, "tokens")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    files, path = _open(folder)
    files.create_dir(path)
    kind = _id_type(tokenizer)
    checksum = train_dictionary(docs, folder, tokenizer, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encode = load_encoder(tokenizer)
        shared = load_dictionary(folder, checksum)
        compress = zstandard.ZstdCompressor(dict_data=shared, compression_params=_small_frames()).compress
        name, index, at, tokens = f"{uuid.uuid4().hex}.tokens", [], 0, 0
        files, path = _open(f"{folder}/{name}")
        with files.open_output_stream(path) as out:
            for batch in chain([first], batches):
                for part in W.slices(batch):
                    numbers = part.column(0).fill_null(_NO_ID).to_pylist()
                    for doc, text in zip(numbers, part.column(1)):
                        ids = np.array([*encode(text.as_py() or ""), END_OF_TEXT], kind)
                        data = compress(ids.tobytes())
                        index.append((doc, at, len(data), tokens))
                        at, tokens = at + len(data), tokens + len(ids)
                        out.write(data)
            rows = np.array(index, "<i8").reshape(-1, 4)
            out.write(rows.tobytes())
            out.write(struct.pack(_FOOT, checksum, np.dtype(kind).itemsize, len(rows), at, _MARK))
        if len(rows):
            row = (name, TaskContext.get().partitionId(), rows[0, 0], rows[-1, 0], len(rows), tokens, at)
            yield pa.record_batch([pa.array([v]) for v in row], names=[c.split()[0] for c in _FILE.split(", ")])

    order = ["doc_id", F.xxhash64("text")]
    written = docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, _FILE)
    written.write.parquet(f"{folder}/files")
    return folder


class TokenFile:
    """One file, open for reading: documents by their place in it."""

    def __init__(self, folder: str, name: str):
        files, path = _open(f"{folder}/{name}")
        self._source = files.open_input_file(path)
        size, foot = self._source.size(), struct.calcsize(_FOOT)
        checksum, width, count, at, mark = struct.unpack(_FOOT, self._source.read_at(foot, size - foot))
        if mark != _MARK:
            raise ValueError(f"{path} is no token file")
        self._kind = f"<u{width}"
        self.index = np.frombuffer(self._source.read_at(32 * count, at), "<i8").reshape(-1, 4)
        self._decompress = zstandard.ZstdDecompressor(
            dict_data=load_dictionary(folder, checksum), format=zstandard.FORMAT_ZSTD1_MAGICLESS).decompress

    def read(self, first: int, last: int | None = None) -> list[np.ndarray]:
        """The ids of the documents at the places from ``first`` to before ``last``, by default one."""
        rows = self.index[first:first + 1 if last is None else last]
        if not len(rows):
            return []
        start = int(rows[0, 1])
        data = memoryview(self._source.read_at(int(rows[-1, 1] + rows[-1, 2]) - start, start))
        return [np.frombuffer(self._decompress(data[a - start:a - start + n]), self._kind) for a, n in rows[:, 1:3].tolist()]

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The ids of the documents with this id."""
        return self.read(*np.searchsorted(self.index[:, 0], [doc_id, doc_id + 1]).tolist())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files, from the files alone.

    Returns ``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens``
    and ``ids`` (unsigned 32-bit little-endian numbers).
    """
    listed = spark.read.schema(_FILE).parquet(f"{folder}/files")
    # One row per file.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = listed.select("file", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*map(pa.Array.to_pylist, batch.columns)):
                source = TokenFile(folder, name)
                ends = np.cumsum(source.index[:, 2])
                at = 0
                while at < len(ends):
                    to = max(at + 1, int(np.searchsorted(ends, ends[at] + W.SLICE_BYTES // 2)))
                    ids = source.read(at, to)
                    rows = source.index[at:to]
                    docs = pa.array(rows[:, 0], mask=rows[:, 0] == _NO_ID)
                    yield pa.record_batch(
                        [docs, pa.array(rows[:, 3] + start), pa.array([len(i) for i in ids], pa.int64()),
                         pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    at = to

    return listed.repartition(max(1, listed.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
