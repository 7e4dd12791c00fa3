"""Words and word windows of many texts at once, as numpy arrays.

Operators that compare texts by their words share one way to read them: a task
takes its Arrow batches in slices of a megabyte, marks word bytes with a
lookup table, and hashes every word and every window of consecutive words with
array arithmetic. Texts are processed whole; a slice is larger than the limit
only when a single text is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _alphabet(separators: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    letter = np.arange(256)
    if lower:
        letter[ord("A"):ord("Z") + 1] += 32
    return is_word, _BYTE_VALUES[letter]


WHITE_SPACE = b" \t\n\v\f\r"
#: Words are runs without white space, told apart by case.
SPACED = _alphabet(WHITE_SPACE, lower=False)
#: The same words with A-Z in lower case.
SPACED_LOWER = _alphabet(WHITE_SPACE, lower=True)
#: Words are runs of ASCII letters and digits and of all other characters, with A-Z in lower case.
ALPHANUMERIC_LOWER = _alphabet(bytes(c for c in range(128) if not chr(c).isalnum()), lower=True)
#: Lines of a text.
LINES = _alphabet(b"\n", lower=False)


class Texts(NamedTuple):
    """The UTF-8 bytes of several texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of several texts; text i has the words ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def as_texts(column: pa.Array) -> Texts:
    """The bytes of a string column; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return Texts(data[bounds[0]:bounds[-1]], bounds - bounds[0])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    steps = np.full((2, size), [[_MULTIPLIER], [inverse]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(texts: Texts, alphabet: tuple[np.ndarray, np.ndarray]) -> Words:
    """Every word of every text with its byte positions and a 64-bit hash."""
    is_word, values = alphabet
    n = len(texts.data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(texts.bounds), np.int64))
    inside = is_word[texts.data]
    breaks = texts.bounds[texts.bounds < n]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[breaks] = inside[breaks]
    closes[:-1] &= ~inside[1:]
    last = breaks[breaks > 0] - 1
    closes[last] = inside[last]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    (code,) = span_codes(texts, start, [end], values)
    return Words(start, end, code, np.searchsorted(start, texts.bounds))


def span_codes(texts: Texts, start: np.ndarray, ends: list[np.ndarray], values: np.ndarray) -> list[np.ndarray]:
    """A hash of the bytes from each ``start`` to its place in each of ``ends``."""
    n = len(texts.data)
    up, down = _powers(1 << max(21, n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[texts.data] * up[:n], out=sums[1:])
    return [mix((sums[end] - sums[start]) * down[start]) for end in ends]


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``width`` consecutive words inside one text."""
    n = len(words.code) - width + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    code = np.zeros(n, np.uint64)
    for k in range(width):
        code = code * np.uint64(_MULTIPLIER) + words.code[k:k + n]
    left = np.repeat(words.first[1:], words.counts)[:n] - np.arange(n)
    whole = np.flatnonzero(left >= width)
    return whole, mix(code[whole])


def covered(first: np.ndarray, width: int | np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in any of the windows that begin at ``first``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + width, -1)
    return np.cumsum(change[:-1]) > 0


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each pair of neighbouring bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def slices(batch: pa.RecordBatch, text: int = -1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces whose texts hold at most ``limit`` bytes, or a single text."""
    ends = as_texts(batch.column(text if text >= 0 else batch.num_columns - 1)).bounds
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def map_texts(rows: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema) -> DataFrame:
    """Apply ``kernel`` to slices of ``rows``, whose last column is the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield kernel(part)

    return rows.mapInArrow(run, schema)


def rewrite_texts(docs: DataFrame, kernel: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]) -> DataFrame:
    """``docs`` with new texts, in the same columns.

    ``kernel`` gives the new texts and which rows to keep. A column ``n_chars``,
    where there is one, follows the new text.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(*[F.col(f"`{c}`") for c in others], "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, keep = kernel(batch.columns[-1])
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names).filter(pa.array(keep))

    out = map_texts(rows, run, rows.schema)
    if "n_chars" in others:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])
