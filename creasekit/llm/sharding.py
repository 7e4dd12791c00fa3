"""Shuffle rows into shards by a computed permutation.

Rows are numbered without gaps in the order of their ids. A Feistel network, keyed
by a seed, permutes the numbers, so the place of a row follows from its number
alone: anyone can compute the shard and slot of row n, or the row at a slot,
without a table. Numbers that the network sends beyond the last row walk on
through the network until they fall inside.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.llm.words import mix
from creasekit.operators.keys import with_dense_key

ROUNDS = 6


def _key(value: np.ndarray, step: int, seed: int) -> np.ndarray:
    return mix(value.astype(np.uint64) + mix(np.array([seed * ROUNDS + step + 1], np.uint64)))


def permute(numbers: np.ndarray, size: int, seed: int, back: bool = False) -> np.ndarray:
    """The permuted places of ``numbers`` in ``range(size)``; ``back`` inverts.

    A number is written as two digits whose bases differ by one at most, and each
    step adds a keyed hash of one digit to the other. The bases' product exceeds
    ``size`` by no more than twice its root, so few numbers walk on.
    """
    low = max(1, math.isqrt(size))
    high = -(-size // low)
    out = np.asarray(numbers, np.int64).copy()
    outside = np.arange(len(out))
    while len(outside):
        a, b = out[outside] // low, out[outside] % low
        for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
            turned, base, still = (a, high, b) if step % 2 == 0 else (b, low, a)
            shift = (_key(still, step, seed) % np.uint64(base)).astype(np.int64)
            turned = (turned - shift if back else turned + shift) % base
            a, b = (turned, b) if step % 2 == 0 else (a, turned)
        out[outside] = a * low + b
        outside = outside[out[outside] >= size]
    return out


def assign_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``.

    Shard sizes differ by one row at most, and slots count from 0 without gaps.
    ``order`` should tell rows apart for the result to be repeatable; rows that
    are equal in it may swap places. NULLs come last. An empty table stays empty.
    """
    numbered = with_dense_key(rows, "__row", order)
    size = rows.count()

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permute(row.to_numpy() - 1, size, seed))

    return (numbered.withColumn("__place", place("__row"))
            .withColumn("shard", (F.col("__place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("__place") / shards).cast("long")).drop("__row", "__place"))


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text``) in a shard.

    Returns ``doc_id``, ``size`` (bytes of the text plus 1), ``text_crc32``
    (0 for NULL), ``shard`` and ``slot``. Equal texts are spread like others.
    """
    text = F.coalesce("text", F.lit(""))
    light = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return assign_shards(light, ["doc_id", "size", "text_crc32"], shards, seed)
