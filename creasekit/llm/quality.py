"""Quality rules with verdicts on whole hosts.

Every text is measured once. A document fails by itself when it is very short or
when most of its words lie in repeated three-word windows, and also when it has
many symbols, mostly repeated lines, or words of an unlikely length. Failures of
every rule are then counted per host, and each host's failure rate is pulled
towards the rate of all hosts by a beta prior fitted to them, so that a host with
few documents isn't judged by chance. The higher a host's shrunken rate for a rule,
the lower the rule's limit for its documents. Documents of a host that fails
mostly are rejected with it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creasekit.llm import words as W
from creasekit.session import run_folder
from creasekit.sources.layers import write_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.5
#: Characters per word, on average. Fewer are letters in a row, more are codes or joined words.
WORD_LENGTH = (2, 10)
#: How much of a limit is taken away on a host where every document fails.
STRICTNESS = 0.5
#: A host is rejected when more than this share of its documents is expected to fail.
MAX_HOST_RATE = 0.5

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_WORD_BYTE = W.SPACED[0]

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_NAMES = [m.split()[0] for m in MEASURES.split(", ")]
_RULES = ("repeats", "symbols", "lines", "letters")


def _repeated(group: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of values seen twice or more in their group, and of those after the first."""
    key = W.mix(code + W.mix(group.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[:-1][same]] = True
    again[order[1:][same]] = True
    later[order[1:][same]] = True
    return again, later


def measure(column: pa.Array) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text; NULL has no words."""
    return _measure(column)[:-1]


def _measure(column: pa.Array) -> list[np.ndarray]:
    """The columns of ``MEASURES`` and the number of lines with words."""
    texts = W.as_texts(column)
    words = W.find_words(texts, W.SPACED)
    in_word = _WORD_BYTE[texts.data]
    lines = W.find_words(texts, W.LINES)
    wordy = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    _, later = _repeated(lines.text[wordy], lines.code[wordy])
    dup = np.zeros(len(wordy), bool)
    dup[np.flatnonzero(wordy)[later]] = True
    first, code = W.windows(words, 3)
    again, _ = _repeated(words.text[first], code)
    return [
        words.counts,
        W.per_text(in_word & ~_CONTINUES[texts.data], texts.bounds),
        W.per_text(_SYMBOL[texts.data], texts.bounds),
        W.per_text(dup, lines.first),
        W.per_text(W.covered(first[again], 3, len(words.code)), words.first),
        W.per_text(wordy, lines.first),
    ]


def _failures(measures: str, tolerance: Callable[[str], Column]) -> dict[str, Column]:
    """Whether the struct column ``measures`` breaks each rule, with limits multiplied by the rule's tolerance."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeated, n_lines = (F.col(f"{measures}.{n}") for n in [*_NAMES, "n_lines"])
    repeats, symbols, lines, letters = map(tolerance, _RULES)
    shortest, longest = WORD_LENGTH
    return dict(zip(_RULES, (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words * repeats,
        n_symbols > MAX_SYMBOLS_PER_WORD * n_words * symbols,
        n_dup_lines > MAX_DUPLICATE_LINES * n_lines * lines,
        (word_chars > longest * n_words * letters) | (word_chars * letters < shortest * n_words),
    )))


def _base_failed(measures: str) -> Column:
    n_words, n_repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def judge_hosts(documents: DataFrame, rules: list[str]) -> DataFrame:
    """``host`` and its shrunken failure rate for each of ``rules``, which are columns of flags.

    The prior is a beta distribution with the mean and variance of the hosts'
    rates, weighted by documents. It has the weight of one document at least.
    """
    hosts = documents.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(r).alias(r) for r in rules])
    overall = hosts.agg(*[F.struct(
        (F.sum(r) / F.sum("n")).alias("mean"), (F.sum(F.col(r) * F.col(r) / F.col("n")) / F.sum("n")).alias("square"),
    ).alias(f"all_{r}") for r in rules])

    def shrunk(rule: str) -> Column:
        mean = F.col(f"all_{rule}.mean")
        variance = F.greatest(F.col(f"all_{rule}.square") - mean ** 2, F.lit(1e-6))
        weight = F.greatest(mean * (1 - mean) / variance - 1, F.lit(1.0))
        return ((F.col(rule) + mean * weight) / (F.col("n") + weight)).alias(rule)

    return hosts.crossJoin(F.broadcast(overall)).select("host", *map(shrunk, rules))  # one row


def _measured(docs: DataFrame) -> DataFrame:
    """``docs``, the text last, with the struct ``__measures``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(*others, "text")
    names = [*_NAMES, "n_lines"]

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.StructArray.from_arrays([pa.array(m, pa.int64()) for m in _measure(batch.columns[-1])], names)
        return pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "__measures"])

    measures = T.StructType([T.StructField(n, T.LongType()) for n in names])
    return W.map_texts(rows, kernel, T.StructType([*rows.schema.fields, T.StructField("__measures", measures)]))


def _host(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _stored(docs: DataFrame, host: str) -> DataFrame:
    """``doc_id``, ``__host`` and ``__measures`` of every row, stored."""
    rows = _measured(docs.select(F.col("doc_id").cast("long"), _host(host).alias("__host"), "text")).drop("text")
    return write_table(rows, run_folder(docs.sparkSession, "quality"), "measures")


def _verdicts(stored: DataFrame) -> DataFrame:
    """``__host`` and ``__rates``: the rate of each rule and that of documents that fail at all, stored."""
    failures = _failures("__measures", lambda rule: F.lit(1.0))
    failed = reduce(Column.__or__, failures.values(), _base_failed("__measures"))
    rules = [*_RULES, "failed"]
    hosts = judge_hosts(stored.select(F.col("__host").alias("host"), *[c.alias(r) for r, c in failures.items()],
                                      failed.alias("failed")), rules)
    return write_table(hosts.select(F.col("host").alias("__host"), F.struct(*rules).alias("__rates")),
                       run_folder(stored.sparkSession, "quality"), "hosts")


def _kept() -> Column:
    """Whether a row with ``__measures`` and the ``__rates`` of its host passes."""
    failures = _failures("__measures", lambda rule: 1 - STRICTNESS * F.col(f"__rates.{rule}"))
    return ~reduce(Column.__or__, failures.values(), _base_failed("__measures")) & (F.col("__rates.failed") <= MAX_HOST_RATE)


def score(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every row of ``docs`` (``doc_id``, ``text`` and ``host``).

    Returns ``doc_id``, the measures, ``base_failed`` (very short or repetitive),
    ``kept`` (passes all rules at the limits of its host), ``host`` and
    ``host_rate``, the host's shrunken rate of documents that fail. A NULL or empty
    text has no words and fails. Rows with a NULL host count as one host. Repeated
    rows are each measured and returned; further columns are ignored, and an empty
    table gives an empty result.
    """
    stored = _stored(docs, host)
    return stored.join(_verdicts(stored), "__host", "left").select(
        "doc_id", *[f"__measures.{n}" for n in _NAMES], _base_failed("__measures").alias("base_failed"),
        _kept().alias("kept"), F.col("__host").alias("host"), F.col("__rates.failed").alias("host_rate"))


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, as by :func:`score`, in the same columns.

    Texts are measured again instead of joined with their own verdicts. Only the
    rates of hosts are joined to them.
    """
    rates = _verdicts(_stored(docs, host)).withColumnRenamed("__host", "__rated")
    return (_measured(docs).join(rates, _host(host) == F.col("__rated"), "left").where(_kept())
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
