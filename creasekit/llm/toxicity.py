"""Severity of toxic language, by cumulative-link ordinal regression.

Texts are described by the presence of words and of word beginnings, hashed into a
fixed number of features. One weight per feature serves all grades; ordered
thresholds cut the weighted sum into grades. The labels only say whether a
document is toxic, so toxic documents are graded by how many of the features they
hold that hardly any other document has.

The model is fitted to a bounded sample of labelled documents and applied to all.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.llm import words as W

FEATURES = 1 << 20
#: Lengths in bytes of the word beginnings that are features besides the words.
PREFIXES = (5, 6, 7, 8)
#: Labelled documents that the model is fitted to, at most about this many.
SAMPLE = 8_000
GRADES = 4


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _features(column: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of every distinct feature of each text, of the ``used`` ones where given."""
    texts = W.as_texts(column)
    words = W.find_words(texts, W.ALPHANUMERIC_LOWER)
    ends = [np.minimum(words.end, words.start + size) for size in PREFIXES]
    found, text = [], words.text
    for salt, (code, long) in enumerate(
            [(words.code, words.end > words.start)]
            + [(code, words.end > end) for code, end in zip(
                W.span_codes(texts, words.start, ends, W.ALPHANUMERIC_LOWER[1]) if len(text) else [], ends)]):
        feature = (W.mix(code + np.uint64(salt)) % np.uint64(FEATURES)).astype(np.int64)
        keep = long if used is None else long & used[feature]
        found.append(text[keep] * FEATURES + feature[keep])
    both = np.unique(np.concatenate(found))
    return both // FEATURES, both % FEATURES


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def grade(doc: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """0 for documents that aren't toxic, and 1 to 3 for thirds of the others by their telling features."""
    bad = np.bincount(feature, toxic[doc], FEATURES)
    good = np.bincount(feature, ~toxic[doc], FEATURES)
    telling = (bad >= 3) & (bad / max(1, toxic.sum()) > 20 * good / max(1, (~toxic).sum()))
    marks = np.bincount(doc, telling[feature], len(toxic))
    if not toxic.any():
        return np.zeros(len(toxic), np.int64)
    cuts = np.quantile(marks[toxic], [1 / 3, 2 / 3])
    return np.where(toxic, 1 + np.searchsorted(cuts, marks, "left"), 0)


def fit(doc: np.ndarray, feature: np.ndarray, toxic: np.ndarray, steps: int = 300, ridge: float = 0.1) -> Model:
    """Maximise the likelihood of the grades by gradient steps with adaptive lengths.

    Features that don't tell toxic documents from others keep the weight 0.
    """
    toxic = toxic.astype(bool)
    grades = grade(doc, feature, toxic)
    n, n_bad = len(toxic), max(1, toxic.sum())
    bad, uses = np.bincount(feature, toxic[doc], FEATURES), np.bincount(feature, minlength=FEATURES)
    surprise = (bad - uses * n_bad / n) / np.sqrt(uses * n_bad / n + 1)
    used = (uses >= 3) & (np.abs(surprise) > 2)
    keep = used[feature]
    names, column = np.unique(feature[keep], return_inverse=True)
    row, weights = doc[keep], np.zeros(len(names))
    # The first threshold, and the logarithms of the distances to the next ones.
    cuts = np.array([2.0] + [0.0] * (GRADES - 2))
    state = [np.zeros(len(names) + len(cuts)) for _ in range(2)]
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[column], n)
        limits = np.cumsum([cuts[0], *np.exp(cuts[1:])])
        edges = np.concatenate([[-np.inf], limits, [np.inf]])
        above, beyond = _sigmoid(score - edges[grades]), _sigmoid(score - edges[grades + 1])
        share = np.maximum(above - beyond, 1e-9)
        by_score = 1 - above - beyond
        by_limit = (np.bincount(grades, above * (1 - above) / share, GRADES)[1:] * -1
                    + np.bincount(grades, beyond * (1 - beyond) / share, GRADES)[:-1])
        by_cut = np.array([by_limit.sum(), *(by_limit[k:].sum() * np.exp(cuts[k]) for k in range(1, len(cuts)))])
        slope = np.concatenate([np.bincount(column, by_score[row], len(names)) - ridge * weights, by_cut])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope ** 2
        move = 0.05 * state[0] / (1 - 0.9 ** step) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-6)
        weights, cuts = weights + move[:len(names)], cuts + move[len(names):]
    full = np.zeros(FEATURES)
    full[names] = weights
    return Model(full, np.cumsum([cuts[0], *np.exp(cuts[1:])]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit a model to at most about ``sample`` documents with a ``toxic`` label (0 or 1)."""
    known = labels.where("toxic IS NOT NULL").select(F.col("doc_id").cast("long"), "toxic")
    count = known.count()
    if count > sample:
        # The hash fills 64 bits, so the share may be as small as it has to be.
        known = known.where(F.xxhash64("doc_id").cast("double") < (sample / count - 0.5) * 2.0 ** 64)

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        toxic, column = batch.columns
        doc, feature = _features(column)
        ends = np.searchsorted(doc, np.arange(len(column) + 1))
        return pa.RecordBatch.from_arrays(
            [toxic, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int32()))],
            ["toxic", "features"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").join(known, "doc_id")
    table = W.map_texts(rows.select(F.col("toxic").cast("int"), "text"), kernel,
                        "toxic int, features array<int>").toArrow().combine_chunks()
    lists = table["features"].to_pylist() if table.num_rows == 0 else table["features"].chunk(0)
    if table.num_rows == 0:
        return Model(np.zeros(FEATURES), np.arange(1.0, GRADES))
    doc = np.repeat(np.arange(table.num_rows), np.diff(lists.offsets.to_numpy()))
    return fit(doc, lists.flatten().to_numpy().astype(np.int64), table["toxic"].to_numpy() > 0)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Severity of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``severity`` (the expected grade, 0 to 3), ``grade`` (the
    number of grades more likely reached than not) and ``toxic`` (whether that is
    1 or more). NULL and empty texts have no features; repeated rows are each
    returned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, column = batch.columns
        weights, thresholds = sent.value
        doc, feature = _features(column, weights != 0)
        total = np.bincount(doc, weights[feature], len(column))
        reached = _sigmoid(total[:, None] - thresholds)
        grade = (reached >= 0.5).sum(1)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(reached.sum(1)), pa.array(grade, pa.int32()), pa.array(grade > 0)],
            ["doc_id", "severity", "grade", "toxic"])

    return W.map_texts(docs.select(F.col("doc_id").cast("long"), "text"), kernel,
                       "doc_id long, severity double, grade int, toxic boolean")
