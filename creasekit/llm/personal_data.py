"""Personal data and secrets in texts, by weak supervision.

Four exact patterns (e-mail and IP addresses, card and phone numbers) are always
reported. Other runs of characters that hold digits, such as keys, passwords and
account numbers, are told from harmless numbers by labelers that may vote for or
against, or abstain: the form of the run, a gazetteer of words that announce
private values, the punctuation around it, and its variety of characters. The
votes of all spans in the corpus are counted by pattern. Expectation-maximisation
over these counts estimates how reliable each labeler is and how likely each
pattern is private, and a logistic classifier learns these probabilities from the
votes and the length of the run.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.llm import words as W
from creasekit.session import run_folder
from creasekit.sources.layers import write_table

#: In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

# An address is found from its @: everything before it that may belong to it, back
# to the end of the previous address, and the domain after it.
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can begin inside a run of digits whose start has failed, so runs are tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:\x20?[0-9]|-[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words that announce a private value, in the languages of the corpus.
GAZETTEER = frozenset("""
    account api auth bearer card clave compte credential iban key konto login pass passwd password
    passwort pin private pwd schlüssel secret ssn tarjeta tel telefon teléfono téléphone token
""".split())
#: Those after which a run of letters alone may be private; after the others, it is an ordinary word.
PASSWORDS = frozenset("passwd password passwort pwd secret".split())
_RUN = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{8,}+=*")
#: A value right after a gazetteer word: groups that hold digits, or a run after a colon or equals sign.
_ANNOUNCED = re.compile(
    r"(?<![^\W_])(?P<word>" + "|".join(sorted(GAZETTEER, key=len, reverse=True)) + r")(?![^\W_])"
    r"(?:[.:=\x20\"'`]{1,4}(?P<groups>(?=[A-Z(]{0,4}[0-9])[A-Z0-9()]+(?:[\x20/-][A-Z0-9]*[0-9][A-Z0-9]*)+)(?![^\W_])"
    r"|\x20?[:=]\x20?[\"'`]?(?P<run>[^\s\"'`,;<>(){}]{5,}[^\s\"'`,;<>(){}.!?:]))", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_FORM = re.compile(r"(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ghp_|sk-|xox[bp]-)[A-Za-z0-9_-]{12,})=*\Z")
LABELERS = 4


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
            done = match.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)
    return found


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every address, card and phone number, sorted."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() <= 37 else []
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def votes(text: str, start: int, end: int) -> list[int]:
    """One vote per labeler: 2 for private, 1 against, 0 for none."""
    run, before = text[start:end], text[max(0, start - 40):start]
    near = [w.lower() for w in _WORD.findall(before)[-3:]]
    kinds = sum(any(test(c) for c in run) for test in (str.isdigit, str.islower, str.isupper))
    return [
        2 if _FORM.match(run) else 1 if run.isdigit() else 0,
        2 if GAZETTEER.intersection(near) else 0,
        2 if re.search(r"[=:]\s*[\"'`]?\Z", before) or " " in run else 1,
        2 if kinds > 1 and len(set(run)) >= 10 else 1,
    ]


def _pattern(text: str, start: int, end: int) -> int:
    """Votes and length class of a run in one number."""
    code = min((end - start) // 8, 7)
    for vote in votes(text, start, end):
        code = code * 3 + vote
    return code


def _unpack(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.stack([codes // 3 ** k % 3 for k in reversed(range(LABELERS))], 1), codes // 3 ** LABELERS


def learn_private(codes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """The probability that spans of each vote pattern are private.

    ``codes`` are distinct patterns and ``counts`` their frequencies, a table whose
    size doesn't depend on the corpus.
    """
    cast, length = _unpack(codes)
    private = 1 / (1 + np.exp(-1.5 * ((cast == 2).sum(1) - (cast == 1).sum(1))))
    one_hot = (cast[:, :, None] == np.arange(3)).astype(float)
    for _ in range(steps):
        weight = np.stack([1 - private, private]) * counts
        share = (np.einsum("cp,plv->clv", weight, one_hot) + 0.5) / (weight.sum(1)[:, None, None] + 1.5)
        prior = (weight.sum(1) + 1) / (counts.sum() + 2)
        score = np.log(prior)[:, None] + np.einsum("plv,clv->cp", one_hot, np.log(share))
        private = 1 / (1 + np.exp(np.clip(score[0] - score[1], -30, 30)))
    features = np.concatenate([one_hot[:, :, 1], one_hot[:, :, 2], length[:, None] / 7, np.ones((len(codes), 1))], 1)
    weights, share = np.zeros(features.shape[1]), counts / counts.sum()
    for _ in range(50):  # Newton steps with a small ridge
        guess = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (share * (guess - private)) + 1e-4 * weights
        curve = (features * (share * guess * (1 - guess))[:, None]).T @ features + 1e-4 * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return 1 / (1 + np.exp(-features @ weights))


def _candidates(text: str) -> list[dict]:
    """Exact spans, and other runs with their vote pattern, that don't overlap them."""
    sure = exact_spans(text)
    spans = [{"start": a, "kind": k, "end": b, "pattern": -1} for a, k, b in sure]
    reach = list(accumulate((b for _, _, b in sure), max))
    runs = [m.span() for m in _RUN.finditer(text)]
    runs += [m.span(m.lastgroup) for m in _ANNOUNCED.finditer(text)
             if m["word"].lower() in PASSWORDS or any(c.isdigit() for c in m[m.lastgroup])]
    done = 0
    for start, end in sorted(runs, key=lambda s: (s[0], -s[1])):
        k = bisect_left(sure, (end,))
        if start >= done and (k == 0 or reach[k - 1] <= start):
            spans.append({"start": start, "kind": 4, "end": end, "pattern": _pattern(text, start, end)})
            done = end
    return sorted(spans, key=lambda s: (s["start"], s["kind"]))


#: Bytes without which a text has no candidate.
_MARKS = np.isin(np.arange(256), list(b"@0123456789:="))


def _candidate_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the candidate spans of every row, stored."""
    shape = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64()),
                                ("pattern", pa.int64())]))

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, column = batch.columns
        return pa.RecordBatch.from_arrays([ids, pa.array(_marked_spans(column), shape)], ["doc_id", "spans"])

    rows = W.map_texts(docs.select(F.col("doc_id").cast("long"), "text"), kernel,
                       "doc_id long, spans array<struct<start: long, kind: long, end: long, pattern: long>>")
    return write_table(rows, run_folder(docs.sparkSession, "personal-data"), "candidates")


def _marked_spans(column: pa.Array) -> list[list[dict]]:
    texts = W.as_texts(column)
    marked = W.per_text(_MARKS[texts.data], texts.bounds) > 0
    return [_candidates(column[i].as_py()) if some else [] for i, some in enumerate(marked)]


def _private_patterns(rows: DataFrame) -> list[int]:
    """The vote patterns that are more likely private than not, learned from all candidates."""
    counts = (rows.select(F.explode("spans.pattern").alias("pattern")).where("pattern >= 0")
              .groupBy("pattern").count().orderBy("pattern").collect())  # at most 8 * 3^4 patterns
    if not counts:
        return []
    codes, sizes = np.array(counts, np.int64).T
    return codes[learn_private(codes, sizes) >= 0.5].tolist()


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the sorted private ``spans`` (start, kind, end) of every row of ``docs``.

    Positions count code points. ``kind`` is an index into ``KINDS``. NULL and
    empty texts have no spans, and repeated rows are each returned.
    """
    rows = _candidate_rows(docs)
    private = _private_patterns(rows)
    return rows.select("doc_id", F.transform(
        F.filter("spans", lambda s: (s["pattern"] < 0) | s["pattern"].isin(private)),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every private span replaced by its kind, as in ``<email>``, in the same columns.

    Spans that overlap are replaced together, by the kind of the first. Texts
    without a span stay as they are, NULL included.
    """
    private = {-1, *_private_patterns(_candidate_rows(docs))}

    def kernel(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        texts = column.to_pylist()
        for i, spans in enumerate(_marked_spans(column)):
            spans = [s for s in spans if s["pattern"] in private]
            if spans:
                parts, at = [], 0
                for s in spans:
                    if s["start"] >= at:
                        parts += [texts[i][at:s["start"]], f"<{KINDS[s['kind']]}>"]
                    at = max(at, s["end"])
                texts[i] = "".join([*parts, texts[i][at:]])
        return pa.array(texts, column.type), np.ones(len(texts), bool)

    return W.rewrite_texts(docs, kernel)


def summarize(docs: DataFrame) -> DataFrame:
    """Counts of each exact kind, a digest of the exact spans and the list of all spans per row."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), (s["kind"] + 1).cast("int")), s["start"], s["end"])), ",")

    def of(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    exact = F.filter("spans", lambda s: s["kind"] < 4)
    return find_spans(docs).select(
        "doc_id", *[of(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(joined(exact), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
