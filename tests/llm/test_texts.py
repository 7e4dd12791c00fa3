"""Quality measures, benchmark passages, personal data and shards against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from creasekit.llm import decontamination, personal_data, quality, sharding

WORD = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    words = re.findall(WORD, text or "")
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(again))


def test_measures_of_random_texts():
    rng = random.Random(5)
    texts = [None, "", "\n\n"] + ["".join(rng.choice(["a", "b ", " ", "\n", "é", "#", "漢 ", "\t", "a b c "]) for _ in range(
        rng.randrange(60))) for _ in range(500)]
    found = list(zip(*(c.tolist() for c in quality.measure(pa.array(texts, pa.string())))))
    assert found == [plain_measures(t) for t in texts]


def test_a_bad_host_is_rejected_and_a_small_one_is_not(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(i, "junk", good if i % 10 == 0 else bad) for i in range(100)]
    rows += [(i, "fine", good) for i in range(100, 400)] + [(400, "new", bad), (401, "new", good)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.doc_id for r in quality.score(docs).where("kept").collect()}
    assert kept == {*range(100, 400), 401}
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == kept


def test_every_rule_judges_and_more_strictly_on_worse_hosts(spark):
    """The texts with symbols, repeated lines and odd words are made up for the test."""
    good = " ".join(f"word{i}" for i in range(100))
    bad = {1: good + " #" * 5 + "$" * 20, 2: "\n".join([good] + ["again"] * 9), 3: " ".join(f"{i:015}" for i in range(100)),
           4: " ".join(chr(0x4E00 + i) for i in range(100))}
    doubtful = good + " " + "#" * 9  # just under the limit
    rows = [(i, "fine", text) for i, text in bad.items()] + [(i, "fine", good) for i in range(10, 200)]
    rows += [(i, "worse", bad[1] if i % 10 < 4 else good) for i in range(200, 300)]
    rows += [(300, "fine", doubtful), (301, "worse", doubtful)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = quality.score(docs).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if r.kept} == {*range(10, 200), *(i for i in range(200, 300) if i % 10 >= 4), 300}
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {r.doc_id for r in found if r.kept}


def test_odd_rows_of_every_operator(odd_documents, spark):
    assert quality.score(odd_documents).where("base_failed").count() == 6
    assert quality.score(odd_documents.limit(0)).count() == 0
    assert personal_data.redact(odd_documents).columns == odd_documents.columns
    benchmark = spark.createDataFrame([(None, "one two"), (9, None), (8, "ONE-two")], "item_id long, text string")
    found = decontamination.find_passages(odd_documents, benchmark).where("n_hit > 0").collect()
    assert [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found] == [(4, 2, 2, ["8"])] * 2
    assert decontamination.find_passages(odd_documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_benchmark_passages_are_cut_out(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK", 10)  # several blocks
    item = " ".join(f"q{i}" for i in range(30))
    prose = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, f"{prose}, {item.upper()}! end"), (2, item), (3, prose), (4, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    hits = {r.doc_id: r.n_hit for r in decontamination.find_passages(docs, benchmark).collect()}
    assert hits == {1: 30, 2: 30, 3: 0, 4: 0}
    cleaned = {r.doc_id: r.text for r in decontamination.remove_passages(docs, benchmark).collect()}
    assert cleaned == {1: f"{prose}, ! end", 3: prose, 4: None}


def plain_spans(text):
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    def luhn(number):
        values = [int(c) for c in number][::-1]
        return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0

    tests = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(tests) for m in re.finditer(p, text) if ok(m))


def test_exact_spans_of_random_texts():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("aA.@@--+ 0123459()_é") for _ in range(rng.randrange(40)))
        assert personal_data.exact_spans(text) == plain_spans(text), text


def test_secrets_are_told_from_other_numbers(spark):
    """The keys and numbers are random and made up for the test."""
    rng = random.Random(4)
    rows = []
    for i in range(200):
        key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        number = "".join(rng.choice("0123456789") for _ in range(11))
        rows.append((i, f'see token = "{key}" and' if i % 2 else f"about {number} people"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id for r in personal_data.find_spans(docs).where("size(spans) > 0").collect()}
    assert found == set(range(1, 200, 2))
    assert personal_data.redact(docs).where("doc_id = 1").first().text == 'see token = "<secret>" and'


def test_announced_values_are_found_in_groups_and_without_digits(spark):
    """The account, phone numbers and passwords are made up for the test."""
    values = ["IBAN DE89 3704 0044 0532 0130 00", "Tel. 030 1234567", "password: correcthorse"]
    rows = [(i, f"write {values[i % 4]} now" if i % 4 < 3 else f"about {10 ** 10 + i} people") for i in range(200)]
    prose = ["The key: patience.", "Login: tomorrow at noon", "My account: everything went well"]
    rows += [(1000 + i, text) for i, text in enumerate(prose)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in personal_data.redact(docs).where("doc_id < 4 or doc_id >= 1000").collect()}
    assert found == {0: "write IBAN <secret> now", 1: "write Tel. <secret> now", 2: "write password: <secret> now",
                     3: rows[3][1], **{1000 + i: text for i, text in enumerate(prose)}}


def test_permutation_round_trip():
    for size in (1, 2, 3, 17, 100, 9_999):
        places = sharding.permute(np.arange(size), size, seed=8)
        assert sorted(places) == list(range(size))
        assert (sharding.permute(places, size, seed=8, back=True) == np.arange(size)).all()


def test_shards_are_even_and_repeatable(odd_documents):
    rows = odd_documents.union(odd_documents)
    first, again = (sharding.shard_documents(d, 3, seed=1).collect() for d in (rows, rows.repartition(5)))
    assert sorted(first) == sorted(again)
    slots = {s: sorted(r.slot for r in first if r.shard == s) for s in range(3)}
    assert sorted(map(len, slots.values())) == [5, 5, 6]
    assert all(v == list(range(len(v))) for v in slots.values())
