"""Packing, main text, shared passages, url lists and toxicity on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creasekit.llm import main_text, packing, tokens, toxicity, url_lists


def test_tokens_are_those_of_the_tokenizer_file():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encode = Tokenizer.from_file(file), tokens.load_encoder(file)
    for text in ("a  b\n\n c\t\td", "ÀÉñ ½ ² ٣ 漢字かな", "don't we'll I'M", "  ", "\r\n \r\n", "",
                 "one<|endoftext|>two", "far" + " " * 1_000_000 + "away", "\n" * 1_000_000):
        assert encode(text) == whole.encode(text, add_special_tokens=False).ids


def test_sequences_are_full_and_hold_every_piece_once(odd_documents):
    pieces = packing.pack_documents(odd_documents, length=64).collect()
    assert len({(p.doc_id, p.piece, p.start) for p in pieces}) == len(pieces) - 1  # one row is there twice
    sequences, docs = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        docs[p.doc_id].append((p.piece, p.start, p.length))
    for members in sequences.values():
        members.sort()
        assert [o for o, _ in members] == [sum(n for _, n in members[:k]) for k in range(len(members))]
        assert sum(n for _, n in members) <= 64
    assert docs[1] == docs[2] == [(0, 0, 1)]
    assert all(n == 64 for piece, _, n in docs[5] if piece)
    assert len(sequences) == -(-sum(p.length for p in pieces) // 64)


def test_only_the_first_piece_is_short():
    assert packing.cut(10, 4) == [(0, 2), (2, 6), (6, 10)]
    assert packing.cut(8, 4) == [(0, 4), (4, 8)]
    assert packing.cut(3, 4) == [(0, 3)]


PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><script>var a = "</p><p>no";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
{open}<h1>Story {n}</h1><p>First&nbsp;part &amp; <b>bold<br>{n}</p><p>Second
 part {n}<div class="ad">Buy {n}</div><ul><li>one<li>two {n}</ul>{close}
<section id="comments"><p>Nice {n}</p></section><aside>More</aside><form><p>Mail</p></form><footer>&copy; {n}</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_of_a_template(spark, tag):
    rows = [(i, f"http://Host.example.com/{i}", PAGE.format(n=i, open=f"<{tag}>", close=f"</{tag}>")) for i in range(12)]
    rows += [(98, None, None), (99, "nonsense", "")]
    found = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
             .collect()}
    assert found.pop(98) == found.pop(99) == ""
    assert found == {i: f"Story {i} First part & bold {i} Second part {i} one two {i}" for i in range(12)}


@pytest.mark.parametrize("body, around", [
    ('<body class="single no-sidebar">', "<article>"), ("<body>", '<article class="post has-comments">'),
    ('<body class="home">', '<div class="site sidebar-right">'), ("<body>", '<main id="share">')])
def test_no_class_of_a_whole_page_rejects_it(spark, body, around):
    page = "<html>{}<nav><p>Menu</p></nav>{}<h1>Story {}</h1><p>Its text {}.</p></html>"
    rows = [(i, "http://a.example.com/", page.format(body, around, i, i)) for i in range(3)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i} Its text {i}." for i in range(3)}


@pytest.mark.parametrize("copies", [9, 10, 30])
def test_a_quote_that_articles_share_stays(spark, copies):
    page = "<html><body><article><h1>Story {}</h1><blockquote>To be or not</blockquote><p>Text {}</p></article></body></html>"
    rows = [(i, "http://a.example.com/", page.format(i, i)) for i in range(copies)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i} To be or not Text {i}" for i in range(copies)}


def test_template_text_around_an_unmarked_story_goes(spark):
    page = "<html><body><div><p>We use cookies.</p><p>Story {0}</p><p>The same middle.</p><p>End {0}</p><p>All rights reserved.</p></div></body></html>"
    rows = [(i, "http://a.example.com/", page.format(i)) for i in range(4)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i} The same middle. End {i}" for i in range(4)}


def test_copies_of_one_article_keep_all_their_text(spark):
    page = "<html><body><article><h1>{0}</h1><p>Text {0}</p>{1}</article></body></html>"
    rows = [(i, "http://a.example.com/", page.format("one", "<blockquote>Only here</blockquote>")) for i in range(12)]
    rows += [(i, "http://a.example.com/", page.format(i, "")) for i in range(12, 15)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        i: "one Text one Only here" if i < 12 else f"{i} Text {i}" for i in range(15)}


def test_streams_align_into_optional_and_repeated_groups():
    def wrapper(*paths):
        return main_text.page_wrapper([(p, p, 0) for p in paths])

    merged = main_text.align(wrapper("nav", "h1", "p", "p", "foot"), wrapper("nav", "h1", "h2", "p", "h2", "p", "foot"))
    assert merged["groups"] == [[False, ["nav"]], [False, ["h1"]], [True, ["h2", "p"]], [False, ["foot"]]] or (
        merged["groups"] == [[False, ["nav"]], [False, ["h1"]], [True, ["p", "h2"]], [False, ["foot"]]])
    assert merged["slots"]["h2"][0] == 4 and merged["slots"]["p"][0] == 4


def test_url_lists_hold_only_in_their_time(spark):
    def at(day):
        return datetime(2024, 1, day)

    changes = spark.createDataFrame(
        [("spam", "Bad.example.com", "add", at(5)), ("spam", "bad.example.com", "remove", at(10)),
         ("spam", "bad.example.com", "add", at(20)), ("adult", "http://ok.example.com/x/", "add", at(1)), (None, "a", "add", at(1))],
        "list_name string, entry string, action string, changed_at timestamp")
    urls = [("http://bad.example.com/a?b", 4), ("http://www.bad.example.com:80/", 5), ("http://bad.example.com", 10),
            ("http://notbad.example.com", 6), ("https://bad.example.com/q", 25), ("http://ok.example.com/x/y#z", 3),
            ("http://ok.example.com/xy", 3), (None, 3)]
    rows = [(i, url, at(day)) for i, (url, day) in enumerate(urls)] * 2
    found = url_lists.filter_captures(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp"), changes)
    assert sorted((r.page_id, *r.lists) for r in found.where("blocked").collect()) == sorted(
        [(1, "spam"), (4, "spam"), (5, "adult")] * 2)
    assert found.count() == len(rows)


def test_toxicity_on_held_out_documents(spark):
    """The words are invented; those with a q stand for abuse."""
    rng = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        text = [f"w{rng.randrange(500)}" for _ in range(60)] + [f"qqqqqq{rng.randrange(10 ** 6)}" for _ in range(toxic * 3)]
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    data = spark.createDataFrame([*rows, (1000, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.train(data.drop("toxic"), data.where("doc_id < 300").select("doc_id", "toxic"))
    found = toxicity.score(data, model).join(data.withColumnRenamed("toxic", "label"), "doc_id")
    held_out = found.where("doc_id between 300 and 599").select(F.avg((F.col("toxic") == (F.col("label") == 1)).cast("int")))
    assert held_out.first()[0] > 0.98
    assert not found.where("doc_id = 1000").first().toxic
    nothing = toxicity.train(data.drop("toxic"), data.limit(0).select("doc_id", "toxic"))
    assert toxicity.score(data, nothing).where("toxic").count() == 0
