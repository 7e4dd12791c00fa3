"""The main text of web pages, with a wrapper inferred for every host.

A page is read as a stream of text blocks, each named by the elements around it.
The pages of a host come from few templates, so their streams are aligned one
after another into one union-free expression, the host's wrapper: where streams
differ, blocks become optional; blocks that come back become repeated groups;
text that is the same on all pages is part of the template, and other text fills
slots. The wrapper then says which groups hold the article. Every page takes part. Partial wrappers are merged like pages, so no task
needs all pages of a host.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.llm import words as W
from creasekit.session import run_folder
from creasekit.sources.layers import write_table

#: Elements that structure a page. Others are inline and leave the text as it is.
BLOCKS = frozenset("""
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary
    table tbody td tfoot th thead title tr ul
""".split())
#: Elements whose content is not text of the page.
HIDDEN = frozenset("iframe math noscript object script style svg template textarea".split())
#: Elements that don't hold an article's text.
ASIDE_TAGS = frozenset("aside button dialog fieldset footer form head menu nav option select".split())
#: Words in a class, id or role of elements that don't hold it either.
ASIDE_WORDS = frozenset("""
    ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disclaimer disqus footer login menu modal nav navbar navigation newsletter notice pager pagination popup
    promo promoted related reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe
    toolbar widget
""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_SAME = frozenset("li dd dt tr td th option".split())
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[!?][^>]*>)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Parts of a class that tell what a page has or lacks, as in "no-sidebar".
ABOUT_PAGE = frozenset("has hide is layout no not page single with without".split())
#: Elements that no class can put aside.
BODIES = frozenset("html body main article".split())
#: A class can't put aside an element that holds this share of a host's text.
WHOLE = 0.95
#: Wrappers of one host that are merged in one group at a time, at each level.
LANES = (1024, 32, 1)
#: Wrappers that a task holds before it passes them on.
HELD = 2_000


def _name(tag: str, attributes: str) -> str:
    """The element's tag and its classes, ids and roles, such as ``div.site-footer``."""
    names = "".join(f" {''.join(filter(None, m.groups()))}" for m in _NAMES.finditer(attributes)) if "=" in attributes else ""
    return ".".join([tag, *re.sub(r"[^\w\s-]", "", names.lower()).split()])


def text_blocks(page: str) -> list[tuple[str, str, int]]:
    """``(path, text, characters in links)`` of every block with text, in page order."""
    found, stack, parts, linked, in_link, at = [], [], [], 0, False, 0

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(("/".join(name for _, name in stack), text, min(linked, len(text))))
        parts, linked = [], 0

    for m in _TAG.finditer(page):
        if m.start() < at:
            continue
        parts.append(page[at:m.start()])
        linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in HIDDEN and not m[1] and not m[3].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not m[1]
        elif tag in BLOCKS:
            flush()
            if m[1]:
                if any(t == tag for t, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            else:
                if stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in _CLOSED_BY_SAME):
                    stack.pop()
                if tag != "hr":
                    stack.append((tag, _name(tag, m[3])))
    parts.append(page[at:])
    flush()
    return found


def _groups(paths: list[str]) -> list[list]:
    """Split a stream into groups ``[repeated, paths]`` that share no path."""
    last = {p: i for i, p in enumerate(paths)}
    groups, i = [], 0
    while i < len(paths):
        j, end = i, i
        while j <= end:
            end = max(end, last[paths[j]])
            j += 1
        groups.append([end > i, list(dict.fromkeys(paths[i:end + 1]))])
        i = end + 1
    return groups


@lru_cache(maxsize=10_000)
def _elements(path: str) -> list[tuple[str, list[list[str]]]]:
    """The tag of every element of a path, and its names in their parts."""
    return [(tag, [re.split(r"[\W_]+", name) for name in names]) for tag, *names in (e.split(".") for e in path.split("/"))]


@lru_cache(maxsize=10_000)
def _is_marked(path: str) -> bool:
    """Whether the page itself says that this is the article."""
    return any(tag in ("article", "main") or tag not in BODIES and any("main" in n for n in names) for tag, names in _elements(path))


@lru_cache(maxsize=10_000)
def _is_aside(path: str) -> bool:
    """Whether an element's tag says that it holds no article text."""
    inside = False
    for tag, names in _elements(path):
        inside |= tag in ("article", "main")
        if tag in ASIDE_TAGS or tag == "header" and not (inside and path.rpartition("/")[2].split(".")[0] in _HEADINGS):
            return True
    return False


@lru_cache(maxsize=10_000)
def _named_aside(path: str) -> list[str]:
    """The elements of a path (as paths) whose names say so."""
    steps = path.split("/")
    return ["/".join(steps[:k + 1]) for k, (tag, names) in enumerate(_elements(path)) if tag not in BODIES
            and any(ASIDE_WORDS.intersection(n) and not ABOUT_PAGE.intersection(n) for n in names)]


def _text_code(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def page_wrapper(blocks: list[tuple[str, str, int]]) -> dict:
    """The wrapper of a single page: groups of its stream, characters and linked ones by path, and codes of its texts.

    ``pages`` has the code of the whole page. Of a wrapper of several pages, it has two different ones if there are.
    """
    slots: dict[str, list[int]] = {}
    for path, text, linked in blocks:
        slot = slots.setdefault(path, [0, 0])
        slot[0] += len(text)
        slot[1] += linked
    fixed = sorted({_text_code(text) for _, text, _ in blocks})
    return {"pages": [_text_code(repr(fixed))], "groups": _groups([b[0] for b in blocks]), "slots": slots, "fixed": fixed}


def align(a: dict, b: dict) -> dict:
    """The least general wrapper of this form that covers two others."""
    streams = [[p for again, paths in w["groups"] for p in paths * (1 + again)] for w in (a, b)]
    if streams[0] == streams[1]:
        groups = a["groups"]
    else:
        merged = []
        for kind, i, j, k, n in SequenceMatcher(None, *streams, autojunk=False).get_opcodes():
            merged += streams[0][i:j] if kind == "equal" else streams[0][i:j] + streams[1][k:n]
        groups = _groups(merged)
    slots = dict(a["slots"])
    for path, slot in b["slots"].items():
        slots[path] = [x + y for x, y in zip(slots.get(path, (0, 0)), slot)]
    return {"pages": sorted({*a["pages"], *b["pages"]})[:2], "groups": groups, "slots": slots,
            "fixed": sorted({*a["fixed"]}.intersection(b["fixed"]))}


def article_paths(wrapper: dict) -> tuple[list[str], list[str]]:
    """Blocks of the article, and those to take on pages that have none of them."""
    slots = {p: s for p, s in wrapper["slots"].items() if not _is_aside(p)}
    weight: dict[str, int] = defaultdict(int)
    for path, (size, _) in slots.items():
        steps = path.split("/")
        for k in range(len(steps)):
            weight["/".join(steps[:k + 1])] += size
    total = sum(size for size, _ in slots.values())
    slots = {p: s for p, s in slots.items() if all(weight[e] >= WHOLE * total for e in _named_aside(p))}
    marked = [p for p in slots if _is_marked(p)]

    # Groups of the stream that hold text rather than links.
    others = []
    for _, paths in wrapper["groups"]:
        own = [p for p in paths if p in slots and not _is_marked(p)]
        if sum(slots[p][1] for p in own) < 0.5 * sum(slots[p][0] for p in own):
            others += own
    # The smallest element around most of them.
    weight.clear()
    for path in others:
        steps = path.split("/")[:-1]
        for k in range(len(steps)):
            weight["/".join(steps[:k + 1])] += slots[path][0]
    total = sum(slots[p][0] for p in others)
    around = max((k for k, v in weight.items() if v >= 0.7 * total), key=lambda k: k.count("/"), default="")
    return marked, [p for p in others if p.startswith(f"{around}/" if around else "")]


def _merge_frames(key: list[str]):
    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for text in frame["wrapper"]:
            wrapper = json.loads(text)
            whole = align(whole, wrapper) if whole else wrapper
        return pd.DataFrame({**{k: [frame[k].iloc[0]] for k in key}, "wrapper": [json.dumps(whole)]})

    return merge


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) from pages as ``host`` and ``blocks``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, dict] = {}

        def out() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(
                [json.dumps(w) for w in held.values()], pa.string())], ["host", "wrapper"])
            held.clear()
            return rows

        for batch in batches:
            for host, blocks in zip(*map(pa.Array.to_pylist, batch.columns)):
                wrapper = page_wrapper([(b["path"], b["text"], b["linked"]) for b in blocks])
                held[host] = align(held[host], wrapper) if host in held else wrapper
                if len(held) >= HELD:
                    yield out()
        yield out()

    parts = pages.select("host", "blocks").mapInArrow(partial, "host string, wrapper string")
    for lanes in LANES:
        parts = parts.withColumn("lane", F.pmod(F.xxhash64("wrapper"), F.lit(lanes)).cast("int"))
        parts = parts.groupBy("host", "lane").applyInPandas(
            _merge_frames(["host", "lane"]), "host string, lane int, wrapper string").drop("lane")
    return parts


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. White space in a block
    becomes one space, and one space joins the blocks. A NULL or empty page has an
    empty text. Pages without a host in their url share a wrapper; repeated rows are
    each returned. An empty table gives an empty one.
    """
    shape = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string()), ("linked", pa.int64()),
                                ("code", pa.int64())]))

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        blocks = [[dict(zip(("path", "text", "linked", "code"), (*b, _text_code(b[1])))) for b in text_blocks(page or "")]
                  for page in batch.columns[-1].to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(blocks, shape)],
                                          ["page_id", "url", "host", "blocks"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = [json.loads(w) for w in batch.column(1).to_pylist()]
            chosen = [article_paths(w) for w in wrappers]
            # Copies of a single page can't tell the template from the article.
            fixed = [w["fixed"] if len(w["pages"]) > 1 else [] for w in wrappers]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[k] for c in chosen], pa.list_(pa.string())) for k in (0, 1)),
                 pa.array(fixed, pa.list_(pa.int64()))], ["host", "article", "other", "fixed"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    folder = run_folder(pages.sparkSession, "main-text")
    rows = write_table(W.map_texts(
        pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), F.col("html")), kernel,
        "page_id long, url string, host string, blocks array<struct<path: string, text: string, linked: long, code: long>>"),
        folder, "blocks")
    chosen = write_table(infer_wrappers(rows).mapInArrow(
        choose, "host string, article array<string>, other array<string>, fixed array<long>"), folder, "articles")

    def among(paths: str):
        return F.filter("blocks", lambda b: F.array_contains(paths, b["path"]))

    # Without an element for the article, template text before and after it goes; between its texts, it stays.
    own = F.transform("others", lambda b: ~F.array_contains("fixed", b["code"]))
    first, after = F.array_position(own, True), F.array_position(F.reverse(own), True)
    story = F.when(first > 0, F.slice("others", first, F.size("others") - after - first + 2)).otherwise(F.col("others"))
    marked = among("article")
    rows = rows.join(chosen, "host", "left").select(
        "page_id", "url", "fixed", marked.alias("marked"), F.when(F.size(marked) == 0, among("other")).alias("others"))
    text = F.transform(F.when(F.size("marked") > 0, F.col("marked")).otherwise(story), lambda b: b["text"])
    return (rows.select("page_id", "url", F.coalesce(F.array_join(text, " "), F.lit("")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
