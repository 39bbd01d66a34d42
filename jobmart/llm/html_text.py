"""Main text of web pages, with the site's own template removed.

A site repeats its boxes on page after page: promotions, author cards, link lists.  So each
element's whole subtree is hashed, the hashes are counted per host, and subtrees that recur on
pages with different texts are deleted.  Elements that say what they are (navigation, footers,
adverts, forms, comments) are left out at once, however rare they are.

Only boxes count as template.  A heading or paragraph stays even if many articles share it, and
so does a box that holds most of a page's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.common import materialize
from jobmart.operators.lookup import bounded_broadcast

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.DOTALL)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
RAW = frozenset("script style textarea title xmp noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
ASIDE = frozenset(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object script "
    "select style svg template textarea video".split())
BOXES = frozenset("div section ul ol dl table figure details center fieldset".split())
ROOTS = frozenset("html body article main".split())
# Elements of which one closes the one before it.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES_P = BOXES | frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote article main header footer nav aside form hr".split())
# Class, id and role names of boxes that are not the article.
COMMENT_NAMES = frozenset("comment comments disqus".split())
ASIDE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies footer menu modal nav navbar "
    "navigation newsletter notice pagination popup promo promotion related search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar".split())
# Words that such a name may be put together with, as in "site-footer".
FRAME_WORDS = frozenset(
    "area bar block bottom box container head inner left list main outer page panel primary right "
    "secondary section site top widget wrap wrapper".split())


def says_aside(attributes: str) -> frozenset[str]:
    """The names among an element's class, id and role that mark it as no part of the article."""
    found: set[str] = set()
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = set(re.split("[-_]+", name)) - {""}
            if words <= ASIDE_NAMES | FRAME_WORDS:
                found |= words & ASIDE_NAMES
    return frozenset(found)


class _Element:
    __slots__ = ("tag", "hidden", "area", "seen", "box")

    def __init__(self, tag: str, hidden: bool, area: int, box: int | None):
        self.tag, self.hidden, self.area, self.box = tag, hidden, area, box
        self.seen = xxhash.xxh64(tag)


def parse(page: str | None) -> tuple[list[str], list[list[int]], list[int]]:
    """The text blocks of a page's main area, the boxes around each, and each box's hash.

    The main area is the article if there is one, else ``main``, else the body.  A box named as an
    aside is left out unless it holds most of that area's text; comments always are.  Boxes that
    hold most of the text have hash 0.
    """
    page = page or ""
    stack = [_Element("", False, 0, None)]
    boxes: list[int] = []
    asides: set[int] = set()
    found: list[tuple[int, str, list[int]]] = []
    pieces: list[str] = []

    def flush() -> None:
        if pieces:
            text = " ".join("".join(pieces).split())
            pieces.clear()
            if text:
                top = stack[-1]
                found.append((top.area, text, [e.box for e in stack if e.box is not None]))

    def say(text: str) -> None:
        if text:
            stack[-1].seen.update(text.encode("utf-8", "surrogatepass"))
            if not stack[-1].hidden:
                pieces.append(html.unescape(text) if "&" in text else text)

    def close(count: int) -> None:
        for _ in range(count):
            done = stack.pop()
            stack[-1].seen.update(done.seen.digest())
            if done.box is not None:
                boxes[done.box] = done.seen.intdigest() - (1 << 63)

    def close_last(tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                close(len(stack) - depth)
                return
            if stack[depth].tag in within:
                return

    at = 0
    while match := TOKEN.search(page, at):
        say(page[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            if tag not in INLINE:
                flush()
            close_last({tag}, frozenset() if tag in ROOTS or tag in ASIDE else ROOTS | ASIDE)
            continue
        if tag not in INLINE:
            flush()
            if tag in SIBLINGS:
                close_last(SIBLINGS[tag], BOXES | ROOTS)
            if tag in CLOSES_P:
                close_last({"p"}, BOXES | ROOTS)
        if tag == "br":
            pieces.append(" ")
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        parent = stack[-1]
        area = max(parent.area, {"article": 2, "main": 1}.get(tag, 0))
        names = says_aside(match[3]) if match[3] and tag in BOXES else frozenset()
        hidden = parent.hidden or tag in ASIDE or (tag == "header" and area < 2) \
            or not names.isdisjoint(COMMENT_NAMES)
        box = None
        if tag in BOXES and not hidden:
            box = len(boxes)
            boxes.append(0)
            if names:
                asides.add(box)
        stack.append(_Element(tag, hidden, area, box))
    say(page[at:])
    flush()
    close(len(stack) - 1)
    area = max((a for a, _, _ in found), default=0)
    main = [(text, around) for a, text, around in found if a == area]

    def large() -> set[int]:
        sizes: Counter[int] = Counter()
        for text, around in main:
            for box in around:
                sizes[box] += len(text)
        return {box for box, size in sizes.items() if 2 * size > sum(len(text) for text, _ in main)}

    asides -= large() if asides else set()
    main = [(text, around) for text, around in main if asides.isdisjoint(around)]
    for box in large():
        boxes[box] = 0
    return [t for t, _ in main], [a for _, a in main], boxes


def main_text(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text``.

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined in page order by an empty line.  A box is deleted if its subtree recurs on at
    least ``min_pages`` pages of the host whose texts differ, so copies of a page count once.

    A null or empty page gives an empty text, and pages without a url form one host.  Repeated
    rows stay; other columns are ignored.
    """
    @F.pandas_udf("blocks array<string>, around array<array<int>>, boxes array<bigint>")
    def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([parse(p) for p in batch], columns=["blocks", "around", "boxes"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]*://([^/?#]*)", 1))
    read = materialize(pages.select(
        "page_id", "url", host.alias("host"), F.monotonically_increasing_id().alias("row_id"),
        parsed(F.col("html").cast("string")).alias("p")).select("page_id", "url", "host", "row_id",
                                                               "p.*"))
    boxes = read.select("row_id", "host", F.xxhash64("blocks").alias("page_text"),
                        F.explode(F.array_distinct("boxes")).alias("box")).filter("box != 0")
    template = boxes.select("host", "box", "page_text").distinct().groupBy("host", "box") \
        .agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages).select("host", "box")
    repeated = materialize(boxes.join(materialize(template), ["host", "box"], "left_semi")
                           .groupBy("row_id").agg(F.collect_list("box").alias("repeated")))
    told = read.join(bounded_broadcast(repeated, 100_000), "row_id", "left")
    blocks = F.when(F.col("repeated").isNull(), F.col("blocks")).otherwise(F.transform(F.filter(
        F.arrays_zip("blocks", "around"), lambda b: ~F.exists(
            b["around"], lambda i: F.array_contains(F.col("repeated"), F.get("boxes", i)))),
        lambda b: b["blocks"]))
    return told.select("page_id", "url", F.array_join(blocks, "\n\n").alias("text"))
