"""The main text of web pages.

A page is cut into blocks of text.  Markup settles most of them: menus,
headers, footers, sidebars, notices, adverts, forms and reader comments go,
and what stands in an article or main element is main text.  For the rest
repetition decides: a run of many words, or a whole short block, that two
pages of a host share is boilerplate.  The words so covered are removed and
the unique runs stay.  Main text takes no part in the search.

Runs are compared by hash over all pages at once, so a passage is found on
whichever pages of a host it stands, however large the host is.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, staged

# Comments, and elements whose content is no markup, cut out before the markup is read.
HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|textarea|title|iframe)\b.*?(?:</\1\s*>|$)", re.S | re.I)
# Elements with markup inside that is never shown as prose.
UNSEEN = {"svg", "noscript", "template", "select"}
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+[^>]*)>|<[!?][^>]*>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
ROLE_MAIN = re.compile(r"""\srole\s*=\s*["']?\s*main(?![\w-])""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
FRAME = {"nav", "header", "footer"}
DROPPED = FRAME | {"head", "aside", "form", "button", "dialog", "menu"}
MAIN = {"article", "main"}
# Parts of class, id and role that mark what is not the article.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "cookie", "cookies", "consent", "newsletter",
         "subscribe", "sidebar", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "footer", "comment",
         "comments", "disqus", "complementary", "contentinfo"}
# These have other meanings too (share-price), so every other part of the name must be one of a page's furniture.
LOOSE_MARKS = {"promo", "banner", "notice", "popup", "modal", "menu", "nav", "share", "sharing", "social", "related", "respond", "search"}
FURNITURE = {"area", "articles", "bar", "block", "box", "button", "buttons", "container", "form", "icon", "icons", "item", "items",
             "left", "link", "links", "list", "main", "media", "message", "panel", "posts", "right", "section", "site", "stories",
             "top", "widget", "wrap", "wrapper"}
# Those of them whose elements hold articles that are not the page's own.
CLOSED_MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "sidebar", "complementary",
                "related", "comment", "comments", "respond", "disqus"}
# An article is dropped only when a name of its own says that it is a comment, an advert or the like.
OTHER_ARTICLE = re.compile(rf"(?:{'|'.join(sorted(CLOSED_MARKS))})|(?:[\w-]+[_-])?(?:comment|advert)(?:[_-][\w-]+)?")
# Class words such as has-sidebar tell what stands inside an element, not what it is.
CONTENTS = re.compile(r"(?<![\w-])(?:has|with|no)[_-][\w-]+")
# Whether an element's text is dropped; an article inside is kept only in the first two cases,
# and blocks go on beyond an element of the last.
KEPT, DROPPED_TEXT, CLOSED, UNSHOWN = range(4)
# Words that two pages must share in a row; a power of two.
LEAST_REPEATED = 16
# Words of a shorter block that is compared as a whole.
LEAST_BLOCK = 4


def marks_of(names: list[str]) -> set[str]:
    """The marks in names of class, id and role."""
    found = set()
    for name in names:
        parts = {p for p in re.split(r"[_-]+", name) if not p.isdigit()}
        found |= parts & MARKS
        if parts <= MARKS | LOOSE_MARKS | FURNITURE:
            found |= parts & LOOSE_MARKS
    return found


def page_blocks(page: str | None) -> list[tuple[str, bool]]:
    """``(text, whether markup makes it main text)`` of every block that markup does not rule out."""
    page = HIDDEN.sub("", page or "")
    blocks: list[tuple[str, bool]] = []
    pieces: list[str] = []
    # Open elements: name, whether dropped, whether main text.
    stack: list[tuple[str, int, bool]] = [("", KEPT, False)]

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((text, stack[-1][2]))
        pieces.clear()

    def close(name: str) -> None:
        if any(s[0] == name for s in stack):
            while stack.pop()[0] != name:
                pass

    last = 0
    for tag in TAG.finditer(page):
        if not stack[-1][1]:
            pieces.append(page[last:tag.start()])
        last, name = tag.end(), (tag[2] or "").lower()
        if name == "br":
            pieces.append(" ")
        if name in UNSEEN:
            if tag[1]:
                close(name)
            elif not tag[3].endswith("/"):
                stack.append((name, UNSHOWN, stack[-1][2]))
            continue
        if not name or name in INLINE and not NAMES.search(tag[3]) and name != "a":
            if name and name not in VOID:
                close(name) if tag[1] else stack.append((name, *stack[-1][1:]))
            continue
        # The end of an element around an unshown one that was left open ends both.
        around = next((s[1] for s in reversed(stack) if s[0] == name), UNSHOWN) if tag[1] else stack[-1][1]
        if name not in INLINE and (stack[-1][1] != UNSHOWN or around != UNSHOWN):
            end_block()
        if tag[1]:
            close(name)
        elif name not in VOID:
            if name not in INLINE and stack[-1][0] != "":
                # A new paragraph or list item ends an open one.
                for open_name in {"p", name} & {"p", "li", "dt", "dd", "tr", "td", "th"}:
                    inner = next((s[0] for s in reversed(stack) if s[0] not in INLINE), "")
                    if inner == open_name:
                        close(open_name)
            values = ((m[1] or m[2] or m[3] or "").lower() for m in NAMES.finditer(tag[3]))
            names = [n for value in values for n in CONTENTS.sub(" ", value).split()]
            marked = marks_of(names)
            opens_main = name in MAIN or bool(ROLE_MAIN.search(tag[3]))
            if opens_main and not any(map(OTHER_ARTICLE.fullmatch, names)) and stack[-1][1] < CLOSED:
                # Articles are no part of a menu or header that was left open.
                while any(s[0] in FRAME and s[1] for s in stack):
                    stack.pop()
                stack.append((name, KEPT, True))
                continue
            _, dropped, main = stack[-1]
            header_of_article = name == "header" and main
            if name == "aside" or marked & CLOSED_MARKS and name not in ("html", "body"):
                dropped = max(dropped, CLOSED)
            elif name in DROPPED and not header_of_article or marked and name not in ("html", "body"):
                dropped = max(dropped, DROPPED_TEXT)
            stack.append((name, dropped, main or opens_main))
    if not stack[-1][1]:
        pieces.append(page[last:])
    end_block()
    return blocks


def run_keys(words: list[str], host: int) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, anchors)`` of every run of LEAST_REPEATED words, by its first word.

    Equal runs of a host have equal keys.  The anchor is the least key of
    the half runs inside, so equal runs have equal anchors too, and
    neighbouring runs mostly share theirs.
    """
    keys = pd.util.hash_array(np.array(words, object)) ^ np.int64(host).view(np.uint64)
    halves, span = keys, 1
    while span < LEAST_REPEATED:
        halves = keys
        keys = (keys[:-span] ^ (keys[:-span] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + keys[span:]
        span *= 2
    anchors = halves[:0]
    if len(keys):
        anchors = np.lib.stride_tricks.sliding_window_view(halves, LEAST_REPEATED // 2 + 1).min(axis=1)
    return keys.view(np.int64), anchors.view(np.int64)


def _open_blocks(blocks: str) -> list[list[str]]:
    """The words of each block that markup doesn't settle."""
    return [block[1:].split(" ") for block in blocks.split("\n") if block[:1] == "-"]


def _block_keys(blocks: list[list[str]], host: int) -> np.ndarray:
    """One key for each block; 0 for those too short or long enough to be found by their runs."""
    texts = [" ".join(b) if LEAST_BLOCK <= len(b) < LEAST_REPEATED else "" for b in blocks]
    keys = pd.util.hash_array(np.array(texts, object)) ^ np.int64(host).view(np.uint64)
    return np.where(np.array([*map(bool, texts)], bool), keys, np.uint64(0)).view(np.int64)


def _key_rows(pages: DataFrame, narrowed: bool) -> DataFrame:
    """``(content, key)`` of the anchors of all pages or, ``narrowed``, of the runs whose anchor is in ``shared``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row in batch.to_pylist():
                blocks = _open_blocks(row["blocks"])
                keys, anchors = run_keys([*chain.from_iterable(blocks)], row["host"])
                whole = _block_keys(blocks, row["host"])
                whole = whole[whole != 0]
                # A short block is its own anchor.
                own = np.unique(np.concatenate((keys[np.isin(anchors, row["shared"])], whole[np.isin(whole, row["shared"])])
                                               if narrowed else (anchors, whole)))
                contents.append(np.full(len(own), row["content"], np.int64))
                found.append(own)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(contents)), pa.array(np.concatenate(found))],
                                             names=["content", "key"])

    columns = ["content", "host", "blocks", *["shared"] * narrowed]
    return pages.select(columns).mapInArrow(find, "content long, key long")


def _shared_keys(rows: DataFrame) -> DataFrame:
    """``(content, shared)``: the keys of each content that another content has too."""
    rows = staged(rows, "run-keys")
    common = staged(rows.groupBy("key").agg(F.min("content").alias("least"), F.max("content").alias("greatest"))
                    .where("least < greatest").select("key"), "common-keys")
    return staged(rows.join(common, "key").groupBy("content").agg(F.collect_set("key").alias("shared")), "shared-keys")


def _clean_page(blocks: str, host: int, shared: list[int] | None) -> tuple[str, int]:
    """``(main text, repeated words)`` of a page with the keys of its repeated runs."""
    open_blocks = _open_blocks(blocks)
    repeated = np.zeros(sum(map(len, open_blocks)), bool)
    whole = np.zeros(len(open_blocks), bool)
    if shared:
        starts = np.flatnonzero(np.isin(run_keys([*chain.from_iterable(open_blocks)], host)[0], shared))
        for offset in range(LEAST_REPEATED):
            repeated[starts + offset] = True
        whole = np.isin(_block_keys(open_blocks, host), shared)
    kept, at, number = [], 0, 0
    for block in filter(None, blocks.split("\n")):
        left = block[1:]
        if block[0] == "-":
            own = open_blocks[number]
            repeated[at:at + len(own)] |= whole[number]
            left = " ".join(w for w, common in zip(own, repeated[at:at + len(own)]) if not common)
            at, number = at + len(own), number + 1
        if left:
            kept.append(left)
    return "\n\n".join(kept), int(repeated.sum())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars, n_repeated_words)`` for every row of ``pages(page_id, url, html)``.

    Blocks are joined by an empty line; the repeated words are those removed.  A missing or empty page has an
    empty text.  Pages without an address count as one host.  Repeated rows
    give repeated results; other columns are ignored.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit(""))
    pages = pages.select("page_id", "url", "html", F.xxhash64(F.lower(host)).alias("host"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(page) for page in batch.column("html").to_pylist()]
            # One string per page: a sign for main text or not, then the block.
            joined = ["\n".join(("+" if main else "-") + text for text, main in blocks) for blocks in found]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "url", "host")), pa.array(joined, pa.string())],
                names=["page_id", "url", "host", "blocks"])

    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = staged(pages.mapInArrow(parse, f"page_id {kind}, url string, host long, blocks string")
                    .withColumn("content", F.xxhash64("host", "blocks")), "page-blocks")
    # Only runs with a common anchor can be common, so few runs are compared themselves.
    unsettled = parsed.where(F.col("blocks").startswith("-") | F.col("blocks").contains("\n-"))
    anchored = unsettled.join(_shared_keys(_key_rows(unsettled, False)), "content")
    repeated = _shared_keys(_key_rows(anchored, True))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_clean_page(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("blocks", "host", "shared")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array([t for t, _ in found], pa.string()),
                 pa.array([n for _, n in found], pa.int64())], names=["page_id", "url", "text", "n_repeated_words"])

    return (parsed.join(repeated, "content", "left").select("page_id", "url", "blocks", "host", "shared")
            .mapInArrow(clean, f"page_id {kind}, url string, text string, n_repeated_words long")
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated_words"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, folder, "pages"))
