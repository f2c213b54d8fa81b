"""Main text of web pages by comparison with the nearest other page of the site.

Pages are sorted by host and URL path, so the page before is the nearest one,
unless it is a near copy: one page under two query strings, say, or with
another date. The text blocks of both are aligned by their longest common
subsequence, and blocks that both share are the site's frame, not the page's text.

What a page marks itself is taken at its word: menus, forms, adverts, comments
and the like never count, and where a page marks its article, that is the text
and what surrounds it the frame; a sentence that two articles share stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import table

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|<[!?][^<>]*+>", re.DOTALL)
_MARK = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
#: White space of HTML and Unicode alike.
_SPACE = re.compile(r"\s+")

_RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead title tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that another of their kind or the end of their parent closes.
_LOOSE = frozenset("p li dt dd tr td th option".split())
_FRAME_TAGS = frozenset("aside button dialog fieldset footer form menu nav select svg".split())
#: Words of a class, role or id that mark a part as frame, if its other words only say what kind of part it is.
_FRAME_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form menu modal nav navbar navigation newsletter notice notices popup promo "
    "promoted promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_PART_WORDS = frozenset(
    "area bar block bottom box btn button buttons card container content fixed global group icon icons inner item items left "
    "link links list main mobile outer page panel post posts primary right row secondary section signup site sticky text "
    "title top unit user users visitor visitors wrap wrapper".split())
#: Elements whose id says what they are for; that of a heading, paragraph or section often comes from its text.
_NAMED_BY_ID = frozenset("div ol table ul".split())
#: The same where no article is open: an article's own heading belongs to it.
_OUTER_WORDS = frozenset("header masthead".split())
_ARTICLE_MARKS = frozenset(("main", "articlebody"))
#: Share of the longer page's text from which on two pages are near copies.
COPY_SHARE = 0.75
BATCH_ROWS = 1000


def _marks(tag: str, attributes: str) -> tuple[set[str], bool]:
    """Frame words that name the element as a whole, and whether it is marked as the article.

    ``share-buttons`` and ``site-footer`` are frame; ``market-share`` is not.
    """
    frame, article = set(), False
    for kind, *values in _MARK.findall(attributes):
        value, kind = "".join(values).lower(), kind.lower()
        article |= kind in ("role", "itemprop") and value in _ARTICLE_MARKS
        if kind in ("class", "role") or (kind == "id" and tag in _NAMED_BY_ID):
            for name in value.split():
                words = set(_WORDS.findall(name))
                if words <= _FRAME_WORDS | _OUTER_WORDS | _PART_WORDS:
                    frame |= words
    return frame, article


def text_blocks(html: str) -> list[tuple[str, int]]:
    """Blocks of text outside marked frame parts, and the number of the marked article each is in, or 0.

    References are decoded and white space in a block is one space. A part
    that is never closed ends with the page.
    """
    blocks: list[tuple[str, int]] = []
    parts: list[str] = []
    article: list[str] = []  # open elements since the outermost article, if one is open
    skip, depth, at, articles = "", 0, 0, 0

    def end_block() -> None:
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            blocks.append((text, articles if article else 0))
        parts.clear()

    while tag := _TAG.search(html, at):
        if not skip:
            parts.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        closing, attributes = bool(tag[1]), tag[3]
        opening = not closing and name not in _VOID and not (attributes.endswith("/") and name == "svg")
        if opening and name in _RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if skip:
            if skip in _LOOSE:
                over = name == skip or (closing and name in _BLOCKS)
            else:
                depth += (-1 if closing else 1) if name == skip else 0
                over = depth == 0
            if over:
                skip = ""
            else:
                continue
        if name in _BLOCKS:
            end_block()
        elif name == "br":
            parts.append(" ")
        if closing:
            if name in article:
                while article.pop() != name:
                    pass
            continue
        if not opening:
            continue
        words, marked = _marks(name, attributes) if attributes else (frozenset(), False)
        if name in _FRAME_TAGS or words & _FRAME_WORDS or (not article and (name == "header" or words & _OUTER_WORDS)):
            if not marked and name not in ("html", "body"):
                end_block()
                skip, depth = name, 1
                continue
        if name in ("article", "main") or marked or (article and name not in _LOOSE):
            articles += not article
            article.append(name)
    if not skip:
        parts.append(html[at:])
    end_block()
    return blocks


def common_blocks(page: list[str], other: list[str]) -> set[int]:
    """Indexes in ``page`` of a longest common subsequence with ``other``."""
    first, last = 0, 0
    while first < min(len(page), len(other)) and page[first] == other[first]:
        first += 1
    while last < min(len(page), len(other)) - first and page[-1 - last] == other[-1 - last]:
        last += 1
    a, b = page[first:len(page) - last], other[first:len(other) - last]
    shared = set(range(first)) | set(range(len(page) - last, len(page)))
    # Hunt and Szymanski: only equal pairs matter, so long pages with little in common cost little.
    places: dict[str, list[int]] = {}
    for j, text in enumerate(b):
        places.setdefault(text, []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, text in enumerate(a):
        for j in reversed(places.get(text, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j), chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    chain = chains[-1] if chains else None
    while chain:
        shared.add(first + chain[0])
        chain = chain[1]
    return shared


def article_parts(blocks: list[tuple[str, int]]) -> set[int]:
    """Numbers of the marked articles that are the page's text; none where marks don't tell.

    Of several, that with most of their text is, or else all are. Where several
    hold less text than the rest of the page, they are teasers beside the story.
    """
    sizes = Counter()
    for text, part in blocks:
        sizes[part] += len(text)
    outside = sizes.pop(0, 0)
    if len(sizes) < 2:
        return set(sizes)
    part, most = sizes.most_common(1)[0]
    total = sizes.total()
    return set() if total < outside else {part} if 2 * most > total else set(sizes)


def main_text(blocks: list[tuple[str, int]], nearest: list[tuple[str, int]] | None) -> str:
    """Text of a page, given the blocks of the nearest page of its site, if any."""
    articles = article_parts(blocks)
    lines = [text for text, part in blocks if part in articles or not articles and not part]
    shared = common_blocks(lines, [text for text, _ in nearest]) if nearest and not articles else set()
    # A page that shares everything is a copy, not a frame.
    return "\n".join(t for i, t in enumerate(lines) if i not in shared or len(shared) == len(lines))


def near_copies(page: list[tuple[str, int]], other: list[tuple[str, int]]) -> bool:
    """Whether two pages have most of their text in common, whatever its order."""
    a, b = {text for text, _ in page}, {text for text, _ in other}
    return sum(map(len, a & b)) >= COPY_SHARE * max(sum(map(len, a)), sum(map(len, b)))


def main_texts(pages: Iterable[tuple[int, str, str, list[tuple[str, int]]]]) -> Iterator[tuple[int, str, str]]:
    """``(id, url, text)`` of sorted pages ``(id, url, host, blocks)``.

    A page is compared with the last one before it on its host that is no near
    copy of it, or else with the first such page after it. Where a host has
    none, nothing tells frame from text, and all text stays.
    """
    site, before, unlike = "", None, None  # ``unlike``: the last page that ``before`` is no near copy of
    waiting: list[tuple[int, str, list[tuple[str, int]]]] = []
    for key, url, host, blocks in pages:
        if not host or host != site:
            yield from ((k, u, main_text(b, None)) for k, u, b in waiting)
            site, before, unlike, waiting = host, None, None, []
        if not blocks:
            yield key, url, ""
            continue
        copy = before is not None and near_copies(blocks, before)
        if copy:
            # Near copies may wait in great number: equal blocks are held once.
            held = {block: block for block in before}
            blocks = [held.get(block, block) for block in blocks]
        elif before is not None:
            unlike, still = before, []
            for page in waiting:
                if near_copies(page[2], blocks):
                    still.append(page)
                else:
                    yield *page[:2], main_text(page[2], blocks)
            waiting = still
        nearest = None if unlike is None or (copy and near_copies(blocks, unlike)) else unlike
        if nearest or article_parts(blocks):
            yield key, url, main_text(blocks, nearest)
        else:
            waiting.append((key, url, blocks))
        before = blocks
    yield from ((k, u, main_text(b, None)) for k, u, b in waiting)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``id, url, text`` for every row of ``pages`` (``id, url, html``).

    Pages are range-partitioned by host and path, so a host of any size
    spreads over tasks, and :func:`main_texts` compares those of one task. A
    null page is an empty one and has an empty text; pages without a URL or
    alone on their host are compared with none.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    rows = pages.select("id", "url", "html", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "host", "html"))))
        texts = main_texts((key, url, host, text_blocks(html or "")) for key, url, host, html in rows)
        while done := list(islice(texts, BATCH_ROWS)):
            ids, urls, found = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(found, pa.string())],
                                             ["id", "url", "text"])

    return (rows.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id")
            .select("id", "url", "html", "host").mapInArrow(run, "id long, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    pages = table(spark, tables_dir, "pages").select(F.col("page_id").alias("id"), "url", "html")
    return extract_main_text(pages).select(F.col("id").alias("page_id"), "url", "text",
                                           F.length("text").cast("long").alias("n_chars"))
