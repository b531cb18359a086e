"""Main text of web pages: the contiguous region of a page with the greatest score.

A page is read as a sequence of words and tags.  Words score positive and
tags negative.  How much depends on the element, and is learned from the pages
whose authors marked their main content: an element seen mostly inside such
content costs little, one seen mostly outside costs much.  One linear scan
finds the region with the greatest sum.  Content that a page marks as its main
one is always kept whole.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.llm.tables import corpus_table

# Comments, elements whose content is not markup, and tags; each runs to the end of the page if it is not closed, so no part is read twice.
_MARKUP, _MARKUP_WITHOUT_QUOTES = (
    re.compile(
        r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
        r"|<(/?)([a-z][a-z0-9:-]*+)((?:" + quoted + r"[^>])*+)(>|\Z)|<[!?][^>]*+(>|\Z)",
        re.I | re.S,
    )
    for quoted in (r'''"[^"]*+"|'[^']*+'|''', "")
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that run inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text, and words that mark such parts in a class, id or role.
ASIDE = frozenset("nav footer aside form head button select dialog menu object svg canvas audio video map".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "complementary contentinfo disclaimer disqus footer form masthead menu nav navbar navigation newsletter notice notices notification "
    "popup promo promotion related reply replies respond search share sharing sidebar signup site-header social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle google-ad breadcrumb-nav breadcrumb-trail "
    "comment-area comment-body comment-form comment-list comment-respond comment-section comments-area comments-list comments-section disqus-thread "
    "cookie-banner cookie-bar cookie-consent cookie-notice footer-menu footer-nav footer-widgets page-footer site-footer "
    "header-menu main-menu main-nav main-navigation menu-item mobile-menu mobile-nav nav-bar nav-links nav-menu post-navigation primary-menu primary-nav side-nav site-nav site-navigation sub-menu top-menu top-nav "
    "newsletter-form newsletter-signup promo-box related-articles related-content related-links related-posts related-stories "
    "search-box search-form share-bar share-buttons share-links sharing-buttons social-icons social-links social-media social-share "
    "left-sidebar right-sidebar sidebar-left sidebar-right sidebar-primary sidebar-secondary widget-area".split()
)
# Elements and roles by which authors mark the main content.
MARKED = frozenset(("article", "main"))
# An open element is closed by the start of one of these, as browsers do.
CLOSED_BY = {"p": frozenset("p div ul ol table h1 h2 h3 h4 h5 h6 article section footer nav aside form header main blockquote pre hr".split()), "li": frozenset(("li",)), "td": frozenset("td th tr".split()), "th": frozenset("td th tr".split()), "tr": frozenset(("tr",)), "option": frozenset(("option",))}
KNOWN = INLINE | VOID | ASIDE | MARKED | frozenset("p div ul ol li table tr td th tbody thead h1 h2 h3 h4 h5 h6 section header blockquote pre dl dt dd figure figcaption body html center main".split())


# What readers wrote; an article of such a name is never the main one.
READER_NAMES = frozenset("comment comments reply replies".split())
# Words that make a compound speak of another part of the page (``has-sidebar``).
ABOUT_OTHERS = frozenset("has hide layout no not show with without".split())


def _aside_words(element: str, attributes: str) -> set[str]:
    """The class names, ids and roles that mark the element as an aside.

    Of a compound the last word counts, numbers left out: ``user-comments``
    and ``ad-300x250`` are asides, ``comments-open`` and ``no-sidebar`` are not.
    """
    if element in ("html", "body") or "=" not in attributes:
        return set()
    names = {name for found in _NAMES.findall(attributes) for part in found for name in part.lower().replace("_", "-").split()}
    compounds = [[w for w in name.split("-") if w and not w[0].isdigit()] for name in names if "-" in name]
    return ASIDE_NAMES & (names | {words[-1] for words in compounds if words and ABOUT_OTHERS.isdisjoint(words)})


def _markup(page: str) -> Iterator[re.Match]:
    """All markup of a page.  Where quotes do not pair up and hide the end of every tag, the rest is read without regard to them."""
    for found in _MARKUP.finditer(page):
        if found[5] == "" and ">" in found[4]:
            yield from _MARKUP_WITHOUT_QUOTES.finditer(page, found.start())
            return
        yield found


def page_tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """The page as ``(element, text, marked, aside)``: a tag has no text, a run of text names its element.

    Names do not make an aside of an element that holds the first ``article``
    or ``main`` of the page, nor of that one itself, unless it is named as a
    comment.  Later ones can be comments or teasers, which pages also write as
    articles.
    """
    # For each element in order of its start: the one around it, in marked content, aside by its kind, aside by its name.
    around, marked, aside, named = [0], [False], [False], [False]
    stack = [("body", 0)]
    tokens: list[tuple[str, str, int]] = []
    met: set[str] = set()
    opened = Counter()
    at = 0
    for found in _markup(page):
        if found[5] == "" or found[6] == "":  # never closed: text
            break
        if found.start() > at:
            tokens.append((stack[-1][0], page[at : found.start()], stack[-1][1]))
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if found[2]:
            if opened[name]:
                while stack[-1][0] != name:
                    opened[stack.pop()[0]] -= 1
                tokens.append((name, "", stack[-1][1]))
                opened[stack.pop()[0]] -= 1
            continue
        while len(stack) > 1 and name in CLOSED_BY.get(stack[-1][0], ()):
            opened[stack.pop()[0]] -= 1
        parent, this, attributes = stack[-1][1], len(around), found[4] or ""
        around.append(parent)
        aside.append(aside[parent] or name in ASIDE or (name == "header" and not marked[parent]))
        marked.append(marked[parent] or name in MARKED)
        by = _aside_words(name, attributes)
        named.append(bool(by))
        if name in MARKED and name not in met and not aside[this] and by.isdisjoint(READER_NAMES):
            # The first article inside main counts anew: one before it can be a teaser.
            met = {name} if name == "main" else met | {name}
            for _, holder in [*stack, (name, this)]:
                named[holder] = False
        tokens.append((name, "", this))
        if name not in VOID and not attributes.endswith("/"):
            stack.append((name, this))
            opened[name] += 1
    if at < len(page):
        tokens.append((stack[-1][0], page[at:], stack[-1][1]))
    for i in range(1, len(around)):
        named[i] = named[i] or named[around[i]]
    for element, text, i in tokens:
        yield element, text, marked[i], aside[i] or named[i]


def _plain(element: str) -> str:
    return element if element in KNOWN else "other"


def learn_weights(pages: DataFrame, column: str = "html") -> dict[str, float]:
    """For each element, the share of its tags that stand in marked main content, over all pages that mark theirs.

    Tags in menus and the like teach nothing, as they cost nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, seen = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0):
                tags = [(_plain(e), marked) for e, text, marked, aside in page_tokens(page.as_py() or "") if not text and not aside]
                if any(good for _, good in tags):
                    seen.update(e for e, _ in tags)
                    inside.update(e for e, good in tags if good)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array([inside[e] for e in seen], pa.int64()), pa.array(list(seen.values()), pa.int64())], names=["element", "inside", "seen"])

    counts = pages.select(column).mapInArrow(count, "element string, inside long, seen long").groupBy("element").agg(F.sum("inside").alias("inside"), F.sum("seen").alias("seen"))
    # One row for each known element name at most.
    return {r.element: (r.inside + 1) / (r.seen + 2) for r in counts.collect()}


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the best region and of all marked main content, blocks joined by one space.

    Tags cost nothing inside marked content, so no region begins or ends there,
    nor inside menus and the like, whose words do not count either.
    """
    parts: list[tuple[str, bool]] = []
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for element, text, marked, aside in page_tokens(page):
        if text:
            if aside:
                continue
            parts.append((text, marked))
            total += len(text.split()) * (1.0 if marked else max(weights.get(_plain(element), 0.5), 0.1))
            if total > best:
                best, best_span = total, (start, len(parts))
        else:
            if element not in INLINE:
                parts.append((" ", marked))
            if marked or aside:
                continue
            total -= 4 * (1 - weights.get(_plain(element), 0.5)) ** 2
            if total <= 0:
                total, start = 0.0, len(parts)
    first, end = best_span
    return " ".join(html.unescape("".join(text if marked or first <= i < end else " " for i, (text, marked) in enumerate(parts))).split())


def extract_text(pages: DataFrame, weights: dict[str, float], column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its length in code points.

    A NULL or empty page, and one without words outside menus and the like,
    gives an empty text.  Existing columns of those names are replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in ("text", "n_chars", column.lower())]
    out = T.StructType([*(pages.schema[c] for c in kept), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column(column)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"])

    return pages.select(*kept, column).mapInArrow(run, out).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = corpus_table(spark, root, "pages")
    return extract_text(pages.select("page_id", "url", "html"), learn_weights(pages)).select("page_id", "url", "text", "n_chars")
