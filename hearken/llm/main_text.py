"""Main text of web pages by the distribution of text over their blocks.

Markup is stripped to a list of text blocks in page order, each with a weight: the length of
its text outside links, more where the page marks an article, and nothing in surroundings
(menus, adverts, comments, ...).  Sums over sliding windows of blocks surge where a main text
begins and dive to zero where it ends; the text between is kept whole.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: A comment, declaration, tag with its attributes, or unfinished tag at the end of the page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)
    |<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""", re.S | re.X)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is never text of the page.
UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title", "head"}
#: Of these, the ones that hold raw text up to their end tag.
RAW = {"script", "style", "textarea", "title", "iframe"}
#: Elements that surround an article.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
#: Words that mark an element as surroundings if its class, id or role is made of them and ``LAYOUT`` words.
AROUND_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies",
    "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navigation", "newsletter",
    "notice", "pagination", "popup", "promo", "related", "replies", "respond", "search", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
LAYOUT = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "column", "container", "content", "form",
    "group", "inner", "item", "items", "left", "link", "links", "list", "main", "outer", "page", "panel", "post",
    "posts", "right", "row", "section", "site", "text", "thread", "top", "wrap", "wrapper"}
#: Of these words, the ones that an article may use for parts of itself.
OWN_WORDS = {"banner", "header"}


def made_of(marks: set[str]) -> re.Pattern:
    """Names such as ``comments``, ``comment-list`` or ``commentlist2``, but not ``has-comments``."""
    mark, layout = "|".join(sorted(marks)), "|".join(sorted(LAYOUT))
    return re.compile(rf"(?:(?:{layout})[-_\d]*)*(?:{mark})[-_\d]*(?:(?:{mark}|{layout})[-_\d]*)*")


AROUND_NAME, AROUND_NAME_IN_ARTICLE = made_of(AROUND_WORDS), made_of(AROUND_WORDS - OWN_WORDS)

#: Elements that part blocks of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog",
    "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
    "h6", "head", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre",
    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that may stay open; one ends where the next of its kind begins.
UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
WINDOW, SURGE = 3, 80


@dataclass
class Block:
    """Text of a block, empty in the surroundings, and its length outside links."""
    text: str
    plain: int
    article: bool


def surrounds(name: str, attributes: str, in_article: bool) -> bool:
    """Whether this element is no part of the article.  An article's own header is part of it."""
    if name in UNSEEN or name in AROUND and not (name == "header" and in_article):
        return True
    if name in ("html", "body", "main", "header") or "=" not in attributes:
        return False
    return any(names_surroundings(name, in_article) for values in ATTRIBUTE.findall(attributes)
               for name in "".join(values).lower().split())


@lru_cache(maxsize=10_000)
def names_surroundings(name: str, in_article: bool) -> bool:
    return bool((AROUND_NAME_IN_ARTICLE if in_article else AROUND_NAME).fullmatch(name))


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with white space made single."""
    found, parts = [], []  # parts: pieces of the current block, and whether they are links
    articles, in_link = 0, False
    around, depth = "", 0  # outermost open element of the surroundings, and how often its name is open

    def end_block():
        text = " ".join("".join(part for part, _ in parts).split())
        if text or around and around not in UNSEEN:
            plain = " ".join("".join(part for part, linked in parts if not linked).split())
            found.append(Block(text, len(plain), articles > 0))
        parts.clear()

    def add(text: str):
        if text and not around:
            parts.append((html.unescape(text), in_link))

    at = 0
    while markup := MARKUP.search(page, at):
        add(page[at:markup.start()])
        at = markup.end()
        name, opens = (markup["name"] or "").lower(), not markup["close"]
        if name == "br":
            add(" ")
        if name in BLOCKS:
            end_block()
        if name == "a":
            in_link = opens
        if not name or name in VOID:
            continue
        if opens and name in RAW:  # what follows is no markup
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
        if around:
            renewed = opens and (name == around and name in UNCLOSED or name == "body" and around == "head")
            if name == around and not renewed:
                depth += 1 if opens else -1
            if depth and not renewed:
                continue
            around, depth = "", 0
            if not opens:
                continue
        if opens and surrounds(name, markup["rest"], articles > 0):
            around, depth = name, 1
        elif name in ("article", "main"):
            articles = max(0, articles + (1 if opens else -1))
    add(page[at:])
    end_block()
    return found


def surging(weights: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of blocks that hold a main text.

    A stretch begins and ends with a block of some weight, and ends where a whole window
    weighs nothing.  It counts if one of its windows weighs ``SURGE``, or if none weighs more.
    """
    heavy = np.flatnonzero(weights)
    if not len(heavy):
        return []
    sums = np.convolve(weights, np.ones(WINDOW, dtype=int))
    stretches = [(s[0], s[-1] + 1) for s in np.split(heavy, np.flatnonzero(np.diff(heavy) > WINDOW) + 1)]
    peaks = [sums[a:b + WINDOW - 1].max() for a, b in stretches]
    return [stretch for stretch, peak in zip(stretches, peaks, strict=True) if peak >= min(SURGE, max(peaks))]


def main_text(page: str | None) -> str:
    """The blocks between surge and dive points, one per line; empty if a page has no text.

    Text that the page marks as an article and other text are searched apart, and the one
    whose stretches weigh more is the main text.  The mark adds ``SURGE`` to each block, so
    short parts of an article stay, but a marked teaser doesn't outweigh a story beside it.
    """
    found = blocks(page or "")
    marked = np.array([b.article for b in found], dtype=bool)
    weights = np.array([len(b.text) + SURGE if b.article and b.text else b.plain for b in found], dtype=int)
    sides = [(article, surging(weights * (marked == article))) for article in (True, False)]
    article, stretches = max(sides, key=lambda side: sum(
        weights[a:b][marked[a:b] == side[0]].sum() for a, b in side[1]))
    return "\n".join(b.text for start, end in stretches for b in found[start:end] if b.text and b.article == article)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The columns of ``pages`` with ``text`` made from ``html``; an input column ``text`` is replaced.

    A null or empty page, or one without text, has an empty text.  Every row is kept.
    """
    rows = pages.select(*[c for c in pages.columns if c != "text"])

    def extracted(batches):
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    return rows.mapInArrow(extracted, StructType([*rows.schema.fields, StructField("text", StringType())]))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text and its length for every row of ``pages``."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
