"""Main text of web pages by two-pass block rules.

The page is cut into blocks at block-level tags.  The first pass decides blocks
by link density, length and stop-word density; blocks in menus, footers, forms
and similar parts are decided against.  The second pass gives undecided
blocks the label of their nearest decided neighbour.  On a page in a language
whose stop words aren't known, length and links decide alone.

A form or a container named like a page part can also be layout around the whole
page.  It is, if it holds the page's main element or its article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
this to was were which will with you
aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für ich im ist mit nicht sich sie
sind und von war wie zu zum zur
au aux avec ce ces dans de du elle en est et il la le les mais ne ou où par pas plus pour que qui sa se ses son sur un
une
al como con del el ella era esta este fue ha las lo los más me mi muy no o para pero por se sin su sus una y ya
""".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
UNREAD = frozenset("script style head title noscript template iframe svg math object canvas textarea select".split())
BOILERPLATE = frozenset("nav footer aside menu dialog button".split())
CONTAINERS = frozenset("div section article main header ul ol dl table body td details figure form".split()) | BOILERPLATE
ROLES = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|alert|"
    r"sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|disqus|replies|share|sharing|"
    r"social|related|recommended|newsletter|subscribe|signup|login|search|widget|complementary|contentinfo)"
    r"(?:$|[\s_-])", re.I)
# Parts whose entries are often article elements of their own.
LISTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|related|recommended)(?:$|[\s_-])", re.I)
SPACE = re.compile(r"\s")

SHORT, LONG = 70, 200
MAX_LINKS, MIN_STOP_WORDS = 0.4, 0.15
# Below this share of stop words in all its blocks, a page is in another language.
KNOWN_LANGUAGE = 0.05
LIST_TAGS = frozenset("ul ol dl menu table".split())


@dataclass(eq=False)
class Part:
    """The page, an article or main element, or a wrapper: a form or a container named like a page part.

    ``article`` numbers the article or main element around its blocks (0: none).
    """

    outer: Part | None = None
    article: int = 0
    in_article: bool = False
    is_wrapper: bool = False
    is_list: bool = False
    is_entry: bool = False
    mains: int = 0
    has_heading: bool = False
    main_text: int = 0
    length: int = 0
    longest_entry: int = 0
    inner: list[Part] = field(default_factory=list)
    is_layout: bool = False
    shown: bool = False


@dataclass
class Block:
    """Text pieces between two block-level tags, and where they stand; ``listed`` if in a list or table."""

    boilerplate: bool
    article: int
    part: Part
    listed: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())

    def stop_words(self) -> tuple[int, int]:
        """How many of its words are stop words, and how many words there are."""
        words = self.text().lower().split()
        return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words), len(words)


def blocks(html: str) -> list[Block]:
    """Non-empty blocks in page order.

    ``article`` numbers the article or main element around a block (0: none).
    """
    found: list[Block] = []
    parts = [Part()]
    open_parts: list[tuple[str, bool, Part]] = [("", False, parts[0])]
    articles = links = position = 0
    headed = False
    skipped, depth = "", 0
    current = Block(False, 0, parts[0])

    def add(text: str) -> None:
        if text and not skipped:
            text = unescape(text)
            current.pieces.append(text)
            if links:
                current.linked += len(SPACE.sub("", text))

    while position < len(html):
        if skipped in ("script", "style"):
            end = re.compile(rf"</{skipped}\b[^>]*(?:>|\Z)", re.I).search(html, position)
            position, skipped = (end.end() if end else len(html)), ""
            continue
        tag = MARKUP.search(html, position)
        add(html[position:tag.start() if tag else len(html)])
        if not tag:
            break
        position = tag.end()
        name, closing = (tag[2] or "").lower(), bool(tag[1])
        if not name:
            continue
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
            elif name == "body":
                skipped = ""
            elif name in ("script", "style") and not closing and skipped == "head":
                end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, position)
                position = end.end() if end else len(html)
            continue
        if name in UNREAD:
            if not closing and not tag[3].rstrip().endswith("/"):
                skipped, depth = name, 1
            continue
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            if name in ("br", "img"):
                add(" ")
            continue
        if name in CONTAINERS:
            if closing:
                for at in range(len(open_parts) - 1, 0, -1):
                    if open_parts[at][0] == name:
                        del open_parts[at:]
                        break
            else:
                _, boilerplate, part = open_parts[-1]
                words = " ".join("".join(m) for m in ROLES.findall(tag[3])) if tag[3] else ""
                if boilerplate:
                    pass
                elif name in ("article", "main"):
                    articles += 1
                    is_main = name == "main"
                    # An article within an article is a comment or the like.
                    part = Part(part, part.article or articles, part.in_article or not is_main,
                                is_entry=is_main or not part.in_article, mains=int(is_main))
                    parts.append(part)
                elif name in BOILERPLATE or (name == "header" and not part.article):
                    boilerplate = True
                elif name == "form" or (name != "body" and PARTS.search(words)):
                    part = Part(part, part.article, part.in_article, is_wrapper=True, is_list=bool(LISTS.search(words)))
                    parts.append(part)
                open_parts.append((name, boilerplate, part))
        _, boilerplate, part = open_parts[-1]
        if name == "h1" and not headed:
            headed = part.has_heading = True
        links = 0
        if current.pieces:
            found.append(current)
        current = Block(boilerplate, part.article, part, any(tag in LIST_TAGS for tag, _, _ in open_parts))
    found.append(current)
    found = [block for block in found if block.text()]
    if any(part.is_wrapper for part in parts):
        settle_wrappers(found, parts)
    return found


def settle_wrappers(page: list[Block], parts: list[Part]) -> None:
    """Tell layout from page parts, and mark the blocks in page parts as boilerplate.

    Layout holds all main elements of the page, or an article longer than the
    main text outside.  Comments and lists of other articles can be longer than
    the page's own text, so a wrapper named like them must hold an article and
    the first top heading.
    """
    for block, label in zip(page, first_pass(page), strict=True):
        if label is not False:
            length = len(block.text())
            block.part.length += length
            block.part.main_text += length if label else 0
    for part in reversed(parts[1:]):
        if part.is_entry:
            part.longest_entry = max(part.longest_entry, part.length)
        part.outer.length += part.length
        part.outer.longest_entry = max(part.outer.longest_entry, part.longest_entry)
        part.outer.mains += part.mains
        part.outer.has_heading |= part.has_heading
        part.outer.inner.append(part)

    def show(part: Part) -> int:
        """Mark what is not in a page part within ``part``; the length of its main text."""
        length, waiting = 0, [part]
        while waiting:
            part = waiting.pop()
            part.shown = True
            length += part.main_text
            waiting += [p for p in part.inner if p.is_layout or not p.is_wrapper]
        return length

    wrappers = [part for part in parts if part.is_wrapper and part.longest_entry]
    for part in wrappers:
        part.is_layout = 0 < part.mains == parts[0].mains or (part.is_list and part.has_heading)
    outside = show(parts[0])
    for part in sorted(wrappers, key=lambda p: -p.longest_entry):
        if not part.is_layout and not part.is_list and part.longest_entry > outside:
            part.is_layout = True
            outside += show(part) if part.outer.shown else 0
    for part in parts[1:]:
        if not part.shown and not part.outer.shown:
            part.article = part.outer.article
    for block in page:
        if not block.part.shown:
            block.boilerplate, block.article = True, block.part.article


def first_pass(page: list[Block]) -> list[bool | None]:
    """Main text, boilerplate, or undecided (None), for every block."""
    counts = [(0, 0) if block.boilerplate else block.stop_words() for block in page]
    known = sum(found for found, _ in counts) >= KNOWN_LANGUAGE * sum(words for _, words in counts)
    return [decide(block, found >= MIN_STOP_WORDS * words, known)
            for block, (found, words) in zip(page, counts, strict=True)]


def decide(block: Block, running_text: bool, known_language: bool) -> bool | None:
    """The first pass for one block.

    Running text has stop words: a long block without them is a list of names or
    key words, unless it stands in an article or the page's stop words aren't known.
    A link alone in a paragraph or heading of an article is no menu.
    """
    if block.boilerplate:
        return False
    text = block.text()
    letters = len(text) - text.count(" ")
    if block.linked > MAX_LINKS * letters:
        return None if block.article and not block.listed else False
    if len(text) < SHORT:
        return None
    if running_text:
        return True
    if len(text) < LONG or (block.article and known_language):
        return None
    return not known_language


def main_text(html: str | None) -> str:
    """Main text of one page; empty if there is none.

    An undecided block asks its neighbours within the same article first; an
    article without any decided block is main text.  Between two equally near
    neighbours main text wins.
    """
    page = blocks(html or "")
    labels = first_pass(page)
    nearest: list[list[tuple[int, bool] | None]] = []
    for order in (range(len(page)), range(len(page) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        side: list[tuple[int, bool] | None] = [None] * len(page)
        for at in order:
            if labels[at] is None:
                side[at] = last.get(page[at].article)
            elif not (page[at].boilerplate and page[at].article):
                last[page[at].article] = (at, labels[at])
        nearest.append(side)
    kept = []
    for at, block in enumerate(page):
        label = labels[at]
        if label is None:
            sides = [(abs(at - s[0]), not s[1]) for s in (nearest[0][at], nearest[1][at]) if s]
            label = not min(sides)[1] if sides else bool(block.article)
        if label:
            kept.append(block.text())
    return " ".join(kept)


def extract_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and the main ``text`` of every page; a null page has an empty text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            source = batch.pop("_html")
            yield batch.assign(text=[main_text(value) for value in source])

    schema = T.StructType([pages.schema[c] for c in keep] + [T.StructField("text", T.StringType())])
    return pages.select(*keep, F.col(html).alias("_html")).mapInPandas(run, schema)
