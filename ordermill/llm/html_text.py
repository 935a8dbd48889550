"""Main text of web pages, separated from boilerplate by a minimum cut.

A page is a row of text blocks.  A linear classifier rates each block; its
rating is the capacity to the content or the boilerplate terminal.  Blocks next
to each other, and blocks of the same parent element, are tied by edges that
cost something when cut, so that a short line within an article stays with it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.min_cut import best_labels
from ordermill.llm.shared import read_table

BLOCK_TAGS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre search section summary table tbody
td tfoot th thead tr ul""".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is not shown as part of the page.
UNSEEN_TAGS = set("annotation annotation-xml audio canvas head iframe noscript object script style svg template title video".split())
BOILERPLATE_TAGS = set("aside button dialog footer form menu nav search select textarea".split())
# Words in class names, ids and roles of elements that surround an article.
BOILERPLATE_NAMES = re.compile(r"""(?<![a-z])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?
    |complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|login|menu|modal|nav|navbar|navigation|newsletter
    |notice|notices|pagination|popup|promo|promoted|recommended|related|replies|respond|share|sharing|sidebar|signup
    |social|sponsor|sponsored|subscribe|widget)(?![a-z])""", re.VERBOSE)
# Words that only place such an element. With any other word, as in "has-sidebar", a name tells of something else.
PLACE_NAMES = re.compile(r"""(?<![a-z])(?:area|bar|block|bottom|box|buttons|container|global|inner|left|links|list|main
    |posts|primary|right|secondary|section|site|top|wrap|wrapper)(?![a-z])""", re.VERBOSE)
ARTICLE_TAGS = {"article", "main"}
ARTICLE_NAMES = re.compile(r"(?<![a-z])(?:article|articlebody|content|entry|main|post|story)(?![a-z])")

UNFINISHED_TAG = re.compile("<[a-zA-Z/]")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Weights of the classifier. Text without any sign of boilerplate is worth a little, however short, so that a long run
# of short lines does not outweigh what ties it to the article. No text outweighs a boilerplate element around it by itself, but its neighbours can help.
IN_BOILERPLATE = -6.0
IN_ARTICLE = 3.0
OUTSIDE_ARTICLE = -3.0
PAGE_HEADER = -4.0
PER_WORD, MOST_WORDS = 0.1, 20
PER_LINK_SHARE = -3.0
LINKED_IN_ARTICLE = -2.0
HEADING = 0.5
# Costs of cutting neighbours apart, and blocks of one parent.
ADJACENT = 0.4
SAME_PARENT = 0.4


def is_boilerplate_name(name: str) -> bool:
    rest, found = BOILERPLATE_NAMES.subn("", name)
    return found > 0 and not re.search("[a-z]", PLACE_NAMES.sub("", rest))


def is_article_name(name: str) -> bool:
    return bool(ARTICLE_NAMES.search(name)) and not BOILERPLATE_NAMES.search(name)


@dataclass(eq=False)
class Element:
    """An open or closed element. Being ``named`` like boilerplate is refuted if it holds most of the article."""

    tag: str
    number: int
    outer: Element | None = None
    named: bool = False
    opens_article: bool = False
    text: int = 0
    article_text: int = 0
    unseen: bool = False
    boilerplate: bool = False
    article: bool = False
    header: bool = False
    link: bool = False


@dataclass
class Block:
    text: str
    linked: int
    parent: int
    heading: bool
    element: Element


class BlockParser(HTMLParser):
    """Cuts a page into blocks of text, each with what its surrounding elements say about it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [Element("", 0)]
        self.elements = self.stack[:]
        self.open = Counter()
        self.blocks: list[Block] = []
        self.texts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            element = next(e for e in reversed(self.stack) if e.tag in BLOCK_TAGS or not e.tag)
            parent = self.stack[max(self.stack.index(element) - 1, 0)]
            self.blocks.append(Block(text, self.linked, parent.number, element.tag in HEADINGS,
                                     self.stack[-1]))
            self.stack[-1].text += len(text)
        self.texts, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "hr":
                self.end_block()
            self.texts.append(" ")
            return
        names = " ".join(value.lower() for name, value in attributes if name in ("class", "id", "role") and value).split()
        hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attributes)
        boilerplate = hidden or (tag in BOILERPLATE_TAGS and tag != "form")
        named = tag == "form" or any(map(is_boilerplate_name, names))
        article = any(map(is_article_name, names)) or (tag in ARTICLE_TAGS and not named)
        if tag in ("body", "html"):  # their names describe the page
            boilerplate = named = article = False
        if tag in BLOCK_TAGS or boilerplate or named or tag in UNSEEN_TAGS:
            self.end_block()
        if tag in BLOCK_TAGS and self.open["p"]:
            self.close_element("p")
        if tag in ("li", "option", "td", "th", "tr", "dt", "dd") and self.stack[-1].tag == tag:
            self.close_element(tag)
        outer = self.stack[-1]
        self.stack.append(Element(
            tag, len(self.elements), outer, named, article, unseen=outer.unseen or tag in UNSEEN_TAGS,
            boilerplate=outer.boilerplate or boilerplate, article=outer.article or article,
            header=outer.header or (tag == "header" and not outer.article), link=outer.link or tag == "a"))
        self.elements.append(self.stack[-1])
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            self.close_element(tag)
        elif tag in BLOCK_TAGS:
            self.end_block()

    def close_element(self, tag: str) -> None:
        at = max(i for i, element in enumerate(self.stack) if element.tag == tag) if self.stack[-1].tag != tag else -1
        inner = self.stack[at:]
        if any(e.tag in BLOCK_TAGS or e.named or (e.boilerplate and not self.stack[at - 1].boilerplate) for e in inner):
            self.end_block()
        for element in inner:
            self.open[element.tag] -= 1
        del self.stack[at:]

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].unseen:
            self.texts.append(data)
            if self.stack[-1].link:
                self.linked += len(data)


def judge_named(elements: list[Element]) -> None:
    """Mark named elements, and all within them, as boilerplate unless they hold the article.

    That is most of the text in articles or, on a page without any, most of all text.
    """
    for element in reversed(elements):
        if element.opens_article and not element.boilerplate:
            element.article_text = element.text
        if element.outer:
            element.outer.text += element.text
            element.outer.article_text += element.article_text
    page = elements[0]
    for element in elements[1:]:
        held, total = ((element.article_text, page.article_text) if page.article_text else (element.text, page.text))
        element.boilerplate |= element.outer.boilerplate or (element.named and 2 * held <= total)


def without_unfinished_tag(html: str) -> str:
    """The page up to a tag that its end cuts off, which shows nothing; the parser would try each ``<`` in it."""
    tail = html.rfind(">") + 1
    unfinished = UNFINISHED_TAG.search(html, tail)
    return html[:unfinished.start()] if unfinished else html


def blocks_of(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(without_unfinished_tag(html))
    parser.close()
    parser.end_block()
    judge_named(parser.elements)
    return parser.blocks


def rating(block: Block, has_article: bool) -> float:
    """What keeping the block is worth."""
    element = block.element
    per_link = LINKED_IN_ARTICLE if element.article else PER_LINK_SHARE
    return (HEADING * block.heading + PER_WORD * min(block.text.count(" ") + 1, MOST_WORDS)
            + per_link * min(1.0, block.linked / len(block.text))
            + IN_BOILERPLATE * element.boilerplate + PAGE_HEADER * element.header
            + (IN_ARTICLE if element.article else OUTSIDE_ARTICLE * has_article))


def main_blocks(html: str) -> list[str]:
    """The blocks of a page's article in page order."""
    blocks = blocks_of(html)
    has_article = any(b.element.article and not b.element.boilerplate for b in blocks)
    # The edge of a boilerplate element parts its blocks from the text beside it.
    edges = [(i - 1, i, ADJACENT) for i in range(1, len(blocks))
             if blocks[i - 1].element.boilerplate == blocks[i].element.boilerplate]
    latest: dict[tuple[int, bool], int] = {}
    for i, block in enumerate(blocks):
        family = block.parent, block.element.boilerplate
        if family in latest:
            edges.append((latest[family], i, SAME_PARENT))
        latest[family] = i
    keep = best_labels([rating(block, has_article) for block in blocks], edges)
    return [block.text for block, kept in zip(blocks, keep) if kept]


def main_text(html: Column) -> Column:
    """Main text of a page, its blocks joined by spaces; empty for a null page."""
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([" ".join(main_blocks(page.as_py() or "")) for page in pages], pa.string())

    return F.arrow_udf(extract, "string")(html)


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    The text is empty where the page has none.  Markup that is never closed or
    never opened is read as far as it goes.  Repeated rows give repeated results.
    """
    return (pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, tables, "pages"))
