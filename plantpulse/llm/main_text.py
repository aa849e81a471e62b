"""Article text of web pages, with a style tree for each site.

The pages of a site are merged into one tree of layout branches (element names
with their classes and ids). A branch whose blocks say the same on page after
page carries no content. Its importance is what a page adds to it: a text counts
the less, the more evenly it is spread over the pages. Unimportant branches are cut
from every page of the site, as are those that the markup itself declares to be
menus, forms, adverts and the like. A branch without text of its own goes when all
below it goes, so only branches with text need weighing. Equal pages count once and each text of a branch
counts once, so copies and new versions do not make an article look like a notice.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantpulse.llm.tables import settle
from plantpulse.llm.url_filter import host_and_path

#: Pages with new text that every branch is credited with. The fewer pages have it, the more they must repeat themselves.
CREDIT = 1.5
#: Branches of less importance (0: the same on every page, 1: new on every page) are cut.
IMPORTANCE = 0.4

#: Elements without content of their own kind.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that do not start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text.
NEVER = frozenset("head script style template noscript iframe object svg canvas audio video select textarea button nav footer aside form menu dialog".split())
#: Classes, ids and roles of what is not article text, as whole words.
NOT_ARTICLE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|advertising|sponsor|sponsored|promo|banner|nav|navbar|navigation|menu|breadcrumb|breadcrumbs|"
    r"sidebar|side|footer|masthead|topbar|toolbar|cookie|cookies|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|login|search|"
    r"share|sharing|social|related|recommended|pagination|pager|widget|comment|comments|commentlist|disqus|respond|reply|replies|"
    r"complementary|contentinfo|alert|dialog)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Classes that tell how a page is laid out, not what the element holds.
LAYOUT = re.compile(r"(?<![^\s])(?:has|no|with|without)[_-]\S+", re.IGNORECASE)
#: Share of a page's text from which an element is taken for its frame, whatever its class says.
FRAME = 2 / 3
#: Those that hold readers' comments, in which even articles are not the page's own.
COMMENTS = re.compile(r"comment|disqus|repl(?:y|ies)|respond", re.IGNORECASE)

#: What is kept of every text on a page to weigh the branches of a site.
BLOCKS = pa.schema(
    {"host": pa.string(), "copy": pa.int64(), "page": pa.int64(), "branch": pa.int64(), "text": pa.int64(), "part": pa.float64()}
)


class Element(NamedTuple):
    """An open element. Clutter elements are numbered from 1; 0 stands for none."""

    tag: str
    branch: int
    #: Its own number, if it is clutter.
    clutter: int = 0
    #: The innermost clutter element around its text.
    mark: int = 0
    #: The innermost clutter element around the article that it belongs to.
    before: int = 0
    #: Whether its text may be the page's own.
    open: bool = True
    comments: bool = False
    article: bool = False


class Block(NamedTuple):
    """A run of text without a block border, and where it stands."""

    branch: int
    mark: int
    before: int
    text: str
    #: Whether an element made for articles holds it.
    article: bool


class Blocks(HTMLParser):
    """Collects the text blocks of a page outside declared clutter.

    An article inside clutter belongs to it, such as a teaser in a sidebar, but an
    advert whose end is missing does not hold the article behind it. Which of the two
    it is shows only later, so a block keeps the clutter before its article apart.
    All steps take the same time at any depth.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0)]
        #: Places of the open elements, by name, and of those that are not inline.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.outer = [0]
        self.blocks: list[Block] = []
        #: For every clutter element, the next one around it.
        self.around = [0]
        #: Numbers of the clutter elements that may turn out to be the page's frame.
        self.frames: set[int] = set()
        #: Numbers of the clutter elements without an end tag.
        self.unended: set[int] = set()
        self.text: list[str] = []

    def end_block(self) -> None:
        words = " ".join("".join(self.text).split())
        self.text.clear()
        if words:
            last = self.open[-1]
            self.blocks.append(Block(last.branch, last.mark, last.before, words, bool(self.places["article"] or self.places["main"])))

    def pop(self) -> Element:
        last = self.open.pop()
        self.places[last.tag].pop()
        if last.tag not in INLINE:
            self.outer.pop()
        return last

    def leave(self, k: int) -> None:
        """Close the elements from place ``k`` on, of which none has an end tag."""
        while len(self.open) > k:
            self.unended.add(self.pop().clutter)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag == "hr":
            self.text.append(" ")
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        if tag in INLINE and not names:
            return
        if tag not in INLINE:
            self.end_block()
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and self.open[-1].tag == tag:
            self.pop()  # these end where the next one starts
        _, branch, _, mark, before, is_open, comments, article = self.open[-1]
        clutter = 0
        kinds = LAYOUT.sub("", names)
        comments = comments or bool(COMMENTS.search(kinds))
        if tag in ("article", "main") and not comments and not NOT_ARTICLE.search(kinds):
            before, is_open, article = mark, True, True
        elif (not article) if tag == "header" else tag not in ("html", "body") and (hidden or tag in NEVER or bool(NOT_ARTICLE.search(kinds))):
            clutter = len(self.around)
            self.around.append(mark)
            mark = clutter
            if not comments and (tag == "form" or tag not in NEVER):
                self.frames.add(clutter)
            else:
                is_open = False
        # A branch is known by the hash of its own name and the branch above.
        branch = xxhash.xxh64_intdigest(re.sub(r"\d+", "0", f"{tag}.{names}") + f"/{branch}") >> 1
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.outer.append(len(self.open))
        self.open.append(Element(tag, branch, clutter, mark, before, is_open, comments, article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        places = self.places.get(tag)
        if places and (tag not in INLINE or places[-1] > self.outer[-1]):
            self.leave(places[-1] + 1)
            self.pop()

    def handle_data(self, data: str) -> None:
        if self.open[-1].open:
            self.text.append(data)

    def outside(self, blocks: list[Block], allowed: set[int]) -> list[Block]:
        """The blocks that no clutter holds but that of ``allowed``."""
        held, held_before = [0], [0]
        for mark, around in enumerate(self.around[1:], 1):
            held.append(held[around] + (mark not in allowed))
            held_before.append(held_before[around] + (mark not in allowed and mark not in self.unended))
        return [b for b in blocks if held[b.mark] == held[b.before] and not held_before[b.before]]

    def sizes(self, blocks: list[Block]) -> list[int]:
        """For every clutter element, the length of the text that it holds."""
        inner, before = [0] * len(self.around), [0] * len(self.around)
        for b in blocks:
            inner[b.mark] += len(b.text)
            inner[b.before] -= len(b.text)
            before[b.before] += len(b.text)
        for mark in range(len(self.around) - 1, 0, -1):
            inner[self.around[mark]] += inner[mark]
            before[self.around[mark]] += before[mark]
        return [i + (0 if mark in self.unended else b) for mark, (i, b) in enumerate(zip(inner, before))]


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """``(branch, text)`` of a page's blocks outside declared clutter."""
    parser = Blocks()
    parser.feed((html or "").replace("\0", ""))
    parser.close()
    parser.end_block()
    parser.leave(1)
    blocks = parser.outside(parser.blocks, parser.frames)
    own = parser.outside(blocks, set())
    # Beside an article of its own, a long list of other articles is no frame.
    if len(own) < len(blocks) and not any(b.article for b in own):
        least = FRAME * sum(len(b.text) for b in blocks)
        own = parser.outside(blocks, {mark for mark, size in enumerate(parser.sizes(blocks)) if size >= least})
    return [(b.branch, b.text) for b in own]


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """``(host, copy, branches)``: for pages that hold any, their branches that repeat themselves all over the site.

    ``pages`` has the columns ``host``, ``copy`` (the same for equal pages) and ``html``.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, copy, html in zip(*[c.to_pylist() for c in batch.columns]):
                blocks = page_blocks(html)
                page = xxhash.xxh64_intdigest("\n".join(t for _, t in blocks)) >> 1
                found = {(branch, xxhash.xxh64_intdigest(text) >> 1) for branch, text in blocks}
                size = Counter(branch for branch, _ in found)
                rows += [(host, copy, page, branch, text, 1 / size[branch]) for branch, text in found]
            columns = list(zip(*rows)) or [()] * len(BLOCKS)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, BLOCKS.types)], schema=BLOCKS)

    kinds = "host string, copy long, page long, branch long, text long, part double"
    blocks = settle(pages.select("host", "copy", "html").mapInArrow(features, kinds), "page_blocks")
    sites = blocks.groupBy("host", "page").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") > 1)
    once = blocks.groupBy("host", "page", "branch", "text").agg(F.min("part").alias("part"))
    texts = once.groupBy("host", "branch", "text").agg(F.count("*").alias("uses"), F.sum("part").alias("part"))
    # A text that stands on n of m pages has the entropy log n / log m. The parts of a branch add up to its pages.
    sums = texts.groupBy("host", "branch").agg(F.count("*").alias("texts"), F.sum(F.log("uses")).alias("entropy"), F.sum("part").alias("seen"))
    new = F.col("texts") - F.col("entropy") / F.log("pages")
    low = sums.join(sites, "host").where((new + CREDIT) / (F.col("seen") + CREDIT) < IMPORTANCE).select("host", "branch")
    return blocks.select("host", "copy", "branch").join(low, ["host", "branch"]).groupBy("host", "copy").agg(F.collect_set("branch").alias("branches"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the column ``text``: the blocks of the article in page order, joined by spaces.

    Character references are decoded and white space inside a block is one
    space. Pages without any text, null ones too, give an empty text. A column
    ``text`` is replaced.
    """
    host, _ = host_and_path(F.col("url"))
    page = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != "text"])
    rows = pages.select(page.alias("page"), host.alias("host"), F.xxhash64("html").alias("copy"), "html")
    low = settle(unimportant_branches(rows), "page_branches")
    joined = rows.join(low, ["host", "copy"], "left").select("page", "html", "branches")
    schema = StructType([joined.schema["page"]]).add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, cut in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                blocks = page_blocks(html)
                texts.append(" ".join(t for branch, t in blocks if not cut or branch not in cut))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=schema.names)

    return joined.mapInArrow(extract, schema).select("page.*", "text")
