"""Main text of web pages: marked page furniture and parts shared with the nearest page go."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator
from html.parser import HTMLParser
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.textwork import computed_once
from tablewright.sources.tables import new_run_dir

# Elements whose text is never shown or belongs to controls.
SILENT = {"script", "style", "head", "title", "noscript", "template", "iframe", "object", "svg", "canvas", "button",
          "select", "option", "textarea", "form", "dialog", "datalist"}
# Elements that hold page furniture.
FURNITURE = {"nav", "footer", "aside", "menu"}
# Names of classes, ids and roles that mark furniture, adverts, notices and reader comments.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "masthead", "menu", "modal",
         "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "replies", "respond",
         "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words that may stand beside a mark in such a name; with any other word, as in "related-work", it marks nothing.
BESIDE = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "first", "form", "global", "group",
          "inner", "item", "items", "last", "left", "link", "links", "list", "main", "outer", "page", "panel", "post", "posts",
          "primary", "right", "secondary", "section", "site", "slot", "thread", "top", "unit", "user", "wrap", "wrapper"}
# Marked parts in which an article is a reader's comment or a teaser.
FOREIGN = {"comment", "comments", "disqus", "replies", "respond", "related"}
# Elements that begin and end a block of text.
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main",
          "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | FURNITURE
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
MAIN = {"article", "main"}
REPEATING = {"li", "dt", "dd", "tr", "td", "th"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}
# What hides its content but not an article that begins within: forms around whole pages and parts never closed.
AROUND = {"nav", "menu", "header", "head", "title", "form"}
_TAG = re.compile(r"<[A-Za-z/!?]")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def marks(tag: str, attributes: dict[str, str]) -> set[str]:
    """Marks among the names that an element bears.  The ids of headings and paragraphs are link targets, not marks."""
    names = [n for key in ("class", "role", *(() if tag in HEADINGS else ("id",))) for n in attributes.get(key, "").split()]
    found: set[str] = set()
    for name in names:
        words = {w.lower() for w in _WORDS.findall(name)}
        if words <= MARKS | BESIDE | {"header"}:
            found |= words & (MARKS | {"header"})
    return found


class _Blocks(HTMLParser):
    """Blocks of shown text outside marked furniture, each with the number of its article or main element (0: none)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Per open element: tag, what hides it ("" if nothing does), the innermost article or main element around it.
        self.open: list[tuple[str, str, int]] = []
        self.parts = 0
        self.count: Counter = Counter()
        self.endless = False
        self.text: list[str] = []
        self.found: list[tuple[str, int]] = []

    @property
    def state(self) -> tuple[str, int]:
        return self.open[-1][1:] if self.open else ("", 0)

    def close_from(self, at: int) -> None:
        self.count.subtract(tag for tag, _, _ in self.open[at:])
        del self.open[at:]

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.found.append((text, self.state[1]))
        self.text = []

    def close_implied(self, tag: str) -> None:
        """A block ends an open paragraph; list items and cells end the one before them."""
        for i in range(len(self.open) - 1, -1, -1):
            before = self.open[i][0]
            if before == "p" or (before == tag and tag in REPEATING):
                self.close_from(i)
            if before in BLOCKS:
                return

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Where no comment ends after one place, none ends after a later one: the page is not searched again."""
        if self.endless:
            return -1
        end = super().parse_comment(i, report)
        self.endless = end < 0
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.close_implied(tag)
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        hidden, main = self.state
        given = {name: value or "" for name, value in attrs}
        marked = marks(tag, given) if tag not in ("body", "html") else set()
        if hidden in AROUND and tag in MAIN | {"body"}:
            hidden = ""
        if not hidden:
            if "hidden" in given or "display:none" in given.get("style", "").replace(" ", "").lower():
                hidden = "style"
            elif tag in SILENT | FURNITURE or (tag == "header" and not main):
                hidden = tag
            elif tag in MAIN:
                hidden = "comment" if marked & FOREIGN else ""
            elif marked - ({"header"} if main else set()):
                # Layout classes may frame the whole page, so an article within is shown all the same.
                hidden = "comment" if marked & FOREIGN else "form"
        if tag in MAIN:
            self.parts += 1
            main = self.parts
        self.open.append((tag, hidden, main))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.count[tag] > 0:
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                at -= 1
            self.close_from(at)

    def handle_data(self, data: str) -> None:
        if not self.state[0]:
            self.text.append(data)


def text_blocks(html: str) -> list[tuple[str, int]]:
    """Blocks of text outside marked furniture, each with its part: the number of the innermost ``article`` or
    ``main`` element around it, 0 outside of them."""
    parser = _Blocks()
    # A tag or comment that the page's end cuts off is no text, and looking for its end again and again takes long.
    if cut := _TAG.search(html, html.rfind(">") + 1):
        html = html[: cut.start()]
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def shared_lines(ours: list[Hashable], theirs: list[Hashable]) -> set[int]:
    """Positions in ``ours`` of a longest common subsequence with ``theirs``.

    Only matching positions are visited, as a longest rising subsequence.
    """
    places = defaultdict(list)
    for j, line in enumerate(theirs):
        places[line].append(j)
    ends: list[int] = []
    links: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(ours):
        for j in reversed(places.get(line, ())):
            at = bisect_left(ends, j)
            link = (i, links[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[at], links[at] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def own_lines(ours: list[tuple[Hashable, int]], theirs: list[tuple[Hashable, int]]) -> list[bool]:
    """Which lines of a page are its main text, judged by its nearest page; lines are (content, part).

    On a page with article or main elements only lines within them count.  Elements that both pages have are
    teasers, notices or other frames and go if each page also has an element of its own; what is left is the text
    as it is: articles quote and copy each other.  On a page without such elements, the lines that the nearest page
    has in the same order are furniture and go, unless the pages agree in all lines: copies say nothing about
    what frames them.
    """
    def parts(lines: list[tuple[Hashable, int]]) -> dict[int, tuple]:
        found = defaultdict(list)
        for line, part in lines:
            if part:
                found[part].append(line)
        return {part: tuple(content) for part, content in found.items()}

    if mine := parts(ours):
        here, there = set(mine.values()), set(parts(theirs).values())
        frames = here & there if here - there and there - here else set()
        return [part > 0 and mine[part] not in frames for _, part in ours]
    shared = shared_lines([line for line, _ in ours], [line for line, _ in theirs])
    return [len(shared) == len(ours) or i not in shared for i in range(len(ours))]


def main_text(blocks: list[tuple[str, int]], nearest: list[tuple[str, int]]) -> str:
    """The main text of a page with these blocks, next to the blocks of its nearest page."""
    return "\n".join(text for (text, _), own in zip(blocks, own_lines(blocks, nearest)) if own)


def _compared(pages: DataFrame) -> DataFrame:
    """(host, content, own): which lines of each distinct page are its main text next to its nearest other page.

    ``pages`` has host, path, content, lines (hashes) and parts, one row per host and content.  Pages that lose
    nothing by the comparison are left out.  Ranges of host and path get the pages next to their edges from the
    neighbouring ranges, so their number does not change the result.
    """
    spark = pages.sparkSession
    run = new_run_dir(spark, "pages")
    order = ["host", "path", "content"]
    pages.repartitionByRange(*order).select(F.spark_partition_id().alias("part"), *order, "lines", "parts").write.parquet(f"{run}/ranges")
    ranges = spark.read.parquet(f"{run}/ranges")
    page = F.struct(*order, "lines", "parts")
    # One row per range.
    edges = ranges.groupBy("part").agg(F.min(page).alias("first"), F.max(page).alias("last"))
    row = Window.orderBy("part")
    beside = edges.select("part", F.array(F.lag("last").over(row), F.lead("first").over(row)).alias("pages")).select(
        "part", F.explode("pages").alias("page")).where("page is not null").select("part", "page.*", F.lit(False).alias("inside"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(a: dict | None, b: dict | None) -> int:
            """Length of the path that two pages of one range and host share; -1 for others."""
            if a is None or b is None or (a["part"], a["host"]) != (b["part"], b["host"]):
                return -1
            return len(commonprefix([a["path"], b["path"]]))

        def own(before: dict | None, page: dict, after: dict | None) -> list[bool] | None:
            nearest = max((before, after), key=lambda other: close(page, other))
            if close(page, nearest) < 0:
                return None
            lines = list(zip(page["lines"], page["parts"]))
            found = own_lines(lines, list(zip(nearest["lines"], nearest["parts"])))
            return found if found != own_lines(lines, []) else None

        before = page = None
        for after in chain((row for batch in batches for i in range(0, len(batch), 100) for row in batch.slice(i, 100).to_pylist()), [None]):
            if page and page["inside"] and (found := own(before, page, after)):
                yield pa.RecordBatch.from_pydict({"host": [page["host"]], "content": [page["content"]], "own": [found]})
            before, page = page, after

    return ranges.withColumn("inside", F.lit(True)).unionByName(beside).repartition("part").sortWithinPartitions(
        "part", *order).mapInArrow(compare, "host string, content long, own array<boolean>")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page from its whole HTML.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments go where
    elements or their class, id or role mark them.  Every page is then compared with the page of other content on
    the same host whose URL path is nearest, which tells frames from its own text (``own_lines``).  Copies on one
    host count as one page, at their first path, so they all get the same text.

    Character references are decoded, white space inside a block becomes one space and blocks are joined
    by one line feed.  Returns one row per input row: ``id_col``, ``url_col`` and text.  NULL and empty HTML
    and pages without text of their own give empty text; pages without a URL have no neighbour.
    """
    spark = pages.sparkSession
    id_type, url_type = (pages.schema[c].dataType.simpleString() for c in (id_col, url_col))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
            found = [text_blocks(html.as_py() or "") for html in batch.column(4)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([[part for _, part in blocks] for blocks in found], pa.list_(pa.int32())),
                 pa.array([[text for text, _ in blocks] for blocks in found], pa.list_(pa.string()))],
                names=["id", "url", "host", "path", "parts", "blocks"])

    url = F.coalesce(F.col(url_col), F.lit(""))
    run = new_run_dir(spark, "pages")
    pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"),
        F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://[^/?#]*([^?#]*)", 1).alias("path"), F.col(html_col).alias("html"),
    ).mapInArrow(
        parse, f"id {id_type}, url {url_type}, host string, path string, parts array<int>, blocks array<string>",
    ).withColumn("content", F.xxhash64("blocks", "parts")).write.parquet(f"{run}/parsed")
    parsed = spark.read.parquet(f"{run}/parsed")

    lines = F.transform("blocks", lambda text: F.xxhash64(text))
    distinct = parsed.where("host != '' and size(blocks) > 0").select("host", "content", "path", lines.alias("lines"), "parts").groupBy(
        "host", "content").agg(F.min(F.struct("path", "lines", "parts")).alias("page")).select("host", "content", "page.*")
    # Written first, so that Spark knows its size: few changes are broadcast and the texts stay where they are.
    _compared(distinct).write.parquet(f"{run}/compared")
    marked = computed_once(parsed.join(spark.read.parquet(f"{run}/compared"), ["host", "content"], "left"),
                           marked=F.coalesce(F.array_max("parts"), F.lit(0)) > 0)
    own = F.filter("blocks", lambda _, i: F.coalesce(
        F.get(F.col("own"), i), ~F.col("marked") | (F.get(F.col("parts"), i) > 0)))
    return marked.select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.array_join(own, "\n").alias("text"))
