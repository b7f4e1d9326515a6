"""Main text of web pages, without the template of their site.

Every element outside the article is hashed with all it holds. Spark counts the hashes per host;
what recurs on several pages of a host is part of its template and is deleted with everything in it.
Elements that are never main text by their tag or class go as well, and the rest is the text.
What encloses an article never takes it along.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.storage import stored

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

# Elements without content, and those whose content is not markup.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OPAQUE = frozenset("script style textarea title noscript template iframe svg".split())
# Elements that begin and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose start ends an open one of the same row, looking no further than its container.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("article aside body div dl fieldset footer form header main nav ol section table ul blockquote".split())
# Never main text: by tag, and by a word in the class, id or role.
ASIDE = frozenset("aside button dialog footer form head nav select".split())
LABELS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus menu modal nav navbar "
    "navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe toolbar".split()
)
MAIN = frozenset({"article", "main"})


class Element:
    """An open element: where it starts, and what follows for the text in it."""

    __slots__ = ("blocks", "dropped", "main", "start", "tag", "wraps")

    def __init__(self, tag: str, start: int, attributes: str, parent: Element | None, blocks: int) -> None:
        self.tag, self.start, self.blocks = tag, start, blocks
        within = parent is not None and parent.main
        self.main = self.wraps = tag in MAIN or within  # wraps: whether it holds, or is in, an article
        if self.main and not within:
            self.dropped = False  # whatever it and the elements around it are called
            return
        self.dropped = (parent is not None and parent.dropped) or tag in ASIDE or (tag == "header" and not self.main)
        if attributes and not self.dropped and tag not in ("html", "body"):
            found = " ".join(NAMES.findall(attributes)).lower()
            self.dropped = bool(found) and not LABELS.isdisjoint(re.split(r"[^a-z]+", found))


class Page:
    """Blocks of text of a page in order, and the subtrees outside its article."""

    def __init__(self, html: str) -> None:
        self.blocks: list[tuple[str, bool]] = []  # text, and whether it stands in the article
        self.subtrees: list[tuple[int, int, int]] = []  # hash, first block, block after the last
        self._html, self._open, self._text = html, [], []
        self._read()

    def _read(self) -> None:
        html, at, opaque = self._html, 0, None
        for found in MARKUP.finditer(html):
            if found.start() < at:
                continue  # within the content of an opaque element
            if at < found.start():
                self._text.append(html[at : found.start()])
            at = found.end()
            closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
            if not tag:
                continue
            if tag in BLOCK:
                self._end_block()
            elif tag == "br":
                self._text.append(" ")
            if closing:
                self._close(tag, found.end())
            elif tag in OPAQUE:
                opaque = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
                at = opaque.end() if opaque else len(html)
            elif tag not in EMPTY:
                self._make_room(tag, found.start())
                parent = self._open[-1] if self._open else None
                self._open.append(Element(tag, found.start(), attributes, parent, len(self.blocks)))
        self._text.append(html[at:])
        self._end_block()
        while self._open:
            self._pop(len(html))

    def _make_room(self, tag: str, at: int) -> None:
        """End the open paragraph, item or cell that cannot hold the new element."""
        ends = SIBLINGS.get(tag, {"p"} if tag in BLOCK else frozenset())
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k].tag in ends:
                while len(self._open) > k:
                    self._pop(at)
                return
            if self._open[k].tag in CONTAINERS:
                return

    def _close(self, tag: str, at: int) -> None:
        if any(element.tag == tag for element in self._open):
            while self._pop(at) != tag:
                pass

    def _pop(self, at: int) -> str:
        element = self._open.pop()
        if element.wraps and self._open:
            self._open[-1].wraps = True
        if not element.wraps and element.tag in BLOCK and element.blocks < len(self.blocks) and element.tag not in ("html", "body"):
            subtree = xxhash.xxh3_64_intdigest(self._html[element.start : at].encode("utf-8", "surrogatepass"))
            self.subtrees.append((subtree - (1 << 63), element.blocks, len(self.blocks)))
        return element.tag

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._text)).split()) if self._text else ""
        self._text.clear()
        if text:
            inside = self._open[-1] if self._open else None
            # Dropped blocks stay in the list, empty, for the subtrees that count them.
            self.blocks.append(("" if inside and inside.dropped else text, bool(inside and inside.main)))

    @property
    def has_article(self) -> bool:
        return any(main for _, main in self.blocks)

    def text(self, template: set[int]) -> str:
        """Main text: of the article if there is one, else of what the template leaves."""
        gone = {k for subtree, a, b in self.subtrees if subtree in template for k in range(a, b)}
        left = [(text, main) for k, (text, main) in enumerate(self.blocks) if k not in gone and text]
        only_main = self.has_article
        return "\n".join(text for text, main in left if main or not only_main)


def host_of(url: str) -> F.Column:
    """Host of a URL in lower case, without user, port or scheme; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def site_templates(subtrees: DataFrame, least: int = 5) -> DataFrame:
    """The ``host`` and ``subtree`` pairs that ``least`` pages or more have, whatever the size of the host."""
    return subtrees.groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= least).drop("pages")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by line breaks in page order. A null or empty page has an empty text. Pages without
    a host share one template. Repeated rows repeat; an empty table gives no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, left, found = [], [], []
            for html in batch.column(2):
                page = Page(html.as_py() or "")
                # An article is the text whatever the template; other pages wait for it.
                done = page.has_article or not page.subtrees
                texts.append(page.text(set()) if done else None)
                left.append(None if done else html.as_py())
                found.append(list({subtree for subtree, *_ in page.subtrees}))
            arrays = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(found, pa.list_(pa.int64()))], names=["page", "host", "text", "html", "subtrees"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(1), batch.column(2), strict=True)
            texts = [Page(html.as_py()).text(set(template.as_py() or ())) for html, template in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["page", "text"])

    rows = pages.select(F.struct("page_id", "url").alias("page"), host_of("url").alias("host"), "html")
    kind = rows.schema["page"].dataType.simpleString()
    rows = rows.mapInArrow(read, f"page {kind}, host string, text string, html string, subtrees array<long>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "pages")
    templates = stored(site_templates(rows.select("host", F.explode("subtrees").alias("subtree"))), "templates")

    open_rows = rows.where("html is not null")
    gone = open_rows.select("row", "host", F.explode("subtrees").alias("subtree")).join(templates, ["host", "subtree"])
    gone = gone.groupBy("row").agg(F.collect_list("subtree").alias("template"))
    cleaned = open_rows.join(gone, "row", "left").select("page", "html", "template").mapInArrow(extract, f"page {kind}, text string")
    found = rows.where("html is null").select("page", "text").unionByName(cleaned)
    return found.select("page.*", "text", F.length("text").cast("long").alias("n_chars"))
