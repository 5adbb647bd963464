"""Job cards and descriptions from saved HTML pages.

Each page is parsed once, inside ``mapInArrow`` (some pages at a time),
with the standard library's ``html.parser``; a malformed, truncated, empty
or captcha page yields no cards and never fails the task.  All card fields
come from the same pass.  Everything after parsing (lookups of detail pages,
NULL rules, deduplication) is plain DataFrame work.

Text of an element: entities decoded, script and style content skipped,
each run of whitespace (including the breaks implied by ``<br>`` and block
elements) made one space, ends trimmed; several matching elements are joined
with one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CARD_CLASS = "resultContent"
DESCRIPTION_CLASSES = ("jobsearch-JobComponent-description", "jobsearch-jobDescriptionText")

# Elements that never have content or an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
# Elements whose boundaries separate words.
BLOCK_TAGS = {"address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt",
              "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4",
              "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section",
              "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements whose end tag may be left out: each ends where one of the first set
# starts, unless an element of the second set was opened in between.
OPTIONAL_END = {tag: (ends, within) for tags, ends, within in [
    (("p",), {"p"}, {"div", "td", "th", "li", "dd", "section", "article", "blockquote", "table", "ul", "ol"}),
    (("li",), {"li"}, {"ul", "ol"}),
    (("dt", "dd"), {"dt", "dd"}, {"dl"}),
    (("td", "th"), {"td", "th"}, {"tr", "table"}),
    (("tr",), {"tr"}, {"table"}),
    (("option",), {"option"}, {"select"}),
] for tag in tags}
SKIPPED_TAGS = {"script", "style", "template", "noscript"}

_WHITESPACE = re.compile("[ \t\n\f\r\u00a0]+")

CARD_SCHEMA = ("page_id long, job_ID string, job_link string, job_title string, company string, "
               "location string, salary string, estimated_salary string, date_posted string, "
               "category string, timeScraped timestamp")
CARD_TEXTS = ["job_ID", "job_link", "job_title", "company", "location", "salary", "estimated_salary", "date_posted"]
DESCRIPTION_SCHEMA = "job_link string, fetched_at timestamp, job_description string"
#: Pages whose texts and rows a task holds at a time.
PAGES_AT_ONCE = 100


class _Node:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "_Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.classes = set((attrs.get("class") or "").split())
        self.children: list = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    """A forgiving tree builder: unmatched end tags are ignored, elements whose
    end tag may be left out end where the next one starts, and other unclosed
    elements end with their parent or the document."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.current = self.root

    def _end_sibling(self, tag: str) -> None:
        ends, within = OPTIONAL_END.get(tag, ((), ()))
        node = self.current if ends else self.root
        while node is not self.root and node.tag not in within:
            if node.tag in ends:
                self.current = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        self._end_sibling(tag)
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(_Node(tag, {k: (v or "") for k, v in attrs}, self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(html: str | None) -> _Node:
    builder = _TreeBuilder()
    try:
        builder.feed(html or "")
        builder.close()
    except AssertionError:
        pass  # a malformed declaration ends the page; what stands before it counts
    # Without links back to parents a page's tree is freed as soon as it is read.
    for node in _walk(builder.root):
        node.parent = None
    return builder.root


def _walk(node: _Node) -> Iterator[_Node]:
    stack = [node]
    while stack:
        n = stack.pop()
        yield n
        stack.extend(reversed([c for c in n.children if isinstance(c, _Node)]))


def _raw_text(node: _Node) -> Iterator[str]:
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, str):
            yield child
        elif child.tag not in SKIPPED_TAGS:
            edge = [" "] if child.tag in BLOCK_TAGS else []
            stack += [*edge, *reversed(child.children), *edge]


def element_text(node: _Node) -> str:
    return _WHITESPACE.sub(" ", "".join(_raw_text(node))).strip()


def _joined_text(nodes: list[_Node]) -> str:
    return " ".join(t for t in (element_text(n) for n in nodes) if t)


def _find(node: _Node, tag: str | None = None, classes: tuple[str, ...] = ()) -> list[_Node]:
    return [n for n in _walk(node) if n is not node and (tag is None or n.tag == tag)
            and all(c in n.classes for c in classes)]


def card_fields(card: _Node) -> dict:
    """All fields of one card element."""
    anchors = _find(card, "a")
    job_id = next((a.attrs["id"] for a in anchors if "id" in a.attrs), "")
    link = next((a.attrs["href"] for a in anchors if "href" in a.attrs), "")
    dates = _find(card, "span", ("date",))
    return {
        "job_ID": job_id,
        "job_link": link,
        "job_title": _joined_text(anchors),
        "company": _joined_text(_find(card, "span", ("companyName",))),
        "location": _joined_text(_find(card, "div", ("companyLocation",))),
        "salary": _joined_text(_find(card, "div", ("metadata", "salary-snippet-container"))),
        "estimated_salary": _joined_text(_find(card, "div", ("metadata", "estimated-salary-container"))),
        "date_posted": element_text(dates[0]) if dates else "",
    }


def page_cards(html: str | None) -> list[dict]:
    """Fields of every element of class ``resultContent``, in page order."""
    root = parse_html(html)
    return [card_fields(n) for n in _walk(root) if n is not root and CARD_CLASS in n.classes]


def page_description(html: str | None) -> str | None:
    """Text of the first description container in document order, once;
    None when there is none or its text is empty."""
    root = parse_html(html)
    for n in _walk(root):
        if n is not root and any(c in n.classes for c in DESCRIPTION_CLASSES):
            text = element_text(n)
            return text or None
    return None


def _some_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)
        # Arrow keeps the memory of earlier batches, so a task's share would grow with its pages.
        pa.default_memory_pool().release_unused()


def _cards_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in _some_pages(batches):
        cards = [(i, card) for i, html in enumerate(pages.column("html")) for card in page_cards(html.as_py())]
        page = pa.array([i for i, _ in cards], pa.int64())
        texts = {name: pa.array([card[name] for _, card in cards], pa.string()) for name in CARD_TEXTS}
        yield pa.RecordBatch.from_pydict({"page_id": pages.column("page_id").take(page), **texts, "category": pages.column("category").take(page),
                                          "timeScraped": pages.column("fetched_at").take(page)})


def _descriptions_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in _some_pages(batches):
        texts = pa.array([page_description(html.as_py()) for html in pages.column("html")], pa.string())
        yield pa.RecordBatch.from_pydict({"job_link": pages.column("job_link"), "fetched_at": pages.column("fetched_at"), "job_description": texts})


def extract_card_fields(search_pages: DataFrame) -> DataFrame:
    """One row per card with every field, plus the page's category and capture
    time (as ``timeScraped``)."""
    return search_pages.select("page_id", "category", "fetched_at", "html").mapInArrow(
        _cards_of_batches, CARD_SCHEMA)


def extract_cards(search_pages: DataFrame) -> DataFrame:
    return extract_card_fields(search_pages).select(
        "page_id", "job_ID", "job_link", "job_title", "company", "location", "category", "timeScraped")


def extract_salary(search_pages: DataFrame, use_estimate: bool = False) -> DataFrame:
    cards = extract_card_fields(search_pages)
    salary = F.col("salary")
    if use_estimate:
        salary = F.when(salary == "", F.col("estimated_salary")).otherwise(salary)
    return cards.select("page_id", "job_ID", salary.alias("salary"))


def extract_date_posted(search_pages: DataFrame) -> DataFrame:
    return extract_card_fields(search_pages).select("page_id", "job_ID", "date_posted")


def extract_descriptions(detail_pages: DataFrame) -> DataFrame:
    """One row per saved detail page: link, capture time and description text."""
    return detail_pages.select("job_link", "fetched_at", "html").mapInArrow(
        _descriptions_of_batches, DESCRIPTION_SCHEMA)


def latest_descriptions(detail_pages: DataFrame) -> DataFrame:
    """One description per link: the latest capture (ties: greatest text)."""
    w = Window.partitionBy("job_link").orderBy(F.col("fetched_at").desc(),
                                              F.col("job_description").desc_nulls_last())
    return (extract_descriptions(detail_pages).withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") == 1).select("job_link", "job_description"))


def attach_descriptions(cards: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Every card with its detail page's description ('' when missing)."""
    found = latest_descriptions(detail_pages)
    return (cards.join(found, "job_link", "left")
            .withColumn("job_description", F.coalesce(F.col("job_description"), F.lit(""))))


def pages_to_postings(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Raw posting rows from saved pages: one per card, nine columns, every
    empty string (and missing page or container) as NULL."""
    cards = extract_card_fields(search_pages)
    joined = attach_descriptions(cards, detail_pages)
    text_cols = ["job_ID", "job_title", "company", "location", "job_link", "salary",
                 "job_description", "category"]
    return joined.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in text_cols], "timeScraped")
