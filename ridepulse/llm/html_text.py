"""Main text of web pages, chosen by the ratio of text to tags.

The standard library's parser streams a page's events.  Text gathers in lines,
one for each block of the page, and each line belongs to the element that holds
its block.  Menus, footers, adverts, comments and other parts that say what they
are add no lines.  The lines' text-to-tag ratios are smoothed with a Gaussian, and
a threshold finds the dense lines.  The element around them is the content, with
every line in it: short paragraphs, lists and tables have low ratios of their own.
Elements that say that they hold content are kept whole as well, also when an
element around them has a name like that of a sidebar or a search form.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridepulse.llm.frames import table

#: Elements whose text is never content.
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog footer form iframe map menu nav noscript object script select style "
    "svg template textarea title video".split()
)
#: Elements that hold blocks, and those that are blocks.
HOLDERS = frozenset("article blockquote body details div dl fieldset figure header html main ol section table ul".split())
BLOCKS = HOLDERS | frozenset(
    "address caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary tbody td tfoot th thead tr".split()
)
#: Elements that say that they hold the content.
CONTENT = frozenset({"article", "main"})
#: Parts of a class, id or role that mark an element as something else than content.
OTHER = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|search|share|"
    r"sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Parts of a name after which it tells of another element or of a subject, as in ``no-sidebar`` or ``tag-search``.
ABOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:no|with|without|has|hide|layout|category|tag)[_-]\S*", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Width of the smoothing in lines.
SIGMA = 1.0
#: Share of the page's best smoothed ratio from which a line is dense.
THRESHOLD = 0.25

_REACH = np.arange(-3, 4)
_KERNEL = np.exp(-(_REACH**2) / (2 * SIGMA**2))


def named_other(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a block's class, id or role says that it isn't content; headings and ``main`` always may be."""
    if tag not in BLOCKS or tag in HEADINGS or tag in ("html", "body", "main"):
        return False
    return any(name in ("class", "id", "role") and value and OTHER.search(ABOUT.sub("", value)) for name, value in attrs)


class PageLines(HTMLParser):
    """The lines of a page: ``(holder, in_content, text, plain characters, tags)``.

    Names of elements count from the start tag with the number ``names_from`` on.
    ``lost`` is the number of the first content element in a part left out for its name.
    """

    def __init__(self, names_from: int = 0):
        super().__init__(convert_charrefs=True)
        self.names_from, self.started = names_from, 0
        self.lost: int | None = None
        self.left_for_name = False
        self.lines: list[tuple[int, bool, str, int, int]] = []
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # element, its number, whether in content
        self.parents = [0]  # the number of the element around each one
        self.skipping: list[str] = []
        self.in_link = False
        self.parts: list[str] = []
        self.plain = self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, holder, in_content = self.open[-1]
            self.lines.append((holder, in_content, text, self.plain, self.tags))
        self.parts, self.plain, self.tags, self.in_link = [], 0, 0, False

    def handle_starttag(self, tag, attrs):
        self.started += 1
        named = self.started >= self.names_from and named_other(tag, attrs)
        if self.skipping == ["p"] and tag in BLOCKS:
            self.skipping.clear()  # a paragraph ends where the next block starts
        if self.skipping:
            if tag == self.skipping[-1]:
                self.skipping.append(tag)
            if self.lost is None and self.left_for_name and tag in CONTENT and not named:
                self.lost = self.started
            return
        in_content = self.open[-1][2]
        never = tag in SKIPPED or (tag == "header" and not in_content)
        if never or named:
            self.end_line()
            self.left_for_name = not never
            self.skipping.append(tag)
            return
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.tags = 1
        if tag in HOLDERS:
            self.parents.append(self.open[-1][1])
            self.open.append((tag, len(self.parents) - 1, in_content or tag in CONTENT))
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag in ("br", "hr"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.skipping:
            if tag == self.skipping[-1]:
                self.skipping.pop()
                return
            # A part that is never closed ends with the element around it.
            if tag not in HOLDERS or all(name != tag for name, _, _ in self.open):
                return
            self.skipping.clear()
        if tag in BLOCKS:
            self.end_line()
        elif tag == "a":
            self.in_link = False
        if tag in HOLDERS and any(name == tag for name, _, _ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if not self.skipping:
            self.parts.append(data)
            if not self.in_link:
                self.plain += len(data.strip())


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Gaussian smoothing along lines, weighted so that the ends count in full."""
    return np.convolve(ratios, _KERNEL)[3:-3] / np.convolve(np.ones(len(ratios)), _KERNEL)[3:-3]


def region(dense: list[int], lines: list[tuple[int, bool, str, int, int]], parents: list[int]) -> range:
    """The numbers of the elements in the smallest one around the ``dense`` ones.

    It grows to the next element around it while that adds more text than links.
    """
    last = list(range(len(parents)))
    surplus = [0] * len(parents)  # plain characters less those in links
    for holder, _, text, plain, _ in lines:
        surplus[holder] += 2 * plain - len(text)
    for number in range(len(parents) - 1, 0, -1):  # elements come after those around them
        last[parents[number]] = max(last[parents[number]], last[number])
        surplus[parents[number]] += surplus[number]
    around = min(dense)
    while last[around] < max(dense):
        around = parents[around]
    while around and surplus[parents[around]] >= surplus[around]:
        around = parents[around]
    return range(around, last[around] + 1)


def page_lines(html: str, names_from: int = 0) -> PageLines:
    """A page's events, read to the end."""
    parser = PageLines(names_from)
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser


def main_text(html: str | None) -> str:
    """The content blocks of a page in order, with an empty line between them; empty if there are none.

    Where a content element lies in a part left out for its name, and such elements
    have more text than all that is left of the page, names before it don't count.
    """
    parser = page_lines(html or "")
    if parser.lost is not None:
        whole = page_lines(html, parser.lost)
        if sum(len(line[2]) for line in whole.lines if line[1]) > sum(len(line[2]) for line in parser.lines):
            parser = whole
    lines = parser.lines
    if not lines:
        return ""
    ratios = np.array([plain / max(tags, 1) for _, _, _, plain, tags in lines])
    even = smoothed(ratios)
    # Smoothing also lifts the menu line next to a long paragraph, so its own ratio counts too.
    is_dense = np.minimum(even, ratios) >= THRESHOLD * even.max()
    dense = [line[0] for line, chosen in zip(lines, is_dense, strict=True) if chosen and not line[1]]
    content = region(dense, lines, parser.parents) if dense else range(0)
    return "\n\n".join(text for holder, in_content, text, _, _ in lines if in_content or holder in content)


def main_texts(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The columns ``keep`` of every row with ``text`` and ``n_chars``, its code points.

    A null or empty page, or one without content, has an empty text; repeated
    rows are read each.
    """
    schema = StructType(pages.select(*keep).schema.fields + StructType.fromDDL("text string, n_chars long").fields)

    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[: len(keep)],
                    pa.array(texts, pa.string()),
                    pa.array([len(text) for text in texts], pa.int64()),
                ],
                names=schema.names,
            )

    return pages.select(*keep, F.col(html).alias("_html")).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(table(spark, tables_dir, "pages"), ["page_id", "url"])
