"""The article text of web pages, by differencing each page with its nearest neighbour.

Pages are sorted by host and URL path, so a page stands next to the one with
the nearest path on its host. The lines of both are aligned by their longest
common subsequence, and shared lines outside the article go: they belong to the
site, not to the page. Markup settles what one neighbour cannot: elements that
say they are menus, adverts or comments always go, and the lines of an
``article`` stay even where another page has copied them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.line_dedup import longest_rise
from tessera.llm.rows import batched
from tessera.llm.urls import host_and_path

BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 head header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their end tag may be left out; the next block then ends them.
OPEN_ENDED = frozenset("p li dt dd td th tr".split())
DROPPED = frozenset(
    "aside audio button canvas datalist dialog footer form head header iframe menu nav noscript object script select style "
    "svg template textarea video".split()
)
#: Words that name what stands around an article in classes, ids and roles.
AROUND = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|"
    r"notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe",
    re.IGNORECASE,
)
#: Words that may stand beside them in such a name, as in ``site-footer``; any other makes it a name of its own.
BESIDE = frozenset(
    "area articles bar block bottom box buttons container content cookie form global inner left links list main mobile outer "
    "page panel policy posts primary right secondary signup site slot stories top unit widget wrap wrapper".split()
)
FOREIGN = frozenset(("math", "svg"))
ARTICLE = frozenset(("article", "main"))


def names_surroundings(names: str) -> bool:
    """Whether one of these class names, ids or roles stands, as a whole, for something around an article."""
    for name in names.split():
        words = [w for w in re.split(r"[_-]+", name) if w and not w.isdigit()]
        around = [bool(AROUND.fullmatch(w)) for w in words]
        if any(around) and all(a or w.lower() in BESIDE for a, w in zip(around, words)):
            return True
    return False


@dataclass
class Page:
    """``lines`` in page order, and for each whether it stands in an article."""

    lines: list[str] = field(default_factory=list)
    in_article: list[bool] = field(default_factory=list)


class PageReader(HTMLParser):
    """Collects the text blocks of a page that are not in dropped elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.text: list[str] = []
        self.dropped: str | None = None
        self.depth = 0
        self.articles = 0

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.page.lines.append(line)
            self.page.in_article.append(self.articles > 0)
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.dropped in OPEN_ENDED and tag in BLOCKS:
            self.dropped = None
        if self.dropped:
            self.depth += tag == self.dropped
            return
        if tag in BLOCKS or tag in DROPPED:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        named = tag not in ("html", "body", *ARTICLE) and any(
            k in ("class", "id", "role") and v and names_surroundings(v) for k, v in attrs
        )
        if tag in DROPPED or named:
            self.dropped, self.depth = tag, 1
        self.articles += tag in ARTICLE

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in FOREIGN:  # a slash does not close an element of HTML itself
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.dropped:
            if tag == self.dropped:
                self.depth -= 1
                if not self.depth:
                    self.dropped = None
                return
            if not (self.dropped in OPEN_ENDED and tag in BLOCKS):
                return
            self.dropped = None
        if tag in BLOCKS:
            self.end_line()
        if tag in ARTICLE and self.articles:
            self.articles -= 1

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)


def read_page(html: bytes | None) -> Page:
    reader = PageReader()
    reader.feed((html or b"").decode("utf-8", "replace"))
    reader.close()
    reader.end_line()
    return reader.page


def shared_lines(lines: Sequence[str], others: Sequence[str]) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``others``; equal lines are matched first with first,
    second with second and so on."""

    def numbered(of: Sequence[str]) -> list[tuple[str, int]]:
        seen: Counter = Counter()
        out = []
        for line in of:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    places = {line: j for j, line in enumerate(numbered(others))}
    both = [(i, places[line]) for i, line in enumerate(numbered(lines)) if line in places]
    return {both[k][0] for k in longest_rise([j for _, j in both])}


def article_text(page: Page, neighbour: Page | None) -> str:
    """The page's own lines: those in an article, and those outside that the neighbour lacks."""
    gone = shared_lines(page.lines, neighbour.lines) if neighbour else set()
    return "\n\n".join(line for i, (line, inside) in enumerate(zip(page.lines, page.in_article)) if inside or i not in gone)


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url and ``text``, its blocks parted by an empty line.

    A NULL or empty page has an empty text. A page without a usable URL has no neighbour. Rows that repeat each get
    their row, and are no neighbours of each other (of those that come first on a host, only the last has one); an
    empty table gives none. Hosts of any size stay spread out, as pages are split by path too; a page at
    the edge of a task is compared within its task only, so the last page of a host there may keep shared lines.
    """
    host, path = host_and_path("url")
    placed = (
        pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").cast("binary").alias("html"))
        .withColumns({"host": host, "path": path})
    )
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple | None]:
            for batch in batches:
                for key, url, html, host, path in zip(*batch.columns):
                    yield key.as_py(), url.as_py(), host.as_py(), path.as_py(), read_page(html.as_py())
            yield None

        def rows() -> Iterator[tuple]:
            before, here = None, None
            for after in read():
                if here:
                    near = [p for p in (before, after) if p and p[2] == here[2] != "" and p[1] != here[1]]
                    nearest = max(near, key=lambda p: len(commonprefix((p[3], here[3]))), default=None)
                    yield here[0], here[1], article_text(here[4], nearest[4] if nearest else None)
                if not (here and after and after[1] == here[1]):  # rows that repeat a page look past each other
                    before = here
                here = after

        yield from batched(schema, rows(), weight=lambda r: len(r[2]))

    return (
        placed.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id")
        .select("id", "url", "html", "host", "path")
        .mapInArrow(extracted, "id long, url string, text string")
        .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
    )
