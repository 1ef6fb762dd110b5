"""Main text of web pages: parser events become lines, and their text-to-tag ratios show where the article is."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.texts import byte_slices, ship_package

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text; all others begin a new line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that can hold a region of the page.
HOLDERS = frozenset("article body div main section td".split())
#: Elements whose text is never part of an article.
APART = frozenset(
    "aside button canvas datalist dialog fieldset footer iframe label legend menu nav noscript object option script "
    "search select style svg template textarea title".split()
)
#: Words in class, id or role that mark menus, notices, adverts, forms and reader comments.
APART_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline-social complementary "
    "comment comments commentlist consent contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo promoted recommended related respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar topbar widget".split()
)
_REMARKS = frozenset("comment comments commentlist disqus respond".split())
#: A start tag of these closes an open one of the same kind, unless one of the listed elements lies between.
CLOSES = {
    "p": (), "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table", "tr"),
    "th": ("table", "tr"), "option": ("select",), "title": (),
}
_NAME = re.compile(r"[a-z]+")


@dataclass
class Line:
    """A line of a page: its text, its tags, and the region it lies in."""

    holder: int
    apart: bool
    heading: bool
    text: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0


class PageLines(HTMLParser):
    """Turns parser events into lines, as they stream by."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        #: The element around each region, and its tag; region 0 is the page.
        self.around, self.holders = [0], ["page"]
        #: Open elements: tag, region, and 0 for content, 1 for what is apart, 2 for reader comments or hidden parts.
        self.open: list[tuple[str, int, int]] = [("page", 0, 0)]
        self.count: Counter[str] = Counter()
        self.fresh = True

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers of the source are not needed."""
        return j

    def _line(self) -> Line:
        if self.fresh:
            tags = [x for x, _, _ in self.open[-3:]]
            self.lines.append(Line(self.open[-1][1], self.open[-1][2] > 0, "h1" in tags))
            self.fresh = False
        return self.lines[-1]

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        if not self.count[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                for gone, _, _ in self.open[at:]:
                    self.count[gone] -= 1
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def _apart(self, tag: str, attrs: dict[str, str | None], outer: int) -> int:
        names: set[str] = set()
        if attrs:
            names.update(_NAME.findall(" ".join([attrs.get(x) or "" for x in ("class", "id", "role")]).lower()))
        if outer == 2 or "hidden" in attrs or attrs.get("aria-hidden") == "true" or (names & _REMARKS and tag not in ("html", "body")):
            return 2
        if tag in ("article", "main", "html", "body"):
            return 0
        if tag == "form":
            # A form around the whole page is no form to leave out.
            return outer or int(any(x.text for x in self.lines if not x.apart))
        if tag == "header" and not self.count["article"]:
            return 1
        return int(outer or tag in APART or bool(names & APART_NAMES))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.fresh = True
            self._close("title")
            if tag not in VOID and tag not in ("script", "style"):
                self._close("p")
        elif tag == "br":
            self._line().text.append(" ")
        if not self.fresh:
            self.lines[-1].tags += 1
        if tag in VOID:
            return
        if tag in CLOSES:
            self._close(tag, CLOSES[tag])
        _, holder, outer = self.open[-1]
        apart = outer if tag in INLINE and not attrs else self._apart(tag, dict(attrs), outer)
        if tag in HOLDERS:
            self.around.append(holder)
            self.holders.append(tag)
            holder = len(self.holders) - 1
        self.open.append((tag, holder, apart))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag not in INLINE:
            self.fresh = True

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] in ("script", "style"):
            return
        if self.fresh and not data.strip():
            return
        if not self.fresh and self.lines[-1].apart != (self.open[-1][2] > 0):
            self.fresh = True
        line = self._line()
        line.text.append(data)
        if self.count["a"]:
            line.linked += len(data.strip())


def smoothed(ratios: np.ndarray, radius: int = 2) -> np.ndarray:
    """Ratios under a Gaussian window of so many neighbours on each side."""
    window = np.exp(-0.5 * (np.arange(-radius, radius + 1) / (radius / 2)) ** 2)
    return np.convolve(np.pad(ratios, radius, mode="edge"), window / window.sum(), mode="valid")


def _region(lines: list[Line], weight: list[int], around: list[int], holders: list[str]) -> tuple[set[int], int]:
    """The regions inside the one that holds the article, and how many of the page's lines come before it.

    From the whole page it goes inwards, as long as one inner region has two thirds of the content and more than one
    line of it, and stops at an article.
    """
    size, count = [0] * len(holders), [0] * len(holders)
    for line, chars in zip(lines, weight, strict=True):
        size[line.holder] += chars
        count[line.holder] += chars > 0
    largest = [0] * len(holders)
    for at in range(len(holders) - 1, 0, -1):
        outer = around[at]
        size[outer] += size[at]
        count[outer] += count[at]
        if not largest[outer] or size[at] >= size[largest[outer]]:
            largest[outer] = at
    best = 0
    while holders[best] != "article" and (inner := largest[best]):
        if 3 * size[inner] < 2 * size[best] or (count[inner] < 2 and holders[inner] != "article"):
            break
        best = inner
    inside = {best}
    for at in range(best + 1, len(holders)):
        if around[at] in inside:
            inside.add(at)
    return inside, best


def main_text(html: str) -> str:
    """The text of a page's article, its blocks in order with one blank between them; empty if there is none.

    Lines that lie in menus, forms, notices, comments and the like by their element or name are left out. The others'
    characters for each tag are smoothed, and lines above the page's mean spread count as content. The region that
    holds most of the content is the article: all its other lines belong to it too, however short, but for rows
    of links below the threshold.
    """
    parser = PageLines()
    parser.feed(html)
    parser.close()
    lines = [x for x in parser.lines if x.text]
    texts = [" ".join("".join(x.text).split()) for x in lines]
    if not any(t and not x.apart for x, t in zip(lines, texts, strict=True)):
        return ""
    ratios = np.array([0 if x.apart else len(t) / x.tags for x, t in zip(lines, texts, strict=True)], float)
    smooth = smoothed(ratios)
    dense = smooth >= min(smooth.std(), smooth.max())
    weight = [len(t) if d and not x.apart else 0 for x, t, d in zip(lines, texts, dense, strict=True)]
    inside, region = _region(lines, weight, parser.around, parser.holders)
    kept = [
        i
        for i, (x, t) in enumerate(zip(lines, texts, strict=True))
        if t and not x.apart and x.holder in inside and (dense[i] or x.linked < len(t.replace(" ", "")))
    ]
    if kept and parser.holders[region] != "article" and not any(lines[i].heading for i in kept):
        title = [i for i in range(kept[0]) if lines[i].heading and texts[i] and not lines[i].apart]
        kept = title[-1:] + kept
    return " ".join(texts[i] for i in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text.

    A null or empty html gives an empty text, and repeated rows stay. Other columns are not needed and left out. Pages
    are parsed whole where they lie, a few megabytes at a time.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "html"):
            texts = pa.array([main_text(x or "") for x in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    texts = extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
