"""Extract the main text of web pages by text-to-tag ratio.

A streaming parser turns a page into lines, one for each run of text between
block elements, and counts the tags met in each.  Lines of prose have many
characters for each tag; menus and link lists have few.  The ratios are
smoothed with a Gaussian window, and a threshold between their two clusters
marks the lines of the content region.  The region's element (an article, a
main part or the closest common container) then gives all its lines, so short
paragraphs between long ones stay.

Forms, and containers that name themselves as menus, adverts, sidebars or
comments, are in doubt: they are left out as long as content stands outside
of them.  Where hardly any does, the one that holds most of it is a wrapper
of the page, and only the parts inside it stay in doubt.
"""

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejado.llm.common import with_library

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_CONTENT = frozenset("aside button canvas datalist dialog footer head iframe menu nav noscript object "
                        "script select style svg template textarea title".split())
# Words in a class, id or role that name a part outside the article.
NAMED_PARTS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
                        "complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar "
                        "navigation newsletter notice pagination popup promo related respond share sharing sidebar "
                        "signup social sponsor sponsored subscribe toolbar widget".split())
WORD_BREAK = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
MAIN = ("article", "main")
# Elements that hold one piece of a text and never all of it.
PIECES = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
STRAY = INLINE | {"p", "li"}
# Content outside of the parts in doubt, as a share of all, from which they are left out.
ENOUGH_OUTSIDE = 0.05
WINDOW = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class PageLines(HTMLParser):
    """Lines of a page as ``(text, tags, element)``, with elements numbered in page order.

    ``names`` and ``parents`` give each element's tag and the element around it, ``article_of`` the
    outermost article or main part that holds it, and ``doubt_of`` the
    innermost part in doubt, itself included (0: none).  Element 0 is the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # name, number, left out
        self.parents, self.article_of, self.doubt_of, self.names = [0], [0], [0], [""]
        self.lines: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][1]))
            self.tags = 0
        self.text = []

    def is_left_out(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in ("html", "body", *MAIN):
            return False
        if tag in NOT_CONTENT or tag == "header" and not self.article_of[self.open[-1][1]]:
            return True
        return ("hidden" in attributes or (attributes.get("aria-hidden") or "").lower() == "true"
                or re.search(r"display\s*:\s*none", attributes.get("style") or "", re.I) is not None)

    @staticmethod
    def is_in_doubt(tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in ("html", "body", *MAIN):
            return False
        names = " ".join(attributes.get(a) or "" for a in ("class", "id", "role"))
        return tag == "form" or not NAMED_PARTS.isdisjoint(w.lower() for w in WORD_BREAK.split(names))

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
            self.tags = 0
        self.tags += 1
        if tag in EMPTY:
            return
        if tag in ("p", "li") and self.open[-1][0] == tag:
            self.open.pop()  # a new one ends the last
        _, parent, outer_left_out = self.open[-1]
        attributes = dict(attrs)
        in_doubt = self.is_in_doubt(tag, attributes)
        left_out = outer_left_out or self.is_left_out(tag, attributes) or in_doubt and tag in INLINE
        if tag in INLINE and left_out == outer_left_out:
            return
        number = len(self.parents)
        self.parents.append(parent)
        self.names.append(tag)
        self.article_of.append(self.article_of[parent] or (number if tag in MAIN else 0))
        self.doubt_of.append(number if in_doubt else self.doubt_of[parent])
        self.open.append((tag, number, left_out))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if tag in STRAY and self.open[at][0] not in STRAY:
                break  # a stray end tag doesn't close what holds it

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.text.append(data)


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the cluster of high smoothed (logarithmic) ratios."""
    weights = np.convolve(np.ones(len(ratios)), WINDOW)[2:-2]
    smooth = np.convolve(ratios, WINDOW)[2:-2] / weights
    threshold = smooth.mean()
    for _ in range(20):  # move the threshold to the middle of the two clusters' means
        low, high = smooth[smooth < threshold], smooth[smooth >= threshold]
        middle = (low.mean() + high.mean()) / 2 if len(low) and len(high) else threshold
        if middle == threshold:
            break
        threshold = middle
    return smooth >= threshold


def _ratios(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Text-to-tag ratio of each line."""
    return np.array([len(text) / max(1, tags) for text, tags, _ in lines])


def _certain_lines(page: PageLines) -> list[tuple[str, int, int]]:
    """Lines outside of the parts in doubt, but for those that wrap nearly all content."""
    weight = np.zeros(len(page.parents))  # characters of content by the innermost part in doubt
    for (text, _, element), hit in zip(page.lines, content_lines(np.log1p(_ratios(page.lines)))):
        weight[page.doubt_of[element]] += len(text) * hit
    held = weight.copy()  # the same with the parts inside
    for part in range(len(held) - 1, 0, -1):
        if held[part]:
            held[page.doubt_of[page.parents[part]]] += held[part]
    certain = {0}
    if any(page.article_of[element] and not page.doubt_of[element] for _, _, element in page.lines):
        weight[0] = np.inf  # an article in plain view needs no more, however short it is
    enough = ENOUGH_OUTSIDE * weight.sum()
    while sum(weight[part] for part in certain) < enough:
        inner = [part for part in np.flatnonzero(held) if part not in certain and page.doubt_of[page.parents[part]] in certain]
        certain.add(max(inner, key=held.__getitem__))
    return [line for line in page.lines if page.doubt_of[line[2]] in certain]


def main_text(html: str | None) -> str:
    """Main text of a page; white space within a line and between lines is one space.  Empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = _certain_lines(page) if page.lines else []
    if not lines:
        return ""
    ratios = _ratios(lines)
    chosen = content_lines(np.log1p(ratios))
    articles = {page.article_of[element] for (_, _, element), hit in zip(lines, chosen) if hit} - {0}
    if articles:
        return " ".join(text for text, _, element in lines if page.article_of[element] in articles)
    # Otherwise the innermost element that holds nearly all of the region, each line counted by its ratio.
    weight = np.zeros(len(page.parents))
    np.add.at(weight, [element for _, _, element in lines], ratios * chosen)
    for element in range(len(weight) - 1, 0, -1):
        weight[page.parents[element]] += weight[element]
    region = int(np.flatnonzero(weight >= 0.9 * weight[0])[-1])
    while page.names[region] in PIECES or page.names[region] in INLINE:
        region = page.parents[region]
    inside = np.zeros(len(weight), bool)
    inside[region] = True
    for element in range(region + 1, len(weight)):
        inside[element] = inside[page.parents[element]]
    return " ".join(text for text, _, element in lines if inside[element])


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``row`` (the columns of ``pages`` but the HTML) and ``text``, the main text of each page.

    Null and empty pages give an empty text.  Repeated rows give equal rows;
    an empty table gives an empty one.
    """
    with_library(pages.sparkSession)

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    others = [pages[c] for c in pages.columns if c != html]
    return pages.select(F.struct(*others).alias("row"), F.pandas_udf(extract, "string")(pages[html]).alias("text"))
