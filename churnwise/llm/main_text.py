"""Main text of web pages by the distribution of text over lines.

Markup is stripped to one line per block element. Text lengths summed over a sliding window
of lines surge where the article begins and dive where it ends. That locates the article: the
<article> or <main> element around both or, without one, the largest element around them that
holds no menu, header or footer of the page. All its text is kept. Elements that by name or
by class are menus, headers, footers, adverts, forms, scripts or comments have no lines,
unless they hold the article itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.workers import ship_package

WINDOW = 3
#: Share of the highest window sum at which text surges or dives.
SURGE = 0.2

#: A quote delimits a value only right after the equals sign.
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>")
ATTRIBUTE = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
CONTAINERS = set("article main section div header footer nav aside form ul ol dl table td th body blockquote figure menu dialog head select button".split())
SIDE_ELEMENTS = set("nav footer aside form menu dialog head select button".split())
#: Words in a class, id or role that mark what is not the article.
SIDE_WORDS = set(
    "nav navbar navigation menu sidebar aside footer ad ads advert advertisement adverts banner cookie cookies consent"
    " notice alert popup modal newsletter subscribe promo sponsored share sharing social related recommended"
    " breadcrumb breadcrumbs comment comments respond replies discussion login search complementary contentinfo".split()
)
HEADER_WORDS = {"header", "masthead", "topbar"}
#: Inside an article other ids are anchors of its sections.
COMMENT_IDS = {"comments", "respond"}
#: Share of the page's text outside links beyond which an element is no side element after all:
#: if its name says so as a whole ("cookie-notice"), and if only a part does ("with-sidebar").
MOST_BY_NAME, MOST_BY_PART = 0.9, 0.5


class Element(NamedTuple):
    name: str
    parent: int
    attributes: str


def side_limit(element: Element, in_article: bool) -> float:
    """Share of the page's text up to which the element is beside the article; 0 if it is not."""
    if element.name in SIDE_ELEMENTS or element.name == "header" and not in_article:
        return MOST_BY_PART if element.name == "form" else 1.0
    if element.name in ("", "article", "main", "body"):
        return 0.0
    side_words = SIDE_WORDS if in_article else SIDE_WORDS | HEADER_WORDS
    limit = 0.0
    for kind, *values in ATTRIBUTE.findall(element.attributes):
        for name in "".join(values).lower().split():
            words = set(re.findall("[a-z]+", name))
            if in_article and kind.lower() == "id" and name not in COMMENT_IDS:
                continue
            if words and words <= side_words:
                return MOST_BY_NAME
            if words & side_words and not in_article:
                limit = MOST_BY_PART
    return limit


def side_elements(elements: list[Element], lines: list[tuple[int, str, int]]) -> list[bool]:
    """For each element, whether it is beside the article or inside an element that is."""
    sizes = [0] * len(elements)
    for holder, _, size in lines:
        sizes[holder] += size
    own_sizes = sizes.copy()
    has_article = [e.name == "article" for e in elements]
    for i in range(len(elements) - 1, 0, -1):  # parents come before their children
        sizes[elements[i].parent] += sizes[i]
        has_article[elements[i].parent] |= has_article[i]
    in_article, side, inside = [False], [False], [False]
    for i, element in enumerate(elements[1:], 1):
        limit = side_limit(element, in_article[element.parent])
        side.append(limit > 0 and sizes[i] <= limit * sizes[0])
        inside.append(side[i] or inside[element.parent])
        in_article.append(in_article[element.parent] or element.name == "article" or element.name == "main" and not has_article[i])
    outside = sum(size for size, hidden in zip(own_sizes, inside, strict=True) if not hidden)
    for name in ("main", "article"):
        found = [i for i, e in enumerate(elements) if e.name == name]
        # Teasers and comments can be articles too: the article is the only one, or outweighs the rest.
        if found and all(inside[i] for i in found):
            at = max(found, key=lambda i: sizes[i])
            if len(found) == 1 or sizes[at] > outside:
                while at:
                    side[at], at = False, elements[at].parent
    for i, element in enumerate(elements[1:], 1):
        inside[i] = side[i] or inside[element.parent]
    return inside


def lines_of(page: str) -> tuple[list[Element], list[tuple[int, str, int]]]:
    """The containers of a page, and its blocks outside side elements.

    A block is the number of its container, its text, and the length of that outside links.
    """
    lines: list[tuple[int, str, int]] = []
    elements = [Element("", 0, "")]
    stack = [0]  # numbers of the open elements
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((stack[-1], text, max(len(text) - linked, 0)))
        parts.clear()
        linked = 0

    last_end = page.rfind(">")
    while at < len(page):
        opened = page.find("<", at, last_end + 1)  # after the last ">" no tag can end
        text = page[at : opened if opened >= 0 else len(page)]
        if text:
            parts.append(text)
            linked += len(text) * in_link
        if opened < 0:
            break
        if page.startswith("<!--", opened):
            end = page.find("-->", opened + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        if page[opened + 1 : opened + 2] in ("!", "?"):
            end = page.find(">", opened)
            at = end + 1 if end >= 0 else len(page)
            continue
        tag = TAG.match(page, opened)
        if not tag:  # a bare "<" is text
            parts.append("<")
            at = opened + 1
            continue
        at, closing, name = tag.end(), tag[1], tag[2].lower()
        if name in RAW and not closing:
            end = re.compile(f"</{name}\\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "a":
            in_link = not closing
        if name in INLINE:
            continue
        if name not in CONTAINERS:
            end_line()
            continue
        end_line()
        if closing:
            places = [i for i, x in enumerate(stack) if elements[x].name == name]
            if places:
                del stack[places[-1] :]
        elif not tag[3].endswith("/"):
            elements.append(Element(name, stack[-1], tag[3]))
            stack.append(len(elements) - 1)
    end_line()
    side = side_elements(elements, lines)
    return elements, [line for line in lines if not side[line[0]]]


def path_to(elements: list[Element], at: int) -> list[int]:
    """The element and all around it, outermost first."""
    path = [at]
    while at:
        at = elements[at].parent
        path.append(at)
    return path[::-1]


def article_element(elements: list[Element], lines: list[tuple[int, str, int]], first: int, last: int) -> int:
    """The element that holds the whole article, of which lines `first` to `last` are a part."""
    path = path_to(elements, lines[first][0])
    for holder in {holder for holder, _, _ in lines[first : last + 1]}:
        path = [a for a, b in zip(path, path_to(elements, holder), strict=False) if a == b]
    for name in ("article", "main"):
        for at in path:
            if elements[at].name == name:
                return at
    framed = {0}  # elements that hold a menu, header or footer of the page; the article may have its own between
    heads = [e.parent for e in elements if e.name in ("nav", "header")]
    feet = [e.parent for e in elements if e.name in ("nav", "footer")]
    for holder in heads[:1] + feet[-1:]:
        framed.update(path_to(elements, holder))
    for i in range(len(lines) - WINDOW + 1):  # lines of links in a row are a menu
        if not any(size for _, _, size in lines[i : i + WINDOW]):
            framed.update(path_to(elements, elements[lines[i][0]].parent))
    return next((at for at in path if at not in framed), path[-1])


def main_text(page: str) -> str:
    elements, lines = lines_of(page)
    sums = [sum(n for _, _, n in lines[i : i + WINDOW]) for i in range(len(lines))]
    if not sums:
        return ""
    dense = [i for i, s in enumerate(sums) if s >= SURGE * max(sums)]
    peak = sums.index(max(sums))
    first = last = peak
    for i in reversed([i for i in dense if i < peak]):  # back to the surge, over gaps within a window
        if first - i > WINDOW:
            break
        first = i
    for i in (i for i in dense if i > peak):
        if i - last > WINDOW:
            break
        last = i
    last = min(last + WINDOW - 1, len(lines) - 1)
    # A window may reach beyond the article; one of its lines has a third of its text at least.
    while first < last and lines[first][2] * WINDOW < SURGE * max(sums):
        first += 1
    while first < last and lines[last][2] * WINDOW < SURGE * max(sums):
        last -= 1
    article = article_element(elements, lines, first, last)
    inside = [i == article for i in range(len(elements))]
    for i, element in enumerate(elements[1:], 1):
        inside[i] |= inside[element.parent]
    return " ".join(text for holder, text, _ in lines if inside[holder])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page, blocks joined by one space.

    Returns one row per input row: the id, the url and `text`. A null or empty page, and one
    without text outside its side elements, has the empty text.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), F.coalesce(pages[html_col], F.lit("")).alias("html"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), texts], ["id", "url", "text"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    found = rows.mapInArrow(run, f"id {types['id']}, url {types['url']}, text string")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
