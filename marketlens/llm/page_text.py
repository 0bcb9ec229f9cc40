"""Main text of web pages by the ratios of text to tag paths.

A page is a row of text blocks, each at the end of a path of block tags. For every path, text
length and punctuation per block are summed up; both ratios are smoothed over the page, so that a
short paragraph or headline among long ones gains and a lone link list loses, and fused into one
value. Paths above a share of the page's typical value are content, with all their blocks. A table
or list counts as one block, and all of the page's article element is content.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text_arrays import chunks

# A path counts as content from this share of the page's value, taken over all characters.
SHARE = 0.1
# Weights of the blocks up to two places away.
SMOOTH = np.array([0.1, 0.2, 0.4, 0.2, 0.1])

# Elements within a block of text; all others end it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style noscript template textarea title iframe noembed noframes xmp".split())
# Elements that are never part of the article.
APART = RAW | frozenset("nav footer aside menu dialog button select option svg canvas object audio video".split())
# Words of class, id and role that mark the same.
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies discussion disqus footer form menu modal nav navbar navigation newsletter notice "
    "notices popup promo promotion recommended related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget".split())
# Those of them that, on a paragraph or heading, rather name what it is about.
TOPICS = frozenset("alert banner discussion form menu notice related search social widget".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
# Those that mark what readers say.
TALK = frozenset("comment comments discussion disqus replies".split())
# The page's main or article element holds at least this share of the text outside discussions.
CENTRE = 0.1
LISTS = frozenset("table ul ol dl".split())
# What an opening tag ends, if it is open in the same container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table div section article main body".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
_LABEL = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_LAYOUT = re.compile(r"(?<![a-z])(?:no|has|with|without)[-_][^\s\"']*")
_PARTS = re.compile(r"[a-z]+")
_STOPS = re.compile(r"[.,;:!?…。，、؟।]")


@dataclass
class Element:
    """A block element: its place in the page, the words that mark it, and the text it holds."""

    tag: str
    parent: int  # number of the element around it, -1 for none
    path: str
    words: frozenset[str]
    size: int = 0


@dataclass
class Block:
    """A line of text, the number of the element that it stands in, and its characters in links."""

    element: int
    line: str
    linked: int


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """Elements and text blocks in page order, without those whose tag sets them apart."""
    elements: list[Element] = []
    found: list[Block] = []
    stack: list[tuple[str, int, bool]] = []  # open block elements: tag, number, and whether the tag sets them apart
    text: list[str] = []
    marked: list[str] = []  # open inline elements from the first one with marking words on
    at, linked, link, plain = 0, 0, False, False

    def end() -> None:
        """Close a block. One whose whole text stands in marked inline elements is dropped, such as a row of buttons."""
        nonlocal linked, plain
        line = " ".join(entities.unescape("".join(text)).split())
        if line and plain and not (stack and stack[-1][2]):
            found.append(Block(stack[-1][1] if stack else -1, line, linked))
        text.clear()
        marked.clear()
        linked, plain = 0, False

    def cut(depth: int) -> None:
        end()
        del stack[depth:]

    while match := _TOKEN.search(page, at):
        text.append(page[at:match.start()])
        linked += link * len(text[-1])
        plain = plain or not (marked or text[-1].isspace() or not text[-1])
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not closing and not match[3].endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif closing:
                if tag in marked:
                    del marked[len(marked) - 1 - marked[::-1].index(tag):]
            elif tag not in VOID and (marked or (match[3] and _marks(match[3]))):
                marked.append(tag)
            if tag == "a":
                link = not closing
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            cut(len(stack) if depth is None else depth)
            continue
        depth = len(stack)
        if stack and stack[-1][0] == "p":
            depth -= 1  # a block element ends an open paragraph
        for i in range(depth - 1, -1, -1):
            if stack[i][0] in CLOSES.get(tag, ()):
                depth = i
            elif stack[i][0] in CONTAINERS:
                break
        cut(depth)
        if tag in VOID:
            continue
        inside = any(name in ("article", "main") for name, _, _ in stack)
        apart = bool(stack and stack[-1][2]) or tag in APART or (tag == "header" and not inside)
        parent = stack[-1][1] if stack else -1
        stack.append((tag, len(elements), apart))
        words = _marks(match[3]) if match[3] and tag not in ("html", "body") else frozenset()
        if tag == "form":  # a form may also wrap the whole page
            words |= {"form"}
        elif tag in PARAGRAPHS:
            words -= TOPICS
        elements.append(Element(tag, parent, f"{elements[parent].path}/{tag}" if stack[1:] else tag, words))
    text.append(page[at:])
    plain = plain or bool(page[at:].strip() and not marked)
    end()
    for block in found:
        if block.element >= 0:
            elements[block.element].size += len(block.line)
    for element in reversed(elements):
        if element.parent >= 0:
            elements[element.parent].size += element.size
    return elements, found


def _marks(attributes: str) -> frozenset[str]:
    """Words of class, id and role that set an element apart; ``no-sidebar`` or ``has-ads`` describe a layout."""
    labels = _LABEL.findall(attributes)
    return APART_WORDS.intersection(part for label in labels for part in _PARTS.findall(_LAYOUT.sub("", label.lower())))


def _around(elements: list[Element], number: int) -> Iterator[int]:
    """The element and those around it, from the inside out."""
    while number >= 0:
        yield number
        number = elements[number].parent


def _centres(elements: list[Element], total: int) -> list[int]:
    """The main element and the article of the page, as far as it has them.

    Readers' comments and teasers of other pages are often article elements too: those in a
    discussion come last, and one with little of the remaining text is no centre.
    """
    talk: list[bool] = []
    for element in elements:
        talk.append(not TALK.isdisjoint(element.words) or (element.parent >= 0 and talk[element.parent]))
    said = sum(e.size for e, inner in zip(elements, talk, strict=True)
               if inner and (e.parent < 0 or not talk[e.parent]))
    centres = []
    for tag in ("main", "article"):
        of_tag = [k for k, e in enumerate(elements) if e.tag == tag and e.size]
        best = max(of_tag, key=lambda k: (not talk[k], elements[k].size), default=None)
        if best is not None and elements[best].size >= CENTRE * (total - said) and not (centres and talk[best]):
            centres.append(best)
    return centres


def _set_apart(elements: list[Element], found: list[Block], centres: list[int]) -> set[int]:
    """Elements that their words set apart.

    Words don't count on an element that is or holds a centre or, on a page without one, more text
    than is left outside such elements.
    """
    apart = {k for k, e in enumerate(elements) if e.words and e.size}
    if not apart:
        return apart
    holding = {k for centre in centres for k in _around(elements, centre)}
    apart -= holding
    if not centres:
        for number in sorted(apart, key=lambda k: (-elements[k].size, k)):
            if apart.isdisjoint(_around(elements, elements[number].parent)):
                left = sum(len(b.line) for b in found if apart.isdisjoint(_around(elements, b.element)))
                if elements[number].size <= left:
                    break  # nor do smaller ones hold more
                apart.remove(number)
    return apart


def _lists(elements: list[Element], found: list[Block]) -> dict[int, int]:
    """The outermost table or list around each element that is in one, if it reads as text.

    Tables with most of their text in inner tables lay out a page, and lists mostly of links lead
    to other pages.
    """
    inner = [0] * len(elements)
    for element in elements:
        if element.tag == "table":
            outer = next((k for k in _around(elements, element.parent) if elements[k].tag == "table"), None)
            if outer is not None:
                inner[outer] += element.size
    whole: dict[int, int] = {}
    for number, element in enumerate(elements):
        if element.parent in whole:
            whole[number] = whole[element.parent]
        elif element.tag in LISTS and 2 * inner[number] <= element.size:
            whole[number] = number
    linked: dict[int, int] = {}
    for block in found:
        if block.element in whole:
            linked[whole[block.element]] = linked.get(whole[block.element], 0) + block.linked
    return {k: top for k, top in whole.items() if 2 * linked.get(top, 0) <= elements[top].size}


def main_text(page: str | None) -> str:
    """The blocks of the page's article and those on content paths, one per line."""
    elements, found = parse(page or "")
    centres = _centres(elements, sum(len(b.line) for b in found))
    apart = _set_apart(elements, found, centres)
    if apart:
        found = [b for b in found if apart.isdisjoint(_around(elements, b.element))]
    if not found:
        return ""
    whole = _lists(elements, found)
    numbers: dict[str, int] = {}
    units: dict[tuple[bool, int], int] = {}  # a table or list is judged as one block
    unit = np.array([units.setdefault((b.element in whole, whole.get(b.element, k)), len(units)) for k, b in enumerate(found)])
    first = np.unique(unit, return_index=True)[1]
    tops = [whole.get(found[k].element, found[k].element) for k in first]
    path = np.array([numbers.setdefault(elements[top].path if top >= 0 else "", len(numbers)) for top in tops])
    size = np.bincount(unit, [len(b.line) for b in found])
    stops = np.bincount(unit, [len(_STOPS.findall(b.line)) for b in found])
    count = np.bincount(path)
    value = np.ones(len(units))
    for amount in (size, 1 + stops):
        ratio = (np.bincount(path, amount) / count)[path]
        ratio = np.convolve(np.pad(ratio, 2, mode="edge"), SMOOTH, "valid")
        value *= np.bincount(path, ratio)[path] / count[path]
    value = np.sqrt(value)
    keep = (value >= SHARE * (value * size).sum() / size.sum())[unit]
    centre = centres[-1] if centres else None
    return "\n".join(b.line for b, kept in zip(found, keep, strict=True)
                     if kept or (centre is not None and centre in _around(elements, b.element)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``html``).

    Null or empty HTML, and pages without content, give an empty text. Repeated rows stay; other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html") \
        .mapInArrow(run, "page_id long, url string, text string, n_chars long")
