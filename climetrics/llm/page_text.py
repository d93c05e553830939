"""The main text of web pages by minimum-cut labelling.

A page is cut into text blocks.  What surrounds a block in the page, and the
block's own text, give a cost for calling it content and one for calling it
boilerplate.  Blocks that stand next to each other or under the same element are
tied together.  A minimum cut of this network gives the labels with the lowest
total cost.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.llm.flow import Network

# A comment, a declaration, or a tag with quoted attributes; then tags with an open quote.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Elements whose content is never text of the page.
UNSEEN = frozenset("script style noscript template title svg math iframe object canvas video audio textarea select datalist".split())
_RAW = frozenset("script style noscript template title iframe textarea svg math select".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
# Nothing stands inside these.  A head ends at the first text or element that can't be
# in one, with or without its end tag, and all text that can is in unseen elements.
_VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
# An element that starts ends an open one of these, up to the element that holds them.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = frozenset("ul ol dl table article section div body main aside nav".split())

# Log-odds that a block inside such an element is main text.
ELEMENTS = {
    "article": 3.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "menu": -9.0, "dialog": -9.0, "form": -6.0,
    "header": -6.0, "button": -9.0, "fieldset": -6.0, "address": -2.0, "h1": 2.0, "h2": 1.0, "h3": 1.0, "p": 1.0, "pre": 1.0, "blockquote": 1.0,
}
ROLES = {"main": 3.0, "article": 3.0} | dict.fromkeys(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split(), -9.0
)
NAMES = {"article": 2.0, "content": 1.0, "story": 1.0, "entry": 1.0, "post": 1.0} | dict.fromkeys(
    (
        "nav navbar navigation menu sidebar footer masthead topbar breadcrumb breadcrumbs ad ads advert adverts advertisement "
        "advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notification alert comment comments "
        "disqus reply replies respond responses reactions discussion share sharing social related recommended recommendations trending login signup signin subscribe "
        "subscription newsletter popup modal overlay widget pagination pager copyright disclaimer toolbar search"
    ).split(),
    -9.0,
)
# Words that say nothing about a name's meaning, as in "comment-list" or "ad-slot".
_PLAIN = frozenset(
    "area article author bar block body bottom box button buttons card col column container content entry form group header holder icon icons "
    "inner item items left link links list main module outer page panel post right row section site slot story strip text thread title top unit wrap wrapper zone".split()
)
# What stands under a reader's comment.
_REPLY = frozenset("reply respond report like flag quote permalink share antworten melden répondre signaler responder denunciar".split())
_UNIT = 100
_AGAINST = -9.0


@dataclass
class Block:
    """A run of text between block elements."""

    text: str
    parent: int
    above: int
    odds: float
    linked: int = 0


@dataclass
class Element:
    """A block element and the range of text blocks inside it."""

    outer: int
    tag: str
    attributes: str
    first: int
    end: int = 0
    # What its names say against its text, and whether they may mean something else.
    against: float = 0.0
    doubtful: bool = False


def _name_odds(value: str) -> tuple[float, float, bool]:
    """What the names in a class or id say for the text, against it, and whether the latter is doubtful.

    A name such as "comment-list" is plain; "share-price" may be about something else.
    """
    best, worst, doubtful = 0.0, 0.0, True
    for name in value.split():
        words = [word.lower() for word in _NAME.findall(name)]
        odds = [NAMES.get(word, 0.0) for word in words]
        best, worst = max([best, *odds]), min([worst, *odds])
        if min(odds, default=0.0) < 0 and all(word in NAMES or word in _PLAIN for word in words):
            doubtful = False
    return (0.0 if worst < 0 else best), worst, doubtful and worst < 0


@lru_cache
def _raw_end(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE)


@lru_cache(maxsize=20_000)
def _element_odds(tag: str, attributes: str) -> tuple[float, float, bool, bool]:
    """What an element says about the text inside it, what its names say against it, whether those are doubtful, and whether it is hidden."""
    odds, against, doubtful, hidden = ELEMENTS.get(tag, 0.0), 0.0, True, False
    if attributes.strip(" /"):
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name in ("class", "id"):
                if tag not in ("body", "html", "article", "main"):
                    best, worst, unsure = _name_odds(value)
                    odds, against = odds + best, against + worst
                    doubtful = doubtful and (unsure or not worst)
            elif name == "role":
                odds += ROLES.get(value.lower(), 0.0)
            elif name == "hidden" or name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.IGNORECASE):
                hidden = True
    return odds, against, doubtful and against < 0, hidden


def _own_odds(text: str, linked: int, in_article: bool) -> float:
    """What a block's text says: long sentences are content, links are not, unless an article lists them."""
    share = min(1.0, linked / max(1, len(text)))
    return min(2.0, len(text) / 80) + (0.5 if text[-1] in ".!?…:\"”»" else -0.5) - (2.0 if in_article else 4.0) * share


def _shift(blocks: list[Block], changes: list[tuple[Element, float]]) -> None:
    """Adds to the log-odds of all blocks inside the given elements."""
    steps = [0.0] * (len(blocks) + 1)
    for element, odds in changes:
        steps[element.first] += odds
        steps[element.end] -= odds
    for block, odds in zip(blocks, accumulate(steps)):
        block.odds += odds


def _reader_comments(blocks: list[Block], elements: list[Element]) -> list[Element]:
    """Elements that repeat side by side, alike in tag and attributes but for ids, with a link to reply in two or more."""
    marked: set[int] = set()
    for block in blocks:
        words = block.text.lower().split() if len(block.text) <= 60 else []
        if words and words[0] in _REPLY and all(word in _REPLY or not word.isalpha() for word in words):
            place = block.parent
            for _ in range(4):
                if place and elements[place].tag not in ("body", "main", "article"):
                    marked.add(place)
                    place = elements[place].outer

    def kind(element: Element) -> tuple[int, str, str]:
        names = ["".join(values) for name, *values in _ATTRIBUTE.findall(element.attributes) if name.lower() == "class"]
        return element.outer, element.tag, re.sub(r"\d+", "", " ".join(names))

    groups = Counter(kind(elements[place]) for place in marked)
    repeated = {group for group, n in groups.items() if n > 1}
    return [element for element in elements if repeated and kind(element) in repeated]


def _clear_holders(blocks: list[Block], elements: list[Element]) -> None:
    """Takes back what names say against elements that hold the page's main text.

    Layouts name outer elements after what stands beside the text, as in "has-sidebar".
    Such an element holds the main element, or an article longer than all content
    outside it, or most of the page's text with next to no content outside.  Comments
    can be most of a page too, but the text that they are about stands outside them.
    """
    lengths = [0, *accumulate(len(block.text) for block in blocks)]

    def size(element: Element) -> int:
        return lengths[element.end] - lengths[element.first]

    hearts = {tag: max((e for e in elements if e.tag == tag and size(e)), key=size, default=None) for tag in ("main", "article")}
    # Elements with more than half of the text stand inside each other.
    most = [element for element in elements[1:] if 2 * size(element) > lengths[-1]]
    for tag, heart in (*hearts.items(), ("", most[-1] if most else None)):
        if heart is None:
            continue
        around = [] if tag else [heart]
        while heart.outer:
            heart = elements[heart.outer]
            around.append(heart)
        # From the outermost element inwards; blocks that a step leaves outside are final.
        first, end, outside, lift = 0, len(blocks), 0, 0.0
        for element in reversed(around):
            for block in (*blocks[first : element.first], *blocks[element.end : end]):
                block.odds += lift
                outside += len(block.text) if block.odds > 0 else 0
            first, end = element.first, element.end
            enough = tag == "main" or (size(hearts["article"]) > outside if tag else size(element) > 10 * outside)
            if element.against and enough:
                lift -= element.against
                element.against = 0.0
        for block in blocks[first:end]:
            block.odds += lift


def _weigh_surroundings(blocks: list[Block], elements: list[Element], in_article: list[bool]) -> None:
    """Corrects the blocks' log-odds by what only the whole page shows."""
    linked = [0, *accumulate(block.linked for block in blocks)]
    lengths = [0, *accumulate(len(block.text) for block in blocks)]
    changes = []
    for place, element in enumerate(elements):
        # Inside an article a doubtful name counts only where most of the text is links.
        if element.doubtful and in_article[place] and 2 * (linked[element.end] - linked[element.first]) <= lengths[element.end] - lengths[element.first]:
            changes.append((element, -element.against))
            element.against = 0.0
    _shift(blocks, changes)
    if any(element.against for element in elements):
        _clear_holders(blocks, elements)
    _shift(blocks, [(element, _AGAINST) for element in _reader_comments(blocks, elements)])
    # What follows an article that is a good part of the page is seldom part of it.
    articles = [element for element in elements if element.tag == "article"]
    longest = max(articles, key=lambda e: lengths[e.end] - lengths[e.first], default=None)
    if longest and 5 * (lengths[longest.end] - lengths[longest.first]) >= lengths[-1]:
        for block in blocks[longest.end :]:
            if not in_article[block.parent]:
                block.odds -= 4.0


def page_blocks(html: str) -> list[Block]:
    """The visible text blocks of a page in order.  Missing end tags and cut-off pages are fine.

    The time taken grows in proportion to the page's length, however deep its elements are.
    """
    blocks: list[Block] = []
    elements = [Element(0, "", "", 0)]
    in_article = [False]
    # Open block elements: place in ``elements``, summed log-odds, whether unseen, depth of the nearest list, table or section.
    stack: list[tuple[int, float, bool, int]] = [(0, 1.0, False, 0)]
    # Depths at which each tag is open.
    depths: defaultdict[str, list[int]] = defaultdict(list)
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked, parts
        text = " ".join("".join(parts).split())
        if text:
            place, odds, _, _ = stack[-1]
            blocks.append(Block(text, place, elements[place].outer, odds + _own_odds(text, linked, in_article[place]), min(linked, len(text))))
        parts, linked = [], 0

    def read(start: int, end: int) -> None:
        nonlocal linked
        if end > start and not stack[-1][2]:
            text = html[start:end]
            parts.append(unescape(text) if "&" in text else text)
            linked += len(text) if in_link else 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = elements[stack.pop()[0]]
            element.end = len(blocks)
            depths[element.tag].pop()

    while match := _MARKUP.search(html, at):
        read(at, match.start())
        at = match.end()
        if not match["tag"]:
            continue
        tag, closes = match["tag"].lower(), match["close"]
        if tag in _RAW and not closes:
            ending = _raw_end(tag).search(html, at)
            at = ending.end() if ending else len(html)
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not closes
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        if closes:
            if depths[tag]:
                close(depths[tag][-1])
                in_link = False
            continue
        if tag in _VOID:
            continue
        if elements[stack[-1][0]].tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
            close(len(stack) - 1)
        holder = stack[-1][3]
        for ended in _ENDS.get(tag, ()):
            while depths[ended] and depths[ended][-1] > holder:
                close(depths[ended][-1])
        odds, against, doubtful, hidden = _element_odds(tag, match["attributes"])
        outer, outer_odds, unseen, holder = stack[-1]
        if tag == "header" and in_article[outer]:
            odds += 5.0
        depths[tag].append(len(stack))
        stack.append((len(elements), outer_odds + odds + against, unseen or hidden or tag in UNSEEN, len(stack) if tag in _HOLDS else holder))
        elements.append(Element(outer, tag, match["attributes"], len(blocks), 0, against, doubtful))
        in_article.append(in_article[outer] or tag == "article")
    read(at, len(html))
    flush()
    close(1)
    elements[0].end = len(blocks)
    _weigh_surroundings(blocks, elements, in_article)
    return blocks


def label_blocks(blocks: list[Block]) -> list[bool]:
    """Whether each block is main text, by a minimum cut.

    Blocks whose own cost outweighs all their ties have the same label in every
    minimum cut, so they are settled first; the rest go through a maximum flow.
    """
    odds = [round(block.odds * _UNIT) or 1 for block in blocks]
    ties: list[dict[int, int]] = [{} for _ in blocks]

    def tie(a: int, b: int, weight: float) -> None:
        ties[a][b] = ties[b][a] = ties[a].get(b, 0) + round(weight * _UNIT)

    seen: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if k:
            near = blocks[k - 1]
            tie(k - 1, k, 0.6 if near.above == block.above else 0.1)
        for element in {block.parent, block.above}:
            if element in seen and element:
                tie(seen[element], k, 0.4)
            seen[element] = k
    labels: dict[int, bool] = {}
    waiting = list(range(len(blocks)))
    while waiting:
        node = waiting.pop()
        if node in labels or abs(odds[node]) <= sum(ties[node].values()):
            continue
        labels[node] = odds[node] > 0
        for other, weight in ties[node].items():
            odds[other] += weight if labels[node] else -weight
            del ties[other][node]
            waiting.append(other)
        ties[node] = {}
    rest = [k for k in range(len(blocks)) if k not in labels]
    if rest:
        place = {k: n for n, k in enumerate(rest)}
        begin, end = len(rest), len(rest) + 1
        network = Network(end + 1)
        for k, n in place.items():
            if odds[k] > 0:
                network.add(begin, n, odds[k])
            else:
                network.add(n, end, -odds[k])
            for other, weight in ties[k].items():
                if other < k:
                    network.add(n, place[other], weight, weight)
        content = network.augment(begin, end)
        labels |= {k: n in content for k, n in place.items()}
    return [labels[k] for k in range(len(blocks))]


def main_text(html: str) -> str:
    """The main text of one page, its blocks joined by line feeds."""
    blocks = page_blocks(html)
    return "\n".join(block.text for block, content in zip(blocks, label_blocks(blocks)) if content)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            texts = pa.array([main_text(html.as_py() or "") for html in part.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of each page: ``page_id``, ``url`` and ``text``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Menus,
    headers, footers, sidebars, notices, adverts, forms and reader comments are left
    out, character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one line feed.  A null or empty page, or one
    without main text, gives an empty text.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string")
