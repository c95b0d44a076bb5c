"""Main text of web pages by shallow features of their text blocks.

A page becomes a flat list of text blocks. Each has its word count and link density, those of the
blocks before and after it, and two facts on where it lies: how far the part around it is page
furniture, and whether it is the article. A small decision tree, grown from a
table of labelled blocks, tells text from furniture.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from washbay.llm.common import plain_columns, text_slices

#: What holds no markup of its own. Without an end tag it runs to the end of the page, but a title only to that of the head.
_RAW = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|iframe|textarea)\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"|<title\b[^>]*(?:>|\Z).*?(?:</title\s*>|(?=</head\b|<body\b)|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
#: Tags of elements whose content isn't text of the page.
_HIDDEN = re.compile(r"""<(/?)(noscript|template|svg|select|button)\b(?:(?:[^<>"']|"[^"]*"|'[^']*')*+|[^<>]*+)>""", re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][\w:-]*)([^<>]*+)>""")
_ANCHOR = re.compile(r"<(/?)a(?=[\s/>])", re.I)
_HREF = re.compile(r"(?<![\w-])href\s*=", re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold parts of a page and so may say what a part is.
_PARTS = frozenset("article aside details dialog div dl fieldset footer form header li main menu nav ol section table ul".split())
_FURNITURE_TAGS = frozenset("aside dialog footer menu nav".split())
#: Words in class, id or role that name page furniture, and those that name the article.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?(?:area|form|list|section)?|consent|cookies?(?:banner|bar|consent|notice)?|disqus"
    r"|(?:page|site|top)?header|(?:page|site)?footer|gdpr|login|masthead|(?:main|site|top)?menu|modal|nav\w*"
    r"|newsletter|notice|notification|outbrain|pager|pagination|popup|promo\w*|related|replies|respond|search|share|sharing"
    r"|(?:left|main|page|right|site)?sidebar(?:left|right)?|signup"
    r"|social|sponsor\w*|subscribe|taboola|tags|toolbar|widget|alert|complementary|contentinfo)(?=$|[\s_-])",
    re.I,
)
#: Names that only tell what a part has beside it or that hold an article's title, and those that stand around furniture and whole pages alike.
_STATE = re.compile(r"(?:^|[_-])(?:has|no|with|without)[_-]|(?:article|entry|post|story)[_-]header", re.I)
_WRAPPER = re.compile(r"(?:^|[_-])widget|sidebar.*[_-](?:layout|page|wrap)|(?:content|layout)[_-](?:.*[_-])?sidebar", re.I)
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
_ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags."""

    text: str
    words: int
    link_density: float
    furniture: float
    article: bool


def _named_furniture(names: str) -> float:
    """1 if one of the names is that of furniture, 0.5 if one may be, else 0."""
    found = 0.0
    if _FURNITURE.search(names):
        for name in names.split():
            if _FURNITURE.search(name) and not _STATE.search(name):
                if not _WRAPPER.search(name):
                    return 1.0
                found = 0.5
    return found


def _kind(name: str, attributes: str, furniture: float, article: bool) -> tuple[float, bool]:
    """How far a page part is furniture (0, 0.5 or 1), and whether it is the article, given the same of the part around it.

    Widgets may hold anything, and so may forms but for those inside an article: both are 0.5. An article or main part inside furniture
    is no furniture for sure: main never is, and an article there may be a teaser as well as the page's own.
    """
    names = _HUMP.sub("-", " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))) if attributes else ""
    boxed = name in _FURNITURE_TAGS or name == "header" and not article or name == "form" and article
    own = 1.0 if boxed else _named_furniture(names)
    if own == 1:
        return 1.0, False
    if name == "main":
        return 0.0, True
    if name == "article":
        return (0.5 if furniture == 1 else 0.0), True
    if own or name == "form":
        return max(furniture, 0.5), article
    if furniture < 1 and names and _ARTICLE.search(names):
        return 0.0, True
    return furniture, article


def _visible(html: str) -> str:
    """``html`` without comments, scripts and other elements that show no text of the page.

    An element that is never closed loses only its tag, and a self-closed svg is empty.
    """
    html = _RAW.sub(" ", html)
    starts: dict[str, list[int]] = {}
    hidden: list[tuple[int, int]] = []
    for tag in _HIDDEN.finditer(html):
        name = tag[2].lower()
        if not tag[1]:
            if name != "svg" or not tag[0].endswith("/>"):
                starts.setdefault(name, []).append(tag.start())
        elif starts.get(name):
            hidden.append((starts[name].pop(), tag.end()))
    pieces, at = [], 0
    for start, end in sorted(hidden):
        if start >= at:
            pieces.append(html[at:start])
        at = max(at, end)
    return " ".join([*pieces, html[at:]])


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space made single.

    Only anchors with a target are links. One that has no end tag before the next anchor ends with its block.
    """
    html = _visible(html)
    anchors = list(_ANCHOR.finditer(html))
    ended = {a.start() for a, b in pairwise(anchors) if b[1]}
    blocks: list[Block] = []
    parts: list[tuple[str, float, bool]] = []  # open page parts: name, furniture, article
    depth: Counter[str] = Counter()  # open parts by name
    pieces: list[str] = []
    linked: list[str] = []
    in_link, loose, at = False, False, 0

    def close() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            words = text.count(" ") + 1
            of_links = len(unescape(" ".join(linked)).split())
            _, furniture, article = parts[-1] if parts else ("", 0.0, False)
            blocks.append(Block(text, words, min(1.0, of_links / words), furniture, article))
        pieces.clear()
        linked.clear()

    def add(piece: str) -> None:
        if piece:
            pieces.append(piece)
            if in_link:
                linked.append(piece)

    for tag in _TAG.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
        name = name.lower()
        if name == "a":
            in_link, loose = not closing and _HREF.search(attributes) is not None, tag.start() not in ended
        elif name == "br":
            pieces.append(" ")
        elif name in _BLOCKS:
            close()
            in_link = in_link and not loose
            if name not in _PARTS:
                continue
            if closing or name == "li" and parts and parts[-1][0] == "li":  # the next item ends the one before
                while depth[name]:
                    ended_part = parts.pop()[0]
                    depth[ended_part] -= 1
                    if ended_part == name:
                        break
            if closing:
                continue
            if not attributes.endswith("/"):
                _, furniture, article = parts[-1] if parts else ("", 0.0, False)
                parts.append((name, *_kind(name, attributes, furniture, article)))
                depth[name] += 1
    add(html[at:])
    close()
    return blocks


def features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    """Per block: words and link density of itself, of the one before and the one after; furniture; article."""
    shape = [(0, 0.0), *((b.words, b.link_density) for b in blocks), (0, 0.0)]
    return [
        (*shape[i + 1], *shape[i], *shape[i + 2], float(b.furniture), float(b.article)) for i, b in enumerate(blocks)
    ]


#: Labelled blocks, written by hand after common page layouts. Columns: words, link density, the same of the
#: block before, the same of the block after, furniture (0.5: perhaps), article; 1 for main text.
LABELLED = [
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 14, 0.0, 1, 0, 0),
    (9, 0.0, 1, 1.0, 8, 0.0, 1, 0, 0), (30, 0.0, 6, 0.2, 12, 0.0, 1, 0, 0), (55, 0.0, 48, 0.0, 60, 0.0, 1, 0, 0),
    (80, 0.02, 70, 0.0, 3, 1.0, 1, 0, 0), (6, 0.2, 90, 0.0, 0, 0.0, 1, 0, 0), (12, 0.0, 40, 0.0, 35, 0.0, 1, 0, 0),
    (38, 0.0, 3, 0.0, 44, 0.0, 1, 0, 0), (150, 0.0, 5, 0.0, 2, 0.0, 1, 0, 0), (64, 0.1, 150, 0.0, 80, 0.0, 1, 0, 0),
    (22, 0.0, 20, 0.0, 24, 0.0, 1, 0, 0), (47, 0.0, 200, 0.0, 10, 0.0, 1, 0, 0), (16, 0.0, 75, 0.0, 120, 0.0, 1, 0, 0),
    (110, 0.0, 65, 0.0, 70, 0.0, 1, 0, 0), (33, 0.0, 9, 0.0, 26, 0.0, 1, 0, 0), (5, 0.0, 60, 0.0, 45, 0.0, 1, 0, 0),
    (8, 0.0, 9, 0.0, 60, 0.0, 0, 1, 1), (1, 0.0, 50, 0.0, 40, 0.0, 0, 1, 1), (2, 0.0, 3, 0.0, 2, 0.0, 0, 1, 1),
    (70, 0.0, 8, 0.0, 90, 0.0, 0, 1, 1), (45, 0.1, 70, 0.0, 30, 0.0, 0, 1, 1), (200, 0.01, 1, 0.0, 4, 0.2, 0, 1, 1),
    (5, 0.4, 60, 0.0, 80, 0.0, 0, 1, 1), (3, 0.0, 90, 0.0, 7, 0.1, 0, 1, 1), (1, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1),
    (6, 0.0, 1, 1.0, 12, 0.0, 0, 1, 1), (14, 0.5, 4, 0.0, 1, 1.0, 0, 1, 1), (4, 0.0, 15, 0.0, 3, 1.0, 0, 1, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 4, 1.0, 0, 0, 0), (2, 0.0, 1, 1.0, 3, 1.0, 0, 0, 0),
    (5, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0), (7, 0.3, 40, 0.0, 0, 0.0, 0, 0, 0), (4, 0.0, 6, 0.0, 5, 0.5, 0, 0, 0),
    (10, 0.7, 12, 0.6, 9, 0.8, 0, 0, 0), (25, 0.8, 4, 1.0, 18, 0.7, 0, 0, 0), (6, 0.0, 2, 1.0, 5, 0.0, 0, 0, 0),
    (50, 0.9, 60, 0.0, 40, 0.9, 0, 0, 0), (9, 0.8, 50, 0.0, 70, 0.0, 0, 0, 0), (13, 0.0, 4, 1.0, 2, 1.0, 0, 0, 0),
    (40, 0.0, 6, 0.0, 55, 0.0, 0, 0, 1), (60, 0.05, 50, 0.0, 45, 0.0, 0, 0, 1), (120, 0.0, 2, 1.0, 3, 1.0, 0, 0, 1),
    (28, 0.0, 30, 0.0, 33, 0.0, 0, 0, 1), (9, 0.0, 50, 0.0, 64, 0.0, 0, 0, 1), (3, 0.0, 70, 0.0, 42, 0.0, 0, 0, 1),
    (20, 0.1, 80, 0.0, 90, 0.0, 0, 0, 1), (18, 0.0, 16, 0.0, 21, 0.0, 0, 0, 1), (35, 0.2, 20, 0.0, 4, 1.0, 0, 0, 1),
    (75, 0.0, 5, 1.0, 8, 0.0, 0, 0, 1), (6, 0.0, 35, 0.0, 48, 0.0, 0, 0, 1), (26, 0.0, 60, 0.0, 3, 0.5, 0, 0, 1),
    # Inside a form or widget, which may hold a search box or the whole page.
    (60, 0.0, 5, 0.0, 70, 0.0, 0.5, 0, 1), (45, 0.05, 60, 0.0, 50, 0.0, 0.5, 0, 1), (110, 0.0, 3, 1.0, 2, 1.0, 0.5, 0, 1),
    (6, 0.0, 50, 0.0, 65, 0.0, 0.5, 0, 1), (30, 0.0, 40, 0.0, 4, 1.0, 0.5, 0, 1), (150, 0.0, 0, 0.0, 0, 0.0, 0.5, 0, 1),
    (2, 0.0, 1, 1.0, 3, 1.0, 0.5, 0, 0), (4, 0.0, 3, 0.0, 2, 0.0, 0.5, 0, 0), (1, 1.0, 2, 1.0, 1, 1.0, 0.5, 0, 0),
    (7, 0.9, 60, 0.0, 5, 1.0, 0.5, 0, 0), (30, 0.9, 5, 1.0, 25, 0.8, 0.5, 0, 0), (12, 0.0, 4, 0.0, 1, 0.0, 0.5, 0, 0),
    # An article inside furniture, or a widget inside an article.
    (60, 0.0, 5, 0.0, 70, 0.0, 0.5, 1, 1), (90, 0.02, 60, 0.0, 6, 0.0, 0.5, 1, 1), (45, 0.1, 4, 1.0, 3, 1.0, 0.5, 1, 1),
    (5, 0.0, 0, 0.0, 60, 0.0, 0.5, 1, 1), (4, 0.0, 2, 1.0, 80, 0.0, 0.5, 1, 1), (6, 0.0, 70, 0.0, 45, 0.0, 0.5, 1, 1),
    (6, 1.0, 2, 0.0, 18, 0.0, 0.5, 1, 0), (18, 0.0, 6, 1.0, 7, 1.0, 0.5, 1, 0), (2, 0.0, 3, 0.0, 1, 0.0, 0.5, 1, 0),
    (5, 1.0, 16, 0.0, 20, 0.0, 0.5, 1, 0), (15, 0.0, 5, 1.0, 3, 0.0, 0.5, 1, 0), (3, 1.0, 50, 0.0, 4, 1.0, 0.5, 1, 0),
    (9, 0.0, 2, 0.0, 0, 0.0, 0.5, 1, 0), (10, 0.0, 40, 0.0, 0, 0.0, 0.5, 1, 0), (7, 0.0, 12, 0.0, 3, 0.0, 0.5, 1, 0),
]


def _gini(rows: Sequence[tuple]) -> float:
    share = sum(r[-1] for r in rows) / len(rows)
    return len(rows) * 2 * share * (1 - share)


def grow_tree(rows: Sequence[tuple], depth: int = 6):
    """A decision tree over ``rows`` (features, then label): (feature, threshold, below, above), or a label."""
    if not depth or len({r[-1] for r in rows}) == 1:
        return round(sum(r[-1] for r in rows) / len(rows))
    splits = []
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            threshold = (low + high) / 2
            below, above = [r for r in rows if r[feature] <= threshold], [r for r in rows if r[feature] > threshold]
            splits.append((_gini(below) + _gini(above), feature, threshold, below, above))
    if not splits:
        return round(sum(r[-1] for r in rows) / len(rows))
    _, feature, threshold, below, above = min(splits, key=lambda s: s[:3])
    return feature, threshold, grow_tree(below, depth - 1), grow_tree(above, depth - 1)


@cache
def block_tree():
    """The tree grown from the labelled blocks."""
    return grow_tree(LABELLED)


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order with an empty line between; empty if there is none."""
    blocks, kept = text_blocks(html or ""), []
    for block, row in zip(blocks, features(blocks)):
        node = block_tree()
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) per row of ``pages`` (page_id, url, html; other columns are ignored).

    NULL or empty html, and pages without main text, give an empty text. Repeated rows are kept, and
    an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "html"):
            texts = pa.array([main_text(h) for h in rows.column("html").to_pylist()], pa.string())
            yield pa.record_batch([rows.column("page_id"), rows.column("url"), texts], names=["page_id", "url", "text"])

    source = plain_columns(pages, page_id="page_id", url="url", html="html")
    return source.mapInArrow(run, "page_id long, url string, text string")
