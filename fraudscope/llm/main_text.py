"""Main text of web pages by a minimum cut.

A page is a row of text blocks. A classifier gives each block a score, and the score is what
it costs to label the block against it; two blocks that follow each other, or that follow
each other inside the same element, cost something when their labels differ. The cheapest
labelling of all blocks is a minimum cut between content and boilerplate, found by max-flow.
A short line amid an article is thus kept, and a chatty one amid a menu is not.

The classifier is a naive Bayes model of a block's shape. It learns from the pages
themselves: blocks in elements that name their role (article, nav, footer, ...) are the
labelled examples, and it carries over to pages that name nothing.

Names count on every element: a paragraph or list item named an advert is boilerplate, and so
is a named piece of a line, which is taken out of the line around it.

Some pages wrap everything in a form or in an element named for its sidebar. Such a name
says little about what the element holds: it only adds a cost that the cut can outweigh, and
an article inside stays content.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from fraudscope.llm.columns import texts_of
from fraudscope.llm.sampling import about

MARKUP = re.compile(
    r"<!--.*?(?:-->|(?P<comment>\Z))"
    r"|<(?P<code>script|style)\b.*?(?:</(?P=code)\s*>|(?P<program>\Z))"
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*+)>"""
    r"|<[!?/a-zA-Z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
ENDLESS = re.compile(r"<!--|<(?:script|style)\b", re.IGNORECASE)
# elements without text of the page; one that is self-closed or has no end tag is taken to be empty
SKIPPED = {
    name: re.compile(rf"</{name}\s*>", re.IGNORECASE)
    for name in "title noscript template textarea select button svg iframe object canvas".split()
}
CONTAINERS = frozenset(
    "html body article main section div nav header footer aside form ul ol dl table figure blockquote details dialog".split()
)
BREAKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr figcaption summary address option legend".split())
SCOPES = {"ul": ("li",), "ol": ("li",), "dl": ("dt", "dd"), "table": ("tr", "td", "th")}  # whose items they are
ITEMS = frozenset(item for items in SCOPES.values() for item in items)
WIDE = CONTAINERS | frozenset(("tr", "td", "th"))  # elements that may hold a whole page
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())  # themes name the title of an article a header or banner
EMPTY = frozenset("hr img input link meta wbr source track embed area base col".split())
CONTENT, BOILERPLATE = frozenset(("article", "main")), frozenset(("nav", "footer", "aside", "dialog"))
STRICT = BOILERPLATE | {"header"}  # elements whose own kind says what they hold, however much it is
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
ROLE = re.compile(
    r"""(?:^|[-_\s"'])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|cookies?|disqus|login|masthead|menu|modal|nav\w*"""
    r"""|newsletter|notices?|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe"""
    r"""|toolbar|widgets?|(?:site|page)-(?:header|footer)|contentinfo|complementary|navigation)(?=[-_\s"']|$)""",
    re.IGNORECASE,
)

NEXT, SIBLING = 1.0, 1.0  # cost of different labels on neighbours in the page, and in one element
NAMED_COST = 6.0  # of labelling a block against its element's name; more than its edges can add up to
WRAPPED_COST = 1.0  # of keeping a block in a page-wide element that is named boilerplate


@dataclass
class Block:
    text: str
    tag: str
    parent: int
    role: int  # 1 if an element names it content, -1 if boilerplate, 0 if none does
    linked: float  # share of characters inside links
    wrapped: bool = False  # in a page-wide element that is named boilerplate
    edges: list[tuple[int, float]] = field(default_factory=list)

    def shape(self) -> list[str]:
        words = self.text.count(" ") + 1
        return [
            f"tag {self.tag if self.tag in BREAKS else 'none'}",
            f"words {min(6, words.bit_length())}",
            f"links {math.ceil(self.linked * 3)}",
            f"sentence {self.text[-1] in '.!?:;\"»”…'}",
        ]


@dataclass
class Element:
    name: str
    parent: int
    named: bool  # its class, id or role is one of boilerplate, or it is a form

    def role(self, outer: int) -> int:
        """Role of what the element holds, inside one of the role ``outer``."""
        if self.named or self.name in BOILERPLATE or self.name == "header" and outer != 1:
            return -1
        return 1 if self.name in CONTENT and outer != -1 else outer


def set_roles(blocks: list[Block], elements: list[Element]) -> None:
    """Give each block the role that the elements around it name.

    A named element is page-wide if it holds half of the text that stands nearest to an
    article or main element, or half of all text where there is none.
    """
    nearest = [0] * len(elements)
    for k, e in enumerate(elements[1:], 1):
        nearest[k] = 1 if e.name in CONTENT and not e.named else e.role(nearest[e.parent])
    content, every = [0] * len(elements), [0] * len(elements)
    for block in blocks:
        every[block.parent] += len(block.text)
        content[block.parent] += len(block.text) * (nearest[block.parent] == 1)
    for k in range(len(elements) - 1, 0, -1):
        content[elements[k].parent] += content[k]
        every[elements[k].parent] += every[k]
    held = content if content[0] else every
    roles, wrapped = [0] * len(elements), [False] * len(elements)
    for k, e in enumerate(elements[1:], 1):
        outer = roles[e.parent]
        wide = e.named and e.name in WIDE and e.name not in STRICT and 2 * held[k] >= held[0]
        roles[k] = (1 if e.name in CONTENT and outer != -1 else outer) if wide else e.role(outer)
        wrapped[k] = wide or wrapped[e.parent]
    for block in blocks:
        block.role, block.wrapped = roles[block.parent], wrapped[block.parent]


class Outline:
    """The elements of a page, and those open at the place reached so far."""

    def __init__(self):
        self.elements = [Element("", 0, False)]
        self.stack: list[tuple[str, int, dict[str, int]]] = []  # element, its number, items open around it
        self.open: Counter[str] = Counter()

    def inside(self) -> int:
        return self.stack[-1][1] if self.stack else 0

    def start(self, name: str, named: bool) -> None:
        """Open an element that holds others or has a name; an item ends the one before it, and every block a paragraph."""
        self.end("p")
        if name in ITEMS:
            self.end(name)
        if name in CONTAINERS or named:
            around = {item: self.open[item] for item in SCOPES.get(name, ())}
            self.elements.append(Element(name, self.inside(), named))
            self.stack.append((name, len(self.elements) - 1, around))
            self.open[name] += 1
            self.open.subtract(around)

    def end(self, name: str) -> None:
        while self.open[name] > 0:
            last, _, around = self.stack.pop()
            self.open[last] -= 1
            self.open.update(around)
            if last == name:
                break


def is_boilerplate(name: str, attributes: str) -> bool:
    """Whether an element's class, id or role is one of boilerplate."""
    return name != "body" and name not in HEADINGS and name not in EMPTY and any(map(ROLE.search, NAMED.findall(attributes)))


def blocks_of(page: str) -> list[Block]:
    blocks: list[Block] = []
    outline = Outline()
    parts: list[str] = []
    aside: list[str] = []  # text of a named piece of the line
    piece, depth = "", 0  # the element that makes the piece, and how many of its kind are open
    tag, links, linked, at = "none", 0, 0, 0

    def add(texts: list[str], links: int) -> None:
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            blocks.append(Block(text, tag, outline.inside(), 0, min(1.0, links / len(text))))
        texts.clear()

    def end_piece() -> None:
        nonlocal piece, depth
        outline.start(piece, True)
        add(aside, 0)
        outline.end(piece)
        piece, depth = "", 0

    def flush() -> None:
        nonlocal linked
        if depth:
            end_piece()
        add(parts, linked)
        linked = 0

    endless = set()  # skipped elements without an end tag in the rest of the page
    last = page.rfind(">") + 1  # no tag ends behind it
    while m := MARKUP.search(page, at, last):
        if m.start() > at:
            (aside if depth else parts).append(page[at : m.start()])
            linked += (m.start() - at) * (links > 0 and not depth)
        at = m.end()
        if m["comment"] is not None or m["program"] is not None:
            at = len(page)
            break
        if not m["name"]:
            continue
        name, ends = m["name"].lower(), bool(m["end"])
        if name in SKIPPED:
            if not ends and not m["rest"].endswith("/") and name not in endless:
                end = SKIPPED[name].search(page, at)
                if end:
                    at = end.end()
                else:
                    endless.add(name)
        elif name == "br":
            (aside if depth else parts).append(" ")
        elif name in BREAKS:
            flush()
            tag = "none" if ends else name
            if ends:
                outline.end(name)
            else:
                outline.start(name, name == "form" or is_boilerplate(name, m["rest"]))
        else:
            if name == "a":
                links = 0 if ends else 1
            if depth:
                depth += (name == piece) * (-1 if ends else 1)
                if not depth:
                    end_piece()
            elif not ends and not m["rest"].endswith("/") and is_boilerplate(name, m["rest"]):
                piece, depth = name, 1
    tail = ENDLESS.search(page, at)
    (aside if depth else parts).append(page[at : tail.start() if tail else len(page)])
    flush()
    set_roles(blocks, outline.elements)
    return blocks


def connect(blocks: list[Block]) -> None:
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        for other, cost in ((k - 1, NEXT), (last.get(block.parent, -1), SIBLING)):
            if other >= 0:
                block.edges.append((other, cost))
                blocks[other].edges.append((k, cost))
        last[block.parent] = k


def cheapest_labels(scores: list[float], edges: list[list[tuple[int, float]]]) -> list[bool]:
    """True for blocks on the content side of a minimum cut.

    A block whose score outweighs all its edges keeps its label in some minimum cut; it is
    settled first, and its edges become part of its neighbours' scores. What is left, if
    anything, is solved by augmenting paths.
    """
    scores = list(scores)
    label: list[bool | None] = [None] * len(scores)
    free = [sum(cost for _, cost in row) for row in edges]
    queue = deque(range(len(scores)))
    while queue:
        k = queue.popleft()
        if label[k] is None and abs(scores[k]) >= free[k]:
            label[k] = scores[k] > 0
            for other, cost in edges[k]:
                if label[other] is None:
                    scores[other] += cost if label[k] else -cost
                    free[other] -= cost
                    queue.append(other)
    rest = [k for k, known in enumerate(label) if known is None]
    if rest:
        for k, content in _cut(rest, scores, edges).items():
            label[k] = content
    return [bool(content) for content in label]


def _cut(nodes: list[int], scores: list[float], edges: list[list[tuple[int, float]]]) -> dict[int, bool]:
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {k: {} for k in (*nodes, source, sink)}
    for k in nodes:
        a, b = (source, k) if scores[k] > 0 else (k, sink)
        room[a][b], room[b][a] = abs(scores[k]), 0.0
        for other, cost in edges[k]:
            if other in room:
                room[k][other] = room[k].get(other, 0.0) + cost
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            k = queue.popleft()
            for other, left in room[k].items():
                if left > 1e-9 and other not in came:
                    came[other] = k
                    queue.append(other)
        if sink not in came:
            return {k: k in came for k in nodes}
        path, k = [], sink
        while k != source:
            path.append((came[k], k))
            k = came[k]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str, weights: dict[str, float]) -> str:
    blocks = blocks_of(page)
    connect(blocks)
    shaped = lambda b: sum(weights.get(s, 0.0) for s in b.shape()) - WRAPPED_COST * b.wrapped
    scores = [b.role * NAMED_COST if b.role else shaped(b) for b in blocks]
    kept = cheapest_labels(scores, [b.edges for b in blocks])
    return "\n".join(b.text for b, content in zip(blocks, kept) if content)


@F.arrow_udf(ArrayType(StringType()))
def labelled_shapes(pages: pa.Array) -> pa.Array:
    """Shapes of the blocks whose role is named, each after + for content or - for boilerplate."""
    rows = [["+-"[b.role < 0] + s for b in blocks_of(page) if b.role for s in b.shape()] for page in texts_of(pages)]
    return pa.array(rows, pa.list_(pa.string()))


def fit_weights(pages: DataFrame, key: str = "page_id", page: str = "html", sample: int = 2_000) -> dict[str, float]:
    """Log-odds of content for each block shape, from about ``sample`` pages."""
    seen = about(pages.select(key, page), key, sample).select(F.explode(labelled_shapes(F.col(page))).alias("shape"))
    counts = {row["shape"]: row["count"] for row in seen.groupBy("shape").count().collect()}  # some fifty rows
    totals = {side: sum(n for s, n in counts.items() if s[0] == side and s[1:].startswith("words")) for side in "+-"}
    rate = lambda side, shape: (counts.get(side + shape, 0) + 1) / (totals[side] + 2)
    return {shape: math.log(rate("+", shape) / rate("-", shape)) for shape in {s[1:] for s in counts}}


def extract(page: Column, weights: dict[str, float]) -> Column:
    """Main text of each page, blocks joined by line feeds; empty for null and for no content."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page, weights) for page in texts_of(pages)], pa.string())

    return texts(page)
