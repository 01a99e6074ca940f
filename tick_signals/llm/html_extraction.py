"""Main text of web pages by minimum-cut labelling of their text blocks.

A page becomes a row of text blocks. A linear classifier gives each block the
cost of calling it article text and the cost of calling it boilerplate; these
are the capacities to the two terminals. Blocks that follow each other, or are
next to each other under one parent, are tied by edges that weaken with their
distance in the page's tree. The maximum flow's cut is the cheapest labelling,
so a short paragraph inside an article stays with its neighbours. An element
named like boilerplate is a node of its own: keeping text inside it has a price
once, which an article or much unlinked text inside is worth.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter, deque
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.DOTALL)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]+")

#: Elements whose content is never text of the page.
UNSEEN = frozenset("head script style noscript template textarea select button svg iframe object canvas audio video math".split())
RAW = frozenset("script style noscript template textarea iframe title svg".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: An opening tag of the key ends an open element of the same group.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

CONTENT_TAGS = frozenset(("article", "main"))
BOILERPLATE_TAGS = frozenset(("nav", "footer", "aside", "menu", "dialog"))
#: Boilerplate unless it stands in an article or holds one.
WRAPPER_TAG = "header"
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice alert sidebar "
    "menu nav navigation navbar breadcrumb breadcrumbs footer masthead comment comments disqus reply replies respond related recommended share "
    "sharing social newsletter subscribe subscription signup popup modal overlay widget login search pagination pager copyright disclaimer".split()
)
#: Names of what readers wrote. However long a thread is, it isn't the article.
COMMENT_NAMES = frozenset("comment comments disqus reply replies respond".split())
#: Names with one of these words tell what an element has or lacks, not what it is: has-sidebar, share-enabled.
STATE_WORDS = frozenset("has no not with without enabled disabled open closed".split())
CONTENT_NAMES = frozenset("article content post entry story main".split())

#: Weights of the block classifier, in log-odds of being article text.
BOILERPLATE_WEIGHT, PLAINLY_NAMED_WEIGHT, WRAPPER_WEIGHT, CONTENT_WEIGHT, NAMED_WEIGHT = -30.0, -15.0, -6.0, 6.0, 2.0
LINK_WEIGHT, LENGTH_WEIGHT, BIAS = -5.0, 0.8, -2.0
#: Price of keeping text inside an element with a boilerplate name.
NAME_PRICE = 30.0
#: Capacity between neighbours with no tree distance.
TIE = 3.0


@dataclass
class Block:
    """A run of text without a block boundary, and the numbers of the elements around it (0: none).

    These are the innermost one that isn't inline, the nearest with a
    boilerplate name, and the outermost form.
    """

    element: int
    prior: float
    named: int
    form: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(entities.unescape("".join(self.parts)).split())


def _prior(name: str, attributes: str, number: int, outer: float, named: int) -> tuple[float, int]:
    """Log-odds that an element gives its text, from its tag and names and those around it, and the nearest element with a boilerplate name."""
    if outer == BOILERPLATE_WEIGHT or name in BOILERPLATE_TAGS:
        return BOILERPLATE_WEIGHT, 0
    names = [set(NAME_WORD.findall(n)) for m in NAMED.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()] if "=" in attributes else []
    if name not in ("html", "body", "main"):
        telling = [words for words in names if words & BOILERPLATE_NAMES and not words & STATE_WORDS]
        if any(words & COMMENT_NAMES for words in telling):
            return BOILERPLATE_WEIGHT, 0
        if telling:
            # Only a name with other words in it, such as sidebar-layout, may stand for more than it says.
            return (PLAINLY_NAMED_WEIGHT if any(words <= BOILERPLATE_NAMES for words in telling) else min(outer, 0.0)), number
    if name in CONTENT_TAGS:
        return CONTENT_WEIGHT, 0 if name == "main" else named
    if name == WRAPPER_TAG and outer < CONTENT_WEIGHT:
        return WRAPPER_WEIGHT, named
    return max(outer, NAMED_WEIGHT) if outer > WRAPPER_WEIGHT and any(words & CONTENT_NAMES for words in names) else outer, named


def blocks_of(page: str) -> tuple[list[tuple[Block, str]], list[tuple[int, int]]]:
    """The page's non-empty text blocks in page order with their cleaned text, and its tree.

    The tree gives every element that isn't inline its parent's number and its depth.
    """
    # Tag, number of the innermost element that isn't inline, prior, named element, form, hidden.
    stack: list[tuple[str, int, float, int, int, bool]] = [("", 0, 0.0, 0, 0, False)]
    tree = [(0, 0)]
    found: list[Block] = []
    current: Block | None = None
    at = links = 0

    def close(to: int) -> None:
        nonlocal current, links
        for name, *_ in stack[to:]:
            links -= name == "a"
            if name not in INLINE:
                current = None
        del stack[to:]

    def add(text: str) -> None:
        nonlocal current
        if not text or stack[-1][5]:
            return
        if current is None:
            current = Block(*stack[-1][1:5])
            found.append(current)
        current.parts.append(text)
        current.linked += len(text) * (links > 0)

    while match := TAG.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if match[1]:
            if name in INLINE and name != "a" and stack[-1][0] not in INLINE:
                continue
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    close(i)
                    break
                if name in INLINE and stack[i][0] not in INLINE:
                    break
            if name not in INLINE:
                current = None
            continue
        if name in RAW:
            end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
            if end:
                at = page.find(">", at) + 1 or len(page)
            continue
        if name in VOID:
            if name == "br":
                add(" ")
            elif name == "hr":
                current = None
            continue
        if name in ENDS:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ENDS[name]:
                    close(i)
                    break
                if stack[i][0] not in INLINE:
                    break
        if name == "body":
            close(next((i for i, e in enumerate(stack) if e[0] == "head"), len(stack)))
        links += name == "a"
        _, element, outer, named, form, hidden = stack[-1]
        if name not in INLINE:
            current = None
            tree.append((element, tree[element][1] + 1))
            element = len(tree) - 1
        stack.append((name, element, *_prior(name, match[3], element, outer, named), form or (element if name == "form" else 0), hidden or name in UNSEEN))
    add(page[at:])
    return [(block, text) for block in found if (text := block.text())], tree


def minimum_cut(content: list[float], boilerplate: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node stays with the content terminal in a minimum cut.

    ``content`` and ``boilerplate`` are the capacities to the two terminals,
    ``ties`` undirected edges. Each node with flow to spare sends it to the
    nearest one that takes some. Nodes from which none can be reached stay so
    and are not searched again: they are the content side.
    """
    n = len(content)
    excess = [c - b for c, b in zip(content, boilerplate)]  # what both terminals share flows straight through
    rest: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, capacity in ties:
        rest[a][b] = rest[a].get(b, 0.0) + capacity
        rest[b][a] = rest[b].get(a, 0.0) + capacity
    kept = [False] * n
    source = 0
    while source < n:
        if excess[source] <= 1e-9 or kept[source]:
            source += 1
            continue
        came = {source: source}
        queue = deque(came)
        sink = -1
        while queue and sink < 0:
            here = queue.popleft()
            for there, capacity in rest[here].items():
                if capacity > 1e-9 and there not in came and not kept[there]:
                    came[there] = here
                    if excess[there] < -1e-9:
                        sink = there
                        break
                    queue.append(there)
        if sink < 0:
            for node in came:
                kept[node] = True
            continue
        path = [sink]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(excess[path[-1]], -excess[sink], *(rest[a][b] for b, a in zip(path, path[1:])))
        excess[path[-1]] -= flow
        excess[sink] += flow
        for b, a in zip(path, path[1:]):
            rest[a][b] -= flow
            rest[b][a] += flow
    return kept


def _distance(tree: list[tuple[int, int]], a: int, b: int) -> int:
    """Steps between two elements of the page's tree."""
    steps = 0
    while a != b:
        if tree[a][1] < tree[b][1]:
            a, b = b, a
        a, steps = tree[a][0], steps + 1
    return steps


def main_text(page: str | None) -> str:
    """Article text of a page, blocks joined by an empty line; empty for null, empty and text-free pages."""
    found, tree = blocks_of(page or "")
    content, boilerplate, ties = [], [], []
    last_under: dict[int, int] = {}
    # A form around most of the page's text is how the page was built, not a form to fill in.
    told = Counter()
    for block, text in found:
        if block.prior > BOILERPLATE_WEIGHT:
            told[block.form] += len(text)
    for i, (block, text) in enumerate(found):
        linked = min(1.0, block.linked / max(1, sum(map(len, block.parts))))
        prior = BOILERPLATE_WEIGHT if block.form and 2 * told[block.form] < told.total() else block.prior
        odds = BIAS + prior + LINK_WEIGHT * linked + LENGTH_WEIGHT * math.log2(1 + text.count(" "))
        content.append(max(odds, 0.0))
        boilerplate.append(max(-odds, 0.0))
        if i:
            ties.append((i - 1, i, TIE / (1 + _distance(tree, found[i - 1][0].element, block.element))))
        parent = tree[block.element][0]
        before = last_under.get(parent, i - 1)
        if before < i - 1:
            ties.append((before, i, TIE / 3))
        last_under[parent] = i
    nodes: dict[int, int] = {}
    for i, (block, _) in enumerate(found):
        if block.named:
            if block.named not in nodes:
                nodes[block.named] = len(content)
                content.append(0.0)
                boilerplate.append(NAME_PRICE)
            ties.append((nodes[block.named], i, NAME_PRICE))
    keep = minimum_cut(content, boilerplate, ties)
    return "\n\n".join(text for (_, text), kept in zip(found, keep) if kept)


@F.pandas_udf(StringType())
def extract(pages: pd.Series) -> pd.Series:
    """Column of article texts for a column of HTML."""
    return pages.map(main_text)


def with_main_text(df: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``df`` with the article text of its HTML column; all rows stay."""
    return df.withColumn(into, extract(F.col(html)))
