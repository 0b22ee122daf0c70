"""Web pages as trees of blocks: parsing, folding and matching."""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from html import unescape

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run along with the text around them; all others begin a block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements whose content isn't markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that hold no text for readers.
SILENT = frozenset("audio button canvas datalist dialog form head iframe input math menu nav noembed noframes noscript object "
                   "script select style svg template textarea title video xmp".split())
#: Parts of a page that accompany its text.
ASIDE = frozenset("aside footer".split())
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
#: Words in names of classes and ids that mark such parts.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr menu modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar "
    "social sponsor sponsored subscribe teaser toolbar widget widgets".split()
)
#: Open elements that the begin of another one ends, and the elements that this doesn't reach beyond.
_ITEM_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_SCOPES = frozenset("table td th button object template".split())
#: End tags within a cell end nothing outside of it; those of a table's own parts reach up to the table.
_CELLS, _TABLE_PARTS = frozenset(("td", "th")), frozenset("table tbody td tfoot th thead tr".split())
#: Deeper elements hang on the element at this depth.
DEEPEST = 200
#: So many siblings are told apart by their order; where there are more, those of a kind fall together.
MOST_SIBLINGS = 40

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)", re.I)
_WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")


class Node:
    """An element: its tag, its key for matching, whether it only accompanies the text, and its texts and elements in order."""

    __slots__ = ("tag", "key", "aside", "parts", "slot")

    def __init__(self, tag: str, key: str, aside: bool):
        self.tag, self.key, self.aside = tag, key, aside
        self.parts: list[str | Node] = []
        self.slot: Slot | None = None


def _node(tag: str, attributes: str) -> Node:
    if not attributes or "=" not in attributes:
        return Node(tag, tag, tag in SILENT or tag in ASIDE or bool(attributes and _HIDDEN.search(attributes)))
    found = {name.lower(): a or b or c for name, a, b, c in _NAMES.findall(attributes)}
    names = f"{found.get('class', '')} {found.get('id', '')}"
    aside = (
        tag in SILENT or tag in ASIDE or found.get("role", "").lower() in ASIDE_ROLES or bool(_HIDDEN.search(attributes))
        or tag not in ("html", "body", "main", "article") and any(w.lower() in ASIDE_NAMES for w in _WORD.findall(names))
    )
    return Node(tag, f"{tag}.{' '.join(found.get('class', '').split())}" if found.get("class") else tag, aside)


def parse_page(html: str) -> Node:
    """The tree of a page.  Missing and surplus end tags are borne as browsers do."""
    root = Node("html", "html", False)
    stack = [root]

    def close(names: Set[str], limits: Set[str]) -> None:
        for place in range(len(stack) - 1, 0, -1):
            if stack[place].tag in names:
                del stack[place:]
                return
            if stack[place].tag in limits:
                return

    at, end = 0, len(html)
    while at < end:
        token = _TOKEN.search(html, at)
        text = html[at : token.start() if token else end]
        if text:
            stack[-1].parts.append(unescape(text) if "&" in text else text)
        if token is None:
            break
        at = token.end()
        closing, name, attributes = token.group(1, 2, 3) if token.group(2) else token.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in ("html", "body"):
            continue
        if closing:
            close({name}, ({"table"} if name in _TABLE_PARTS else _CELLS) - {name})
            continue
        if name in _ITEM_ENDS:
            close(*_ITEM_ENDS[name])
        elif name not in INLINE and name not in VOID or name == "hr":
            close({"p"}, _SCOPES)
        node = _node(name, attributes)
        stack[-1].parts.append(node)
        if name in RAW:
            stop = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = stop.end() if stop else end
        elif name not in VOID and len(stack) < DEEPEST:
            stack.append(node)
    _settle(root, False)
    return root


def _settle(node: Node, within: bool) -> bool:
    """Whether the page's text is inside; names alone don't exclude an element that holds it.

    A header outside articles is that of the page.
    """
    inside = node.tag in ("article", "main", "h1")
    for part in node.parts:
        if isinstance(part, Node):
            inside |= _settle(part, within or node.tag in ("article", "main"))
    if node.tag == "header" and not within:
        node.aside = True
    elif inside and node.tag not in SILENT and node.tag not in ASIDE:
        node.aside = False
    return inside


def blocks(node: Node) -> Iterator[tuple[Node, str, int]]:
    """(element, text, letters within links) of each block of text in page order; white space is one space."""
    held: list[str] = []
    linked = 0

    def walk(node: Node, owner: Node, link: bool) -> Iterator[tuple[Node, str, int]]:
        nonlocal linked
        for part in node.parts:
            if isinstance(part, str):
                held.append(part)
                if link:
                    linked += len(part)
            elif part.tag == "br":
                held.append(" ")
            elif part.tag in INLINE:
                if not part.aside:
                    yield from walk(part, owner, link or part.tag == "a")
            else:
                yield from flush(owner)
                yield from walk(part, part, link)
                yield from flush(part)

    def flush(owner: Node) -> Iterator[tuple[Node, str, int]]:
        nonlocal linked
        text = " ".join("".join(held).split())
        if text:
            yield owner, text, linked
        held.clear()
        linked = 0

    yield from walk(node, node, False)
    yield from flush(node)


class Slot:
    """A place in the template of a host's pages."""

    __slots__ = ("key", "aside", "children", "nodes", "pages", "texts", "letters", "linked", "main", "constant")

    def __init__(self, key: str, aside: bool = False):
        self.key, self.aside = key, aside
        self.children: list[Slot] = []
        self.nodes: list[Node] = []
        self.pages, self.letters, self.linked = 0, 0, 0
        self.texts: dict[int, int] = {}
        self.main = False
        self.constant: frozenset[int] = frozenset()


def fold(nodes: list[Node]) -> Slot:
    """The blocks of a page as slots, where neighbours of the same kind share one."""
    slot = Slot(nodes[0].key, nodes[0].aside)
    slot.nodes = nodes
    groups: list[list[Node]] = []

    def gather(node: Node) -> None:
        for part in node.parts:
            if isinstance(part, Node) and part.tag not in VOID:
                if part.tag in INLINE:
                    gather(part)
                elif groups and groups[-1][0].key == part.key:
                    groups[-1].append(part)
                else:
                    groups.append([part])

    for node in nodes:
        gather(node)
    if len(groups) > MOST_SIBLINGS:
        kinds: dict[str, list[Node]] = {}
        for group in groups:
            kinds.setdefault(group[0].key, []).extend(group)
        groups = list(kinds.values())
    slot.children = [fold(group) for group in groups]
    return slot


def match(a: Slot, b: Slot) -> tuple[int, list]:
    """Simple tree matching of two slots with equal keys: (matched slots, pairs of matched children with their own pairs)."""
    if [c.key for c in a.children] == [c.key for c in b.children]:
        pairs = [(x, y, *match(x, y)) for x, y in zip(a.children, b.children)]
        return 1 + sum(p[2] for p in pairs), pairs
    m, n = len(a.children), len(b.children)
    best = [[0] * (n + 1) for _ in range(m + 1)]
    found: dict[tuple[int, int], tuple[int, list]] = {}
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j])
            if x.key == y.key:
                found[i, j] = match(x, y)
                best[i + 1][j + 1] = max(best[i + 1][j + 1], best[i][j] + found[i, j][0])
    pairs, i, j = [], m, n
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((a.children[i], b.children[j], *found[i, j]))
    return 1 + best[m][n], pairs[::-1]
