"""Main text of web pages by composite text density.

Every element's density is its characters per tag, lowered by the share of them that stands in links.
The element whose children's densities have the largest sum is the centre of the content, and the lowest density
on the path from there up to the body is the threshold. From the body down, every branch that reaches it, or that holds
a paragraph of prose, gives the container of its own largest sum, so text spread over several sections stays whole.
Elements that name their purpose (menus, footers, adverts, forms, comments and the like) are removed first, unless
most of the page's text outside links stands in them and no article element beside them holds the main text.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from cellcohort.llm.batches import add_columns

#: A comment, declaration, element with raw content, or tag. Attribute values in quotes may hold ">"; elsewhere quotes are text.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|title)\b(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)",
    re.S | re.I,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
ASIDE = frozenset("nav header footer aside form button select menu dialog iframe object head".split())
#: The values of class, id and role.
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.I)
_PURPOSE = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|footer|side-?bar|comments?|disqus|respond|cookies?|consent"
    r"|notice|newsletter|subscribe|share|social|related|popup|modal|login|search|complementary|contentinfo)"
)
_PLACE = (
    r"(?:site|page|main|post|article|entry|top|bottom|left|right|primary|secondary|global|block|box|bar|area|container|wrapper|wrap|section"
    r"|lists?|items?|links?|buttons?|icons?|form|widget|slot|unit|posts|articles|signup|\d\w*)"
)
#: A whole name that marks a part as no main text: "cookie-notice", "footer-links", but not "has-sidebar" or "comments-open".
PURPOSE = re.compile(rf"(?:{_PLACE}[-_]+)*{_PURPOSE}(?:[-_]+(?:{_PURPOSE}|{_PLACE}))*|(?:(?:site|page|main|top|global)[-_]+)?header", re.I)
#: Elements that begin a line of their own. "br" only separates words.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An opening tag that ends an open element of these names, up to the nearest holder.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = frozenset("ul ol dl table div article section main body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A block with so many characters outside links is prose. Short paragraphs beside long ones can miss the threshold.
PARAGRAPH = 100
#: Where a part of a page stands: outside all chosen elements, in one, or in one that is an article.
OUTSIDE, PART, ARTICLE = range(3)
#: Deeper elements are read as if they stood at this depth.
DEEPEST = 200


@dataclass(slots=True)
class Node:
    name: str
    parent: Node | None = None
    aside: int = 0  # the number of the innermost part named as no main text that it stands in; 0 for none
    linked: bool = False
    parts: list = field(default_factory=list)  # texts and nodes, in page order
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    own: int = 0  # characters outside links and inner blocks
    longest: int = 0  # the largest ``own`` of the blocks from here down
    centre: Node | None = None  # the element with the largest density sum from here down


def names_aside(attributes: str) -> bool:
    """Whether a class, id or role names a purpose other than main text."""
    return any(PURPOSE.fullmatch(name) for found in NAMED.findall(attributes) for name in "".join(found).split())


def parse(page: str) -> Node:
    """The page's elements below one root, without those that hold no main text."""
    root = Node("body")
    path, at = [root], 0
    asides = [root]  # by number; the characters outside links that each holds, and the number of the one around it
    plain, around = [0], [0]
    articles = []

    def add_text(text: str) -> None:
        if text:
            text = html.unescape(text)
            path[-1].parts.append(text)
            if not path[-1].linked:
                plain[path[-1].aside] += len(text.strip())

    for tag in MARKUP.finditer(page):
        add_text(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["close"]:
            for k in range(len(path) - 1, 0, -1):
                if path[k].name == name:
                    del path[k:]
                    break
            continue
        if path[-1].name == "head" and name not in VOID:  # all else that a head may hold is raw content
            path.pop()
        if name in BLOCKS:  # a paragraph ends where the next block begins
            for k in range(len(path) - 1, 0, -1):
                if path[k].name == "p":
                    del path[k:]
                    break
                if path[k].name in HOLDERS or path[k].name in ASIDE:
                    break
        if name in ENDS:
            for k in range(len(path) - 1, 0, -1):
                if path[k].name in ENDS[name]:
                    del path[k:]
                    break
                if path[k].name in HOLDERS or path[k].name in ASIDE:
                    break
        within = path[-1].aside
        aside = name in ASIDE or bool(tag["attributes"]) and name not in ("body", "html") and names_aside(tag["attributes"])
        node = Node(name, path[-1], aside=len(asides) if aside else within, linked=path[-1].linked or name == "a")
        path[-1].parts.append(node)
        if aside:
            asides.append(node)
            plain.append(0)
            around.append(within)
        if name in ("article", "main"):
            articles.append(node)
        if name not in VOID and (len(path) < DEEPEST or aside and not within):
            path.append(node)
    add_text(page[at:])
    marked = {node.aside for node in articles if node.parts}
    beside = 0 in marked
    for k in range(len(asides) - 1, 0, -1):
        plain[around[k]] += plain[k]
        if k in marked:
            marked.add(around[k])
    for k, node in enumerate(asides):
        if k and (2 * plain[k] <= plain[0] or beside and k not in marked):
            node.name, node.parts = "hr" if node.name in BLOCKS else "wbr", []
    return root


def measure(root: Node) -> None:
    """Fill in counts, densities and density sums, children before their parents."""
    order = [root]
    for node in order:
        order.extend(p for p in node.parts if isinstance(p, Node))
    for node in reversed(order):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
            else:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.name == "a")
        if node.name == "a":
            node.link_chars = node.chars
    share = root.link_chars / max(1, root.chars)
    for node in order:
        if node.chars:
            plain, links = node.chars - node.link_chars, node.link_chars
            base = math.log(node.chars / max(1, plain) * links + share * node.chars + math.e)
            inner = node.chars / max(1, links) * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * math.log(max(1.0, inner)) / base
    for node in reversed(order):
        inner = [p for p in node.parts if isinstance(p, Node) and p.chars]
        node.density_sum = sum(p.density for p in inner) or node.density
        node.centre = max([node, *(p.centre for p in inner)], key=lambda n: n.density_sum)
        if node.name != "a":
            node.own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
            node.own += sum(p.own for p in inner if p.name not in BLOCKS)
        node.longest = max([node.own, *(p.longest for p in inner)])


def path_up(node: Node, top: Node) -> list[Node]:
    """``node`` and its ancestors up to ``top``."""
    path = [node]
    while path[-1] is not top:
        path.append(path[-1].parent)
    return path


def container(top: Node) -> Node:
    """The element below or at ``top`` that holds its centre whole."""
    path = path_up(top.centre, top)
    # A single paragraph can have the largest sum; its heading and neighbours stand beside it.
    return next((n for n in path if n.name in ("article", "main")), None) or next((n for n in path if n.name in HOLDERS), top)


def is_paragraph(part: Node) -> bool:
    """Whether ``part`` is a paragraph without links, or holds nothing but one."""
    while part.name == "div" and len(inner := [p for p in part.parts if not isinstance(p, str) or p.strip()]) == 1:
        if isinstance(inner[0], str):
            return False
        part = inner[0]
    return part.name == "p" and not part.link_chars


def branches(node: Node, least: float) -> list:
    """The parts of ``node``, in page order, that hold main text although ``node`` is not main text as a whole.

    Paragraphs without links, however short, belong to the main text that they stand beside.
    """
    found, follows, beside = [], False, []
    for part in reversed(node.parts):
        if isinstance(part, str) or part.name not in BLOCKS and not part.longest > part.own:
            if node.own >= PARAGRAPH:
                found.append(part)
        elif part.chars:
            prose = part.longest >= PARAGRAPH and 2 * part.link_chars <= part.chars
            # A heading belongs to what it stands above.
            if part.name not in HEADINGS or part.density >= least:
                follows = part.density >= least or prose or part.centre is node.centre
            if follows:
                found.append(part)
            elif is_paragraph(part):
                beside.append(part)
    if beside and found:
        chosen = {id(p) for p in (*found, *beside)}
        return [p for p in node.parts if id(p) in chosen]
    return found[::-1]


def main_text(page: str | None) -> str:
    """The page's main text, one line per block; '' for a null or empty page or one without main text.

    An article is taken whole. Within other chosen elements, a block with several links and little else is left out if its
    density is below the threshold.
    """
    if not page:
        return ""
    root = parse(page)
    measure(root)
    if not root.chars:
        return ""
    least = min(n.density for n in path_up(root.centre, root))
    lines: list[list[str]] = [[]]
    chosen: set[int] = set()
    stack: list = [(root, OUTSIDE)]  # each part, and whether it stands in a chosen element
    while stack:
        part, inside = stack.pop()
        if part is None:
            lines.append([])
        elif isinstance(part, str):
            lines[-1].append(part)
        elif part.name == "br":
            lines[-1].append(" ")
        elif not (inside == PART and part.name in BLOCKS and part.density < least and 2 * part.link_chars > part.chars and part.link_tags > 1):
            if not inside:
                chosen.add(id(container(part)))
                inside = PART if id(part) in chosen else OUTSIDE
            if inside and part.name in ("article", "main"):
                inside = ARTICLE
            if part.name in BLOCKS:
                lines.append([])
                stack.append((None, inside))
            stack.extend((p, inside) for p in reversed(part.parts if inside else branches(part, least)))
    joined = (" ".join("".join(line).split()) for line in lines)
    return "\n".join(line for line in joined if line)


def extract(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, each page's main text from its whole HTML."""

    def make():
        return lambda texts: [pa.array(map(main_text, texts.to_pylist()), pa.string())]

    return add_columns(pages, html_col, "text string", make, keep)
