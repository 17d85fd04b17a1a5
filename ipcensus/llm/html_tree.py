"""Parse HTML into a tree of block elements and their text blocks, and match such trees."""

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set("script style title textarea noscript iframe".split())
PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup "
    "hr main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
# These elements are implicitly closed by the start tag of their next sibling.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
_CLOSED_BY |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags, and keywords in a class, id or role, that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = set(
    "nav aside footer form menu dialog button select svg template".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent notice "
    "newsletter subscribe nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar "
    "complementary related share social footer contentinfo comment comments reply replies".split()
)
_HEADER_WORDS = {"header", "masthead"}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)"""
    r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|[!?][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_STATE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)-\S+")
# Captures a word in a name, minus any numeric suffix. Generated names such as c3ad91 do not match.
_NAME_WORD = re.compile(r"(?<![a-z\d])([a-z]+)\d*(?![a-z\d])")
_NUMBERING = re.compile(r"[-_]\d+")
# Deeper block elements share their ancestor's node, but keep their own boilerplate marks.
_MAX_DEPTH = 100
# Tree matching is quadratic in the number of nodes per level, so nodes over this limit are merged.
# This makes the layout coarser, but drops no text.
_NODES_PER_LEVEL = 128


@dataclass(eq=False, slots=True)
class Node:
    """A node in a page's layout tree. Repeated siblings, such as paragraphs, share one node."""

    label: str
    parent: "Node | None" = None
    children: list["Node"] = field(default_factory=list)
    repeats: int = 1

    def shape(self) -> tuple:
        """Return the subtree as a nested tuple: the label, followed by each child's shape."""
        return (self.label, *(child.shape() for child in self.children))

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in preorder."""
        yield self
        for child in self.children:
            yield from child.walk()


@dataclass(eq=False, slots=True)
class _Mark:
    """An element marked as possible boilerplate, with statistics about its content."""

    tag: str
    outer: "_Mark | None"
    chars: int = 0
    has_headline: bool = False


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    node: Node
    article: Node | None = None
    in_main: bool = False
    in_link: bool = False
    # The nearest boilerplate mark on this element or an ancestor.
    mark: _Mark | None = None
    # The block nesting depth, and the index of the innermost block in the open-element stack.
    level: int = 0
    block_place: int = 0


class Block(NamedTuple):
    """Text between two block boundaries."""

    node: Node
    text: str
    link_chars: int
    # The enclosing element that the markup declares as an article, if any.
    article: Node | None


class Page:
    """A parsed HTML page. Tolerates any malformed input; ``blocks`` excludes marked boilerplate."""

    def __init__(self, markup: str) -> None:
        self.root = Node("body")
        self._open = [_Element("body", self.root)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._marks: list[_Mark] = []
        self._chars = 0
        self._level_sizes = [0] * _MAX_DEPTH
        self._pieces: list[tuple[_Element, str]] = []
        self._runs = [self._pieces]
        pos = 0
        while match := _MARKUP.search(markup, pos):
            self._add_text(markup[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                if not match[3].endswith("/"):
                    end_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                        markup, pos
                    )
                    pos = end_tag.start() if end_tag else len(markup)
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, match[3])
        self._add_text(markup[pos:])
        self.blocks = list(self._blocks())

    def _add_text(self, text: str) -> None:
        if text:
            self._pieces.append((self._open[-1], text))
            self._chars += len(text)
            if mark := self._open[-1].mark:
                mark.chars += len(text)

    def _break_block(self) -> None:
        if self._pieces:
            self._pieces = []
            self._runs.append(self._pieces)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._break_block()
            tags_to_close = ("p", *_CLOSED_BY.get(tag, ()))
            while (
                open_tag := self._open[self._open[-1].block_place].tag
            ) in tags_to_close:
                self._end(open_tag)
        if tag == "br":
            self._add_text(" ")
        elif tag == "h1" and (mark := self._open[-1].mark):
            mark.has_headline = True
        is_empty = tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and attributes.endswith("/") and tag != "a"
        )
        if not is_empty:
            self._push(_build_element(self._open[-1], tag, attributes, self._child))

    def _push(self, element: _Element) -> None:
        parent = self._open[-1]
        is_block = element.tag in _BLOCK_TAGS
        element.level = parent.level + is_block
        element.block_place = len(self._open) if is_block else parent.block_place
        if element.mark is not parent.mark:
            self._marks.append(element.mark)
        self._places[element.tag].append(len(self._open))
        self._open.append(element)

    def _child(self, parent: Node, label: str) -> Node:
        """Get or create the child node for ``label``.

        Siblings with the same label share a node, except for bare ``div`` and ``td`` elements,
        which are identified by position.
        """
        level = self._open[-1].level + 1
        if level >= _MAX_DEPTH:
            return parent
        is_full = self._level_sizes[level] >= _NODES_PER_LEVEL
        if is_full or label not in ("div", "td"):
            for sibling in reversed(parent.children):
                if sibling.label == label:
                    sibling.repeats += 1
                    return sibling
        if is_full:
            return parent
        self._level_sizes[level] += 1
        parent.children.append(Node(label, parent))
        return parent.children[-1]

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._break_block()
        stack_indices = self._places.get(tag)
        # An inline end tag never closes a block element.
        if stack_indices and (
            tag in _BLOCK_TAGS or stack_indices[-1] > self._open[-1].block_place
        ):
            for _ in range(len(self._open) - stack_indices[-1]):
                self._places[self._open.pop().tag].pop()

    def _furniture(self) -> set[_Mark]:
        """Return boilerplate marks, except wrappers around the headline and most of the text."""
        for mark in reversed(self._marks):
            if mark.outer:
                mark.outer.chars += mark.chars
                mark.outer.has_headline |= mark.has_headline
        boilerplate = set()
        for mark in self._marks:
            is_wrapper = (
                mark.has_headline
                and 2 * mark.chars > self._chars
                and mark.tag != "header"
            )
            if not is_wrapper or mark.outer in boilerplate:
                boilerplate.add(mark)
        return boilerplate

    def _blocks(self) -> Iterator[Block]:
        boilerplate = self._furniture()
        for run in self._runs:
            fragments = [
                fragment for fragment in run if fragment[0].mark not in boilerplate
            ]
            if text := " ".join(
                "".join(_unescape(raw) for _, raw in fragments).split()
            ):
                link_chars = sum(
                    len(raw.strip()) for element, raw in fragments if element.in_link
                )
                yield Block(
                    fragments[0][0].node, text, link_chars, fragments[0][0].article
                )


def _unescape(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse integers with
    thousands of digits.
    """
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _build_element(
    parent: _Element, tag: str, raw_attrs: str, get_child: Callable[[Node, str], Node]
) -> _Element:
    """Build an element from its tag and attributes, using ``get_child`` for a block's node."""
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs.lower())
    }
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = _NAME_WORD.findall(_STATE_CLASS.sub("", names)) if attributes else []
    is_article = tag == "article" or attributes.get("itemprop") == "articlebody"
    in_main = (
        parent.in_main
        or is_article
        or tag == "main"
        or attributes.get("role") == "main"
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        # Treat a nested article as a comment on the outer one.
        or (tag == "article" and parent.article is not None)
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
        or (tag in _BLOCK_TAGS and not _BOILERPLATE_WORDS.isdisjoint(words))
        or not (in_main or _HEADER_WORDS.isdisjoint([tag, *words[:1]]))
    )
    # Strip numeric suffixes, as in post-17: they identify the page, not a position in the layout.
    label = " ".join([tag, *_NUMBERING.sub("", names).split()[:1]])
    node = get_child(parent.node, label) if tag in _BLOCK_TAGS else parent.node
    article = parent.article or (node if is_article else None)
    mark = _Mark(tag, parent.mark) if is_boilerplate else parent.mark
    return _Element(tag, node, article, in_main, parent.in_link or tag == "a", mark)


def match_trees(template: tuple, shape: tuple) -> tuple[int, dict]:
    """Align two shapes by simple tree matching (Yang, Software: Practice and Experience 1991).

    Matched nodes must have equal labels, matched parents and the same sibling order. Returns the
    maximum number of matched nodes and the alignment, which maps each matched child index of
    ``shape`` to the template child index and the alignment of their subtrees.
    """
    if template[0] != shape[0]:
        return 0, {}
    # Each dynamic programming cell holds its best score and a linked list of the matched pairs.
    prev_row = [(0, None)] * len(shape)
    for i, template_child in enumerate(template[1:]):
        row = [(0, None)]
        for j, child in enumerate(shape[1:]):
            size, child_alignment = match_trees(template_child, child)
            best = row[j] if row[j][0] > prev_row[j + 1][0] else prev_row[j + 1]
            if prev_row[j][0] + size > best[0]:
                best = (prev_row[j][0] + size, (j, i, child_alignment, prev_row[j][1]))
            row.append(best)
        prev_row = row
    (size, pair), alignment = prev_row[-1], {}
    while pair:
        j, i, child_alignment, pair = pair
        alignment[j] = (i, child_alignment)
    return size + 1, alignment


def iter_slot_names(shape: tuple, alignment: dict, path: str = "/") -> Iterator[str]:
    """Yield each node's path in preorder, using template indices if matched and labels if not."""
    yield path
    for j, child in enumerate(shape[1:]):
        segment, child_alignment = alignment.get(j, (child[0], {}))
        yield from iter_slot_names(child, child_alignment, f"{path}{segment}/")
