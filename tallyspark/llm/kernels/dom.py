"""Parse arbitrary HTML into a tree of blocks, and align two trees with simple tree matching.

Only elements that break the text flow become nodes. Repeated siblings, such as article paragraphs
or menu items, are collapsed into one node, so pages generated from the same template produce the
same small tree regardless of their length.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# The page zone a node belongs to, inferred from the markup. FURNITURE marks boilerplate.
UNMARKED, MAIN, ARTICLE, FORM, FURNITURE = range(5)

# Elements beyond these limits are attached to an ancestor or merged with a sibling. No text is lost.
MAX_DEPTH = 100
MAX_CHILDREN = 64

_REPEATING_TAGS = frozenset(
    "p li dt dd tr h2 h3 h4 h5 h6 ul ol dl pre blockquote figure".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog button select svg".split())
_BLOCK_TAGS = (
    _REPEATING_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address article caption center details div fieldset figcaption form h1 header hgroup main "
        "section summary table td th".split()
    )
)
_NON_NODE_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z)
           | \Z )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Class names, ids and roles commonly used for boilerplate around an article.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?"
    r"|complementary|consent|contentinfo|cookies?|footer|menu|nav|navbar|navigation|newsletter"
    r"|notice|popup|promo|related|share|sidebar|social|sponsor[a-z]*)(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(r"(?<!\S)(?:site.|page.)?(?:header|masthead)(?!\S)")


class Block(NamedTuple):
    node: int
    text: str
    link_chars: int


class Page:
    """A parsed page's tree and text blocks. Node 0 is the root, and parents precede children."""

    def __init__(self, source: str | None):
        self.labels = [""]
        self.parents = [0]
        self.zones = [UNMARKED]
        self.blocks: list[Block] = []
        self._depths, self._child_counts = [0], [0]
        self._shared: dict[tuple[int, str, int], int] = {}
        self._open, self._open_tags = [("", 0)], Counter()
        self._pending: list[str] = []
        self._link_chars = 0
        self._read(source or "")

    def layout(self) -> str:
        """Serialize the tree without its text: one line per node, with its parent and label."""
        return "\n".join(
            f"{parent} {label}" for parent, label in zip(self.parents, self.labels)
        )

    def is_headline(self, node: int) -> bool:
        return self.labels[node].startswith("h1")

    def ancestors(self, node: int) -> set[int]:
        """Return the node and all of its ancestors."""
        return {node} | self.ancestors(self.parents[node]) if node else {0}

    def _read(self, source: str) -> None:
        parts = iter(_MARKUP_PATTERN.split(source))
        self._pending.append(_unescape_html(next(parts)))
        in_link = False
        for _, closing_slash, tag, attributes, text in zip(*[parts] * 5):
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not closing_slash
            elif tag in ("br", "hr"):
                self._pending.append(" ")
            elif closing_slash:
                self._end(tag)
            elif tag and tag not in _NON_NODE_TAGS:
                self._start(tag, attributes)
            if text:
                text = _unescape_html(text)
                self._pending.append(text)
                self._link_chars += len(text.strip()) if in_link else 0
        self._finish_block()

    def _start(self, tag: str, attributes: str) -> None:
        names, is_hidden = (
            _parse_names_and_hidden(attributes) if attributes else ("", False)
        )
        is_boilerplate = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or bool(_BOILERPLATE_NAME_PATTERN.search(names))
        )
        if not (is_boilerplate or tag in _BLOCK_TAGS) or (
            tag == "svg" and attributes.endswith("/")
        ):
            return
        self._finish_block()
        while tag in _BLOCK_TAGS and self._open[-1][0] in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop()

        parent = self._open[-1][1]
        zone = _classify_zone(tag, names, is_boilerplate, self.zones[parent])
        label = f"{tag} {names}".rstrip()
        if self._depths[parent] >= MAX_DEPTH:
            parent = self.parents[parent]
        if (
            self._child_counts[parent] >= MAX_CHILDREN
            and (parent, label, zone) not in self._shared
        ):
            label = "*"
        node = len(self.labels)
        if tag in _REPEATING_TAGS or label == "*":
            node = self._shared.setdefault((parent, label, zone), node)
        if node == len(self.labels):
            self._add_node(parent, label, zone)
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _add_node(self, parent: int, label: str, zone: int) -> None:
        self.labels.append(label)
        self.parents.append(parent)
        self.zones.append(zone)
        self._depths.append(self._depths[parent] + 1)
        self._child_counts.append(0)
        self._child_counts[parent] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            self._finish_block()
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._finish_block()

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _finish_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(Block(self._open[-1][1], text, self._link_chars))
            self._pending.clear()
            self._link_chars = 0


def align(layout: str, wrapper: str) -> dict[int, int]:
    """Return a maximum matching of layout nodes to wrapper nodes that preserves labels, ancestry
    and sibling order (Yang, 1991). Ties are broken in favor of earlier siblings."""
    (labels, children), (wrapper_labels, wrapper_children) = _parse_layout(
        layout
    ), _parse_layout(wrapper)

    def match_subtrees(node: int, slot: int) -> list[tuple[int, int]]:
        if labels[node] != wrapper_labels[slot]:
            return []
        child_nodes = children[node]
        child_slots = wrapper_children[slot]
        matches = [
            [match_subtrees(child, other) for other in child_slots]
            for child in child_nodes
        ]
        scores = [[0] * (len(child_slots) + 1) for _ in range(len(child_nodes) + 1)]
        for i in reversed(range(len(child_nodes))):
            for j in reversed(range(len(child_slots))):
                match_score = scores[i + 1][j + 1] + len(matches[i][j])
                scores[i][j] = max(match_score, scores[i + 1][j], scores[i][j + 1])

        pairs, i, j = [(node, slot)], 0, 0
        while scores[i][j]:
            if matches[i][j] and scores[i][j] == scores[i + 1][j + 1] + len(
                matches[i][j]
            ):
                pairs += matches[i][j]
                i, j = i + 1, j + 1
            elif scores[i][j] == scores[i + 1][j]:
                i += 1
            else:
                j += 1
        return pairs

    return dict(match_subtrees(0, 0))


def slots(layout: str, wrapper: str) -> list[int]:
    """Return each node's slot: its matching wrapper node or, if unmatched, a negative hash that is
    stable across pages with the same optional element in the same position."""
    slot_by_node, (labels, children) = align(layout, wrapper), _parse_layout(layout)
    for parent, nodes in enumerate(children):
        label_counts: Counter[str] = Counter()
        for node in (node for node in nodes if node not in slot_by_node):
            label_counts[labels[node]] += 1
            slot_key = (
                f"{slot_by_node[parent]} {label_counts[labels[node]]} {labels[node]}"
            )
            slot_by_node[node] = -1 - zlib.crc32(slot_key.encode())
    return [slot_by_node[node] for node in range(len(labels))]


def _parse_layout(layout: str) -> tuple[list[str], list[list[int]]]:
    nodes = [line.split(" ", 1) for line in layout.split("\n")]
    children: list[list[int]] = [[] for _ in nodes]
    for node, (parent, _) in enumerate(nodes[1:], start=1):
        children[int(parent)].append(node)
    return [label for _, label in nodes], children


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A character reference with thousands of digits is too long for `int`, and invalid anyway.
        return html.unescape(
            re.sub("&#[0-9]{1000,};?", "\N{REPLACEMENT CHARACTER}", text)
        )


def _parse_names_and_hidden(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id, role and itemprop without digits, and whether it is hidden."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return " ".join(re.sub("[0-9]+", "", names).split()), is_hidden


def _classify_zone(tag: str, names: str, is_boilerplate: bool, parent_zone: int) -> int:
    if tag == "main":
        return ARTICLE if parent_zone == ARTICLE else MAIN
    if is_boilerplate or parent_zone == FURNITURE:
        return FURNITURE
    # Some sites wrap the whole page in a form, so an article overrides an enclosing form.
    if tag == "article" or "articlebody" in names:
        return ARTICLE
    if tag == "form":
        return FORM
    is_header = tag == "header" or _HEADER_NAME_PATTERN.search(names)
    return FURNITURE if is_header and parent_zone == UNMARKED else parent_zone
