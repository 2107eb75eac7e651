"""A lenient single-pass HTML parser that extracts a page's text and hashes its element subtrees."""

import re
from collections import defaultdict
from collections.abc import Iterable, Set
from html import unescape

import xxhash

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Inline elements whose end tag also closes any blocks left open inside them.
_CONTAINER_TAGS = frozenset("a button object select svg template".split())
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that implicitly close an open element, mapped to (tags they close, scope boundary tags).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|<[!?][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Eight digits already exceed the Unicode range, and `unescape` raises on references with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifier classes such as `has-sidebar` and `tag-social` describe an element but don't identify its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|no|tag|category)[-_][\w-]*"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")


class Element:
    """An HTML element spanning the text fragments `Outline.pieces[first:stop]`.

    Its `fingerprint` hashes its ancestors' tags and all tags and text in its subtree. Attributes are
    excluded because they often differ between pages that share a template.
    """

    def __init__(self, tag: str, attributes: str, parent: "Element | None", first: int):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.first = self.stop = first
        self.is_block = tag in _BLOCK_TAGS
        self.depth = parent.depth + 1 if parent else 0
        self.block_depth = (
            parent.block_depth if parent and not self.is_block else self.depth
        )
        self.path = xxhash.xxh3_64_intdigest(tag.encode(), parent.path if parent else 0)
        self.content: list[str] = []
        self.fingerprint = self.n_chars = 0


class Outline:
    """A parsed page: `elements` in document order and text fragments in `pieces`, where None ends a block.

    Comments, scripts, styles and the title are skipped. Unclosed tags are closed with their
    parent, unmatched end tags are ignored, and nesting depth is unlimited.
    """

    def __init__(self, html: str):
        self.pieces: list[str | None] = []
        self.root = self._current = Element("", "", None, 0)
        self.elements: list[Element] = []
        self._depths: dict[str, list[int]] = defaultdict(list, {"": [0]})
        parts = _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self.pieces.append(text)
        if trimmed := text.strip():
            self._current.content.append(trimmed)
            self._current.n_chars += len(trimmed)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
        elif tag == "a":
            self._end("a")
        elif tag == "br":
            self.pieces.append(" ")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            innermost = max(
                tags_to_close | scope_tags,
                key=lambda candidate: self._depths[candidate][-1:],
            )
            if innermost in tags_to_close:
                self._end(innermost)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._current = Element(tag, attributes, self._current, len(self.pieces))
            self.elements.append(self._current)
            self._depths[tag].append(self._current.depth)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag. Ordinary inline tags only match within the current block."""
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _CONTAINER_TAGS
            or depths[-1] > self._current.block_depth
        ):
            while self._close() != tag:
                pass
        elif tag == "p":
            self.pieces.append(None)

    def _close(self) -> str:
        element, self._current = self._current, self._current.parent
        element.stop = len(self.pieces)
        element.fingerprint = (
            xxhash.xxh3_64_intdigest("\0".join(element.content).encode(), element.path)
            >> 1
        )
        self._depths[element.tag].pop()
        if element.is_block:
            self.pieces.append(None)
        if element.parent and element.n_chars:
            element.parent.content.append(f"\1{element.fingerprint}")
            element.parent.n_chars += element.n_chars
        return element.tag


def tokenize_labels(element: Element) -> list[Set[str]]:
    """Split each class, id and role label into a set of lowercase words, stripping trailing digits."""
    if not element.attributes or element.tag in ("html", "body"):
        return []
    labels = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(_LABEL_ATTRIBUTE_PATTERN.findall(element.attributes))
    )
    return [
        {word.lower().rstrip("0123456789") for word in _WORD_PATTERN.findall(label)}
        - {""}
        for label in labels.split()
    ]


def with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
