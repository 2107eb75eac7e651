"""Find the layout subtrees (panels) around a page's main content and hash them by structure.

Menus, ads and teasers keep the same position and tags while their text changes from page to page.
When hashed without that text, they recur like the rest of a site's template. The main content also has
a recurring structure, so it is first located by its title and its share of the text, then excluded.
"""

from collections import Counter
from collections.abc import Set
from dataclasses import dataclass

import xxhash

from graphweft.llm.html_outline import Element, Outline, tokenize_labels, with_ancestors

# Layout elements, as opposed to the paragraphs and headings of body text.
_PANEL_TAGS = frozenset(
    "aside center div footer form header menu nav section table td tr ul".split()
)


@dataclass(frozen=True)
class Panel:
    """A subtree that branches off the path from the root to the main content.

    `shape` is a structural hash of its tag path, its own and its parent's labels, and its block nesting.
    `is_outside` is true if this page alone shows that the main content is in a different subtree.
    """

    element: Element
    shape: int
    is_outside: bool


def find_panels(page: Outline, template: Set[int] = frozenset()) -> list[Panel]:
    """Return a page's panels. There are none inside an `article` element or on a page without a title.

    A heading in `template` is treated as the site name rather than a title. A sibling of the main
    content with the same tag and labels is treated as a continuation of it rather than a panel.
    """
    title_ancestors = with_ancestors(
        el for el in page.elements if el.tag == "h1" and el.fingerprint not in template
    )
    content_path = _find_content_path(page, title_ancestors) if title_ancestors else {}
    label_hashes = {element: _hash_tag_and_labels(element) for element in content_path}
    panel_roots: dict[Element, Element] = {}
    block_paths: dict[Element, set[int]] = {}
    for element in page.elements:
        parent = element.parent
        if parent in panel_roots:
            panel_roots[element] = panel_roots[parent]
        elif (
            parent in content_path
            and parent.tag != "article"
            and element.tag in _PANEL_TAGS
            and element not in title_ancestors
        ):
            if _hash_tag_and_labels(element) != label_hashes.get(content_path[parent]):
                panel_roots[element] = element
        if element.is_block and element in panel_roots:
            block_paths.setdefault(panel_roots[element], set()).add(element.path)
    return [
        Panel(
            element,
            _hash(
                label_hashes[element.parent],
                _hash_tag_and_labels(element),
                *sorted(paths)
            ),
            bool(content_path[element.parent]),
        )
        for element, paths in block_paths.items()
    ]


def _find_content_path(
    page: Outline, title_ancestors: Set[Element]
) -> dict[Element, Element | None]:
    """Starting at the root, map each element to the child that contains a title and most of the page's body text."""
    excluded_chars: Counter[Element] = Counter()
    for element in reversed(page.elements):
        if element.tag in ("a", "h1"):
            excluded_chars[element] = element.n_chars
        excluded_chars[element.parent] += excluded_chars[element]

    content_path = {}
    current = page.root
    half_body_chars = (page.root.n_chars - excluded_chars[page.root]) / 2
    for element in page.elements:
        if current.tag == "article":
            break
        if (
            element.parent is current
            and element in title_ancestors
            and element.n_chars - excluded_chars[element] > half_body_chars
        ):
            content_path[current], current = element, element
    return content_path | {current: None}


def _hash_tag_and_labels(element: Element) -> int:
    return _hash(element.tag, *sorted(set().union(*tokenize_labels(element))))


def _hash(*parts: int | str) -> int:
    return xxhash.xxh3_64_intdigest(repr(parts).encode()) >> 1
