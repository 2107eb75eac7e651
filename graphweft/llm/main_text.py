"""Extract the main text of a single page, given the subtree hashes of its site's template.

Subtree frequency is the primary signal. It misses ads that appear on only a few pages, so elements
explicitly marked up as boilerplate are removed too. Weak hints, such as one keyword in a longer class name,
are used only when frequency gives no signal, and never on an element that holds most of the page's text.
"""

import re
from collections import Counter
from collections.abc import Iterable, Set
from itertools import accumulate

from graphweft.llm.html_outline import Element, Outline, tokenize_labels, with_ancestors
from graphweft.llm.html_panels import find_panels

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav object select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related share sidebar social sponsor sponsored subscribe".split()
)
# Qualifiers, such as position or owner, that don't change the meaning of a boilerplate label.
_NEUTRAL_WORDS = frozenset(
    "area articles bar block bottom box button buttons container form icons item items left links list main "
    "media posts primary reader right section site slot stories top unit user widget wrapper".split()
)
# These mark the site header, except inside an article, where such elements contain its title.
_HEADER_WORDS = frozenset({"header", "masthead"})
# Body text elements. Their labels describe the topic, and their links are part of the text.
_PROSE_TAGS = frozenset("blockquote figcaption h1 h2 h3 h4 h5 h6 p pre".split())
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)
_MAX_LINK_DENSITY = 0.7

ElementLabels = dict[Element, list[Set[str]]]


def extract_article_text(
    page: Outline, template: Set[int], fixed_template: Set[int]
) -> str:
    """Remove template and boilerplate elements, and join the remaining blocks with line feeds.

    Panels whose structural hash is in `template` are always removed. If the page marks up its article, only
    the article is read and only `fixed_template` is removed from it, unless that covers most of its text,
    which means the site simply has many copies of the article. Otherwise all of `template` is removed.
    """
    n_pieces = len(page.pieces)
    labels = {element: tokenize_labels(element) for element in page.elements}
    panels = [
        panel.element
        for panel in find_panels(page, template)
        if panel.shape in template
    ]
    main_elements = [el for el in page.elements if _is_main(el, labels)]
    titles = [
        el for el in page.elements if el.tag == "h1" and el.fingerprint not in template
    ]
    removed = _with_descendants(
        page,
        {*panels, *_find_explicit_boilerplate(page, labels, main_elements, titles)},
    )
    body_chars = _count_body_text_chars(page, removed, template)
    articles = _find_content_elements(page, removed, body_chars, main_elements, titles)
    use_hints = not panels and not any(el.tag == "article" for el in articles)
    half_body_chars = sum(body_chars[el] for el in articles or [page.root]) / 2
    likely_boilerplate = (
        el
        for el in page.elements
        if el.tag == "form" or (use_hints and _has_boilerplate_hint(el, labels))
    )
    removed |= {
        el for el in likely_boilerplate if body_chars[el] <= half_body_chars
    } - with_ancestors(articles)

    template_hashes = fixed_template if articles else template
    template_mask = _build_piece_mask(
        [el for el in page.elements if el.fingerprint in template_hashes], n_pieces
    )
    keep_mask = [
        is_content and not is_removed
        for is_content, is_removed in zip(
            _build_piece_mask(articles or [page.root], n_pieces),
            _build_piece_mask(removed, n_pieces),
        )
    ]
    non_template_mask = [
        keep and not is_template for keep, is_template in zip(keep_mask, template_mask)
    ]
    if not articles or 2 * _count_chars(page, non_template_mask) >= _count_chars(
        page, keep_mask
    ):
        keep_mask = non_template_mask
    return _join_blocks(page, keep_mask, drop_link_lists=use_hints and not articles)


def _find_explicit_boilerplate(
    page: Outline,
    labels: ElementLabels,
    main_elements: list[Element],
    titles: list[Element],
) -> list[Element]:
    """Return the elements that are hidden, or marked as boilerplate by their tag or by a whole label.

    Elements that contain the main content, an article's title, or a title plus most of the text are exempt.
    """
    article_mask = _build_piece_mask(
        [el for el in page.elements if el.tag == "article"] + main_elements,
        len(page.pieces),
    )
    headings = [el for el in page.elements if el.tag == "h1" and article_mask[el.first]]
    protected = with_ancestors(main_elements + headings[:1])
    protected |= {
        el for el in with_ancestors(titles) if 2 * el.n_chars > page.root.n_chars
    }

    def has_matching_label(element: Element, keywords: Set[str]) -> bool:
        return any(
            label & keywords and label - keywords <= _NEUTRAL_WORDS
            for label in labels[element]
        )

    def is_boilerplate(element: Element) -> bool:
        is_header = element.tag == "header" or has_matching_label(
            element, _HEADER_WORDS
        )
        return (
            element.tag in _BOILERPLATE_TAGS
            or has_matching_label(element, _BOILERPLATE_WORDS)
            or (is_header and not article_mask[element.first])
            or bool(element.attributes and _HIDDEN_PATTERN.search(element.attributes))
        )

    return [
        element
        for element in page.elements
        if element not in protected and is_boilerplate(element)
    ]


def _is_main(element: Element, labels: ElementLabels) -> bool:
    return element.tag == "main" or (
        element.tag == "div" and set().union(*labels[element]) == {"main"}
    )


def _has_boilerplate_hint(element: Element, labels: ElementLabels) -> bool:
    has_topic_labels = element.tag in _PROSE_TAGS or element.tag == "section"
    return not has_topic_labels and any(
        label & _BOILERPLATE_WORDS or label & _HEADER_WORDS for label in labels[element]
    )


def _count_body_text_chars(
    page: Outline, removed: Set[Element], template: Set[int]
) -> Counter[Element]:
    """Count characters per element outside links and removed subtrees. Template text counts only if no other remains."""
    for excluded_hashes in (template, ()):
        excluded_chars: Counter[Element] = Counter()
        for element in reversed(page.elements):
            if (
                element.tag == "a"
                or element in removed
                or element.fingerprint in excluded_hashes
            ):
                excluded_chars[element] = element.n_chars
            excluded_chars[element.parent] += excluded_chars[element]
        if excluded_chars[page.root] < page.root.n_chars:
            break
    return Counter(
        {
            element: element.n_chars - excluded_chars[element]
            for element in (page.root, *page.elements)
        }
    )


def _find_content_elements(
    page: Outline,
    removed: Set[Element],
    body_chars: Counter[Element],
    main_elements: list[Element],
    titles: list[Element],
) -> list[Element]:
    """Return the `article` elements if they hold all titles or half the main region's body text, else `main_elements`.

    If the region has no title, a third of the text is enough. Articles outside the main content are skipped
    as teasers, as are articles without a title when the longest article has one.
    """
    region = _with_descendants(page, set(main_elements or [page.root])) - removed
    articles = _get_outermost_elements(
        el for el in page.elements if el.tag == "article" and el in region
    )
    article_mask = _build_piece_mask(articles, len(page.pieces))
    title_in_article = [article_mask[el.first] for el in titles if el in region]
    has_all_titles = bool(title_in_article) and all(title_in_article)
    n_region_chars = sum(
        body_chars[el] for el in _get_outermost_elements(main_elements) or [page.root]
    )
    has_enough_text = (
        sum(body_chars[el] for el in articles) * (2 if title_in_article else 3)
        >= n_region_chars
    )
    if articles and (
        has_all_titles or has_enough_text or not any(el.n_chars for el in articles)
    ):
        title_ancestors = with_ancestors(titles)
        longest_article = max(articles, key=body_chars.get)
        return [
            el
            for el in articles
            if el in title_ancestors or longest_article not in title_ancestors
        ]
    return _get_outermost_elements(main_elements)


def _join_blocks(page: Outline, keep_mask: list[bool], drop_link_lists: bool) -> str:
    link_mask, prose_mask = (
        _build_piece_mask(
            [el for el in page.elements if drop_link_lists and el.tag in tags],
            len(page.pieces),
        )
        for tags in ({"a"}, _PROSE_TAGS)
    )
    blocks, pieces, n_link_chars = [], [], 0
    for piece, keep, is_link, is_prose in zip(
        [*page.pieces, None], keep_mask, link_mask, prose_mask
    ):
        if piece is None:
            block = " ".join("".join(pieces).split())
            if n_link_chars < _MAX_LINK_DENSITY * len(block):
                blocks.append(block)
            pieces, n_link_chars = [], 0
        elif keep:
            pieces.append(piece)
            n_link_chars += (is_link and not is_prose) * len(piece.strip())
    return "\n".join(blocks)


def _get_outermost_elements(elements: Iterable[Element]) -> list[Element]:
    """Return the elements that aren't nested in any of the others. The input must be in document order."""
    outermost: list[Element] = []
    for element in elements:
        if not outermost or element.first >= outermost[-1].stop:
            outermost.append(element)
    return outermost


def _with_descendants(page: Outline, selected: set[Element]) -> set[Element]:
    for element in page.elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _build_piece_mask(elements: Iterable[Element], n_pieces: int) -> list[bool]:
    """Return a mask of the text fragments inside any of the elements, with one extra trailing entry."""
    deltas = [0] * (n_pieces + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.stop] -= 1
    return list(map(bool, accumulate(deltas)))


def _count_chars(page: Outline, mask: list[bool]) -> int:
    return sum(
        len(piece.strip()) for piece, keep in zip(page.pieces, mask) if keep and piece
    )
