"""Extract the article from an HTML page using the site's template.

A *slot* is the text directly inside a container element. The article is in the slot with the most page-specific prose
(non-link text). Slots known to the template use their site-wide mean, so a short article still outranks a long advert.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate, islice
from typing import NamedTuple

from spanledger.llm.html_tokens import CONTAINER_TAGS, HEADINGS, Block, Element, Page

_ARTICLE_TAGS = ("article", "main")

# A slot's score is multiplied by the bonus if it is inside <article> or <main>, and again if it contains one of the
# first few blocks starting at a headline.
_MARKUP_BONUS = 3
_HEADED_BLOCKS = 3

# Template text keeps a small weight, so a site that serves one article under many URLs does not lose it.
_FIXED_TEXT_WEIGHT = 0.1

# A list or container with less than this fraction of its text outside links is treated as navigation.
_MIN_PROSE_SHARE = 0.25


class TemplateToken(NamedTuple):
    """A token's count on each page containing it (``times``, 0 if it varies) and its slot's mean ``prose`` length."""

    times: int
    prose: float


Template = Mapping[int, TemplateToken]


def count_prose_by_slot(page: Page) -> Counter[int]:
    """Count the characters outside links and boilerplate for each slot role."""
    prose_by_role = Counter()
    for container, blocks in _group_blocks_by_slot(
        _non_boilerplate_blocks(page), {}
    ).items():
        prose_by_role[container.role] += sum(block.prose for block in blocks)
    return prose_by_role


def extract_article_text(page: Page, template: Template) -> str:
    """Return the article's blocks joined by blank lines. With an empty template, scoring uses this page alone."""
    blocks = _non_boilerplate_blocks(page)
    if not blocks:
        return ""
    slots = _group_blocks_by_slot(blocks, template)
    headline_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element.tag == "h1" and block.role not in template
    ]
    near_headline = {
        block.element
        for i in headline_indices
        for block in blocks[i : i + _HEADED_BLOCKS]
    }
    in_article = _find_subtree_elements(
        page, lambda element: element.tag in _ARTICLE_TAGS
    )

    def estimate_prose(slot: Element) -> float:
        return (
            template[slot.role].prose
            if _template_occurrences(slot, template) == 1
            else sum(block.prose for block in slots[slot])
        )

    def count_template_prose(slot: Element) -> int:
        return sum(block.prose for block in slots[slot] if block.role in template)

    def score_slot(slot: Element) -> float:
        bonus_count = (slot in in_article) + any(
            block.element in near_headline for block in slots[slot]
        )
        return (
            estimate_prose(slot) - (1 - _FIXED_TEXT_WEIGHT) * count_template_prose(slot)
        ) * _MARKUP_BONUS**bonus_count

    best_slot = max(slots, key=score_slot)
    active_template = (
        template
        if count_template_prose(best_slot)
        < (1 - _FIXED_TEXT_WEIGHT) * estimate_prose(best_slot)
        else {}
    )
    article = _article_elements(
        page, best_slot, _find_article_container(best_slot, template), active_template
    )
    titles = [
        blocks[i].element
        for i in headline_indices
        if blocks[i].element.start < best_slot.end
    ]
    if article.isdisjoint(titles):
        article.update(titles[-1:])
    return "\n\n".join(
        block.text
        for block in blocks
        if block.element in article and block.role not in active_template
    )


def _template_occurrences(element: Element, template: Template) -> int | None:
    return template[element.role].times if element.role in template else None


def _group_blocks_by_slot(
    blocks: list[Block], template: Template
) -> dict[Element, list[Block]]:
    """Group blocks by slot. Repeated text-only siblings count as paragraphs of their enclosing container."""
    sibling_counts = Counter(
        (element.parent, element.role)
        for element in {block.element for block in blocks}
    )
    slots = defaultdict(list)
    for block in blocks:
        element, occurrences = block.element, _template_occurrences(
            block.element, template
        )
        is_repeated = (
            sibling_counts[element.parent, element.role] > 1
            if occurrences is None
            else occurrences == 0
        )
        slots[
            (
                element.parent.box
                if is_repeated and element.end - element.start == 1
                else element.box
            )
        ].append(block)
    return slots


def _find_subtree_elements(
    page: Page, predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match the predicate, along with their descendants."""
    found = set()
    for element in page.elements:
        if element.parent in found or predicate(element):
            found.add(element)
    return found


def _find_ancestors_of_tag(page: Page, tag: str) -> set[Element]:
    """Return the elements that have a descendant with the given tag."""
    ancestors = set()
    for element in reversed(page.elements):
        if element.tag == tag or element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def _make_subtree_sum(block_values: Iterable[int]) -> Callable[[Element], int]:
    """Return a function that sums the per-block values over an element's subtree."""
    prefix_sums = [0, *accumulate(block_values)]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.start]


def _iter_self_and_ancestors(element: Element | None) -> Iterable[Element]:
    while element:
        yield element
        element = element.parent


def _non_boilerplate_blocks(page: Page) -> list[Block]:
    """Return the blocks outside elements flagged as boilerplate.

    The flag is ignored on a headline wrapper that is an article or holds most of the prose, such as
    ``<div class="content-sidebar">``, on a container around ``<main>``, and on a form around an ``<article>``.
    The title in an article's own header is kept.
    """
    count_prose = _make_subtree_sum(block.prose for block in page.blocks)
    count_headlines = _make_subtree_sum(
        block.element.tag == "h1" for block in page.blocks
    )
    half_page_prose = count_prose(page.elements[0]) / 2
    main_ancestors = _find_ancestors_of_tag(page, "main")
    article_ancestors = _find_ancestors_of_tag(page, "article")

    def is_flag_reliable(element: Element) -> bool:
        may_wrap = element.tag in CONTAINER_TAGS or element.tag == "form"
        is_main_content = (
            element.tag in _ARTICLE_TAGS or count_prose(element) > half_page_prose
        )
        is_page_wrapper = element in main_ancestors or (
            element.tag == "form" and element in article_ancestors
        )
        return not (
            may_wrap
            and (is_page_wrapper or (is_main_content and count_headlines(element)))
        )

    def is_title(element: Element) -> bool:
        if element.tag != "h1" and not (
            element.tag in HEADINGS and element.parent.tag == "header"
        ):
            return False
        owner = next(
            (
                node
                for node in islice(_iter_self_and_ancestors(element), 3)
                if node not in boilerplate
            ),
            element,
        )
        return owner.tag in _ARTICLE_TAGS

    boilerplate = _find_subtree_elements(
        page, lambda element: element.is_marked and is_flag_reliable(element)
    )
    return [
        block
        for block in page.blocks
        if block.element not in boilerplate or is_title(block.element)
    ]


def _find_article_container(best_slot: Element, template: Template) -> Element:
    """Return the element containing the whole article, as the best slot may be only one section or paragraph."""
    if article := next(
        (
            element
            for element in _iter_self_and_ancestors(best_slot)
            if element.tag == "article"
        ),
        None,
    ):
        return article
    occurrences = _template_occurrences(best_slot, template)
    is_fragment = (
        best_slot.tag == "section"
        or occurrences == 0
        or (occurrences is None and best_slot.end - best_slot.start == 1)
    )
    return best_slot.parent.box if best_slot.parent and is_fragment else best_slot


def _article_elements(
    page: Page, best_slot: Element, container: Element, template: Template
) -> set[Element]:
    """Return the container's subtree without embedded boilerplate.

    Excludes link lists, and containers that hold template text or that the template places after the article's start.
    """
    count_prose = _make_subtree_sum(block.prose for block in page.blocks)
    count_characters = _make_subtree_sum(len(block.text) for block in page.blocks)
    count_template_blocks = _make_subtree_sum(
        block.role in template for block in page.blocks
    )
    best_slot_path = set(_iter_self_and_ancestors(best_slot))
    paragraphs = (
        block.element
        for block in page.blocks
        if block.element.box is best_slot and block.element.tag == "p"
    )
    start = next((paragraph.start for paragraph in paragraphs), best_slot.end)

    def is_embedded_boilerplate(element: Element) -> bool:
        if element in best_slot_path or not (
            element.tag in CONTAINER_TAGS or element.tag in ("ul", "ol")
        ):
            return False
        is_template_slot = (
            element.tag in ("div", "section")
            and _template_occurrences(element, template) == 1
            and element.start >= start
        )
        is_from_template = element.role != best_slot.role and (
            is_template_slot or count_template_blocks(element) > 0
        )
        return is_from_template or count_prose(
            element
        ) < _MIN_PROSE_SHARE * count_characters(element)

    return _find_subtree_elements(
        page, lambda element: element is container
    ) - _find_subtree_elements(page, is_embedded_boilerplate)
