"""Build a page template from a host's equivalence classes and use it to extract article text."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from tripgauge.llm.markup import HEADING_TAGS, Block, Element, Page, hash_int64

# Token kinds: candidate article containers (identified by name or by index), other elements, text.
SLOT, NUMBERED_SLOT, MARKUP, TEXT = range(4)

_SLOT_TAGS = frozenset(
    ["", "article", "center", "div", "form", "main", "section", "td"]
)
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_MIN_LAYOUT_SHARE = 1 / 3
_MIN_ARTICLE_SHARE = 1 / 4


class Token(NamedTuple):
    """Statistics for an element or text in one role, aggregated over a host's pages that have it.

    ``prose`` is its character count, excluding links and page chrome (``furniture``). The last
    three fields summarise the position of its first occurrence on each page.
    """

    token: int
    parent: int | None
    kind: int
    pages: int
    prose: int
    earliest: int
    mean_position: float
    latest: int


class TokenClass(NamedTuple):
    """Tokens that always co-occur in the same order, nested in the class at index ``parent``.

    ``slots`` pairs elements with their mean variable prose length per page. ``fixed`` lists the
    class's text tokens, and ``boxes`` its boilerplate elements, which are excluded from any
    enclosing article.
    """

    parent: int | None
    tokens: list[int]
    slots: list[tuple[int, float]]
    fixed: list[int]
    boxes: list[int]


def page_tokens(page: Page) -> list[list]:
    """Return ``[token, parent, kind, position, count, prose]`` per distinct non-chrome token."""
    prefix_sums = _prose_prefix_sums(page, set())
    rows = {}
    for element in page.elements:
        if not element.furniture:
            parent = element.parent and element.parent.role
            new_row = [
                element.role,
                parent,
                _token_kind(element),
                element.position,
                0,
                0,
            ]
            row = rows.setdefault(element.role, new_row)
            row[-2] += 1
            row[-1] += prefix_sums[element.end] - prefix_sums[element.first]
    for block in page.blocks:
        if not block.element.furniture:
            token = block.token
            row = rows.setdefault(
                token, [token, block.element.role, TEXT, block.position, 0, 0]
            )
            row[-2] += 1
            row[-1] += block.unlinked
    return list(rows.values())


def layout_of(page: Page) -> int:
    """Hash the page's top-level elements that are or contain slots, descending into wrappers.

    A wrapper contains most of the page's slots and has no heading or paragraph as a direct child.
    """
    slots = _infer_page_slots(page)
    slot_counts = Counter()
    children = defaultdict(list)
    by_role = {
        element.role: element for element in page.elements[1:] if not element.furniture
    }
    for role, element in reversed(by_role.items()):
        slot_counts[role] += role in slots
        slot_counts[element.parent.role] += slot_counts[role]
        children[element.parent.role].append(element)

    root = page.elements[0].role
    top_level = list(children[root])
    for element in top_level:
        child_elements = children[element.role]
        is_content = element.tag == "article" or any(
            child.tag in _PROSE_TAGS for child in child_elements
        )
        if 2 * slot_counts[element.role] > slot_counts[root] and not is_content:
            top_level.extend(child_elements)
    return hash_int64(
        str(sorted(element.role for element in top_level if slot_counts[element.role]))
    )


def build_class_tree(classes: Sequence[Sequence[Token]]) -> list[TokenClass]:
    """Arrange the valid equivalence classes as a tree, with parents listed before children.

    A class whose tokens are nested in different classes is split by enclosing class. A class whose
    token order varies between pages is invalid and is dropped along with its descendants.
    """
    input_class_of = {
        token.token: i for i, tokens in enumerate(classes) for token in tokens
    }
    children = defaultdict(list)
    for token in sorted(token for tokens in classes for token in tokens):
        children[token.parent].append(token)

    bfs_order = list(children[None])
    members = defaultdict(list)
    class_ids = {}
    class_of = {}
    for token in bfs_order:
        bfs_order.extend(children[token.token])
        class_id = parent_id = class_of.get(token.parent)
        if input_class_of[token.token] != input_class_of.get(token.parent):
            class_id = class_ids.setdefault(
                (parent_id, input_class_of[token.token]), len(class_ids)
            )
        class_of[token.token] = class_id
        members[class_id].append(token)

    slots, boxes = _score_slots(bfs_order)
    template, template_index = [], {None: None}
    for (parent_id, _), class_id in class_ids.items():
        tokens = sorted(members[class_id], key=lambda token: token.mean_position)
        in_order = all(
            a.earliest < b.earliest and a.latest < b.latest for a, b in pairwise(tokens)
        )
        if in_order and parent_id in template_index:
            template_index[class_id], ids = len(template), [
                token.token for token in tokens
            ]
            class_slots = [
                (token_id, slots[token_id]) for token_id in ids if token_id in slots
            ]
            fixed = [token.token for token in tokens if token.kind == TEXT]
            class_boxes = [token_id for token_id in ids if token_id in boxes]
            template.append(
                TokenClass(
                    template_index[parent_id], ids, class_slots, fixed, class_boxes
                )
            )
    return template


def _score_slots(bfs_order: list[Token]) -> tuple[dict[int, float], set[int]]:
    """Return each slot's mean variable prose length per page, and the set of boilerplate boxes.

    A box contains only fixed text and links, or is a small slot labelled by fixed text, such as a
    comments section under its heading. Near-duplicate pages also share paragraphs, so a box must
    additionally be shorter than the variable prose of an average page.
    """
    by_id = {token.token: token for token in bfs_order}
    fixed_chars = Counter()
    for token in reversed(bfs_order):
        fixed_chars[token.parent] += (
            token.prose if token.kind == TEXT else fixed_chars[token.token]
        )

    def mean_variable_chars(token: Token) -> float:
        return (token.prose - fixed_chars[token.token]) / token.pages

    slots, boxes = {}, set()
    for token in (token for token in bfs_order if token.kind <= MARKUP):
        parent = by_id.get(token.parent, token)
        page_variable_chars = mean_variable_chars(bfs_order[0])
        is_layout = (
            token.kind == NUMBERED_SLOT
            and token.pages >= _MIN_LAYOUT_SHARE * parent.pages
        )
        if token.kind == SLOT or is_layout:
            slots[token.token] = mean_variable_chars(token)
        is_labelled = token.token in slots and fixed_chars[token.token] > 0
        is_small = (
            mean_variable_chars(token)
            <= is_labelled * _MIN_ARTICLE_SHARE * page_variable_chars
        )
        if is_small and token.prose / token.pages < page_variable_chars:
            boxes.add(token.token)
    return slots, boxes


def extract_article_blocks(page: Page, template: Sequence[TokenClass]) -> list[str]:
    """Return the text blocks of the main slot, excluding page chrome, menus and boilerplate boxes.

    If the template does not match, slots are inferred from elements that occur once on the page.
    """
    classes = _matching_classes(page, template)
    slots = {
        token: weight for token_class in classes for token, weight in token_class.slots
    }
    fixed = {token for token_class in classes for token in token_class.fixed}
    boxes = {token for token_class in classes for token in token_class.boxes}
    prefix_sums = _prose_prefix_sums(page, fixed)
    main_slot = _select_main_slot(page, slots, prefix_sums)
    if main_slot.parent is None:
        main_slot = _select_main_slot(page, _infer_page_slots(page), prefix_sums)

    selected = _exclude_boilerplate_boxes(page, main_slot, boxes)
    if not any(map(_is_headline, selected)):
        preceding = [
            block
            for block in page.blocks[: main_slot.first]
            if block.token not in fixed
        ]
        selected = _blocks_from_last_headline(preceding) + selected
    if main_slot.tag != "article":
        selected = [
            block
            for block in selected
            if block.unlinked or block.element.tag in _PROSE_TAGS
        ]
    return [block.text for block in selected if not block.element.furniture]


def _exclude_boilerplate_boxes(
    page: Page, main_slot: Element, boxes: set[int]
) -> list[Block]:
    excluded = set()
    for element in page.elements:
        if element.position > main_slot.position:
            if element.role in boxes or element.parent.position in excluded:
                excluded.add(element.position)
    main_blocks = page.blocks[main_slot.first : main_slot.end]
    return [
        block
        for block in main_blocks
        if block.element.position not in excluded or _is_headline(block)
    ]


def _blocks_from_last_headline(blocks: list[Block]) -> list[Block]:
    """Return the last headline before the main slot and the prose blocks between the two."""
    for i in reversed(range(len(blocks))):
        if _is_headline(blocks[i]):
            lead = [block for block in blocks[i + 1 :] if block.unlinked]
            return [blocks[i], *lead]
    return []


def _matching_classes(page: Page, template: Sequence[TokenClass]) -> list[TokenClass]:
    """Return the classes whose tokens all appear in order and whose parent, if any, matches too."""
    position_of = {
        element.role: element.position for element in reversed(page.elements)
    }
    if any(token_class.fixed for token_class in template):
        position_of |= {block.token: block.position for block in reversed(page.blocks)}
    matched = {}
    for i, token_class in enumerate(template):
        positions = [position_of.get(token) for token in token_class.tokens]
        parent_matches = token_class.parent is None or token_class.parent in matched
        if parent_matches and None not in positions and positions == sorted(positions):
            matched[i] = token_class
    return list(matched.values())


def _infer_page_slots(page: Page) -> dict[int, float]:
    """Infer slots from the page alone, skipping numbered single-block divs (likely paragraphs)."""
    return {
        element.role: 0
        for element in page.elements
        if element.tag in _SLOT_TAGS
        and not (
            element.numbered
            and element.tag == "div"
            and element.end - element.first == 1
        )
    }


def _select_main_slot(
    page: Page, slots: dict[int, float], prefix_sums: list[int]
) -> Element:
    """Select the element that holds the page's main content.

    Prefer an ``<article>`` with a headline or enough prose, then the innermost slot with most of
    the prose. The host average and the page's own prose are weighted equally, so a single long
    comment or short article does not change the selection.
    """

    def weight(element: Element) -> float:
        return (
            slots.get(element.role, 0)
            + prefix_sums[element.end]
            - prefix_sums[element.first]
        )

    root = page.elements[0]
    role_counts = Counter(element.role for element in page.elements)
    candidates = [
        element
        for element in page.elements
        if element.role in slots
        and role_counts[element.role] == 1
        and not element.furniture
    ]
    articles = [
        element
        for element in candidates
        if element.tag == "article"
        and (
            weight(element) >= _MIN_ARTICLE_SHARE * weight(root)
            or any(map(_is_headline, page.blocks[element.first : element.end]))
        )
    ]
    if articles:
        return max(articles, key=weight)
    return next(
        (slot for slot in reversed(candidates) if 2 * weight(slot) > weight(root)), root
    )


def _prose_prefix_sums(page: Page, fixed: set[int]) -> list[int]:
    lengths = (
        (
            0
            if block.element.furniture or fixed and block.token in fixed
            else block.unlinked
        )
        for block in page.blocks
    )
    return list(accumulate(lengths, initial=0))


def _is_headline(block: Block) -> bool:
    return block.element.tag == "h1" and not block.element.furniture


def _token_kind(element: Element) -> int:
    if element.tag not in _SLOT_TAGS:
        return MARKUP
    return NUMBERED_SLOT if element.numbered else SLOT
