"""Binary features for a page's leaf blocks, derived from their ancestors, text and position in the page.

A block's features are stored as an integer bitmask, so ancestor features are inherited with a single OR.
"""

import bisect
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

from cartclock.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Keywords commonly used in tag names, classes, ids and ARIA roles for each part of a page.
ROLE_KEYWORDS = {
    "content": "article main content post entry story text body prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toc toolbar tabs skip",
    "header": "header masthead topbar hdr logo branding",
    "footer": "footer foot ftr contentinfo copyright legal colophon imprint",
    "sidebar": "aside sidebar side rail widget widgets complementary",
    "teasers": "related recommended recommendations popular trending teaser teasers more tags share sharing social",
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog overlay disclaimer notification paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle adslot banner sponsor sponsored promo",
    "form": "form button select label fieldset newsletter subscribe signup login search",
    "comments": "comment comments commentlist discussion replies reply respond responses thread feedback reviews",
    "byline": "byline meta author dateline",
    "hidden": "hidden",
}
_KEYWORD_TO_ROLE = {
    word: role for role, words in ROLE_KEYWORDS.items() for word in words.split()
}
# Keywords that also match as substrings of a longer name, such as "topnav" or "commentbox".
_ROLE_STEM_RE = re.compile(
    "nav|menu|header|footer|sidebar|widget|related|cookie|advert|banner|sponsor|promo|comment(?!ary)"
)

_ANCESTOR_TAGS = "article main nav header footer aside form section ul ol dl table blockquote figure".split()
_ELEMENT_TAGS = "p h1 h2 h3 h4 li td th div pre blockquote figcaption button label option body".split()
_WORD_COUNT_THRESHOLDS = (1, 3, 6, 12, 25, 60)
_LINK_DENSITY_THRESHOLDS = (0.0, 0.25, 0.6)
_FEATURE_NAMES = (
    *(f"in {tag}" for tag in _ANCESTOR_TAGS),
    *(f"role {role}" for role in ROLE_KEYWORDS),
    *(f"is {tag}" for tag in _ELEMENT_TAGS),
    *(f"words {bucket}" for bucket in range(len(_WORD_COUNT_THRESHOLDS) + 1)),
    *(f"links {bucket}" for bucket in range(len(_LINK_DENSITY_THRESHOLDS) + 1)),
    *"sentence stock_phrase headline before_headline repeated_item box_of_links".split(),
    *"core under_core after_core story story_core core_apart fenced_off usual_style inset".split(),
)
_FEATURE_BITS = {name: 1 << index for index, name in enumerate(_FEATURE_NAMES)}
FEATURE_COUNT = len(_FEATURE_NAMES)

_BOILERPLATE_ROLE_MASK = sum(
    _FEATURE_BITS[f"role {role}"] for role in ROLE_KEYWORDS if role != "content"
)
_CONTAINER_MASK = (
    _BOILERPLATE_ROLE_MASK | _FEATURE_BITS["in article"] | _FEATURE_BITS["in main"]
)
_WORD_COUNT_BITS = [
    _FEATURE_BITS[f"words {bucket}"]
    for bucket in range(len(_WORD_COUNT_THRESHOLDS) + 1)
]
_LINK_DENSITY_BITS = [
    _FEATURE_BITS[f"links {bucket}"]
    for bucket in range(len(_LINK_DENSITY_THRESHOLDS) + 1)
]
_ELEMENT_TAG_BITS = {tag: _FEATURE_BITS[f"is {tag}"] for tag in _ELEMENT_TAGS}

# Tags that structure prose. Any other element can act as a layout container.
_FLOW_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption table tr caption".split()
)
_ROLE_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*.?true|\shidden(?:[\s=]|$)""",
    re.IGNORECASE,
)
_IDENTIFIER_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Common boilerplate phrases. Only checked in short blocks.
_BOILERPLATE_PHRASE_RE = re.compile(
    "©|cookie|rights reserved|privacy|subscribe|newsletter|sign up|log in|advertis|sponsored|comment|repl[yi]"
    "|read more|share this|related|posted by| says:| wrote:"
)
_SHORT_BLOCK_LENGTH = 160
_MIN_PROSE_LENGTH = 40
_BOILERPLATE_TEXT_WEIGHT = 0.01


def extract_block_features(page: Page) -> list[int]:
    """Return the feature bitmask of each block in a page.

    Besides tags and text, the features encode position relative to two elements: the main container (the
    ``core`` features), which has the most prose, and the article element (the ``story`` features), which is
    the smallest element containing both the headline and some prose.
    """
    if not page.blocks:
        return []
    inherited_bits, boilerplate_ancestors, containers = _resolve_ancestor_context(page)
    prose_scores: Counter[Element] = Counter()
    link_scores: Counter[Element] = Counter()
    for text, link_density, element in page.blocks:
        prose_scores[containers[element]] += (
            len(text)
            * (1 - link_density)
            * _BOILERPLATE_TEXT_WEIGHT ** boilerplate_ancestors[element][1]
        )
        link_scores[containers[element]] += len(text) * (2 * link_density - 1)
    main_container = max(prose_scores, key=prose_scores.get)
    headline_index = _find_headline(page)
    article = (
        _find_article_element(page, headline_index, boilerplate_ancestors)
        if headline_index is not None
        else main_container
    )
    main_container_bits = (
        _FEATURE_BITS["core"]
        | _FEATURE_BITS["story_core" if article.holds(main_container) else "core_apart"]
    )
    style_scores: Counter[tuple] = Counter()
    for text, _, element in page.blocks[main_container.first : main_container.stop]:
        style_scores[_style_signature(element, containers[element])] += (
            containers[element] is main_container
        ) * (len(text) + _MIN_PROSE_LENGTH)
    dominant_style = max(style_scores, key=style_scores.get)

    features = []
    for index, block in enumerate(page.blocks):
        container = containers[block.element]
        boilerplate_ancestor = boilerplate_ancestors[block.element][0]
        bits = inherited_bits[block.element] | _text_bits(block)
        if container is main_container:
            bits |= main_container_bits
        elif main_container.first <= index < main_container.stop:
            bits |= _FEATURE_BITS["under_core"]
        elif index >= main_container.stop:
            bits |= _FEATURE_BITS["after_core"]
        if article.first <= index < article.stop:
            bits |= _FEATURE_BITS["story"]
        if _style_signature(block.element, container) == dominant_style:
            bits |= _FEATURE_BITS["usual_style"]
        elif block.element.tag not in _FLOW_TAGS:
            bits |= _FEATURE_BITS["inset"]
        if headline_index is not None and index <= headline_index:
            bits |= _FEATURE_BITS[
                "headline" if index == headline_index else "before_headline"
            ]
        if boilerplate_ancestor and not boilerplate_ancestor.holds(main_container):
            bits |= _FEATURE_BITS["fenced_off"]
        if link_scores[container] > 0:
            bits |= _FEATURE_BITS["box_of_links"]
        features.append(bits)
    return features


def infer_labels_from_markup(page: Page) -> list[bool] | None:
    """Return whether each block is main text, or None if the markup is ambiguous for any block.

    The markup is unambiguous if every block is either prose in the page's single article or marked as boilerplate.
    """
    _, boilerplate_ancestors, containers = _resolve_ancestor_context(page)
    content_blocks = [
        block for block in page.blocks if not boilerplate_ancestors[block.element][0]
    ]
    content_containers = {containers[block.element] for block in content_blocks}
    is_prose = all(
        block.element.tag in _FLOW_TAGS and block.link_share < 0.5
        for block in content_blocks
    )
    has_headline = any(block.element.tag == "h1" for block in content_blocks)
    if (
        is_prose
        and has_headline
        and len(content_containers) == 1
        and content_containers.pop().tag == "article"
    ):
        return [not boilerplate_ancestors[block.element][0] for block in page.blocks]
    return None


def to_bytes(features: Sequence[int]) -> bytes:
    """Serialize block feature bitmasks for storage or transfer."""
    return b"".join(
        [bits.to_bytes(-(-FEATURE_COUNT // 8), "little") for bits in features]
    )


def to_matrix(packed: bytes) -> np.ndarray:
    """Unpack the output of ``to_bytes`` into a 0/1 matrix with one row per block."""
    rows = np.frombuffer(packed, np.uint8).reshape(-1, -(-FEATURE_COUNT // 8))
    return np.unpackbits(rows, axis=1, count=FEATURE_COUNT, bitorder="little")


_BoilerplateAncestors = dict[Element, tuple[Element | None, int]]


def _resolve_ancestor_context(
    page: Page,
) -> tuple[dict[Element, int], _BoilerplateAncestors, dict[Element, Element]]:
    """Return each element's feature bits (own and inherited), boilerplate ancestor and layout container.

    The boilerplate ancestor is the innermost element marked as boilerplate, possibly the element itself. It is
    paired with the nesting depth of such elements, capped at 8.
    """
    root, *descendants = page.elements
    sibling_counts = Counter(
        (element.parent, element.tag, element.attributes)
        for element in descendants
        if element.stop - element.first > 1
    )
    inherited_bits = {root: 0}
    boilerplate_ancestors = {root: (None, 0)}
    containers = {root: root}
    markup_bits_cache: dict[tuple[str, str], int] = {}
    for element in descendants:
        parent = element.parent
        markup = (element.tag, element.attributes)
        block_count = element.stop - element.first
        if (bits := markup_bits_cache.get(markup)) is None:
            bits = markup_bits_cache[markup] = _markup_bits(*markup)
        if (
            block_count > 1
            and sibling_counts[parent, *markup] > 1
            and element.tag in ("div", "li", "article")
        ):
            bits |= _FEATURE_BITS["repeated_item"]
        inherited_bits[element] = inherited_bits[parent] | bits
        boilerplate_ancestors[element] = (
            (element, min(boilerplate_ancestors[parent][1] + 1, 8))
            if bits & _BOILERPLATE_ROLE_MASK
            else boilerplate_ancestors[parent]
        )
        is_container = element.tag not in _FLOW_TAGS and (
            block_count > 1 or bits & _CONTAINER_MASK
        )
        containers[element] = element if is_container else containers[parent]
    return inherited_bits, boilerplate_ancestors, containers


def _markup_bits(tag: str, attributes: str) -> int:
    words = [tag]
    if attributes:
        words += [
            word.lower()
            for value in _ROLE_ATTRIBUTE_RE.findall(attributes)
            for word in _IDENTIFIER_WORD_RE.findall(value)
        ]
        words += _ROLE_STEM_RE.findall(" ".join(words))
        words += ["hidden"] if _HIDDEN_ATTRIBUTE_RE.search(attributes) else []
    roles = {_KEYWORD_TO_ROLE[word] for word in words if word in _KEYWORD_TO_ROLE}
    # Ignore the content role when another role matches: "comment-body" and "sidebar-content" are boilerplate.
    return _FEATURE_BITS.get(f"in {tag}", 0) | sum(
        _FEATURE_BITS[f"role {role}"] for role in roles - {"content"} or roles
    )


def _style_signature(element: Element, container: Element) -> tuple:
    """Return the tag and attributes of a block's element, plus those of its parent unless either is the container."""
    wrapper = element.parent if container not in (element, element.parent) else None
    return (
        element.tag,
        element.attributes,
        wrapper and (wrapper.tag, wrapper.attributes),
    )


def _text_bits(block: Block) -> int:
    text = block.text
    bits = _WORD_COUNT_BITS[
        bisect.bisect_left(_WORD_COUNT_THRESHOLDS, text.count(" ") + 1)
    ]
    bits |= _LINK_DENSITY_BITS[
        bisect.bisect_left(_LINK_DENSITY_THRESHOLDS, block.link_share)
    ] | _ELEMENT_TAG_BITS.get(block.element.tag, 0)
    if text[-1] in '.!?…。"”':
        bits |= _FEATURE_BITS["sentence"]
    if len(text) <= _SHORT_BLOCK_LENGTH and _BOILERPLATE_PHRASE_RE.search(text.lower()):
        bits |= _FEATURE_BITS["stock_phrase"]
    return bits


def _find_headline(page: Page) -> int | None:
    """Return the index of the block most likely to be the article's title, or None if there is no plausible one."""

    def score_heading(index: int) -> tuple:
        text, link_density, element = page.blocks[index]
        return (
            link_density < 0.5,
            text in page.title,
            len(text) * (text in page.title),
            element.tag == "h1",
            -index,
        )

    heading_indices = [
        index
        for index, block in enumerate(page.blocks)
        if block.element.tag in ("h1", "h2")
    ]
    best_index = max(heading_indices, key=score_heading, default=None)
    is_plausible = best_index is not None and (
        page.blocks[best_index].element.tag == "h1"
        or page.blocks[best_index].text in page.title
    )
    return best_index if is_plausible else None


def _find_article_element(
    page: Page, headline_index: int, boilerplate_ancestors: _BoilerplateAncestors
) -> Element:
    element = page.blocks[headline_index].element
    first_prose_index = headline_index
    for index in range(headline_index + 1, len(page.blocks)):
        text, link_density, block_element = page.blocks[index]
        boilerplate_ancestor = boilerplate_ancestors[block_element][0]
        if (
            link_density < 0.5
            and len(text) >= _MIN_PROSE_LENGTH
            and (not boilerplate_ancestor or boilerplate_ancestor.holds(element))
        ):
            first_prose_index = index
            break
    while (
        element.parent
        and element.tag != "article"
        and (element.stop <= first_prose_index or element.tag in _FLOW_TAGS)
    ):
        element = element.parent
    return element
