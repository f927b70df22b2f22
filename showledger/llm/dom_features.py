"""Hashed categorical features of DOM nodes for the content extraction model."""

import re
import zlib

import numpy as np

from showledger.llm.arrays import GOLDEN_RATIO_64, mix64
from showledger.llm.dom import INLINE_TAGS, TEXT_TAG, DomForest, NodeKind

NUM_FEATURES = 1 << 18

# The roles of a node in the text flow. Each has its own parent-child potentials.
ROLES = LEAF, PHRASE, PARAGRAPH, CONTAINER = range(4)

# Keywords in class names, ids and roles that usually indicate boilerplate or main content.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion foot footer gdpr header legal login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe tags toolbar topbar trending widget""".split()
)
CONTENT_NAMES = frozenset("article body content entry main post story text".split())

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_PLAIN, _FURNITURE, _MIXED, _CONTENT, _LANDMARK = range(5)

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def extract_node_features(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of hashed feature indices with one row per node, and each node's role."""
    encoded_kinds = np.array([_encode_kind(kind) for kind in forest.kinds], np.int64)
    tag, name, hint, role = encoded_kinds[forest.kind].T
    parent = forest.parent
    roots = forest.levels[0][forest.page]

    def has_tag(tag_name: str) -> np.ndarray:
        return tag == _hash_text(tag_name)

    own_chars, own_periods = np.zeros((2, len(tag)), np.int64)
    own_chars[forest.leaves] = [len(text) for text in forest.texts]
    own_periods[forest.leaves] = [
        text.count(".") + text.count("。") for text in forest.texts
    ]
    in_link = forest.inherit(has_tag("a"))
    chars = forest.sum_upward(own_chars)
    non_link_chars = forest.sum_upward(own_chars * (1 - in_link))
    size_bin = np.digitize(chars, [1, 16, 48, 128, 512])
    link_density_bin = np.digitize(
        1 - non_link_chars / np.maximum(chars, 1), [0.01, 0.35, 0.7]
    )
    text_share_bin = np.digitize(
        non_link_chars / np.maximum(non_link_chars[roots], 1), [0.05, 0.2, 0.5, 0.9]
    )
    period_bin = np.digitize(forest.sum_upward(own_periods), [1, 3])

    # A form or a container with a sidebar-like name is not boilerplate if it wraps the article.
    has_h1 = forest.sum_upward(has_tag("h1")) > 0
    wraps_article = forest.sum_upward(has_tag("main") | has_tag("article") & has_h1) > 0
    wraps_article |= has_h1 & (text_share_bin >= 3) & ~has_tag("header")
    is_boilerplate = np.isin(hint, (_FURNITURE, _MIXED)) & ~wraps_article
    boilerplate_zone = forest.inherit(is_boilerplate * (1 + has_h1))
    landmark_zone = _proximity_zone(
        forest, (hint == _LANDMARK) & (boilerplate_zone == 0), roots
    )
    content_chars = forest.sum_upward(
        own_chars * (1 - in_link) * (boilerplate_zone == 0)
    )
    densest_zone = _proximity_zone(
        forest, _flag_densest_containers(forest, content_chars, role), roots
    )
    has_h1_and_body = has_h1 & (
        content_chars > forest.sum_upward(content_chars * has_tag("h1"))
    )
    headline_zone = _proximity_zone(
        forest, has_h1_and_body & (forest.sum_upward(has_h1_and_body) == 1), roots
    )
    nearest_hint = forest.inherit(hint * (is_boilerplate | (hint >= _CONTENT)))
    container_idx = forest.inherit(np.arange(len(tag)) * (role == CONTAINER))

    features = [
        (tag,),
        (name,),
        (tag, tag[parent]),
        (hint, is_boilerplate, has_h1),
        (role, boilerplate_zone),
        (role, boilerplate_zone, landmark_zone),
        (role, nearest_hint),
        (role, boilerplate_zone, landmark_zone, densest_zone, headline_zone),
        (role, landmark_zone, size_bin, period_bin),
        (role, landmark_zone, link_density_bin),
        (role, landmark_zone, text_share_bin, has_h1),
        (role, in_link, link_density_bin[parent], densest_zone),
        (tag, boilerplate_zone, landmark_zone),
        (tag[container_idx], boilerplate_zone, landmark_zone, headline_zone),
        (link_density_bin[container_idx], boilerplate_zone, headline_zone),
    ]
    return (
        np.column_stack(
            [
                _hash_features(*indexed_feature)
                for indexed_feature in enumerate(features)
            ]
        ),
        role,
    )


def _hash_text(text: str) -> int:
    return zlib.crc32(text.encode())


def _encode_kind(kind: NodeKind) -> tuple[int, int, int, int]:
    """Encode a node kind as (tag hash, first name token hash, content hint, role)."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(kind.names)]
    has_content_name = not CONTENT_NAMES.isdisjoint(words)
    if kind.tag in _BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(words):
        hint = _MIXED if has_content_name else _FURNITURE
    elif kind.tag in ("article", "main"):
        hint = _LANDMARK
    else:
        hint = _CONTENT if has_content_name else _PLAIN
    if kind.tag == TEXT_TAG or kind.tag in INLINE_TAGS:
        role = LEAF if kind.tag == TEXT_TAG else PHRASE
    else:
        role = PARAGRAPH if kind.tag in _PARAGRAPH_TAGS else CONTAINER
    return _hash_text(kind.tag), _hash_text("".join(words[:1])), hint, role


def _proximity_zone(
    forest: DomForest, is_target: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Return 3 inside an innermost target, 2 for ancestors, 1 elsewhere, 0 if the page has none."""
    target_counts = forest.sum_upward(is_target)
    in_target = forest.inherit(is_target & (target_counts == 1))
    return np.where(
        in_target, 3, (target_counts > 0).astype(np.int64) + (target_counts[roots] > 0)
    )


def _flag_densest_containers(
    forest: DomForest, content_chars: np.ndarray, role: np.ndarray
) -> np.ndarray:
    """Flag the container on each page whose direct child paragraphs have the most content text."""
    is_flat = forest.sum_upward(role >= PARAGRAPH) <= 1
    direct_chars = np.bincount(
        forest.parent,
        content_chars * (is_flat | (role == PARAGRAPH)),
        len(content_chars),
    )
    direct_chars *= ~is_flat | (role == CONTAINER)
    page_max = np.maximum.reduceat(direct_chars, forest.levels[0])
    return (direct_chars > 0) & (direct_chars == page_max[forest.page])


def _hash_features(feature_idx: int, components: tuple[np.ndarray, ...]) -> np.ndarray:
    keys = np.full(len(components[0]), feature_idx + 1, np.uint64)
    for component in components:
        keys = keys * GOLDEN_RATIO_64 + component.astype(np.uint64)
    return (mix64(keys) % np.uint64(NUM_FEATURES)).astype(np.int32)
