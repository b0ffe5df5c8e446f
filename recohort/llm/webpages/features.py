"""Node features derived from tags, attributes, text statistics and position in the page.

No feature depends on the text's vocabulary, so the model is language-independent.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from recohort.llm.webpages.dom import HEADING_TAGS, Forest

# Keywords in tags, classes, ids and roles that hint at an element's purpose.
CONTENT_HINTS = {
    "article": "article story post entry prose",
    "main": "main content body text primary",
}
BOILERPLATE_HINTS = {
    "menu": "nav navbar navigation menu breadcrumb crumbs pagination pager toc skip tabs links",
    "header": "header masthead banner topbar logo brand",
    "footer": "footer foot contentinfo copyright colophon legal imprint bottom",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending",
    "notice": "cookie consent gdpr notice alert dialog modal popup overlay paywall disclaimer",
    "advert": "ad ads advert adsbygoogle adslot adbox sponsor promo promotion",
    "form": "form fieldset label newsletter subscribe signup login search",
    "comments": "comment reply replies respond response discussion thread feedback",
    "social": "share sharing social follow tags",
    "byline": "byline author meta date dateline bio",
    "hidden": "hidden",
}
HINTS = CONTENT_HINTS | BOILERPLATE_HINTS

# Groups of similar tags that share one indicator feature.
_TAG_GROUPS = [
    set(group.split())
    for group in (
        "html",
        "article",
        "main",
        "nav aside footer dialog menu",
        "div section center",
        "p",
        "h1",
        "h2 h3 h4 h5 h6 hgroup",
        "ul ol dl li dt dd",
        "blockquote pre",
        "table thead tbody tfoot tr td th caption",
        "figure figcaption",
    )
]

# Long keywords match as substrings, short ones only as whole words.
_HINT_PATTERNS = [
    re.compile(
        "|".join(word if len(word) > 5 else rf"\b{word}\b" for word in words.split())
    )
    for words in HINTS.values()
]
# Names such as "has-sidebar" or "tag-social" describe the page rather than the element itself.
_MODIFIER_PATTERN = re.compile(r"\b(has|with|without|no|tag|category)[-_]\S+")
_WORD_BREAK_PATTERN = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
_SENTENCE_ENDS = tuple('.!?"”»。！？')
_SHORT_BLOCK_LENGTH = 40
# Text is down-weighted by this factor for each boilerplate penalty point.
_DISCOUNT = 8


def _markup_features(tag: str, names: str) -> list[bool]:
    words = _WORD_BREAK_PATTERN.sub(
        " ", _MODIFIER_PATTERN.sub("", f"{tag} {names}")
    ).lower()
    hint_matches = [bool(pattern.search(words)) for pattern in _HINT_PATTERNS]
    return hint_matches + [tag in group for group in _TAG_GROUPS]


def _find_headlines(
    forest: Forest, char_counts: np.ndarray, in_title: np.ndarray, bonus
) -> np.ndarray:
    """Flag each page's likeliest headline: a heading or title match with ``char_counts > 0``."""
    heading_scores = forest.each(lambda node: {"h1": 4, "h2": 1}.get(node.tag, 0))[
        forest.parent
    ]
    scores = (char_counts > 0) * (heading_scores + 4 * in_title)
    return forest.best_of_page(
        (scores > 0) * (scores + bonus + (char_counts > _SHORT_BLOCK_LENGTH / 2))
    )


def _detect_repeated_items(forest: Forest, block_counts: np.ndarray) -> np.ndarray:
    """Flag multi-block elements that have a similar sibling, such as comments and cards."""
    sibling_keys = [
        (
            (node.parent, node.tag, node.names.rstrip("0123456789"))
            if is_multi_block
            else None
        )
        for node, is_multi_block in zip(forest.nodes, (block_counts > 1).tolist())
    ]
    key_counts = Counter(sibling_keys)
    return np.array([key is not None and key_counts[key] > 1 for key in sibling_keys])


def extract_features(forest: Forest) -> np.ndarray:
    """Build a feature matrix with one row per node. Each page is independent of the others."""
    subtree_sum = forest.below
    path_sum = forest.above
    is_text = forest.is_text
    parent = forest.parent
    markup_index = {}
    markup_ids = forest.each(
        lambda node: markup_index.setdefault((node.tag, node.names), len(markup_index))
    )
    markup = np.array([_markup_features(*key) for key in markup_index])[markup_ids]
    has_boilerplate_hint = markup[:, len(CONTENT_HINTS) : len(HINTS)].any(axis=1)

    node_chars = forest.each(lambda node: len(node.text))
    link_chars = forest.each(lambda node: node.link_chars)
    is_sentence = forest.each(lambda node: node.text.endswith(_SENTENCE_ENDS))
    in_heading = path_sum(forest.each(lambda node: node.tag in HEADING_TAGS)) > 0
    is_label = is_text & (node_chars < _SHORT_BLOCK_LENGTH) & ~is_sentence & ~in_heading
    subtree_chars = subtree_sum(node_chars)
    block_counts = subtree_sum(is_text)
    link_density = subtree_sum(link_chars) / np.maximum(subtree_chars, 1)

    in_content = (
        path_sum(markup[:, : len(CONTENT_HINTS)].any(axis=1) & ~has_boilerplate_hint)
        > 0
    )
    is_header = markup[:, list(HINTS).index("header")]
    in_boilerplate = (
        path_sum(
            has_boilerplate_hint
            & (2 * subtree_chars < subtree_chars[forest.root])
            & ~(is_header & in_content)
        )
        > 0
    )
    node_pages = zip(forest.nodes, forest.page.tolist())
    in_title = (node_chars > 9) & [
        node.text[:_SHORT_BLOCK_LENGTH] in forest.titles[page]
        for node, page in node_pages
    ]
    is_headline = _find_headlines(
        forest,
        node_chars * ~in_boilerplate,
        in_title,
        1 * in_content + (link_density < 0.5),
    )
    contains_headline = subtree_sum(is_headline) > 0
    page_has_headline = contains_headline[forest.root]
    headline_cumsum = np.cumsum(is_headline)
    after_headline = (headline_cumsum > headline_cumsum[forest.root]) & ~is_headline
    headline_distance = subtree_sum(contains_headline)[forest.root] - path_sum(
        contains_headline
    )

    # Boilerplate hints on the article's wrappers describe the layout, so they incur no penalty.
    is_wrapper = contains_headline | (
        subtree_sum(forest.each(lambda node: node.tag == "main")) > 0
    )
    is_repeated_item = _detect_repeated_items(forest, block_counts) & ~is_wrapper
    is_comment_like = (
        is_repeated_item & (subtree_sum(is_label) > 0) & (subtree_sum(in_heading) == 0)
    )
    hint_penalties = path_sum(has_boilerplate_hint & ~is_wrapper)
    penalties = np.minimum(2 * hint_penalties + path_sum(is_comment_like) + is_label, 4)
    text_score = (node_chars - link_chars) * _DISCOUNT ** (4 - penalties)
    subtree_score = subtree_sum(text_score)
    score_share = subtree_score / np.maximum(subtree_score[forest.root], 1)
    max_child_score = forest.largest_child(subtree_score)

    # Find the container whose own paragraphs score highest, and the headline's nearest ancestor
    # that also contains body text.
    containers = np.maximum(parent[parent[is_text]], forest.root[is_text])
    is_top_container = forest.best_of_page(
        np.bincount(containers, text_score[is_text], len(node_chars))
    )
    has_headline_and_body = contains_headline & (
        subtree_sum(is_sentence & ~in_heading & (hint_penalties == 0)) > 0
    )
    is_article_root = forest.best_of_page(has_headline_and_body * forest.depth)

    first_block = np.flatnonzero(is_text)
    first_block = np.append(first_block, 0)[
        np.searchsorted(first_block, np.arange(len(node_chars)))
    ]

    def block_fraction(mask: np.ndarray) -> np.ndarray:
        return subtree_sum(mask & is_text) / np.maximum(block_counts, 1)

    text_features = [
        np.ones(len(node_chars)),
        np.minimum(np.log1p(subtree_chars) / 4, 2),
        np.minimum(np.log1p(subtree_chars / np.maximum(block_counts, 1)) / 4, 1.5),
        block_counts == 1,
        link_density,
        link_density > 0.3,
        link_density > 0.7,
        block_fraction(is_sentence),
        block_fraction(in_heading),
        block_fraction(is_label),
        block_fraction(link_chars > 0),
        block_fraction(link_density > 0.7),
        is_label[first_block] & ~is_headline[first_block],
        in_heading[first_block] & ~is_headline[first_block],
        block_fraction(
            forest.each(lambda node: "©" in node.text[:_SHORT_BLOCK_LENGTH])
        ),
    ]
    score_features = [
        score_share,
        score_share > 0.5,
        score_share > 0.1,
        subtree_score
        / np.maximum(np.where(parent < 0, subtree_score, max_child_score[parent]), 1),
        max_child_score / np.maximum(subtree_score, 1),
        has_boilerplate_hint & ~is_wrapper,
        hint_penalties > 0,
        block_fraction(hint_penalties > 0),
        is_repeated_item,
        is_comment_like,
        block_fraction(path_sum(is_comment_like) > 0),
    ]
    position_features = [
        contains_headline,
        subtree_sum(forest.each(lambda node: node.tag == "h1") & ~in_boilerplate) > 0,
        after_headline,
        page_has_headline & ~contains_headline & ~after_headline,
        *[
            after_headline & (headline_distance <= max_distance)
            for max_distance in (2, 3)
        ],
        *[
            feature
            for mask in (is_top_container, is_article_root)
            for feature in (mask, subtree_sum(mask) > 0, path_sum(mask) > 0)
        ],
        (subtree_sum(is_top_container) > 0)[parent] & (parent >= 0),
        in_content,
        ~page_has_headline,
        (subtree_sum(in_content)[forest.root] > 0) & (subtree_sum(in_content) == 0),
        subtree_sum(in_title & ~in_boilerplate) > 0,
        subtree_sum(in_title & is_headline)[forest.root]
        * (path_sum(is_article_root) + subtree_sum(is_article_root) == 0),
        path_sum(markup[:, list(HINTS).index("article")]) > 0,
        forest.end == forest.end[forest.root],
    ]
    return np.column_stack(
        [markup, *text_features, *score_features, *position_features]
    )
