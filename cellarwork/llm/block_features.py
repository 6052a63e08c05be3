"""Feature extraction for the block labeller: tag paths, hashed words and numeric features."""

import math
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from itertools import chain, pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np

from cellarwork.llm.html_blocks import HEADING_TAGS, TextBlock, Element

PATH_BUCKETS = 1 << 14
WORD_BUCKETS = 1 << 12
NUM_NUMERIC_FEATURES = 12
# Tags that structure body text. A block's container is its nearest block ancestor not in this set.
TEXT_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
SENTENCE_TERMINATORS = '.!?…。！？"”»'


class HashedBags(NamedTuple):
    """Concatenated hash bucket indices for all blocks, with the token count of each block."""

    buckets: np.ndarray
    sizes: np.ndarray


class BlockFeatures(NamedTuple):
    """Concatenated block features for one or more pages, with the block count of each page."""

    paths: HashedBags
    words: HashedBags
    measures: np.ndarray
    page_sizes: np.ndarray


def extract_page_features(blocks: Sequence[TextBlock]) -> BlockFeatures:
    all_paths = {block.owner.path for block in blocks} or {frozenset()}
    common_names = frozenset.intersection(*all_paths)
    paths = (_get_path_tokens(block, common_names) for block in blocks)
    words = (block.text.encode().lower().split() for block in blocks)
    numeric_features = np.array(_compute_numeric_features(blocks), np.float32).reshape(
        -1, NUM_NUMERIC_FEATURES
    )
    return BlockFeatures(
        _build_hashed_bags(paths, PATH_BUCKETS),
        _build_hashed_bags(words, WORD_BUCKETS),
        numeric_features,
        np.array([len(blocks)]),
    )


def join_features(pages: Sequence[BlockFeatures]) -> BlockFeatures:
    paths, words, numeric_features, page_sizes = zip(*pages)
    bags = (HashedBags(*map(np.concatenate, zip(*parts))) for parts in (paths, words))
    return BlockFeatures(
        *bags, np.concatenate(numeric_features), np.concatenate(page_sizes)
    )


def _build_hashed_bags(
    token_bags: Iterable[list[bytes]], num_buckets: int
) -> HashedBags:
    hashed_bags = [list(map(crc32, bag)) for bag in token_bags]
    hashes = np.fromiter(chain.from_iterable(hashed_bags), np.int64)
    return HashedBags(
        hashes % num_buckets, np.fromiter(map(len, hashed_bags), np.int64)
    )


def _get_path_tokens(block: TextBlock, common_names: frozenset[str]) -> list[bytes]:
    """Return the block's leaf tag and path tokens.

    Names common to all blocks, such as a page-wide form, are prefixed to get a separate embedding.
    """
    names = (
        f"all {name}" if name in common_names else name
        for name in sorted(block.owner.path)
    )
    return [
        name.encode() for name in (f"leaf {block.owner.enclosing_block().tag}", *names)
    ]


def _find_container(element: Element) -> Element:
    while (element := element.enclosing_block()).tag in TEXT_TAGS:
        element = element.parent
    return element


def _tree_distance(start: Element, end: Element) -> tuple[int, int]:
    """Count the steps from ``start`` up to the lowest common ancestor and then down to ``end``."""
    up = down = 0
    while start is not end:
        if start.depth >= end.depth:
            start, up = start.parent, up + 1
        else:
            end, down = end.parent, down + 1
    return up, down


def _non_link_text_ratios(
    blocks: Sequence[TextBlock], groups: Sequence[Hashable]
) -> list[float]:
    """Return the non-link text length of each block's group, normalized by the maximum."""
    non_link_chars: Counter[Hashable] = Counter()
    for block, group in zip(blocks, groups):
        non_link_chars[group] += len(block.text) * (1 - block.link_share)
    max_chars = max([1, *non_link_chars.values()])
    return [non_link_chars[group] / max_chars for group in groups]


def _compute_numeric_features(blocks: Sequence[TextBlock]) -> list[tuple]:
    """Compute the numeric features of each block.

    Blocks with the same parent and path, such as consecutive paragraphs, form a sibling group.
    """
    containers = [_find_container(block.owner) for block in blocks]
    elements = (block.owner.enclosing_block() for block in blocks)
    sibling_keys = [(element.parent, element.path) for element in elements]
    container_ratios, sibling_ratios = (
        _non_link_text_ratios(blocks, x) for x in (containers, sibling_keys)
    )
    container_sizes = Counter(containers)
    h1_containers = {
        node for block, node in zip(blocks, containers) if "h1" in block.owner.path
    }
    return [
        (
            math.log(min(len(block.text), 2000)) / 2 - 2,
            block.link_share,
            block.text[-1] in SENTENCE_TERMINATORS,
            container_ratios[i],
            sibling_ratios[i],
            math.log(min(container_sizes[containers[i]], 20)) / 2,
            containers[i] in h1_containers,
            containers[i] is containers[prev],
            sibling_keys[i] == sibling_keys[prev],
            *(
                min(steps, 4) / 2
                for steps in _tree_distance(containers[prev], containers[i])
            ),
            1 / len(container_sizes),
        )
        for (prev, i), block in zip(pairwise([0, *range(len(blocks))]), blocks)
    ]
