"""Find pairs of 64-bit values within a small Hamming distance using a binary trie self-join.

In a sorted array, a trie node is the range of values that share a bit prefix. The join traverses
pairs of nodes top-down, counts the levels at which their paths differ, and prunes a pair once that
count exceeds the distance budget.
"""

from collections.abc import Iterable, Iterator

import numpy as np

# Maximum node pairs per batch. The rest are kept on a stack, which bounds memory usage.
_FRONTIER = 1 << 15

IndexPairs = tuple[np.ndarray, np.ndarray]


def find_close_pairs(
    values: np.ndarray, offsets: np.ndarray, budget: int
) -> Iterator[IndexPairs]:
    """Yield the index pairs of values in the same trie with Hamming distance at most ``budget``.

    Each slice between consecutive ``offsets`` is one trie of distinct, ascending unsigned values.
    """
    starts, ends = offsets[:-1], offsets[1:]
    # Rows: left node start and end, right node start and end, and the Hamming distance so far.
    roots = np.array([starts, ends, starts, ends, np.zeros_like(starts)], np.int32)
    zeros_before: dict[int, np.ndarray] = {}
    stack = [(63, roots)]
    while stack:
        bit, pairs = stack.pop()
        # Single-value nodes cannot branch any further, so compare their values directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_close = (left != right) & (
            np.bitwise_count(values[left] ^ values[right]) <= budget
        )
        if is_close.any():
            yield left[is_close], right[is_close]
        if is_leaf_pair.all():
            continue
        if bit not in zeros_before:
            is_zero = (values >> np.uint64(bit)) & np.uint64(1) == 0
            zeros_before[bit] = np.cumsum(np.append(False, is_zero), dtype=np.int32)
        children = _expand_node_pairs(
            pairs[:, ~is_leaf_pair], zeros_before[bit], budget
        )
        for start in range(0, children.shape[1], _FRONTIER):
            stack.append((bit - 1, children[:, start : start + _FRONTIER]))


def _expand_node_pairs(
    pairs: np.ndarray, zeros_before: np.ndarray, budget: int
) -> np.ndarray:
    left_start, left_end, right_start, right_end, distance = pairs
    left_split = left_start + zeros_before[left_end] - zeros_before[left_start]
    right_split = right_start + zeros_before[right_end] - zeros_before[right_start]
    children = np.hstack(
        [
            [left_start, left_split, right_start, right_split, distance],
            [left_split, left_end, right_split, right_end, distance],
            [left_start, left_split, right_split, right_end, distance + 1],
            # Skip nodes paired with themselves, where this would duplicate the pair above.
            np.array([left_split, left_end, right_start, right_split, distance + 1])[
                :, left_start != right_start
            ],
        ]
    )
    is_valid = (
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[4] <= budget)
    )
    return children[:, is_valid]


def label_components(size: int, links: Iterable[IndexPairs]) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest index in its connected component."""
    root = np.arange(size)
    for left, right in links:
        while (is_unmerged := root[left] != root[right]).any():
            left = root[left[is_unmerged]]
            right = root[right[is_unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparent := root[root]) != root).any():
                root = grandparent
    return root
