"""Signature trees over the sets in one tile, and a similarity join by dual-tree traversal."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from lakeprep.llm.arrays import lengths_to_segment_ids, find_run_offsets

FAN_OUT = 4

_WORDS_PER_BATCH = 1 << 17


class TreeLevel(NamedTuple):
    """The nodes at one level, each with its subtree's OR-ed bitmap and min and max set size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def build_bitmaps(tokens: np.ndarray, set_ids: np.ndarray, n_sets: int) -> np.ndarray:
    """Build a row of 64-bit words per set, with one bit per token that occurs in multiple sets.

    No two tokens share a bit, so the popcount of the AND of two rows is their exact overlap.
    """
    order = np.argsort(tokens)
    counts = np.diff(find_run_offsets(tokens[order]))
    rows = set_ids[order[np.repeat(counts > 1, counts)]]
    bits = lengths_to_segment_ids(counts[counts > 1])
    width = np.count_nonzero(counts > 1) // 64 + 1
    words = np.zeros(n_sets * width, np.uint64)
    np.add.at(
        words, rows * width + (bits >> 6), np.uint64(1) << (bits & 63).view(np.uint64)
    )
    return words.reshape(n_sets, width)


def common_bits(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the bits set in both ``left[a]`` and ``right[b]``, for each pair of indices."""
    counts = np.empty(len(a), np.int64)
    batch_size = _WORDS_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(left[a[batch]] & right[b[batch]]).sum(axis=1)
    return counts


class SignatureTree:
    """A bitmap tree over the sets indexed by ``members``, ordered so similar sets are siblings."""

    def __init__(
        self, bitmaps: np.ndarray, sizes: np.ndarray, members: np.ndarray, height: int
    ):
        # Bits are in hash order, so similar sets tend to have the same lowest set bit.
        first_word = (bitmaps[members] != 0).argmax(axis=1)
        lowest_bit = bitmaps[members, first_word] & -bitmaps[members, first_word]
        self.leaves = members[np.lexsort((sizes[members], lowest_bit, first_word))]
        self.levels = [
            TreeLevel(bitmaps[self.leaves], sizes[self.leaves], sizes[self.leaves])
        ]
        while len(self.levels) < height:
            children = self.levels[0]
            child_offsets = np.arange(0, len(children.bitmaps), FAN_OUT)
            parents = TreeLevel(
                np.bitwise_or.reduceat(children.bitmaps, child_offsets),
                np.minimum.reduceat(children.smallest, child_offsets),
                np.maximum.reduceat(children.largest, child_offsets),
            )
            self.levels.insert(0, parents)


def tree_height(n_sets: int) -> int:
    """Return the number of levels below the root of a tree with ``n_sets`` leaves."""
    return next(height for height in range(1, 64) if FAN_OUT**height >= n_sets)


def find_similar_pairs(
    left: SignatureTree, right: SignatureTree, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs of sets whose Jaccard similarity is at least ``threshold``.

    Both trees are traversed together. A node pair is pruned if its similarity upper bound (maximum
    overlap over minimum union, given its bitmaps and sizes) is below the threshold. The bound is
    exact at the leaves.
    """
    a = b = np.zeros(1, np.int64)
    child_a, child_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for level_a, level_b in zip(left.levels, right.levels, strict=True):
        a = (a[:, None] * FAN_OUT + child_a).ravel()
        b = (b[:, None] * FAN_OUT + child_b).ravel()
        is_valid = (a < len(level_a.bitmaps)) & (b < len(level_b.bitmaps))
        if left is right:
            is_valid &= a < b if level_a is left.levels[-1] else a <= b
        a, b = a[is_valid], b[is_valid]

        overlap = common_bits(level_a.bitmaps, level_b.bitmaps, a, b)
        overlap = np.minimum(
            overlap, np.minimum(level_a.largest[a], level_b.largest[b])
        )
        size_sum = np.maximum(level_a.smallest[a], overlap) + np.maximum(
            level_b.smallest[b], overlap
        )
        is_candidate = (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )
        a, b = a[is_candidate], b[is_candidate]
    return left.leaves[a], right.leaves[b]
