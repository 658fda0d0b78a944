"""Exact Jaccard links between token sets, found with a signature tree.

Every set is summed up in a bitmap of its tokens. A tree node holds the
bitmaps of its sets OR-combined, and the range of their sizes. Two trees (or
one tree with itself) are walked down together: a pair of nodes is dropped as
soon as the largest overlap it could hold is too small for a link.
"""

from __future__ import annotations

import numpy as np

#: 64-bit words of a bitmap.
BITMAP_WORDS = 32


def bitmaps(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``BITMAP_WORDS`` words for each set ``tokens[first[i]:first[i + 1]]``."""
    out = np.zeros((len(first) - 1, BITMAP_WORDS), np.uint64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    word = (tokens >> np.uint64(6)) % np.uint64(BITMAP_WORDS)
    np.bitwise_or.at(out, (row, word.astype(np.int64)), np.uint64(1) << (tokens & np.uint64(63)))
    return out


def _count(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=-1, dtype=np.int64)


class Level:
    """Nodes of one height: OR-combined bitmaps, size ranges, and spare tokens.

    ``spare`` is the most tokens of a set that share a bit with another of
    its tokens; an overlap exceeds the common bits by no more than that.
    """

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, spare: np.ndarray):
        self.bits, self.low, self.high, self.spare = bits, low, high, spare

    def above(self) -> Level:
        """The level of half as many nodes."""
        at = np.arange(0, len(self.low), 2)
        return Level(
            np.bitwise_or.reduceat(self.bits, at, axis=0),
            np.minimum.reduceat(self.low, at),
            np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.spare, at),
        )

    def may_link(self, i: np.ndarray, j: np.ndarray, threshold: int) -> np.ndarray:
        """Whether nodes i and j may hold a pair at ``threshold`` percent or more."""
        sizes = (100 * self.high[i] >= threshold * self.low[j]) & (100 * self.high[j] >= threshold * self.low[i])
        most = _count(self.bits[i] & self.bits[j]) + np.minimum(self.spare[i], self.spare[j])
        return sizes & ((100 + threshold) * most >= threshold * (self.low[i] + self.low[j]))


def candidate_pairs(bits: np.ndarray, sizes: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j that the walk down the tree could not rule out."""
    levels = [Level(bits, sizes, sizes, sizes - _count(bits))]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above())
    i = j = np.zeros(1, np.int64)
    for level in reversed(levels[:-1]):
        i, j = (np.concatenate([2 * x + k for k in ks]) for x, ks in ((i, (0, 0, 1, 1)), (j, (0, 1, 0, 1))))
        there = (i <= j) & (j < len(level.low))
        i, j = i[there], j[there]
        kept = level.may_link(i, j, threshold)
        i, j = i[kept], j[kept]
    return i[i < j], j[i < j]


def link(tokens: np.ndarray, first: np.ndarray, labels: np.ndarray, threshold: int) -> np.ndarray:
    """Merge the labels of sets that reach each other by links.

    ``tokens`` holds distinct tokens per set; ``labels`` the group each set is
    known to belong to. Two sets link at a Jaccard similarity of ``threshold``
    percent or more. Pairs of one group need no look: only the groups count.
    Returns the new labels, the smallest of each merged group.
    """
    sizes = np.diff(first)
    order = np.lexsort((sizes, labels))
    place = np.argsort(order)
    i, j = candidate_pairs(bitmaps(tokens, first)[order], sizes[order], threshold)
    i, j = order[i], order[j]
    labels = labels.copy()
    _, codes = np.unique(tokens, return_inverse=True)
    held = np.zeros(codes.max(initial=0) + 1, bool)
    apart = np.argsort(place[i], kind="stable")
    i, j = i[apart], j[apart]
    bounds = np.flatnonzero(np.diff(i, prepend=-1, append=-1))
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        x, others = i[start], j[start:end]
        others = others[labels[others] != labels[x]]
        if not len(others):
            continue
        own = codes[first[x] : first[x + 1]]
        held[own] = True
        each = sizes[others]
        at = np.repeat(first[others] - np.concatenate([[0], np.cumsum(each)[:-1]]), each) + np.arange(each.sum())
        common = np.add.reduceat(held[codes[at]].astype(np.int64), np.concatenate([[0], np.cumsum(each)[:-1]]))
        held[own] = False
        near = labels[others[(100 + threshold) * common >= threshold * (sizes[x] + each)]]
        if len(near):
            merged = np.append(near, labels[x])
            labels[np.isin(labels, merged)] = merged.min()
    return labels
