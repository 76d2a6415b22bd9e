"""A quadtree over a sparse matrix of groups by terms, and its walk over pairs of groups.

The tree splits a square into four equal ones, down to single cells; a square without
entries has no node. It is kept as the sorted positions of the entries along the curve
that visits the squares in order: a node of any level is a run of that order.
"""

from __future__ import annotations

import numpy as np

# Squares of so many rows and columns are no longer split but compared cell by cell.
LEAF_BITS = 4


def interleave(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Position of each cell on the curve: bits of row and column in turn."""
    place = np.zeros(len(rows), np.int64)
    for bit in range(31):
        place |= ((rows >> bit) & 1) << (2 * bit + 1) | ((columns >> bit) & 1) << (2 * bit)
    return place


class QuadTree:
    """Prices of the entries of a matrix; all other cells of a row have the row's own price."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, prices: np.ndarray, empty: np.ndarray, width: int):
        place = interleave(rows.astype(np.int64), columns.astype(np.int64))
        order = np.argsort(place)
        self._place, self._prices = place[order], prices[order]
        self._rows, self._columns = rows[order], columns[order]
        self._empty, self.width = empty, width
        self.bits = max(LEAF_BITS, int(max(len(empty), width, 1) - 1).bit_length())
        self._nodes = {level: np.unique(self._place >> 2 * level) for level in range(LEAF_BITS, self.bits + 1)}

    def occupied(self, level: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Whether squares of 2^level cells a side have entries."""
        nodes, wanted = self._nodes[level], interleave(rows, columns)
        if not len(nodes):
            return np.zeros(len(wanted), bool)
        return nodes[np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)] == wanted

    def leaf(self, row: int, column: int) -> np.ndarray:
        """All prices of one smallest square, cells outside of the matrix left out."""
        top, left, side = row << LEAF_BITS, column << LEAF_BITS, 1 << LEAF_BITS
        height, width = min(side, len(self._empty) - top), min(side, self.width - left)
        cells = np.repeat(self._empty[top : top + height, None], width, axis=1)
        node = interleave(np.array([row]), np.array([column]))[0]
        start, end = np.searchsorted(self._place, [node << 2 * LEAF_BITS, (node + 1) << 2 * LEAF_BITS])
        cells[self._rows[start:end] - top, self._columns[start:end] - left] = self._prices[start:end]
        return cells


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of two prices in units of the second, rounded down."""
    return (p - q) * (p - q) // q


def pair_sums(tree: QuadTree) -> np.ndarray:
    """Sum of divergences over all columns, for every ordered pair of rows.

    Two rows are followed down the tree together. Where neither has an entry in a
    square, all its columns add the same amount, which depends on the two rows only:
    the columns are counted and priced once at the end. Squares in which one of them
    has entries are split, and the smallest ones are compared cell by cell.
    """
    height = len(tree._empty)
    sums, untouched = np.zeros((height, height), np.int64), np.zeros((height, height), np.int64)
    every = np.arange(height)
    first, second, column = (np.zeros(1, np.int64) for _ in range(3))
    for level in range(tree.bits, LEAF_BITS - 1, -1):
        inside = (np.maximum(first, second) << level < height) & (column << level < tree.width)
        first, second, column = first[inside], second[inside], column[inside]
        used = tree.occupied(level, first, column) | tree.occupied(level, second, column)
        squares = (height - 1 >> level) + 1
        free = np.zeros((squares, squares), np.int64)
        size = np.minimum(tree.width - (column << level), 1 << level)
        np.add.at(free, (first[~used], second[~used]), size[~used])
        untouched += free[every[:, None] >> level, every[None, :] >> level]
        first, second, column = first[used], second[used], column[used]
        if level > LEAF_BITS:
            half = np.arange(8)
            first = (2 * first[:, None] + (half >> 2)).ravel()
            second = (2 * second[:, None] + (half >> 1 & 1)).ravel()
            column = (2 * column[:, None] + (half & 1)).ravel()
    for i, j, k in zip(first.tolist(), second.tolist(), column.tolist()):
        p, q = tree.leaf(i, k), tree.leaf(j, k)
        top, left = i << LEAF_BITS, j << LEAF_BITS
        sums[top : top + len(p), left : left + len(q)] += divergence(p[:, None, :], q[None, :, :]).sum(axis=2)
    return sums + untouched * divergence(tree._empty[:, None], tree._empty[None, :])
