"""Comparing all rows of a group tile by tile.

Rows of a group are dealt to tiles of bounded size, and a task compares two tiles at a time, so
no task holds a whole group however large it is. What leaves a task is a label for each row
that found a partner, not the pairs themselves: thousands of copies make thousands of rows.
"""

from __future__ import annotations

import numpy as np


class Merged:
    """Groups of the numbers 0 to n - 1, merged by links; each is named by its least member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the groups of ``a[i]`` and ``b[i]`` for every i."""
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up
