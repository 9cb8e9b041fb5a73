"""Links between 64-bit fingerprints that differ in few bits, by a binary trie self-join.

The fingerprints of one subtree are held as a sorted array, in which a trie
node is a range.  Node pairs are traversed together: each step splits both
nodes by their next bit, adds one error where the bits differ, and drops the
pair once the errors exceed the budget.  Pairs are visited from the deepest
branches up, and a pair of nodes whose members are already connected is
dropped too.  So a dense cloud of near copies gives a spanning forest and not
all of its pairs.
"""

from __future__ import annotations

import numpy as np

SMALL_PAIR = 256  # node pairs with at most so many leaf pairs are compared leaf by leaf
CHUNK = 1 << 20  # leaf pairs or node pairs held at once


def highest_bit(values: np.ndarray) -> np.ndarray:
    """Index of the highest set bit of each unsigned 64-bit value, -1 for zero."""
    v = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        v |= v >> np.uint64(shift)
    return np.bitwise_count(v).astype(np.int64) - 1


class Forest:
    """Union-find over array positions, updated for many links at once."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self._changes = None

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up
            self._changes = None

    def connected(self, a_lo, a_hi, b_lo, b_hi) -> np.ndarray:
        """Whether all members of the two ranges are in one tree already."""
        if self._changes is None:
            self._changes = np.concatenate(([0], np.cumsum(self.root[1:] != self.root[:-1])))
        c = self._changes
        return (c[a_hi - 1] == c[a_lo]) & (c[b_hi - 1] == c[b_lo]) & (self.root[a_lo] == self.root[b_lo])


def spanning_roots(values: np.ndarray, subtree: np.ndarray, budget: int) -> np.ndarray:
    """For each value the position of its tree's root, linking values of one subtree within ``budget`` bits.

    ``values`` are unsigned 64-bit, sorted within each run of equal ``subtree``.
    """
    n = len(values)
    forest = Forest(n)
    if n < 2:
        return forest.root
    branch = highest_bit(values[1:] ^ values[:-1])
    branch[subtree[1:] != subtree[:-1]] = 64
    equal = np.flatnonzero(branch == -1)
    forest.link(equal, equal + 1)
    zeros: dict[int, np.ndarray] = {}
    for bit in np.unique(branch):
        if bit in (-1, 64):
            continue
        at, walls = np.flatnonzero(branch == bit), np.flatnonzero(branch > bit)
        k = np.searchsorted(walls, at)
        edges = np.concatenate(([0], walls + 1, [n]))
        _descend(values, forest, zeros, edges[k], at + 1, at + 1, edges[k + 1], int(bit) - 1, budget)
    return forest.root


def _descend(values, forest, zeros, a_lo, a_hi, b_lo, b_hi, bit, budget) -> None:
    """Traverse node pairs that differ in the bit above ``bit``."""
    stack = [(a_lo, a_hi, b_lo, b_hi, np.ones(len(a_lo), np.int64), bit)]
    while stack:
        a_lo, a_hi, b_lo, b_hi, errors, bit = stack.pop()
        live = ~forest.connected(a_lo, a_hi, b_lo, b_hi)
        leaves = (a_hi - a_lo) * (b_hi - b_lo)
        small = live & ((leaves <= SMALL_PAIR) | (bit < 0))
        _compare(values, forest, a_lo[small], b_lo[small], (b_hi - b_lo)[small], leaves[small], budget)
        large = np.flatnonzero(live & ~small)
        if len(large) == 0:
            continue
        if len(large) > CHUNK:
            for part in np.array_split(large, 2):
                stack.append((a_lo[part], a_hi[part], b_lo[part], b_hi[part], errors[part], bit))
            continue
        a_lo, a_hi, b_lo, b_hi, errors = (x[large] for x in (a_lo, a_hi, b_lo, b_hi, errors))
        if bit not in zeros:
            unset = (values >> np.uint64(bit)) & np.uint64(1) == 0
            zeros[bit] = np.concatenate(([0], np.cumsum(unset)))
        z = zeros[bit]
        a_mid, b_mid = a_lo + z[a_hi] - z[a_lo], b_lo + z[b_hi] - z[b_lo]
        halves = [(a_lo, a_mid, b_lo, b_mid, errors), (a_mid, a_hi, b_mid, b_hi, errors),
                  (a_lo, a_mid, b_mid, b_hi, errors + 1), (a_mid, a_hi, b_lo, b_mid, errors + 1)]
        a_lo, a_hi, b_lo, b_hi, errors = (np.concatenate(x) for x in zip(*halves, strict=True))
        keep = (a_lo < a_hi) & (b_lo < b_hi) & (errors <= budget)
        if keep.any():
            stack.append((a_lo[keep], a_hi[keep], b_lo[keep], b_hi[keep], errors[keep], bit - 1))


def _compare(values, forest, a_lo, b_lo, width, leaves, budget) -> None:
    """Link the leaf pairs of small node pairs that are within the budget."""
    start = 0
    total = np.cumsum(leaves)
    while start < len(leaves):
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + CHUNK)))
        part = slice(start, end)
        pair = np.repeat(np.arange(start, end), leaves[part])
        k = np.arange(len(pair)) - np.repeat(total[part] - leaves[part] - done, leaves[part])
        a, b = a_lo[pair] + k // width[pair], b_lo[pair] + k % width[pair]
        near = np.bitwise_count(values[a] ^ values[b]) <= budget
        forest.link(a[near], b[near])
        start = end
