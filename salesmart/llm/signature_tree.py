"""Linking similar sets by a tree of signatures.

Each set has a bitmap in which its members' hashes set bits.  A node of the tree
holds its sets' bitmaps combined by OR and the range of their sizes.  Two nodes
are compared only where some set of one could overlap enough with some set of the
other; the walk goes down both sides at once.
"""

from __future__ import annotations

import numpy as np

BITS = 2048
FANOUT = 128


class SignatureTree:
    """Finds enough links among sets of 64-bit hashes to tell which are connected.

    ``sets`` are sorted arrays without repeats; two are linked if their intersection
    is at least ``percent`` hundredths of their union.  Sets with equal ``groups``
    count as connected from the start.  Pairs already connected through others are
    not compared, so a group of n copies takes about n comparisons.
    """

    def __init__(self, sets: list[np.ndarray], percent: int, groups: np.ndarray | None = None):
        sizes = np.array([len(s) for s in sets])
        smallest = np.array([s[0] if len(s) else 0 for s in sets])
        groups = np.arange(len(sets)) if groups is None else np.asarray(groups)
        self.order = np.lexsort((smallest, sizes, groups))  # similar sets have similar sizes, so most nodes are ruled out by size
        self.sets = [sets[i] for i in self.order]
        self.percent = percent
        self.group = np.unique(groups[self.order], return_inverse=True)[1]
        bitmaps = np.zeros((len(sets), BITS // 8), np.uint8)
        for row, members in zip(bitmaps, self.sets):
            bits = np.zeros(BITS, bool)
            bits[members.view(np.uint64) >> np.uint64(64 - BITS.bit_length() + 1)] = True
            row[:] = np.packbits(bits)
        bitmaps = bitmaps.view(np.uint64)
        sizes = sizes[self.order]
        # members beyond the set bits: at most so many more can overlap than bits do
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1).astype(np.int64)
        self.levels = [(bitmaps, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bitmaps, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append(
                (np.bitwise_or.reduceat(bitmaps, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at))
            )
        self.links: list[tuple[int, int]] = []

    def connect(self) -> list[tuple[int, int]]:
        """Pairs of positions in ``sets`` that are linked and join parts not connected before."""
        if len(self.sets) > 1:
            self._within(len(self.levels) - 1, 0)
        return [(int(self.order[a]), int(self.order[b])) for a, b in self.links]

    def _children(self, level: int, node: int) -> range:
        return range(node * FANOUT, min((node + 1) * FANOUT, len(self.levels[level - 1][0])))

    def _connected(self, level: int, *nodes: int) -> bool:
        """Whether all sets below the nodes are in one group already."""
        width = FANOUT**level
        first = self.group[nodes[0] * width]
        return all((self.group[n * width : (n + 1) * width] == first).all() for n in nodes)

    def _within(self, level: int, node: int) -> None:
        if level == 0 or self._connected(level, node):
            return
        children = self._children(level, node)
        for child in children:
            self._within(level - 1, child)
        for a in children:
            self._across(level - 1, a, np.arange(a + 1, children.stop))

    def _across(self, level: int, a: int, others: np.ndarray) -> None:
        """Compare what is below ``a`` with what is below each of ``others``, nodes of one level."""
        bitmaps, low, high, hidden = self.levels[level]
        common = np.bitwise_count(bitmaps[a] & bitmaps[others]).sum(axis=1).astype(np.int64)
        most = np.minimum(common + np.minimum(hidden[a], hidden[others]), np.minimum(high[a], high[others]))
        # an intersection i of sets of sizes x and y is large enough if 100 i >= percent (x + y - i)
        possible = (100 + self.percent) * most >= self.percent * (low[a] + low[others])
        possible &= (100 * high[a] >= self.percent * low[others]) & (100 * high[others] >= self.percent * low[a])
        if level == 0:
            possible &= self.group[others] != self.group[a]
        for b in others[possible].tolist():
            if self._connected(level, a, b):
                continue
            if level:
                for child in self._children(level, a):
                    self._across(level - 1, child, np.asarray(self._children(level, b)))
            elif self._similar(a, b):
                self.links.append((a, b))
                self.group[self.group == self.group[b]] = self.group[a]

    def _similar(self, a: int, b: int) -> bool:
        x, y = self.sets[a], self.sets[b]
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= self.percent * (len(x) + len(y) - both) > 0
