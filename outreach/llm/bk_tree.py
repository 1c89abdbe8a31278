"""BK-trees over 64-bit fingerprints, built and searched level by level with numpy.

Every node's children are keyed by their whole-number Hamming distance to it. By the triangle
inequality a search at distance d from a node follows only the edges from d - radius to
d + radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EDGES = 65  # distances 0..64


class BKForest:
    """One BK-tree per shard. ``shard`` must be sorted; fingerprints differ within a shard."""

    def __init__(self, shard: np.ndarray, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        n = len(fingerprints)
        first = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1]))) if n else shard
        sizes = np.diff(np.append(first, n))
        self.root = np.repeat(first, sizes)
        edge = np.full(n, -1, np.int64)  # parent * _EDGES + distance; roots have none
        waiting = np.setdiff1d(np.arange(n), first, assume_unique=True)
        above = self.root[waiting]
        while len(waiting):
            key = above * _EDGES + np.bitwise_count(
                fingerprints[waiting] ^ fingerprints[above]).astype(np.int64)
            _, child, group = np.unique(key, return_index=True, return_inverse=True)
            edge[waiting[child]] = key[child]
            rest = np.ones(len(waiting), bool)
            rest[child] = False
            waiting, above = waiting[rest], waiting[child][group[rest]]
        self._node = np.argsort(edge, kind="stable")
        self._edge = edge[self._node]

    def search(self, queries: np.ndarray, roots: np.ndarray,
               radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query number, node) within ``radius``, one level of the trees at a time."""
        asked, node = np.arange(len(queries)), roots
        while len(asked):
            distance = np.bitwise_count(
                queries[asked] ^ self.fingerprints[node]).astype(np.int64)
            near = distance <= radius
            yield asked[near], node[near]
            low = node * _EDGES + np.maximum(distance - radius, 0)
            high = node * _EDGES + np.minimum(distance + radius, _EDGES - 1)
            start = np.searchsorted(self._edge, low)
            count = np.searchsorted(self._edge, high, side="right") - start
            ends = np.cumsum(count)
            at = np.repeat(start - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)
            asked, node = np.repeat(asked, count), self._node[at]


class Groups:
    """Disjoint groups of numbers 0..n-1, each led by its smallest member."""

    def __init__(self, n: int):
        self.leader = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merges the groups of ``a[i]`` and ``b[i]`` for every i."""
        while True:
            a, b = self.leader[a], self.leader[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.leader, np.maximum(a, b), np.minimum(a, b))
            while True:
                leader = self.leader[self.leader]
                if (leader == self.leader).all():
                    break
                self.leader = leader
