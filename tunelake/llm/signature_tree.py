"""Similar sets found with trees of bitmap signatures.

Each set sets one bit for each of its tokens.  A node of the tree holds the
OR of its sets' bitmaps and the range of their sizes; from these follows the
most tokens that any set of one node can share with any set of another.  Two
trees, or one with itself, are walked together, and a pair of nodes is left out
with everything below it where that bound is too low for a link.
"""

from __future__ import annotations

import numpy as np

BITS = 4096
LEAF = 32
FAN = 8


class SignatureTree:
    """``sets`` are sorted arrays of distinct 64-bit hashes, none empty."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        # neighbours in this order are similar: about the same size, and the same smallest hashes
        self.order = np.lexsort(([s[0] for s in sets], np.log(self.sizes) // 0.11))
        self.sets = sets
        flags = np.zeros((len(sets), BITS), dtype=bool)
        for i, s in enumerate(sets):
            flags[i, (s % np.uint64(BITS)).astype(np.int64)] = True
        self.bits = np.packbits(flags, axis=1).view(np.uint64)
        self.slack = self.sizes - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        #: Levels from the leaves up: bitmaps, smallest size, largest size, most slack.
        o = self.order
        self.levels = [self._joined(self.bits[o], self.sizes[o], self.sizes[o], self.slack[o], LEAF)]
        while len(self.levels[-1][0]) > FAN:
            self.levels.append(self._joined(*self.levels[-1], FAN))

    @staticmethod
    def _joined(bits, low, high, slack, fan):
        at = np.arange(0, len(bits), fan)
        return (
            np.bitwise_or.reduceat(bits, at, axis=0),
            np.minimum.reduceat(low, at),
            np.maximum.reduceat(high, at),
            np.maximum.reduceat(slack, at),
        )

    def leaf(self, i: int) -> np.ndarray:
        return self.order[i * LEAF : (i + 1) * LEAF]


def _possible(a, i: np.ndarray, b, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set of node ``i`` can link with one of node ``j``, for each pair."""
    out = np.zeros(len(i), dtype=bool)
    for at in range(0, len(i), 4096):
        p, q = i[at : at + 4096], j[at : at + 4096]
        shared = np.bitwise_count(a[0][p] & b[0][q]).sum(axis=1, dtype=np.int64) + np.minimum(a[3][p], b[3][q])
        shared = np.minimum(shared, np.minimum(a[2][p], b[2][q]))
        fits = (100 + percent) * shared >= percent * (a[1][p] + b[1][q])
        fits &= (100 * a[2][p] >= percent * b[1][q]) & (100 * b[2][q] >= percent * a[1][p])
        out[at : at + 4096] = fits
    return out


def leaf_pairs(a: SignatureTree, b: SignatureTree, percent: int):
    """Pairs of leaves that may hold a link; each once where ``a`` is ``b``."""
    depth = min(len(a.levels), len(b.levels)) - 1
    i, j = (x.ravel() for x in np.meshgrid(np.arange(len(a.levels[depth][0])), np.arange(len(b.levels[depth][0])), indexing="ij"))
    while True:
        if a is b:
            i, j = i[i <= j], j[i <= j]
        keep = _possible(a.levels[depth], i, b.levels[depth], j, percent)
        i, j = i[keep], j[keep]
        if depth == 0:
            return zip(i.tolist(), j.tolist())
        depth -= 1
        below = np.arange(FAN)
        i, j = (
            (i[:, None, None] * FAN + below[None, :, None] + 0 * below[None, None, :]).ravel(),
            (j[:, None, None] * FAN + 0 * below[None, :, None] + below[None, None, :]).ravel(),
        )
        real = (i < len(a.levels[depth][0])) & (j < len(b.levels[depth][0]))
        i, j = i[real], j[real]


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether ``x`` and ``y`` share ``percent`` of all their tokens."""
    if len(x) > len(y):
        x, y = y, x
    at = np.searchsorted(y, x)
    shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def link(
    a: SignatureTree, labels_a: np.ndarray, b: SignatureTree, labels_b: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Labels that a link between their sets joins, as a spanning set of pairs.

    Sets that are connected already, directly or through others, aren't
    compared again, so a group of many copies costs about one comparison each.
    """
    names, both = np.unique(np.concatenate([labels_a, labels_b]), return_inverse=True)
    group = np.arange(len(names))  # of each label
    la, lb = both[: len(labels_a)], both[len(labels_a) :]
    joined = []
    for p, q in leaf_pairs(a, b, percent):
        i, j = a.leaf(p), b.leaf(q)
        apart = group[la[i]][:, None] != group[lb[j]][None, :]
        if a is b and p == q:
            apart = np.triu(apart, 1)
        if not apart.any():
            continue
        x, y = np.nonzero(apart)
        x, y = i[x], j[y]
        keep = _possible((a.bits, a.sizes, a.sizes, a.slack), x, (b.bits, b.sizes, b.sizes, b.slack), y, percent)
        for s, t in zip(x[keep].tolist(), y[keep].tolist()):
            g, h = group[la[s]], group[lb[t]]
            if g != h and similar(a.sets[s], b.sets[t], percent):
                group[group == max(g, h)] = min(g, h)
                joined.append((int(names[g]), int(names[h])))
    return joined
