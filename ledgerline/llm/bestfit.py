"""Best-fit-decreasing bin packing with a segment tree over free capacities."""

from __future__ import annotations

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each size (1 to ``capacity``): longest first, to the fullest bin that still holds it.

    Leaf ``c`` of the tree stands for the bins with ``c`` free; each inner node
    counts the bins below it, so the least sufficient capacity is found on one
    way up and down.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    out = np.empty(len(sizes), np.int64)
    count = 0

    def add(free: int, change: int) -> None:
        node = leaves + free
        while node:
            tree[node] += change
            node >>= 1

    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        node = leaves + size
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):  # up, until a right neighbour has bins
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < leaves:  # down to its leftmost leaf with bins
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            free = node - leaves
            chosen = bins[free].pop()
            add(free, -1)
        else:
            free, chosen = capacity, count
            count += 1
        out[item] = chosen
        if free > size:
            bins[free - size].append(chosen)
            add(free - size, 1)
    return out
