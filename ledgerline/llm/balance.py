"""Multiway number partitioning by largest differencing, after Karmarkar and Karp."""

from __future__ import annotations

import heapq

import numpy as np


def partition(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part (0 to ``parts`` - 1) of each size, with near-equal sums.

    Every size starts as a partial partition that has it in one part and
    nothing in the others.  The two with the greatest imbalance are merged
    again and again, the fullest part of one with the emptiest of the other.
    """
    if not len(sizes):
        return np.zeros(0, np.int64)
    above = np.arange(len(sizes))  # each item points to one of its own part, up to the part's first
    order = np.argsort(-sizes, kind="stable")
    # The first merges of single items fill empty parts: they give one partition of the largest sizes.
    heap = []
    for number, start in enumerate(range(0, len(sizes), parts)):
        items = order[start : start + parts]
        sums, heads = np.zeros(parts, np.int64), np.full(parts, -1)
        sums[: len(items)], heads[: len(items)] = sizes[items], items
        heap.append((int(sums[-1] - sums[0]), number, sums - sums[-1], heads))
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        _, _, sums, heads = heapq.heappop(heap)  # both fall from the fullest part to the emptiest
        _, _, other, others = heapq.heappop(heap)
        sums, others = sums + other[::-1], others[::-1]
        both = (heads >= 0) & (others >= 0)
        above[others[both]] = heads[both]
        heads = np.where(heads >= 0, heads, others)
        by = np.argsort(-sums, kind="stable")
        sums, heads = sums[by], heads[by]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), number, sums - sums[-1], heads))
        number += 1
    heads = heap[0][3]
    while (above != (up := above[above])).any():
        above = up
    part = np.full(len(sizes), -1)
    part[heads[heads >= 0]] = np.flatnonzero(heads >= 0)
    return part[above]


def windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, none above ``capacity``; their count rises until all fit."""
    count = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = partition(sizes, count)
        if np.bincount(found, sizes, count).max(initial=0) <= capacity:
            return found
        count += max(1, count // 256)
