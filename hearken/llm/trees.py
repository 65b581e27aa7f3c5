"""Balanced k-d trees over integer points, grown and searched one level at a time with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """Level ``i`` has ``2**i`` nodes, each with the box ``low[i]`` to ``high[i]`` around its points.

    ``order`` lists the points' rows leaf by leaf, equally many in each.  To that end the last
    point may be listed again, as rows beyond the last one.
    """

    order: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]

    @property
    def depth(self) -> int:
        return len(self.low) - 1

    def leaves(self) -> np.ndarray:
        return self.order.reshape(2 ** self.depth, -1)


def grow(points: np.ndarray, leaf: int) -> Tree:
    """Halve the points, at least one, at the median of their most varied dimension down to ``leaf`` points."""
    depth = max(0, int(np.ceil(np.log2(len(points) / leaf))))
    size = -(-len(points) // 2 ** depth) << depth
    padded = np.concatenate([points, np.repeat(points[-1:], size - len(points), axis=0)])
    order, low, high = np.arange(size)[None, :], [], []
    for level in range(depth + 1):
        held = padded[order]
        low.append(held.min(axis=1))
        high.append(held.max(axis=1))
        if level < depth:
            widest = held.var(axis=1).argmax(axis=1)
            along = np.take_along_axis(held, widest[:, None, None], axis=2)[:, :, 0]
            order = np.take_along_axis(order, along.argsort(axis=1, kind="stable"), axis=1).reshape(2 ** (level + 1), -1)
    return Tree(order.ravel(), low, high)
