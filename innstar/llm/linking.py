"""Task-local connected components, so that a task does not have to emit every edge it finds."""

from collections.abc import Iterable

import numpy as np

Pairs = tuple[np.ndarray, np.ndarray]


def find_component_roots(num_nodes: int, edges: Iterable[Pairs]) -> np.ndarray:
    """Return each node's root: the smallest node index in its connected component.

    One edge from each node to its root gives the same components as the full edge set.
    """
    roots = np.arange(num_nodes)
    for left, right in edges:
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots
