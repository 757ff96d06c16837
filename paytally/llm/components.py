"""Connected components of a few links in memory, beside those of a whole graph."""

from __future__ import annotations

import numpy as np

from paytally.operators.components import connected_components

__all__ = ["connected_components", "local_roots"]


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over edges ``a[i]-b[i]``, in memory.

    Lets a task that finds many links hand on a spanning set of them only.
    """
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        new = np.minimum(new[root], new)
        if np.array_equal(new, root):
            break
        root = new
    return root
