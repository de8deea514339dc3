"""In-memory connected components over the rows of a single task."""

import numpy as np


def label_connected_components(
    n_rows: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each row with the smallest row index reachable through the undirected edges (`src[i]`, `dst[i]`)."""
    parent = np.arange(n_rows)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent
