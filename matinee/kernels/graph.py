"""Connected components of a bounded set of edges."""

from collections.abc import Iterator

import numpy as np

from matinee.kernels.arrays import Columns


def components(edges: Columns) -> Iterator:
    """Yield arrays of ``(node, smallest node in its component)``, using union-find with pointer jumping."""
    nodes, endpoints = np.unique(
        np.concatenate([edges.source, edges.target]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield nodes, nodes[parent]
