"""Vantage-point trees that find all pairs of 64-bit fingerprints within a Hamming distance (Yianilos, 1993).

A node partitions fingerprints by their distance to its vantage point. By the triangle inequality, two that differ in
at most ``reach`` bits differ in that distance by at most ``reach``. The inner and outer branches therefore overlap by
that much: every matching pair is contained in one branch, so no cross-branch comparisons are needed.

Distances between 64-bit hashes concentrate around 32, where a wide overlap would replicate almost every point. The
bits are therefore partitioned across the trees of a small forest. By the pigeonhole principle, a matching pair is even
closer on the bits of at least one tree, so each tree needs an overlap of at most one bit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from doseline.llm.arrays import lengths_to_offsets

# A split is accepted only if neither branch receives more than this fraction of the node's points.
_MAX_BRANCH_FRACTION = 0.85
_MAX_SPLIT_ATTEMPTS = 4
_LEAF_SIZE = 48
_EDGE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class VantageTree:
    """Node ``i`` routes distances up to ``radius[i] + reach`` to node ``inner[i]``, and those over ``radius[i]`` to
    node ``inner[i] + 1``. Leaves have ``inner[i] == 0``. Distances use only the bits in ``mask``.
    """

    mask: np.uint64
    reach: int
    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray

    def leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route points through the tree and return all (point index, leaf index) pairs."""
        idx = np.arange(len(points))
        node = np.zeros(len(points), np.intp)
        assignments = [np.empty((2, 0), np.intp)]
        while len(idx):
            at_leaf = self.inner[node] == 0
            assignments.append([idx[at_leaf], node[at_leaf]])
            idx, node = idx[~at_leaf], node[~at_leaf]
            distance = np.bitwise_count((points[idx] ^ self.vantage[node]) & self.mask)
            idx, node = _route_to_children(
                idx, distance, self.radius[node], self.inner[node], self.reach
            )
        return tuple(np.concatenate(assignments, axis=1))


def partition_bits(
    max_distance: int, rng: np.random.Generator
) -> Iterator[tuple[np.uint64, int]]:
    """Return each tree's bit mask and overlap. Any pair within ``max_distance`` is within some tree's overlap."""
    overlaps = np.array(
        [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    )
    bits = np.uint64(1) << rng.permutation(64).astype(np.uint64)
    boundaries = np.cumsum(overlaps + 2) * 64 // np.sum(overlaps + 2)
    return zip(
        [tree_bits.sum() for tree_bits in np.split(bits, boundaries)], overlaps.tolist()
    )


def build_tree(
    points: np.ndarray,
    mask: np.uint64,
    overlap: int,
    leaf_size: int,
    rng: np.random.Generator,
) -> tuple[VantageTree, np.ndarray, np.ndarray]:
    """Build a tree one level at a time, and return it with its (point index, leaf index) pairs.

    A leaf exceeds ``leaf_size`` points only if several successive vantage points failed to split it.
    """
    vantage, radius, inner = (
        np.zeros(1, np.uint64),
        np.zeros(1, np.intp),
        np.zeros(1, np.intp),
    )
    idx = np.arange(len(points))
    node = np.zeros(len(points), np.intp)
    assignments = [np.empty((2, 0), np.intp)]
    attempts = np.zeros(1, np.intp)
    while len(idx):
        sizes = np.bincount(node, minlength=len(inner))
        should_split = (sizes > leaf_size) & (attempts < _MAX_SPLIT_ATTEMPTS)
        is_active = should_split[node]
        assignments.append([idx[~is_active], node[~is_active]])
        idx = idx[is_active]
        node = node[is_active]
        frontier = np.flatnonzero(should_split)
        sizes = sizes[frontier, None]

        vantage[frontier] = rng.integers(2**64, size=len(frontier), dtype=np.uint64)
        distance = np.bitwise_count((points[idx] ^ vantage[node]) & mask)
        n_bins = int(np.bitwise_count(mask)) + overlap + 1
        bins = (np.cumsum(should_split) - 1)[node] * n_bins + distance
        cum_counts = (
            np.bincount(bins, minlength=len(frontier) * n_bins)
            .reshape(-1, n_bins)
            .cumsum(axis=1)
        )
        larger_fraction = (
            np.maximum(
                cum_counts[:, overlap:], sizes - cum_counts[:, : n_bins - overlap]
            )
            / sizes
        )
        radius[frontier] = larger_fraction.argmin(axis=1)

        split_nodes = frontier[larger_fraction.min(axis=1) <= _MAX_BRANCH_FRACTION]
        attempts[frontier] += 1
        inner[split_nodes] = len(inner) + 2 * np.arange(len(split_nodes))
        padding = 0, 2 * len(split_nodes)
        vantage, radius, inner, attempts = (
            np.pad(values, padding) for values in (vantage, radius, inner, attempts)
        )
        is_split = inner[node] > 0
        routed = _route_to_children(
            idx[is_split],
            distance[is_split],
            radius[node[is_split]],
            inner[node[is_split]],
            overlap,
        )
        idx, node = np.concatenate([routed, [idx[~is_split], node[~is_split]]], axis=1)
    return VantageTree(mask, overlap, vantage, radius, inner), *np.concatenate(
        assignments, axis=1
    )


def cluster_by_hamming_distance(
    points: np.ndarray, max_distance: int, rng: np.random.Generator
) -> np.ndarray:
    """Connect distinct points within ``max_distance`` and return the minimum index in each point's component.

    Edges are merged incrementally, so a dense cluster needs no more memory than a sparse one.
    """
    roots = np.arange(len(points))
    for mask, overlap in partition_bits(max_distance, rng):
        _, idx, leaf = build_tree(points, mask, overlap, _LEAF_SIZE, rng)
        for edges in _find_leaf_edges(points, idx, leaf, max_distance):
            roots = _merge_components(roots, edges)
    return roots


def _route_to_children(
    idx: np.ndarray,
    distance: np.ndarray,
    radius: np.ndarray,
    inner: np.ndarray,
    overlap: int,
) -> tuple[np.ndarray, np.ndarray]:
    inside = distance <= radius + overlap
    outside = distance > radius
    return np.concatenate([idx[inside], idx[outside]]), np.concatenate(
        [inner[inside], inner[outside] + 1]
    )


def _find_leaf_edges(
    points: np.ndarray, idx: np.ndarray, leaf: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield matching pairs within leaves. Points are sorted by leaf, largest first, and compared at each ``lag``."""
    sizes = np.bincount(leaf)
    idx = idx[np.argsort(leaf - sizes[leaf] * len(sizes))]
    sorted_points, sizes = points[idx], np.sort(sizes)
    remaining_counts = len(idx) - lengths_to_offsets(sizes)
    edge_buffer, n_buffered = [], 0
    for lag in range(1, sizes.max(initial=0)):
        end = remaining_counts[np.searchsorted(sizes, lag, side="right")]
        matches = np.flatnonzero(
            np.bitwise_count(sorted_points[: end - lag] ^ sorted_points[lag:end])
            <= max_distance
        )
        edge_buffer.append([idx[matches], idx[matches + lag]])
        n_buffered += len(matches)
        if n_buffered >= _EDGE_BATCH_SIZE or lag == sizes[-1] - 1:
            yield np.concatenate(edge_buffer, axis=1)
            edge_buffer, n_buffered = [], 0


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the components of each edge's endpoints by hooking larger roots to smaller ones, then pointer jumping."""
    while True:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return roots
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
