"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993).

Distances from a vantage point concentrate around their median, so a search often has to cross a node's boundary. If
every node compared all 64 bits, this could happen at every level, and the number of leaves visited would grow
exponentially with depth. Instead, each level compares its own block of bits. Hamming distance is the sum over the
blocks, so the triangle-inequality bounds along a path add up, and a search within r bits crosses at most r such
boundaries regardless of tree depth.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BIT_POSITIONS = range(64)
LEAF_SIZE = 32
QUERY_BATCH_SIZE = 512
# A node skips its bit block if either side would get less than this fraction of its points, as with near-duplicates.
MIN_SPLIT_FRACTION = 1 / 3
_UNSPLIT = -1
_N_DISTANCES = len(BIT_POSITIONS) + 1


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance."""
    return np.bitwise_count((a ^ b).view(np.uint64)).view(np.int8)


def compute_tree_depth(n_points: int) -> int:
    """Return the depth needed for leaves to hold at most ``LEAF_SIZE`` points on average."""
    return (n_points // LEAF_SIZE).bit_length()


@dataclass(frozen=True)
class VantageTree:
    """A complete binary vantage-point tree stored in arrays.

    Node ``n`` routes points within ``radius[n]`` of ``vantage[n]`` to node 2n and all others to node 2n + 1. It
    compares the bits in ``mask[n]``: its level's block, or the whole fingerprint if that block splits unevenly.
    """

    depth: int
    vantage: np.ndarray
    mask: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, depth: int, bits: range = BIT_POSITIONS
    ) -> "VantageTree":
        """Split each node at the median distance from one of its points. Each level uses its own block of ``bits``."""
        points = np.random.default_rng(0).permutation(np.sort(points))
        tree = cls(
            depth,
            np.zeros(2**depth, np.int64),
            np.zeros(2**depth, np.int64),
            np.zeros(2**depth, np.int8),
        )
        node = np.ones(len(points), np.int64)
        for level, block_mask in enumerate(_build_level_masks(bits, depth)):
            # Rotate the points so that this level picks different vantage points from the levels above.
            points, node = np.roll(points, len(points) // (depth + 1)), np.roll(
                node, len(points) // (depth + 1)
            )
            width = 2**level
            tree.vantage[node] = points
            _, is_skewed = _find_median_splits(
                distance(points & block_mask, tree.vantage[node] & block_mask),
                node - width,
                width,
            )
            tree.mask[width : 2 * width] = np.where(is_skewed, _UNSPLIT, block_mask)
            distances = tree._from_vantage(points, node)
            tree.radius[width : 2 * width], _ = _find_median_splits(
                distances, node - width, width
            )
            node = 2 * node + (distances > tree.radius[node])
        return tree

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point belongs to."""
        return self.reachable_leaves(points, 0)[1]

    def reachable_leaves(
        self, points: np.ndarray, max_distance: int, lower_bound: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the leaves that may lie within ``max_distance`` of each point, pruning by the triangle inequality.

        Returns parallel arrays of point index, leaf and lower bound on the distance over the blocks traversed so far.
        When this tree continues another tree on different bits, pass that tree's bounds as ``lower_bound``.
        """
        point_idx = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        lower_bound = np.full(len(points), lower_bound, np.int16)
        for _ in range(self.depth):
            margin = self._from_vantage(points[point_idx], node) - self.radius[node]
            crossing_cost = np.maximum(margin, 1 - margin)
            uses_block = self.mask[node] != _UNSPLIT
            # A whole-fingerprint bound overlaps the per-block bounds, so it cannot be added to them.
            can_cross = crossing_cost + uses_block * lower_bound <= max_distance
            near_child = 2 * node + (margin > 0)
            point_idx = np.concatenate([point_idx, point_idx[can_cross]])
            node = np.concatenate([near_child, near_child[can_cross] ^ 1])
            lower_bound = np.concatenate(
                [lower_bound, (lower_bound + uses_block * crossing_cost)[can_cross]]
            )
        return point_idx, node - 2**self.depth, lower_bound

    def _from_vantage(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        mask = self.mask[node]
        return distance(points & mask, self.vantage[node] & mask)


class VantagePointIndex:
    """An index for exact range searches that stores points contiguously by tree leaf."""

    def __init__(self, points: np.ndarray, bits: range = BIT_POSITIONS):
        self._tree = VantageTree.fit(points, compute_tree_depth(len(points)), bits)
        leaves = self._tree.leaves(points)
        self._bounds = np.append(
            0, np.bincount(leaves, minlength=2**self._tree.depth).cumsum()
        )
        self._points = np.pad(points[np.argsort(leaves)], (0, LEAF_SIZE))

    def search(
        self, queries: np.ndarray, lower_bound: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, indexed point) pairs that differ by at most ``max_distance`` bits.

        Each query must be known to differ from every point in at least ``lower_bound`` bits outside this index's bits.
        """
        windows = sliding_window_view(self._points, LEAF_SIZE)
        for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + QUERY_BATCH_SIZE)
            query_idx, leaf, _ = self._tree.reachable_leaves(
                queries[batch], max_distance, lower_bound[batch]
            )
            active_queries = queries[batch][query_idx]
            start = self._bounds[leaf]
            end = self._bounds[leaf + 1]
            while len(active_queries):
                active_idx, offset = np.nonzero(
                    distance(windows[start], active_queries[:, None]) <= max_distance
                )
                point_idx = start[active_idx] + offset
                in_leaf = point_idx < end[active_idx]
                yield active_queries[active_idx[in_leaf]], self._points[
                    point_idx[in_leaf]
                ]
                has_more = start + LEAF_SIZE < end
                active_queries = active_queries[has_more]
                start = start[has_more] + LEAF_SIZE
                end = end[has_more]


def _build_level_masks(bits: range, depth: int) -> np.ndarray:
    """Return one bit mask per level.

    Block widths are odd so that the median splits a node in half. Levels with no bits left use the whole fingerprint.
    """
    widths = np.ones(min(depth, len(bits)), np.uint64)
    if depth:
        np.add.at(widths, np.arange((len(bits) - len(widths)) // 2) % depth, 2)
    masks = ((1 << widths) - 1) << (bits.start + widths.cumsum() - widths)
    return np.pad(
        masks.view(np.int64), (0, depth - len(masks)), constant_values=_UNSPLIT
    )


def _find_median_splits(
    distances: np.ndarray, node: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, return the distance that splits its points most evenly and whether that split is still skewed."""
    counts = np.bincount(
        node * _N_DISTANCES + distances, minlength=n_nodes * _N_DISTANCES
    )
    cumulative_counts = counts.reshape(n_nodes, _N_DISTANCES).cumsum(axis=1)
    smaller_side = np.minimum(
        cumulative_counts, cumulative_counts[:, -1:] - cumulative_counts
    )
    return (
        smaller_side.argmax(axis=1),
        smaller_side.max(axis=1) < MIN_SPLIT_FRACTION * cumulative_counts[:, -1],
    )
