"""A vantage-point tree over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from collections.abc import Iterator

import numpy as np

from spindlewatch.llm import ragged

_VANTAGE_TRIALS = 4
_QUERY_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 1 << 20


class VantageTree:
    """Index that recursively splits distinct points at their median distance from a vantage point.

    Points within a node's radius go to its left child and the rest to its right child, which is
    stored at the next index. Leaves are numbered from left to right; ``leaf_bounds`` holds their
    offsets into ``points``.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        nodes, leaves = [None], []
        stack = [(0, points[np.argsort(ragged.mix64(points))])]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= leaf_size:
                nodes[node] = (0, 0, -1 - len(leaves))
                leaves.append(node_points)
                continue
            vantage, radius = _best_split(node_points)
            is_inner = np.bitwise_count(node_points ^ vantage) <= radius
            nodes[node] = (vantage, radius, len(nodes))
            stack += [
                (len(nodes) + 1, node_points[~is_inner]),
                (len(nodes), node_points[is_inner]),
            ]
            nodes += [None, None]
        vantages, radii, children = zip(*nodes, strict=True)
        self.vantages = np.array(vantages, np.uint64)
        self.radii = np.array(radii, np.int16)
        self.children = np.array(children)
        self.points = np.concatenate(leaves)
        self.leaf_bounds = ragged.bounds_from_lengths(
            np.array([len(leaf) for leaf in leaves])
        )

    def leaves_near(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) indices for leaves that may hold a point within ``max_distance``.

        By the triangle inequality, a query and a matching point differ by at most ``max_distance``
        in their distance to a vantage point. At distance 0 each query reaches exactly one leaf.
        """
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), int)
        results = []
        while True:
            children = self.children[nodes]
            is_leaf = children < 0
            results.append((query_ids[is_leaf], -1 - children[is_leaf]))
            if is_leaf.all():
                return tuple(map(np.concatenate, zip(*results, strict=True)))
            query_ids = query_ids[~is_leaf]
            nodes = nodes[~is_leaf]
            children = children[~is_leaf]
            margin = (
                np.bitwise_count(queries[query_ids] ^ self.vantages[nodes])
                - self.radii[nodes]
            )
            visit_inner = margin <= max_distance
            visit_outer = margin > -max_distance
            query_ids = np.concatenate([query_ids[visit_inner], query_ids[visit_outer]])
            nodes = np.concatenate([children[visit_inner], children[visit_outer] + 1])

    def matches(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, point) indices for all pairs within ``max_distance``."""
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_ids, leaves = self.leaves_near(
                queries[offset : offset + _QUERY_BATCH_SIZE], max_distance
            )
            starts = self.leaf_bounds[leaves]
            sizes = np.diff(self.leaf_bounds)[leaves]
            for first, stop in ragged.chunk_ranges(
                ragged.bounds_from_lengths(sizes), _PAIR_BATCH_SIZE
            ):
                query_idx = offset + np.repeat(query_ids[first:stop], sizes[first:stop])
                point_idx = ragged.ranges(starts[first:stop], sizes[first:stop])
                is_match = (
                    np.bitwise_count(queries[query_idx] ^ self.points[point_idx])
                    <= max_distance
                )
                yield query_idx[is_match], point_idx[is_match]


def _best_split(points: np.ndarray) -> tuple[np.uint64, int]:
    """Return the sampled vantage point and radius with the fewest points at the split boundary."""
    candidates = []
    for vantage in points[:: max(1, len(points) // _VANTAGE_TRIALS)][:_VANTAGE_TRIALS]:
        counts = np.bincount(np.bitwise_count(points ^ vantage))
        radius = int(np.abs(2 * np.cumsum(counts[:-1]) - len(points)).argmin())
        candidates.append((counts[radius] + counts[radius + 1], vantage, radius))
    return min(candidates)[1:]
