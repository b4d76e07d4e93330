"""Locality-sensitive hashing (LSH) with Gaussian projections and multi-probe bucket ordering.

The hash functions follow Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions" (2004); the probe sequence follows Lv et al., "Multi-Probe LSH" (2007).
"""

import heapq
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class HashTables:
    """LSH tables that bucket points by quantizing random projections into slots of ``width``.

    A bucket key is a weighted sum of its slot indices, so a neighbouring key takes one addition.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    probes: int
    width: float = 1.0

    @classmethod
    def draw(
        cls,
        dimensions: int,
        num_tables: int,
        num_hashes: int,
        probes: int,
        seed: int = 0,
    ) -> Self:
        """Generate random tables. With zero hashes, each table maps all points to one bucket."""
        rng = np.random.default_rng(seed)
        # Generate twice as many candidates as probes, so each query can pick the best for its position.
        perturbations = likeliest_perturbations(num_hashes, 2 * probes)
        return cls(
            rng.standard_normal((num_tables, dimensions, num_hashes)),
            rng.random((num_tables, num_hashes)),
            rng.integers(1 << 62, size=(num_tables, num_hashes)),
            perturbations,
            min(probes, len(perturbations)),
        )

    def __len__(self) -> int:
        return len(self.directions)

    def buckets(self, points: np.ndarray, table_index: int) -> np.ndarray:
        """Return the bucket key of each point."""
        return (
            np.floor(self._positions(points, table_index)).astype(np.int64)
            @ self.multipliers[table_index]
        )

    def probe_order(self, points: np.ndarray, table_index: int) -> np.ndarray:
        """Return the bucket keys to probe for each point, most likely to contain a neighbour first.

        That probability decreases with the sum of squared distances to the slot boundaries crossed.
        """
        slot_offsets = self._positions(points, table_index) % 1
        distances = np.hstack([slot_offsets, 1 - slot_offsets])
        key_deltas = np.hstack(
            [-self.multipliers[table_index], self.multipliers[table_index]]
        )
        boundary_order = np.argsort(distances, axis=1, kind="stable")
        costs = (
            np.take_along_axis(distances, boundary_order, 1) ** 2 @ self.perturbations.T
        )
        keys = (
            self.buckets(points, table_index)[:, None]
            + key_deltas[boundary_order] @ self.perturbations.T
        )
        return np.take_along_axis(
            keys, np.argsort(costs, 1, kind="stable")[:, : self.probes], 1
        )

    def _positions(self, points: np.ndarray, table_index: int) -> np.ndarray:
        return (
            points @ self.directions[table_index] / self.width
            + self.shifts[table_index]
        )


def likeliest_perturbations(num_hashes: int, limit: int) -> np.ndarray:
    """Return up to ``limit`` perturbation sets as 0/1 rows, ordered by expected cost.

    Column ``j`` marks crossing a query's ``j``-th nearest slot boundary. The first and last columns
    are therefore opposite boundaries of one slot, and so on inwards; no set crosses both.
    """
    num_boundaries = 2 * num_hashes
    ranks = np.arange(1, num_hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
    expected_costs = np.hstack(
        [near_costs, (1 - ranks / (num_hashes + 1) + near_costs)[::-1]]
    )

    perturbations = [()]
    heap = [(expected_costs[0], (0,))] if num_hashes else []
    while heap and len(perturbations) < limit:
        _, perturbation = heapq.heappop(heap)
        is_valid = num_boundaries - 1 - perturbation[-1] not in perturbation
        if is_valid:
            perturbations.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < num_boundaries:
            for prefix in (
                (perturbation[:-1], perturbation) if is_valid else (perturbation[:-1],)
            ):
                heapq.heappush(
                    heap,
                    (
                        expected_costs[[*prefix, next_boundary]].sum(),
                        (*prefix, next_boundary),
                    ),
                )
    return np.array(
        [
            np.isin(np.arange(num_boundaries), perturbation)
            for perturbation in perturbations
        ],
        np.int64,
    )
