"""Multi-probe locality-sensitive hashing (LSH) with 2-stable projections.

Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004), and Lv et al.,
"Multi-Probe LSH" (2007). Vectors are L2-normalized, so Euclidean and cosine distance rank neighbours equally.

Each table quantizes several random projections into slots, which together identify a vector's bucket. A
neighbour in a different bucket most likely lies across the slot boundaries closest to the query, so
adjacent buckets are probed in order of the summed squared distances to the boundaries crossed.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

CELL_MASK = 0xFFFFFFFF

_MAX_PROJECTIONS = 32
_SLOT_WIDTH_IN_DISTANCES = 3


def generate_perturbations(num_projections: int, num_probes: int) -> np.ndarray:
    """Return the best ``num_probes`` perturbation vectors by ascending cost, starting with the zero vector.

    Column ``j`` is the projection with the ``j``-th closest boundary: 1 crosses that boundary, -1 the
    opposite one. Costs are based on the expected values of those order statistics.
    """
    perturbations = np.zeros((1, 0), np.int64)
    costs = np.zeros(1)
    for rank in range(1, num_projections + 1):
        near_cost = (
            rank * (rank + 1) / (4 * (num_projections + 1) * (num_projections + 2))
        )
        costs = (
            costs[:, None]
            + [0, near_cost, near_cost + 1 - rank / (num_projections + 1)]
        ).ravel()
        best = np.argsort(costs, stable=True)[:num_probes]
        perturbations = np.column_stack(
            [perturbations[best // 3], np.array([0, 1, -1])[best % 3]]
        )
        costs = costs[best]
    return perturbations


@dataclass(frozen=True)
class StableHashes:
    """Hash functions for a set of LSH tables, with parameters indexed by table and projection.

    A bucket key is a random linear combination of slots. Its low bits, the *cell*, depend only on the first
    few slots. Spark partitions by cell, so most probes for a query fall in a small number of cells.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    moves: np.ndarray

    @classmethod
    def draw(
        cls,
        dimensions: int,
        slot_width: float,
        num_tables: int,
        num_projections: int,
        num_cell_projections: int,
        num_probes: int,
        seed: int,
    ) -> "StableHashes":
        rng = np.random.default_rng(seed)
        multipliers = rng.integers(1 << 63, size=(num_tables, num_projections)) | 1
        multipliers[:, num_cell_projections:] <<= CELL_MASK.bit_length()
        directions = (
            rng.normal(size=(dimensions, num_tables, num_projections)) / slot_width
        )
        return cls(
            directions,
            rng.random((num_tables, num_projections)),
            multipliers,
            generate_perturbations(num_projections, num_probes),
        )

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's position on every projection, in units of slot width."""
        return np.tensordot(vectors, self.directions, 1) + self.shifts

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in every table."""
        slots = np.floor(self.positions(vectors)).astype(np.int64)
        return (slots * self.multipliers).sum(axis=2) + np.arange(len(self.shifts))

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each vector and table, ordered by estimated hit probability."""
        slot_offsets = self.positions(vectors) % 1
        boundary_order = np.argsort(np.minimum(slot_offsets, 1 - slot_offsets), axis=2)
        key_deltas = np.take_along_axis(
            np.where(slot_offsets < 0.5, -1, 1) * self.multipliers,
            boundary_order,
            axis=2,
        )
        return self.buckets(vectors)[:, :, None] + key_deltas @ self.moves.T

    def probes_needed(self, queries: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return the probes per table needed to find each query's neighbour, or infinity if all probes miss."""
        hits = [
            (self.probes(query[None])[0] == buckets[:, None]).any(axis=0)
            for query, buckets in zip(queries, self.buckets(neighbours))
        ]
        return np.where(np.any(hits, axis=1), np.argmax(hits, axis=1) + 1, np.inf)


@dataclass(frozen=True)
class HashSettings:
    """LSH tuning settings, including the target ``recall`` on the sample and the approximate rows per bucket."""

    recall: float = 0.97
    tables: int = 12
    max_probes: int = 512
    bucket_rows: int = 256
    seed: int = 0


def fit_hashes(
    queries: np.ndarray,
    neighbours: np.ndarray,
    num_rows: int,
    rows_per_cell: int,
    settings: HashSettings,
) -> StableHashes:
    """Fit the most selective tables, with the fewest probes, that reach the target recall on the sample.

    Row ``i`` of ``neighbours`` is a true nearest neighbour of row ``i`` of ``queries`` among ``num_rows`` vectors.
    """
    radius = np.quantile(
        np.linalg.norm(queries - neighbours, axis=1), settings.recall, method="higher"
    )
    table_args = (
        queries.shape[1],
        _SLOT_WIDTH_IN_DISTANCES * max(radius, 1e-3),
        settings.tables,
    )
    shuffled_vectors = np.random.default_rng(settings.seed).permutation(
        np.unique(neighbours, axis=0)
    )
    slots = np.floor(
        StableHashes.draw(*table_args, _MAX_PROJECTIONS, 0, 1, settings.seed).positions(
            shuffled_vectors
        )
    )
    collision_rate = np.clip(np.mean(slots == np.roll(slots, 1, axis=0)), 0.01, 0.99)

    def estimate_projections(target_rows: int) -> int:
        return min(
            max(math.ceil(math.log(target_rows / num_rows, collision_rate)), 0),
            _MAX_PROJECTIONS,
        )

    for num_projections in range(
        max(estimate_projections(settings.bucket_rows), 1), 0, -1
    ):
        hashes = StableHashes.draw(
            *table_args,
            num_projections,
            estimate_projections(rows_per_cell),
            settings.max_probes,
            settings.seed
        )
        required_probes = np.quantile(
            hashes.probes_needed(queries, neighbours), settings.recall, method="higher"
        )
        if required_probes <= settings.max_probes:
            return replace(hashes, moves=hashes.moves[: int(required_probes)])
    return hashes
