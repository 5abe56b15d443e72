"""Locality-sensitive hashing (LSH) of unit vectors with the E8 lattice.

Each hash table randomly projects a unit vector onto blocks of 8 coordinates and quantizes each
block to E8, the best known lattice quantizer in 8 dimensions (Jégou et al., 2008). The lattice
points of all blocks together identify the vector's cell. Multi-probe lookup also checks the cells
across the nearest boundaries, to find similar vectors that fall into adjacent cells.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

_NUM_TRIALS = 4000
# Minimum per-block collision rate for unrelated pairs. Lower rates are reached by adding blocks.
_MIN_BLOCK_SCALE = 0.004


def _minimal_vectors() -> np.ndarray:
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


# Offsets from a lattice point to the 240 points with adjacent Voronoi cells.
NEIGHBOURS = _minimal_vectors()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point for each block on the last axis (Conway and Sloane, 1982).

    E8 is the union of the integer vectors with an even sum and the same vectors shifted by 1/2.
    """
    integers = _round_to_even_sum(points)
    half_integers = _round_to_even_sum(points - 0.5) + 0.5
    errors = [
        ((points - candidate) ** 2).sum(axis=-1, keepdims=True)
        for candidate in (integers, half_integers)
    ]
    return np.where(errors[0] <= errors[1], integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe E8 hash with `tables` tables of `blocks` blocks each.

    Projections are scaled by `scale`, and `probes` neighbouring cells are probed per table.
    """

    tables: int
    blocks: int
    scale: float
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        collision_rate: float,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "LatticeHash":
        """Build a hash tuned to a `collision_rate` for unrelated vectors and a target `recall`.

        Recall is measured for pairs with cosine similarity equal to `threshold`, and is higher for
        more similar pairs. Both probabilities depend only on distance, so they are estimated by
        Monte Carlo simulation without reading any data.
        """
        blocks = max(1, math.ceil(math.log(collision_rate, _MIN_BLOCK_SCALE)))
        rng = np.random.default_rng(seed)
        origins = rng.uniform(0, 2, (_NUM_TRIALS, 1, blocks, 8))
        noise = rng.normal(size=origins.shape)
        lattice_points = nearest_points(origins)
        low, high = 0.0, 2.0
        for _ in range(10):
            scale = (low + high) / 2
            same_cell = (
                nearest_points(origins + noise * scale * math.sqrt(2)) == lattice_points
            ).all(axis=-1)
            low, high = (
                (scale, high)
                if same_cell.mean() ** blocks > collision_rate
                else (low, scale)
            )
        table = cls(1, blocks, high, probes, seed)
        similar_points = origins + noise * high * math.sqrt(2 - 2 * threshold)
        collisions = (
            table._keys(origins) == table._keys(similar_points).transpose(0, 2, 1)
        ).any(axis=(1, 2))
        miss_rate = 1 - max(collisions.sum(), 1) / (_NUM_TRIALS + 1)
        return replace(table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit keys of each unit vector's own and probed cells across all tables."""
        num_vectors, dimensions = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dimensions])
        projection_dim = self.tables * self.blocks * 8
        points = unit_vectors @ rng.normal(0, self.scale, (dimensions, projection_dim))
        points += rng.uniform(0, 2, projection_dim)
        keys = self._keys(points.reshape(num_vectors, self.tables, self.blocks, 8))
        return keys.reshape(num_vectors, -1) + rng.integers(2**63)

    def _keys(self, points: np.ndarray) -> np.ndarray:
        """Compute cell keys. The hash is linear, so each neighbour offset adds a constant delta."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(2**63, size=(self.tables, self.blocks, 8))
        lattice_points = nearest_points(points)
        base_keys = ((2 * lattice_points).astype(np.int64) * multipliers).sum(
            axis=(2, 3)
        )
        base_keys += rng.integers(2**63, size=self.tables)
        key_deltas = (multipliers @ (2 * NEIGHBOURS).astype(np.int64).T).reshape(
            self.tables, -1
        )
        probe_scores = (
            (points - lattice_points).reshape(-1, 8) @ NEIGHBOURS.T
        ).reshape(*base_keys.shape, -1)
        keys = [base_keys]
        for _ in range(self.probes):
            best_probe = probe_scores.argmax(axis=2)
            keys.append(base_keys + key_deltas[np.arange(self.tables), best_probe])
            np.put_along_axis(probe_scores, best_probe[..., None], -np.inf, axis=2)
        return np.stack(keys, axis=2)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.abs(errors).argmax(axis=-1)[..., None] == np.arange(8)
    has_odd_sum = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + (is_max_error & has_odd_sum) * np.where(errors < 0, -1, 1)
