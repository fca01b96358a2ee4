"""Locality-sensitive hashing of unit vectors to the cells of the E8 lattice.

Each hash table randomly projects a vector onto a few eight-dimensional blocks and quantizes each
block to the nearest point of E8, the best known lattice quantizer in eight dimensions (Conway and
Sloane, 1982; Jégou, Amsaleg, Schmid and Gros, 2008). Similar vectors in different cells lie near a
cell boundary, so each vector is also indexed under the neighbouring cells with the nearest
boundaries (multi-probe LSH).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 shortest vectors of E8, which are the offsets from a cell to its neighbours.
NEIGHBOUR_OFFSETS = np.array(
    [offset for offset in product((-1, 0, 1), repeat=8) if offset.count(0) == 6]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)


@dataclass(frozen=True)
class LatticeHash:
    """LSH tables for finding pairs with a cosine similarity of at least ``min_cosine``.

    Such a pair is at most about ``reach`` apart in each of a table's ``blocks``, where adjacent
    lattice points are sqrt(2) apart. Increasing ``tables`` or ``probes`` improves recall.
    Increasing ``blocks`` or ``reach`` reduces false positives. With the defaults, one table finds
    60% of pairs exactly at the threshold, for an overall false negative rate of 1 in 10,000.
    """

    min_cosine: float
    tables: int = 10
    blocks: int = 3
    probes: int = 3
    reach: float = 0.35
    seed: int = 0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit cell hashes across all tables for each row of unit ``vectors``."""
        return np.concatenate(
            [self._cells_in(table, vectors) for table in range(self.tables)], 1
        )

    def _cells_in(self, table: int, vectors: np.ndarray) -> np.ndarray:
        num_vectors, dimensions = vectors.shape
        rng = np.random.default_rng([self.seed, table, dimensions])
        max_distance = math.sqrt(max(2 - 2 * self.min_cosine, 1e-12))
        projection = _random_projection(rng, dimensions, 8 * self.blocks) * (
            self.reach / max_distance
        )
        shifted = vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
        points = shifted.reshape(num_vectors, self.blocks, 8)
        centres = nearest_e8(points)

        # The hash is linear in the coordinates, so each neighbour offset adds a constant delta.
        weights = rng.integers(-(2**63), 2**63, (self.blocks, 8))
        cell_hash = ((2 * centres).astype(np.int64) * weights).sum(axis=(1, 2))[:, None]
        hash_deltas = (weights @ (2 * NEIGHBOUR_OFFSETS.T).astype(np.int64)).ravel()
        probe_scores = (
            (points - centres).reshape(-1, 8) @ NEIGHBOUR_OFFSETS.T
        ).reshape(num_vectors, -1)
        nearest = np.empty((num_vectors, self.probes), np.int64)
        for probe in range(self.probes):
            nearest[:, probe] = probe_scores.argmax(axis=1)
            probe_scores[np.arange(num_vectors), nearest[:, probe]] = -np.inf
        return np.concatenate([cell_hash, cell_hash + hash_deltas[nearest]], axis=1)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each point, with coordinates along the last axis.

    E8 consists of the integer points with an even sum, plus those points shifted by one half.
    """
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    errors = [
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (integer, half_integer)
    ]
    return np.where(errors[0] <= errors[1], integer, half_integer)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each point; if its sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + (is_max_error & is_odd) * np.copysign(1, errors)


def _random_projection(
    rng: np.random.Generator, input_dim: int, output_dim: int
) -> np.ndarray:
    """Build a random projection matrix with columns as orthogonal as its shape allows.

    It is scaled so that each block of eight columns approximately preserves vector norms.
    """
    u, _, vh = np.linalg.svd(
        rng.standard_normal((input_dim, output_dim)), full_matrices=False
    )
    directions = u @ vh
    return directions / np.linalg.norm(directions, axis=0) * math.sqrt(input_dim / 8)
