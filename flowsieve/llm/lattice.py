"""Multi-probe locality-sensitive hashing of unit vectors on the E8 lattice (Jégou et al., 2008).

Each hash table randomly projects a vector onto blocks of eight dimensions. The nearest lattice
point in each block defines the vector's home cell. E8 has the most spherical Voronoi cells known
in eight dimensions, so it separates fewer nearby vectors than a grid would. Each vector also
probes the adjacent cells with the closest boundaries.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from flowsieve.llm.ragged import hash_pairs

N_PROBES = 4
# Average projected distance per block between two vectors at the threshold. Cells are 1.41 wide.
BLOCK_DISTANCE = 0.28
# Quantize vectors and projections so that their products are exact. This makes cell assignment
# independent of floating-point summation order.
_VECTOR_STEPS = 2.0**24
_PROJECTION_STEPS = 2.0**12


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the E8 lattice point nearest to each 8-dimensional row (Conway and Sloane, 1982)."""
    d8 = _nearest_d8(points)
    coset = _nearest_d8(points - 0.5) + 0.5
    is_d8_closer = ((points - d8) ** 2).sum(axis=1) <= ((points - coset) ** 2).sum(
        axis=1
    )
    return np.where(is_d8_closer[:, None], d8, coset)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer vector with an even sum for each row.

    If rounding gives an odd sum, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    error = points[odd_rows] - rounded[odd_rows]
    worst_dim = np.abs(error).argmax(axis=1)
    rounded[odd_rows, worst_dim] += np.copysign(
        1, error[np.arange(len(odd_rows)), worst_dim]
    )
    return rounded


def _shortest_vectors() -> np.ndarray:
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


# Offsets from a cell to its 240 neighbours.
NEIGHBOUR_STEPS = _shortest_vectors()


@dataclass(frozen=True)
class LatticeTables:
    n_tables: int
    n_blocks: int
    scale: float
    seed: int

    @classmethod
    def calibrated(
        cls, threshold: float, n_vectors: int, recall: float, seed: int
    ) -> "LatticeTables":
        """Build tables in which a pair at the cosine threshold collides with probability `recall`.

        Uses enough blocks that most of `n_vectors` unrelated vectors hash to distinct cells. The
        collision rate depends only on the angle between two vectors, so it is estimated from
        simulated pairs.
        """
        scale = BLOCK_DISTANCE / math.sqrt(8 * max(2 - 2 * threshold, 1e-6))
        # The projected difference of orthogonal vectors is Gaussian, and a cell has volume 1.
        false_positive_rate = min((4 * math.pi * scale**2) ** -4, 0.1)
        n_blocks = max(
            1, math.ceil(math.log(10 * max(n_vectors, 1), 1 / false_positive_rate))
        )
        trial = cls(16, n_blocks, scale, seed)
        planes = np.linalg.qr(np.random.default_rng(seed).normal(size=(256, 128, 2))).Q
        rotated = planes @ [threshold, math.sqrt(1 - threshold**2)]
        left = trial.cells(planes[..., 0])
        right = trial.cells(rotated)
        hit_rate = np.clip(
            (probes_cell(left, right) | probes_cell(right, left)).mean(), 0.001, 0.9
        )
        return replace(trial, n_tables=math.ceil(math.log(1 - recall, 1 - hit_rate)))

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell hashes with shape (vector, table, probe), where probe 0 is the home cell."""
        rng = np.random.default_rng(self.seed)
        width = self.n_tables * self.n_blocks * 8
        shift = rng.uniform(0, 2, width)
        projection = np.rint(
            rng.normal(size=(unit_vectors.shape[1], width)) * _PROJECTION_STEPS
        )
        hashes = np.empty((len(unit_vectors), self.n_tables, 1 + N_PROBES), np.int64)
        for start in range(0, len(unit_vectors), 64):
            projected = (
                np.rint(unit_vectors[start : start + 64] * _VECTOR_STEPS) @ projection
            )
            points = (
                projected * (self.scale / _VECTOR_STEPS / _PROJECTION_STEPS) + shift
            )
            hashes[start : start + 64] = self._decode(points).reshape(
                -1, *hashes.shape[1:]
            )
        return hashes

    def _decode(self, points: np.ndarray) -> np.ndarray:
        points = points.reshape(-1, 8)
        centres = nearest_e8(points)
        # The hash is linear in the coordinates, so hash(neighbour) = hash(cell) + hash(step).
        coeffs = hash_pairs(np.arange(1, self.n_blocks * 8 + 1), self.seed).view(
            np.int64
        )
        home_hashes = (2 * centres).astype(np.int64).reshape(-1, len(coeffs)) @ coeffs
        step_hashes = (
            coeffs.reshape(-1, 8) @ (2 * NEIGHBOUR_STEPS).astype(np.int64).T
        ).ravel()

        residuals = np.rint((points - centres) * _VECTOR_STEPS)
        probe_scores = (residuals @ NEIGHBOUR_STEPS.T).reshape(len(home_hashes), -1)
        cells = [home_hashes]
        for _ in range(N_PROBES):
            nearest_idx = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(home_hashes)), nearest_idx] = -np.inf
            cells.append(home_hashes + step_hashes[nearest_idx])
        return np.stack(cells, axis=1)


def probes_cell(query_cells: np.ndarray, indexed_cells: np.ndarray) -> np.ndarray:
    """Return whether the query's home or probed cells include the indexed vector's home cell."""
    return (query_cells == indexed_cells[..., :1]).any(axis=-1)
