"""One-bit quantisation of randomly rotated vectors, with error bounds (RaBitQ: Gao and Long, 2024).

Each unit vector is assigned to its few nearest cells. Its code in a cell is the sign bits of its
rotated residual from the cell's centre. Stored correction factors turn the code into an unbiased
estimate of the cosine similarity with any other vector, and give an error bound for that estimate.
"""

from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np

NO_CLIQUE = -1
# Fewer than 1 in 30,000 estimates are off by more than this many standard errors.
_STANDARD_ERRORS = 4
_MAX_PROBES = 32
_MIN_CLIQUE = 16
_BATCH_ROWS = 256
# Number of sample vectors used as candidate clique centres and to measure recall.
_TRIALS = 2048


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale exactly by powers of two to keep their squares in range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, leaving zero rows unchanged."""
    vectors = rescale_vectors(vectors)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)


@dataclass(frozen=True)
class Codebook:
    """A random rotation and index cells, whose centres concatenate one centroid per vector half.

    ``pivots`` mark dense regions: by the triangle inequality, all vectors with a cosine similarity
    of at least ``clique_cosine`` to the same pivot match each other and form a clique.
    """

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int
    pivots: np.ndarray
    clique_cosine: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_cells: int, threshold: float, recall: float
    ) -> "Codebook":
        """Fit a codebook of about ``num_cells`` cells to the unit vectors in ``sample``.

        The number of probes is tuned so that a fraction ``recall`` of the hardest pairs, those with
        a cosine similarity of exactly ``threshold``, share at least one cell.
        """
        rng = np.random.default_rng(0)
        dim = sample.shape[1]
        num_bits = 64 * ceil(dim / 64)
        basis, upper_triangular = np.linalg.qr(
            rng.standard_normal((num_bits, num_bits))
        )
        rotation = (basis * np.sign(np.diag(upper_triangular)))[:dim].astype(np.float32)
        centroids_per_half = min(ceil(sqrt(num_cells)), ceil(len(sample) / 8))
        halves = np.split(sample.astype(np.float32) @ rotation, 2, axis=1)
        centroids = np.stack([_k_means(half, centroids_per_half) for half in halves])
        clique_cosine = sqrt((1 + threshold) / 2) + 1e-9
        pivots = _find_dense_pivots(sample, clique_cosine)
        codebook = cls(
            rotation,
            centroids,
            min(_MAX_PROBES, centroids_per_half**2),
            pivots,
            clique_cosine,
        )

        queries = sample[np.arange(_TRIALS) % len(sample)]
        noise = rng.standard_normal(queries.shape)
        noise = l2_normalize(
            noise - (noise * queries).sum(axis=1, keepdims=True) * queries
        )
        neighbours = threshold * queries + sqrt(1 - threshold**2) * noise
        query_cells, neighbour_cells = (
            codebook.nearest_cells(codebook.rotate(vectors))
            for vectors in (queries, neighbours)
        )
        is_same_cell = query_cells[:, :, None] == neighbour_cells[:, None, :]
        for probes in range(1, codebook.probes):
            if is_same_cell[:, :probes, :probes].any(axis=(1, 2)).mean() >= recall:
                return replace(codebook, probes=probes)
        return codebook

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors into the rotated space used for cells and codes."""
        return unit_vectors.astype(np.float32) @ self.rotation

    def nearest_cells(self, rotated: np.ndarray) -> np.ndarray:
        """Return the ``probes`` nearest cells for each row, nearest first."""
        nearest, distances = [], []
        for half, centroids in zip(np.split(rotated, 2, axis=1), self.centroids):
            centroid_distances = _relative_squared_distances(half, centroids)
            nearest.append(np.argsort(centroid_distances, axis=1)[:, : self.probes])
            distances.append(
                np.take_along_axis(centroid_distances, nearest[-1], axis=1)
            )
        cells = (
            nearest[0][:, :, None] * self.centroids.shape[1] + nearest[1][:, None, :]
        )
        cell_distances = (distances[0][:, :, None] + distances[1][:, None, :]).reshape(
            len(rotated), -1
        )
        top_indices = np.argsort(cell_distances, axis=1)[:, : self.probes]
        return np.take_along_axis(cells.reshape(len(rotated), -1), top_indices, axis=1)

    def centres(self, cells: np.ndarray | int) -> np.ndarray:
        """Return the centre of each cell in ``cells``."""
        first, second = np.divmod(cells, self.centroids.shape[1])
        return np.concatenate(
            [self.centroids[0][first], self.centroids[1][second]], axis=-1
        )

    def cliques(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first pivot that each row is close to, or ``NO_CLIQUE``."""
        is_close = np.pad(
            unit_vectors @ self.pivots.T >= self.clique_cosine, [(0, 0), (1, 0)]
        )
        return is_close.argmax(axis=1) + NO_CLIQUE


def encode(residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's packed sign bits and factors: squared norm, scale and standard error."""
    num_bits = residuals.shape[1]
    squared_norms = np.square(residuals).sum(axis=1)
    # The code's inner product with the residual itself corrects the estimate's bias.
    scales = squared_norms / np.maximum(
        np.abs(residuals).sum(axis=1), np.finfo(np.float32).tiny
    )
    errors = np.sqrt(
        np.maximum(num_bits * scales**2 - squared_norms, 0) / (num_bits - 1)
    )
    return np.packbits(residuals > 0, axis=1), np.column_stack(
        [squared_norms, scales, errors]
    )


def estimate_cosines(
    query_residuals: np.ndarray, codes: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate cosine similarities between query and encoded unit vectors, with error margins."""
    squared_norms, scales, errors = factors.T
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    query_squared_norms = np.square(query_residuals).sum(axis=1, keepdims=True)
    cosines = (
        1
        - (query_squared_norms + squared_norms) / 2
        + (query_residuals @ signs.T) * scales
    )
    rounding_tolerance = 1e-4
    return (
        cosines,
        _STANDARD_ERRORS * np.sqrt(query_squared_norms) * errors + rounding_tolerance,
    )


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's own squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, ceil(len(rows) / _BATCH_ROWS))


def _k_means(points: np.ndarray, k: int, iterations: int = 8) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(iterations):
        assignments = np.hstack(
            [
                _relative_squared_distances(batch, centroids).argmin(1)
                for batch in _split_into_batches(points)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=k)
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _find_dense_pivots(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    sample_f32 = sample.astype(np.float32)
    is_unassigned = np.ones(len(sample), bool)
    pivots = []
    for candidates in _split_into_batches(sample_f32[:_TRIALS]):
        for is_close in candidates @ sample_f32.T >= min_cosine:
            if np.count_nonzero(is_close & is_unassigned) >= _MIN_CLIQUE:
                pivots.append(sample[is_close & is_unassigned].mean(axis=0))
                is_unassigned &= ~is_close
    return l2_normalize(np.reshape(pivots, (-1, sample.shape[1])))
