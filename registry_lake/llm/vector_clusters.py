"""Nearest-cluster assignment for unit vectors, using residual quantization to keep the model small.

Each cluster centre is the sum of one centroid per codebook, and each codebook is fitted to the residuals of the
previous ones. A million clusters therefore need fewer than 200 centroids, and as many dot products per vector.
"""

import math
from typing import NamedTuple

import numpy as np

_MAX_CENTROIDS = 64
_LLOYD_STEPS = 8
_BATCH_SIZE = 512
_ROUNDING_TOLERANCE = 1e-12


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _deduplicate_sample(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Drop rows that are near-duplicates of an earlier row.

    Otherwise, a large group of near-duplicates would attract many centroids and be split across clusters.
    """
    duplicate_masks = [
        np.tril(
            sample[start : start + _BATCH_SIZE] @ sample[: start + _BATCH_SIZE].T
            >= threshold,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(sample), _BATCH_SIZE)
    ]
    return sample[~np.concatenate(duplicate_masks)]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=-1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=-1)
    )


def fit_codebooks(
    sample: np.ndarray, num_clusters: float, threshold: float
) -> list[np.ndarray]:
    """Fit k-means codebooks for approximately ``num_clusters`` clusters.

    The sample must be in random order. Returns an empty list for a single cluster.
    """
    if num_clusters <= 1:
        return []
    num_levels = math.ceil(math.log(num_clusters, _MAX_CENTROIDS))
    residuals = _deduplicate_sample(sample.astype(np.float32), threshold)
    codebooks = []
    for level in range(num_levels):
        codebook_size = math.ceil(num_clusters ** (1 / num_levels))
        centroids = np.roll(residuals, level * codebook_size, axis=0)[
            :codebook_size
        ].copy()
        for _ in range(_LLOYD_STEPS):
            assignments = _squared_distances(residuals, centroids).argmin(axis=1)
            for centroid_id in np.unique(assignments):
                centroids[centroid_id] = residuals[assignments == centroid_id].mean(
                    axis=0
                )
        residuals = residuals - centroids[assignments]
        codebooks.append(centroids)
    return codebooks


def nearest_clusters(
    vectors: np.ndarray, codebooks: list[np.ndarray], top_k: int
) -> np.ndarray:
    """Return the ids of up to ``top_k`` nearest clusters for each vector, nearest first."""
    residuals = vectors.astype(np.float32)[:, None, :]
    cluster_ids = np.zeros((len(vectors), 1), np.int64)
    row_idx = np.arange(len(vectors))[:, None]
    for centroids in codebooks:
        top_idx = np.argsort(
            _squared_distances(residuals, centroids).reshape(len(vectors), -1), axis=1
        )[:, :top_k]
        parent_idx, centroid_ids = np.divmod(top_idx, len(centroids))
        residuals = residuals[row_idx, parent_idx] - centroids[centroid_ids]
        cluster_ids = cluster_ids[row_idx, parent_idx] * len(centroids) + centroid_ids
    return cluster_ids


class Clumps(NamedTuple):
    """The centres of very large near-duplicate groups (clumps) and the minimum cosine similarity for membership.

    Members lie within half the threshold angle of their centre, so every pair in a clump meets the similarity
    threshold. Centres are more than twice the threshold angle apart, so pairs from different clumps never do.
    """

    centres: list[np.ndarray]
    min_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float, min_samples: float) -> "Clumps":
        """Find the near-duplicate groups with at least ``min_samples`` rows in the sample."""
        batches = np.split(sample, range(_BATCH_SIZE, len(sample), _BATCH_SIZE))
        neighbour_counts = np.concatenate(
            [(batch @ sample.T >= threshold).sum(axis=1) for batch in batches]
        )
        angle, centres = math.acos(threshold), []
        while neighbour_counts.max() >= max(min_samples, 2):
            is_neighbour = (
                sample @ sample[neighbour_counts.argmax()]
                >= threshold - _ROUNDING_TOLERANCE
            )
            (centre,) = unit(sample[is_neighbour].sum(axis=0, keepdims=True))
            if all(
                centre @ other < math.cos(min(2 * angle, math.pi)) for other in centres
            ):
                centres.append(centre)
            neighbour_counts[is_neighbour] = 0
        return cls(centres, math.cos(angle / 2) + _ROUNDING_TOLERANCE)

    def numbers(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's clump id, or -1 if it belongs to no clump."""
        clump_ids = np.full(len(vectors), -1)
        for clump_id, centre in enumerate(self.centres):
            clump_ids[vectors @ centre >= self.min_cosine] = clump_id
        return clump_ids
