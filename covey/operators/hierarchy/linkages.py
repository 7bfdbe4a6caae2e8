"""Merge heights (linkage distances) for each linkage criterion.

Single, complete and average linkage use the minimum, maximum and mean distance between two clusters' points.
Ward's height is ``sqrt(2pq / (p + q))`` times the distance between the centroids of clusters of sizes p and q.

Except for single linkage, the height is at least the centroid distance. All four linkages are reducible: a merged
cluster is never closer to a third cluster than the nearer of its children. Mutual nearest neighbours can therefore
merge at any time without changing the dendrogram (Murtagh, 1983), which lets tasks merge clusters in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from covey.functions.matrices import exact_squared_distances

SINGLE = "single"
COMPLETE = "complete"
WARD = "ward"
AVERAGE = "average"
LINKAGES = (SINGLE, COMPLETE, WARD, AVERAGE)


def validate_linkage(linkage: str, supported: Sequence[str] = LINKAGES) -> None:
    """Raise ``ValueError`` if ``linkage`` is not in ``supported``."""
    if linkage not in supported:
        raise ValueError(
            f"The linkage must be one of {', '.join(supported)}, not {linkage!r}."
        )


def compute_ward_heights(
    centroids: np.ndarray,
    sizes: np.ndarray,
    other_centroids: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Compute pairwise Ward merge heights between two sets of clusters."""
    heights = exact_squared_distances(centroids, other_centroids)
    heights *= 2 * sizes[:, None] * other_sizes
    heights /= sizes[:, None] + other_sizes
    return np.sqrt(heights, out=heights)


def height_lower_bound(linkage: str, centroid_distance, size):
    """Return a lower bound on the height between a cluster of ``size`` points and any cluster at ``centroid_distance``.

    Works on NumPy arrays and on Spark columns.
    """
    return (
        centroid_distance * (2 * size / (size + 1)) ** 0.5
        if linkage == WARD
        else centroid_distance
    )


def compute_merged_heights(
    linkage: str,
    left_heights: np.ndarray,
    right_heights: np.ndarray,
    right_weight: np.ndarray,
) -> np.ndarray:
    """Compute a merged cluster's heights from its children's (Lance and Williams, 1967). Does not support Ward."""
    if linkage == AVERAGE:
        return left_heights + (right_heights - left_heights) * right_weight
    return (
        np.maximum(left_heights, right_heights)
        if linkage == COMPLETE
        else np.minimum(left_heights, right_heights)
    )
