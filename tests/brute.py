"""Brute-force, single-machine reference implementations used to verify the Spark jobs."""

import numpy as np


def squared_distances(a, b):
    return sum((a[:, None, axis] - b[None, :, axis]) ** 2 for axis in range(a.shape[1]))


def scale(matrix, fitted_on=None):
    """Apply mean imputation and min-max scaling."""
    matrix = np.where(np.isfinite(matrix), matrix, np.nan)
    fitted_on = (
        matrix
        if fitted_on is None
        else np.where(np.isfinite(fitted_on), fitted_on, np.nan)
    )
    scaled = np.zeros(matrix.shape)
    for j, column in enumerate(fitted_on.T):
        observed = column[~np.isnan(column)]
        if len(observed) and np.ptp(observed) > 0:
            scaled[:, j] = (
                np.nan_to_num(matrix[:, j], nan=observed.mean()) - observed.min()
            ) / np.ptp(observed)
    return scaled


def principal_axes(matrix):
    """Compute explained variance ratios and sign-normalized unit principal axes using SVD."""
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=len(matrix) < matrix.shape[1]
    )
    variance_ratios = np.zeros(matrix.shape[1])
    variance_ratios[: len(singular_values)] = singular_values**2 / (
        np.sum(singular_values**2) or 1
    )
    axes = (
        axes * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    )
    return variance_ratios, axes * (variance_ratios >= 1e-12)[:, None]


def project(matrix, n_components):
    axes = principal_axes(matrix)[1][:n_components]
    return np.array([(axes * row).sum(axis=1) for row in matrix - matrix.mean(axis=0)])


def dbscan(points, eps, min_samples):
    is_neighbour = np.sqrt(squared_distances(points, points)) <= eps
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] == -1:
            labels[start], frontier = labels.max() + 1, [start]
            while frontier:
                new_members = np.flatnonzero(
                    is_neighbour[frontier.pop()] & (labels == -1)
                )
                labels[new_members] = labels[start]
                frontier += [point for point in new_members if is_core[point]]
    return labels, is_core


def agglomerative_merges(points, linkage):
    """Return ``(left, right, height, size)`` for each successive closest-pair merge, using Lance-Williams updates."""
    distances = np.sqrt(squared_distances(points, points))
    sizes = np.ones(len(points))
    merges = []
    np.fill_diagonal(distances, np.inf)
    min_distances = distances.min(axis=1, initial=np.inf)
    for _ in range(len(points) - 1):
        left = min_distances.argmin()
        right = distances[left].argmin()
        a = distances[left].copy()
        b = distances[right].copy()
        p = sizes[left]
        q = sizes[right]
        height = min_distances[left]
        if linkage == "ward":
            merged = np.sqrt(
                ((p + sizes) * a**2 + (q + sizes) * b**2 - sizes * height**2)
                / (p + q + sizes)
            )
        else:
            merged = {
                "single": np.fmin(a, b),
                "complete": np.fmax(a, b),
                "average": (p * a + q * b) / (p + q),
            }[linkage]
        distances[left, :] = distances[:, left] = merged
        distances[right, :] = distances[:, right] = distances[left, left] = np.inf
        sizes[left] = p + q
        is_stale = np.isfinite(min_distances) & (
            (a == min_distances) | (b == min_distances)
        )
        min_distances[is_stale] = distances[is_stale].min(axis=1)
        merges.append((left, right, height, int(p + q)))
    return merges


def cut(merges, k):
    labels = np.arange(len(merges) + 1)
    for left, right, _, _ in merges[: max(len(merges) - k + 1, 0)]:
        labels[labels == right] = left
    return np.unique(labels, return_inverse=True)[1]


def silhouette_samples(points, labels):
    unique_labels = np.unique(labels)
    if not 2 <= len(unique_labels) < len(points):
        return np.full(len(points), np.nan)
    distances = np.sqrt(squared_distances(points, points))
    scores = np.zeros(len(points))
    for i, label in enumerate(labels):
        if (size := np.sum(labels == label)) > 1:
            a = distances[i, labels == label].sum() / (size - 1)
            b = min(
                distances[i, labels == other].mean()
                for other in unique_labels
                if other != label
            )
            scores[i] = (b - a) / max(a, b) if max(a, b) else 0.0
    return scores


def sse(points, labels):
    clusters = (points[labels == label] for label in np.unique(labels) if label >= 0)
    return sum(
        float(np.sum((members - members.mean(axis=0)) ** 2)) for members in clusters
    )


def best_kmeans_sse(points, k, restarts=10):
    rng, best_sse = np.random.default_rng(7), np.inf
    for _ in range(restarts):
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < k
            and (weights := squared_distances(points, centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_sse = min(best_sse, sse(points, labels))
    return best_sse


def run_lloyd(points, centroids):
    """Run Lloyd's algorithm to convergence, up to 300 iterations. Return the centroids and iteration count."""
    for iteration in range(1, 301):
        labels, previous = (
            squared_distances(points, centroids).argmin(axis=1),
            centroids,
        )
        centroids = np.array(
            [
                points[labels == c].mean(axis=0) if c in labels else old
                for c, old in enumerate(previous)
            ]
        )
        if np.sum((centroids - previous) ** 2) <= 1e-4 * points.var(axis=0).mean():
            return centroids, iteration
    return centroids, 300


def nearest_neighbours(points, k):
    """Return the indices and squared distances of each point's ``k`` nearest neighbours, breaking ties by lowest index."""
    sq_distances = squared_distances(points, points)
    np.fill_diagonal(sq_distances, np.inf)
    indices = np.argsort(sq_distances, axis=1, kind="stable")[
        :, : min(k, len(points) - 1)
    ]
    return indices, np.take_along_axis(sq_distances, indices, axis=1)


def conditional_probabilities(sq_distances, perplexity):
    """Return normalized Gaussian weights for ascending squared distances, matching ``perplexity`` where attainable."""
    if len(sq_distances) <= perplexity:
        weights = np.ones(len(sq_distances))
    elif np.sum(sq_distances == sq_distances[0]) >= perplexity:
        weights = 1.0 * (sq_distances == sq_distances[0])
    else:
        low, high = 1e-20, 1e20
        for _ in range(70):
            beta = np.sqrt(low * high)
            weights = np.exp(-beta * (sq_distances - sq_distances[0]))
            p = weights[weights > 1e-300] / weights.sum()
            low, high = (
                (beta, high) if -p @ np.log(p) > np.log(perplexity) else (low, beta)
            )
    return weights / weights.sum()


def affinities(points, perplexity):
    """Return symmetric t-SNE affinities as ``{(i, j): affinity}`` for i < j."""
    pairs = {}
    for i, (neighbours, sq_distances) in enumerate(
        zip(*nearest_neighbours(points, 3 * perplexity + 1))
    ):
        for j, probability in zip(
            neighbours, conditional_probabilities(sq_distances, perplexity)
        ):
            pairs[min(i, j), max(i, j)] = pairs.get(
                (min(i, j), max(i, j)), 0
            ) + probability / (2 * len(points))
    return pairs


def count_preserved_neighbours(points, embedding, k=10):
    return sum(
        len(set(a) & set(b))
        for a, b in zip(
            nearest_neighbours(points, k)[0], nearest_neighbours(embedding, k)[0]
        )
    )


def trustworthiness(points, embedding, k=10):
    n = len(points)
    ranks = np.zeros((n, n))
    np.put_along_axis(ranks, nearest_neighbours(points, n)[0], np.arange(1, n), axis=1)
    excess = np.take_along_axis(ranks, nearest_neighbours(embedding, k)[0], axis=1) - k
    return 1 - 2 * excess[excess > 0].sum() / (n * k * (2 * n - 3 * k - 1))
