"""NumPy helpers that operate on a single task's block of rows. Each matrix row is a point."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Number of entries in a temporary matrix that fits in the CPU cache.
_CHUNK_ENTRIES = 1 << 15

# Up to this many features, summing one feature at a time is fastest.
_LOW_DIM_THRESHOLD = 8

# For low-dimensional points with at most this many values in total, brute force beats matmul-based candidate search.
_FEW_VALUES = 48

# Conservative bound on matmul rounding error, relative to the squared norms involved.
_PRODUCT_ERROR = 1e-13


def row_chunks(n_rows: int, n_columns: int, at_least: int = 1) -> Iterator[slice]:
    """Yield row slices sized so that a chunk with ``n_columns`` columns fits in the CPU cache."""
    chunk_size = max(at_least, _CHUNK_ENTRIES // max(n_columns, 1))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def group_indices(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer in ``values`` in ascending order, with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def project(points: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Compute ``points @ axes.T`` in a fixed summation order, so equal rows get bit-identical results in any batch."""
    scores = np.zeros((len(axes), len(points)))
    for weights, column in zip(axes.T, np.ascontiguousarray(points.T)):
        scores += weights[:, None] * column
    return scores.T


def paired_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared distances between corresponding points, or from each left point to a single right point."""
    sq_diffs = np.square(left - right)
    return (
        sq_diffs.sum(axis=1)
        if sq_diffs.shape[1] > _LOW_DIM_THRESHOLD
        else sum(sq_diffs.T, np.zeros(len(sq_diffs)))
    )


def exact_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between left and right points, preserving symmetry and ties."""
    sq_dists = np.zeros((len(left), len(right)))
    columns = np.ascontiguousarray(right.T)
    for rows in row_chunks(len(left), len(right)):
        total = sq_dists[rows]
        buffer = np.empty_like(total)
        for left_col, right_col in zip(left[rows].T, columns):
            total += np.square(
                np.subtract(right_col, left_col[:, None], out=buffer), out=buffer
            )
    return sq_dists


def approx_squared_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Approximate squared distances by matmul, reusing one output buffer across chunks of left rows.

    Yields the row slice, its squared distances to all right points, and a per-row bound on the rounding
    error of small entries. The relative error of large entries is negligible.
    """
    sample = np.sort(right[:: len(right) // 16 + 1], axis=0)
    origin = sample[len(sample) // 2]
    left, right = left - origin, right - origin
    left_norms = np.einsum("ij,ij->i", left, left)
    right_norms = np.einsum("ij,ij->i", right, right)
    left_terms = np.column_stack([-2 * left, left_norms, np.ones(len(left))])
    right_terms = np.column_stack([right, np.ones(len(right)), right_norms]).T
    sq_dists = None
    for rows in row_chunks(len(left), len(right), at_least=4 * len(right_terms)):
        terms = left_terms[rows]
        sq_dists = np.matmul(
            terms, right_terms, out=None if sq_dists is None else sq_dists[: len(terms)]
        )
        yield rows, sq_dists, _PRODUCT_ERROR * left_norms[rows]


def iter_distance_chunks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield left row slices with their distances to all right points, recomputing very small distances exactly."""
    for rows, sq_dists, error in approx_squared_distances(left, right):
        # Filter by row: in dense regions nearly every chunk contains a small distance, but few of its rows do.
        (close_rows,) = (sq_dists.min(axis=1) <= 1e7 * error).nonzero()
        if len(close_rows):
            i, j = np.divmod(
                np.flatnonzero(sq_dists[close_rows] <= 1e7 * error[close_rows, None]),
                len(right),
            )
            sq_dists[close_rows[i], j] = paired_squared_distances(
                left[rows][close_rows[i]], right[j]
            )
        yield rows, np.sqrt(sq_dists, out=sq_dists)


def distance_sums(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each left point's weighted sum of distances to the right points."""
    sums = np.zeros(len(left))
    for columns in row_chunks(len(right), 24):
        for rows, distances in iter_distance_chunks(left, right[columns]):
            sums[rows] += distances @ weights[columns]
    return sums


def shortlist(
    left: np.ndarray, right: np.ndarray, k: int, sq_radii: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find candidate pairs that include each left point's ``k`` nearest right points within its squared radius.

    Returns left indices, right indices and approximate squared distances, subject to matmul rounding error.
    """
    flat_indices = [np.empty(0, dtype=np.int64)]
    values = [np.empty(0)]
    for rows, sq_dists, error in approx_squared_distances(left, right):
        thresholds = (
            np.full(len(sq_dists), np.inf) if sq_radii is None else sq_radii[rows]
        )
        if k == 1:
            thresholds = np.minimum(thresholds, sq_dists.min(axis=1))
        elif sq_radii is None or np.count_nonzero(
            sq_dists <= thresholds[:, None]
        ) > 2 * k * len(sq_dists):
            kth = min(k, len(right)) - 1
            thresholds = np.minimum(
                thresholds, np.partition(sq_dists, kth, axis=1)[:, kth]
            )
        candidates = np.flatnonzero(
            sq_dists <= (np.abs(thresholds) * (1 + 1e-11) + error)[:, None]
        )
        flat_indices.append(candidates + rows.start * len(right))
        values.append(sq_dists.ravel()[candidates])
    return *np.divmod(np.concatenate(flat_indices), len(right)), np.concatenate(values)


def smallest_k_per_row(rows: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest values, stably sorted by row and then by value."""
    order = np.lexsort((values, rows.astype(np.min_scalar_type(rows.max(initial=0)))))
    sorted_rows = rows[order]
    return np.concatenate([order[:k], order[k:][sorted_rows[k:] != sorted_rows[:-k]]])


def nearest_pairs(
    left: np.ndarray, right: np.ndarray, k: int, sq_radii: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Refine :func:`shortlist` to at most ``k`` exact pairs per left point, nearest first, breaking ties by index."""
    i, j, _ = shortlist(left, right, k, sq_radii)
    sq_dists = paired_squared_distances(left[i], right[j])
    top_k = (
        slice(None)
        if k == 1 and np.diff(i).all()
        else smallest_k_per_row(i, sq_dists, k)
    )
    return i[top_k], j[top_k], sq_dists[top_k]


def nearest_rows(
    left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of up to ``k`` nearest right points, one row per left point."""
    _, indices, sq_dists = nearest_pairs(left, right, k)
    return indices.reshape(-1, min(k, len(right))), sq_dists.reshape(
        -1, min(k, len(right))
    )


def nearest_row(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and exact squared distance of the nearest right point, breaking ties by lowest index."""
    if right.size <= _FEW_VALUES and right.shape[1] <= _LOW_DIM_THRESHOLD:
        sq_dists = exact_squared_distances(right, left)
        return sq_dists.argmin(axis=0), sq_dists.min(axis=0)
    indices, sq_dists = nearest_rows(left, right, 1)
    return indices[:, 0], sq_dists[:, 0]


def sum_by_label(labels: np.ndarray, values: np.ndarray, n_labels: int) -> np.ndarray:
    """Sum the rows of ``values`` by label."""
    return np.column_stack(
        [np.bincount(labels, column, n_labels) for column in values.T]
    )


def solve_linear_assignment(gains: np.ndarray) -> np.ndarray:
    """Assign each row of a square matrix a distinct column, maximizing total gain (Hungarian method; Kuhn, 1955)."""
    size = len(gains)
    matched_rows = np.full(size + 1, -1)
    row_potentials = np.zeros(size)
    column_potentials = np.zeros(size + 1)
    for row in range(size):
        # Start the new row in a dummy last column and find the shortest augmenting path to an unmatched column.
        matched_rows[size], column = row, size
        slack = np.full(size, np.inf)
        predecessors = np.full(size, size)
        visited = np.zeros(size + 1, bool)
        while matched_rows[column] >= 0:
            visited[column] = True
            costs = (
                -gains[matched_rows[column]]
                - row_potentials[matched_rows[column]]
                - column_potentials[:size]
            )
            improved = ~visited[:size] & (costs < slack)
            slack[improved], predecessors[improved] = costs[improved], column
            column = np.where(visited[:size], np.inf, slack).argmin()
            row_potentials[matched_rows[visited]] += slack[column]
            column_potentials[visited] -= slack[column]
            slack = slack - slack[column]
        while column != size:
            matched_rows[column], column = (
                matched_rows[predecessors[column]],
                predecessors[column],
            )
    return np.argsort(matched_rows[:size])


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of ``left[i]`` and ``right[i]``. ``roots`` maps each index to the lowest in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
