"""K-means initialisation using k-means|| over all rows (Bahmani et al., 2012).

Each of a few scans samples candidates in proportion to their squared distance from earlier candidates, so small, distant
clusters are not missed. A final scan aggregates every row into the *cell* of its nearest candidate, and k-means++ restarts
on the weighted cell means produce the initial centres. Sampling hashes the row id, so it is independent of partitioning.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, lit, pmod, xxhash64

from covey.functions.matrices import nearest_row, sum_by_label
from covey.functions.vectors import uniform, vector
from covey.limits import TASK_ROWS
from covey.operators.blocks import Block, reduce_blocks, map_cogroups, map_groups
from covey.operators.skew import join_lookup, explode_range, top_n_per_group
from covey.runtime import materialize, task_count

# A fit has converged once the total squared shift of its centres is within this fraction of the mean feature variance.
TOLERANCE = 1e-4
MAX_STEPS = 300

_DRAWING_SCANS, _FEWEST_DRAWS = 3, 300

# Maximum number of distance matrix entries across one batch of restarts.
_MAX_MATRIX_ENTRIES = 1 << 24


def compute_cells(points: DataFrame, k: int, seed: int) -> np.ndarray | None:
    """Return one row per cell (mean, point count, sum of squared distances to the mean), or ``None`` for empty input."""
    candidates, n_draws = None, _sample_size(k)
    for scan in range(_DRAWING_SCANS):
        sample = reduce_blocks(
            points.select("features", _uniform_draw(seed, scan)),
            partial(_sample_weighted_rows, candidates=candidates, n_draws=n_draws),
            lambda left, right: _take_smallest_keys(np.vstack([left, right]), n_draws),
        )
        if sample is None:
            return None
        candidates = np.unique(
            (
                sample[:, 1:]
                if candidates is None
                else np.vstack([candidates, sample[:, 1:]])
            ),
            axis=0,
        )
    sums = reduce_blocks(
        points.select("features"), partial(_cell_sums, candidates=candidates)
    )
    return finalize_cells(candidates, sums)


def compute_cells_by_group(
    points: DataFrame, n_rows: int, dim: int, k: int, group_col: str, seed: int
) -> DataFrame:
    """Return ``(group_col, features, sums)``: each group's candidates and their cell sums for :func:`finalize_cells`."""
    n_shards = ceil(F.count("*") / TASK_ROWS.of(points)).alias("n_shards")
    with_shard_counts = join_lookup(
        points.select(group_col, "id", "features"),
        points.groupBy(group_col).agg(n_shards),
        [group_col],
    )
    sharded = materialize(
        with_shard_counts.withColumn("shard", pmod(xxhash64("id"), "n_shards"))
    )
    keys = [group_col, "shard"]
    n_partitions = task_count(points, n_rows)
    n_draws = _sample_size(k)

    def sample_shard(rows: Block, previous_candidates: Block | None = None):
        sample = _sample_weighted_rows(
            rows, previous_candidates and previous_candidates["features"], n_draws
        )
        sample = sample[np.isfinite(sample[:, 0])]
        yield {
            "n_shards": rows["n_shards"][0],
            "wait": sample[:, 0],
            "features": sample[:, 1:],
        }

    def aggregate_shard(rows: Block, sample: Block):
        distinct = np.unique(sample["features"], axis=0)
        yield {"features": distinct, "sums": _cell_sums(rows, distinct)}

    def replicate_to_shards(sample: DataFrame) -> DataFrame:
        return sample.withColumn("shard", explode_range("n_shards"))

    candidates = None
    schema = "n_shards bigint, wait double, features array<double>"
    for scan in range(_DRAWING_SCANS):
        rows = sharded.select("*", _uniform_draw(seed, scan))
        if candidates is None:
            candidates = top_n_per_group(
                map_groups(rows, keys, sample_shard, schema, n_partitions),
                [group_col],
                ["wait"],
                n_draws,
            )
        else:
            sample = map_cogroups(
                rows,
                replicate_to_shards(candidates),
                keys,
                sample_shard,
                schema,
                n_partitions,
            )
            candidates = candidates.union(
                top_n_per_group(sample, [group_col], ["wait"], n_draws)
            )
        candidates = materialize(candidates)
    schema = "features array<double>, sums array<double>"
    partial_sums = map_cogroups(
        sharded,
        replicate_to_shards(candidates),
        keys,
        aggregate_shard,
        schema,
        n_partitions,
    )
    return partial_sums.groupBy(group_col, "features").agg(
        vector(f"sum(sums[{i}])" for i in range(dim + 2)).alias("sums")
    )


def finalize_cells(candidates: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Build the rows of :func:`compute_cells` from each candidate's summed offsets, count and squared distances."""
    candidates = candidates[sums[:, -2] > 0]
    sums = sums[sums[:, -2] > 0]
    shifts = sums[:, :-2] / sums[:, [-2]]
    counts = sums[:, -2]
    return np.column_stack(
        [
            candidates + shifts,
            counts,
            np.maximum(sums[:, -1] - counts * (shifts**2).sum(axis=1), 0),
        ]
    )


def compute_cell_variance(cells: np.ndarray) -> float:
    """Return the mean squared distance of all points to the overall mean."""
    means, counts = cells[:, :-2], cells[:, -2]
    between_sum_sq = counts @ np.square(
        means - np.average(means, axis=0, weights=counts)
    ).sum(axis=1)
    return float((between_sum_sq + cells[:, -1].sum()) / counts.sum())


def init_centres(
    cells: np.ndarray, k: int, n_restarts: int, seed: int, max_steps: int
) -> list[np.ndarray]:
    """Return the initial centres for each restart, deduplicating restarts that cluster the cells identically."""
    means = cells[:, :-2]
    counts = cells[:, -2]
    rng = np.random.default_rng([seed, k])
    batch_size = max(1, _MAX_MATRIX_ENTRIES // (k * len(cells)))
    distinct_centres = {}
    for batch_start in range(0, n_restarts, batch_size):
        for centres in _fit_restarts(
            means, counts, k, min(batch_size, n_restarts - batch_start), rng, max_steps
        ):
            _, first_cells, labels = np.unique(
                nearest_row(means, centres)[0], return_index=True, return_inverse=True
            )
            distinct_centres.setdefault(first_cells[labels].tobytes(), centres)
    return list(distinct_centres.values())


def fit_best_centres(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    n_restarts: int,
    rng: np.random.Generator,
    max_steps: int = MAX_STEPS,
) -> np.ndarray:
    """Return the lowest-cost centres from several k-means++ fits to one block of weighted points."""
    return _fit_restarts(points, weights, k, n_restarts, rng, max_steps)[0]


def _sample_size(k: int) -> int:
    return max(_FEWEST_DRAWS, 3 * k)


def _uniform_draw(seed: int, scan: int) -> Column:
    return uniform(seed, "id", lit(scan)).alias("luck")


def _sample_weighted_rows(
    rows: Block, candidates: np.ndarray | None, n_draws: int
) -> np.ndarray:
    """Return the rows with the smallest sampling keys, key first. Keys are exponential with the row weight as rate."""
    weights = (
        np.ones(len(rows))
        if candidates is None
        else nearest_row(rows["features"], candidates)[1]
    )
    sampling_keys = np.divide(
        -np.log1p(-rows["luck"]),
        weights,
        out=np.full(len(rows), np.inf),
        where=weights > 0,
    )
    return _take_smallest_keys(
        np.column_stack([sampling_keys, rows["features"]]), n_draws
    )


def _take_smallest_keys(sample: np.ndarray, count: int) -> np.ndarray:
    return sample[np.argsort(sample[:, 0])[:count]]


def _cell_sums(rows: Block, candidates: np.ndarray) -> np.ndarray:
    labels, sq_dists = nearest_row(rows["features"], candidates)
    row_stats = np.column_stack(
        [rows["features"] - candidates[labels], np.ones(len(rows)), sq_dists]
    )
    return sum_by_label(labels, row_stats, len(candidates))


def _fit_restarts(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    n_restarts: int,
    rng: np.random.Generator,
    max_steps: int,
) -> np.ndarray:
    """Run a vectorised batch of k-means++ fits on one block of weighted points and return them by ascending cost.

    Returns fewer than ``k`` centres if there are too few distinct points. The result is independent of row order.
    """
    points, inverse = np.unique(points + 0.0, axis=0, return_inverse=True)
    weights = np.bincount(inverse, weights)
    if len(points) <= k:
        return points[None]
    origin = np.average(points, axis=0, weights=weights)
    points = points - origin
    sq_norms = np.square(points).sum(axis=1)
    shift_tolerance = (
        TOLERANCE / 100 * np.average(sq_norms, weights=weights) / points.shape[1]
    )

    def compute_sq_dists(centres):
        """Return squared distances with shape (restart, centre, point)."""
        return np.maximum(
            np.square(centres).sum(axis=2, keepdims=True)
            - 2 * centres @ points.T
            + sq_norms,
            0,
        )

    centres = _init_kmeans_plus_plus(
        points, weights, k, n_restarts, rng, compute_sq_dists
    )
    costs = np.zeros(n_restarts)
    active = np.arange(n_restarts)
    for _ in range(max_steps):
        sq_dists = compute_sq_dists(centres[active])
        min_sq_dists = sq_dists.min(axis=1, keepdims=True)
        costs[active] = min_sq_dists[:, 0] @ weights
        member_weights = (sq_dists == min_sq_dists) * weights
        cluster_weights = member_weights.sum(axis=2, keepdims=True)
        means = np.where(
            cluster_weights > 0,
            member_weights @ points / np.maximum(cluster_weights, 1e-300),
            points[min_sq_dists.argmax(axis=2)],
        )
        shifts = np.square(means - centres[active]).sum(axis=(1, 2))
        centres[active] = means
        if not len(active := active[shifts > shift_tolerance]):
            break
    return centres[costs.argsort(kind="stable")] + origin


def _init_kmeans_plus_plus(
    points, weights, k, n_restarts, rng, compute_sq_dists
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), choosing each centre as the best of a few weighted samples."""
    restart_idx = np.arange(n_restarts)
    n_draws = 2 + int(np.log(k))
    centre_idx = [rng.choice(len(points), n_restarts, p=weights / weights.sum())]
    min_sq_dists = compute_sq_dists(points[centre_idx[0], None])[:, 0]
    for _ in range(1, k):
        cumulative_weights = np.cumsum(min_sq_dists * weights, axis=1)
        candidate_idx = np.array(
            [
                np.searchsorted(row, rng.random(n_draws) * row[-1])
                for row in cumulative_weights
            ]
        )
        candidate_sq_dists = np.minimum(
            compute_sq_dists(points[candidate_idx]), min_sq_dists[:, None]
        )
        best = (candidate_sq_dists @ weights).argmin(axis=1)
        centre_idx.append(candidate_idx[restart_idx, best])
        min_sq_dists = candidate_sq_dists[restart_idx, best]
    return points[np.column_stack(centre_idx)]
