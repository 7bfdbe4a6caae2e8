"""k-means whose result does not depend on how the rows are partitioned.

Centres are initialized with k-means|| over all rows (``seeding``). Every distinct restart then runs Lloyd
iterations on all rows until convergence, and the one with the lowest inertia is selected. Each iteration is a
single scan that shuffles no rows and updates any number of fits at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    map_from_arrays,
    row_number,
    sort_array,
    struct,
    when,
)

from covey.functions.matrices import nearest_row, sum_by_label
from covey.functions.vectors import double_sql, vector
from covey.limits import BROADCAST_VALUES
from covey.operators.blocks import Block, reduce_blocks, map_groups, make_vector_udf
from covey.operators.seeding import (
    MAX_STEPS,
    TOLERANCE,
    compute_cells_by_group,
    compute_cells,
    finalize_cells,
    init_centres,
    compute_cell_variance,
)
from covey.operators.skew import join_lookup, top_n_per_group
from covey.runtime import (
    cached,
    frees_stages,
    materialize,
    materialize_with_count,
    stage_with_metrics,
    task_count,
)

RESTARTS = 20

# Compression has converged once updating the centres lowers the inertia by less than this fraction.
_COMPRESSION_TOLERANCE = 0.003

# Nearest-centre search uses generated SQL if the centres hold at most this many values, and NumPy otherwise.
_MAX_INLINE_VALUES = 64

# Convergence requires a small centre shift and at most this fraction of points reassigned per iteration.
_CHANGE_TOLERANCE = 0.005


@dataclass(frozen=True)
class Centres:
    """Fitted centres (rows of ``positions``) with their cluster ``sizes`` and ``inertia`` on the training data."""

    positions: np.ndarray
    sizes: np.ndarray
    inertia: float

    def ascending(self) -> Centres:
        """Return the centres sorted lexicographically by their coordinates."""
        return self.reordered(np.lexsort(self.positions.T[::-1]))

    def reordered(self, order: np.ndarray) -> Centres:
        """Return the centres reordered by the indices in ``order``."""
        return replace(self, positions=self.positions[order], sizes=self.sizes[order])

    def renumbered(self, labels: np.ndarray) -> Centres:
        """Renumber the centres with distinct ``labels``. Skipped labels get a placeholder centre at infinity."""
        labels = labels[: len(self.positions)]
        positions = np.full(
            (labels.max(initial=-1) + 1, self.positions.shape[1]), np.inf
        )
        sizes = np.zeros(len(positions), dtype=np.int64)
        positions[labels], sizes[labels] = self.positions, self.sizes
        return replace(self, positions=positions, sizes=sizes)

    def transform(self, points: DataFrame) -> DataFrame:
        """Add the nearest centre's ``cluster_no`` (the lowest on ties) and the ``squared_distance`` to it."""
        return points.withColumn("nearest", _nearest_centre(self.positions)).selectExpr(
            "* EXCEPT (nearest)",
            "int(nearest[1]) AS cluster_no",
            "nearest[0] AS squared_distance",
        )


@dataclass(frozen=True)
class LloydStep:
    """Result of one Lloyd iteration: fit statistics for the input centres and the updated cluster means."""

    centres: Centres
    means: np.ndarray
    lowest_ids: np.ndarray
    n_changed: float
    farthest_point: np.ndarray
    farthest_square: float

    @property
    def shift(self) -> float:
        """The sum of squared distances between the centres and their updated means."""
        return float(np.square(self.means - self.centres.positions).sum())

    @property
    def gain(self) -> float:
        """The reduction in inertia from updating the centres, before any point is reassigned."""
        return float(
            self.centres.sizes
            @ np.square(self.means - self.centres.positions).sum(axis=1)
        )

    @property
    def keeps_order(self) -> bool:
        """Whether the centres keep their order along the first axis, so numbering by position is stable."""
        return np.array_equal(
            self.means[:, 0].argsort(), self.centres.positions[:, 0].argsort()
        )


def lloyd_steps(
    points: DataFrame,
    fits: Sequence[np.ndarray],
    earlier: Sequence[np.ndarray] | None = None,
) -> list[LloydStep]:
    """Run one Lloyd iteration for each set of centres in ``fits`` in one scan. Empty clusters keep their centre.

    ``n_changed`` counts the points reassigned relative to the ``earlier`` centres, if given.
    Fits that together exceed the broadcast limit are split across several scans.
    """
    dim, mid = fits[0].shape[1], len(fits) // 2
    if mid and sum(centres.size for centres in fits) > BROADCAST_VALUES.of(points):
        batches = slice(mid), slice(mid, None)
        return [
            step
            for batch in batches
            for step in lloyd_steps(points, fits[batch], earlier and earlier[batch])
        ]
    size, inertia, changed, id_high, id_low, farthest = range(dim, dim + 6)

    def summarize_fit(
        block: Block, centres: np.ndarray, prev_centres: np.ndarray | None
    ) -> np.ndarray:
        vectors = block["features"]
        labels, sq_dists = nearest_row(vectors, centres)
        reassigned = labels != (
            labels if prev_centres is None else nearest_row(vectors, prev_centres)[0]
        )
        # Sum offsets rather than coordinates so that a centre on duplicate points does not drift from rounding.
        stats = np.column_stack(
            [vectors - centres[labels], np.ones(len(vectors)), sq_dists, reassigned]
        )
        lowest_ids = np.full(len(centres), np.iinfo(np.int64).max)
        np.minimum.at(lowest_ids, labels, block["id"])
        outlier = np.tile(
            [sq_dists.max(), *vectors[sq_dists.argmax()]], (len(centres), 1)
        )
        # Split each id into two 32-bit halves, as a double cannot hold all 64 bits.
        return np.column_stack(
            [
                sum_by_label(labels, stats, len(centres)),
                *np.divmod(lowest_ids, 2**32),
                outlier,
            ]
        )

    def summarize(block: Block) -> np.ndarray:
        return np.vstack(
            [
                summarize_fit(block, *fit)
                for fit in zip(fits, earlier or [None] * len(fits))
            ]
        )

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lower = np.where((decode_ids(right) < decode_ids(left))[:, None], right, left)
        farther = np.where(right[:, [farthest]] > left[:, [farthest]], right, left)
        return np.hstack(
            [
                left[:, :id_high] + right[:, :id_high],
                lower[:, id_high:farthest],
                farther[:, farthest:],
            ]
        )

    def decode_ids(sums: np.ndarray) -> np.ndarray:
        return sums[:, id_high].astype(np.int64) * 2**32 + sums[:, id_low].astype(
            np.int64
        )

    end_offsets = np.cumsum([len(centres) for centres in fits])
    zero_totals = np.zeros((end_offsets[-1], farthest + 1 + dim))
    totals = reduce_blocks(
        points.select("id", "features"), summarize, combine, zero_totals.size
    )
    totals = zero_totals if totals is None else totals
    return [
        LloydStep(
            centres=Centres(
                centres, sums[:, size].astype(np.int64), float(sums[:, inertia].sum())
            ),
            means=centres + sums[:, :dim] / np.maximum(sums[:, [size]], 1),
            lowest_ids=decode_ids(sums),
            n_changed=sums[:, changed].sum(),
            farthest_point=sums[0, farthest + 1 :],
            farthest_square=sums[0, farthest],
        )
        for centres, sums in zip(fits, np.split(totals, end_offsets[:-1]))
    ]


def fit_kmeans(
    points: DataFrame,
    dim: int,
    ks: Iterable[int],
    restarts: int = RESTARTS,
    max_steps: int = MAX_STEPS,
    seed: int = 0,
) -> dict[int, Centres]:
    """Fit centres for every k in ``ks``, sharing all scans.

    Clusters are numbered from 0 by their lowest id. No cluster is empty, there are fewer than k only if there
    are too few distinct points, and inertia never increases with k.
    """
    ks = sorted(set(ks))
    if not ks or ks[0] < 1 or restarts < 1 or max_steps < 1:
        raise ValueError(
            "k-means needs at least one cluster, one restart and one step."
        )
    if sum(ks) * dim > BROADCAST_VALUES.of(points):
        raise ValueError(
            f"{sum(ks)} centres of {dim} features exceed {BROADCAST_VALUES.setting}."
        )
    with cached(materialize(points).select("id", "features")) as points:
        if (cells := compute_cells(points, ks[-1], seed)) is None:
            return dict.fromkeys(ks, _empty_centres(dim))
        shift_tol = TOLERANCE * compute_cell_variance(cells) / dim
        initial_fits = [
            (k, centres)
            for k in ks
            for centres in init_centres(cells, k, restarts, seed, max_steps)
        ]
        fits = _fit_best_restarts(points, initial_fits, shift_tol, max_steps)
        for prev_k, k in pairwise(ks):
            if fits[k].centres.inertia > fits[prev_k].centres.inertia:
                fits |= _fit_best_restarts(
                    points, [(k, fits[prev_k].centres.positions)], shift_tol, max_steps
                )
    return {k: fits[k].centres.reordered(fits[k].lowest_ids.argsort()) for k in ks}


def compress(points: DataFrame, dim: int, n_centres: int, seed: int = 0) -> Centres:
    """Summarize the points with many centres. Only compactness matters, so convergence is based on inertia."""
    with cached(materialize(points).select("id", "features")) as points:
        if (cells := compute_cells(points, n_centres, seed)) is None:
            return _empty_centres(dim)
        (step,) = lloyd_steps(
            points, init_centres(cells, n_centres, 1, seed, MAX_STEPS)
        )
        while (
            not _is_complete(step, n_centres)
            or step.gain > _COMPRESSION_TOLERANCE * step.centres.inertia
        ):
            (step,) = lloyd_steps(points, [_next_centres(step, n_centres)])
    return step.centres.reordered(step.lowest_ids.argsort())


def kmeans(
    points: DataFrame,
    dim: int,
    k: int,
    restarts: int = RESTARTS,
    max_steps: int = MAX_STEPS,
    seed: int = 0,
) -> DataFrame:
    """Fit k-means and add ``cluster_no``, numbered from 0 by each cluster's lowest id."""
    points = materialize(points)
    return assign_clusters(
        points, fit_kmeans(points, dim, [k], restarts, max_steps, seed)
    ).drop("k")


def assign_clusters(points: DataFrame, fits: dict[int, Centres]) -> DataFrame:
    """Return one row per point and ``k``, with the ``cluster_no`` of that fit's nearest centre."""
    labels = array(
        *(
            _nearest_centre(centres.positions)[1].cast("int")
            for centres in fits.values()
        )
    )
    assignments = explode(map_from_arrays(lit(list(fits)), labels)).alias(
        "k", "cluster_no"
    )
    return points.select("*", assignments).select("k", *points.columns, "cluster_no")


@frees_stages
def kmeans_by(
    points: DataFrame,
    dim: int,
    k: int,
    group: str,
    restarts: int = RESTARTS,
    max_steps: int = MAX_STEPS,
    seed: int = 0,
) -> DataFrame:
    """Add ``cluster_no`` from a separate fit for each value of the integer column ``group``.

    Groups of any size are seeded shard by shard, and their restarts are refined by aggregating over all their
    rows. The centres stay in a DataFrame, so there may be any number of groups.
    """
    points, n_rows = materialize_with_count(points)

    def init_restarts(block: Block):
        cells = finalize_cells(block["features"], block["sums"])
        initial_fits = [
            centres.ravel()
            for centres in init_centres(cells, k, restarts, seed, max_steps)
        ]
        yield {
            "restart": np.arange(len(initial_fits)),
            "centres": initial_fits,
            "variance": compute_cell_variance(cells),
        }

    schema = "restart int, centres array<double>, variance double"
    cells = compute_cells_by_group(points, n_rows, dim, k, group, seed)
    fits = map_groups(cells, [group], init_restarts, schema, task_count(points, n_rows))
    fits = materialize(fits.withColumns({"inertia": lit(0.0), "settled": lit(False)}))
    with cached(points.select(group, "features")) as members:
        for _ in range(max_steps):
            updated = _lloyd_step_by_group(
                members, fits.filter("NOT settled"), dim, k, group
            )
            fits, metrics = stage_with_metrics(
                fits.filter("settled").union(updated),
                n_moving=count_if(~col("settled")),
            )
            if not metrics["n_moving"]:
                break
    best_fits = top_n_per_group(fits, [group], ["inertia", "restart"], 1).select(
        group, "centres"
    )
    labelled = _assign_nearest_centre(
        join_lookup(points, best_fits, [group], width=k * dim), dim
    )
    return _number_by_lowest_id(labelled, group).select(*points.columns, "cluster_no")


def _empty_centres(dim: int) -> Centres:
    return Centres(np.empty((0, dim)), np.empty(0, dtype=np.int64), 0.0)


def _nearest_centre(positions: np.ndarray) -> Column:
    """Return ``[squared distance, cluster number]`` for the centre nearest to ``features``, as an array column."""
    cluster_nos = np.flatnonzero(np.isfinite(positions).all(axis=-1))

    def find_nearest(vectors: np.ndarray) -> np.ndarray:
        nearest, sq_dists = nearest_row(vectors, positions[cluster_nos])
        return np.column_stack([sq_dists, cluster_nos[nearest]])

    def build_candidate_sql(cluster_no: int) -> str:
        sq_dist = " + ".join(
            f"pow(features[{i}] - {double_sql(x)}, 2)"
            for i, x in enumerate(positions[cluster_no])
        )
        return f"array({sq_dist}, {cluster_no}D)"

    if 0 < positions.size <= _MAX_INLINE_VALUES:
        return expr(
            f"array_min(array({', '.join(map(build_candidate_sql, cluster_nos))}))"
        )
    return make_vector_udf(find_nearest, "array<double>")("features")


def _number_by_lowest_id(labelled: DataFrame, group: str) -> DataFrame:
    keys = [group, "cluster_no"]
    new_label = row_number().over(Window.partitionBy(group).orderBy("lowest_id")) - 1
    mapping = (
        labelled.groupBy(*keys)
        .agg(F.min("id").alias("lowest_id"))
        .select(*keys, new_label.alias("number"))
    )
    return (
        join_lookup(labelled, mapping, keys, width=3)
        .withColumn("cluster_no", col("number"))
        .drop("number")
    )


def _fit_best_restarts(
    points: DataFrame,
    initial_fits: Sequence[tuple[int, np.ndarray]],
    shift_tol: float,
    max_steps: int,
) -> dict[int, LloydStep]:
    """Iterate all restarts together until convergence or ``max_steps``, and return the lowest-inertia fit per k."""
    ks, positions = zip(*initial_fits)
    active, converged = list(zip(ks, lloyd_steps(points, positions))), []
    for _ in range(max_steps - 1):
        if not active:
            break
        next_positions = [_next_centres(step, k) for k, step in active]
        next_steps = lloyd_steps(
            points, next_positions, [step.centres.positions for _, step in active]
        )
        previous, active = active, []
        for (k, prev_step), step in zip(previous, next_steps):
            both_complete = _is_complete(prev_step, k) and _is_complete(step, k)
            few_reassigned = (
                step.n_changed <= _CHANGE_TOLERANCE * step.centres.sizes.sum()
            )
            if both_complete and not step.n_changed:
                converged.append((k, step))
            elif (
                both_complete
                and few_reassigned
                and prev_step.shift <= shift_tol
                and prev_step.keeps_order
            ):
                # These metrics describe the previous centres, so those are the ones known to have converged.
                converged.append((k, prev_step))
            else:
                active.append((k, step))
    return dict(sorted(converged + active, key=lambda fit: -fit[1].centres.inertia))


def _is_complete(step: LloydStep, k: int) -> bool:
    """Return whether no cluster is empty and either there are k centres or every point coincides with one."""
    return bool(step.centres.sizes.all()) and (
        len(step.means) == k or step.farthest_square == 0
    )


def _next_centres(step: LloydStep, k: int) -> np.ndarray:
    """Return the means of the non-empty clusters, plus the farthest point if another centre is needed."""
    means = step.means[step.centres.sizes > 0]
    return (
        np.vstack([means, step.farthest_point])
        if len(means) < k and step.farthest_square > 0
        else means
    )


def _assign_nearest_centre(df: DataFrame, dim: int) -> DataFrame:
    """Add ``cluster_no`` and the squared distance ``square`` to rows with their group's flattened ``centres``."""
    offsets = (f"features[{i}] - centres[number * {dim} + {i}]" for i in range(dim))
    sq_dist = " + ".join(f"pow({offset}, 2)" for offset in offsets)
    sq_dists = expr(
        f"transform(sequence(0, int(size(centres) / {dim}) - 1), number -> {sq_dist})"
    )
    return df.withColumn("squares", sq_dists).selectExpr(
        *df.columns,
        "array_min(squares) AS square",
        "int(array_position(squares, square)) - 1 AS cluster_no",
    )


def _lloyd_step_by_group(
    points: DataFrame, fits: DataFrame, dim: int, k: int, group: str
) -> DataFrame:
    """Run one Lloyd iteration per row of ``fits``, using partial aggregation so no task collects a whole group."""
    assigned = _assign_nearest_centre(
        join_lookup(points, fits, [group], width=k * dim), dim
    )
    centre = [f"centres[cluster_no * {dim} + {i}]" for i in range(dim)]
    shifts = [f"avg(features[{i}] - {centre[i]})" for i in range(dim)]
    clusters = assigned.groupBy(group, "restart", "variance", "cluster_no").agg(
        vector(
            f"min({position}) + {shift}" for position, shift in zip(centre, shifts)
        ).alias("mean"),
        expr(" + ".join(f"pow({shift}, 2)" for shift in shifts)).alias("shift"),
        F.max(struct("square", "features")).alias("farthest"),
        F.sum("square").alias("inertia"),
    )
    means = flatten(sort_array(collect_list(struct("cluster_no", "mean")))["mean"])
    needs_centre = (count("*") < k) & (F.max("farthest")["square"] > 0)
    within_tolerance = F.sum("shift") <= TOLERANCE * col("variance") / dim
    return (
        clusters.groupBy(group, "restart", "variance")
        .agg(
            when(needs_centre, concat(means, F.max("farthest")["features"]))
            .otherwise(means)
            .alias("centres"),
            F.sum("inertia").alias("inertia"),
            (within_tolerance & ~needs_centre).alias("settled"),
        )
        .select(*fits.columns)
    )
