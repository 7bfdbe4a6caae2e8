"""k-means jobs: segment a dataset, describe segments, choose k, label held-out rows and refresh stored centres."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, col, count, expr, lit, xxhash64

from covey.functions.scores import clustering_rate
from covey.functions.vectors import total_variance
from covey.operators.blocks import create_local_dataframe
from covey.operators.kmeans import Centres, fit_kmeans, assign_clusters, lloyd_steps
from covey.operators.metrics import add_centroid_distance, build_scorecard
from covey.operators.presets import (
    Preset,
    aggregate_centre_totals,
    collect_presets_if_small,
)
from covey.operators.seeding import MAX_STEPS, TOLERANCE
from covey.operators.silhouette import estimate_silhouettes
from covey.operators.skew import join_lookup
from covey.plans.datasets import Dataset
from covey.plans.model import Model
from covey.runtime import materialize, materialize_with_metrics
from covey.sources.output import Output

# Number of Lloyd iterations between checkpoints when refreshing stored centres.
CHECKPOINT_INTERVAL = 10

_PROGRESS_SCHEMA = "inputs string, preset string, positions array<array<double>>, n_steps int, is_settled boolean"
_PAGED_SCHEMA = "inputs string, preset string, cluster_no int, centre array<double>, n_steps int, is_settled boolean"


def segment(
    dataset: Dataset,
    raw: DataFrame,
    output: Output,
    n_components: int,
    k: int = 2,
    seed: int = 0,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Write each valid row's cluster to ``segments``, and save the ``model`` for labelling new rows consistently.

    Clusters are numbered from 0 in order of their lowest row id. ``squared_distance`` is measured to the centroid.
    """
    model = Model.fit(dataset, raw, n_components)
    points = materialize(model.project(raw, keep_cols))
    centres = fit_kmeans(points, model.dim, [k], seed=seed)[k]
    Model(dataset, model.scaler, model.components, centres).save(output)
    segments = add_centroid_distance(centres.transform(points), model.dim)
    return output.replace(
        "segments",
        segments.selectExpr(
            "id AS row_id", *keep_cols, "cluster_no", "squared_distance"
        ),
    )


def describe_segments(
    points: DataFrame, centres: Centres, avg_cols: Mapping[str, str]
) -> DataFrame:
    """Return each cluster's centre as ``features``, with ``n_points``, ``inertia`` and the requested column means.

    ``avg_cols`` maps each output column name to the column to average.
    """
    positions = {
        "cluster_no": np.arange(len(centres.positions)),
        "features": centres.positions,
    }
    cluster_stats = (
        centres.transform(points)
        .groupBy("cluster_no")
        .agg(
            count("*").alias("n_points"),
            F.sum("squared_distance").alias("inertia"),
            *(avg(column).alias(name) for name, column in avg_cols.items()),
        )
    )
    return create_local_dataframe(
        points.sparkSession, positions, "cluster_no int, features array<double>"
    ).join(cluster_stats, "cluster_no")


def sweep_k(
    points: DataFrame, dim: int, ks: Sequence[int], output: Output
) -> DataFrame:
    """Label the points for every k, and write each fit's inertia, mean silhouette and rate to ``scores``."""
    centres_by_k = fit_kmeans(points, dim, ks)
    labelled_df = materialize(assign_clusters(points, centres_by_k))
    scores = build_scorecard(
        estimate_silhouettes(labelled_df, dim, ["k"]), dim, ["k"]
    ).join(_build_inertia_table(points, centres_by_k).drop("n_rows"), "k")
    output.replace(
        "scores",
        scores.withColumn("rate", clustering_rate(sse="inertia", dimension=lit(dim))),
    )
    return labelled_df


def compute_elbow_curve(points: DataFrame, dim: int, ks: Sequence[int]) -> DataFrame:
    """Return ``(k, n_rows, inertia)`` for choosing the number of clusters with the elbow method."""
    return _build_inertia_table(points, fit_kmeans(points, dim, ks))


def fit_and_apply(
    dataset: Dataset,
    train_df: DataFrame,
    new_df: DataFrame,
    output: Output,
    n_components: int,
    k: int,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit and save a ``model`` on ``train_df`` only, then label both inputs, using the reloaded model for ``new_df``."""
    model = Model.fit(dataset, train_df, n_components)
    points = materialize(model.project(train_df, keep_cols))
    model = model.with_centres(points, k)
    model.save(output)
    return model.centres.transform(points).union(
        Model.load(output).label(new_df, keep_cols)
    )


@dataclass
class _RefreshProgress:
    """Iteration state for one preset during a refresh."""

    preset: Preset
    positions: np.ndarray
    n_steps: int = 0
    is_settled: bool = False


def refresh_centres(
    points: DataFrame,
    centres: DataFrame,
    dim: int,
    output: Output,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Run Lloyd's algorithm on each preset of stored centres until convergence, preserving cluster numbers.

    All presets share each scan. Progress is checkpointed periodically, and a later call with the same points and
    centres resumes from the checkpoint. Writes ``centres`` with ``n_steps``, ``n_points`` and the new ``centre``.
    """
    points, metrics = materialize_with_metrics(
        points.select("id", "features"),
        variance=total_variance("features", dim),
        digest=bit_xor(xxhash64("id", "features")),
    )
    fingerprint = f"{metrics['digest']}/{centres.agg(bit_xor(xxhash64('preset', 'cluster_no', 'centre'))).first()[0]}"
    shift_tolerance = TOLERANCE * (metrics["variance"] or 0.0) / dim
    if (presets := collect_presets_if_small(centres, dim)) is None:
        initial_df = centres.select(
            lit(fingerprint), "preset", "cluster_no", "centre", lit(0), lit(False)
        )
        checkpoint_df = output.read("paged_progress", schema=_PAGED_SCHEMA).filter(
            col("inputs") == fingerprint
        )
        progress = (
            initial_df.toDF(*checkpoint_df.columns)
            if checkpoint_df.isEmpty()
            else checkpoint_df
        )
        return _refresh_in_pages(
            points, progress, dim, output, max_steps, shift_tolerance
        )
    states = _load_or_init_progress(presets, fingerprint, output)

    steps_taken = 0
    while active_states := [
        state for state in states if not state.is_settled and state.n_steps < max_steps
    ]:
        for state, step in zip(
            active_states,
            lloyd_steps(points, [state.positions for state in active_states]),
        ):
            state.positions, state.n_steps = step.means, state.n_steps + 1
            state.is_settled = step.shift <= shift_tolerance
        if (steps_taken := steps_taken + 1) % CHECKPOINT_INTERVAL == 0:
            _save_progress(states, fingerprint, output)
    _save_progress(states, fingerprint, output)

    final_steps = (
        lloyd_steps(points, [state.positions for state in states]) if states else []
    )
    columns = {
        "preset": [state.preset.name for state in states],
        "n_steps": [state.n_steps for state in states],
        "centres": [
            list(
                zip(
                    state.preset.cluster_nos.tolist(),
                    step.centres.sizes.tolist(),
                    state.positions.tolist(),
                )
            )
            for state, step in zip(states, final_steps)
        ],
    }
    centre_type = "struct<cluster_no: int, n_points: bigint, centre: array<double>>"
    nested_df = create_local_dataframe(
        output.spark,
        columns,
        f"preset string, n_steps int, centres array<{centre_type}>",
    )
    refreshed_df = nested_df.selectExpr("preset", "n_steps", "inline(centres)")
    return output.replace(
        "centres",
        refreshed_df.select("preset", "cluster_no", "n_steps", "n_points", "centre"),
    )


def _refresh_in_pages(
    points: DataFrame,
    progress: DataFrame,
    dim: int,
    output: Output,
    max_steps: int,
    shift_tolerance: float,
) -> DataFrame:
    """Refresh a set of centres too large to broadcast, keeping it in a table that is saved after each iteration."""
    join_keys = ["preset", "cluster_no"]
    is_active = ~col("is_settled") & (col("n_steps") < max_steps)
    delta = expr("transform(offset, x -> x / greatest(n_points, 1))")
    update_exprs = {
        "centre": expr("zip_with(centre, move, (x, y) -> x + y)"),
        "n_steps": col("n_steps") + 1,
        "is_settled": col("shift") <= shift_tolerance,
    }
    while not (active_df := progress.filter(is_active)).isEmpty():
        deltas = materialize(
            active_df.join(
                aggregate_centre_totals(points, active_df, dim), join_keys
            ).withColumn("move", delta)
        )
        shifts = deltas.groupBy("preset").agg(
            expr("sum(aggregate(move, 0D, (total, x) -> total + x * x)) AS shift")
        )
        updated_df = (
            join_lookup(deltas, shifts, ["preset"])
            .withColumns(update_exprs)
            .select(progress.columns)
        )
        progress = output.replace(
            "paged_progress", updated_df.union(progress.filter(~is_active))
        )
    refreshed_df = progress.join(
        aggregate_centre_totals(points, progress, dim), join_keys
    )
    return output.replace(
        "centres", refreshed_df.select(*join_keys, "n_steps", "n_points", "centre")
    )


def _load_or_init_progress(
    presets: list[Preset], inputs: str, output: Output
) -> list[_RefreshProgress]:
    """Load each preset's checkpoint if it matches the ``inputs`` fingerprint, otherwise initialize a new state."""
    rows = (
        output.read("progress", schema=_PROGRESS_SCHEMA)
        .filter(col("inputs") == inputs)
        .take(len(presets))
    )
    checkpoints = {
        row.preset: (np.array(row.positions), row.n_steps, row.is_settled)
        for row in rows
    }
    return [
        _RefreshProgress(preset, *checkpoints.get(preset.name, [preset.positions]))
        for preset in presets
    ]


def _save_progress(states: list[_RefreshProgress], inputs: str, output: Output) -> None:
    columns = {
        "inputs": inputs,
        "preset": [state.preset.name for state in states],
        "positions": [state.positions.tolist() for state in states],
        "n_steps": [state.n_steps for state in states],
        "is_settled": [state.is_settled for state in states],
    }
    output.replace(
        "progress",
        create_local_dataframe(output.spark, columns, _PROGRESS_SCHEMA).coalesce(1),
    )


def _build_inertia_table(
    points: DataFrame, centres_by_k: dict[int, Centres]
) -> DataFrame:
    columns = {
        "k": list(centres_by_k),
        "n_rows": [int(centres.sizes.sum()) for centres in centres_by_k.values()],
        "inertia": [centres.inertia for centres in centres_by_k.values()],
    }
    return create_local_dataframe(
        points.sparkSession, columns, "k int, n_rows bigint, inertia double"
    )
