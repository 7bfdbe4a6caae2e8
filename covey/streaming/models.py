"""Streaming jobs that train, apply or monitor a model. State is bounded by model size, not by stream length."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from covey.functions.matrices import nearest_row, sum_by_label
from covey.operators.blocks import Block, create_local_dataframe
from covey.operators.kmeans import RESTARTS, compress, lloyd_steps
from covey.operators.moments import RawSummary
from covey.operators.pca import PrincipalComponents, add_cumulative_variance
from covey.operators.presets import aggregate_centre_totals, init_centre_totals
from covey.operators.seeding import fit_best_centres
from covey.plans.datasets import Dataset
from covey.plans.model import Model
from covey.sources.output import Output
from covey.streaming.sinks import append_to_files, for_each_batch

# Number of weighted points per centroid that streaming k-means keeps to summarize all input so far.
SUMMARY_POINTS_PER_CENTROID = 30

_MOMENTS_SCHEMA = "packed array<array<double>>"
_EXPLAINED_VARIANCE_SCHEMA = (
    "component int, n_rows bigint, ratio double, cumulative double, reached boolean"
)
_SUMMARY_SCHEMA = "features array<double>, weight bigint"
_CENTROIDS_SCHEMA = (
    "cluster_no int, n_points bigint, n_absorbed bigint, features array<double>"
)


def track_variance(
    dataset: Dataset, rows: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``variance_curve`` table for an imputed and min-max scaled dataset.

    The state summarizes the unscaled features, so earlier rows need no reprocessing when a later row
    changes a minimum, maximum or mean.
    """

    def load_summary() -> RawSummary:
        return RawSummary.unpacked(
            np.array(output.read("moments", schema=_MOMENTS_SCHEMA).first().packed)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output.holds("moments", batch_id):
            summary = load_summary()
        else:
            summary = (
                load_summary() + dataset.summarize(batch_df)
                if output.exists("moments")
                else dataset.summarize(batch_df)
            )
            state_df = create_local_dataframe(
                output.spark, {"packed": [summary.packed().tolist()]}, _MOMENTS_SCHEMA
            )
            output.replace("moments", state_df, batch=batch_id)
        components = PrincipalComponents.from_moments(summary.scaled())
        curve_df = add_cumulative_variance(components.spectrum(output.spark))
        output.replace(
            "variance_curve",
            curve_df.withColumn("n_rows", lit(components.n_rows).cast("long")),
            batch=batch_id,
        )

    return for_each_batch(rows, output, "variance_curve", process_batch, interval)


def variance_curve(output: Output) -> DataFrame:
    """Read the explained variance ratio per component, computed over all ``n_rows`` valid rows so far."""
    return output.read("variance_curve", schema=_EXPLAINED_VARIANCE_SCHEMA)


def score_rows(
    rows: DataFrame,
    model_store: Output,
    output: Output,
    passthrough_cols: Sequence[str] = (),
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Apply the model in ``model_store``, appending valid rows to ``scored`` and the rest to ``rejected`` with a reason."""
    model = Model.load(model_store)
    return [
        append_to_files(
            model.label(rows, passthrough_cols).withColumnRenamed("id", "row_id"),
            output,
            "scored",
            interval,
        ),
        append_to_files(model.dataset.rejected(rows), output, "rejected", interval),
    ]


def read_scored_rows(output: Output) -> DataFrame:
    """Read all rows labelled so far, with their scores in the ``features`` column."""
    return output.spark.read.parquet(output.location("scored"))


def monitor_drift(
    points_df: DataFrame,
    centroids_df: DataFrame,
    dim: int,
    output: Output,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the ``drift`` table with each stored centroid's running point count and distance to those points' mean."""

    def write_drift(totals_df: DataFrame, batch_id: int | None) -> None:
        offset_norm = expr("sqrt(aggregate(offset, 0D, (total, x) -> total + x * x))")
        output.replace(
            "drift",
            totals_df.withColumn("drift", try_divide(offset_norm, "n_points")),
            batch=batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_drift(
            aggregate_centre_totals(
                batch_df,
                centroids_df,
                dim,
                earlier=read_centroid_drift(output).drop("drift"),
            ),
            batch_id,
        )

    if not output.exists("drift"):
        write_drift(init_centre_totals(centroids_df, dim), None)
    return for_each_batch(points_df, output, "drift", process_batch, interval)


def read_centroid_drift(output: Output) -> DataFrame:
    """Read ``n_points``, ``inertia`` and ``drift`` per centroid. Drift is null for centroids with no points."""
    return output.read("drift")


def fit_streaming_centroids(
    points_df: DataFrame,
    dim: int,
    k: int,
    output: Output,
    interval: str | None = None,
    seed: int = 0,
) -> StreamingQuery:
    """Maintain the ``centres`` table with single-pass streaming k-means (based on Guha et al., 2003).

    Spark compresses each micro-batch into a few dozen weighted means, which are merged into the stored ``summary``
    and compressed again. Centroids are refitted from scratch on the summary, so early batches do not lock them in.
    """
    summary_size = SUMMARY_POINTS_PER_CENTROID * k

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        compressed = compress(batch_df, dim, summary_size, seed)
        if not len(compressed.positions):
            return
        (step,) = lloyd_steps(batch_df, [compressed.positions])
        means = step.means[step.centres.sizes > 0]
        weights = step.centres.sizes[step.centres.sizes > 0]
        if output.exists("summary"):
            previous = Block(output.read("summary", schema=_SUMMARY_SCHEMA).toArrow())
            means = np.vstack([previous["features"], means])
            weights = np.append(previous["weight"], weights)
        means, weights = _compress_weighted_points(
            means, weights, summary_size, 1, seed
        )
        summary_df = create_local_dataframe(
            output.spark, {"features": means, "weight": weights}, _SUMMARY_SCHEMA
        ).coalesce(1)
        saved_summary = Block(
            output.replace("summary", summary_df, batch=batch_id).toArrow()
        )

        means, weights = _compress_weighted_points(
            saved_summary["features"], saved_summary["weight"], k, RESTARTS, seed
        )
        centroids = {
            "cluster_no": np.arange(len(means)),
            "n_points": weights.sum(),
            "n_absorbed": weights,
            "features": means,
        }
        output.replace(
            "centres",
            create_local_dataframe(output.spark, centroids, _CENTROIDS_SCHEMA).coalesce(
                1
            ),
            batch=batch_id,
        )

    return for_each_batch(points_df, output, "centres", process_batch, interval)


def read_fitted_centroids(output: Output) -> DataFrame:
    """Read the current centroids and their cluster sizes, numbered in ascending coordinate order."""
    return output.read("centres", schema=_CENTROIDS_SCHEMA)


def _compress_weighted_points(
    points: np.ndarray, weights: np.ndarray, k: int, restarts: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the points to at most ``k`` lexicographically sorted weighted means, preserving the total weight."""
    centroids = fit_best_centres(
        points, weights, k, restarts, np.random.default_rng(seed)
    )
    labels, _ = nearest_row(points, centroids)
    weight_sums = np.bincount(labels, weights, len(centroids))
    offset_sums = sum_by_label(
        labels, (points - centroids[labels]) * weights[:, None], len(centroids)
    )
    means = (
        centroids[weight_sums > 0]
        + offset_sums[weight_sums > 0] / weight_sums[weight_sums > 0, None]
    )
    order = np.lexsort(means.T[::-1])
    return means[order], weight_sums[weight_sums > 0][order].astype(np.int64)
