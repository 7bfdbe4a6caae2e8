"""Principal component analysis from moments that are computed per task and merged.

A whole-table fit never shuffles rows: each task reduces its rows to a count, a mean and a
scatter matrix, and only those aggregates are transferred.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from covey.functions.matrices import project
from covey.functions.vectors import vector
from covey.limits import TASK_ROWS
from covey.operators.blocks import (
    Block,
    create_local_dataframe,
    map_groups,
    make_vector_udf,
)
from covey.operators.moments import Moments, summarize
from covey.operators.skew import join_lookup
from covey.runtime import materialize_with_count, task_count

VARIANCE_CUT_OFF = 0.9

# Explained variance ratios and squared errors below this are floating-point noise and are treated as 0.
NEGLIGIBLE_VARIANCE = 1e-12


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit components (rows of ``axes``) by descending variance, with sample variances and explained variance ratios.

    Each component's largest-magnitude loading is positive. A zero-variance component is all zeros.
    """

    n_rows: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    ratios: np.ndarray

    @classmethod
    def from_moments(cls, moments: Moments) -> PrincipalComponents:
        """Compute all components by eigendecomposition of the scatter matrix in ``moments``."""
        eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter)
        eigenvalues = eigenvalues[::-1]
        axes = eigenvectors.T[::-1]
        ratios = eigenvalues / (np.trace(moments.scatter) or 1.0)
        has_variance = ratios >= NEGLIGIBLE_VARIANCE
        magnitudes = np.abs(axes)
        max_loading_idx = (
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - NEGLIGIBLE_VARIANCE
        ).argmax(axis=1)
        signs = np.sign(axes[np.arange(len(axes)), max_loading_idx])
        return cls(
            n_rows=moments.count,
            mean=moments.mean,
            axes=np.where(has_variance[:, None], axes * signs[:, None], 0.0),
            variances=np.where(
                has_variance, eigenvalues / max(moments.count - 1, 1), 0.0
            ),
            ratios=np.where(has_variance, ratios, 0.0),
        )

    def top(self, n_components: int) -> PrincipalComponents:
        """Return the leading ``n_components``."""
        if not 1 <= n_components <= len(self.axes):
            raise ValueError(
                f"n_components must be between 1 and {len(self.axes)}, not {n_components}."
            )
        top_n = slice(n_components)
        return PrincipalComponents(
            self.n_rows,
            self.mean,
            self.axes[top_n],
            self.variances[top_n],
            self.ratios[top_n],
        )

    def needed_for(self, threshold: float = VARIANCE_CUT_OFF) -> int:
        """Return the number of components (at least one) needed to explain ``threshold`` of the variance."""
        explained = np.cumsum(self.ratios)
        return int(np.argmax(explained >= min(threshold, explained[-1]))) + 1

    def score_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Centre the rows and project them onto the components. Identical rows get identical scores."""
        return project(vectors - self.mean, self.axes)

    def scores(self, features: Column | str = "features") -> Column:
        """Return the component scores of an array column."""
        return make_vector_udf(self.score_vectors, "array<double>")(features)

    def transform(self, points: DataFrame) -> DataFrame:
        """Replace the ``features`` column with its component scores."""
        return points.withColumn("features", self.scores())

    def squared_error(self, features: Column | str = "features") -> Column:
        """Return the squared reconstruction error of each vector after projection onto the components."""

        def compute_errors(vectors):
            centred = vectors - self.mean
            errors = np.square(
                centred - project(project(centred, self.axes), self.axes.T)
            ).sum(axis=1)
            return np.where(errors < NEGLIGIBLE_VARIANCE, 0.0, errors)

        return make_vector_udf(compute_errors, "double")(features)

    def spectrum(self, spark: SparkSession) -> DataFrame:
        """Return ``(component, ratio)`` for up to ``n_rows`` components, numbered from 1; empty if variance is 0."""
        ratios = self.ratios[: self.n_rows if self.ratios.any() else 0]
        return create_local_dataframe(
            spark,
            {"component": np.arange(len(ratios)) + 1, "ratio": ratios},
            "component int, ratio double",
        )

    def loadings(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Return one row of loadings per input feature (``measure``) and component with non-zero variance."""
        component, feature = np.divmod(
            np.arange(np.count_nonzero(self.ratios) * len(names)), len(names)
        )
        columns = {
            "component": component + 1,
            "measure": [names[i] for i in feature],
            "loading": self.axes[component, feature],
            "scaled_mean": self.mean[feature],
            "component_variance": self.variances[component],
        }
        schema = "component int, measure string, loading double, scaled_mean double, component_variance double"
        return create_local_dataframe(spark, columns, schema)


def fit_components(points: DataFrame, dim: int) -> PrincipalComponents:
    """Fit all principal components of points with ``dim`` features. Missing values raise an error."""
    return PrincipalComponents.from_moments(summarize(points, dim, Moments))


def pca(points: DataFrame, dim: int, n_components: int) -> DataFrame:
    """Centre the points and project them onto their top ``n_components``."""
    return fit_components(points, dim).top(n_components).transform(points)


def pca_by_group(
    points: DataFrame, dim: int, n_components: int, group: str
) -> DataFrame:
    """Project each group of points onto its own top ``n_components``; ``group`` is an integer column.

    Large groups are split into shards whose moments are merged, so no task has to hold all their rows.
    """
    points, n_rows = materialize_with_count(points)
    n_tasks = task_count(points, n_rows)
    shard_counts = points.groupBy(group).agg(
        ceil(count("*") / TASK_ROWS.of(points)).alias("n_shards")
    )
    sharded = join_lookup(points, shard_counts, [group]).select(
        group, "features", pmod(xxhash64("id"), "n_shards").alias("shard")
    )

    def compute_moments(shard: Block):
        yield {"moments": Moments.of(shard["features"]).packed().reshape(1, -1)}

    def fit_group(shards: Block):
        total = reduce(
            Moments.__add__,
            (Moments.unpacked(row.reshape(-1, dim)) for row in shards["moments"]),
        )
        model = PrincipalComponents.from_moments(total).top(n_components)
        yield {"group_mean": model.mean[None], "group_axes": model.axes.reshape(1, -1)}

    partials = map_groups(
        sharded, [group, "shard"], compute_moments, "moments array<double>", n_tasks
    )
    models = map_groups(
        partials,
        [group],
        fit_group,
        "group_mean array<double>, group_axes array<double>",
        n_tasks,
    )
    scores = vector(
        " + ".join(
            f"(features[{i}] - group_mean[{i}]) * group_axes[{axis * dim + i}]"
            for i in range(dim)
        )
        + " + 0D"
        for axis in range(n_components)
    )
    joined = join_lookup(points, models, [group], width=dim * (n_components + 1))
    return joined.withColumn("features", scores).select(*points.columns)


def add_cumulative_variance(
    spectrum: DataFrame, by: Sequence[str] = (), threshold: float = VARIANCE_CUT_OFF
) -> DataFrame:
    """Add the ``cumulative`` explained variance ratio and whether it has ``reached`` the threshold.

    The window covers only one row per feature, regardless of the size of the input data.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy("component")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = spectrum.withColumn("cumulative", F.sum("ratio").over(window))
    return cumulative.withColumn("reached", col("cumulative") >= threshold)
