"""Comparison study: cluster each dataset with each algorithm, then score the runs and write the results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from covey.functions.scores import AGGLOMERATIVE, DBSCAN, KMEANS, run_label
from covey.operators.dbscan import dbscan
from covey.operators.hierarchy import COMPLETE, WARD, agglomerative
from covey.operators.kmeans import RESTARTS, kmeans
from covey.operators.pca import VARIANCE_CUT_OFF, add_cumulative_variance
from covey.operators.seeding import MAX_STEPS
from covey.operators.silhouette import TOLERANCE
from covey.plans.datasets import DATASETS, Dataset
from covey.plans.model import Model, reduce_dataset
from covey.plans.runs import format_report, score_runs, timed_fit, union_results
from covey.runtime import run_concurrently
from covey.sources.output import Output
from covey.sources.tables import Source


@dataclass(frozen=True)
class Settings:
    """PCA and clustering hyperparameters for a dataset. ``agglomerative_k`` defaults to ``k``."""

    pca_components: int = 5
    k: int = 2
    eps: float = 0.3
    min_samples: int = 8
    linkage: str = WARD
    agglomerative_k: int | None = None
    restarts: int = RESTARTS
    max_steps: int = MAX_STEPS
    seed: int = 0


# Default settings for the four datasets. Callers can override them.
DATASET_SETTINGS = {
    "stock": Settings(pca_components=3, k=2, eps=0.2, min_samples=6, linkage=WARD),
    "engagement": Settings(
        pca_components=3, k=3, eps=0.07, min_samples=9, linkage=WARD
    ),
    "sales": Settings(pca_components=5, k=2, eps=0.4, min_samples=20, linkage=WARD),
    "sensor": Settings(
        pca_components=2, k=2, eps=0.17, min_samples=4, linkage=COMPLETE
    ),
}

# Adds ``cluster_no`` to points that have ``settings.pca_components`` features.
Algorithm = Callable[[DataFrame, Settings], DataFrame]

STANDARD_ALGORITHMS: Mapping[str, Algorithm] = {
    KMEANS: lambda points, settings: kmeans(
        points,
        settings.pca_components,
        settings.k,
        settings.restarts,
        settings.max_steps,
        settings.seed,
    ),
    DBSCAN: lambda points, settings: dbscan(points, settings.eps, settings.min_samples),
    AGGLOMERATIVE: lambda points, settings: agglomerative(
        points, [settings.agglomerative_k or settings.k], settings.linkage
    ),
}


def compare_algorithms(
    sources: Mapping[str, Source],
    output: Output,
    overrides: Mapping[str, Mapping[str, Any]] | None = None,
    algorithms: Mapping[str, Algorithm] = STANDARD_ALGORITHMS,
    datasets: Mapping[str, Dataset] = DATASETS,
    tolerance: float | None = TOLERANCE,
) -> DataFrame:
    """Run the study on the datasets named in ``sources`` and return its scorecard, one row per run.

    ``overrides`` changes settings per dataset, e.g. ``{"sales": {"k": 3}}``. Writes ``scorecard`` and a
    formatted ``report``, both partitioned by algorithm, plus each dataset's rejected rows, labels,
    centroids and silhouette profiles. Set ``tolerance`` to ``None`` to compute exact silhouettes.
    """
    overrides = overrides or {}
    if unknown := sorted(
        (set(sources) - set(datasets)) | (set(overrides) - set(sources))
    ):
        raise ValueError(f"Unknown dataset(s): {', '.join(unknown)}.")
    settings = {
        name: replace(DATASET_SETTINGS.get(name, Settings()), **overrides.get(name, {}))
        for name in sources
    }

    def load_and_reduce(name: str) -> DataFrame:
        parsed_df = datasets[name].load(sources[name], output / name)
        return reduce_dataset(datasets[name], parsed_df, settings[name].pca_components)

    # Run the fits sequentially so that resource contention does not distort their timings.
    points = dict(
        zip(sources, run_concurrently(output.spark, load_and_reduce, sources))
    )
    runs = {
        name: run_algorithms(points[name], settings[name], algorithms)
        for name in sources
    }

    def score_dataset(name: str) -> DataFrame:
        scores = score_runs(
            runs[name],
            settings[name].pca_components,
            ["algorithm"],
            output / name,
            tolerance,
        )
        return add_run_metadata(scores, name, settings[name])

    scores = union_results(*run_concurrently(output.spark, score_dataset, sources))
    scores = output.replace("scorecard", scores, partition_by=["algorithm"])
    output.replace(
        "report", format_report(scores, ["dataset"]), partition_by=["algorithm"]
    )
    return scores


def run_algorithms(
    points: DataFrame,
    settings: Settings,
    algorithms: Mapping[str, Algorithm] = STANDARD_ALGORITHMS,
) -> DataFrame:
    """Run each algorithm and union the labelled points, adding ``algorithm`` and ``fit_seconds`` columns."""
    runs = {
        name: timed_fit(partial(fit, points, settings))
        for name, fit in algorithms.items()
    }
    return union_results(
        *(
            labelled_df.withColumn("algorithm", lit(name))
            for name, labelled_df in runs.items()
        )
    )


def compute_explained_variance(
    spark: SparkSession,
    sources: Mapping[str, Source],
    cut_off: float = VARIANCE_CUT_OFF,
) -> DataFrame:
    """Return explained and cumulative variance ratios per dataset and component, and whether ``cut_off`` is met."""

    def compute_spectrum(name: str) -> DataFrame:
        raw, _ = sources[name].read(spark, DATASETS[name].layout)
        return (
            Model.fit(DATASETS[name], raw)
            .components.spectrum(spark)
            .select(lit(name).alias("dataset"), "*")
        )

    return add_cumulative_variance(
        union_results(*run_concurrently(spark, compute_spectrum, sources)),
        ["dataset"],
        cut_off,
    )


def add_run_metadata(scores: DataFrame, dataset: str, settings: Settings) -> DataFrame:
    """Add the dataset name, the applicable hyperparameters and the run label to each run."""
    algorithm = col("algorithm")
    k = when(algorithm == KMEANS, settings.k).when(
        algorithm == AGGLOMERATIVE, settings.agglomerative_k or settings.k
    )
    enriched_df = scores.withColumns(
        {
            "dataset": lit(dataset),
            "pca_components": lit(settings.pca_components),
            "k": k,
            "eps": when(algorithm == DBSCAN, float(settings.eps)),
            "min_samples": when(algorithm == DBSCAN, settings.min_samples),
            "linkage": when(algorithm == AGGLOMERATIVE, settings.linkage),
        }
    )
    return enriched_df.withColumn("run_label", coalesce(run_label(), "dataset"))
