"""Time and score clustering runs, write their results, and build reports from the run log."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, struct

from covey.functions.scores import ALGORITHMS, clustering_rate, report_number, run_label
from covey.operators.charts import silhouette_profile
from covey.operators.columns import expand_feature_columns
from covey.operators.metrics import centroids, exclude_noise, build_scorecard
from covey.operators.silhouette import (
    TOLERANCE,
    estimate_silhouettes,
    silhouette_samples,
)
from covey.operators.skew import get_latest_rows
from covey.runtime import run_concurrently, materialize
from covey.sources.output import Output, safe_partition_column


def timed_fit(fit: Callable[[], DataFrame]) -> DataFrame:
    """Run ``fit``, materialize its labels and add the total elapsed time as ``fit_seconds``."""
    start_time = time.perf_counter()
    labelled_df = materialize(fit())
    return labelled_df.withColumn("fit_seconds", lit(time.perf_counter() - start_time))


def union_results(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    combined_df = dfs[0]
    for df in dfs[1:]:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df


def score_runs(
    runs: DataFrame,
    dim: int,
    group_cols: Sequence[str],
    output: Output,
    tolerance: float | None = TOLERANCE,
) -> DataFrame:
    """Return the scorecard for timed runs identified by ``group_cols``, and write their chart tables.

    ``labels`` holds each row's cluster, silhouette and first two coordinates, ``centroids`` the cluster means, and
    ``silhouette_profile`` the sorted silhouettes. Mean silhouettes are estimated to within ``tolerance``;
    pass ``None`` for exact values.
    """
    runs = runs.select(*group_cols, "fit_seconds", "id", "features", "cluster_no")
    scored_df = materialize(
        estimate_silhouettes(runs, dim, group_cols, tolerance)
        if tolerance
        else silhouette_samples(runs, group_cols)
    )
    table_builders = {
        "labels": lambda: expand_feature_columns(
            scored_df.select(*group_cols, "id", "cluster_no", "silhouette", "features"),
            ["x", "y"],
        ),
        "centroids": lambda: centroids(scored_df, dim, group_cols),
        "silhouette_profile": lambda: silhouette_profile(scored_df, group_cols),
    }
    run_concurrently(
        output.spark,
        lambda name: output.replace(
            name, table_builders[name]().withColumnRenamed("id", "row_id")
        ),
        table_builders,
    )
    timed_rate = clustering_rate(dimension=lit(dim), seconds="fit_seconds")
    return build_scorecard(scored_df, dim, [*group_cols, "fit_seconds"]).withColumn(
        "timed_rate", timed_rate
    )


def export_members(
    labelled_df: DataFrame, labeling_col: str, output: Output
) -> DataFrame:
    """Write the clustered rows, excluding noise, to ``members``, partitioned by labeling and cluster."""
    members = exclude_noise(labelled_df).withColumn(
        "labeling_folder", safe_partition_column(labeling_col)
    )
    # Rebalance to avoid small files in each partition while still splitting very large clusters across tasks.
    partition_cols = ["labeling_folder", "cluster_no"]
    return output.replace(
        "members",
        members.hint("rebalance", *partition_cols),
        partition_by=partition_cols,
    ).drop("labeling_folder")


def format_report(runs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Select ``key_cols``, ``algorithm`` and ``run_label``, and format fit time, SSE and mean silhouette as text."""
    metric_cols = {"time_text": "fit_seconds", "sse_text": "sse", "csm_text": "csm"}
    return runs.select(
        *key_cols,
        "algorithm",
        "run_label",
        *(report_number(column).alias(name) for name, column in metric_cols.items()),
    )


def get_latest_entries(run_log: DataFrame) -> DataFrame:
    """Return the latest entry per run by finish time, breaking ties by highest entry id. Supports streaming input."""
    return get_latest_rows(
        run_log.drop("note"), ["run_id"], ["finished_at", "entry_id"]
    )


def rate_entries(run_log: DataFrame) -> DataFrame:
    """Compute ``rate`` and ``timed_rate``, which also penalizes fit time, for each distinct log entry."""
    rates = clustering_rate().alias("rate"), clustering_rate(
        seconds="fit_seconds"
    ).alias("timed_rate")
    return run_log.select("entry_id", "run_id", *rates).distinct()


def publish_report(run_log: DataFrame, output: Output) -> DataFrame:
    """Write the ``report`` table from each run's latest entry, partitioned by algorithm."""
    runs = (
        get_latest_entries(run_log)
        .filter(col("algorithm").isin(*ALGORITHMS))
        .withColumn("run_label", run_label())
    )
    return output.replace(
        "report", format_report(runs, ["run_id"]), partition_by=["algorithm"]
    )


def select_best_runs(run_log: DataFrame) -> DataFrame:
    """Return the settings of the lowest-rate run, and ``n_runs``, per study, dataset and algorithm.

    Only the latest entry for each run is considered.
    """
    group_cols = ["study_id", "dataset", "algorithm"]
    rated_df = (
        get_latest_entries(run_log)
        .withColumn("rate", clustering_rate())
        .dropna(subset=[*group_cols, "rate"])
    )
    best_run = min_by(
        struct("run_id", "k", "eps", "min_samples", "linkage", "rate"),
        struct("rate", "run_id"),
    )
    return (
        rated_df.groupBy(*group_cols)
        .agg(best_run.alias("best"), count("*").alias("n_runs"))
        .select(*group_cols, "best.*", "n_runs")
    )
