"""Queries that score, label and rank the logged runs of previous studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from covey.functions import scores
from covey.functions.vectors import finite_or_null
from covey.plans import runs
from covey.queries.inputs import FINITE_SQL, repeat_sql
from covey.sources.layouts import RUN_LOG
from covey.sources.output import Output
from covey.sources.tables import load

# Hyperparameter columns that apply to each algorithm.
_SETTINGS_BY_ALGORITHM = {
    scores.KMEANS: ["k"],
    scores.DBSCAN: ["eps", "min_samples"],
    scores.AGGLOMERATIVE: ["k", "linkage"],
}


def clustering_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log entry's composite score (lower is better), with and without the fit time penalty."""
    return runs.rate_entries(load(spark, data_dir, RUN_LOG))


def result_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's latest entry by algorithm, with formatted fit time, SSE and mean silhouette."""
    return runs.publish_report(
        load(spark, data_dir, RUN_LOG), Output.scratch(spark, "run-report")
    )


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best hyperparameters for each study, dataset and algorithm."""
    return runs.select_best_runs(load(spark, data_dir, RUN_LOG))


def run_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log entry's report label, or null if any part of it is unknown."""
    return (
        load(spark, data_dir, RUN_LOG)
        .select("entry_id", scores.run_label().alias("run_label"))
        .distinct()
    )


def union_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the latest run entries of the three algorithms, each with only its applicable hyperparameters."""
    latest_df = runs.get_latest_entries(load(spark, data_dir, RUN_LOG))
    common_cols = [
        "run_id",
        "algorithm",
        "dataset",
        finite_or_null("sse").alias("sse"),
        finite_or_null("csm").alias("csm"),
    ]
    algorithm_dfs = (
        latest_df.filter(col("algorithm") == algorithm).select(
            *common_cols, *param_cols
        )
        for algorithm, param_cols in _SETTINGS_BY_ALGORITHM.items()
    )
    return runs.union_results(*algorithm_dfs)


LATEST_ENTRIES_SQL = """
    SELECT * FROM run_log
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY finished_at DESC NULLS LAST, entry_id DESC) = 1
"""

_RATE_SQL = """
    CASE WHEN isfinite(csm) AND isfinite(coalesce(noise_ratio, 0))
    THEN (sse * n_clusters / nullif(pca_components, 0)) * exp(-csm) / nullif(abs(csm), 0)
        / nullif(1 - coalesce(noise_ratio, 0), 0) END
"""
_LABEL_SQL = """
    CASE algorithm WHEN 'kmeans' THEN dataset || ' (' || k || ')' WHEN 'dbscan' THEN dataset
    WHEN 'agglomerative' THEN dataset || ' (' || linkage || ')' END
"""
_FORMAT_NUMBER_SQL = "CASE WHEN isfinite({0}) THEN format('{:,.3f}', {0}) END"

ENTRY_RATES_SQL = f"""
    SELECT DISTINCT entry_id, run_id, CASE WHEN isfinite(plain) THEN round(plain, 5) END AS rate,
        CASE WHEN isfinite(timed) AND isfinite(fit_seconds) THEN round(timed, 5) END AS timed_rate
    FROM (SELECT *, {_RATE_SQL} AS plain, plain * exp(fit_seconds) AS timed FROM run_log)
"""

RUN_REPORT_SQL = f"""
    SELECT run_id, algorithm, {_LABEL_SQL} AS run_label, {repeat_sql(_FORMAT_NUMBER_SQL, ["fit_seconds"])} AS time_text,
        {repeat_sql(_FORMAT_NUMBER_SQL + " AS {0}_text", ["sse", "csm"])}
    FROM ({LATEST_ENTRIES_SQL}) WHERE algorithm IN {scores.ALGORITHMS}
"""

BEST_RUNS_SQL = f"""
    SELECT study_id, dataset, algorithm, run_id, k, eps, min_samples, linkage, rate, count(*) OVER rivals AS n_runs
    FROM (SELECT *, round({_RATE_SQL}, 5) AS rate FROM ({LATEST_ENTRIES_SQL}))
    WHERE isfinite(rate) AND dataset IS NOT NULL AND algorithm IS NOT NULL
    WINDOW rivals AS (PARTITION BY study_id, dataset, algorithm)
    QUALIFY row_number() OVER (rivals ORDER BY rate, run_id) = 1
"""

RUN_LABELS_SQL = f"SELECT DISTINCT entry_id, {_LABEL_SQL} AS run_label FROM run_log"

STACKED_RESULTS_SQL = f"""
    SELECT run_id, algorithm, dataset, {repeat_sql(FINITE_SQL, ["sse", "csm"])},
        CASE WHEN algorithm <> 'dbscan' THEN k END AS k,
        {repeat_sql("CASE WHEN algorithm = 'dbscan' THEN {0} END AS {0}", ["eps", "min_samples"])},
        CASE WHEN algorithm = 'agglomerative' THEN linkage END AS linkage
    FROM ({LATEST_ENTRIES_SQL}) WHERE algorithm IN {scores.ALGORITHMS}
"""
