"""Queries that run the streaming jobs over all data currently available in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covey.operators.columns import expand_feature_columns, make_numbered_names
from covey.plans.comparison import DATASET_SETTINGS
from covey.plans.datasets import ENGAGEMENT, ENGAGEMENT_FEATURES, SALES
from covey.plans.model import Model
from covey.queries import inputs
from covey.queries.inputs import (
    AXES,
    POINT_DIM,
    USABLE_CENTRES_SQL,
    USABLE_POINTS_SQL,
    USABLE_POSTS_SQL,
    repeat_sql,
)
from covey.queries.loading import PLANT_LINES_SQL
from covey.queries.reports import LATEST_ENTRIES_SQL
from covey.queries.segmentation import NEAREST_CENTRE_SQL
from covey.runtime import materialize
from covey.sources import layouts
from covey.sources.layouts import PLANT_MEASURES, TableSpec
from covey.sources.output import Output
from covey.sources.tables import load, read_stream, table_path
from covey.streaming import models, tables

POINT_BATCHES = 3
STREAM_CENTRES = 3


def stream_plant_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest plant files as a stream and return the missing-value count and mean per sensor and day received."""
    output = Output.scratch(spark, "plant-stream")
    tables.load_plant_deliveries(
        _read_table_stream(spark, data_dir, layouts.DELIVERY_LINES), output
    ).awaitTermination()
    return tables.sensor_gaps(output)


def stream_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each seller's feature min, max and mean so that scaling never rescans history."""
    output = Output.scratch(spark, "seller-statistics")
    tables.track_seller_statistics(
        _read_table_stream(spark, data_dir, ENGAGEMENT.layout), output
    ).awaitTermination()
    return tables.seller_statistics(output)


def stream_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record for each run as new reports, reruns and duplicates arrive."""
    output = Output.scratch(spark, "run-results")
    tables.track_run_results(
        _read_table_stream(spark, data_dir, layouts.RUN_LOG), output
    ).awaitTermination()
    return tables.run_results(output)


def stream_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the explained variance curve of scaled weekly sales as product records arrive."""
    output = Output.scratch(spark, "variance-stream")
    models.track_variance(
        SALES, _read_table_stream(spark, data_dir, SALES.layout), output
    ).awaitTermination()
    return models.variance_curve(output).drop("reached")


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an engagement model, then use it to score the stream of posts."""
    raw = load(spark, data_dir, ENGAGEMENT.layout)
    settings = DATASET_SETTINGS[ENGAGEMENT.name]
    output = Output.scratch(spark, "scored-posts")
    model = Model.fit(ENGAGEMENT, raw, settings.pca_components)
    model.with_centres(materialize(model.project(raw)), settings.k).save(output)
    for query in models.score_rows(
        _read_table_stream(spark, data_dir, ENGAGEMENT.layout),
        output,
        output,
        ["seller_id"],
    ):
        query.awaitTermination()
    scored = models.read_scored_rows(output).select(
        "row_id", "seller_id", "features", "cluster_no"
    )
    return expand_feature_columns(scored, make_numbered_names("pc", model.dim, start=1))


def stream_centre_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of incoming points from each preset centroid, which indicates when to refit."""
    points = inputs.filter_usable_points(
        _read_table_stream(spark, data_dir, layouts.FEATURE_POINTS)
    )
    output = Output.scratch(spark, "centre-drift")
    models.monitor_drift(
        points, inputs.centres(spark, data_dir), POINT_DIM, output
    ).awaitTermination()
    return models.read_centroid_drift(output).drop("offset")


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three centroids in a single pass over the feature points, read in several micro-batches."""
    spec = layouts.FEATURE_POINTS
    output = Output.scratch(spark, "stream-centres")
    files_per_batch = max(
        1, len(load(spark, data_dir, spec).inputFiles()) // POINT_BATCHES
    )
    points = inputs.filter_usable_points(
        read_stream(spark, table_path(data_dir, spec), spec, files_per_batch)
    )
    models.fit_streaming_centroids(
        points, POINT_DIM, STREAM_CENTRES, output
    ).awaitTermination()
    return expand_feature_columns(
        models.read_fitted_centroids(output), make_numbered_names("c", POINT_DIM)
    )


def _read_table_stream(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, spec), spec)


SENSOR_GAPS_SQL = f"""
    SELECT received_at::DATE AS received_day, measure, count(*) AS n_lines, count(*) - count(reading) AS n_missing,
        avg(reading) AS mean_value
    FROM (
        SELECT received_at, unnest({list(PLANT_MEASURES)}) AS measure, unnest([{", ".join(PLANT_MEASURES)}]) AS reading
        FROM ({PLANT_LINES_SQL}) JOIN (SELECT DISTINCT * FROM delivery_lines) USING (file_id, line_no))
    GROUP BY ALL
"""

SELLER_STATISTICS_SQL = f"""
    SELECT seller_id, feature, count(*) AS n_posts, min(amount) AS min_value, max(amount) AS max_value,
        avg(amount) AS mean_value
    FROM (UNPIVOT ({USABLE_POSTS_SQL}) ON {", ".join(ENGAGEMENT_FEATURES)} INTO NAME feature VALUE amount)
    GROUP BY ALL
"""

RUN_RESULTS_SQL = f"""
    SELECT run_id, entry_id, study_id, dataset, algorithm,
        {repeat_sql("CASE WHEN isfinite({0}) THEN {0} END AS {0}", ["fit_seconds", "sse", "csm"])}
    FROM ({LATEST_ENTRIES_SQL})
"""

CENTRE_DRIFT_SQL = f"""
    SELECT preset, cluster_no, count(point_id) AS n_points, coalesce(sum(squared_distance), 0) AS inertia,
        sqrt({repeat_sql("pow(avg(features[{0}] - centre[{0}]), 2)", AXES, " + ")}) AS drift
    FROM ({USABLE_CENTRES_SQL})
    LEFT JOIN (FROM ({NEAREST_CENTRE_SQL}) JOIN ({USABLE_POINTS_SQL}) USING (point_id)) USING (preset, cluster_no)
    GROUP BY preset, cluster_no
"""
