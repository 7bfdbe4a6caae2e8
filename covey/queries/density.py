"""DBSCAN queries for density-based clustering and noise detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covey.operators import neighbours
from covey.operators.columns import expand_feature_columns, make_numbered_names
from covey.operators.dbscan import approximate_dbscan, dbscan, dbscan_grid
from covey.plans import deliveries
from covey.plans.comparison import DATASET_SETTINGS, Settings
from covey.plans.datasets import ENGAGEMENT, SALES, SENSOR, STOCK
from covey.plans.periods import publish_state_periods
from covey.plans.sweep import DEFAULT_GRID
from covey.queries import inputs
from covey.queries.inputs import USABLE_POINTS_SQL
from covey.sources.layouts import DELIVERY_LINES
from covey.sources.output import Output
from covey.sources.tables import load


def dbscan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN on the input feature matrix with the default settings."""
    settings = Settings()
    labelled_df = dbscan(
        inputs.points(spark, data_dir), settings.eps, settings.min_samples
    )
    return labelled_df.selectExpr("id AS point_id", "cluster_no", "is_core")


def dbscan_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN to separate ordinary posts from campaigns, live sales and outliers."""
    settings = DATASET_SETTINGS[ENGAGEMENT.name]
    labelled_df = dbscan(
        inputs.reduced(spark, data_dir, ENGAGEMENT, ["seller_id"]),
        settings.eps,
        settings.min_samples,
    )
    return labelled_df.selectExpr("id AS row_id", "seller_id", "cluster_no", "is_core")


def dbscan_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products over a parameter grid to show how the settings affect clusters and noise."""
    points_df = inputs.reduced(spark, data_dir, SALES)
    labelled_df = dbscan_grid(
        points_df, DEFAULT_GRID.eps_values, DEFAULT_GRID.min_samples_values
    )
    return labelled_df.selectExpr(
        "eps", "min_samples", "id AS row_id", "cluster_no", "is_core"
    )


def dbscan_per_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each plant independently to find its normal operating states and anomalous days."""
    points_df = inputs.load_reduced_by_group(spark, data_dir, SENSOR, "plant_id")
    settings = DATASET_SETTINGS[SENSOR.name]
    labelled_df = dbscan(points_df, settings.eps, settings.min_samples, "plant_id")
    return labelled_df.selectExpr("id AS row_id", "plant_id", "cluster_no", "is_core")


def plant_state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each plant's contiguous normal and anomalous periods with their distinguishing measure and next state."""
    return publish_state_periods(
        load(spark, data_dir, SENSOR.layout), Output.scratch(spark, "state-periods")
    )


def dbscan_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dense weekly stock data with a 5% eps tolerance, bounding the cost by the volume the points occupy."""
    points_df = inputs.reduced(spark, data_dir, STOCK)
    settings = DATASET_SETTINGS[STOCK.name]
    labelled_df = approximate_dbscan(
        points_df, settings.pca_components, settings.eps, settings.min_samples
    )
    return labelled_df.selectExpr("id AS row_id", "cluster_no", "is_core")


def dbscan_score_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each newly delivered plant reading to a saved operating state, or -1 if none matches."""
    settings = DATASET_SETTINGS[SENSOR.name]
    output = Output.scratch(spark, "screened-readings")
    plant_days_df = load(spark, data_dir, SENSOR.layout)
    states_store = output / "states"
    deliveries.fit_operating_states(
        plant_days_df,
        states_store,
        settings.pca_components,
        settings.eps,
        settings.min_samples,
    )
    readings_df = deliveries.classify_readings(
        load(spark, data_dir, DELIVERY_LINES), states_store, output
    )
    return expand_feature_columns(
        readings_df, make_numbered_names("pc", settings.pca_components, start=1)
    )


def core_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's core distance (the smallest radius that makes it a core point) for tuning eps."""
    points_df = inputs.reduced(spark, data_dir, ENGAGEMENT)
    settings = DATASET_SETTINGS[ENGAGEMENT.name]
    distances_df = neighbours.core_distances(
        points_df, settings.pca_components, settings.min_samples
    )
    return distances_df.selectExpr("id AS row_id", "core_distance")


DENSITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE points AS ({USABLE_POINTS_SQL}),
    near AS MATERIALIZED (
        SELECT a.point_id, b.point_id AS other
        FROM points a, points b WHERE list_distance(a.features, b.features) <= 0.3),
    cores AS (SELECT point_id FROM near GROUP BY point_id HAVING count(*) >= 8),
    links AS MATERIALIZED (SELECT * FROM near WHERE point_id IN (FROM cores) AND other IN (FROM cores)),
    reach AS (
        SELECT point_id, point_id AS origin FROM links GROUP BY point_id HAVING min(other) = point_id
        UNION SELECT other, origin FROM reach JOIN links USING (point_id)),
    clusters AS (
        SELECT point_id AS other, dense_rank() OVER (ORDER BY min(origin)) - 1 AS cluster_no
        FROM reach GROUP BY point_id)
    SELECT point_id, coalesce(min(cluster_no), -1)::INT AS cluster_no, count(*) >= 8 AS is_core
    FROM near LEFT JOIN clusters USING (other) GROUP BY point_id
"""
