"""K-means queries: fit clusters, choose k, and apply preset centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from covey.operators.columns import (
    assemble_features,
    expand_feature_columns,
    make_numbered_names,
)
from covey.operators.kmeans import fit_kmeans, kmeans, kmeans_by
from covey.operators.pca import fit_components
from covey.operators.presets import assign_to_presets, compute_preset_inertia
from covey.operators.scaling import minmax_scale
from covey.plans import segments
from covey.plans.comparison import DATASET_SETTINGS, Settings
from covey.plans.datasets import ENGAGEMENT, SALES, SENSOR, STOCK
from covey.plans.sweep import DEFAULT_GRID
from covey.queries import inputs
from covey.queries.inputs import (
    AXES,
    EMBEDDING_DIM,
    POINT_DIM,
    USABLE_CENTRES_SQL,
    USABLE_POINTS_SQL,
    repeat_sql,
)
from covey.sources.output import Output
from covey.sources.tables import load

ELBOW_KS = range(1, 11)
WIDE_VECTOR_CLUSTERS = 10


def kmeans_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the input feature matrix with k-means using the default settings."""
    labelled = kmeans(inputs.points(spark, data_dir), POINT_DIM, Settings().k)
    return labelled.selectExpr("id AS point_id", "cluster_no")


def kmeans_sales_segments(
    spark: SparkSession, data_dir: str, k: int = 2, seed: int = 0
) -> DataFrame:
    """Cluster products by weekly sales pattern, and save the segments and the model."""
    raw = load(spark, data_dir, SALES.layout)
    output = Output.scratch(spark, "sales-segments")
    return segments.segment(
        SALES,
        raw,
        output,
        DATASET_SETTINGS[SALES.name].pca_components,
        k,
        seed,
        ["product_code"],
    )


def kmeans_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posts into three engagement segments and return their centroids, sizes, inertia and mean counts."""
    settings = DATASET_SETTINGS[ENGAGEMENT.name]
    mean_columns = {
        f"mean_{metric}": f"num_{metric}"
        for metric in ("reactions", "comments", "shares")
    }
    points = inputs.reduced(spark, data_dir, ENGAGEMENT, list(mean_columns.values()))
    centroids = fit_kmeans(points, settings.pca_components, [settings.k])[
        settings.k
    ].ascending()
    profile = segments.describe_segments(
        points, centroids, mean_columns
    ).withColumnRenamed("n_points", "n_posts")
    return expand_feature_columns(
        profile, make_numbered_names("pc", settings.pca_components, start=1)
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster daily plant readings into two to five operating states, and save the scores used to choose k."""
    points = inputs.reduced(spark, data_dir, SENSOR)
    dim = DATASET_SETTINGS[SENSOR.name].pca_components
    labelled = segments.sweep_k(
        points, dim, DEFAULT_GRID.ks, Output.scratch(spark, "operating-states")
    )
    return labelled.selectExpr("k", "id AS row_id", "cluster_no")


def sse_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve for product segments: the sum of squared errors (SSE) for k from 1 to 10."""
    points = inputs.reduced(spark, data_dir, SALES)
    dim = DATASET_SETTINGS[SALES.name].pca_components
    return segments.compute_elbow_curve(points, dim, ELBOW_KS).withColumnRenamed(
        "inertia", "sse"
    )


def kmeans_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each seller's posts into three engagement segments, fitting scaling, PCA and k-means per seller."""
    settings = DATASET_SETTINGS[ENGAGEMENT.name]
    points = inputs.load_reduced_by_group(spark, data_dir, ENGAGEMENT, "seller_id")
    labelled = kmeans_by(points, settings.pca_components, settings.k, "seller_id")
    return labelled.selectExpr("id AS row_id", "seller_id", "cluster_no")


def kmeans_quarter_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the first quarter of weekly stock data and apply it to both quarters."""
    raw = load(spark, data_dir, STOCK.layout)
    settings = DATASET_SETTINGS[STOCK.name]
    train = raw.filter("quarter_no = 1")
    holdout = raw.filter("quarter_no = 2")
    output = Output.scratch(spark, "stock-model")
    labelled = segments.fit_and_apply(
        STOCK,
        train,
        holdout,
        output,
        settings.pca_components,
        settings.k,
        ["quarter_no"],
    )
    scores = labelled.selectExpr("id AS row_id", "quarter_no", "features", "cluster_no")
    return expand_feature_columns(
        scores, make_numbered_names("pc", settings.pca_components, start=1)
    )


def kmeans_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the embeddings, apply PCA retaining 90% of the variance, and group them into ten clusters."""
    names = make_numbered_names("v", EMBEDDING_DIM)
    scaled = assemble_features(
        minmax_scale(
            expand_feature_columns(inputs.load_embeddings(spark, data_dir), names),
            names,
        ),
        "id",
        names,
    )
    components = fit_components(scaled, EMBEDDING_DIM)
    dim = components.needed_for()
    labelled = kmeans(components.top(dim).transform(scaled), dim, WIDE_VECTOR_CLUSTERS)
    return labelled.select(
        col("id").alias("vec_id"), lit(dim).alias("n_components"), "cluster_no"
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest centroid in each preset, without fitting a model."""
    assigned = assign_to_presets(
        inputs.points(spark, data_dir), inputs.centres(spark, data_dir), POINT_DIM
    )
    return assigned.selectExpr(
        "preset", "id AS point_id", "cluster_no", "squared_distance"
    )


def kmeans_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia of each centroid preset on the current points."""
    return compute_preset_inertia(
        inputs.points(spark, data_dir), inputs.centres(spark, data_dir), POINT_DIM
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the preset centroids on the current points with a warm start, preserving their cluster numbers."""
    points = inputs.points(spark, data_dir)
    centroids = inputs.centres(spark, data_dir)
    refreshed = segments.refresh_centres(
        points, centroids, POINT_DIM, Output.scratch(spark, "refreshed-centres")
    )
    return expand_feature_columns(
        refreshed, make_numbered_names("c", POINT_DIM), "centre"
    )


NEAREST_CENTRE_SQL = f"""
    SELECT preset, point_id, cluster_no,
        {repeat_sql("(features[{0}] - centre[{0}]) * (features[{0}] - centre[{0}])", AXES, " + ")} AS squared_distance
    FROM ({USABLE_POINTS_SQL}), ({USABLE_CENTRES_SQL})
    QUALIFY row_number() OVER (PARTITION BY preset, point_id ORDER BY squared_distance, cluster_no) = 1
"""

PRESET_INERTIA_SQL = f"""
    SELECT preset, count(DISTINCT cluster_no) AS n_centres, count(DISTINCT nearest.cluster_no) AS n_used,
        count(point_id) AS n_points, coalesce(sum(squared_distance), 0) AS inertia
    FROM ({USABLE_CENTRES_SQL}) LEFT JOIN ({NEAREST_CENTRE_SQL}) AS nearest USING (preset, cluster_no)
    GROUP BY preset
"""
