"""PCA queries: projection, explained variance, loadings and reconstruction error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from covey.operators.columns import expand_feature_columns, make_numbered_names
from covey.operators.pca import add_cumulative_variance, fit_components
from covey.plans.comparison import DATASET_SETTINGS, compute_explained_variance
from covey.plans.datasets import SALES, SENSOR
from covey.plans.model import Model
from covey.queries import inputs
from covey.sources.tables import load


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's scaled weekly sales onto the five principal components used for clustering."""
    raw_df = load(spark, data_dir, SALES.layout)
    model = Model.fit(SALES, raw_df, DATASET_SETTINGS[SALES.name].pca_components)
    scores_df = model.project(raw_df, ["product_code"]).withColumnRenamed(
        "id", "row_id"
    )
    return expand_feature_columns(
        scores_df, make_numbered_names("pc", model.dim, start=1)
    )


def pca_variance_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute explained variance per component for all four datasets, marking where the total reaches 90%."""
    return compute_explained_variance(spark, inputs.get_all_sources(data_dir))


def pca_variance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance ratio of each principal component of the input feature matrix."""
    return fit_components(inputs.points(spark, data_dir), inputs.POINT_DIM).spectrum(
        spark
    )


def pca_cumulative_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative explained variance ratio of the embeddings and compare it with the 90% threshold."""
    return add_cumulative_variance(
        fit_components(
            inputs.load_embeddings(spark, data_dir), inputs.EMBEDDING_DIM
        ).spectrum(spark)
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant measure's loadings on the two components used to cluster daily readings."""
    model = Model.fit(
        SENSOR,
        load(spark, data_dir, SENSOR.layout),
        DATASET_SETTINGS[SENSOR.name].pca_components,
    )
    return model.components.loadings(spark, model.scaler.names)


def pca_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant day's reconstruction error at 90% retained variance; a large error indicates an anomaly."""
    raw_df = load(spark, data_dir, SENSOR.layout)
    model = Model.fit(SENSOR, raw_df)
    model = model.reduced_to(model.components.needed_for())
    return SENSOR.points(raw_df, model.scaler, ["plant_id"]).select(
        col("id").alias("row_id"),
        "plant_id",
        lit(model.dim).alias("n_components"),
        model.components.squared_error().alias("squared_error"),
    )
