"""Input loaders and SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from covey.functions.vectors import finite_or_null, is_finite_vector
from covey.operators.columns import assemble_features
from covey.operators.metrics import attach_labels
from covey.operators.pca import pca_by_group
from covey.operators.scaling import minmax_scale_by_group
from covey.plans.comparison import DATASET_SETTINGS
from covey.plans.datasets import DATASETS, SALES, Dataset
from covey.plans.model import reduce_dataset
from covey.sources import layouts
from covey.sources.layouts import POST_COUNTS, PRICES, WEEKS
from covey.sources.tables import Source, load, table_path

# Expected vector lengths: POINT_DIM for feature_points and preset_centres, EMBEDDING_DIM for embeddings.
POINT_DIM = 5
EMBEDDING_DIM = 64


def get_source(data_dir: str, dataset: Dataset) -> Source:
    """Return the source for a dataset under ``data_dir``."""
    return Source(table_path(data_dir, dataset.layout))


def get_all_sources(data_dir: str) -> dict[str, Source]:
    """Return the sources for all four datasets, keyed by name."""
    return {name: get_source(data_dir, dataset) for name, dataset in DATASETS.items()}


def reduced(
    spark: SparkSession, data_dir: str, dataset: Dataset, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Load and scale a dataset's valid rows, then apply PCA with the component count from ``DATASET_SETTINGS``."""
    raw_df = load(spark, data_dir, dataset.layout)
    return reduce_dataset(
        dataset, raw_df, DATASET_SETTINGS[dataset.name].pca_components, keep_cols
    )


def load_reduced_by_group(
    spark: SparkSession, data_dir: str, dataset: Dataset, group_col: str
) -> DataFrame:
    """Like :func:`reduced`, but fit imputation, scaling and PCA separately for each value of ``group_col``."""
    raw_df = load(spark, data_dir, dataset.layout)
    feature_cols = dataset.features
    points_df = assemble_features(
        minmax_scale_by_group(dataset.accepted(raw_df), feature_cols, group_col),
        "row_id",
        feature_cols,
        [group_col],
    )
    return pca_by_group(
        points_df,
        len(feature_cols),
        DATASET_SETTINGS[dataset.name].pca_components,
        group_col,
    )


def load_unscaled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products with no missing weeks as vectors of 52 unscaled weekly quantities."""
    return SALES.unscaled_points(load(spark, data_dir, SALES.layout))


def filter_usable_points(df: DataFrame) -> DataFrame:
    """Filter a feature_points table or stream to vectors of exactly five finite values."""
    return df.filter(is_finite_vector("features", POINT_DIM)).selectExpr(
        "point_id AS id", "features"
    )


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid points from the input feature matrix."""
    return filter_usable_points(load(spark, data_dir, layouts.FEATURE_POINTS))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input labelings."""
    return load(spark, data_dir, layouts.POINT_LABELS).withColumnRenamed(
        "point_id", "id"
    )


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid points to their labels, with one row per point and labeling that includes it."""
    return attach_labels(points(spark, data_dir), load_labels(spark, data_dir))


def load_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input 2D projections, keeping only rows with finite coordinates."""
    views_df = load(spark, data_dir, layouts.POINT_VIEWS).withColumnRenamed(
        "point_id", "id"
    )
    return views_df.filter(
        finite_or_null("x").isNotNull() & finite_or_null("y").isNotNull()
    )


def centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the preset centroids that consist of exactly five finite values."""
    return load(spark, data_dir, layouts.PRESET_CENTROIDS).filter(
        is_finite_vector("centre", POINT_DIM)
    )


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load embeddings of exactly 64 finite values, with their label as ``cluster_no``."""
    embeddings_df = load(spark, data_dir, layouts.EMBEDDINGS).filter(
        is_finite_vector("embedding", EMBEDDING_DIM)
    )
    return embeddings_df.select(
        col("vec_id").alias("id"),
        col("embedding").alias("features"),
        col("label").alias("cluster_no"),
    )


def repeat_sql(template: str, values: Sequence, separator: str = ", ") -> str:
    """Substitute each value for ``{0}`` in the SQL ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("{0}", str(value)) for value in values)


AXES = range(1, POINT_DIM + 1)

FINITE_SQL = "CASE WHEN isfinite({0}) THEN {0} END AS {0}"

USABLE_POINTS_SQL = """
    SELECT point_id, features FROM feature_points
    WHERE len(features) = 5 AND len([x FOR x IN features IF isfinite(x)]) = 5
"""

MEMBERS_SQL = f"SELECT * FROM point_labels JOIN ({USABLE_POINTS_SQL}) USING (point_id)"

USABLE_CENTRES_SQL = """
    SELECT * FROM preset_centres WHERE len(centre) = 5 AND len([x FOR x IN centre IF isfinite(x)]) = 5
"""

COMPLETE_PRODUCTS_SQL = (
    f"SELECT * FROM product_weeks WHERE {repeat_sql('{0} IS NOT NULL', WEEKS, ' AND ')}"
)

TIMED_POSTS_SQL = r"""
    SELECT *, epoch(published_at)::BIGINT AS published FROM (
        SELECT *, CASE WHEN regexp_full_match(
                trim(status_published, ' '), '\d\d?/\d\d?/\d{4} \d\d?:\d\d|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
            ) THEN try_strptime(trim(status_published, ' '), ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S'])
            END AS published_at
        FROM seller_posts)
"""

USABLE_POSTS_SQL = f"""
    SELECT * FROM ({TIMED_POSTS_SQL}) WHERE published IS NOT NULL AND {repeat_sql("{0} IS NOT NULL", POST_COUNTS, " AND ")}
"""

_PARSE_PRICE_SQL = r"try_cast(regexp_extract(translate(trim({0}, ' '), '$,', ''), '^-?\d+(\.\d+)?$') AS DOUBLE)"

PARSED_STOCK_SQL = rf"""
    SELECT * REPLACE ({repeat_sql(_PARSE_PRICE_SQL + " AS {0}", PRICES)}),
        day(week_end)::INT AS day_no, month(week_end)::INT AS month_no,
        (week_end IS NULL AND coalesce(trim(week_date, ' '), '') <> '')::INT
        + {repeat_sql(f"({_PARSE_PRICE_SQL} IS NULL AND coalesce(trim({{0}}, ' '), '') <> '')::INT", PRICES, " + ")} AS n_unreadable
    FROM (
        SELECT *, CASE WHEN regexp_full_match(trim(week_date, ' '), '\d\d?/\d\d?/\d{{4}}|\d{{4}}-\d\d-\d\d')
            THEN try_strptime(trim(week_date, ' '), ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS week_end
        FROM stock_weeks)
"""
