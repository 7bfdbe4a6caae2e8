"""Feature preparation queries: end-to-end pipelines for each dataset and their individual steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from covey.functions import text
from covey.operators import columns, scaling
from covey.plans import datasets
from covey.plans.datasets import (
    ENGAGEMENT,
    ENGAGEMENT_FEATURES,
    SALES,
    SENSOR,
    STOCK,
    STOCK_FEATURES,
)
from covey.queries import inputs
from covey.queries.inputs import (
    COMPLETE_PRODUCTS_SQL,
    FINITE_SQL,
    PARSED_STOCK_SQL,
    USABLE_POINTS_SQL,
    USABLE_POSTS_SQL,
    repeat_sql,
)
from covey.sources.layouts import PLANT_MEASURES, PRICES, WEEKS
from covey.sources.output import Output
from covey.sources.tables import load

# Identifier, label and unused columns that are excluded from the post features.
POST_NON_FEATURES = (
    "status_id",
    "status_type",
    "column1",
    "column2",
    "column3",
    "column4",
)


def prepare_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the 12 weekly stock features and scale to [0, 1], rejecting rows with an unparseable price or date."""
    return datasets.prepare_dataset(
        STOCK, inputs.get_source(data_dir, STOCK), Output.scratch(spark, "stock")
    )


def prepare_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each post's timestamp and nine engagement counts to [0, 1], rejecting rows missing any of them."""
    return datasets.prepare_dataset(
        ENGAGEMENT,
        inputs.get_source(data_dir, ENGAGEMENT),
        Output.scratch(spark, "engagement"),
    )


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each of the 52 weekly quantities to [0, 1] across products, rejecting rows with a missing week."""
    return datasets.prepare_dataset(
        SALES,
        inputs.get_source(data_dir, SALES),
        Output.scratch(spark, "sales"),
        ["product_code"],
    )


def prepare_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the 38 daily plant measures and scale to [0, 1]."""
    return datasets.prepare_dataset(
        SENSOR, inputs.get_source(data_dir, SENSOR), Output.scratch(spark, "sensor")
    )


def clean_stock_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and prices of each stock row and count the values that fail to parse."""
    parsed_df = STOCK.parse(load(spark, data_dir, STOCK.layout))
    return parsed_df.select(
        "row_id", "stock", "week_end", "day_no", "month_no", *PRICES, "n_unreadable"
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing plant readings with the column mean, without scaling, and count imputed values per row."""
    return scaling.impute_mean(_load_measures(spark, data_dir), PLANT_MEASURES)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale plant readings to [0, 1], preserving nulls for tools that handle missing values."""
    return scaling.minmax_scale(_load_measures(spark, data_dir), PLANT_MEASURES)


def sensor_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each plant measure's range, mean, stddev and missing count to assess imputation and scaling."""
    return scaling.profile_columns(_load_measures(spark, data_dir), PLANT_MEASURES)


def minmax_scale_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale post features per seller so that sellers of very different sizes are comparable."""
    posts_df = ENGAGEMENT.accepted(load(spark, data_dir, ENGAGEMENT.layout))
    features_df = posts_df.select("row_id", "seller_id", *ENGAGEMENT_FEATURES)
    return scaling.minmax_scale_by_group(features_df, ENGAGEMENT_FEATURES, "seller_id")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the identifier, label and unused columns from posts."""
    return columns.drop_columns(
        load(spark, data_dir, ENGAGEMENT.layout), POST_NON_FEATURES
    )


def drop_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the product columns that the exporter derived from the weekly quantities."""
    products_df = load(spark, data_dir, SALES.layout)
    return columns.drop_by_prefix(
        products_df, datasets.DERIVED_SALES_PREFIX, datasets.DERIVED_SALES_COLUMNS
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled sales matrix in long format, with one row per product and feature index."""
    return inputs.load_unscaled_sales(spark, data_dir).selectExpr(
        "id AS row_id", "posexplode(features) AS (feature_no, amount)"
    )


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid point's feature vector into one named column per dimension."""
    expanded_df = columns.expand_feature_columns(
        inputs.points(spark, data_dir),
        columns.make_numbered_names("f", inputs.POINT_DIM),
    )
    return expanded_df.withColumnRenamed("id", "point_id")


def clean_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six stock price columns as numbers; blank or unparseable values become null."""
    return columns.clean_currency(load(spark, data_dir, STOCK.layout), PRICES).select(
        "row_id", *PRICES
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of month and the month from each stock week's end date."""
    date_part_cols = text.date_parts(text.parse_date("week_date"))
    return (
        load(spark, data_dir, STOCK.layout)
        .withColumns(date_part_cols)
        .select("row_id", *date_part_cols)
    )


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse post times in either supported format as timezone-naive timestamps; unparseable values become null."""
    published_at = text.parse_datetime("status_published").alias("published_at")
    return load(spark, data_dir, ENGAGEMENT.layout).select("row_id", published_at)


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert post times to Unix epoch seconds for use as a feature; unparseable values become null."""
    return parse_datetime(spark, data_dir).select(
        "row_id", text.epoch_seconds("published_at").alias("published")
    )


def _load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SENSOR.layout).select("row_id", *PLANT_MEASURES)


def _scaled_sql(
    source_sql: str, keys_sql: str, feature_cols: Sequence[str], window_spec: str = ""
) -> str:
    scale_template = (
        "coalesce((coalesce({0}, avg({0}) OVER w) - min({0}::DOUBLE) OVER w)"
        " / nullif(max({0}::DOUBLE) OVER w - min({0}::DOUBLE) OVER w, 0), 0) AS {0}"
    )
    finite_cols_sql = repeat_sql(FINITE_SQL, feature_cols)
    return f"SELECT {keys_sql}, {repeat_sql(scale_template, feature_cols)} FROM (SELECT {keys_sql}, {finite_cols_sql} FROM ({source_sql})) WINDOW w AS ({window_spec})"


STOCK_MATRIX_SQL = _scaled_sql(
    f"FROM ({PARSED_STOCK_SQL}) WHERE n_unreadable = 0", "row_id", STOCK_FEATURES
)
ENGAGEMENT_MATRIX_SQL = _scaled_sql(USABLE_POSTS_SQL, "row_id", ENGAGEMENT_FEATURES)
SALES_MATRIX_SQL = _scaled_sql(COMPLETE_PRODUCTS_SQL, "row_id, product_code", WEEKS)
SENSOR_MATRIX_SQL = _scaled_sql("FROM plant_days", "row_id", PLANT_MEASURES)
SCALED_PER_SELLER_SQL = _scaled_sql(
    USABLE_POSTS_SQL, "row_id, seller_id", ENGAGEMENT_FEATURES, "PARTITION BY seller_id"
)

CLEAN_STOCK_SQL = f"""
    SELECT row_id, stock, week_end, day_no, month_no, {", ".join(PRICES)}, n_unreadable FROM ({PARSED_STOCK_SQL})
"""

_FINITE_MEASURES_SQL = (
    f"SELECT row_id, {repeat_sql(FINITE_SQL, PLANT_MEASURES)} FROM plant_days"
)

IMPUTED_MEASURES_SQL = f"""
    SELECT row_id, {repeat_sql("coalesce({0}, avg({0}) OVER ()) AS {0}", PLANT_MEASURES)},
        {repeat_sql("({0} IS NULL AND count({0}) OVER () > 0)::INT", PLANT_MEASURES, " + ")} AS n_filled
    FROM ({_FINITE_MEASURES_SQL})
"""

_SCALE_KEEP_NULLS_SQL = "({0} - min({0}) OVER ()) / coalesce(nullif(max({0}) OVER () - min({0}) OVER (), 0), 1) AS {0}"
SCALED_MEASURES_SQL = f"SELECT row_id, {repeat_sql(_SCALE_KEEP_NULLS_SQL, PLANT_MEASURES)} FROM ({_FINITE_MEASURES_SQL})"

_COLUMN_PROFILE_SQL = """
    SELECT '{0}' AS measure, count({0}) AS n_values, count(*) - count({0}) AS n_missing, min({0}) AS min_value,
        max({0}) AS max_value, avg({0}) AS mean_value, stddev_samp({0}) AS std_value
    FROM measures
"""
MEASURE_PROFILE_SQL = f"WITH measures AS ({_FINITE_MEASURES_SQL}) {repeat_sql(_COLUMN_PROFILE_SQL, PLANT_MEASURES, ' UNION ALL ')}"

POST_FEATURE_COLUMNS_SQL = (
    f"SELECT * EXCLUDE ({', '.join(POST_NON_FEATURES)}) FROM seller_posts"
)
PRODUCT_WEEK_COLUMNS_SQL = (
    f"SELECT row_id, product_code, {', '.join(WEEKS)} FROM product_weeks"
)
LONG_SALES_MATRIX_SQL = f"""
    SELECT row_id, unnest(range({len(WEEKS)}))::INT AS feature_no, unnest([{", ".join(WEEKS)}])::DOUBLE AS amount
    FROM ({COMPLETE_PRODUCTS_SQL})
"""
POINT_COORDINATES_SQL = f"SELECT point_id, {repeat_sql('features[{0} + 1] AS f{0}', range(5))} FROM ({USABLE_POINTS_SQL})"
STOCK_PRICES_SQL = f"SELECT row_id, {', '.join(PRICES)} FROM ({PARSED_STOCK_SQL})"
STOCK_DATE_PARTS_SQL = f"SELECT row_id, day_no, month_no FROM ({PARSED_STOCK_SQL})"
POST_TIMES_SQL = f"SELECT row_id, published_at FROM ({inputs.TIMED_POSTS_SQL})"
POST_SECONDS_SQL = f"SELECT row_id, published FROM ({inputs.TIMED_POSTS_SQL})"
