"""Queries that build the weekly sales table and refresh its segments after deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covey.plans import weekly_sales
from covey.queries.inputs import repeat_sql
from covey.sources.layouts import DELIVERY_LINES, PRODUCT_WEEKS, SALES_LOG, WEEKS
from covey.sources.output import Output
from covey.sources.tables import load


def build_product_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales log into 52 weekly quantities per product and year."""
    sales_df = load(spark, data_dir, SALES_LOG)
    output = Output.scratch(spark, "product-weeks")
    return weekly_sales.build_product_weeks(
        sales_df, output, "l_partkey", "l_shipdate", "l_quantity"
    )


def refresh_sales_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's segment before and after the deliveries, and whether it stayed, moved, entered or left."""
    existing_df = load(spark, data_dir, PRODUCT_WEEKS)
    lines_df = load(spark, data_dir, DELIVERY_LINES)
    return weekly_sales.refresh_segments(
        existing_df, lines_df, Output.scratch(spark, "refreshed-segments")
    )


WEEKLY_QUANTITIES_SQL = f"""
    SELECT *, least({", ".join(WEEKS)}) AS min_qty, greatest({", ".join(WEEKS)}) AS max_qty FROM (
        SELECT l_partkey, year(l_shipdate)::INT AS sales_year,
            {repeat_sql("coalesce(sum(l_quantity) FILTER (week_no = {0}), 0) AS w{0}", range(len(WEEKS)))}
        FROM (SELECT *, least((dayofyear(l_shipdate) - 1) // 7, 51) AS week_no FROM lineitem)
        WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_quantity)
        GROUP BY ALL)
"""
