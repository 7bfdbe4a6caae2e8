"""Build the weekly sales table from transactions, and refresh its segments after deliveries."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    dayofyear,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    map_from_entries,
    struct,
    to_date,
    unix_seconds,
    when,
    xxhash64,
    year,
)

from covey.functions.matrices import solve_linear_assignment
from covey.functions.vectors import finite_or_null
from covey.operators.columns import require_columns
from covey.operators.kmeans import fit_kmeans
from covey.operators.skew import get_latest_rows
from covey.plans.comparison import DATASET_SETTINGS, Settings
from covey.plans.datasets import SALES
from covey.plans.deliveries import upsert_products
from covey.plans.model import Model
from covey.runtime import run_concurrently, materialize
from covey.sources.layouts import WEEKS
from covey.sources.output import Output


def build_product_weeks(
    sales: DataFrame,
    output: Output,
    product_col: str,
    sold_at_col: str,
    quantity_col: str,
) -> DataFrame:
    """Aggregate sales into ``product_weeks``: 52 weekly totals per product and year, partitioned by year.

    Weeks are counted from 1 January, and the last week includes the year's remaining days. Timezone-aware timestamps
    are bucketed in UTC. Rows without a product, a date or a finite quantity are written to ``set_aside`` with a reason.
    """
    require_columns(sales, [product_col, sold_at_col, quantity_col], "The sales log")
    reason = (
        when(isnull(product_col), f"missing {product_col}")
        .when(isnull(sold_at_col), f"missing {sold_at_col}")
        .when(isnull(finite_or_null(quantity_col)), f"unusable {quantity_col}")
    )
    output.replace(
        "set_aside", sales.filter(reason.isNotNull()).withColumn("reason", reason)
    )

    is_tz_aware = dict(sales.dtypes)[sold_at_col] == "timestamp"
    sale_date = (
        date_from_unix_date(floor(unix_seconds(sold_at_col) / 86_400))
        if is_tz_aware
        else to_date(sold_at_col)
    )
    week = least(floor((dayofyear(sale_date) - 1) / 7), lit(len(WEEKS) - 1))
    product_weeks = (
        sales.dropna(subset=[product_col, sold_at_col])
        .filter(finite_or_null(quantity_col).isNotNull())
        .groupBy(product_col, year(sale_date).alias("sales_year"), week.alias("week"))
        .agg(F.sum(col(quantity_col).cast("double")).alias("sold"))
        .groupBy(product_col, "sales_year")
        .agg(map_from_entries(collect_list(struct("week", "sold"))).alias("sold"))
        .selectExpr(
            product_col,
            "sales_year",
            *(f"coalesce(sold[{n}], 0D) AS {name}" for n, name in enumerate(WEEKS)),
        )
        .withColumns({"min_qty": least(*WEEKS), "max_qty": greatest(*WEEKS)})
    )
    return output.replace("product_weeks", product_weeks, partition_by=["sales_year"])


def refresh_segments(
    existing_df: DataFrame,
    lines: DataFrame,
    output: Output,
    settings: Settings = DATASET_SETTINGS["sales"],
) -> DataFrame:
    """Segment the products before and after upserting ``lines``, and renumber the new segments to match the old.

    Writes each product's ``old_no``, ``new_no`` and ``movement`` to ``segments``, and products that moved, entered
    or left to ``changes``. Also saves the renumbered ``model`` alongside the tables written by ``upsert_products``.
    """
    before_df = get_latest_rows(
        existing_df.select("product_code", "row_id", *WEEKS),
        ["product_code"],
        ["row_id"],
    )
    after_df = upsert_products(existing_df, lines, output).withColumn(
        "row_id", xxhash64("product_code")
    )

    def fit_segments(products: DataFrame) -> tuple[Model, DataFrame]:
        df = products.selectExpr(
            "row_id", "product_code", *WEEKS, "0 AS min_qty", "0 AS max_qty"
        )
        df = materialize(SALES.parsed(df))
        model = Model.fit(SALES, df, settings.pca_components)
        points = materialize(model.project(df, ["product_code"]))
        centres_by_k = fit_kmeans(
            points,
            model.dim,
            [settings.k],
            settings.restarts,
            settings.max_steps,
            settings.seed,
        )
        labels = (
            centres_by_k[settings.k]
            .transform(points)
            .select("product_code", "cluster_no")
        )
        return replace(model, centres=centres_by_k[settings.k]), labels

    (_, old_labels), (model, new_labels) = run_concurrently(
        output.spark, fit_segments, [before_df, after_df]
    )
    joined_df = after_df.select("product_code", "origin").join(
        old_labels.toDF("product_code", "old_no"), "product_code", "left"
    )
    joined_df = materialize(joined_df.join(new_labels, "product_code", "left"))

    contingency_matrix = np.zeros((settings.k, settings.k))
    for cluster_no, old_no, count in (
        joined_df.dropna().groupBy("cluster_no", "old_no").count().collect()
    ):
        contingency_matrix[cluster_no, old_no] = count
    label_mapping = solve_linear_assignment(contingency_matrix)
    replace(model, centres=model.centres.renumbered(label_mapping)).save(output)

    old_no = col("old_no")
    new_no = get(lit(label_mapping.tolist()), "cluster_no")
    movement = (
        when(old_no == new_no, "stayed")
        .when(old_no != new_no, "moved")
        .when(new_no.isNotNull(), "entered")
        .when(old_no.isNotNull(), "left")
        .otherwise("unplaced")
    )
    segments = output.replace(
        "segments",
        joined_df.withColumns({"new_no": new_no, "movement": movement}).drop(
            "cluster_no"
        ),
    )
    output.replace(
        "changes", segments.filter(col("movement").isin("moved", "entered", "left"))
    )
    return segments
