"""Find each plant's contiguous operating-state periods and the measure that deviates most in each period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    date_add,
    element_at,
    isnull,
    lead,
    lit,
    max_by,
    transform,
    when,
    zip_with,
)

from covey.functions.text import parse_day_label
from covey.functions.vectors import mean_vector
from covey.operators.columns import assemble_features
from covey.operators.dbscan import dbscan
from covey.operators.pca import pca_by_group
from covey.operators.scaling import minmax_scale_by_group
from covey.operators.skew import join_lookup, get_latest_rows
from covey.plans.comparison import DATASET_SETTINGS, Settings
from covey.runtime import materialize
from covey.sources.layouts import PLANT_MEASURES
from covey.sources.output import Output

_PLANT_COLUMN = "plant_id"


def publish_state_periods(
    plant_days: DataFrame,
    output: Output,
    settings: Settings = DATASET_SETTINGS["sensor"],
) -> DataFrame:
    """Run DBSCAN per plant and write the ``periods`` of consecutive days in the same state.

    All rows are clustered, then deduplicated to the latest row per plant and date. Superseded rows and rows
    with an unparseable date are written to ``set_aside`` with a reason.
    """
    dim = len(PLANT_MEASURES)
    scaled_df = minmax_scale_by_group(
        plant_days.select("row_id", _PLANT_COLUMN, "day_text", *PLANT_MEASURES),
        PLANT_MEASURES,
        _PLANT_COLUMN,
    )
    points = materialize(
        assemble_features(
            scaled_df, "row_id", PLANT_MEASURES, [_PLANT_COLUMN, "day_text"]
        )
    )
    projected_df = pca_by_group(
        points.drop("day_text"), dim, settings.pca_components, _PLANT_COLUMN
    )
    states = dbscan(
        projected_df, settings.eps, settings.min_samples, _PLANT_COLUMN
    ).select("id", "cluster_no")

    dated_df = points.withColumn("day", parse_day_label("day_text"))
    latest_df = materialize(
        get_latest_rows(
            dated_df.dropna(subset="day"), [_PLANT_COLUMN, "day"], ["id"]
        ).join(states, "id")
    )
    reason = (
        when(isnull("day"), "unreadable day_text")
        .otherwise("superseded")
        .alias("reason")
    )
    excluded_df = dated_df.join(latest_df, "id", "left_anti")
    output.replace(
        "set_aside",
        excluded_df.select(
            col("id").alias("row_id"), _PLANT_COLUMN, "day_text", reason
        ),
    )

    plant_means = points.groupBy(_PLANT_COLUMN).agg(
        mean_vector("features", dim).alias("usual")
    )
    deviations = zip_with(
        "means",
        "usual",
        lambda period_mean, plant_mean: F.round(period_mean - plant_mean, 9),
    )
    periods = join_lookup(
        compute_state_periods(latest_df, dim), plant_means, [_PLANT_COLUMN], width=dim
    ).withColumn("shifts", deviations)
    abs_deviations = transform("shifts", F.abs)
    top_index = array_position(abs_deviations, array_max(abs_deviations)).cast("int")
    top_cols = {
        "top_measure": element_at(lit(list(PLANT_MEASURES)), top_index),
        "top_shift": element_at("shifts", top_index),
    }
    return output.replace(
        "periods", periods.withColumns(top_cols).drop("means", "usual", "shifts")
    )


def compute_state_periods(plant_days: DataFrame, dim: int) -> DataFrame:
    """Group consecutive days with the same ``cluster_no`` into periods, with the next state and feature means.

    ``plant_days`` has one row per plant and ``day``, so each window partition is bounded by the number of
    calendar days, regardless of how many raw rows the plant has.
    """
    plant_window = Window.partitionBy(_PLANT_COLUMN).orderBy("day")

    def get_adjacent_state(offset: int):
        is_adjacent = lead("day", offset).over(plant_window) == date_add("day", offset)
        return when(is_adjacent, lead("cluster_no", offset).over(plant_window))

    starts_period = ~get_adjacent_state(-1).eqNullSafe(col("cluster_no"))
    flagged_df = plant_days.withColumns(
        {"starts_period": starts_period, "next_cluster_no": get_adjacent_state(1)}
    )
    return (
        flagged_df.withColumn(
            "first_day",
            F.max(when(col("starts_period"), col("day"))).over(plant_window),
        )
        .groupBy(_PLANT_COLUMN, "first_day")
        .agg(
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.min("cluster_no").alias("cluster_no"),
            max_by("next_cluster_no", "day").alias("next_cluster_no"),
            mean_vector("features", dim).alias("means"),
        )
    )
