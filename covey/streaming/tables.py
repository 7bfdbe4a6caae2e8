"""Streaming jobs that ingest rows and maintain keyed metrics tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date, try_divide
from pyspark.sql.streaming import StreamingQuery

from covey.functions.vectors import finite_or_null
from covey.operators.scaling import profile_columns
from covey.plans.datasets import ENGAGEMENT, ENGAGEMENT_FEATURES
from covey.plans.runs import get_latest_entries
from covey.sources.delimited import validate_lines
from covey.sources.layouts import PLANT_FEED, PLANT_MEASURES
from covey.sources.output import Output
from covey.streaming.sinks import for_each_batch

_MISSING_VALUES_SCHEMA = "received_day date, measure string, n_lines bigint, n_missing bigint, mean_value double"
_SELLER_KEYS = ["seller_id", "feature"]
_SELLER_SCHEMA = """
    seller_id bigint, feature string, n_posts bigint, min_value bigint, max_value bigint, mean_value double
"""
_RESULTS_SCHEMA = """
    run_id bigint, entry_id bigint, study_id bigint, dataset string, algorithm string,
    fit_seconds double, sse double, csm double
"""


def load_plant_deliveries(
    lines: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Append plant feed lines to ``readings`` or ``quarantine`` and update the daily ``sensor_gaps`` aggregates.

    Deduplication uses no watermark so that arbitrarily late duplicates are dropped. State grows by one key per distinct line.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_lines(batch_df, PLANT_FEED).materialized()
        readings_df = validated.accepted(["received_at"])
        output.append("readings", readings_df, batch_id)
        output.append("quarantine", validated.rejected(), batch_id)

        dated_df = readings_df.withColumn("received_day", to_date("received_at"))
        batch_stats_df = profile_columns(
            dated_df, PLANT_MEASURES, ["received_day"]
        ).selectExpr(
            "received_day",
            "measure",
            "n_values + n_missing AS n_lines",
            "n_missing",
            "mean_value",
        )
        n_values = col("n_lines") - col("n_missing")
        totals_df = (
            batch_stats_df.union(sensor_gaps(output))
            .groupBy("received_day", "measure")
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.sum("n_missing").alias("n_missing"),
                try_divide(F.sum(col("mean_value") * n_values), F.sum(n_values)).alias(
                    "mean_value"
                ),
            )
        )
        output.replace("sensor_gaps", totals_df, batch=batch_id)

    deduplicated_df = lines.filter(col("feed") == PLANT_FEED.name).dropDuplicates(
        ["file_id", "line_no"]
    )
    return for_each_batch(
        deduplicated_df, output, "sensor_gaps", process_batch, interval
    )


def sensor_gaps(output: Output) -> DataFrame:
    """Read the valid line count, missing value count and mean of non-missing values per received day and measure."""
    return output.read("sensor_gaps", schema=_MISSING_VALUES_SCHEMA)


def track_seller_statistics(
    posts: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``seller_statistics``, upserting only the sellers with posts in each micro-batch."""
    feature_stats_sql = ", ".join(
        f"struct('{name}' AS feature, count(*) AS n_posts,"
        f" min({name}) AS min_value, max({name}) AS max_value, avg({name}) AS mean_value)"
        for name in ENGAGEMENT_FEATURES
    )
    seller_stats_df = (
        ENGAGEMENT.accepted(posts)
        .groupBy("seller_id")
        .agg(expr(f"array({feature_stats_sql}) AS figures"))
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        output.upsert(
            "seller_statistics",
            updates_df.selectExpr("seller_id", "inline(figures)"),
            _SELLER_KEYS,
            batch_id,
        )

    return for_each_batch(
        seller_stats_df,
        output,
        "seller_statistics",
        upsert_batch,
        interval,
        mode="update",
    )


def seller_statistics(output: Output) -> DataFrame:
    """Read the count, minimum, maximum and mean over valid posts for each seller and unscaled feature."""
    return output.read("seller_statistics", _SELLER_KEYS, _SELLER_SCHEMA)


def track_run_results(
    log: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest entry for each run into ``run_results``, ignoring older entries that arrive late."""
    metric_cols = (
        finite_or_null(name).alias(name) for name in ("fit_seconds", "sse", "csm")
    )
    results_df = get_latest_entries(log).select(
        "run_id", "entry_id", "study_id", "dataset", "algorithm", *metric_cols
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        output.upsert("run_results", updates_df, ["run_id"], batch_id)

    return for_each_batch(
        results_df, output, "run_results", upsert_batch, interval, mode="update"
    )


def run_results(output: Output) -> DataFrame:
    """Read the latest result for each run."""
    return output.read("run_results", ["run_id"], _RESULTS_SCHEMA)
