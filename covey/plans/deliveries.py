"""Jobs for delivered CSV lines: load and audit them, upsert corrections and classify new readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from covey import NOISE
from covey.functions.text import is_blank
from covey.functions.vectors import quoted, vector
from covey.operators.dbscan import dbscan, match_to_cores
from covey.plans.datasets import SENSOR
from covey.plans.model import Model
from covey.plans.runs import union_results
from covey.runtime import materialize
from covey.sources.delimited import (
    ACCEPTED,
    BLANK,
    HEADER,
    ValidatedLines,
    validate_lines,
)
from covey.sources.layouts import FEEDS, PLANT_FEED, PRODUCTS_FEED, WEEKS, CsvFeed
from covey.sources.output import Output

# Sort key for product versions. Initial rows have only ``row_id``, so delivered rows take precedence.
_VERSION_COLUMNS = ("received_at", "file_id", "line_no", "row_id")


def validate_delivered_lines(lines: DataFrame, feed: CsvFeed) -> ValidatedLines:
    """Deduplicate and validate the delivered lines for one feed."""
    return validate_lines(lines.filter(col("feed") == feed.name).distinct(), feed)


def load_lines(validated: ValidatedLines, output: Output) -> DataFrame:
    """Write accepted lines to the typed ``rows`` table and rejected lines to ``quarantine``."""
    validated = validated.materialized()
    output.replace("quarantine", validated.rejected())
    return output.replace("rows", validated.accepted())


def audit_deliveries(lines: DataFrame) -> DataFrame:
    """Report header validity and counts of duplicate, blank, accepted and rejected lines per file and feed."""
    deduped_df = materialize(
        lines.groupBy("file_id", "line_no", "feed", "line_text").agg(
            count("*").alias("n_copies")
        )
    )
    known_feed_dfs = [
        validate_lines(deduped_df.filter(col("feed") == feed.name), feed).lines
        for feed in FEEDS
    ]
    unknown_feed_df = deduped_df.filter(
        ~col("feed").isin([feed.name for feed in FEEDS])
    ).withColumn(
        "verdict", when(is_blank("line_text"), BLANK).otherwise("unknown feed")
    )
    verdict = col("verdict")
    needs_header = col("feed").isin([feed.name for feed in FEEDS if feed.header])
    return (
        union_results(*known_feed_dfs, unknown_feed_df)
        .groupBy("file_id", "feed")
        .agg(
            when(needs_header, bool_or(verdict == HEADER)).alias("header_ok"),
            count("*").alias("n_lines"),
            F.sum(col("n_copies") - 1).alias("n_repeats"),
            count_if(verdict == BLANK).alias("n_blank"),
            count_if(verdict == ACCEPTED).alias("n_accepted"),
            count_if(~verdict.isin(ACCEPTED, BLANK, HEADER)).alias("n_rejected"),
        )
    )


def upsert_products(
    initial_df: DataFrame, lines: DataFrame, output: Output
) -> DataFrame:
    """Upsert delivered product lines into the ``products`` table, keyed by product code.

    The table is initialized with the latest row per code in ``initial_df``. Each row records its source
    delivery, so the upsert is idempotent and late-arriving data never overwrites a newer version.
    ``origin`` indicates whether a product was kept, updated or inserted.
    """
    validated = validate_delivered_lines(lines, PRODUCTS_FEED).materialized()
    output.replace("quarantine", validated.rejected())
    existing_df = (
        output.read("products")
        if output.exists("products")
        else initial_df.select("product_code", "row_id", *WEEKS)
    )
    incoming_df = validated.accepted(["received_at"]).select(
        "product_code", *_VERSION_COLUMNS[:-1], *WEEKS
    )
    latest_version = max_by(
        struct(*WEEKS, *_VERSION_COLUMNS[:-1]), struct(*_VERSION_COLUMNS)
    )
    merged_df = (
        union_results(existing_df, incoming_df)
        .groupBy("product_code")
        .agg(latest_version.alias("newest"), F.max("row_id").alias("row_id"))
    )
    origin = (
        when(isnull("newest.file_id"), "kept")
        .when(isnull("row_id"), "inserted")
        .otherwise("updated")
    )
    return output.replace(
        "products",
        merged_df.select("product_code", origin.alias("origin"), "newest.*", "row_id"),
    )


def fit_operating_states(
    plant_days: DataFrame,
    output: Output,
    n_components: int,
    eps: float,
    min_samples: int,
) -> None:
    """Run DBSCAN on historical plant readings, and save the ``model`` and the ``core_points`` with their ``eps``."""
    model = Model.fit(SENSOR, plant_days, n_components)
    core_points = dbscan(
        materialize(model.project(plant_days)), eps, min_samples
    ).filter("is_core")
    output.replace(
        "core_points",
        core_points.select(
            "id", "features", "cluster_no", lit(float(eps)).alias("eps")
        ),
    )
    model.save(output)


def classify_readings(
    lines: DataFrame, model_store: Output, output: Output
) -> DataFrame:
    """Assign delivered plant readings to the operating states saved in ``model_store``.

    Writes all valid readings with their PCA scores and ``cluster_no`` to ``readings``, those that match
    no state to ``unmatched``, and malformed lines to ``quarantine``.
    """
    model = Model.load(model_store)
    core_points = model_store.read("core_points")
    validated = validate_delivered_lines(lines, PLANT_FEED).materialized()
    output.replace("quarantine", validated.rejected())
    pca_scores = model.scores(vector(map(quoted, model.scaler.names)))
    points = materialize(
        validated.accepted().select("file_id", "line_no", pca_scores.alias("features"))
    )
    first_core = core_points.first()
    labelled_df = (
        match_to_cores(points, core_points, first_core.eps)
        if first_core
        else points.withColumn("cluster_no", lit(NOISE))
    )
    readings = output.replace("readings", labelled_df)
    output.replace("unmatched", readings.filter(col("cluster_no") == NOISE))
    return readings
