"""Build the data for clustering diagnostic charts, independent of any plotting library."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    col,
    count,
    floor,
    lit,
    size,
    when,
)

from covey import NOISE
from covey.operators.columns import expand_feature_columns
from covey.operators.metrics import cluster_sizes, exclude_noise
from covey.operators.neighbours import neighbour_lists
from covey.operators.skew import join_lookup, add_row_number, add_running_total
from covey.runtime import run_concurrently, materialize

# Vertical padding before and between the clusters of a silhouette chart.
BAND_GAP = 10


def silhouette_bands(
    labelled_df: DataFrame, group_cols: Sequence[str] = (), gap: int = BAND_GAP
) -> DataFrame:
    """Compute each cluster's range (``y_lower`` to ``y_upper``) and midpoint in the silhouette chart."""
    sizes_df = cluster_sizes(exclude_noise(labelled_df), group_cols)
    cumulative_df = add_running_total(
        sizes_df, group_cols, ["cluster_no"], col("n_points") + gap, "taken"
    )
    return cumulative_df.selectExpr(
        *group_cols,
        "cluster_no",
        "n_points",
        f"taken + {gap} AS y_lower",
        f"taken + {gap} + n_points AS y_upper",
        f"taken + {gap} + n_points / 2 AS y_middle",
    )


def silhouette_profile(
    scored_df: DataFrame, group_cols: Sequence[str] = (), gap: int = BAND_GAP
) -> DataFrame:
    """Compute each clustered point's ``y_position`` in the silhouette chart, by cluster and then ascending score."""
    keys = [*group_cols, "cluster_no"]
    valid_df = materialize(
        exclude_noise(scored_df)
        .filter("silhouette IS NOT NULL")
        .select(*keys, "id", "silhouette")
    )
    ranked_df = add_row_number(valid_df, keys, ["silhouette", "id"], "place")
    joined_df = join_lookup(
        ranked_df,
        silhouette_bands(valid_df, group_cols, gap).select(*keys, "y_lower"),
        keys,
    )
    return joined_df.selectExpr(
        *group_cols, "y_lower + place AS y_position", "cluster_no", "id", "silhouette"
    )


def cluster_map(labelled_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return points and centroids (``kind``) in the first two dimensions. Negative labels have no centroid."""
    points_df = _with_xy_columns(labelled_df).select(
        *group_cols, lit("point").alias("kind"), "cluster_no", "id", "x", "y"
    )
    centroids_df = (
        exclude_noise(points_df)
        .groupBy(*group_cols, "cluster_no")
        .agg(avg("x").alias("x"), avg("y").alias("y"))
    )
    return points_df.unionByName(
        centroids_df.withColumn("kind", lit("centroid")), allowMissingColumns=True
    )


def cluster_map_cells(
    labelled_df: DataFrame, group_cols: Sequence[str] = (), cells_per_unit: int = 8
) -> DataFrame:
    """Bin points into a square grid and return each cluster's count and ``share`` per cell."""
    cell_cols = [
        floor(col(axis) * cells_per_unit).alias(f"cell_{axis}") for axis in "xy"
    ]
    counts_df = (
        _with_xy_columns(labelled_df)
        .groupBy(*group_cols, "cluster_no", *cell_cols)
        .agg(count("*").alias("n_points"))
    )
    cell_total = F.sum("n_points").over(
        Window.partitionBy(*group_cols, "cell_x", "cell_y")
    )
    return counts_df.withColumn("share", col("n_points") / cell_total)


def point_roles(labelled_df: DataFrame) -> DataFrame:
    """Add ``point_role`` (noise, core or border) and ``x`` and ``y`` coordinates to density clustering results."""
    role = (
        when(col("cluster_no") == NOISE, "noise")
        .when(col("is_core"), "core")
        .otherwise("border")
    )
    return _with_xy_columns(labelled_df).withColumn("point_role", role)


def comparison_grid(views_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join 2-D projections to cluster labels on ``id``, giving one panel per projection and clustering."""
    return views_df.join(labels_df, "id")


def attach_embedding(
    df: DataFrame, embedding_df: DataFrame, join_key: str = "id"
) -> DataFrame:
    """Add embedding coordinates to their source rows with a full outer join on ``join_key``."""
    return df.join(embedding_df.withColumnRenamed("id", join_key), join_key, "full")


def neighbour_recall(
    embedding_df: DataFrame, dim: int, view_col: str, k: int = 10
) -> DataFrame:
    """Measure, per view, how many ``k``-nearest neighbours in ``features`` space are preserved in ``(x, y)`` space.

    ``n_kept`` and ``recall`` are null for a view with at most ``k`` points.
    """
    views_df = add_row_number(
        embedding_df.select(view_col).distinct(), [], [view_col], "view_no"
    )
    indexed_df = materialize(join_lookup(embedding_df, views_df, [view_col]))

    def find_neighbour_ids(space: tuple[str, int, str]) -> DataFrame:
        features_expr, space_dim, output_col = space
        points_df = indexed_df.selectExpr(
            view_col, "view_no", "id", f"{features_expr} AS features"
        )
        return neighbour_lists(points_df, space_dim, k, "view_no").selectExpr(
            view_col, "id", f"neighbours.neighbour_id AS {output_col}"
        )

    spaces = [("features", dim, "true_ids"), ("array(x, y)", 2, "view_ids")]
    true_neighbours_df, view_neighbours_df = run_concurrently(
        embedding_df.sparkSession, find_neighbour_ids, spaces
    )
    n_preserved = when(
        count("*") > k, F.sum(size(array_intersect("true_ids", "view_ids")))
    )
    return (
        true_neighbours_df.join(view_neighbours_df, [view_col, "id"])
        .groupBy(view_col)
        .agg(
            count("*").alias("n_points"),
            n_preserved.alias("n_kept"),
            (n_preserved / (k * count("*"))).alias("recall"),
        )
    )


def _with_xy_columns(labelled_df: DataFrame) -> DataFrame:
    return expand_feature_columns(labelled_df, ["x", "y"])
