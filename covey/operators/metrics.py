"""Clustering metrics: sizes, centroids, squared error, scorecards and agreement between labelings.

The ``by`` columns identify a labeling, so that many can be evaluated in one job. Two conventions apply
throughout: centroids and squared error exclude all negative labels, while cluster counts and noise
ratios treat only ``NOISE`` as noise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sqrt,
    struct,
    when,
)

from covey import NOISE
from covey.functions.scores import clustering_rate
from covey.functions.vectors import mean_vector, squared_distance, total_variance
from covey.operators.skew import join_lookup, top_n_per_group
from covey.runtime import materialize

# Round distances and agreement indices to this many decimals so that floating-point error does not break ties.
_DECIMALS = 9


def attach_labels(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join points to labels on ``id``, giving one row per labelled point and labeling."""
    return points.join(
        labels.withColumn("cluster_no", col("cluster_no").cast("int")), "id"
    )


def exclude_noise(labelled: DataFrame) -> DataFrame:
    """Filter out rows with a negative label."""
    return labelled.filter(col("cluster_no") >= 0)


def filter_cluster_members(labelled: DataFrame, cluster_no: int) -> DataFrame:
    """Return the rows assigned to ``cluster_no``."""
    return labelled.filter(col("cluster_no") == cluster_no)


def cluster_sizes(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows per label as ``n_points``."""
    return labelled.groupBy(*by, "cluster_no").agg(count("*").alias("n_points"))


def count_clusters(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return row, cluster and noise counts and the smallest and largest cluster size per labeling."""
    cluster_size = when(col("cluster_no") != NOISE, col("n_points"))
    return (
        cluster_sizes(labelled, by)
        .groupBy(*by)
        .agg(
            *_count_aggs(),
            F.min(cluster_size).alias("smallest_size"),
            F.max(cluster_size).alias("largest_size"),
        )
    )


def centroids(labelled: DataFrame, dim: int, by: Sequence[str] = ()) -> DataFrame:
    """Return each cluster's ``n_points``, ``share`` of the labeling (noise included) and ``centroid``."""
    aggs = count("*").alias("n_points"), mean_vector("features", dim).alias("centroid")
    clusters = materialize(labelled.groupBy(*by, "cluster_no").agg(*aggs))
    totals = clusters.groupBy(*by).agg(F.sum("n_points").alias("n_rows"))
    return join_lookup(exclude_noise(clusters), totals, by).selectExpr(
        *by, "cluster_no", "n_points", "n_points / n_rows AS share", "centroid"
    )


def add_centroid_distance(
    labelled: DataFrame, dim: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add each point's ``squared_distance`` to the mean of its cluster."""
    keys = [*by, "cluster_no"]
    means = labelled.groupBy(*keys).agg(mean_vector("features", dim).alias("centroid"))
    joined = join_lookup(labelled, means, keys, width=dim)
    return joined.withColumn(
        "squared_distance", squared_distance("features", "centroid", dim)
    ).drop("centroid")


def squared_error(labelled: DataFrame, dim: int, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_scored``, the within-cluster ``sse`` and the cluster with the largest error per labeling."""
    is_scored = col("cluster_no") >= 0
    worst = F.max(
        when(is_scored, struct("error", (-col("cluster_no")).alias("negated_no")))
    )
    return (
        labelled.groupBy(*by, "cluster_no")
        .agg(*_size_and_error_aggs(dim))
        .groupBy(*by)
        .agg(
            F.sum(when(is_scored, col("n_points")).otherwise(0)).alias("n_scored"),
            _sse_agg(),
            (-worst["negated_no"]).alias("worst_cluster"),
            worst["error"].alias("worst_sse"),
        )
    )


def build_scorecard(scored: DataFrame, dim: int, by: Sequence[str] = ()) -> DataFrame:
    """Return counts, ``sse``, mean silhouette ``csm`` and ``rate`` per labeling. Requires a ``silhouette`` column."""
    return (
        scored.groupBy(*by, "cluster_no")
        .agg(*_size_and_error_aggs(dim), F.sum("silhouette").alias("silhouette_sum"))
        .groupBy(*by)
        .agg(
            *_count_aggs(),
            _sse_agg(),
            (F.sum("silhouette_sum") / F.sum("n_points")).alias("csm"),
        )
        .drop("n_noise")
        .withColumn("rate", clustering_rate(dimension=lit(dim)))
    )


def cluster_extremes(
    labelled: DataFrame, dim: int, n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return each cluster's ``n`` members nearest its centroid (``side`` 'typical') and farthest ('outlying')."""
    members = add_centroid_distance(exclude_noise(labelled), dim, by).select(
        *by,
        "cluster_no",
        explode(lit(["typical", "outlying"])).alias("side"),
        "id",
        F.round(sqrt("squared_distance"), _DECIMALS).alias("distance"),
    )
    sort_key = when(col("side") == "typical", col("distance")).otherwise(
        -col("distance")
    )
    ranked = top_n_per_group(members, [*by, "cluster_no", "side"], [sort_key, "id"], n)
    return ranked.select(*by, "cluster_no", "side", "rank_no", "id", "distance")


def label_coverage(
    points: DataFrame, labels: DataFrame, is_usable: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count labels of usable points, labels of unusable points, orphan labels and unlabelled points per labeling."""
    flagged = points.select("id", is_usable.alias("usable"))
    counts = (
        labels.join(flagged, "id", "left")
        .groupBy(*by)
        .agg(
            count("*").alias("n_labels"),
            count_if("usable").alias("n_matched"),
            count_if(~col("usable")).alias("n_unusable"),
            count_if(isnull("usable")).alias("n_orphans"),
        )
    )
    n_usable = points.select(count_if(is_usable)).scalar()
    return counts.withColumn("n_unlabelled", n_usable - col("n_matched")).withColumn(
        "aligned", expr("n_unusable + n_orphans + n_unlabelled = 0")
    )


def labeling_agreement(labels: DataFrame, labeling: str = "labeling") -> DataFrame:
    """Compute the Rand and adjusted Rand index (Hubert and Arabie, 1985) per pair of labelings, on shared points.

    Point pairs are counted from the contingency table, using decimals to avoid overflow.
    """
    pair_keys = ["labeling_a", "labeling_b"]
    left, right = (
        labels.selectExpr("id", f"{labeling} AS labeling_{s}", f"cluster_no AS no_{s}")
        for s in "ab"
    )
    contingency = (
        left.join(right, "id")
        .filter("labeling_a < labeling_b")
        .groupBy(*pair_keys, "no_a", "no_b")
        .count()
    )
    grouping_sets = [
        [*pair_keys, *label_cols]
        for label_cols in (["no_a", "no_b"], ["no_a"], ["no_b"], [])
    ]
    sizes = contingency.groupingSets(grouping_sets, *pair_keys, "no_a", "no_b").agg(
        F.sum("count").alias("size")
    )

    def count_pairs(condition: str, name: str) -> Column:
        return expr(
            f"sum(cast(size AS decimal(18, 0)) * (size - 1)) FILTER (WHERE {condition}) AS {name}"
        )

    pair_counts = sizes.groupBy(*pair_keys).agg(
        F.max("size").alias("n_shared"),
        count_pairs("no_a IS NOT NULL AND no_b IS NOT NULL", "in_both"),
        count_pairs("no_a IS NOT NULL AND no_b IS NULL", "in_a"),
        count_pairs("no_a IS NULL AND no_b IS NOT NULL", "in_b"),
        count_pairs("no_a IS NULL AND no_b IS NULL", "in_all"),
    )
    pair_confusion = pair_counts.filter("n_shared >= 2").selectExpr(
        *pair_keys,
        "n_shared",
        "double(in_both) AS joined",
        "double(in_a - in_both) AS only_a",
        "double(in_b - in_both) AS only_b",
        "double(in_all - in_a - in_b + in_both) AS apart",
    )
    adjusted_rand_sql = (
        "try_divide(2 * (joined * apart - only_a * only_b),"
        " (joined + only_a) * (only_a + apart) + (joined + only_b) * (only_b + apart))"
    )
    return pair_confusion.selectExpr(
        *pair_keys,
        "n_shared",
        "(joined + apart) / (joined + apart + only_a + only_b) AS rand_index",
        f"round(coalesce({adjusted_rand_sql}, 1D), {_DECIMALS}) AS adjusted_rand",
    )


def _size_and_error_aggs(dim: int) -> list[Column]:
    return [
        count("*").alias("n_points"),
        (count("*") * total_variance("features", dim)).alias("error"),
    ]


def _sse_agg() -> Column:
    return F.sum(when(col("cluster_no") >= 0, col("error")).otherwise(0.0)).alias("sse")


def _count_aggs() -> list[Column]:
    n_noise = F.sum(when(col("cluster_no") == NOISE, col("n_points")).otherwise(0))
    return [
        F.sum("n_points").alias("n_rows"),
        count_if(col("cluster_no") != NOISE).alias("n_clusters"),
        n_noise.alias("n_noise"),
        (n_noise / F.sum("n_points")).alias("noise_ratio"),
    ]
