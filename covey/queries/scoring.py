"""Evaluation metrics for the input labelings: coverage, cluster sizes, SSE, silhouettes and agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lower, trim

from covey.functions.vectors import is_finite_vector
from covey.operators import metrics, silhouette
from covey.operators.columns import expand_feature_columns, make_numbered_names
from covey.operators.skew import join_lookup, add_row_number
from covey.plans.comparison import DATASET_SETTINGS
from covey.plans.datasets import ENGAGEMENT
from covey.plans.runs import export_members
from covey.queries import inputs
from covey.queries.inputs import (
    AXES,
    MEMBERS_SQL,
    POINT_DIM,
    USABLE_POINTS_SQL,
    repeat_sql,
)
from covey.sources.layouts import FEATURE_POINTS
from covey.sources.output import Output
from covey.sources.tables import load

_GROUP_KEYS = ["labeling"]
_FEATURE_COLUMNS = make_numbered_names("f", POINT_DIM)


def evaluate_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labeling's cluster count, noise ratio, SSE, exact mean silhouette and composite score."""
    return metrics.build_scorecard(
        silhouette.silhouette_samples(
            inputs.load_members(spark, data_dir), _GROUP_KEYS
        ),
        POINT_DIM,
        _GROUP_KEYS,
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each labeling covers exactly the valid points of the feature matrix before it is scored."""
    points_df = load(spark, data_dir, FEATURE_POINTS).withColumnRenamed(
        "point_id", "id"
    )
    return metrics.label_coverage(
        points_df,
        inputs.load_labels(spark, data_dir),
        is_finite_vector("features", POINT_DIM),
        _GROUP_KEYS,
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid point's features to all of its labels, including noise."""
    members_df = inputs.load_members(spark, data_dir).selectExpr(
        "labeling", "id AS point_id", "cluster_no", "features"
    )
    return expand_feature_columns(members_df, _FEATURE_COLUMNS)


def exclude_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input labels, excluding noise."""
    return metrics.exclude_noise(inputs.load_labels(spark, data_dir)).selectExpr(
        "labeling", "id AS point_id", "cluster_no"
    )


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clustered points with their features so that each cluster can be read independently."""
    return export_members(
        attach_labels(spark, data_dir),
        "labeling",
        Output.scratch(spark, "cluster-members"),
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid points per label in each labeling."""
    return metrics.cluster_sizes(inputs.load_members(spark, data_dir), _GROUP_KEYS)


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size, share of points and centroid."""
    centroids_df = metrics.centroids(
        inputs.load_members(spark, data_dir), POINT_DIM, _GROUP_KEYS
    )
    return expand_feature_columns(
        centroids_df, make_numbered_names("c", POINT_DIM), "centroid"
    )


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clustered point's squared distance to its centroid (its contribution to the labeling's SSE)."""
    distances_df = metrics.add_centroid_distance(
        metrics.exclude_noise(inputs.load_members(spark, data_dir)),
        POINT_DIM,
        _GROUP_KEYS,
    )
    return distances_df.selectExpr(
        "labeling", "id AS point_id", "cluster_no", "squared_distance"
    )


def cluster_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labeling's SSE and the cluster that contributes most to it, in a single pass."""
    return metrics.squared_error(
        inputs.load_members(spark, data_dir), POINT_DIM, _GROUP_KEYS
    )


def cluster_count_and_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labeling's cluster count, noise and min/max cluster sizes using only its labels."""
    return metrics.count_clusters(inputs.load_labels(spark, data_dir), _GROUP_KEYS)


def cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each labeling's clusters among the valid points."""
    return metrics.count_clusters(
        inputs.load_members(spark, data_dir), _GROUP_KEYS
    ).select("labeling", "n_clusters")


def noise_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and fraction of valid points marked as noise in each labeling."""
    return metrics.count_clusters(
        inputs.load_members(spark, data_dir), _GROUP_KEYS
    ).select("labeling", "n_noise", "noise_ratio")


def cluster_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five members nearest to and the five farthest from each cluster's centroid, for inspection."""
    return metrics.cluster_extremes(
        inputs.load_members(spark, data_dir), POINT_DIM, by=_GROUP_KEYS
    ).withColumnRenamed("id", "point_id")


def labeling_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Rand and adjusted Rand indices on shared points; both are invariant to cluster numbering."""
    return metrics.labeling_agreement(inputs.load_labels(spark, data_dir))


def silhouette_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette coefficient (-1 to 1) of each point in each labeling."""
    silhouettes_df = silhouette.silhouette_samples(
        inputs.load_members(spark, data_dir), _GROUP_KEYS
    )
    return silhouettes_df.selectExpr(
        "labeling", "id AS point_id", "cluster_no", "silhouette"
    )


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette of the labelled embeddings."""
    labelled_df = inputs.load_embeddings(spark, data_dir).filter(
        "cluster_no IS NOT NULL"
    )
    return silhouette.silhouette_score(silhouette.silhouette_samples(labelled_df))


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each post type's mean silhouette in the engagement feature space, in linear time."""
    points_df = inputs.reduced(spark, data_dir, ENGAGEMENT, ["status_type"])
    posts_df = points_df.select(
        "id", "features", lower(trim("status_type")).alias("post_type")
    ).filter("post_type != ''")
    type_lookup_df = add_row_number(
        posts_df.select("post_type").distinct(), [], ["post_type"], "cluster_no"
    )
    labelled_df = join_lookup(posts_df, type_lookup_df, ["post_type"])
    silhouettes_df = silhouette.estimate_silhouettes(
        labelled_df, DATASET_SETTINGS[ENGAGEMENT.name].pca_components
    )
    return silhouettes_df.groupBy("post_type").agg(
        count("*").alias("n_posts"), avg("silhouette").alias("mean_silhouette")
    )


def _silhouettes_sql(members_sql: str) -> str:
    return f"""
        WITH members AS MATERIALIZED ({members_sql}),
        scorable AS (
            SELECT labeling FROM members GROUP BY labeling
            HAVING count(DISTINCT cluster_no) BETWEEN 2 AND count(*) - 1),
        means AS (
            SELECT labeling, p.point_id, p.cluster_no, q.cluster_no AS other,
                avg(list_distance(p.features, q.features)) FILTER (p.point_id <> q.point_id) AS distance
            FROM members p JOIN members q USING (labeling) GROUP BY ALL),
        sides AS (
            SELECT labeling, point_id, cluster_no,
                min(distance) FILTER (other = cluster_no) AS a, min(distance) FILTER (other <> cluster_no) AS b
            FROM means GROUP BY ALL)
        SELECT labeling, point_id, cluster_no,
            CASE WHEN labeling IN (FROM scorable)
            THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS silhouette
        FROM sides
    """


SILHOUETTES_SQL = _silhouettes_sql(MEMBERS_SQL)

_LABELLED_VECTORS_SQL = """
    SELECT 'label' AS labeling, vec_id AS point_id, label AS cluster_no, embedding::DOUBLE[] AS features FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
"""
MEAN_SILHOUETTE_SQL = f"""
    SELECT count(*) AS n_rows, count(DISTINCT cluster_no) AS n_labels, avg(silhouette) AS csm
    FROM ({_silhouettes_sql(_LABELLED_VECTORS_SQL)})
"""

LABEL_COVERAGE_SQL = f"""
    WITH usable AS ({USABLE_POINTS_SQL})
    SELECT labeling, count(*) AS n_labels, count(usable.point_id) AS n_matched,
        count(feature_points.point_id) - n_matched AS n_unusable, n_labels - n_matched - n_unusable AS n_orphans,
        any_value(n_usable) - n_matched AS n_unlabelled, n_unusable + n_orphans + n_unlabelled = 0 AS aligned
    FROM point_labels LEFT JOIN feature_points USING (point_id) LEFT JOIN usable USING (point_id),
        (SELECT count(*) AS n_usable FROM usable)
    GROUP BY labeling
"""

LABELLED_POINTS_SQL = f"""
    SELECT labeling, point_id, cluster_no, {repeat_sql("features[{0} + 1] AS f{0}", range(POINT_DIM))} FROM ({MEMBERS_SQL})
"""
CLUSTERED_LABELS_SQL = (
    "SELECT labeling, point_id, cluster_no FROM point_labels WHERE cluster_no >= 0"
)
CLUSTER_MEMBERS_SQL = f"{LABELLED_POINTS_SQL} WHERE cluster_no >= 0"
CLUSTER_SIZES_SQL = f"SELECT labeling, cluster_no, count(*) AS n_points FROM ({MEMBERS_SQL}) GROUP BY ALL"

CENTROIDS_SQL = f"""
    SELECT labeling, cluster_no, count(*) AS n_points, count(*) / sum(count(*)) OVER (PARTITION BY labeling) AS share,
        {repeat_sql("avg(features[{0} + 1]) AS c{0}", range(POINT_DIM))}
    FROM ({MEMBERS_SQL}) GROUP BY labeling, cluster_no QUALIFY cluster_no >= 0
"""

CENTROID_DISTANCES_SQL = f"""
    SELECT labeling, point_id, cluster_no,
        {repeat_sql("pow(features[{0}] - avg(features[{0}]) OVER own, 2)", AXES, " + ")} AS squared_distance
    FROM ({MEMBERS_SQL}) WHERE cluster_no >= 0 WINDOW own AS (PARTITION BY labeling, cluster_no)
"""

SQUARED_ERROR_SQL = f"""
    WITH clusters AS (
        SELECT labeling, cluster_no, count(*) AS size, sum(squared_distance) AS total
        FROM ({CENTROID_DISTANCES_SQL}) GROUP BY ALL)
    SELECT labeling, coalesce(sum(size), 0)::BIGINT AS n_scored, coalesce(sum(total), 0) AS sse,
        first(cluster_no ORDER BY total DESC, cluster_no) AS worst_cluster, max(total) AS worst_sse
    FROM (SELECT DISTINCT labeling FROM ({MEMBERS_SQL})) LEFT JOIN clusters USING (labeling) GROUP BY labeling
"""

CLUSTERS_AND_NOISE_SQL = """
    SELECT labeling, sum(size)::BIGINT AS n_rows, count(*) FILTER (cluster_no <> -1) AS n_clusters,
        coalesce(sum(size) FILTER (cluster_no = -1), 0)::BIGINT AS n_noise, n_noise / n_rows AS noise_ratio,
        min(size) FILTER (cluster_no <> -1) AS smallest_size, max(size) FILTER (cluster_no <> -1) AS largest_size
    FROM (SELECT labeling, cluster_no, count(*) AS size FROM point_labels GROUP BY ALL) GROUP BY labeling
"""

CLUSTER_COUNT_SQL = f"""
    SELECT labeling, count(DISTINCT nullif(cluster_no, -1)) AS n_clusters FROM ({MEMBERS_SQL}) GROUP BY labeling
"""

NOISE_RATIO_SQL = f"""
    SELECT labeling, count(*) FILTER (cluster_no = -1) AS n_noise, n_noise / count(*) AS noise_ratio
    FROM ({MEMBERS_SQL}) GROUP BY labeling
"""

SCORECARD_SQL = f"""
    SELECT labeling, n_rows, n_clusters, noise_ratio, sse, csm,
        round((sse * n_clusters / 5) * exp(-csm) / nullif(abs(csm), 0) / (1 - noise_ratio), 5) AS rate
    FROM (SELECT labeling, count(*) AS n_rows, avg(silhouette) AS csm FROM ({SILHOUETTES_SQL}) GROUP BY labeling)
    JOIN ({CLUSTER_COUNT_SQL}) USING (labeling)
    JOIN ({NOISE_RATIO_SQL}) USING (labeling)
    JOIN ({SQUARED_ERROR_SQL}) USING (labeling)
"""

CLUSTER_EXTREMES_SQL = f"""
    SELECT labeling, cluster_no, side,
        row_number() OVER (PARTITION BY labeling, cluster_no, side ORDER BY direction * distance, point_id)::INT
            AS rank_no,
        point_id, distance
    FROM (SELECT *, round(sqrt(squared_distance), 9) AS distance FROM ({CENTROID_DISTANCES_SQL})),
        (VALUES ('typical', 1), ('outlying', -1)) AS sides(side, direction)
    QUALIFY rank_no <= 5
"""

AGREEMENT_SQL = """
    WITH shared AS (
        SELECT a.labeling AS labeling_a, b.labeling AS labeling_b,
            count(*) OVER (PARTITION BY a.labeling, b.labeling, a.cluster_no, b.cluster_no) - 1 AS mates_in_both,
            count(*) OVER (PARTITION BY a.labeling, b.labeling, a.cluster_no) - 1 AS mates_in_a,
            count(*) OVER (PARTITION BY a.labeling, b.labeling, b.cluster_no) - 1 AS mates_in_b
        FROM point_labels a JOIN point_labels b USING (point_id) WHERE a.labeling < b.labeling),
    pairs AS (
        SELECT labeling_a, labeling_b, count(*) AS n_shared, n_shared::HUGEINT * (n_shared - 1) AS total,
            sum(mates_in_both) AS in_both, sum(mates_in_a) AS in_a, sum(mates_in_b) AS in_b
        FROM shared GROUP BY labeling_a, labeling_b HAVING n_shared >= 2)
    SELECT labeling_a, labeling_b, n_shared, (total + 2 * in_both - in_a - in_b) / total AS rand_index,
        round(coalesce(2 * (in_both * total - in_a * in_b) / nullif((in_a + in_b) * total - 2 * in_a * in_b, 0), 1), 9)
            AS adjusted_rand
    FROM pairs
"""
