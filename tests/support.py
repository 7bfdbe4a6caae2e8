"""Small synthetic point datasets and helpers for converting them to and from Spark DataFrames."""

import numpy as np

from covey import limits
from covey.operators.blocks import create_local_dataframe
from covey.runtime import materialize
from tests import brute

TINY_LIMITS = {
    limits.TASK_ROWS: 60,
    limits.MIN_TASK_ROWS: 30,
    limits.PANEL_CLUSTERS: 40,
}


def make_point_ids(points):
    """Return increasing, non-contiguous IDs, starting from a negative value."""
    return 3 * np.arange(len(points)) - 20


def make_points_df(spark, points, partitions=3, **columns):
    """Create a DataFrame of points with optional extra integer columns."""
    points = np.asarray(points, dtype=float)
    extra_ddl = "".join(
        f", {name} {'int' if name == 'cluster_no' else 'bigint'}" for name in columns
    )
    data = {
        "id": make_point_ids(points),
        "features": points,
        **{name: np.asarray(v) for name, v in columns.items()},
    }
    return materialize(
        create_local_dataframe(
            spark, data, f"id bigint, features array<double>{extra_ddl}"
        ).repartition(partitions)
    )


def make_table_df(spark, schema, rows):
    """Create a DataFrame with the given schema from dicts, filling missing columns with null."""
    return create_local_dataframe(
        spark,
        {name: [row.get(name) for row in rows] for name in schema.columns},
        schema.ddl,
    )


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def collect_column(df, column):
    """Collect a column as a NumPy array ordered by ID, converting nulls to NaN."""
    values = [
        row[column]
        for row in sorted(df.select("id", column).collect(), key=lambda row: row["id"])
    ]
    return np.array([np.nan if value is None else value for value in values])


def make_edge_case_points(n, dim, seed=0):
    """Generate blobs of varying density with outliers, duplicate pairs and one point repeated in a third of the rows."""
    rng = np.random.default_rng(seed)
    blob_ids = rng.integers(4, size=n)
    points = (
        rng.uniform(-2, 2, (4, dim))[blob_ids]
        + rng.normal(size=(n, dim)) * np.array([0.03, 0.1, 0.2, 0.3])[blob_ids, None]
    )
    points[: n // 15] = rng.uniform(-4, 4, (n // 15, dim))
    points[-(n // 3) :] = points[-1]
    points[n // 4 : n // 4 + 5] = points[n // 2 : n // 2 + 5]
    return rng.permutation(points)


def make_lattice_points(n, dim, grid_size, seed=0):
    """Sample points from an integer lattice so that most pairwise distances are tied."""
    return np.random.default_rng(seed).integers(grid_size, size=(n, dim)).astype(float)


def assert_near_optimal_kmeans(points, labels, k, numbered_by_first_row=True):
    """Assert convergence to min(k, distinct points) clusters, with SSE within 5% of the best of ten k-means++ runs."""
    cluster_ids, first_indices = np.unique(labels, return_index=True)
    assert cluster_ids.tolist() == list(range(min(k, len(np.unique(points, axis=0)))))
    assert not numbered_by_first_row or (np.diff(first_indices) > 0).all()
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    assert (
        np.mean(brute.squared_distances(points, centroids).argmin(axis=1) == labels)
        >= 0.99
    )
    assert brute.sse(points, labels) <= 1.05 * brute.best_kmeans_sse(points, k) + 1e-12
