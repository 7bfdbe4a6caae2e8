import numpy as np
import pytest
from pyspark.sql.functions import col

from covey.operators import charts, metrics
from tests.support import make_points_df, collect_sorted_tuples

POINTS = np.array([[0, 0], [0, 1], [4, 0], [4, 1], [10, 0], [-6, 0]], dtype=float)


def test_non_noise_negative_labels_count_as_clusters_but_are_excluded_from_sse(spark):
    labelled_df = make_points_df(spark, POINTS + 1e9, cluster_no=[5, 5, 2, 2, -2, -2])
    assert collect_sorted_tuples(metrics.count_clusters(labelled_df)) == [
        (6, 3, 0, 0.0, 2, 2)
    ]
    assert collect_sorted_tuples(metrics.squared_error(labelled_df, 2)) == [
        (4, 1.0, 2, 0.5)
    ]


def test_agreement_is_invariant_to_relabelling(spark):
    labelings = {
        "a": [0, 0, 1, 1],
        "b": [7, 7, -1, -1],
        "c": [0, 1, 0, 1],
        "d": [0],
        "e": [1, 1],
        "f": [2, 2],
    }
    rows = [
        (name, point_id, label)
        for name, labels in labelings.items()
        for point_id, label in enumerate(labels)
    ]
    agreement_df = metrics.labeling_agreement(
        spark.createDataFrame(rows, "labeling string, id long, cluster_no int")
    )
    metrics_by_pair = {a + b: rest for a, b, *rest in agreement_df.collect()}
    assert (metrics_by_pair["ab"], metrics_by_pair["ac"], metrics_by_pair["ef"]) == (
        [4, 1, 1],
        [4, 1 / 3, -0.5],
        [2, 1, 1],
    )
    assert "ad" not in metrics_by_pair


def test_cluster_extremes_and_label_coverage_match_known_values(spark):
    points_df = make_points_df(
        spark, [[0.0], [1.0], [5.0], [9.0]], cluster_no=[0, 0, 0, -1]
    )
    assert collect_sorted_tuples(metrics.cluster_extremes(points_df, 1, n=1)) == [
        (0, "outlying", 1, -14, 3.0),
        (0, "typical", 1, -17, 1.0),
    ]
    labels_df = spark.createDataFrame([(-20,), (-11,), (77,)], "id bigint")
    coverage_df = metrics.label_coverage(points_df, labels_df, col("features")[0] < 9)
    assert collect_sorted_tuples(
        coverage_df, "n_labels", "n_matched", "n_unusable", "n_orphans", "n_unlabelled"
    ) == [(3, 1, 1, 1, 2)]


def test_neighbour_recall_drops_when_embedding_swaps_two_points(spark):
    x_by_view = {"true": [0, 1, 10, 11, 20, 21], "swapped": [0, 1, 10, 20, 11, 21]}
    rows = [
        (view, n, [float(x_by_view["true"][n])], float(x), 0.0)
        for view, xs in x_by_view.items()
        for n, x in enumerate(xs)
    ]
    embedding_df = spark.createDataFrame(
        rows, "view string, id bigint, features array<double>, x double, y double"
    )
    assert collect_sorted_tuples(
        charts.neighbour_recall(embedding_df, 1, "view", k=1)
    ) == [("swapped", 6, 2, 1 / 3), ("true", 6, 6, 1.0)]


def test_cluster_map_cells_match_known_values(spark):
    labelled_df = make_points_df(
        spark,
        [[0.0, 0.1], [0.1, 0.0], [0.12, 0.12], [-0.01, 0.125]],
        cluster_no=[0, 0, -1, 0],
    )
    cells = collect_sorted_tuples(
        charts.cluster_map_cells(labelled_df),
        "cell_x",
        "cell_y",
        "cluster_no",
        "n_points",
        "share",
    )
    assert cells == [(-1, 1, 0, 1, 1.0), (0, 0, -1, 1, 1 / 3), (0, 0, 0, 2, 2 / 3)]
