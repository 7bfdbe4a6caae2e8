import numpy as np
import pytest

from covey import limits
from covey.operators.components import connected_components
from tests import brute
from tests.support import collect_column

LINE = np.array([[0], [1], [2], [4], [8], [12], [14], [15], [16], [30]], dtype=float)


def assert_matches_brute_force(labelled_df, points, eps, min_samples):
    labels, is_core = brute.dbscan(points, eps, min_samples)
    assert collect_column(labelled_df, "is_core").tolist() == is_core.tolist()
    assert collect_column(labelled_df, "cluster_no").tolist() == labels.tolist()


def test_connected_components_above_task_edge_limit(spark, configured):
    path_edges = [(0, node, node + 1) for node in range(100, 160)]
    star_edges = [(0, 900, leaf) for leaf in range(300, 380)]
    edges_df = spark.createDataFrame(
        [*path_edges, *star_edges, (1, 100, 900), (1, 5, 5)],
        "group_id long, left_id long, right_id long",
    )
    with configured({limits.TASK_EDGES: 20}):
        actual = {
            (group, node): component
            for group, node, component in connected_components(edges_df).collect()
        }
    assert actual == {
        **{(0, node): 100 for node in range(100, 161)},
        **{(0, node): 300 for node in [*range(300, 380), 900]},
        (1, 100): 100,
        (1, 900): 100,
    }
