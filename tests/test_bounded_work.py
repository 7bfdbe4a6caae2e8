"""Check that per-task work and memory stay bounded as the input grows. All points are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from covey.functions import matrices
from covey.operators import blocks, tiles
from covey.operators.charts import silhouette_profile
from covey.operators.kmeans import lloyd_steps
from covey.operators.skew import add_row_number
from tests import brute
from tests.support import make_points_df, make_lattice_points


def make_block(**columns):
    def to_column(values):
        if values.ndim == 1:
            return values
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
        )

    return blocks.Block(
        pa.table({name: to_column(values) for name, values in columns.items()})
    )


def record_calls(monkeypatch, target, name):
    """Patch a function with a spy and return a list that records (args, result) for each call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append((args, original(*args, **kwargs)))
        return calls[-1][1]

    monkeypatch.setattr(target, name, spy)
    return calls


def measure_peak_memory_mb(batches):
    """Return the peak traced memory in MB while consuming a kernel's output batches."""
    tracemalloc.start()
    try:
        assert sum(1 for _ in batches)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_large_kernel_output_is_not_copied():
    batches = [{"value": np.zeros(1 << 20)} for _ in range(3)]
    allocated_before = pa.total_allocated_bytes()
    table = blocks._to_table(batches, pa.schema([("value", pa.float64())]), {})
    assert table.num_rows == 3 << 20
    assert pa.total_allocated_bytes() - allocated_before < table.nbytes / 10


def test_skewed_tile_is_split_across_tasks(spark, tiny_tasks):
    probes_df = spark.range(2400).selectExpr("0L AS group_id", "0 AS tile", "id")

    def count_probes(probes, _):
        yield {"task": TaskContext.get().partitionId(), "n": len(probes)}

    counts_df = tiles.cogroup_tiles(
        probes_df, probes_df.filter("id < 5"), count_probes, "task int, n int", 2400, 1
    )
    rows_per_task = [total for _, total in counts_df.groupBy("task").sum("n").collect()]
    assert sum(rows_per_task) == 2400
    assert max(rows_per_task) <= 600


def test_lloyd_steps_collects_one_row_for_many_high_dimensional_fits(
    spark, monkeypatch
):
    points = np.random.default_rng(0).normal(size=(600, 60))
    points_df = make_points_df(spark, points, partitions=6)
    centroid_sets = np.split(points[:200], 20)
    to_arrow_calls = record_calls(monkeypatch, type(points_df), "toArrow")
    for centroids, step in zip(centroid_sets, lloyd_steps(points_df, centroid_sets)):
        assert step.centres.inertia == pytest.approx(
            brute.squared_distances(points, centroids).min(axis=1).sum()
        )
    assert [table.num_rows for _, table in to_arrow_calls] == [1]


def test_silhouette_profile_evaluates_input_once(spark, tiny_tasks):
    values = np.random.default_rng(0).random((200, 1)).round(1)
    rows_read = spark.sparkContext.accumulator(0)

    def score_block(block):
        rows_read.add(len(block))
        yield {**block.pick("id", "cluster_no"), "silhouette": block["features"][:, 0]}

    points_df = make_points_df(spark, values, cluster_no=np.arange(200) // 150)
    profile_df = silhouette_profile(
        blocks.map_blocks(
            points_df, score_block, "id bigint, cluster_no int, silhouette double"
        )
    )
    expected = zip(
        [*range(10, 160), *range(170, 220)],
        [*sorted(values[:150, 0]), *sorted(values[150:, 0])],
    )
    assert sorted(
        map(tuple, profile_df.select("y_position", "silhouette").collect())
    ) == list(expected)
    assert rows_read.value == 200


def test_add_row_number_avoids_window_over_input_rows(spark, tiny_tasks):
    ranked_df = add_row_number(
        spark.range(500).selectExpr("id % 3 AS key", "-id AS id"),
        ["key"],
        ["id"],
        "place",
    )
    assert sorted(map(tuple, ranked_df.collect())) == sorted(
        (i % 3, -i, (499 - i) // 3) for i in range(500)
    )
    assert (
        "logical.Window" not in ranked_df._jdf.queryExecution().optimizedPlan().toJSON()
    )


def test_nearest_row_skips_shortlist_for_few_centroids(monkeypatch):
    points = make_lattice_points(500, 3, 4)
    sq_distances = brute.squared_distances(points, points[:5])
    shortlist_calls = record_calls(monkeypatch, matrices, "shortlist")
    nearest_indices, min_sq_distances = matrices.nearest_row(points, points[:5])
    assert (nearest_indices == sq_distances.argmin(axis=1)).all() and (
        min_sq_distances == sq_distances.min(axis=1)
    ).all()
    assert not shortlist_calls


def test_distance_sums_rescans_only_rows_with_small_distances(monkeypatch):
    left, right = np.random.default_rng(0).normal(size=(2, 1000, 3))
    left[::20] = right[::20]
    expected = np.sqrt(brute.squared_distances(left, right)).sum(axis=1)
    flatnonzero_calls = record_calls(monkeypatch, np, "flatnonzero")
    assert matrices.distance_sums(left, right, np.ones(1000)) == pytest.approx(
        expected, rel=1e-13
    )
    assert sum(mask.size for (mask,), _ in flatnonzero_calls) < 1000 * 1000 / 10
