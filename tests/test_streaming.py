"""Tests for streaming jobs with out-of-order micro-batches (newest rows first), restarts and batch replay."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from covey.plans.datasets import ENGAGEMENT, SENSOR
from covey.plans.model import Model
from covey.queries import inputs, streams
from covey.queries.loading import PLANT_LINES_SQL
from covey.sources import layouts
from covey.sources.output import Output
from covey.sources.tables import load, read_stream, table_path
from covey.streaming import models, tables
from tests import brute
from tests.support import collect_column, collect_sorted_tuples, make_table_df
from tests.tables import assert_tables_equal, run_sql


@pytest.fixture
def arrive(spark, data_dir, tmp_path):
    """Provide a helper that writes the given thirds of a table as Parquet files and streams all files written so far."""

    def stream_chunks(layout, chunk_ids):
        table = pq.read_table(table_path(data_dir, layout))
        input_dir = Path(tmp_path, "arrivals")
        input_dir.mkdir(exist_ok=True)
        for chunk_id in chunk_ids:
            pq.write_table(
                table.take(np.array_split(np.arange(len(table)), 3)[chunk_id % 3]),
                input_dir / f"{chunk_id}.parquet",
            )
        return read_stream(spark, str(input_dir), layout, files_per_batch=1)

    return stream_chunks


@pytest.fixture
def run_with_a_stop(arrive, monkeypatch):
    """Provide a helper that fails a job after the first write of its second batch, then restarts it with more files."""

    def run_with_restart(layout, start_query, late_chunk_ids=(0,)):
        original_write = Output._write

        def write_then_fail(self, name, rows, batch, **options):
            original_write(self, name, rows, batch, **options)
            if batch == 1:
                raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(Output, "_write", write_then_fail)
            start_query(arrive(layout, [2, 1])).awaitTermination()
        start_query(arrive(layout, late_chunk_ids)).awaitTermination()

    return run_with_restart


def test_late_redelivered_plant_lines_are_deduplicated(
    run_with_a_stop, output, data_dir
):
    run_with_a_stop(
        layouts.DELIVERY_LINES,
        lambda df: tables.load_plant_deliveries(df, output),
        late_chunk_ids=(0, 4, 5),
    )
    assert_tables_equal(
        tables.sensor_gaps(output).toArrow(), run_sql(data_dir, streams.SENSOR_GAPS_SQL)
    )
    assert_tables_equal(
        output.read("readings").drop("received_at").toArrow(),
        run_sql(data_dir, PLANT_LINES_SQL),
    )
    non_blank_lines = run_sql(
        data_dir,
        "SELECT DISTINCT * FROM delivery_lines WHERE feed = 'plant' AND trim(line_text) <> ''",
    )
    assert (
        output.read("readings").count() + output.read("quarantine").count()
        == non_blank_lines.num_rows
    )


def test_seller_statistics(run_with_a_stop, output, data_dir):
    run_with_a_stop(
        layouts.SELLER_POSTS, lambda df: tables.track_seller_statistics(df, output)
    )
    assert_tables_equal(
        tables.seller_statistics(output).toArrow(),
        run_sql(data_dir, streams.SELLER_STATISTICS_SQL),
    )


def test_late_older_record_does_not_overwrite_newer_record(
    run_with_a_stop, output, data_dir
):
    run_with_a_stop(layouts.RUN_LOG, lambda df: tables.track_run_results(df, output))
    assert_tables_equal(
        tables.run_results(output).toArrow(), run_sql(data_dir, streams.RUN_RESULTS_SQL)
    )


def test_variance_curve_matches_batch_fit_as_bounds_and_means_change(
    run_with_a_stop, spark, output, data_dir
):
    run_with_a_stop(SENSOR.layout, lambda df: models.track_variance(SENSOR, df, output))
    expected = Model.fit(SENSOR, load(spark, data_dir, SENSOR.layout)).components
    _, n_rows, ratios = zip(
        *collect_sorted_tuples(
            models.variance_curve(output), "component", "n_rows", "ratio"
        )
    )
    assert set(n_rows) == {expected.n_rows} and ratios == pytest.approx(
        expected.ratios, abs=1e-11
    )


def test_centroid_drift(run_with_a_stop, spark, output, data_dir):
    centroids = inputs.centres(spark, data_dir)
    run_with_a_stop(
        layouts.FEATURE_POINTS,
        lambda df: models.monitor_drift(
            inputs.filter_usable_points(df), centroids, 5, output
        ),
    )
    assert_tables_equal(
        models.read_centroid_drift(output).drop("offset").toArrow(),
        run_sql(data_dir, streams.CENTRE_DRIFT_SQL),
    )


def test_streaming_kmeans_fits_centroids_in_one_pass(
    run_with_a_stop, spark, output, data_dir
):
    run_with_a_stop(
        layouts.FEATURE_POINTS,
        lambda df: models.fit_streaming_centroids(
            inputs.filter_usable_points(df), 5, 3, output
        ),
    )
    points = collect_column(inputs.points(spark, data_dir), "features")
    cluster_ids, n_points, cluster_sizes, centroids = zip(
        *collect_sorted_tuples(models.read_fitted_centroids(output))
    )
    assert cluster_ids == (0, 1, 2) and list(centroids) == sorted(centroids)
    assert set(n_points) == {sum(cluster_sizes)} == {len(points)}
    assert brute.squared_distances(points, np.array(centroids)).min(
        axis=1
    ).sum() <= 1.1 * brute.best_kmeans_sse(points, 3)


def test_identical_points_produce_single_centroid(spark, output):
    for features in ([0.1] * 5, None, [0.1] * 5):
        batch_df = make_table_df(
            spark,
            layouts.FEATURE_POINTS,
            [{"point_id": n, "features": features} for n in range(7)],
        )
        batch_df.coalesce(1).write.mode("append").parquet(output.location("input"))
    points_df = inputs.filter_usable_points(
        read_stream(spark, output.location("input"), layouts.FEATURE_POINTS, 1)
    )
    models.fit_streaming_centroids(points_df, 5, 3, output).awaitTermination()
    assert collect_sorted_tuples(models.read_fitted_centroids(output)) == [
        (0, 14, 14, [0.1] * 5)
    ]


def test_posts_are_scored_or_rejected_exactly_once_across_restarts(
    arrive, spark, output, data_dir
):
    posts_df = load(spark, data_dir, ENGAGEMENT.layout)
    model = Model.fit(ENGAGEMENT, posts_df, 3)
    model = model.with_centres(model.project(posts_df), 3)
    model.save(output)
    for chunk_ids in ([2, 1], [0], []):
        for query in models.score_rows(
            arrive(ENGAGEMENT.layout, chunk_ids), output, output
        ):
            query.awaitTermination()
    assert collect_sorted_tuples(
        models.read_scored_rows(output)
    ) == collect_sorted_tuples(model.label(posts_df))
    assert collect_sorted_tuples(
        spark.read.parquet(output.location("rejected"))
    ) == collect_sorted_tuples(ENGAGEMENT.rejected(posts_df))


def test_jobs_sharing_output_store_track_offsets_independently(spark, data_dir, output):
    jobs = [
        (
            layouts.RUN_LOG,
            tables.track_run_results,
            tables.run_results,
            streams.RUN_RESULTS_SQL,
        ),
        (
            layouts.SELLER_POSTS,
            tables.track_seller_statistics,
            tables.seller_statistics,
            streams.SELLER_STATISTICS_SQL,
        ),
    ]
    for layout, start_query, read_result, sql in jobs:
        start_query(
            read_stream(spark, table_path(data_dir, layout), layout), output
        ).awaitTermination()
        assert_tables_equal(read_result(output).toArrow(), run_sql(data_dir, sql))


def test_stream_kmeans_processes_all_table_files(spark, data_dir, tmp_path):
    load(spark, data_dir, layouts.FEATURE_POINTS).repartition(3).write.parquet(
        str(tmp_path / "feature_points.parquet")
    )
    points = collect_column(inputs.points(spark, data_dir), "features")
    result = np.array(
        collect_sorted_tuples(streams.stream_kmeans(spark, str(tmp_path)))
    )
    assert result[:, 0].tolist() == [0, 1, 2] and set(result[:, 1]) == {
        result[:, 2].sum()
    } == {len(points)}
    assert brute.squared_distances(points, result[:, 3:]).min(
        axis=1
    ).sum() <= 1.1 * brute.best_kmeans_sse(points, 3)
