"""Tests for job outputs, configuration, and rerun behaviour."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from covey import cli, limits
from covey.plans import deliveries, runs, segments, trees, weekly_sales
from covey.plans.comparison import compare_algorithms
from covey.plans.datasets import SENSOR
from covey.queries import inputs
from covey.sources import layouts
from covey.sources.layouts import PLANT_MEASURES, PRODUCTS_FEED, WEEKS
from covey.sources.tables import load
from tests import brute
from tests.support import (
    make_edge_case_points,
    collect_column,
    make_points_df,
    collect_sorted_tuples,
    make_table_df,
)


def make_product_line(code, weeks):
    return ",".join(map(str, [code, *weeks, 0, 0, *[0.5] * 52]))


def make_delivery_df(spark, feed, files):
    """Build a delivery lines DataFrame from ``{(file_id, day received): lines}``."""
    rows = [
        {
            "file_id": file_id,
            "line_no": n,
            "feed": feed,
            "received_at": datetime(2024, 1, day),
            "line_text": line,
        }
        for (file_id, day), lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return make_table_df(spark, layouts.DELIVERY_LINES, rows)


def list_partition_dirs(output, name):
    (table_dir,) = map(Path, output.folders(name))
    return sorted(
        {
            str(path.parent.relative_to(table_dir))
            for path in table_dir.rglob("*.parquet")
        }
    )


@pytest.fixture
def sales_csv(tmp_path):
    """Write a synthetic CSV with low- and high-volume products, a row with missing weeks, and a malformed line."""
    weeks = np.random.default_rng(0).poisson(np.repeat([3, 40], 20)[:, None], (40, 52))
    lines = [make_product_line(f"P{n}", row) for n, row in enumerate(weeks)] + [
        make_product_line("gap", [""] * 52),
        "cut,off",
    ]
    path = tmp_path / "sales.csv"
    path.write_text("\n".join([PRODUCTS_FEED.header, *lines]))
    return str(path)


def test_comparison_accepts_custom_algorithms_and_rejects_unknown_datasets(
    data_dir, output
):
    sources = {"sensor": inputs.get_source(data_dir, SENSOR)}
    algorithms = {
        "sign": lambda points, _: points.withColumn(
            "cluster_no", expr("int(features[0] > 0)")
        )
    }
    assert collect_sorted_tuples(
        compare_algorithms(sources, output, algorithms=algorithms),
        "algorithm",
        "n_clusters",
    ) == [("sign", 2)]
    with pytest.raises(ValueError, match="Unknown dataset.s.: weather"):
        compare_algorithms(sources, output, {"weather": {"k": 4}})


def test_cli_study_runs_on_csv_with_unknown_schema(spark, tmp_path, output, capsys):
    lines = [
        f"bird {n},{n},{n // 15 * 40 + n % 3}.5,{'?' if n == 3 else n // 15 * 900 + n % 7}"
        for n in range(30)
    ]
    (tmp_path / "birds.csv").write_text(
        "\n".join(["name,ring_no,wing.cm,mass (g)", *lines, "short"])
    )
    source_args = [
        "--input",
        str(tmp_path / "birds.csv"),
        "--format",
        "csv",
        "--leave-out-prefixes",
        "ring",
    ]
    cli.main(
        [
            "study",
            *source_args,
            "--cut-off",
            "0.8",
            "--restarts",
            "3",
            "--output",
            output.path,
        ]
    )
    assert "table (ward)" in capsys.readouterr().out
    excluded_columns = dict(collect_sorted_tuples(output.read("left_out")))
    assert excluded_columns == {
        "file_id": "key",
        "line_no": "key",
        "name": "not numeric",
        "ring_no": "by request",
    }
    sizes = collect_sorted_tuples(
        output.read("scorecard"), "n_rows", "n_features", "pca_components", "n_clusters"
    )
    assert sizes == [(30, 2, 1, 2)] * 3
    assert collect_sorted_tuples(
        output.read("variance_curve"), "component", "cut_off", "reached"
    )[0] == (1, 0.8, True)
    assert collect_sorted_tuples(output.read("quarantine"), "line_no") == [(32,)]


def test_weekly_aggregation_ignores_session_time_zone(spark, configured, output):
    sales_df = spark.sql("""
        SELECT product, timestamp(sold_at) AS sold_at, double(sold) AS sold FROM VALUES
            (1, '2024-01-07 23:30:00Z', '2'), (1, '2024-01-08 00:30:00Z', '-1'), (1, '2024-12-31 23:30:00Z', '5'),
            (NULL, '2024-01-01', '1'), (1, NULL, '1'), (1, '2024-01-01', 'NaN') AS log(product, sold_at, sold)
    """)
    with configured({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        weekly_df = weekly_sales.build_product_weeks(
            sales_df, output, "product", "sold_at", "sold"
        )
    assert collect_sorted_tuples(weekly_df) == [(1, 2024, 2, -1, *[0] * 49, 5, -1, 5)]
    assert list_partition_dirs(output, "product_weeks") == ["sales_year=2024"]
    reasons = [
        reason
        for (reason,) in collect_sorted_tuples(output.read("set_aside"), "reason")
    ]
    assert reasons == ["missing product", "missing sold_at", "unusable sold"]


def test_saved_model_reproduces_training_segments(spark, sales_csv, output):
    source_args = ["--input", sales_csv, "--format", "csv"]
    cli.main(["segment", *source_args, "--output", output.path])
    cli.main(
        [
            "score",
            *source_args,
            "--model",
            output.path,
            "--output",
            output.location("again"),
        ]
    )
    assignments = collect_sorted_tuples(output.read("segments"), "row_id", "cluster_no")
    assert [label for _, label in assignments] == [0] * 20 + [1] * 20
    assert (
        collect_sorted_tuples((output / "again").read("scored"), "row_id", "cluster_no")
        == assignments
    )


def test_embedding_is_written_with_weekly_sales(spark, sales_csv, output):
    source_args = ["--input", sales_csv, "--format", "csv"]
    cli.main(
        [
            "embed",
            *source_args,
            "--perplexity",
            "5",
            "--steps",
            "80",
            "--output",
            output.path,
        ]
    )
    assert output.read("map").columns == ["row_id", "product_code", *WEEKS, "x", "y"]
    coordinates = np.array(
        collect_sorted_tuples(output.read("map"), "row_id", "x", "y")
    )[:, 1:]
    assert (
        brute.nearest_neighbours(coordinates, 5)[0] // 20
        == np.arange(40)[:, None] // 20
    ).all()


def test_cli_loads_files_and_processes_stream_backlog(
    spark, sales_csv, data_dir, output
):
    cli.main(
        ["load", "--input", sales_csv, "--feed", "products", "--output", output.path]
    )
    assert (output.read("rows").count(), output.read("quarantine").first().reason) == (
        41,
        "2 fields, not 107",
    )
    for _ in range(2):
        cli.main(
            [
                "stream",
                "--input",
                f"{data_dir}/run_log.parquet",
                "--table",
                "run_results",
                "--output",
                output.path,
            ]
        )
    run_ids = load(spark, data_dir, layouts.RUN_LOG).select("run_id").distinct()
    assert collect_sorted_tuples(
        output.read("run_results"), "run_id"
    ) == collect_sorted_tuples(run_ids)


def test_comparison_uses_tuned_settings(spark, data_dir, output):
    source_args = ["--sensor", inputs.get_source(data_dir, SENSOR).path]
    cli.main(["tune", *source_args, "--output", output.location("tuned")])
    cli.main(
        [
            "compare",
            *source_args,
            "--tuned",
            output.location("tuned"),
            "--output",
            output.path,
        ]
    )
    param_columns = ("pca_components", "eps", "min_samples")
    dbscan_df = output.read("scorecard").filter("algorithm = 'dbscan'")
    assert collect_sorted_tuples(dbscan_df, *param_columns) == collect_sorted_tuples(
        (output / "tuned").read("settings"), *param_columns
    )


def test_upsert_handles_replayed_and_out_of_order_deliveries(spark, output):
    existing_rows = [
        {"row_id": n, "product_code": code, "w0": n}
        for n, code in enumerate(["a", "a", "b", "B"])
    ]
    newer = {
        (1, 9): [
            PRODUCTS_FEED.header,
            *(
                make_product_line(c, [w] * 52)
                for c, w in [("b", 7), ("b", ""), ("c", 8)]
            ),
        ]
    }
    older = {
        (2, 5): [
            PRODUCTS_FEED.header,
            make_product_line("c", [1] * 52),
            make_product_line("a", ["x"] * 52),
        ]
    }
    for files in (newer, older, newer | older):
        merged_df = deliveries.upsert_products(
            make_table_df(spark, layouts.PRODUCT_WEEKS, existing_rows),
            make_delivery_df(spark, "products", files),
            output,
        )
        assert collect_sorted_tuples(merged_df, "product_code", "origin", "w0") == [
            ("B", "kept", 3),
            ("a", "kept", 1),
            ("b", "updated", None),
            ("c", "inserted", 8),
        ]
    assert collect_sorted_tuples(
        output.read("quarantine"), "file_id", "line_no", "reason"
    ) == [(2, 3, "unreadable w0")]


def test_audit_reports_duplicates_and_unknown_feeds(spark):
    unknown_feed_df = make_delivery_df(spark, "weather", {(1, 1): ["a,b", None]})
    lines_df = unknown_feed_df.union(unknown_feed_df).union(
        make_delivery_df(
            spark, "products", {(2, 1): [PRODUCTS_FEED.header], (3, 1): [" "]}
        )
    )
    assert collect_sorted_tuples(deliveries.audit_deliveries(lines_df)) == [
        (1, "weather", None, 2, 2, 1, 0, 1),
        (2, "products", True, 1, 0, 0, 0, 0),
        (3, "products", False, 1, 0, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    ("min_samples", "numbers"),
    [(3, [0, -1]), (50, [-1, -1])],
    ids=["one-state", "no-states"],
)
def test_unmatched_readings_are_reported(spark, output, min_samples, numbers):
    days = [
        {"row_id": n, **dict.fromkeys(PLANT_MEASURES, value)}
        for n, value in enumerate([1.0] * 5 + [2.0])
    ]
    deliveries.fit_operating_states(
        make_table_df(spark, layouts.PLANT_DAYS, days), output, 2, 0.17, min_samples
    )
    lines_df = make_delivery_df(
        spark,
        "plant",
        {
            (1, 1): [
                ",".join(["D-1/1/24", *[value] * 38]) for value in ("1", "9", "dry")
            ]
        },
    )
    assert collect_sorted_tuples(
        deliveries.classify_readings(lines_df, output, output), "line_no", "cluster_no"
    ) == [*enumerate(numbers, 1)]
    assert (output.read("unmatched").count(), output.read("quarantine").count()) == (
        numbers.count(-1),
        1,
    )


def test_interrupted_refresh_resumes_only_when_input_is_unchanged(
    spark, output, monkeypatch
):
    points = np.random.default_rng(1).random((300, 2))
    initial_centres = np.array([[0.0, 0.0], [0.02, 0.01], [0.05, 0.0], [9.0, 9.0]])
    centres_df = spark.createDataFrame(
        [("p", 2 * n, c) for n, c in enumerate(initial_centres.tolist())],
        layouts.PRESET_CENTROIDS.ddl,
    )
    segments.refresh_centres(
        make_points_df(spark, points), centres_df, 2, output, max_steps=3
    )

    scans = []
    original_lloyd_steps = segments.lloyd_steps
    monkeypatch.setattr(
        segments,
        "lloyd_steps",
        lambda *args: scans.append(1) or original_lloyd_steps(*args),
    )
    for input_points, checkpointed_steps in ((points, 3), (points[:50], 0)):
        scans.clear()
        refreshed_df = segments.refresh_centres(
            make_points_df(spark, input_points), centres_df, 2, output
        )
        cluster_ids, n_steps, actual_centres = zip(
            *collect_sorted_tuples(refreshed_df, "cluster_no", "n_steps", "centre")
        )
        expected_centres, expected_steps = brute.run_lloyd(
            input_points, initial_centres
        )
        assert (cluster_ids, set(n_steps), len(scans)) == (
            (0, 2, 4, 6),
            {expected_steps},
            expected_steps - checkpointed_steps + 1,
        )
        assert np.array(actual_centres) == pytest.approx(expected_centres)


def test_centres_above_broadcast_limit_are_refreshed_in_batches(
    spark, configured, output
):
    points = np.array([[0.0], [1.0], [7.0], [9.0]])
    initial_centres = np.array([[0.0], [2.0], [50.0]])
    centres_df = spark.createDataFrame(
        [("p", n, c) for n, c in enumerate(initial_centres.tolist())],
        layouts.PRESET_CENTROIDS.ddl,
    )
    with configured({limits.BROADCAST_VALUES: 2}):
        refreshed_df = segments.refresh_centres(
            make_points_df(spark, points), centres_df, 1, output
        )
    assert collect_sorted_tuples(refreshed_df) == [
        ("p", 0, 2, 2, [0.5]),
        ("p", 1, 2, 2, [8.0]),
        ("p", 2, 2, 0, [50.0]),
    ]


def test_k_sweep_writes_scores(spark, output):
    points = make_edge_case_points(100, 2)
    labelled_df = segments.sweep_k(make_points_df(spark, points), 2, [2, 3], output)
    for k, inertia, csm, rate in collect_sorted_tuples(
        output.read("scores"), "k", "inertia", "csm", "rate"
    ):
        labels = collect_column(labelled_df.filter(f"k = {k}"), "cluster_no")
        assert (inertia, csm) == pytest.approx(
            (brute.sse(points, labels), brute.silhouette_samples(points, labels).mean())
        )
        assert rate == pytest.approx(inertia * k / 2 * np.exp(-csm) / csm, abs=1e-5)


def test_best_run_is_selected_from_latest_entry_per_run(spark):
    common_fields = {
        "study_id": 1,
        "dataset": "d",
        "algorithm": "kmeans",
        "pca_components": 2,
        "n_clusters": 2,
        "csm": 1.0,
    }
    run_sse_pairs = [(1, 1.0), (1, 9.0), (2, 3.0), (3, 3.0), (4, None)]
    log_rows = [
        {
            **common_fields,
            "entry_id": n,
            "run_id": run_id,
            "sse": sse,
            "finished_at": datetime(2023, 1, n),
        }
        for n, (run_id, sse) in enumerate(run_sse_pairs, 1)
    ]
    best_runs_df = runs.select_best_runs(
        make_table_df(spark, layouts.RUN_LOG, log_rows)
    )
    assert collect_sorted_tuples(best_runs_df, "run_id", "rate", "n_runs") == [
        (2, round(3 / np.e, 5), 3)
    ]


def test_stored_tree_is_cut_without_refitting(spark, output):
    points = make_edge_case_points(60, 2)
    trees.store_tree(make_points_df(spark, points), output)
    for k in (2, 7):
        expected = brute.cut(brute.agglomerative_merges(points, "ward"), k)
        assert (
            collect_column(trees.cut_stored_tree(output, k), "cluster_no").tolist()
            == expected.tolist()
        )


def test_rerun_overwrites_export_and_report(spark, data_dir, output):
    labelled_df = spark.createDataFrame(
        [("a", 0, 1), ("a", 1, 2), ("b", 0, 3), ("b", -2, 4)],
        "labeling string, cluster_no int, id long",
    )
    runs.export_members(labelled_df, "labeling", output)
    runs.export_members(labelled_df.filter("id > 1"), "labeling", output)
    assert list_partition_dirs(output, "members") == [
        "labeling_folder=a/cluster_no=1",
        "labeling_folder=b/cluster_no=0",
    ]

    log_df = load(spark, data_dir, layouts.RUN_LOG)
    runs.publish_report(log_df, output)
    runs.publish_report(log_df.filter("algorithm = 'dbscan'"), output)
    assert list_partition_dirs(output, "report") == ["algorithm=dbscan"]
