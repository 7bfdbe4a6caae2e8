"""Compare queries that cannot be expressed in SQL against single-machine reference implementations."""

import csv
import re
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pytest
from covey.plans.comparison import Settings
from covey.plans.datasets import ENGAGEMENT_FEATURES, STOCK_FEATURES
from covey.queries import (
    density,
    inputs,
    reduction,
    sales,
    scoring,
    segmentation,
    streams,
)
from covey.queries import preparation as prepared
from covey.queries.loading import MERGED_PRODUCTS_SQL, PLANT_LINES_SQL
from covey.sources.layouts import PLANT_MEASURES, WEEKS
from tests import brute
from tests.support import assert_near_optimal_kmeans
from tests.tables import run_sql, runs

DATASET_SETTINGS = {
    "stock": Settings(pca_components=3, k=2, eps=0.2, min_samples=6, linkage="ward"),
    "engagement": Settings(
        pca_components=3, k=3, eps=0.07, min_samples=9, linkage="ward"
    ),
    "sales": Settings(pca_components=5, k=2, eps=0.4, min_samples=20, linkage="ward"),
    "sensor": Settings(
        pca_components=2, k=2, eps=0.17, min_samples=4, linkage="complete"
    ),
}
MATRICES = {
    "stock": (prepared.STOCK_MATRIX_SQL, STOCK_FEATURES),
    "engagement": (prepared.ENGAGEMENT_MATRIX_SQL, ENGAGEMENT_FEATURES),
    "sales": (prepared.SALES_MATRIX_SQL, WEEKS),
    "sensor": (prepared.SENSOR_MATRIX_SQL, PLANT_MEASURES),
}
WIDE_VECTORS_SQL = "FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"


class QueryTestData:
    """Expose a data directory's tables as NumPy matrices ordered by id, and query results as pandas DataFrames."""

    def __init__(self, result_of, data_dir):
        self.result_of = result_of
        self.data_dir = data_dir
        self.reduced, self.tree = cache(self._reduced), cache(self._tree)

    def run(self, query, *sort_columns):
        return self.result_of(query).to_pandas().sort_values(list(sort_columns))

    def table(self, sql, order_by="row_id"):
        return run_sql(self.data_dir, f"FROM ({sql}) ORDER BY {order_by}").to_pandas()

    def scaled(self, name):
        sql, features = MATRICES[name]
        return to_matrix(self.table(sql), features)

    def ids(self, name):
        return self.table(MATRICES[name][0]).row_id.tolist()

    def points(self):
        return np.stack(self.table(inputs.USABLE_POINTS_SQL, "point_id").features)

    def _reduced(self, name):
        return brute.project(self.scaled(name), DATASET_SETTINGS[name].pca_components)

    def _tree(self, name, linkage):
        return brute.agglomerative_merges(self.reduced(name), linkage)


@pytest.fixture(scope="module")
def data(result_of, data_dir):
    return QueryTestData(result_of, data_dir)


def to_matrix(df, columns):
    return df[list(columns)].to_numpy(dtype=float)


def scores(df):
    return df.filter(regex=r"^pc\d$").to_numpy()


def assert_dbscan(actual, points, eps, min_samples):
    labels, is_core = brute.dbscan(points, eps, min_samples)
    assert (actual.cluster_no.tolist(), actual.is_core.tolist()) == (
        labels.tolist(),
        is_core.tolist(),
    )


def assert_scores(row, points, labels):
    assert (row.n_rows, row.n_clusters) == (len(points), len(set(labels) - {-1}))
    assert (row.noise_ratio, row.sse) == pytest.approx(
        (np.mean(labels == -1), brute.sse(points, labels))
    )
    assert row.csm == pytest.approx(
        brute.silhouette_samples(points, labels).mean(), abs=0.01, nan_ok=True
    )
    assert_rate(row, points.shape[1])


def assert_rate(row, dim):
    expected = (
        row.sse
        * row.n_clusters
        / dim
        * np.exp(-row.csm)
        / abs(row.csm)
        / ((1 - row.noise_ratio) or np.nan)
    )
    assert row.rate == pytest.approx(expected, abs=1e-5, nan_ok=True)


def assert_kmeans_scores(row, points, k):
    assert (row.n_rows, row.n_clusters, row.noise_ratio) == (len(points), k, 0)
    assert row.sse <= 1.05 * brute.best_kmeans_sse(points, k)
    assert_rate(row, points.shape[1])


@runs(reduction.pca_project)
def test_projection(data):
    actual = data.run(reduction.pca_project, "row_id")
    assert actual.row_id.tolist() == data.ids("sales")
    assert scores(actual) == pytest.approx(data.reduced("sales"), abs=1e-9)


@runs(reduction.pca_variance_study, streams.stream_pca_variance)
def test_variance_curves(data):
    actual = data.run(reduction.pca_variance_study, "component")
    for name in MATRICES:
        curve, (variance_ratios, _) = actual[
            actual.dataset == name
        ], brute.principal_axes(data.scaled(name))
        assert curve.ratio.to_numpy() == pytest.approx(variance_ratios, abs=1e-11)
        assert curve.cumulative.to_numpy() == pytest.approx(variance_ratios.cumsum())
        assert curve.reached.tolist() == (variance_ratios.cumsum() >= 0.9).tolist()
    streamed = data.run(streams.stream_pca_variance, "component")
    assert streamed.ratio.to_numpy() == pytest.approx(
        brute.principal_axes(data.scaled("sales"))[0], abs=1e-11
    )
    assert set(streamed.n_rows) == {len(data.ids("sales"))}


@runs(reduction.pca_variance_ratio, reduction.pca_cumulative_variance)
def test_explained_variance_of_input_vectors(data):
    ratios = data.run(reduction.pca_variance_ratio, "component").ratio
    assert ratios.to_numpy() == pytest.approx(brute.principal_axes(data.points())[0])
    vectors = np.stack(data.table(WIDE_VECTORS_SQL, "vec_id").embedding).astype(float)
    cumulative = data.run(reduction.pca_cumulative_variance, "component").cumulative
    assert cumulative.to_numpy() == pytest.approx(
        brute.principal_axes(vectors)[0].cumsum()
    )


@runs(reduction.pca_loadings, reduction.pca_reconstruction_error)
def test_loadings_and_reconstruction_error(data):
    scaled = data.scaled("sensor")
    variance_ratios, axes = brute.principal_axes(scaled)
    loadings = data.run(reduction.pca_loadings, "component")
    assert len(loadings) == 76
    for row in loadings.itertuples():
        j = PLANT_MEASURES.index(row.measure)
        variance = data.reduced("sensor")[:, row.component - 1].var(ddof=1)
        expected = axes[row.component - 1, j], scaled[:, j].mean(), variance
        assert (row.loading, row.scaled_mean, row.component_variance) == pytest.approx(
            expected, abs=1e-9
        )
    actual = data.run(reduction.pca_reconstruction_error, "row_id")
    n_components = np.argmax(variance_ratios.cumsum() >= 0.9) + 1
    assert set(actual.n_components) == {n_components}
    assert actual.squared_error.to_numpy() == pytest.approx(
        (brute.project(scaled, 38)[:, n_components:] ** 2).sum(axis=1), abs=1e-9
    )


@runs(segmentation.kmeans_sales_segments)
def test_sales_segments(data):
    actual = data.run(segmentation.kmeans_sales_segments, "row_id")
    points = data.reduced("sales")
    assert_near_optimal_kmeans(points, actual.cluster_no.to_numpy(), 2)
    assert actual.squared_distance.sum() == pytest.approx(
        brute.sse(points, actual.cluster_no.to_numpy())
    )


@runs(segmentation.kmeans_points)
def test_kmeans_on_input_points(data):
    assert_near_optimal_kmeans(
        data.points(),
        data.run(segmentation.kmeans_points, "point_id").cluster_no.to_numpy(),
        2,
    )


@runs(segmentation.kmeans_engagement_profile)
def test_engagement_profile(data):
    actual = data.run(segmentation.kmeans_engagement_profile, "cluster_no")
    points = data.reduced("engagement")
    squared_distances = brute.squared_distances(points, scores(actual))
    posts = data.table(inputs.USABLE_POSTS_SQL)
    labels = squared_distances.argmin(axis=1)
    assert_near_optimal_kmeans(points, labels, 3, numbered_by_first_row=False)
    assert (
        actual.pc1.is_monotonic_increasing
        and actual.n_posts.tolist() == np.bincount(labels).tolist()
    )
    assert actual.inertia.to_numpy() == pytest.approx(
        np.bincount(labels, squared_distances.min(axis=1))
    )
    assert actual.mean_shares.tolist() == pytest.approx(
        posts.num_shares.groupby(labels).mean().tolist()
    )
    assert scores(actual) == pytest.approx(
        np.array([points[labels == c].mean(axis=0) for c in range(3)]), abs=0.005
    )


@runs(streams.stream_score_posts)
def test_streaming_post_scoring(data):
    actual = data.run(streams.stream_score_posts, "row_id")
    points = data.reduced("engagement")
    assert scores(actual) == pytest.approx(points, abs=1e-9)
    assert_near_optimal_kmeans(
        points, actual.cluster_no.to_numpy(), 3, numbered_by_first_row=False
    )
    assert actual.groupby("cluster_no").pc1.mean().is_monotonic_increasing


@runs(segmentation.kmeans_sweep, segmentation.sse_elbow)
def test_kmeans_sweep_and_elbow(data):
    sweep = data.run(segmentation.kmeans_sweep, "row_id")
    assert set(sweep.k) == {2, 3, 4, 5}
    for k, actual in sweep.groupby("k"):
        assert_near_optimal_kmeans(
            data.reduced("sensor"), actual.cluster_no.to_numpy(), k
        )
    curve = data.run(segmentation.sse_elbow, "k")
    assert curve.k.tolist() == list(range(1, 11)) and curve.sse.is_monotonic_decreasing
    for row in curve.itertuples():
        best_sse = brute.best_kmeans_sse(data.reduced("sales"), row.k)
        assert 0.75 * best_sse <= row.sse <= 1.05 * best_sse


@runs(segmentation.kmeans_per_seller)
def test_segments_per_seller(data):
    actual = data.run(segmentation.kmeans_per_seller, "row_id")
    posts = data.table(inputs.USABLE_POSTS_SQL)
    assert actual.row_id.tolist() == posts.row_id.tolist()
    for seller_id, seller_posts in posts.groupby("seller_id"):
        points = brute.project(
            brute.scale(to_matrix(seller_posts, ENGAGEMENT_FEATURES)), 3
        )
        assert_near_optimal_kmeans(
            points, actual.cluster_no[actual.seller_id == seller_id].to_numpy(), 3
        )


@runs(segmentation.kmeans_quarter_holdout)
def test_second_quarter_is_held_out(data):
    rows = data.table(
        f"FROM ({inputs.PARSED_STOCK_SQL}) WHERE n_unreadable = 0 AND quarter_no IN (1, 2)"
    )
    features = to_matrix(rows, STOCK_FEATURES)
    is_train = (rows.quarter_no == 1).to_numpy()
    scaled = brute.scale(features, fitted_on=features[is_train])
    points = (scaled - scaled[is_train].mean(axis=0)) @ brute.principal_axes(
        scaled[is_train]
    )[1][:3].T
    actual = data.run(segmentation.kmeans_quarter_holdout, "row_id")
    assert actual.quarter_no.tolist() == rows.quarter_no.tolist()
    assert scores(actual) == pytest.approx(points, abs=1e-9)
    assert_near_optimal_kmeans(
        points[is_train],
        actual.cluster_no.to_numpy()[is_train],
        2,
        numbered_by_first_row=False,
    )
    assert actual[is_train].groupby("cluster_no").pc1.mean().is_monotonic_increasing


@runs(segmentation.kmeans_wide_vectors)
def test_kmeans_on_high_dimensional_vectors(data):
    scaled = brute.scale(
        np.stack(data.table(WIDE_VECTORS_SQL, "vec_id").embedding).astype(float)
    )
    n_components = np.argmax(brute.principal_axes(scaled)[0].cumsum() >= 0.9) + 1
    actual = data.run(segmentation.kmeans_wide_vectors, "vec_id")
    assert set(actual.n_components) == {n_components}
    assert_near_optimal_kmeans(
        brute.project(scaled, n_components), actual.cluster_no.to_numpy(), 10
    )


@runs(segmentation.kmeans_warm_start)
def test_warm_start(data):
    actual = data.run(segmentation.kmeans_warm_start, "cluster_no")
    points = data.points()
    for preset, initial_centres in data.table(
        inputs.USABLE_CENTRES_SQL, "cluster_no"
    ).groupby("preset"):
        centres, n_steps = brute.run_lloyd(points, np.stack(initial_centres.centre))
        refreshed = actual[actual.preset == preset]
        labels = brute.squared_distances(points, centres).argmin(axis=1)
        assert refreshed.filter(regex=r"^c\d$").to_numpy() == pytest.approx(
            centres, abs=1e-9
        )
        assert (
            refreshed.n_points.tolist()
            == np.bincount(labels, minlength=len(centres)).tolist()
        )
        assert (set(refreshed.n_steps), refreshed.cluster_no.tolist()) == (
            {n_steps},
            initial_centres.cluster_no.tolist(),
        )


@runs(density.dbscan_engagement, density.core_distances)
def test_engagement_dbscan_and_core_distances(data):
    points = data.reduced("engagement")
    assert_dbscan(data.run(density.dbscan_engagement, "row_id"), points, 0.07, 9)
    actual = data.run(density.core_distances, "row_id").core_distance.to_numpy()
    assert actual == pytest.approx(
        np.sqrt(brute.nearest_neighbours(points, 8)[1][:, -1]), abs=1e-9
    )


@runs(density.dbscan_sweep)
def test_dbscan_sweep(data):
    results_by_params = data.run(density.dbscan_sweep, "row_id").groupby(
        ["eps", "min_samples"]
    )
    assert list(results_by_params.groups) == [
        (0.35, 15),
        (0.35, 20),
        (0.4, 15),
        (0.4, 20),
    ]
    for (eps, min_samples), actual in results_by_params:
        assert_dbscan(actual, data.reduced("sales"), eps, min_samples)


@runs(density.dbscan_approximate)
def test_approximate_dbscan(data):
    actual = data.run(density.dbscan_approximate, "row_id")
    points = data.reduced("stock")
    distances = np.sqrt(brute.squared_distances(points, points))
    labels = actual.cluster_no.to_numpy()
    is_core = actual.is_core.to_numpy()
    assert (
        is_core[(distances <= 0.2).sum(axis=1) >= 6].all()
        and not is_core[(distances <= 0.21).sum(axis=1) < 6].any()
    )
    same_cluster = labels[:, None] == labels
    assert same_cluster[(distances <= 0.2) & is_core & is_core[:, None]].all()
    assert (labels >= 0)[((distances <= 0.2) & is_core).any(axis=1)].all()
    assert ((distances <= 0.21) & is_core & same_cluster).any(axis=1)[labels >= 0].all()
    connected_components = brute.dbscan(points[is_core], 0.21, 1)[0]
    cluster_ids, first_core_indices = np.unique(labels[is_core], return_index=True)
    assert (
        connected_components
        == connected_components[first_core_indices][labels[is_core]]
    ).all()
    assert (
        cluster_ids.tolist() == list(range(len(cluster_ids)))
        and (np.diff(first_core_indices) > 0).all()
    )


@runs(density.dbscan_score_deliveries)
def test_delivered_readings_are_classified_against_saved_states(data):
    scaled_train = data.scaled("sensor")
    readings = to_matrix(
        data.table(PLANT_LINES_SQL, "file_id, line_no"), PLANT_MEASURES
    )
    scaled = brute.scale(
        readings, fitted_on=to_matrix(data.table("FROM plant_days"), PLANT_MEASURES)
    )
    points = (scaled - scaled_train.mean(axis=0)) @ brute.principal_axes(scaled_train)[
        1
    ][:2].T
    labels, is_core = brute.dbscan(data.reduced("sensor"), 0.17, 4)
    is_core_neighbour = (
        np.sqrt(brute.squared_distances(points, data.reduced("sensor"))) <= 0.17
    ) & is_core
    actual = data.run(density.dbscan_score_deliveries, "file_id", "line_no")
    assert scores(actual) == pytest.approx(points, abs=1e-9)
    assert actual.cluster_no.tolist() == [
        labels[mask].min() if mask.any() else -1 for mask in is_core_neighbour
    ]


@runs(scoring.silhouette_estimate)
def test_silhouette_estimate(data):
    post_types = (
        data.table(inputs.USABLE_POSTS_SQL)
        .status_type.fillna("")
        .str.strip(" ")
        .str.lower()
        .to_numpy()
    )
    type_names, labels = np.unique(post_types[post_types != ""], return_inverse=True)
    exact_scores = brute.silhouette_samples(
        data.reduced("engagement")[post_types != ""], labels
    )
    actual = data.run(scoring.silhouette_estimate, "post_type")
    assert (actual.post_type.tolist(), actual.n_posts.tolist()) == (
        type_names.tolist(),
        np.bincount(labels).tolist(),
    )
    assert actual.mean_silhouette.to_numpy() == pytest.approx(
        np.bincount(labels, exact_scores) / np.bincount(labels), abs=0.01
    )


@runs(density.plant_state_periods)
def test_plant_state_periods(data):
    days, expected = data.table("FROM plant_days"), []
    days["day"] = pd.to_datetime(
        days.day_text.str.strip(" "), format="D-%d/%m/%y", errors="coerce"
    )
    for plant_id, rows in days.groupby("plant_id"):
        scaled = brute.scale(to_matrix(rows, PLANT_MEASURES))
        states = brute.dbscan(brute.project(scaled, 2), 0.17, 4)[0]
        latest_index_by_day, one_day = {
            day: i for i, day in enumerate(rows.day) if day is not pd.NaT
        }, pd.Timedelta(days=1)
        get_state = {day: states[i] for day, i in latest_index_by_day.items()}.get
        for start_day in (
            day
            for day in sorted(latest_index_by_day)
            if get_state(day - one_day) != get_state(day)
        ):
            period = [start_day]
            while get_state(period[-1] + one_day) == get_state(start_day):
                period.append(period[-1] + one_day)
            deviations = (
                scaled[[latest_index_by_day[day] for day in period]].mean(axis=0)
                - scaled.mean(axis=0)
            ).round(9)
            top_index = np.abs(deviations).argmax()
            period_fields = (start_day.date(), period[-1].date(), len(period))
            top_measure_fields = PLANT_MEASURES[top_index], pytest.approx(
                deviations[top_index], abs=2e-9
            )
            expected.append(
                (
                    plant_id,
                    *period_fields,
                    get_state(start_day),
                    get_state(period[-1] + one_day),
                    *top_measure_fields,
                )
            )
    actual = data.result_of(density.plant_state_periods).to_pylist()
    assert sorted(tuple(row.values()) for row in actual) == expected


@runs(sales.refresh_sales_segments)
def test_refreshed_segments(data):
    actual = data.run(sales.refresh_sales_segments, "product_code").set_index(
        "product_code"
    )
    latest_sql = "FROM product_weeks QUALIFY row_id = max(row_id) OVER (PARTITION BY product_code)"
    merged = data.table(MERGED_PRODUCTS_SQL, "product_code")
    assert actual.origin.to_dict() == dict(zip(merged.product_code, merged.origin))
    for label_column, products in (
        ("old_no", data.table(latest_sql)),
        ("new_no", merged),
    ):
        complete_rows = products.dropna(subset=list(WEEKS))
        points = brute.project(brute.scale(to_matrix(complete_rows, WEEKS)), 5)
        labels = actual[label_column][complete_rows.product_code]
        assert actual[label_column].count() == len(complete_rows)
        assert_near_optimal_kmeans(
            points,
            labels.to_numpy(int),
            2,
            numbered_by_first_row=label_column == "old_no",
        )
    conditions = [
        actual.old_no == actual.new_no,
        actual.old_no + actual.new_no == 1,
        actual.new_no.notna(),
        actual.old_no.notna(),
    ]
    assert (
        actual.movement.tolist()
        == np.select(
            conditions, ["stayed", "moved", "entered", "left"], "unplaced"
        ).tolist()
    )
    assert conditions[0].sum() >= conditions[1].sum()


def parse_untyped_feeds(data):
    """Yield ``(feed, DataFrame)`` per feed with a header: valid rows as strings, with null tokens as ``None``."""

    def parse_fields(line):
        *values, sentinel = next(csv.reader([f"{line},end"], skipinitialspace=True))
        return values if sentinel == "end" else None

    lines = data.table(
        "SELECT DISTINCT * FROM delivery_lines WHERE trim(line_text, ' ') <> ''",
        "file_id, line_no",
    )
    for feed, rows in lines[lines.feed != "plant"].groupby("feed"):
        header_rows = rows[rows.line_no == 1]
        for header, _ in Counter(
            filter(parse_fields, header_rows.line_text)
        ).most_common(1):
            rows = rows[
                rows.file_id.isin(header_rows.file_id[header_rows.line_text == header])
                & (rows.line_no > 1)
            ]
            records = [
                values
                for values in map(parse_fields, rows.line_text)
                if values and len(values) == len(parse_fields(header))
            ]
            df = pd.DataFrame(records, columns=parse_fields(header), dtype=object)
            yield feed, df.mask(df.isin(["", "?", "NA", "N/A", "NaN", "NULL"]), None)


def count_numeric_values(values, pattern=r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"):
    return sum(bool(re.fullmatch(pattern, value)) for value in values.dropna())
