import re
from functools import reduce

import duckdb
import numpy as np
import pytest

from covey.operators.columns import (
    MissingColumnsError,
    assemble_features,
    drop_by_prefix,
    drop_columns,
    expand_feature_columns,
)
from covey.operators.moments import RawSummary
from covey.operators.pca import (
    add_cumulative_variance,
    fit_components,
    pca,
    pca_by_group,
)
from covey.operators.scaling import (
    Scaler,
    impute_mean,
    minmax_scale,
    minmax_scale_by_group,
)
from covey.plans.datasets import DATASETS, SALES, STOCK, prepare_dataset
from covey.plans.model import reduce_dataset
from covey.sources.layouts import WEEKS
from covey.sources.tables import CSV, Source, table_path
from tests import brute
from tests.support import (
    make_edge_case_points,
    collect_column,
    make_points_df,
    collect_sorted_tuples,
    make_table_df,
)

NAN, INF = float("nan"), float("inf")
COLUMN_NAMES = ["whole", "Q-E", "same", "empty"]


@pytest.fixture
def gappy(spark):
    rows = [(0, 1, 1.0, 5.0, None), (1, 2, 3.0, 5.0, NAN), (2, None, INF, None, None)]
    return spark.createDataFrame(
        rows, "id long, whole int, `Q-E` double, same double, empty double"
    )


def test_missing_values_are_imputed_with_unrounded_mean(gappy):
    assert collect_sorted_tuples(impute_mean(gappy, COLUMN_NAMES))[1:] == [
        (1, 2.0, 3.0, 5.0, None, 0),
        (2, 1.5, 2.0, 5.0, None, 3),
    ]


def test_constant_and_empty_columns_scale_to_zero(gappy):
    assert collect_sorted_tuples(minmax_scale(gappy, COLUMN_NAMES))[1:] == [
        (1, 1.0, 1.0, 0.0, None),
        (2, None, None, None, None),
    ]
    expected_imputed = [
        (0, 0.0, 0.0, 0.0, 0.0),
        (1, 1.0, 1.0, 0.0, 0.0),
        (2, 0.5, 0.5, 0.0, 0.0),
    ]
    assert (
        collect_sorted_tuples(Scaler.fit(gappy, COLUMN_NAMES).scale(gappy, impute=True))
        == expected_imputed
    )
    assert (
        collect_sorted_tuples(
            minmax_scale_by_group(
                gappy.selectExpr("*", "id div 9 AS plant"), COLUMN_NAMES, "plant"
            ).drop("plant")
        )
        == expected_imputed
    )


def test_new_values_are_not_clipped(spark, gappy):
    assert collect_sorted_tuples(
        Scaler.fit(gappy, ["whole"]).scale(spark.createDataFrame([(4,)], "whole int"))
    ) == [(3.0,)]


def test_columns_are_dropped_by_exact_name_and_prefix(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 4, 5)], ["W0", "MIN", "MAX", "Normalized 0", "normalized 1"]
    )
    assert drop_by_prefix(df, "Normalize", ["MIN", "MAX"]).columns == [
        "W0",
        "normalized 1",
    ]
    with pytest.raises(MissingColumnsError, match="lacks the column.s. min"):
        drop_columns(df, ["min"])


def test_features_are_assembled_and_expanded_in_order(gappy):
    points_df = assemble_features(gappy.filter("id = 1"), "id", ["Q-E", "whole"])
    assert expand_feature_columns(points_df, ["a", "b"]).first().asDict() == {
        "id": 1,
        "a": 3.0,
        "b": 2.0,
    }


def test_pca_scores_are_centred_and_zero_variance_component_is_zero(spark):
    points_df = make_points_df(spark, [[1, 5], [2, 5], [3, 5]])
    assert collect_column(pca(points_df, 2, 2), "features").tolist() == [
        [-1, 0],
        [0, 0],
        [1, 0],
    ]
    assert collect_sorted_tuples(
        add_cumulative_variance(fit_components(points_df, 2).spectrum(spark))
    ) == [(1, 1, 1, True), (2, 0, 1, True)]


def test_zero_variance_input_returns_empty_spectrum(spark):
    for points in ([[0.1, 0.7]] * 7, np.empty((0, 2))):
        components = fit_components(make_points_df(spark, points), 2)
        assert (
            components.spectrum(spark).isEmpty()
            and components.loadings(spark, ["a", "b"]).isEmpty()
        )
        assert components.needed_for() == 1


def test_fit_components_rejects_missing_values(spark):
    with pytest.raises(Exception, match="need complete features"):
        fit_components(
            spark.createDataFrame(
                [(1, [1.0, None])], "id long, features array<double>"
            ),
            2,
        )


def test_moments_are_stable_with_many_partitions_and_large_offset(spark):
    points = make_edge_case_points(400, 4) + 1e7
    scores = collect_column(
        fit_components(make_points_df(spark, points, partitions=70), 4).transform(
            make_points_df(spark, points)
        ),
        "features",
    )
    assert scores == pytest.approx(brute.project(points, 4), abs=1e-6)
    assert len(np.unique(scores, axis=0)) == len(np.unique(points, axis=0))


def test_single_pass_summary_matches_moments_of_imputed_and_scaled_data():
    rng = np.random.default_rng(0)
    raw = rng.normal(size=(90, 5)) * [1, 1e3, 1, 0, 1] + [0, 1e9, 0, 0.1, 0]
    raw[rng.random(raw.shape) < 0.2], raw[:40, 1], raw[:, 4] = NAN, INF, NAN
    merged = reduce(
        RawSummary.__add__, map(RawSummary.of, np.split(raw, [0, 1, 30, 30, 70]))
    ).scaled()
    assert merged.mean == pytest.approx(brute.scale(raw).mean(axis=0), abs=1e-9)
    assert merged.scatter == pytest.approx(np.cov(brute.scale(raw).T) * 89, abs=1e-8)


def test_pca_is_fitted_per_group_even_when_sharded(spark, tiny_tasks):
    points = make_edge_case_points(400, 4)
    groups = np.repeat([3, 8, 9], [350, 49, 1])
    scores = collect_column(
        pca_by_group(make_points_df(spark, points, plant=groups), 4, 2, "plant"),
        "features",
    )
    for group in (3, 8, 9):
        assert scores[groups == group] == pytest.approx(
            brute.project(points[groups == group], 2), abs=1e-9
        )


def test_unparseable_stock_rows_are_rejected_with_raw_values(spark, output):
    # The malformed values are synthetic test data.
    rows = [
        {"row_id": 1, "open_price": "$1", "week_date": "1/6/2023"},
        {"row_id": 2, "open_price": " ", "week_date": None},
        {"row_id": 3, "open_price": "$3", "week_date": "2023-03-10"},
        {"row_id": 4, "open_price": "halted"},
        {"row_id": 5, "open_price": "$9", "week_date": "2/30/2023"},
    ]
    make_table_df(spark, STOCK.layout, rows).write.parquet(output.location("input"))
    prepared_df = prepare_dataset(STOCK, Source(output.location("input")), output)
    assert collect_sorted_tuples(
        prepared_df, "row_id", "open_price", "month_no", "volume"
    ) == [(1, 0, 0, 0), (2, 0.5, 0.5, 0), (3, 1, 1, 0)]
    assert collect_sorted_tuples(
        output.read("rejected"), "row_id", "open_price", "reason"
    ) == [
        (4, "halted", "unreadable open_price"),
        (5, "$9", "unreadable week_date"),
    ]
    assert output.read("points").columns == ["row_id", "features"]


def test_extra_sales_columns_are_ignored_but_missing_week_column_raises(spark, output):
    products_df = make_table_df(
        spark, SALES.layout, [{"row_id": 1, **dict.fromkeys(WEEKS[1:], 3)}]
    )
    extra_columns_df = products_df.fillna(3).selectExpr(
        "*", "1 AS normalized_60", "2 AS normalized", "int(NULL) AS store_id"
    )
    assert collect_sorted_tuples(SALES.unscaled_points(extra_columns_df)) == [
        (1, [3.0] * len(WEEKS))
    ]
    assert collect_sorted_tuples(SALES.rejected(products_df), "reason") == [
        ("missing w0",)
    ]
    products_df.drop("w7").write.parquet(output.location("input"))
    with pytest.raises(
        MissingColumnsError, match="product_weeks table .* lacks the column.s. w7"
    ):
        prepare_dataset(SALES, Source(output.location("input")), output)


@pytest.mark.parametrize("dataset", DATASETS.values(), ids=DATASETS)
def test_csv_and_parquet_sources_produce_same_points(
    spark, data_dir, tmp_path, output, dataset
):
    path = tmp_path / "export.csv"
    feed = dataset.layout.feed
    rows = (
        duckdb.read_parquet(table_path(data_dir, dataset.layout))
        .order("row_id")
        .select(*feed.fields)
    )
    rows.write_csv(str(path), header=feed.header is not None)
    path.write_text(re.sub(r"-?\b(nan|inf)\b", "NaN", path.read_text("utf-8")), "utf-8")

    sources = Source(str(path), CSV), Source(table_path(data_dir, dataset.layout))
    from_csv, from_parquet = (
        collect_column(reduce_dataset(dataset, dataset.load(s, output), 2), "features")
        for s in sources
    )
    assert from_csv == pytest.approx(from_parquet, abs=1e-9)
