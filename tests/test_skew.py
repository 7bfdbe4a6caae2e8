"""Tests for size thresholds, the fallback strategies used above them, and the resulting query plans."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from covey import limits
from covey.operators.blocks import repartition_by_keys, map_cogroups
from covey.operators.skew import (
    join_lookup,
    join_lookup_by_features,
    add_row_number,
    add_running_total,
    top_n_per_group,
)
from covey.operators.tiles import Tiles, with_group_id
from covey.plans.datasets import SALES
from covey.runtime import cached, materialize
from covey.sources.tables import load
from tests.support import make_edge_case_points, make_points_df, collect_sorted_tuples


@pytest.fixture
def plan_of(configured, capsys):
    def explain(df):
        with configured(
            {
                "spark.sql.maxPlanStringLength": 100_000,
                "spark.sql.debug.maxToStringFields": 200,
            }
        ):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    return spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, id div 10) AS key")


def test_join_broadcasts_small_lookup_and_salts_hot_key_for_large_lookup(
    spark, configured, tiny_tasks, skewed, plan_of
):
    lookup_df = spark.range(80).selectExpr("id AS key", "id * 2 AS value")
    expected = collect_sorted_tuples(skewed.join(lookup_df, "key", "left"))
    broadcast_join_df = join_lookup(skewed, lookup_df, ["key"], "left")
    assert collect_sorted_tuples(
        broadcast_join_df
    ) == expected and "SortMergeJoin" not in plan_of(broadcast_join_df)
    with configured(
        {
            limits.BROADCAST_VALUES: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        salted_join_df = join_lookup(skewed, lookup_df, ["key"], "left")
        assert collect_sorted_tuples(
            salted_join_df
        ) == expected and "SortMergeJoin" in plan_of(salted_join_df)
        assert (
            materialize(salted_join_df)
            .filter("key = 0")
            .select(spark_partition_id())
            .distinct()
            .count()
            > 1
        )


def test_join_by_features_treats_signed_zeros_as_equal(spark):
    points_df = make_points_df(spark, [[0.0, 1.0], [-0.0, 1.0], [1.0, 0.0]])
    counts_df = points_df.groupBy("features").count()
    assert collect_sorted_tuples(
        join_lookup_by_features(points_df, counts_df), "id", "count"
    ) == [(-20, 2), (-17, 2), (-14, 1)]


def test_skewed_group_is_ranked_with_range_partitioning(tiny_tasks, skewed):
    expected_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id) - 1"
    )
    assert collect_sorted_tuples(
        add_row_number(skewed, ["key"], ["id"], "place")
    ) == collect_sorted_tuples(expected_df)
    totals_df = add_running_total(skewed, [], ["id"], col("id"), "before")
    assert collect_sorted_tuples(totals_df, "id", "before") == [
        (n, n * (n - 1) // 2) for n in range(900)
    ]


def test_top_n_applies_partial_limit_before_shuffle(skewed, plan_of):
    assert "row_number(), 2, Partial" in plan_of(
        top_n_per_group(skewed, ["key"], ["id"], 2)
    )


def test_tiles_stay_balanced_in_dense_areas(spark, tiny_tasks, configured):
    points_df = with_group_id(
        make_points_df(spark, make_edge_case_points(3000, 3)).dropDuplicates(
            ["features"]
        ),
        None,
    )
    assert (
        Tiles.of(points_df)
        .points.groupBy("tile")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 90
    )
    with configured({limits.MAX_TILES: 5}):
        assert Tiles.of(points_df).tiling.n_tiles <= 6


def test_repartitioned_and_cached_table_is_not_reshuffled(spark, skewed, plan_of):
    def count_rows(left, right):
        yield {"n_left": len(left), "n_right": len(right)}

    with cached(repartition_by_keys(materialize(skewed), ["key"], 4)) as partitioned_df:
        partitioned_df.count()
        cogrouped_df = map_cogroups(
            partitioned_df, skewed, ["key"], count_rows, "n_left int, n_right int", 4
        )
        plan_above_cache_scan = plan_of(cogrouped_df).split("InMemoryTableScan")[0]
        assert "Exchange" not in plan_above_cache_scan
        assert collect_sorted_tuples(cogrouped_df) == collect_sorted_tuples(
            skewed.groupBy("key").agg(count("*"), count("id"))
        )


def test_derived_sales_columns_are_pruned(spark, data_dir, plan_of):
    plan = plan_of(SALES.unscaled_points(load(spark, data_dir, SALES.layout)))
    assert "w51" in plan and "normalized" not in plan and "product_code" not in plan
