"""Test that task sizes stay bounded and results stay exact when a table exceeds the tile directory limit."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from covey import limits
from covey.operators.tiles import Tiles, with_group_id
from tests.support import TINY_LIMITS, make_points_df

# One group spans multiple regions, one spans multiple tiles in a single region, and two fit in a single tile.
GROUPS = np.repeat([7, -1, 2**40, 5], [1300, 280, 19, 1])


@pytest.fixture(autouse=True)
def two_regions(configured):
    with configured({**TINY_LIMITS, limits.MAX_TILES: 2}):
        yield


def test_task_size_stays_bounded_for_large_tables(spark):
    points = np.random.default_rng(0).normal(size=(len(GROUPS), 2))
    tiles = Tiles.of(
        with_group_id(make_points_df(spark, points, plant=GROUPS), "plant")
    )

    def count_rows(query_points, tile_points):
        yield {"n_visitors": len(query_points), "n_residents": len(tile_points)}

    query_df = tiles.points.withColumn("radius", lit(0.05))
    task_sizes = tiles.visit(
        query_df, count_rows, "n_visitors int, n_residents int"
    ).collect()
    assert [len(regions) for regions, _ in tiles.directory.values()] == [2]
    assert (
        max(row.n_residents for row in task_sizes)
        <= 1.1 * TINY_LIMITS[limits.TASK_ROWS]
    )
    assert sum(row.n_residents for row in task_sizes) == len(points)
    assert sum(row.n_visitors for row in task_sizes) < 1.5 * len(points)
