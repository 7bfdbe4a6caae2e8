"""Add points to existing 2D embeddings by nearest-neighbour interpolation, without refitting the embeddings."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from covey.functions.matrices import group_indices
from covey.operators.blocks import Block, map_blocks
from covey.operators.neighbours import nearest_members
from covey.operators.skew import (
    join_lookup,
    join_lookup_by_features,
    explode_range,
    add_row_number,
)
from covey.operators.tiles import GROUP_COLUMN
from covey.operators.tsne import PERPLEXITY, neighbour_shares
from covey.runtime import materialize, materialize_with_count


def complete_views(
    points: DataFrame, views: DataFrame, perplexity: float = PERPLEXITY
) -> DataFrame:
    """Return ``(view_name, id, x, y, placed, nearest_distance)`` per point and view containing any of the points.

    Points already in a view keep their coordinates. Others get the mean coordinates of their nearest neighbours in
    feature space, weighted by t-SNE affinity at this perplexity. Duplicates are placed once and share coordinates.
    """
    points = materialize(points.select("id", "features"))
    embedded = materialize(views.select("view_name", "id", "x", "y").join(points, "id"))
    view_ids, n_views = materialize_with_count(
        add_row_number(
            embedded.select("view_name").distinct(), [], ["view_name"], GROUP_COLUMN
        )
    )
    members = join_lookup(embedded, view_ids, ["view_name"])
    existing = embedded.selectExpr(
        "view_name",
        "id",
        "x",
        "y",
        "false AS placed",
        "double(NULL) AS nearest_distance",
    )
    if not n_views:
        return existing

    point_view_pairs = points.withColumn(GROUP_COLUMN, explode_range(lit(n_views)))
    missing = materialize(
        point_view_pairs.join(members, [GROUP_COLUMN, "id"], "left_anti")
    )
    queries = materialize(
        missing.groupBy(GROUP_COLUMN, "features").agg(F.min("id").alias("id"))
    )
    neighbour_lists = nearest_members(
        queries, members, int(3 * perplexity + 1), carried=("x", "y")
    )
    coords = map_blocks(
        neighbour_lists.selectExpr(
            GROUP_COLUMN,
            "id",
            "neighbours.x",
            "neighbours.y",
            "neighbours.squared_distance AS squares",
        ),
        partial(_compute_neighbour_weights, perplexity=perplexity),
        f"{GROUP_COLUMN} bigint, id bigint, x double, y double, gap double",
    )
    placed = join_lookup_by_features(
        missing, queries.join(coords, [GROUP_COLUMN, "id"]).drop("id"), [GROUP_COLUMN]
    )
    return existing.union(
        join_lookup(placed, view_ids, [GROUP_COLUMN]).select(
            "view_name", "id", "x", "y", lit(True), "gap"
        )
    )


def _compute_neighbour_weights(lists: Block, perplexity: float):
    lengths = lists.lengths("squares")
    for length, rows in group_indices(lengths):
        flat_indices = (lengths.cumsum() - lengths)[rows, None] + np.arange(length)
        sq_dists = lists.flat("squares")[flat_indices]
        weights = neighbour_shares(sq_dists, perplexity)
        coords = {
            axis: (weights * lists.flat(axis)[flat_indices]).sum(axis=1)
            for axis in "xy"
        }
        yield {
            **lists.pick(GROUP_COLUMN, "id", rows=rows),
            **coords,
            "gap": np.sqrt(sq_dists[:, 0]),
        }
