"""Approximate nearest neighbours using NN-descent (Dong, Charikar and Li, 2011), iterated to a target recall.

A neighbour's neighbour is likely to be a neighbour. Each iteration partitions space into small tiles along randomly
rotated axes. Every point searches its tile's *candidate set*: the tile's own points and all their current neighbours.
Sharing one candidate set per tile turns the comparisons into matrix products, and a point is shuffled once to each
tile that references it. The candidates include the previous neighbours, so new lists replace old ones without a merge.

The per-point cost of an iteration is bounded by the candidate set size, regardless of table size. Recall is estimated
against an exact search on a few hundred sampled points, and iteration continues until it reaches the target.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, get, lit, size, when

from covey.functions.matrices import nearest_rows, project
from covey.functions.nearest import NearestIndex
from covey.functions.space import TOLERANCE
from covey.functions.vectors import uniform
from covey.limits import TASK_ROWS
from covey.operators.blocks import (
    Block,
    reduce_blocks,
    create_local_dataframe,
    map_cogroups,
    map_groups,
    make_vector_udf,
)
from covey.operators.neighbours import LIST_SCHEMA, exact_search, pack_lists
from covey.operators.pca import fit_components
from covey.operators.skew import join_lookup
from covey.operators.tiles import GROUP_COLUMN, TILE_KEYS, Tiles
from covey.runtime import (
    frees_stages,
    materialize,
    materialize_with_count,
    rows_per_task,
    stage_with_metrics,
)

TARGET_RECALL = 0.95

_RECALL_SAMPLE_SIZE = 400
_DIRECTIONS = 8

# Minimum neighbour list length during the search, even when k is smaller.
_MIN_NEIGHBOURS = 30

# Candidate set size as a multiple of the per-task row limit, assuming no neighbour lists in the tile overlap.
_NEIGHBOURHOOD_TASKS = 4

# Early stopping: the search has stalled if recall improves by less than _LEAST_GAIN over _PATIENCE iterations.
_PATIENCE, _LEAST_GAIN = 3, 0.003

_PASSTHROUGH_COLUMNS = {
    "features": "array<double>",
    "copy_no": "int",
    "true_limit": "double",
}


@frees_stages
def descent_search(
    candidates: DataFrame,
    dim: int,
    k: int,
    recall: float = TARGET_RECALL,
    seed: int = 0,
) -> DataFrame:
    """Run an approximate search for ``neighbour_lists`` until the sampled points reach the target ``recall``.

    Neighbour lists have full length and exact distances. All points must belong to a single group. Falls back
    to exact search if recall stalls below the target.
    """
    candidates, n_rows = materialize_with_count(candidates)
    k, search_k = min(k, n_rows), min(max(k, _MIN_NEIGHBOURS), n_rows)
    if k < 2:
        return exact_search(candidates, dim, 1)
    max_tile_rows = _NEIGHBOURHOOD_TASKS * TASK_ROWS.of(candidates) // search_k
    tile_rows = max(min(rows_per_task(candidates, n_rows), max_tile_rows), 2 * search_k)
    axes = fit_components(candidates, dim).top(min(dim, _DIRECTIONS)).axes
    rng = np.random.default_rng(seed)
    vectors_df = materialize(candidates.select("id", "features"))

    queries_df = candidates.join(
        broadcast(_compute_exact_kth_distances(candidates, k, seed)), "id", "left"
    )
    queries_df = queries_df.withColumn("limit", lit(np.inf))
    true_positives = F.filter(
        F.slice("neighbours.squared_distance", 2, k - 1),
        lambda sq_dist: sq_dist <= col("true_limit"),
    )
    metric_exprs = {
        "recall": avg(
            when(col("true_limit").isNotNull(), size(true_positives) / (k - 1))
        ),
        "shortest": F.min(size("neighbours")),
    }
    recall_history = []
    for iteration in count():
        rotated_axes = np.linalg.qr(rng.normal(size=(len(axes), len(axes))))[0] @ axes
        neighbours_df, metrics = stage_with_metrics(
            _search_neighbourhoods(
                queries_df, vectors_df, rotated_axes, tile_rows, search_k
            ),
            **metric_exprs,
        )
        recall_history.append(metrics["recall"])
        if metrics["recall"] >= recall and metrics["shortest"] >= k:
            return neighbours_df.filter("copy_no = 1").selectExpr(
                GROUP_COLUMN, "features", f"slice(neighbours, 1, {k}) AS neighbours"
            )
        if (
            iteration >= _PATIENCE
            and recall_history[-1] - recall_history[-1 - _PATIENCE] < _LEAST_GAIN
        ):
            return exact_search(candidates, dim, k)
        max_sq_dist = coalesce(
            get("neighbours.squared_distance", search_k - 1), lit(np.inf)
        ).alias("limit")
        queries_df = neighbours_df.select(
            GROUP_COLUMN,
            "id",
            *_PASSTHROUGH_COLUMNS,
            col("neighbours.neighbour_id").alias("known"),
            max_sq_dist,
        )


def _compute_exact_kth_distances(points_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Compute ``(id, true_limit)``, each sampled point's squared ``k``-th nearest neighbour distance, in one scan."""
    sample = Block(
        points_df.orderBy(uniform(seed, "id")).limit(_RECALL_SAMPLE_SIZE).toArrow()
    ).pick("id", "features")
    sq_dists = reduce_blocks(
        points_df.select("features"),
        lambda block: nearest_rows(sample["features"], block["features"], k)[1],
        lambda left, right: np.sort(np.hstack([left, right]))[:, :k],
    )
    thresholds = {"id": sample["id"], "true_limit": sq_dists[:, -1] * (1 + TOLERANCE)}
    return create_local_dataframe(
        points_df.sparkSession, thresholds, "id bigint, true_limit double"
    )


def _search_neighbourhoods(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    axes: np.ndarray,
    tile_rows: int,
    k: int,
) -> DataFrame:
    """Tile the queries along ``axes`` and search each tile's candidates. ``known`` is absent in the first iteration."""
    position = make_vector_udf(partial(project, axes=axes), "array<double>")("features")
    tiles = Tiles.of(queries_df.withColumn("position", position), "position", tile_rows)
    tiled_queries_df = tiles.points.drop("known")
    n_partitions = math.ceil(tiles.n_rows / tile_rows)
    candidates_df = tiled_queries_df.select(*TILE_KEYS, "id", "features")
    if "known" in queries_df.columns:
        candidate_ids_df = map_groups(
            tiles.points.select(*TILE_KEYS, "id", "known"),
            TILE_KEYS,
            _emit_candidate_ids,
            "id long",
            n_partitions,
        )
        candidates_df = join_lookup(
            materialize(candidate_ids_df), vectors_df, ["id"], width=1 + axes.shape[1]
        ).select(candidates_df.columns)
    schema = ", ".join(
        [
            LIST_SCHEMA,
            *(
                f"{name} {data_type}"
                for name, data_type in _PASSTHROUGH_COLUMNS.items()
            ),
        ]
    )
    search_kernel = partial(_search_neighbourhood, axes=axes, k=k)
    return map_cogroups(
        tiled_queries_df, candidates_df, TILE_KEYS, search_kernel, schema, n_partitions
    ).drop("tile")


def _emit_candidate_ids(hosts: Block):
    yield {"id": pc.unique(np.concatenate([hosts["id"], hosts.flat("known")]))}


def _search_neighbourhood(hosts: Block, guests: Block, axes: np.ndarray, k: int):
    positions = np.vstack(
        [
            project(Block(batch)["features"], axes)
            for batch in guests.arrow.to_batches(2_048)
        ]
    )
    index = NearestIndex(guests["id"], guests["features"], positions, k)
    for query_idx, neighbour_idx, sq_dists in index.search(
        hosts["features"], hosts["position"], hosts["limit"]
    ):
        row_idx, neighbours = pack_lists(
            query_idx, guests["id"][neighbour_idx], sq_dists
        )
        yield {
            **Block(hosts.arrow.take(row_idx)).unchanged("id", *_PASSTHROUGH_COLUMNS),
            "neighbours": neighbours,
        }
