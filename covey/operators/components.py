"""Connected components of edge lists and fixed-radius neighbour graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from covey.functions.matrices import (
    exact_squared_distances,
    paired_squared_distances,
    union_sets,
)
from covey.functions.space import has_other_label, iter_candidate_blocks
from covey.limits import TASK_EDGES
from covey.operators.blocks import Block, map_groups
from covey.operators.skew import join_lookup, top_n_per_group
from covey.operators.tiles import GROUP_COLUMN, TILE_KEYS, WHOLE_GROUP, Tiles
from covey.runtime import (
    frees_stages,
    materialize,
    materialize_with_count,
    stage,
    task_count,
)

EDGE_SCHEMA = "left_id bigint, right_id bigint"

# Number of tiles each representative point probes. With this many tiles or fewer, that pre-pass saves no work.
_SAMPLED_TILES = 16

# Number of candidates compared with a leaf before rechecking which are already connected.
_LINK_BATCH_SIZE = 512


@frees_stages
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(group_id, id, component)`` for each node in the edge list ``(group_id, left_id, right_id)``.

    Each component is identified by its minimum node id. Until the graph fits in one task, it is contracted
    by replacing every node with the lowest-hash member of its neighbourhood, which shrinks any graph by a
    constant factor (Bögeholz, Brand and Todor, 2020). High-degree nodes do not cause skew, because
    the minimum is partially aggregated before the shuffle.
    """
    return _find_connected_components(edges, level=0)


def relabel(df: DataFrame, id_col: str, components_df: DataFrame) -> DataFrame:
    """Replace the ids in ``id_col`` with their component ids, leaving unmatched ids unchanged."""
    lookup_df = components_df.select(GROUP_COLUMN, col("id").alias(id_col), "component")
    joined_df = join_lookup(df, lookup_df, [GROUP_COLUMN, id_col], "left", width=3)
    return joined_df.withColumn(id_col, coalesce("component", id_col)).select(
        *df.columns
    )


@frees_stages
def link_within(tiles: Tiles) -> DataFrame:
    """Label each point with the minimum id reachable by hops of at most its group's ``radius``.

    Components are computed within each tile first, and then only points near a tile with a different label
    are shuffled. Neighbour pairs are never materialized, so dense and sparse regions cost about the same.
    """
    schema = "id bigint, features array<double>, radius double, label bigint"
    points_df = materialize(tiles.each_tile(_link_within_tile, schema))
    if not tiles.n_tiles:
        return points_df
    in_split_group = col("tile") != WHOLE_GROUP

    # When the radius spans many tiles, it is far cheaper to connect them using one representative per tile and label.
    while tiles.n_tiles > _SAMPLED_TILES:
        representatives_df = top_n_per_group(
            points_df.filter(in_split_group), [*TILE_KEYS, "label"], ["id"], 1
        )
        edges_df, n_edges = materialize_with_count(
            tiles.holding(points_df).visit(
                representatives_df,
                _link_across_tiles,
                EDGE_SCHEMA,
                has_other_label,
                _SAMPLED_TILES,
            )
        )
        if not n_edges:
            break
        points_df = stage(relabel(points_df, "label", connected_components(edges_df)))

    edges_df = tiles.holding(points_df).visit(
        points_df.filter(in_split_group),
        _link_across_tiles,
        EDGE_SCHEMA,
        has_other_label,
    )
    return relabel(points_df, "label", connected_components(edges_df))


def _find_connected_components(edges: DataFrame, level: int) -> DataFrame:
    edges, n_edges = materialize_with_count(
        edges.select(GROUP_COLUMN, "left_id", "right_id").filter("left_id != right_id")
    )
    if n_edges <= TASK_EDGES.of(edges):
        return map_groups(
            edges,
            [GROUP_COLUMN],
            _resolve_local_components,
            "id bigint, component bigint",
            task_count(edges, n_edges),
        )

    left_has_lower_hash = xxhash64(lit(level), "left_id") < xxhash64(
        lit(level), "right_id"
    )
    representatives_df = stage(
        edges.withColumn(
            "choice",
            when(left_has_lower_hash, col("left_id")).otherwise(col("right_id")),
        )
        .select(
            GROUP_COLUMN, "choice", explode(array("left_id", "right_id")).alias("id")
        )
        .groupBy(GROUP_COLUMN, "id")
        .agg(min_by("choice", xxhash64(lit(level), "choice")).alias("component"))
    )
    contracted_df = relabel(
        relabel(edges, "left_id", representatives_df), "right_id", representatives_df
    ).selectExpr(
        GROUP_COLUMN,
        "least(left_id, right_id) AS left_id",
        "greatest(left_id, right_id) AS right_id",
    )
    labelled_df = stage(
        relabel(
            representatives_df.toDF(GROUP_COLUMN, "id", "mark"),
            "mark",
            _find_connected_components(contracted_df.distinct(), level + 1),
        )
    )
    min_ids_df = labelled_df.groupBy(GROUP_COLUMN, "mark").agg(
        F.min("id").alias("component")
    )
    return join_lookup(labelled_df, min_ids_df, [GROUP_COLUMN, "mark"], width=3).select(
        GROUP_COLUMN, "id", "component"
    )


def _resolve_local_components(edges: Block):
    ids, endpoint_idx = np.unique(
        np.concatenate([edges["left_id"], edges["right_id"]]), return_inverse=True
    )
    yield {
        "id": ids,
        "component": ids[union_sets(np.arange(len(ids)), *np.split(endpoint_idx, 2))],
    }


def _link_within_tile(tile: Block):
    all_idx = np.arange(len(tile))
    labels = _compute_linked_labels(
        tile["features"], tile["id"], tile["radius"][0], all_idx, all_idx
    )
    yield {**tile.pick("id", "features", "radius"), "label": labels}


def _link_across_tiles(visitors: Block, residents: Block):
    points, labels = (
        np.concatenate([visitors[name], residents[name]])
        for name in ("features", "label")
    )
    new_labels = _compute_linked_labels(
        points,
        labels,
        visitors["radius"][0],
        *np.split(np.arange(len(points)), [len(visitors)]),
    )
    _, unique_idx = np.unique(labels, return_index=True)
    changed_idx = unique_idx[new_labels[unique_idx] != labels[unique_idx]]
    yield {"left_id": new_labels[changed_idx], "right_id": labels[changed_idx]}


def _compute_linked_labels(
    points: np.ndarray,
    labels: np.ndarray,
    radius: float,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Connect query points to candidates within ``radius`` and return the minimum label in each point's component.

    Two cheap passes find most connections: points merge with their grid cell's representative (its first point),
    and then representatives merge with each other. The full search skips points that already share a label.
    """
    unique_labels, codes = np.unique(labels, return_inverse=True)
    cells = np.floor((points - points[0]) / (radius / 2 or 1.0))
    order = np.lexsort(cells.T)
    is_cell_start = np.append(True, (cells[order[1:]] != cells[order[:-1]]).any(axis=1))
    representatives = order[is_cell_start]
    assigned_representatives = representatives[is_cell_start.cumsum() - 1]
    within_radius = (
        np.sqrt(
            paired_squared_distances(points[order], points[assigned_representatives])
        )
        <= radius
    )
    roots = union_sets(
        np.arange(len(unique_labels)),
        codes[order[within_radius]],
        codes[assigned_representatives[within_radius]],
    )
    if 2 * len(representatives) < len(points):
        roots = _union_within_radius(
            points, codes, roots, radius, representatives, representatives
        )
    return unique_labels[
        _union_within_radius(points, codes, roots, radius, query_idx, candidate_idx)[
            codes
        ]
    ]


def _union_within_radius(
    points: np.ndarray,
    codes: np.ndarray,
    roots: np.ndarray,
    radius: float,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Return the union-find roots after merging every query-candidate pair within ``radius``."""
    unique_roots, code_to_set = np.unique(roots, return_inverse=True)
    set_ids = code_to_set[codes]
    parents = np.arange(len(unique_roots))
    if len(parents) == 1:
        return roots
    radii = np.full(len(query_idx), radius)
    set_labels = (set_ids[query_idx], set_ids[candidate_idx])
    for leaf, nearby in iter_candidate_blocks(
        points[query_idx], radii, points[candidate_idx], set_labels
    ):
        rows = query_idx[leaf]
        pending = candidate_idx[nearby]
        while len(pending):
            batch = pending[:_LINK_BATCH_SIZE]
            pending = pending[_LINK_BATCH_SIZE:]
            rows = rows[np.argsort(parents[set_ids[rows]], kind="stable")]
            query_sets, starts = np.unique(parents[set_ids[rows]], return_index=True)
            within_radius = (
                np.sqrt(exact_squared_distances(points[rows], points[batch])) <= radius
            )
            set_idx, match_idx = np.nonzero(
                np.logical_or.reduceat(within_radius, starts)
            )
            parents = union_sets(
                parents, query_sets[set_idx], set_ids[batch[match_idx]]
            )
            if (parents[query_sets] == parents[query_sets[0]]).all():
                pending = pending[parents[set_ids[pending]] != parents[query_sets[0]]]
    return unique_roots[parents[code_to_set]]
