"""Spatially partition points so that distance computations avoid a cross join.

A small sample determines how space is split into *tiles* with roughly equal row counts: dense areas get many
small tiles, which prevents skew. A *query* is a row with a position and a radius. It is replicated only to
the tiles whose bounding box is within that radius, and cogrouped with their *reference* points.

Independent datasets share one table through ``group_id``. Only groups too large for one tile are split.
The tile index sent to tasks has at most about ``spark.covey.maxTiles`` entries, regardless of the number of
rows or groups. When more tiles are needed, it lists *regions*, each of which is subdivided into tiles on the
executors. Their bounding boxes stay in a DataFrame, and routing queries to them takes one extra shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from covey.functions.matrices import group_indices
from covey.functions.space import (
    BoundingBoxes,
    LabelPredicate,
    KDPartitioner,
    leaves,
    split,
)
from covey.functions.vectors import uniform, vector
from covey.limits import MAX_TILES, TASK_ROWS
from covey.operators.blocks import (
    Block,
    KernelRows,
    map_cogroups,
    map_groups,
    make_vector_udf,
)
from covey.operators.skew import join_lookup, explode_range, top_n_per_group
from covey.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    rows_per_task,
    task_count,
)

GROUP_COLUMN = "group_id"
TILE_KEYS = [GROUP_COLUMN, "tile"]

# Tile id assigned to every point of a group that was not split.
WHOLE_GROUP = -1

_SAMPLE_PER_TILE = 64
_ROUTING_BATCH_SIZE = 512
_MAX_TILE_ID = 2**31 - 1
_BOX_COLUMNS = ("low", "high", "lowest_label", "highest_label")

# Maps each split group to its non-empty tiles or regions and their bounding boxes.
TileIndex = dict[int, tuple[np.ndarray, BoundingBoxes]]


def with_group_id(points: DataFrame, group_col: str | None) -> DataFrame:
    """Add ``group_id`` from a non-null integer column, or put all points in one group."""
    return points.withColumn(
        GROUP_COLUMN, (col(group_col) if group_col else lit(0)).cast("long")
    )


@dataclass(frozen=True)
class Tiling:
    """Spatial partitioners for the groups that are too large for one tile."""

    splits: dict[int, KDPartitioner]
    tile_rows: int

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        n_rows: int,
        tile_rows: int,
        position: Column,
        along_gaps: bool = False,
    ) -> Tiling:
        """Fit the splits on a sample of a few dozen positions per tile."""
        tile_rows = max(tile_rows, math.ceil(n_rows / MAX_TILES.of(points)))
        if round(n_rows / tile_rows) <= 1:
            return cls({}, tile_rows)
        sample_df, samples_per_tile = _sample_points(points, tile_rows)
        sample_df = sample_df.select(GROUP_COLUMN, "id", position.alias("position"))
        if n_rows * samples_per_tile / tile_rows > TASK_ROWS.of(points):
            n_sampled = count("*").over(Window.partitionBy(GROUP_COLUMN))
            sample_df = sample_df.withColumn("n_drawn", n_sampled).filter(
                col("n_drawn") >= 1.5 * samples_per_tile
            )
        sample = Block(sample_df.toArrow()).sorted_by("id")
        groups = (
            (group, rows)
            for group, rows in group_indices(sample[GROUP_COLUMN])
            if round(len(rows) / samples_per_tile) > 1
        )
        splits = {
            group: split(sample["position"][rows], samples_per_tile, along_gaps)[0]
            for group, rows in groups
        }
        return cls(splits, tile_rows)

    @property
    def n_tiles(self) -> int:
        """The maximum number of tiles in any group; 0 if no group was split."""
        return max(
            (len(partitioner.low) for partitioner in self.splits.values()), default=0
        )

    def locate(self, groups: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the tile id of each position within its group."""
        tiles = np.full(len(groups), WHOLE_GROUP)
        for group, rows in group_indices(groups):
            if group in self.splits:
                tiles[rows] = self.splits[group].cell_of(positions[rows])
        return tiles


@dataclass(frozen=True)
class Tiles:
    """Points with ``group_id`` and ``tile`` columns, and optionally an integer ``label``.

    ``on`` names the position column. Distances between positions must never exceed those between
    features, which holds for the features themselves and for any projection of them. If ``tiling``
    produces regions, each region is allocated ``stride`` tile ids.
    """

    points: DataFrame
    n_rows: int
    tiling: Tiling
    on: str = "features"
    stride: int | None = None

    @classmethod
    def of(
        cls, points: DataFrame, on: str = "features", tile_rows: int | None = None
    ) -> Tiles:
        """Assign tiles to points that have ``group_id`` and ``id``. Identical points must be deduplicated first."""
        points, n_rows = materialize_with_count(points)
        tile_rows = tile_rows or rows_per_task(points, n_rows)
        tiling = Tiling.fit(points, n_rows, tile_rows, col(on))
        tile = (
            make_vector_udf(tiling.locate, "int")(GROUP_COLUMN, on)
            if tiling.splits
            else lit(WHOLE_GROUP)
        )
        points = points.withColumn("tile", tile)
        if tiling.tile_rows == tile_rows:
            return cls(points, n_rows, tiling, on)

        # An odd stride prevents the first tiles of all regions from mapping to the same few partitions.
        stride = (_MAX_TILE_ID // (tiling.n_tiles + 1) - 1) | 1

        def assign_tile_ids(rows: Block, partitioner: KDPartitioner, cells: np.ndarray):
            region = int(rows["tile"][0])
            is_unsplit = region == WHOLE_GROUP and len(partitioner.low) == 1
            return {
                "cell": (
                    WHOLE_GROUP
                    if is_unsplit
                    else (region + 1) * stride + cells % stride
                )
            }

        subdivided = subdivide_tiles(
            points,
            n_rows,
            tile_rows,
            lambda rows: rows[on],
            assign_tile_ids,
            "cell int",
        )
        return cls(
            materialize(subdivided.withColumnRenamed("cell", "tile")),
            n_rows,
            tiling,
            on,
            stride,
        )

    @property
    def n_tiles(self) -> int:
        """The approximate maximum number of tiles in any group; 0 if it is certain that no group was split."""
        if self.stride is None:
            return self.tiling.n_tiles
        return max(self.tiling.n_tiles, 1) * math.ceil(
            self.tiling.tile_rows / rows_per_task(self.points, self.n_rows)
        )

    def holding(self, points: DataFrame) -> Tiles:
        """Return the same tiles over a subset or relabelling of the points, recomputing boxes and label ranges."""
        return replace(self, points=points)

    def each_tile(
        self, kernel: Callable[[Block], KernelRows], schema: str
    ) -> DataFrame:
        """Run ``kernel`` on the points of each tile."""
        return map_groups(
            self.points, TILE_KEYS, kernel, schema, self._partitions(self.n_rows)
        )

    def visit(
        self,
        queries: DataFrame,
        kernel: Callable[[Block, Block], KernelRows],
        schema: str,
        label_filter: LabelPredicate | None = None,
        nearest: int | None = None,
        n_queries: int | None = None,
        references: DataFrame | None = None,
        rows_per_salt: int | None = None,
    ) -> DataFrame:
        """Run ``kernel(queries, references)`` on each tile, with the queries whose ``radius`` reaches it.

        ``label_filter`` prunes tiles by their labels. ``nearest`` limits each query to that many of its
        nearest tiles. ``n_queries`` is required when the queries are not a subset of the tiled points.
        ``references`` replaces the points with a subset, for which the existing bounding boxes remain valid.
        ``rows_per_salt`` roughly caps the queries per call, for kernels with large output per query.
        """
        route_udf = make_vector_udf(
            _make_router(self.directory, label_filter, nearest), "array<int>"
        )
        target_tiles = route_udf(
            GROUP_COLUMN, self.on, "radius", "label" if label_filter else GROUP_COLUMN
        )
        routed = queries.withColumn(
            "tile", explode(target_tiles) if self.directory else lit(WHOLE_GROUP)
        )
        references = self.points if references is None else references
        n_rows = max(self.n_rows, n_queries or 0)
        if self.stride is not None:
            routed = self._forwarded(routed, label_filter, nearest, n_rows)
        return cogroup_tiles(
            routed,
            references,
            kernel,
            schema,
            n_rows,
            self._partitions(n_rows),
            rows_per_salt,
        )

    def _forwarded(
        self,
        queries: DataFrame,
        label_filter: LabelPredicate | None,
        nearest: int | None,
        n_rows: int,
    ) -> DataFrame:
        """Route each region-level query to the tiles of that region that are within its radius."""
        passthrough_schema = queries.drop(*TILE_KEYS).schema
        on = self.on

        def route_to_tiles(batch: Block, tiles: Block):
            tiles = tiles.sorted_by("cell")
            route = _make_router(
                {
                    tiles[GROUP_COLUMN][0]: (
                        tiles["cell"],
                        BoundingBoxes(**tiles.pick(*_BOX_COLUMNS)),
                    )
                },
                label_filter,
                nearest,
            )
            cells = route(
                batch[GROUP_COLUMN],
                batch[on],
                batch["radius"],
                batch["label" if label_filter else GROUP_COLUMN],
            )
            yield {**batch.unchanged(*passthrough_schema.names), "cells": cells}

        boxes = self._boxes.withColumns({"cell": col("tile"), "tile": self._region()})
        routed = cogroup_tiles(
            queries,
            boxes,
            route_to_tiles,
            f"{passthrough_schema.toDDL()}, cells array<int>",
            n_rows,
            self._partitions(n_rows),
        )
        return materialize(routed).withColumn("tile", explode("cells")).drop("cells")

    def _region(self) -> Column:
        return expr(f"int(tile div {self.stride} - 1)")

    def _partitions(self, n_rows: int) -> int:
        # Tiles of different groups map to partitions at random; extra partitions reduce collisions.
        return task_count(self.points, n_rows) * (
            3 if len(self.tiling.splits) > 1 else 1
        )

    @cached_property
    def directory(self) -> TileIndex:
        """The tile index, with the bounding boxes of every group that was split."""
        if not self.tiling.splits:
            return {}
        boxes = self._boxes
        if self.stride is not None:
            boxes = _merge_bounding_boxes(
                boxes.withColumn("tile", self._region()), self._n_axes
            )
        tiles = Block(boxes.filter(col("tile") != WHOLE_GROUP).toArrow()).sorted_by(
            "tile"
        )
        return {
            group: (
                tiles["tile"][rows],
                BoundingBoxes(**tiles.pick(*_BOX_COLUMNS, rows=rows)),
            )
            for group, rows in group_indices(tiles[GROUP_COLUMN])
        }

    @cached_property
    def _boxes(self) -> DataFrame:
        """The bounding box and label range of each tile."""
        label_col = "label" if "label" in self.points.columns else "tile"
        point_boxes = self.points.select(
            *TILE_KEYS, self.on, self.on, label_col, label_col
        ).toDF(*TILE_KEYS, *_BOX_COLUMNS)
        boxes = _merge_bounding_boxes(point_boxes, self._n_axes)
        return boxes if self.stride is None else materialize(boxes)

    @cached_property
    def _n_axes(self) -> int:
        if self.tiling.splits:
            return next(iter(self.tiling.splits.values())).low.shape[1]
        return (self.points.select(size(self.on)).first() or [1])[0]


def subdivide_tiles(
    points: DataFrame,
    n_rows: int,
    cell_rows: int,
    get_positions: Callable[[Block], np.ndarray],
    build_columns: Callable[[Block, KDPartitioner, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Split each tile into cells of about ``cell_rows`` points, without shuffling the whole tile to one task.

    Large tiles are salted, and every salt bucket derives the same splits from the tile's sample. ``tile`` is replaced by the
    columns of ``schema``, which ``build_columns`` computes from a bucket's points, the partitioner and each point's cell.
    """
    passthrough_schema = points.drop(*TILE_KEYS).schema
    random_sample, samples_per_cell = _sample_points(points, cell_rows)
    first_per_tile = top_n_per_group(points, TILE_KEYS, ["id"], 1).select(
        *points.columns
    )

    def split_tile(rows: Block, sample: Block):
        partitioner, _ = split(get_positions(sample.sorted_by("id")), samples_per_cell)
        yield {
            **rows.unchanged(*passthrough_schema.names),
            **build_columns(
                rows, partitioner, partitioner.cell_of(get_positions(rows))
            ),
        }

    sample = materialize(random_sample.union(first_per_tile))
    return cogroup_tiles(
        points,
        sample,
        split_tile,
        f"{passthrough_schema.toDDL()}, {schema}",
        n_rows,
        task_count(points, n_rows),
    )


def cogroup_tiles(
    queries: DataFrame,
    references: DataFrame,
    kernel: Callable[[Block, Block], KernelRows],
    schema: str,
    n_rows: int,
    n_partitions: int,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Run ``kernel`` on each tile's queries and reference points. ``n_rows`` is an upper bound on queries per tile."""
    keys, task_rows = TILE_KEYS, TASK_ROWS.of(queries)
    if n_rows > (rows_per_salt or task_rows):
        queries, references, n_salts = _salt_skewed_tiles(
            queries, references, rows_per_salt or 2 * task_rows
        )
        # Salt buckets can far outnumber tiles and map to partitions at random; extra partitions reduce collisions.
        keys = [GROUP_COLUMN, "lane", "tile"]
        n_partitions = n_partitions + 2 * n_salts
    return map_cogroups(queries, references, keys, kernel, schema, n_partitions).drop(
        "lane", "tile"
    )


def _sample_points(points: DataFrame, tile_rows: int) -> tuple[DataFrame, int]:
    """Return the sample used to fit the splits, and the expected number of sampled points per tile."""
    samples_per_tile = min(_SAMPLE_PER_TILE, tile_rows)
    return (
        points.filter(uniform(0, GROUP_COLUMN, "id") < samples_per_tile / tile_rows),
        samples_per_tile,
    )


def _merge_bounding_boxes(boxes: DataFrame, n_axes: int) -> DataFrame:
    """Merge ``boxes`` into one bounding box per tile."""
    return boxes.groupBy(*TILE_KEYS).agg(
        vector(f"min(low[{axis}])" for axis in range(n_axes)).alias("low"),
        vector(f"max(high[{axis}])" for axis in range(n_axes)).alias("high"),
        F.min("lowest_label").alias("lowest_label"),
        F.max("highest_label").alias("highest_label"),
    )


def _make_router(
    tile_index: TileIndex, label_filter: LabelPredicate | None, nearest: int | None
):
    def route(groups, positions, radii, labels) -> pa.Array:
        query_idx, tiles = [], []
        for group, members in group_indices(groups):
            if group not in tile_index:
                query_idx.append(members)
                tiles.append(np.full(len(members), WHOLE_GROUP))
                continue
            tile_ids, boxes = tile_index[group]
            for rows in (
                members[leaf]
                for leaf in leaves(positions[members], _ROUTING_BATCH_SIZE)
            ):
                nearby_boxes, distances = boxes.reached_by(
                    positions[rows], radii[rows], labels[rows], label_filter
                )
                if nearest:
                    np.put_along_axis(
                        distances,
                        np.argsort(distances, axis=1, kind="stable")[:, nearest:],
                        np.inf,
                        axis=1,
                    )
                row_idx, box_idx = np.nonzero(np.isfinite(distances))
                query_idx.append(rows[row_idx])
                tiles.append(tile_ids[nearby_boxes[box_idx]])
        query_idx = np.concatenate(query_idx)
        tiles = np.concatenate(tiles)
        order = np.argsort(query_idx, kind="stable")
        offsets = np.searchsorted(query_idx[order], np.arange(len(groups) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), tiles[order].astype(np.int32)
        )

    return route


def _salt_skewed_tiles(
    queries: DataFrame, references: DataFrame, rows_per_salt: int
) -> tuple[DataFrame, DataFrame, int]:
    """Salt the queries of skewed tiles, replicate reference points to each salt bucket (``lane``) and count the buckets."""
    required_salts = ceil(count("*") / rows_per_salt).alias("n_lanes")
    skewed_tiles, metrics = materialize_with_metrics(
        queries.groupBy(*TILE_KEYS).agg(required_salts).filter("n_lanes > 1"),
        total=coalesce(F.sum("n_lanes"), lit(0)),
    )
    n_salts = coalesce("n_lanes", lit(1))
    queries = join_lookup(queries, skewed_tiles, TILE_KEYS, "left").withColumn(
        "lane", pmod(xxhash64("id"), n_salts)
    )
    references = join_lookup(references, skewed_tiles, TILE_KEYS, "left").withColumn(
        "lane", explode_range(n_salts)
    )
    return queries.drop("n_lanes"), references.drop("n_lanes"), metrics["total"]
