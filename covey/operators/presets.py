"""Score points against stored sets of centres, given as a table ``(preset, cluster_no, centre)``."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, struct, xxhash64

from covey.functions.matrices import nearest_row, sum_by_label
from covey.functions.vectors import vector
from covey.limits import BROADCAST_VALUES
from covey.operators.blocks import Block, map_blocks, map_cogroups
from covey.operators.skew import explode_range
from covey.runtime import materialize_with_count, task_count

_ASSIGNED_SCHEMA = "preset string, id bigint, cluster_no int, squared_distance double, offset array<double>"
_TOTALS_SCHEMA = "preset string, cluster_no int, n_points bigint, inertia double, offset array<double>"


@dataclass(frozen=True)
class Preset:
    """A named set of centres, sorted by ascending cluster number."""

    name: str
    cluster_nos: np.ndarray
    positions: np.ndarray


def collect_presets_if_small(centres: DataFrame, dim: int) -> list[Preset] | None:
    """Collect the presets to the driver, or return ``None`` if they exceed the broadcast limit."""
    max_centres = _centres_per_task(centres, dim)
    block = Block(
        centres.select("preset", "cluster_no", "centre")
        .limit(max_centres + 1)
        .toArrow()
    )
    return _build_presets(block) if len(block) <= max_centres else None


def assign_to_presets(points: DataFrame, centres: DataFrame, dim: int) -> DataFrame:
    """Return the nearest ``cluster_no`` (lowest on ties), ``squared_distance`` and ``offset`` per preset and point.

    Centres within the broadcast limit are sent to every task, avoiding a shuffle. Otherwise they are hashed into
    buckets, each bucket is compared with all points, and the nearest centre across buckets is selected.
    """
    points = points.select("id", "features")
    presets = collect_presets_if_small(centres, dim)
    if presets is not None:
        return map_blocks(
            points, lambda block: _assign_block(block, presets), _ASSIGNED_SCHEMA
        )

    points, n_points = materialize_with_count(points)
    n_buckets = math.ceil(centres.count() / _centres_per_task(centres, dim))
    n_shards = task_count(points, n_points)
    replicated_points = points.withColumn(
        "lane", pmod(xxhash64("id"), n_shards)
    ).withColumn("page", explode_range(lit(n_buckets)))
    bucketed_centres = centres.withColumn(
        "page", pmod(xxhash64("preset", "cluster_no"), n_buckets)
    )
    candidates = map_cogroups(
        replicated_points,
        bucketed_centres.withColumn("lane", explode_range(lit(n_shards))),
        ["page", "lane"],
        lambda block, bucket: _assign_block(block, _build_presets(bucket)),
        _ASSIGNED_SCHEMA,
        max(n_buckets, n_shards),
    )
    nearest = candidates.groupBy("preset", "id").agg(
        F.min(struct("squared_distance", "cluster_no", "offset")).alias("best")
    )
    return nearest.select(
        "preset", "id", "best.cluster_no", "best.squared_distance", "best.offset"
    )


def init_centre_totals(centres: DataFrame, dim: int) -> DataFrame:
    """Return zero totals for each centre, the initial state for :func:`aggregate_centre_totals`."""
    return centres.selectExpr(
        "preset",
        "cluster_no",
        "0L AS n_points",
        "0D AS inertia",
        f"array_repeat(0D, {dim}) AS offset",
    )


def aggregate_centre_totals(
    points: DataFrame, centres: DataFrame, dim: int, earlier: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``n_points``, ``inertia`` and summed ``offset`` over the points nearest to each centre.

    Every centre has a row. The totals are additive, so passing ``earlier`` totals updates them incrementally.
    """
    presets = collect_presets_if_small(centres, dim)
    if presets is not None:
        partials = map_blocks(
            points.select("features"),
            lambda block: _aggregate_block(block, presets),
            _TOTALS_SCHEMA,
        )
    else:
        assignments = assign_to_presets(points, centres, dim)
        partials = assignments.selectExpr(
            "preset", "cluster_no", "1L", "squared_distance", "offset"
        )
    return (
        (init_centre_totals(centres, dim) if earlier is None else earlier)
        .union(partials)
        .groupBy("preset", "cluster_no")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.sum("inertia").alias("inertia"),
            vector(f"sum(offset[{i}])" for i in range(dim)).alias("offset"),
        )
    )


def compute_preset_inertia(
    points: DataFrame, centres: DataFrame, dim: int
) -> DataFrame:
    """Return each preset's inertia and its counts of centres, non-empty clusters and points."""
    return (
        aggregate_centre_totals(points, centres, dim)
        .groupBy("preset")
        .agg(
            count("*").alias("n_centres"),
            count_if(col("n_points") > 0).alias("n_used"),
            F.sum("n_points").alias("n_points"),
            F.sum("inertia").alias("inertia"),
        )
    )


def _centres_per_task(centres: DataFrame, dim: int) -> int:
    return max(1, BROADCAST_VALUES.of(centres) // dim)


def _build_presets(block: Block) -> list[Preset]:
    block = block.sorted_by("preset", "cluster_no")
    groups = (
        (name, list(indices))
        for name, indices in groupby(range(len(block)), key=block["preset"].__getitem__)
    )
    return [
        Preset(name, block["cluster_no"][indices], block["centre"][indices])
        for name, indices in groups
    ]


def _aggregate_block(block: Block, presets: list[Preset]):
    for preset in presets:
        nearest, sq_dists = nearest_row(block["features"], preset.positions)
        used_indices, codes, counts = np.unique(
            nearest, return_inverse=True, return_counts=True
        )
        yield {
            "preset": preset.name,
            "cluster_no": preset.cluster_nos[used_indices],
            "n_points": counts,
            "inertia": np.bincount(codes, sq_dists),
            "offset": sum_by_label(
                codes, block["features"] - preset.positions[nearest], len(used_indices)
            ),
        }


def _assign_block(block: Block, presets: list[Preset]):
    for preset in presets:
        nearest, sq_dists = nearest_row(block["features"], preset.positions)
        yield {
            "preset": preset.name,
            "id": block["id"],
            "cluster_no": preset.cluster_nos[nearest],
            "squared_distance": sq_dists,
            "offset": block["features"] - preset.positions[nearest],
        }
