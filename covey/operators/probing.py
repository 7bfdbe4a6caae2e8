"""Approximate nearest neighbours from an inverted file (Sivic and Zisserman, 2003), tuned to a recall.

Points are filed under the nearest of many k-means centres, and each searches only the cells of its few
nearest centres. How many that must be is measured on the data: some hundred points are searched exactly,
and the ranks of the cells that hold their true neighbours decide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from covey.functions.matrices import (
    smallest_k_per_row,
    nearest_pairs,
    nearest_row,
    nearest_rows,
    paired_squared_distances,
    approx_squared_distances,
    row_chunks,
    group_indices,
    shortlist,
)
from covey.functions.space import leaves
from covey.functions.vectors import uniform
from covey.limits import BROADCAST_VALUES
from covey.operators.blocks import Block, reduce_blocks, map_groups, make_vector_udf
from covey.operators.kmeans import lloyd_steps
from covey.operators.neighbours import (
    LIST_SCHEMA,
    exact_search,
    merge_lists,
    pack_lists,
)
from covey.operators.tiles import TILE_KEYS, cogroup_tiles
from covey.runtime import (
    materialize,
    materialize_with_count,
    rows_per_task,
    rebalance_partitions,
    task_count,
)

TARGET_RECALL = 0.95

_RECALL_SAMPLE_SIZE = 400
_QUERY_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class _Cells:
    """Centres in spatial order. Laid end to end, their cells are cut into tiles of ``tile_rows`` rows."""

    centres: np.ndarray
    sizes: np.ndarray
    tile_rows: int

    def nearest(self, points: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` cells nearest to each point, its own first."""
        chunks = approx_squared_distances(points, self.centres)
        return np.vstack(
            [
                np.argsort(squares, axis=1)[:, :count].astype(np.int32)
                for _, squares, _ in chunks
            ]
        )

    def tile_of(self, cells: np.ndarray, draws: np.ndarray | float) -> np.ndarray:
        """The tile of a point in each cell; ``draws`` in [0, 1] spread a large cell over its tiles."""
        starts = np.cumsum(self.sizes) - self.sizes
        return (
            starts[cells] + np.rint(draws * (self.sizes[cells] - 1)).astype(np.int64)
        ) // self.tile_rows

    def tiles_holding(self, probes: np.ndarray) -> list[np.ndarray]:
        """For each row of cells, the tiles that hold any of their points."""
        cells, places = np.unique(probes, return_inverse=True)
        firsts = self.tile_of(cells, 0.0)
        lasts = self.tile_of(cells, 1.0)
        tiles = np.unique(
            np.concatenate(
                [np.arange(first, last + 1) for first, last in zip(firsts, lasts)]
            )
        )
        holds = (firsts[:, None] <= tiles) & (tiles <= lasts[:, None])
        return [tiles[wanted] for wanted in holds[places].any(axis=1)]


def probing_search(
    candidates: DataFrame,
    dim: int,
    k: int,
    recall: float = TARGET_RECALL,
    seed: int = 0,
) -> DataFrame:
    """A search for ``neighbour_lists`` that finds about the share ``recall`` of the true neighbours.

    Lists have their full length and true distances. The points must form a single group.
    """
    candidates, n_rows = materialize_with_count(candidates)
    n_cells = min(
        math.isqrt(n_rows), n_rows // k, BROADCAST_VALUES.of(candidates) // dim
    )
    if n_cells < 2:
        return exact_search(candidates, dim, k)
    candidates = materialize(rebalance_partitions(candidates, n_rows))
    sample = Block(
        candidates.orderBy(uniform(seed, "id"))
        .limit(n_cells + _RECALL_SAMPLE_SIZE)
        .toArrow()
    )["features"]
    cells = _fit_cells(candidates, sample[:n_cells], rows_per_task(candidates, n_rows))
    partitions = task_count(candidates, n_rows)
    n_probes = _estimate_probe_count(
        candidates, cells.centres, sample[n_cells:], k, recall
    )

    probe = make_vector_udf(partial(cells.nearest, count=n_probes), "array<int>")
    tile_of = make_vector_udf(cells.tile_of, "int")
    filed = materialize(
        candidates.withColumn("probes", probe("features"))
        .withColumn("cell", col("probes")[0])
        .withColumn("tile", tile_of("cell", uniform(seed + 1, "id")))
    )
    schema = f"{LIST_SCHEMA}, features array<double>, radius double, cell int, probes array<int>, tiles array<int>"
    at_home = materialize(
        map_groups(
            filed,
            TILE_KEYS,
            partial(_init_neighbour_lists, cells=cells, k=k),
            schema,
            partitions,
        )
    )
    visits = at_home.withColumn("tile", explode("tiles")).drop("neighbours", "tiles")
    abroad = cogroup_tiles(
        visits,
        filed.drop("probes"),
        partial(_search_probes, k=k),
        LIST_SCHEMA,
        n_rows,
        partitions,
    )
    return merge_lists(at_home, abroad, k)


def _fit_cells(points: DataFrame, starts: np.ndarray, tile_rows: int) -> _Cells:
    (first,) = lloyd_steps(points, [starts])
    (second,) = lloyd_steps(
        points, [first.means[np.concatenate(leaves(first.means, 1))]]
    )
    occupied = second.centres.sizes > 0
    return _Cells(
        second.centres.positions[occupied], second.centres.sizes[occupied], tile_rows
    )


def _estimate_probe_count(
    points: DataFrame, centres: np.ndarray, trials: np.ndarray, k: int, recall: float
) -> int:
    """How many of its nearest cells a trial point must search to meet ``recall`` of its true neighbours."""

    def nearest_in_block(block: Block) -> np.ndarray:
        found, squares = nearest_rows(trials, block["features"], k)
        return np.vstack([squares, nearest_row(block["features"], centres)[0][found]])

    def nearest_in_both(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        both = np.hstack([left, right])
        order = np.lexsort((both[len(trials) :], both[: len(trials)]))[:, :k]
        return np.take_along_axis(both, np.vstack([order, order]), axis=1)

    true_cells = reduce_blocks(
        points.select("features"), nearest_in_block, nearest_in_both
    )[len(trials) :].astype(int)
    ranks = [
        paired_squared_distances(centres, trial).argsort().argsort()[found]
        for trial, found in zip(trials, true_cells)
    ]
    return int(np.quantile(ranks, recall, method="higher")) + 1


def _init_neighbour_lists(tile: Block, cells: _Cells, k: int):
    """A first full list for each point from its own cell and those filed next to it, and the tiles to visit."""
    tile = tile.sorted_by("cell", "id")
    for _, members in group_indices(tile["cell"]):
        margin = max(0, 2 * k - len(members))
        near = np.arange(
            max(members[0] - margin, 0), min(members[-1] + 1 + margin, len(tile))
        )
        near = near[np.argsort(tile["id"][near])]
        rows = members[tile["copy_no"][members] == 1]
        if not len(rows):
            continue
        seekers, found, squares = nearest_pairs(
            tile["features"][rows], tile["features"][near], k
        )
        is_full = len(near) >= k
        probes = (
            tile["probes"][rows]
            if is_full
            else np.tile(np.arange(len(cells.sizes)), (len(rows), 1))
        )
        yield {
            **tile.pick("id", "features", "cell", rows=rows),
            "neighbours": pack_lists(seekers, tile["id"][near[found]], squares)[1],
            "radius": np.sqrt(squares[k - 1 :: k]) if is_full else np.inf,
            "probes": probes,
            "tiles": [tiles.astype(np.int32) for tiles in cells.tiles_holding(probes)],
        }


def _search_probes(visitors: Block, residents: Block, k: int):
    """For each visitor, the ``k`` nearest residents within its radius among the cells that it probes."""
    residents = residents.sorted_by("id")
    members_of = dict(group_indices(residents["cell"]))
    others = residents["features"]
    # Visitors from the same cell probe much the same cells, which makes for few and large matrix products.
    together = visitors.arrow.take(np.lexsort((visitors["id"], visitors["cell"])))
    for batch in map(Block, together.to_batches(_QUERY_BATCH_SIZE)):
        seekers, found = _find_nearest_in_probed_cells(batch, others, members_of, k)
        squares = np.empty(len(found))
        for pairs in row_chunks(len(found), others.shape[1]):
            squares[pairs] = paired_squared_distances(
                batch["features"][seekers[pairs]], others[found[pairs]]
            )
        gainers, lists = pack_lists(seekers, residents["id"][found], squares)
        yield {"id": batch["id"][gainers], "neighbours": lists}


def _find_nearest_in_probed_cells(
    batch: Block, others: np.ndarray, members_of: dict[int, np.ndarray], k: int
):
    """Pairs of positions in ``batch`` and in ``others``, at most ``k`` for each of the former, in its order."""
    limits = np.square(batch["radius"])
    askers = np.repeat(np.arange(len(batch)), batch.lengths("probes"))
    pool = [(askers[:0], askers[:0], limits[:0])]

    def best_of_pool():
        seekers, found, squares = map(np.concatenate, zip(*pool))
        kept = smallest_k_per_row(seekers, squares, k)
        return seekers[kept], found[kept], squares[kept]

    for cell, requests in sorted(
        group_indices(batch.flat("probes")), key=lambda run: -len(run[1])
    ):
        if cell in members_of:
            rows, members = askers[requests], members_of[cell]
            seekers, found, squares = shortlist(
                batch["features"][rows], others[members], k, limits[rows]
            )
            pool.append((rows[seekers], members[found], squares))
        if sum(len(squares) for _, _, squares in pool) > 2 * k * len(batch):
            # Whoever has a full list by now accepts only nearer points from the remaining cells.
            seekers, found, squares = best_of_pool()
            pool, counts = [(seekers, found, squares)], np.bincount(
                seekers, minlength=len(batch)
            )
            limits[counts == k] = np.abs(squares[counts.cumsum()[counts == k] - 1])
    return best_of_pool()[:2]
