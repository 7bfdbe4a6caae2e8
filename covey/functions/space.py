"""NumPy spatial indexing helpers: k-d tree partitioning and radius queries over bounding boxes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Target number of points per leaf; each leaf is compared as one dense matrix.
LEAF_ROWS = 96

# Relative pruning tolerance, so that rounding error never excludes a point exactly on the radius.
TOLERANCE = 1e-9

_BOX_BATCH_SIZE = 8_192

# Given a query point's label and a box's min and max labels, returns whether the box should be searched.
LabelPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def has_other_label(
    label: np.ndarray, lowest: np.ndarray, highest: np.ndarray
) -> np.ndarray:
    """Return whether the box contains a point whose label differs from the query label."""
    return (lowest != label) | (highest != label)


def has_lower_label(
    label: np.ndarray, lowest: np.ndarray, highest: np.ndarray
) -> np.ndarray:
    """Return whether the box contains a point whose label is less than the query label."""
    return lowest < label


@dataclass(frozen=True)
class KDPartitioner:
    """A k-d tree that partitions the whole space into numbered cells using axis-aligned splits.

    ``child`` holds an internal node's lower child (the upper child is at the next index), or ``-1 - cell`` for a leaf.
    ``low`` and ``high`` are the bounds of each cell, infinite on unbounded sides.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def cell_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        node = np.zeros(len(positions), dtype=np.int64)
        while len(rows := np.flatnonzero(self.child[node] > 0)):
            parents = node[rows]
            node[rows] = self.child[parents] + (
                positions[rows, self.axis[parents]] > self.cut[parents]
            )
        return -1 - self.child[node]


def split(
    positions: np.ndarray, size: float, along_gaps: bool = False
) -> tuple[KDPartitioner, list[np.ndarray]]:
    """Split on the highest-variance axis into cells of about ``size`` points. Return the tree and each cell's rows.

    ``along_gaps`` prefers splits in low-density regions over equally sized cells.
    """
    columns = np.ascontiguousarray(positions.T)
    find_split = _find_sparsest_split if along_gaps else _find_balanced_split
    unbounded = np.full(len(columns), np.inf)
    nodes = [None]
    cells = []
    stack = [(0, np.arange(len(positions)), -unbounded, unbounded)]
    while stack:
        node, rows, low, high = stack.pop()
        n_cells = round(len(rows) / size)
        if n_cells <= 1 or (best_split := find_split(columns, rows, n_cells)) is None:
            nodes[node] = (0, 0.0, -1 - len(cells))
            cells.append((rows, low, high))
            continue
        axis, threshold = best_split
        is_above = columns[axis, rows] > threshold
        axis_mask = np.arange(len(columns)) == axis
        nodes[node] = (axis, threshold, len(nodes))
        stack.append(
            (len(nodes) + 1, rows[is_above], np.where(axis_mask, threshold, low), high)
        )
        stack.append(
            (len(nodes), rows[~is_above], low, np.where(axis_mask, threshold, high))
        )
        nodes += [None, None]
    cell_rows, lows, highs = zip(*cells)
    return KDPartitioner(
        *map(np.array, zip(*nodes)), np.array(lows), np.array(highs)
    ), list(cell_rows)


def leaves(positions: np.ndarray, size: int = LEAF_ROWS) -> list[np.ndarray]:
    """Group the row indices of ``positions`` into k-d tree leaves of about ``size`` points."""
    return split(positions, size)[1]


@dataclass(frozen=True)
class BoundingBoxes:
    """Bounding boxes of point sets, with the label range of each set."""

    low: np.ndarray
    high: np.ndarray
    lowest_label: np.ndarray
    highest_label: np.ndarray

    def reached_by(
        self,
        leaf: np.ndarray,
        radii: np.ndarray,
        labels: np.ndarray | None = None,
        predicate: LabelPredicate | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the boxes near a compact ``leaf`` of query points, and the squared point-to-box distances.

        A distance is infinite if the box is outside the point's radius or fails ``predicate`` for its label.
        """
        sq_radii = np.square(radii * (1 + TOLERANCE))
        axis_gaps = np.maximum(
            np.maximum(self.low - leaf.max(axis=0), leaf.min(axis=0) - self.high), 0
        )
        boxes = np.flatnonzero(
            np.einsum("ij,ij->i", axis_gaps, axis_gaps) <= sq_radii.max()
        )
        if predicate:
            unique_labels, label_indices = np.unique(labels, return_inverse=True)
            is_match = predicate(
                unique_labels[:, None],
                self.lowest_label[boxes],
                self.highest_label[boxes],
            )
            boxes = boxes[is_match.any(axis=0)]
            is_match = is_match[:, is_match.any(axis=0)]
        sq_dists = (
            np.where(is_match[label_indices], 0.0, np.inf)
            if predicate
            else np.zeros((len(leaf), len(boxes)))
        )
        for values, low, high in zip(
            leaf.T[:, :, None], self.low[boxes].T, self.high[boxes].T
        ):
            sq_dists += np.square(values - np.minimum(np.maximum(values, low), high))
        return boxes, np.where(sq_dists <= sq_radii[:, None], sq_dists, np.inf)


class LeafIndex:
    """A spatial index of k-d tree leaves and their bounding boxes, used to find candidate neighbours."""

    def __init__(
        self,
        positions: np.ndarray,
        labels: np.ndarray | None = None,
        size: int = LEAF_ROWS,
    ):
        self.splits, self.leaves = split(positions, size)
        order = np.concatenate(self.leaves)
        starts = np.cumsum([0, *map(len, self.leaves[:-1])])
        arrays = positions[order], order if labels is None else labels[order]
        self.boxes = BoundingBoxes(
            *(
                ufunc.reduceat(arr, starts)
                for arr in arrays
                for ufunc in (np.minimum, np.maximum)
            )
        )

    def near(
        self,
        leaf: np.ndarray,
        radii: np.ndarray,
        labels: np.ndarray | None = None,
        predicate: LabelPredicate | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the compact ``leaf``'s points with a box in range, and candidate rows, nearest box first."""
        boxes, sq_dists = self.boxes.reached_by(leaf, radii, labels, predicate)
        min_sq_dists = sq_dists.min(axis=0)
        in_range = boxes[
            np.argsort(min_sq_dists, kind="stable")[: np.isfinite(min_sq_dists).sum()]
        ]
        return np.isfinite(sq_dists).any(axis=1), np.concatenate(
            [boxes[:0], *(self.leaves[box] for box in in_range)]
        )


class BoxTree:
    """A balanced k-d tree for batched queries. Each node stores its bounding box and its rows' minimum ``marks`` value.

    Each row of ``leaves`` holds one leaf's point indices; some indices are repeated to pad all leaves to equal length.
    """

    def __init__(self, positions: np.ndarray, marks: np.ndarray, leaf_size: int):
        depth = ((len(positions) - 1) // leaf_size).bit_length()
        n_padded = -(-len(positions) // 2**depth) * 2**depth
        columns = np.ascontiguousarray(positions.T)
        rows = (np.arange(n_padded) * len(positions) // n_padded)[None]
        for _ in range(depth):
            axes = (
                columns.take(rows[:, :: rows.shape[1] // 16 + 1].T, axis=1)
                .var(axis=1)
                .argmax(axis=0)
            )
            order = np.argpartition(
                columns.take(axes[:, None] * len(positions) + rows),
                rows.shape[1] // 2,
                axis=1,
            )
            rows = np.take_along_axis(rows, order, axis=1).reshape(2 * len(rows), -1)
        self.leaves = rows
        self.columns = columns.take(rows, axis=1)
        self.marks = marks[rows]
        self.leaf_of = np.empty(len(positions), dtype=np.int64)
        self.leaf_of[rows] = np.arange(len(rows))[:, None]
        self.levels = [
            (self.columns.min(axis=2), self.columns.max(axis=2), self.marks.min(axis=1))
        ]
        for _ in range(depth):
            reductions = zip((np.minimum, np.maximum, np.minimum), self.levels[0])
            self.levels.insert(
                0,
                tuple(
                    ufunc(arr[..., ::2], arr[..., 1::2]) for ufunc, arr in reductions
                ),
            )

    def reached(
        self, columns: np.ndarray, should_visit: Callable[..., np.ndarray]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of query and leaf indices that satisfy ``should_visit(queries, sq_dists, min_marks)``.

        ``columns`` holds the query coordinates, one row per axis.
        """
        stack = [
            (0, np.arange(columns.shape[1]), np.zeros(columns.shape[1], dtype=np.int64))
        ]
        while stack:
            level, queries, boxes = stack.pop()
            (lows, highs, min_marks), sq_dists = self.levels[level], np.zeros(
                len(boxes)
            )
            for values, low, high in zip(columns.take(queries, axis=1), lows, highs):
                sq_dists += np.square(
                    values
                    - np.minimum(np.maximum(values, low.take(boxes)), high.take(boxes))
                )
            hits = np.flatnonzero(
                should_visit(queries, sq_dists, min_marks.take(boxes))
            )
            if level + 1 == len(self.levels):
                yield queries[hits], boxes[hits]
                continue
            for batch in (
                hits[start : start + _BOX_BATCH_SIZE]
                for start in range(0, len(hits), _BOX_BATCH_SIZE)
            ):
                stack.append(
                    (
                        level + 1,
                        np.tile(queries[batch], 2),
                        np.append(2 * boxes[batch], 2 * boxes[batch] + 1),
                    )
                )

    def squares(self, columns: np.ndarray, leaf_ids: np.ndarray) -> np.ndarray:
        """Compute squared distances from each query point in ``columns`` to the points in its corresponding leaf."""
        sq_dists = np.zeros((len(leaf_ids), self.leaves.shape[1]))
        for query_coords, leaf_coords in zip(columns, self.columns):
            buffer = leaf_coords.take(leaf_ids, axis=0)
            sq_dists += np.square(
                np.subtract(buffer, query_coords[:, None], out=buffer), out=buffer
            )
        return sq_dists


def iter_candidate_blocks(
    positions: np.ndarray,
    radii: np.ndarray,
    targets: np.ndarray,
    label_arrays: tuple[np.ndarray, np.ndarray] | None = None,
    size: int = LEAF_ROWS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the rows of each leaf of ``positions`` with a superset of the ``targets`` rows within their radii.

    Rows with no candidates are skipped. If ``label_arrays`` provides the labels of both sides, targets with
    the same label as the query row may be omitted.
    """
    index = LeafIndex(targets, label_arrays and label_arrays[1])
    for rows in leaves(positions, size):
        label_filter_args = (
            (label_arrays[0][rows], has_other_label) if label_arrays else ()
        )
        has_candidates, candidates = index.near(
            positions[rows], radii[rows], *label_filter_args
        )
        if len(candidates):
            yield rows[has_candidates], candidates


def _find_balanced_split(
    columns: np.ndarray, rows: np.ndarray, n_cells: int
) -> tuple[int, float] | None:
    """Return the axis and value that split ``rows`` by each side's share of cells, or ``None`` for identical points."""
    for sample_rows in (rows[:: len(rows) // 64 + 1], rows):
        variances = (columns[:, sample_rows] - columns[:, rows[:1]]).var(axis=1)
        if variances.any():
            values = columns[variances.argmax(), rows]
            below_max = values[values < values.max()]
            kth = min(len(rows) * (n_cells // 2) // n_cells, len(below_max)) - 1
            return variances.argmax(), np.partition(below_max, kth)[kth]
    return None


def _find_sparsest_split(
    columns: np.ndarray, rows: np.ndarray, n_cells: int
) -> tuple[int, float] | None:
    """Return the lowest-density split on any axis, weighted to favour balanced splits."""
    values = np.sort(columns[:, rows], axis=1)
    margin = len(rows) // 100
    min_rows = max(len(rows) // 12, margin + 1)
    n_below = np.arange(min_rows, len(rows) - min_rows + 1)
    lower = values[:, n_below - 1 - margin]
    upper = values[:, n_below + margin]
    best = np.unravel_index(
        ((upper - lower) * n_below * (len(rows) - n_below)).argmax(), lower.shape
    )
    midpoint = (lower[best] + upper[best]) / 2
    return (
        (best[0], midpoint)
        if midpoint < upper[best]
        else _find_balanced_split(columns, rows, n_cells)
    )
