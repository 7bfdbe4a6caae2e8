"""Split texts into pieces so that identical substrings always fall in pieces with the same anchor.

A *window* is a substring of ``length`` bytes. Its *anchor* is its minimizer: the quarter-length substring whose
leading bytes have the lowest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). The anchor depends only on the
window's content. Adjacent windows usually share an anchor, and a run of such windows is a *piece*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from covey.llm.batches import group_offsets
from covey.llm.words import GOLDEN_RATIO_64, uint64_windows, hash_ranges

# Periodic text can repeat one anchor indefinitely, so pieces are merged only within blocks of this many windows.
PIECE_WINDOWS = 4096

MAX_LENGTH = 1 << 15
_STRETCH, _PLACE_BITS = 1 << 16, 17


class Pieces(NamedTuple):
    """Parallel arrays of each piece's text index, first window, window count, anchor hash and anchor occurrences."""

    text_no: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    n_places: np.ndarray


def split_into_pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Pieces:
    """Split the texts in ``data``, delimited by ``offsets``, into pieces. Each window belongs to exactly one piece."""
    anchor_bytes = max(length // 4, 1)
    change_points, positions = _find_anchor_positions(data, length, anchor_bytes)
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.union1d(change_points, np.concatenate([offsets, window_ends]))
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    valid_idx = np.flatnonzero(bounds[:-1] < window_ends[text_idx])
    text_idx = text_idx[valid_idx]
    abs_starts = bounds[valid_idx]
    abs_ends = bounds[valid_idx + 1]
    positions = positions[np.searchsorted(change_points, abs_starts, "right") - 1]
    anchors = hash_ranges(data, positions, np.full(len(positions), anchor_bytes)).view(
        np.int64
    )
    starts = abs_starts - offsets[text_idx]
    run_offsets = group_offsets(text_idx, anchors, starts // PIECE_WINDOWS)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    return Pieces(
        text_idx[first],
        starts[first],
        abs_ends[last] - abs_starts[first],
        anchors[first],
        np.diff(run_offsets),
    )


def _find_anchor_positions(
    data: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the anchor position changes, and the new position at each."""
    values = uint64_windows(data)
    n_candidates = length - anchor_bytes + 1
    # Shift the multiplier so that bytes past the end of a short anchor do not affect the hash.
    multiplier = GOLDEN_RATIO_64 << np.uint64(8 * max(8 - anchor_bytes, 0))
    n_windows = len(data) - length + 1
    change_points = [np.zeros(0, np.int64)]
    positions = [np.zeros(0, np.int64)]
    for chunk_start in range(0, n_windows, _STRETCH):
        chunk = values[
            chunk_start : min(chunk_start + _STRETCH, n_windows) + n_candidates - 1
        ]
        minimizers = (chunk * multiplier >> 32 + _PLACE_BITS).astype(
            np.uint32
        ) << _PLACE_BITS
        minimizers |= np.arange(len(chunk), dtype=np.uint32)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        run_starts = group_offsets(minimizers)[:-1]
        change_points.append(chunk_start + run_starts)
        positions.append(
            chunk_start
            + (minimizers[run_starts] & (1 << _PLACE_BITS) - 1).astype(np.int64)
        )
    change_points = np.concatenate(change_points)
    positions = np.concatenate(positions)
    run_starts = group_offsets(positions)[:-1]
    return change_points[run_starts], positions[run_starts]
