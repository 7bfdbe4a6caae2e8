"""Build per-shard suffix and longest common prefix (LCP) arrays, and merge sorted runs across shards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from covey.llm.words import uint64_windows

# A sort key packs a group, the rank of a later suffix and a position into 63 bits.
_BITS = 21
_PADDING = 8
MAX_SHARD_BYTES = (1 << _BITS) - _PADDING

_INITIAL_PREFIX_BYTES = 5
_LANE_BYTES = 32


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``data`` by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are grouped by their leading bytes. Each pass sorts only the groups that are still tied, by the rank
    of the suffix ``prefix_len`` bytes later, which doubles the length of the sorted prefix.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {size}.")
    suffix_array = np.empty(size, np.int32)
    ranks = np.empty(size + _PADDING, np.int32)
    ranks[size:] = np.arange(_PADDING)[::-1]
    indices = np.arange(size)
    prefix_len = _INITIAL_PREFIX_BYTES
    keys = (uint64_windows(data).view(">u8") >> 8 * (8 - prefix_len)).view(
        np.int64
    ) << _BITS | indices
    while len(keys):
        keys.sort()
        suffixes = keys & (1 << _BITS) - 1
        keys = keys >> _BITS
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        groups = np.maximum.accumulate(indices * is_group_start[:-1])
        suffix_array[indices], ranks[suffixes] = suffixes, groups + _PADDING
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        indices, suffixes = indices[tied], suffixes[tied]
        keys = (
            groups[tied] << _BITS | ranks[suffixes + prefix_len]
        ) << _BITS | suffixes
        prefix_len *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor in ``suffix_array``, capped at ``max_lcp`` (Kasai et al., 2001).

    In text order, the LCP decreases by at most one byte per position, so each comparison resumes where the previous
    one ended. The text is split into short lanes so that each step is vectorised across all of them.
    """
    size = len(data)
    windows = uint64_windows(data, max_lcp + 8)
    predecessors = np.full(size, size)
    lcp_array = np.zeros(size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(-(-size // _LANE_BYTES), np.int64)
    for step in range(_LANE_BYTES):
        pos = np.arange(step, size, _LANE_BYTES)
        prev_pos = predecessors[step::_LANE_BYTES].copy()
        lcp = np.maximum(lcp[: len(pos)] - 1, 0)
        limit = np.minimum(size - np.maximum(pos, prev_pos), max_lcp)
        active = np.arange(len(pos))
        while len(active):
            match_len = lcp[active]
            diff_bits = (
                windows[pos[active] + match_len] ^ windows[prev_pos[active] + match_len]
            )
            lcp[active] = match_len = match_len + (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            )
            active = active[(diff_bits == 0) & (match_len < limit[active])]
        lcp_array[step::_LANE_BYTES] = lcp = np.minimum(lcp, limit)
    return lcp_array[suffix_array]


def merge_runs(runs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs by binary search. Return the sorted keys and their indices in the concatenated runs."""
    if len(runs) == 1:
        return runs[0], np.arange(len(runs[0]))
    (left, left_idx), (right, right_idx) = merge_runs(
        runs[: len(runs) // 2]
    ), merge_runs(runs[len(runs) // 2 :])
    insert_pos = np.searchsorted(left, right)
    return np.insert(left, insert_pos, right), np.insert(
        left_idx, insert_pos, right_idx + len(left)
    )
