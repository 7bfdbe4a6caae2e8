"""Remove long repeated substrings from a corpus using per-shard suffix arrays.

Comparing all pairs of shards would be quadratic, so the data is sharded by content:

1. Texts are split into pieces such that equal substrings always fall in pieces with the same anchor (see ``anchors``).
   A piece whose anchor is unique in the corpus cannot contain a duplicate and is not shuffled.
2. The remaining pieces are sorted by anchor into shards of bounded size. Each shard builds a suffix array, in which
   occurrences of a substring are adjacent, and a longest common prefix (LCP) array.
3. A hot anchor spans several shards. Each emits its distinct substrings for that anchor as a sorted run. The runs
   are range-partitioned and merged by binary search to find duplicates across shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, first, flatten

from covey.limits import MAX_PARTITIONS, Limit
from covey.llm.anchors import MAX_LENGTH, split_into_pieces
from covey.llm.batches import (
    Columns,
    unflatten_lists,
    expand_runs,
    flatten_bytes,
    flatten_lists,
    group_offsets,
    map_batches,
    pick,
    slice_batches,
    rebatch_by_group,
)
from covey.llm.rows import ROW_KEY, ROW_KEY_SCHEMA, select_keyed_texts
from covey.llm.suffixes import build_lcp_array, merge_runs, build_suffix_array

# Bytes of piece data per suffix array. Each input byte needs about 80 bytes of memory.
SHARD_BYTES = Limit("spark.covey.llm.shardBytes", 1 << 20)

# Shards' worth of corpus bytes per merge range, and the target maximum number of ranges per task.
_SHARDS_PER_RANGE, _RANGES_PER_TASK = 2, 128

_DIGEST = np.dtype("S16")
_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
_RUN_SCHEMA = "range_no bigint, digests binary, row_id array<bigint>, row_check array<int>, start array<int>, end array<int>"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept_bytes binary"


def remove_repeated_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove repeated substrings from each text and return ``(doc_id, n_bytes, removed, kept_bytes)``.

    Texts are processed as UTF-8 bytes. Every occurrence of a ``length``-byte substring that repeats within or across
    documents is removed; occurrences may overlap. ``removed`` lists the merged spans, end exclusive. A span may split
    a multibyte character, so ``kept_bytes`` is binary. Texts shorter than ``length`` are unchanged; otherwise duplicate
    rows lose all their text. Substrings are compared by bytes within a shard and by 128-bit digest across shards.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must lie between 1 and {MAX_LENGTH}.")
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    shard_bytes = SHARD_BYTES.of(docs)
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(
        math.ceil(n_bytes / (shard_bytes * _SHARDS_PER_RANGE)), shuffle_partitions
    )
    n_partitions = min(
        max(n_ranges // _RANGES_PER_TASK, shuffle_partitions), MAX_PARTITIONS
    )

    pieces = map_batches(
        texts.join(_find_unique_pieces(texts, length), ROW_KEY, "left"),
        partial(_emit_shared_pieces, length=length),
        f"anchor bigint, {ROW_KEY_SCHEMA}, start int, piece binary",
    )
    runs = map_batches(
        pieces.repartitionByRange(
            n_partitions, "anchor", "row_id"
        ).sortWithinPartitions("anchor"),
        partial(
            _search_shards, length=length, shard_bytes=shard_bytes, n_ranges=n_ranges
        ),
        _RUN_SCHEMA,
    )
    spans = map_batches(
        runs.repartition(n_partitions, "range_no").sortWithinPartitions("range_no"),
        _merge_ranges,
        f"{ROW_KEY_SCHEMA}, start int, end int",
    )
    spans = spans.groupBy(*ROW_KEY).agg(
        flatten(collect_list(array("start", "end"))).alias("bounds")
    )
    return map_batches(
        texts.join(spans, ROW_KEY, "left"), _remove_spans, _RESULT_SCHEMA
    )


def _find_unique_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Return each row's start offsets of pieces with a unique anchor. Hot anchors are aggregated before the shuffle."""
    schema = f"anchor bigint, n_places int, {ROW_KEY_SCHEMA}, start int"
    return (
        map_batches(texts, partial(_list_anchors, length=length), schema)
        .groupBy("anchor")
        .agg(
            F.sum("n_places").alias("n_places"),
            *(first(name).alias(name) for name in (*ROW_KEY, "start")),
        )
        .filter("n_places = 1")
        .groupBy(*ROW_KEY)
        .agg(collect_list("start").alias("lone_starts"))
    )


def _list_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Columns]:
    for rows in slice_batches(batches):
        pieces = split_into_pieces(*flatten_bytes(rows["text"]), length)
        yield {**pieces._asdict(), **pick(rows, ROW_KEY, pieces.text_no)}


def _emit_shared_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    for rows in slice_batches(batches):
        data, offsets = flatten_bytes(rows["text"])
        pieces = split_into_pieces(data, offsets, length)
        unique_starts, unique_offsets = flatten_lists(rows["lone_starts"])
        starts = offsets[pieces.text_no] + pieces.start
        is_shared = ~np.isin(
            starts, np.repeat(offsets[:-1], np.diff(unique_offsets)) + unique_starts
        )
        raw, ends = data.tobytes(), starts + pieces.n_windows + length - 1
        yield {
            "anchor": pieces.anchor[is_shared],
            **pick(rows, ROW_KEY, pieces.text_no[is_shared]),
            "start": pieces.start[is_shared],
            "piece": [
                raw[start:end]
                for start, end in zip(
                    starts[is_shared].tolist(), ends[is_shared].tolist()
                )
            ],
        }


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Shard sorted pieces, at anchor boundaries if possible. Yield each shard and its anchors that may span shards."""
    pending, boundary_anchors = None, []
    for batch in batches:
        if pending is None:
            pending = batch
            boundary_anchors = [batch["anchor"][0].as_py()]
        else:
            pending = pa.concat_batches([pending, batch])
        while True:
            sizes = pc.binary_length(pending["piece"]).to_numpy()
            anchors = pending["anchor"].to_numpy()
            max_rows = max(
                int(np.searchsorted(np.cumsum(sizes), shard_bytes, "right")), 1
            )
            if max_rows == pending.num_rows:
                break
            aligned_end = int(np.searchsorted(anchors, anchors[max_rows]))
            split_anchors = [] if aligned_end else [anchors[0]]
            yield pending.slice(
                0, aligned_end or max_rows
            ), boundary_anchors + split_anchors
            pending = pending.slice(aligned_end or max_rows)
            boundary_anchors = split_anchors
    if pending is not None:
        yield pending, [*boundary_anchors, pending["anchor"][-1].as_py()]


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int, n_ranges: int
) -> Iterator[Columns]:
    for rows, boundary_anchors in _split_into_shards(batches, shard_bytes):
        shard = _Shard(rows, length)
        yield shard.repeated_spans()
        if boundary_anchors:
            yield shard.sorted_runs(boundary_anchors, n_ranges)


class _Shard:
    """A batch's concatenated distinct pieces, with each position mapped to an equivalence class of equal windows."""

    def __init__(self, rows: pa.RecordBatch, length: int):
        encoded = rows["piece"].dictionary_encode()
        self.rows = rows
        self.length = length
        self.piece_of_row = encoded.indices.to_numpy()
        self.data, self.offsets = flatten_bytes(encoded.dictionary)
        _, self.row_of_piece, n_copies = np.unique(
            self.piece_of_row, return_index=True, return_counts=True
        )
        self.n_windows = np.diff(self.offsets) - length + 1

        suffix_array = build_suffix_array(self.data)
        self.classes = np.empty(len(suffix_array), np.int64)
        self.classes[suffix_array] = np.cumsum(
            build_lcp_array(self.data, suffix_array, length) < length
        )
        # The last length - 1 positions of a piece cannot start a full window, so they get zero weight.
        run_lengths = np.column_stack(
            [self.n_windows, np.full(len(n_copies), length - 1)]
        ).ravel()
        weights = np.repeat(
            np.column_stack([n_copies, np.zeros(len(n_copies))]).ravel(), run_lengths
        )
        self.is_repeated = (np.bincount(self.classes, weights) > 1)[self.classes] & (
            weights > 0
        )

    def repeated_spans(self) -> Columns:
        """Return every row's spans that repeat within the shard, as a single run with null digests."""
        bounds = np.union1d(group_offsets(self.is_repeated), self.offsets)
        repeats = np.flatnonzero(self.is_repeated[bounds[:-1]])
        repeat_offsets = np.searchsorted(bounds[repeats], self.offsets)
        row_indices, positions = expand_runs(np.diff(repeat_offsets)[self.piece_of_row])
        span_indices = repeats[
            repeat_offsets[self.piece_of_row[row_indices]] + positions
        ]
        spans = self._spans(
            row_indices,
            bounds[span_indices],
            bounds[span_indices + 1] + self.length - 1,
            np.array([0, len(row_indices)]),
        )
        return {"range_no": self.rows["anchor"][:1], "digests": [None], **spans}

    def sorted_runs(self, anchors: list[int], n_ranges: int) -> Columns:
        """Return the distinct windows for the given anchors, sorted and range-partitioned by digest."""
        pieces = np.unique(
            self.piece_of_row[np.isin(self.rows["anchor"].to_numpy(), anchors)]
        )
        piece_indices, positions = expand_runs(self.n_windows[pieces])
        starts = self.offsets[pieces[piece_indices]] + positions
        _, distinct = np.unique(self.classes[starts], return_index=True)
        raw, length = self.data.tobytes(), self.length
        digests = (
            xxhash.xxh3_128_digest(raw[start : start + length])
            for start in starts[distinct].tolist()
        )
        digests = np.fromiter(digests, _DIGEST, len(distinct))
        order = np.argsort(digests)
        digests, starts, pieces = (
            digests[order],
            starts[distinct[order]],
            pieces[piece_indices[distinct[order]]],
        )
        range_ids = (digests.view(">u4")[::4] * (n_ranges / 2**32)).astype(np.int64)
        range_offsets = group_offsets(range_ids)
        # Windows already known to repeat get an empty span; they are only emitted for other shards to match against.
        ends = np.where(self.is_repeated[starts], starts, starts + length)
        return {
            "range_no": range_ids[range_offsets[:-1]],
            "digests": [
                digests[start:end].tobytes() for start, end in pairwise(range_offsets)
            ],
            **self._spans(self.row_of_piece[pieces], starts, ends, range_offsets),
        }

    def _spans(
        self,
        row_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        list_offsets: np.ndarray,
    ) -> Columns:
        """Build list columns of spans, converting shard offsets to offsets in the given rows' source texts."""
        shift = (
            self.rows["start"].to_numpy()[row_indices]
            - self.offsets[self.piece_of_row[row_indices]]
        )
        bounds = {
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
        }
        return {
            name: unflatten_lists(values, list_offsets)
            for name, values in {
                **pick(self.rows, ROW_KEY, row_indices),
                **bounds,
            }.items()
        }


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pass through spans found within shards, and add spans for windows shared by multiple runs in a range."""
    for rows, _ in rebatch_by_group(batches, ["range_no"]):
        local_spans, runs = rows.filter(rows["digests"].is_null()), rows.filter(
            rows["digests"].is_valid()
        )
        yield {name: local_spans[name].flatten() for name in _SPAN_COLUMNS}
        for start, end in pairwise(group_offsets(runs["range_no"].to_numpy())):
            yield _find_shared_windows(runs.slice(start, end - start))


def _find_shared_windows(runs: pa.RecordBatch) -> Columns:
    digests, offsets = flatten_bytes(runs["digests"])
    merged, source_indices = merge_runs(
        np.split(digests.view(_DIGEST), offsets[1:-1] // _DIGEST.itemsize)
    )
    duplicate_indices = np.flatnonzero(merged[1:] == merged[:-1])
    shared_indices = source_indices[
        np.union1d(duplicate_indices, duplicate_indices + 1)
    ]
    spans = {
        name: flatten_lists(runs[name])[0][shared_indices] for name in _SPAN_COLUMNS
    }
    return {
        name: values[spans["end"] > spans["start"]] for name, values in spans.items()
    }


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for rows in slice_batches(batches):
        bounds, offsets = flatten_lists(rows["bounds"])
        texts = rows["text"].to_pylist()
        removed = [
            _merge_spans(bounds[start:end]) for start, end in pairwise(offsets.tolist())
        ]
        yield {
            "doc_id": rows["doc_id"],
            "n_bytes": [len(text) for text in texts],
            "removed": removed,
            "kept_bytes": [
                b"".join(
                    text[end:start]
                    for (_, end), (start, _) in pairwise([(0, 0), *spans, (None, None)])
                )
                for text, spans in zip(texts, removed)
            ],
        }


def _merge_spans(bounds: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans, given as alternating start and end offsets in ``bounds``."""
    if not len(bounds):
        return []
    starts = np.sort(bounds[::2])
    ends = np.sort(bounds[1::2])
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return list(
        zip(starts[np.append(0, gaps + 1)].tolist(), ends[np.append(gaps, -1)].tolist())
    )
