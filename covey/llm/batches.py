"""Utilities for running NumPy kernels on size-bounded slices of Arrow data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

# Kernels allocate several arrays with one element per input byte; this size keeps them in the CPU cache.
SLICE_BYTES = 1 << 19


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's non-empty batches. It must yield the ``schema`` columns keyed by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches):
        for columns in kernel(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def map_texts(
    df: DataFrame, kernel: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the ``schema`` columns that ``kernel`` computes from each slice of texts."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    passthrough_cols = [field.name for field in passthrough_fields]

    def apply_kernel(batches):
        for batch in slice_batches(batches):
            yield {**pick(batch, passthrough_cols), **kernel(batch["text"])}

    return map_batches(
        df, apply_kernel, f"{StructType(passthrough_fields).toDDL()}, {schema}"
    )


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of texts. All other columns stay in the JVM."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    kernel(batch["text"])
                    for batch in slice_batches([pa.record_batch({"text": texts})])
                ]
            )

    return arrow_udf(apply_kernel, result_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of data in ``column``, excluding each slice's first row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in split_by_budget(sizes + 1, max_bytes):
            yield batch.slice(start, end - start)


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose ``sizes`` sum to at most ``budget``, excluding each range's first item."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // budget)) + 1
    )
    return pairwise([0, *split_points.tolist(), len(sizes)] if len(sizes) else [])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans batches. Yield each batch with its group offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = group_offsets(*(rows[key].to_numpy() for key in keys))
        if len(offsets) > 2:
            yield rows.slice(0, offsets[-2]), offsets[:-1]
        pending = [rows.slice(offsets[-2])]
    for rows in pending:
        yield rows, np.array([0, rows.num_rows])


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def pick(
    rows: pa.RecordBatch, names: Iterable[str], indices: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Select the named columns, optionally taking only the rows at ``indices``."""
    return {
        name: rows[name] if indices is None else rows[name].take(indices)
        for name in names
    }


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of ``lists`` and the offsets that delimit each list. Nulls count as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum ``values`` within each run delimited by ``offsets``. Empty runs sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums
