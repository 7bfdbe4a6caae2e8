"""Run NumPy code on Arrow batches and on groups of bounded size.

A *kernel* receives one or two :class:`Block` objects and yields dictionaries mapping output columns to
values: a 1-D array, a matrix (one array value per row), an Arrow array, or a scalar repeated for all rows.
Grouped kernels may omit the grouping keys, which are added automatically.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covey.limits import MAX_PARTITIONS

KernelRows = Iterable[Mapping[str, Any]]

# Number of partial results combined per task at each level of a tree reduction.
_FAN_IN = 64

# Above this many total entries, partial results are reduced in a final task before being collected.
_COLLECTED_ENTRIES = 1 << 16

# Group results of at least this many bytes stay chunked, since concatenating them would double memory use.
_LARGE_RESULT = 1 << 24

# Column holding each row's assigned partition id.
_PARTITION_SLOT = "dealt_slot"


class Block:
    """A task-local batch of rows that exposes columns as NumPy arrays and array columns as matrices."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.arrow = pa.table(rows)
        self._columns: dict[str, np.ndarray] = {}

    def __len__(self) -> int:
        return self.arrow.num_rows

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._columns:
            column = self.arrow[name]
            is_matrix = pa.types.is_list(column.type)
            self._columns[name] = (
                self.flat(name).reshape(len(self), -1)
                if is_matrix
                else column.to_numpy()
            )
        return self._columns[name]

    def flat(self, name: str) -> np.ndarray:
        """Flatten an array column in row order."""
        return (
            self.arrow[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )

    def lengths(self, name: str) -> np.ndarray:
        """Return the length of each value in an array column."""
        return self.arrow[name].combine_chunks().value_lengths().to_numpy()

    def ragged(self, name: str) -> list[np.ndarray]:
        """Return a variable-length array column as one NumPy array per row."""
        return np.split(self.flat(name), self.lengths(name).cumsum()[:-1])

    def pick(
        self, *names: str, rows: np.ndarray | slice = slice(None)
    ) -> dict[str, np.ndarray]:
        """Select columns and rows as NumPy arrays in kernel output format."""
        return {name: self[name][rows] for name in names}

    def unchanged(self, *names: str) -> dict[str, pa.Array]:
        """Select columns as Arrow arrays in kernel output format, preserving types and nulls."""
        return {name: self.arrow[name].combine_chunks() for name in names}

    def sorted_by(self, *names: str) -> Block:
        """Return a block sorted by ``names`` in ascending order. Row order is not guaranteed after a shuffle."""
        return Block(self.arrow.sort_by([(name, "ascending") for name in names]))


def create_local_dataframe(
    spark: SparkSession, columns: Mapping[str, Any], schema: str
) -> DataFrame:
    """Create a DataFrame from small local data, such as model parameters, in kernel output format."""
    spark_schema, arrow_schema = _resolve_schemas(schema)
    return spark.createDataFrame(_to_table([columns], arrow_schema, {}), spark_schema)


def map_blocks(
    df: DataFrame, kernel: Callable[[Block], KernelRows], schema: str
) -> DataFrame:
    """Apply ``kernel`` to every Arrow batch, without a shuffle."""
    spark_schema, arrow_schema = _resolve_schemas(schema)

    def apply_kernel(batches):
        for batch in batches:
            if batch.num_rows:
                yield from (
                    _to_batch(output, arrow_schema) for output in kernel(Block(batch))
                )

    return df.mapInArrow(apply_kernel, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Block], KernelRows],
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Apply ``kernel`` to each group. The output columns are ``keys`` followed by ``schema``.

    The caller must choose keys that bound the group size. The last key must be an integer: consecutive
    values map to consecutive partitions, which avoids skew when there are only a few large groups.
    """
    spark_schema, arrow_schema = _resolve_schemas(schema, df, keys)

    def apply_kernel(key, table):
        return _to_table(kernel(Block(table)), arrow_schema, dict(zip(keys, key)))

    return _partition_and_group(df, keys, n_partitions).applyInArrow(
        apply_kernel, spark_schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Block, Block], KernelRows],
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Apply ``kernel`` to each cogroup that has rows on both sides. See :func:`map_groups`."""
    spark_schema, arrow_schema = _resolve_schemas(schema, left_df, keys)

    def apply_kernel(key, left_table, right_table):
        outputs = (
            kernel(Block(left_table), Block(right_table))
            if left_table.num_rows and right_table.num_rows
            else []
        )
        return _to_table(outputs, arrow_schema, dict(zip(keys, key)))

    return (
        _partition_and_group(left_df, keys, n_partitions)
        .cogroup(_partition_and_group(right_df, keys, n_partitions))
        .applyInArrow(apply_kernel, spark_schema)
    )


def reduce_blocks(
    df: DataFrame,
    summarize: Callable[[Block], np.ndarray],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    n_entries: int = 0,
) -> np.ndarray | None:
    """Reduce all rows to one fixed-size matrix, or return ``None`` for empty input.

    Batch summaries are combined per partition and then by tree reduction, so no process receives more than a
    few dozen of them. Iterative callers should pass the matrix size as ``n_entries``: large summaries are then
    fully reduced on an executor, and only the final result is collected to the driver.
    """
    spark_schema, arrow_schema = _resolve_schemas("width int, entries array<double>")

    def unpack_matrices(block):
        return [
            entries.reshape(-1, width)
            for width, entries in zip(block["width"], block.ragged("entries"))
        ]

    def make_reducer(get_matrices):
        def reduce_partition(batches):
            matrices = (
                matrix
                for batch in batches
                if batch.num_rows
                for matrix in get_matrices(Block(batch))
            )
            if (first := next(matrices, None)) is not None:
                total = reduce(combine, matrices, first)
                yield _to_batch(
                    {"width": total.shape[1], "entries": total.reshape(1, -1)},
                    arrow_schema,
                )

        return reduce_partition

    partials_df = df.mapInArrow(
        make_reducer(lambda block: [summarize(block)]), spark_schema
    )
    n_partials = df.rdd.getNumPartitions()
    while n_partials > _FAN_IN:
        n_partials = math.ceil(n_partials / _FAN_IN)
        partials_df = partials_df.repartition(n_partials).mapInArrow(
            make_reducer(unpack_matrices), spark_schema
        )
    if n_partials > 1 and n_partials * n_entries > _COLLECTED_ENTRIES:
        sorted_df = (
            partials_df.withColumn("part", spark_partition_id())
            .repartition(1)
            .sortWithinPartitions("part")
        )
        partials_df = sorted_df.mapInArrow(make_reducer(unpack_matrices), spark_schema)
    matrices = unpack_matrices(Block(partials_df.toArrow()))
    return reduce(combine, matrices) if matrices else None


def make_vector_udf(
    function: Callable[..., np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes NumPy columns and returns one scalar or vector per row."""
    _, arrow_schema = _resolve_schemas(f"value {return_type}")

    def run(*columns):
        block = Block(
            pa.table(list(columns), names=[str(i) for i in range(len(columns))])
        )
        values = (
            function(*(block[name] for name in block.arrow.column_names))
            if len(block)
            else []
        )
        return _to_batch({"value": values}, arrow_schema)["value"]

    return arrow_udf(run, return_type)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Repartition by ``keys`` as :func:`map_groups` does, in a way that adaptive query execution preserves.

    Once cached, the result can be reused in any number of such calls without another shuffle.
    """
    n_partitions = min(n_partitions, MAX_PARTITIONS)
    offset = F.hash(lit(0), *keys[:-1]).cast("long")
    partition_id = pmod(offset + pmod(col(keys[-1]), n_partitions), n_partitions).cast(
        "int"
    )
    # toDF assigns new expression ids, avoiding ambiguous columns when cogrouping two views of the same DataFrame.
    return (
        df.select("*", partition_id)
        .toDF(*df.columns, _PARTITION_SLOT)
        .repartitionById(n_partitions, _PARTITION_SLOT)
    )


def _partition_and_group(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> GroupedData:
    return (
        df
        if _PARTITION_SLOT in df.columns
        else repartition_by_keys(df, keys, n_partitions)
    ).groupBy(*keys, _PARTITION_SLOT)


def _resolve_schemas(
    schema: str, df: DataFrame | None = None, keys: Sequence[str] = ()
) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    ).toNullable()
    return spark_schema, to_arrow_schema(spark_schema)


def _to_table(
    outputs: KernelRows, schema: pa.Schema, keys: Mapping[str, pa.Scalar]
) -> pa.Table:
    batches: Iterator[pa.RecordBatch] = (
        _to_batch({**keys, **output}, schema) for output in outputs
    )
    table = pa.Table.from_batches(batches, schema)
    pool = pa.default_memory_pool()
    if table.nbytes < _LARGE_RESULT:
        return table.combine_chunks()
    # Python workers are reused across tasks and would otherwise retain the Arrow pool's peak allocation.
    pool.release_unused()
    return table


def _to_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    array_types = (np.ndarray, pa.Array, list)
    n_rows = next(
        (len(values) for values in columns.values() if isinstance(values, array_types)),
        1,
    )

    def to_arrow_array(values, data_type):
        if not isinstance(values, array_types):
            return pa.repeat(values, n_rows).cast(data_type)
        if isinstance(values, np.ndarray) and values.ndim == 2:
            offsets = np.arange(n_rows + 1, dtype=np.int32) * values.shape[1]
            return pa.ListArray.from_arrays(
                offsets, pa.array(values.ravel(), data_type.value_type), data_type
            )
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
