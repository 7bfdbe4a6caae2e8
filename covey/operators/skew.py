"""Joins and rankings for skewed data, where one key accounts for a large fraction of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from covey.limits import BROADCAST_VALUES, MAX_PARTITIONS, TASK_ROWS
from covey.runtime import materialize, materialize_with_count

FINGERPRINT_COLUMNS = ("digest_high", "digest_low")

# Only this many of the most frequent keys are salted; any other key has under a ten-thousandth of the rows.
_MAX_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    width: int = 8,
) -> DataFrame:
    """Join ``lookup`` to ``df`` on ``keys``, using a broadcast or salted join depending on its size.

    The lookup is materialized and counted; ``width`` is the approximate number of values per lookup row.
    A small lookup is broadcast. A large one is shuffled, with hot keys salted across several tasks.
    Without join keys, the lookup is a single-row global aggregate whose values are added to every row.
    """
    keys = list(keys)
    if not keys:
        lookup_row = lookup.first()
        return df.withColumns(
            {
                field.name: lit(lookup_row and lookup_row[field.name]).cast(
                    field.dataType
                )
                for field in lookup.schema
            }
        )
    lookup, n_rows = materialize_with_count(lookup)
    if n_rows * width <= BROADCAST_VALUES.of(df):
        return df.join(broadcast(lookup), keys, how)
    return _salted_join(df, lookup, keys, how)


def join_lookup_by_features(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str] = (),
    how: str = "inner",
    width: int = 8,
) -> DataFrame:
    """Join results for deduplicated points back to all duplicates, using :func:`join_lookup` on the fingerprint."""
    keys = [*keys, *FINGERPRINT_COLUMNS]
    return join_lookup(
        add_fingerprint(df), add_fingerprint(lookup).drop("features"), keys, how, width
    ).drop(*FINGERPRINT_COLUMNS)


def add_fingerprint(points: DataFrame) -> DataFrame:
    """Add ``FINGERPRINT_COLUMNS``, a 128-bit hash of the features that is much cheaper to sort and join on.

    Among 10**12 distinct points, the probability of any hash collision is about 10**-15.
    """
    return points.withColumns(
        {name: xxhash64(lit(name), "features") for name in FINGERPRINT_COLUMNS}
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys).alias("key_hash")
    hot_keys = materialize(
        df.groupBy(key_hash)
        .agg(ceil(F.count("*") / TASK_ROWS.of(df)).alias("n_salts"))
        .filter("n_salts > 1")
        .orderBy(desc("n_salts"), "key_hash")
        .limit(_MAX_HOT_KEYS)
    )
    n_salts = coalesce("n_salts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = input_df.select("*", key_hash).join(
            broadcast(hot_keys), "key_hash", "left"
        )
        return with_salt_counts.withColumn("salt", salt).drop("key_hash", "n_salts")

    salted_df = add_salt(df, pmod(xxhash64(*df.columns), n_salts))
    replicated_lookup = add_salt(lookup, explode_range(n_salts))
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def explode_range(count: Column | str) -> Column:
    """Return a generator column that emits one row for each integer from 0 to ``count - 1``."""
    count = col(count) if isinstance(count, str) else count
    return explode(sequence(lit(0), count.cast("long") - 1))


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies this limit within each input partition before the shuffle, so the task for a skewed group
    receives ``n`` rows per partition rather than the whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with nulls sorting lowest. Supports streaming DataFrames."""
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(max_by(values, struct(*order_by)).alias("latest"))
        .select(*keys, "latest.*")
    )


def add_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based bigint row number per group, ascending by ``order_by``. Group keys must not be null.

    A table too large for a plain window is range-partitioned once, then sorted and numbered within partitions.
    """
    df, n_rows = materialize_with_count(df)
    if (n_ranges := _range_partition_count(df, n_rows)) <= 1:
        return add_running_total(df, by, order_by, lit(1).cast("long"), output_col)
    partitioned = df.repartitionByRange(n_ranges, *by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    id_columns = {
        "range_no": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    partitioned = materialize(partitioned.withColumns(id_columns))
    range_keys = [*by, "range_no"]
    offset = _exclusive_prefix_sum(col("range_total"), by, ["range_no"]) - col(
        "range_first"
    )
    range_offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.count("*").alias("range_total"), F.min(output_col).alias("range_first"))
        .select(*range_keys, offset.alias("range_shift"))
    )
    return join_lookup(partitioned, range_offsets, range_keys).select(
        *df.columns, (col(output_col) + col("range_shift")).alias(output_col)
    )


def add_running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of the same group. Group keys must not be null.

    A table too large for a plain window is range-partitioned. Each partition is summed independently, and
    only a group's partition totals are shuffled to a single task.
    """
    df, n_rows = materialize_with_count(df)
    if (n_ranges := _range_partition_count(df, n_rows)) <= 1:
        return df.withColumn(output_col, _exclusive_prefix_sum(amount, by, order_by))
    partitioned = materialize(
        df.repartitionByRange(n_ranges, *by, *order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    range_keys = [*by, "range_no"]
    range_offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(amount).alias("range_total"))
        .select(
            *range_keys,
            _exclusive_prefix_sum(col("range_total"), by, ["range_no"]).alias(
                "range_start"
            ),
        )
    )
    local_totals = partitioned.withColumn(
        output_col, _exclusive_prefix_sum(amount, range_keys, order_by)
    )
    return (
        join_lookup(local_totals, range_offsets, range_keys)
        .withColumn(output_col, col(output_col) + col("range_start"))
        .select(*df.columns, output_col)
    )


def _range_partition_count(df: DataFrame, n_rows: int) -> int:
    return min(math.ceil(n_rows / TASK_ROWS.of(df)), MAX_PARTITIONS)


def _exclusive_prefix_sum(
    amount: Column, by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window) - amount
