"""Column expression helpers for text segments: let bindings, prefix scans and offsets."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    length,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    substr,
    transform,
    when,
)

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, 1, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running result of ``combine`` at each element of the bigint array ``values``.

    Spark copies an array on every append, so the scan runs in blocks to stay efficient on long arrays.
    """
    zero = lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = sequence(lit(0), size(items), lit(_BLOCK))
        return transform(block_starts, lambda start: F.slice(items, start + 1, _BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: combine(acc, x))
        )
        return let(
            scan(totals, zero),
            lambda prefixes: flatten(
                transform(
                    blocks,
                    lambda block, i: F.slice(scan(block, prefixes[i]), 1, _BLOCK),
                )
            ),
        )

    return let(let(values, split_into_blocks), scan_blocks)


def offsets(parts: Column) -> Column:
    """Return the ``(chars, bytes)`` start offset of each string in the concatenated ``parts``, then the end offset."""
    packed_sizes = transform(
        parts,
        lambda part: shiftleft(octet_length(part).cast("long"), 32) + length(part),
    )
    return transform(
        prefix_scan(packed_sizes, operator.add),
        lambda packed: struct(
            packed.bitwiseAND(0xFFFFFFFF).cast("int").alias("chars"),
            shiftright(packed, 32).cast("int").alias("bytes"),
        ),
    )


def span_fields(start: Column, end: Column) -> list[Column]:
    """Return the struct fields of the end-exclusive span between two :func:`offsets`, in code points and bytes."""
    return [
        start["chars"].alias("start"),
        end["chars"].alias("end"),
        start["bytes"].alias("byte_start"),
        end["bytes"].alias("byte_end"),
    ]


def byte_slice(data: Column, start: Column, end: Column) -> Column:
    """Return the text between two byte offsets of binary ``data``, avoiding the scan ``substring`` does on strings."""
    return substr(data, start + 1, end - start).cast("string")
