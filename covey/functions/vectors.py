"""Column expressions for numeric values and feature vectors.

Per-feature expressions are built as SQL strings, so they are sent to the JVM in a single
call regardless of the vector's dimension.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftrightunsigned, when, xxhash64

INFINITY_SQL = "double('Infinity')"

# Unrolling more terms makes the generated methods too large for the JVM to compile.
_MAX_UNROLLED = 16


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Return a SQL expression for this double with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite_sql(name: str) -> str:
    """Return SQL that casts the column to double, replacing NaN and infinities with null."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < {INFINITY_SQL}, {value}, NULL)"


def finite_or_null(value: Column | str) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    double_col = (col(value) if isinstance(value, str) else value).cast("double")
    return when(F.abs(double_col) < float("inf"), double_col)


def vector(elements: Iterable[str]) -> Column:
    """Build an array of doubles from one SQL expression per element."""
    return expr(f"cast(array({', '.join(elements)}) AS array<double>)")


def is_finite_vector(name: str, dim: int) -> Column:
    """Return whether the array contains exactly ``dim`` finite numbers. The result is never null."""
    array = quoted(name)
    # array_contains returns null rather than false if the array has a null element, so those are rejected too.
    return expr(
        f"(size({array}) = {dim} AND NOT array_contains({array}, double('NaN'))"
        f" AND array_max({array}) < {INFINITY_SQL} AND array_min({array}) > -{INFINITY_SQL}) IS TRUE"
    )


def squared_distance(left: str, right: str, dim: int) -> Column:
    """Compute the squared Euclidean distance between two array columns of length ``dim``."""
    a, b = quoted(left), quoted(right)
    if dim > _MAX_UNROLLED:
        return expr(
            f"aggregate(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), 0D, (total, z) -> total + z)"
        )
    return expr(" + ".join(f"pow({a}[{i}] - {b}[{i}], 2)" for i in range(dim)) or "0D")


def mean_vector(name: str, dim: int) -> Column:
    """Return an aggregate expression for the element-wise mean of an array column."""
    return vector(f"avg({quoted(name)}[{i}])" for i in range(dim))


def total_variance(name: str, dim: int) -> Column:
    """Return a single-pass, numerically stable aggregate for the vectors' mean squared distance to their centroid."""
    return expr(" + ".join(f"var_pop({quoted(name)}[{i}])" for i in range(dim)) or "0D")


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash ``keys`` and ``seed`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
