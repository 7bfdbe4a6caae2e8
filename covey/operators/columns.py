"""Select and clean DataFrame columns, and convert them to and from feature arrays."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from covey.functions.text import parse_currency
from covey.functions.vectors import quoted, vector


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(
    df: DataFrame, names: Iterable[str], source: str = "The input"
) -> DataFrame:
    """Validate that ``df`` has every column in ``names`` and return it unchanged."""
    available_cols = df.columns
    if missing_cols := [name for name in names if name not in available_cols]:
        raise MissingColumnsError(
            f"{source} lacks the column(s) {', '.join(missing_cols)}; it has {', '.join(available_cols)}."
        )
    return df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by exact name. Unlike ``DataFrame.drop``, this raises an error if a column is missing."""
    names = list(names)
    require_columns(df, names)
    return df.selectExpr(*(quoted(name) for name in df.columns if name not in names))


def drop_by_prefix(df: DataFrame, prefix: str, also: Sequence[str] = ()) -> DataFrame:
    """Drop columns whose names start with ``prefix`` or are listed in ``also``. Matching is case-sensitive."""
    return drop_columns(
        df, [*also, *(name for name in df.columns if name.startswith(prefix))]
    )


def add_columns_with_pushdown_barrier(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns through a generator expression to block predicate pushdown on them.

    A pushed-down filter would evaluate an expensive column twice. Also, when a filter references dozens of
    inputs, the number of constraints the optimizer infers doubles with each aliased input.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def clean_currency(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse currency strings such as ``$1,234.50`` into doubles, replacing the original columns."""
    require_columns(df, names)
    return df.withColumns({name: parse_currency(quoted(name)) for name in names})


def assemble_features(
    df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``id``, ``passthrough_cols`` and a ``features`` array built from ``feature_cols`` in order."""
    require_columns(df, [id_col, *feature_cols, *passthrough_cols])
    return df.select(
        df[quoted(id_col)].alias("id"),
        *passthrough_cols,
        vector(map(quoted, feature_cols)).alias("features"),
    )


def expand_feature_columns(
    df: DataFrame, output_cols: Sequence[str], array_col: str = "features"
) -> DataFrame:
    """Replace ``array_col`` with its leading elements as ``output_cols``, preserving column order."""
    element_exprs = [
        f"get({quoted(array_col)}, {i}) AS {quoted(name)}"
        for i, name in enumerate(output_cols)
    ]
    return df.selectExpr(
        *(
            sql
            for name in df.columns
            for sql in (element_exprs if name == array_col else [quoted(name)])
        )
    )


def make_numbered_names(prefix: str, count: int, start: int = 0) -> list[str]:
    """Generate numbered column names such as ``pc1, pc2, pc3``."""
    return [f"{prefix}{i}" for i in range(start, start + count)]
