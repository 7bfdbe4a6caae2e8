"""Mean imputation, min-max scaling and column profiling.

Null, NaN and infinite values all count as missing. One aggregation fits every column; applying the
result is a plain projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    stddev_samp,
)

from covey.functions.vectors import (
    double_sql,
    finite_or_null,
    finite_sql,
    quoted,
    vector,
)
from covey.operators.columns import require_columns
from covey.operators.skew import join_lookup


@dataclass(frozen=True)
class Scaler:
    """The mean, minimum and maximum of each feature column; ``None`` where all values are missing."""

    names: Sequence[str]
    means: Sequence[float | None]
    lows: Sequence[float | None]
    highs: Sequence[float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Compute the mean, minimum and maximum of ``columns`` over all rows."""
        require_columns(df, columns)
        # Long format keeps the generated code small regardless of the number of columns.
        long_df = df.select(
            posexplode(vector(map(quoted, columns))).alias("place", "value")
        )
        finite_df = long_df.filter(finite_or_null("value").isNotNull())
        stats = np.tile([0.0, np.inf, -np.inf], (len(columns), 1))
        for column_idx, *column_stats in (
            finite_df.groupBy("place")
            .agg(avg("value"), F.min("value"), F.max("value"))
            .collect()
        ):
            stats[column_idx] = column_stats
        return cls.from_statistics(columns, *stats.T)

    @classmethod
    def from_statistics(
        cls,
        columns: Sequence[str],
        means: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> Scaler:
        """Build a scaler from per-column statistics. A minimum above the maximum marks an all-missing column."""
        # Rounding can put the mean of a nearly constant column just outside its bounds.
        stats = (np.clip(means, lows, highs), lows, highs)
        return cls(
            list(columns),
            *(np.where(lows <= highs, values, None).tolist() for values in stats),
        )

    def impute(self, df: DataFrame) -> DataFrame:
        """Fill missing values with the column means and add ``n_filled``, the number imputed in each row."""
        imputable = [
            name for name, mean in zip(self.names, self.means) if mean is not None
        ]
        n_filled = " + ".join(
            ["0", *(f"int({finite_sql(name)} IS NULL)" for name in imputable)]
        )
        return _replace_columns(
            df.withColumn("n_filled", expr(n_filled)),
            dict(zip(self.names, self._filled_sql())),
        )

    def scale(self, df: DataFrame, impute: bool = False) -> DataFrame:
        """Map each column's fitted range to [0, 1], without clipping new values.

        Constant columns scale to 0. Missing values stay null unless ``impute`` first fills them with the
        means, in which case columns that had no values at fit time also scale to 0.
        """
        values = (
            self._filled_sql() if impute else [finite_sql(name) for name in self.names]
        )
        scaled = {}
        for name, value, low, high in zip(self.names, values, self.lows, self.highs):
            if low != high:
                scaled[name] = (
                    f"({value} - {double_sql(low)}) / {double_sql(high - low)}"
                )
            else:
                scaled[name] = "0D" if impute else f"if({value} IS NULL, NULL, 0D)"
        return _replace_columns(df, scaled)

    def scale_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Impute and scale a matrix inside a task, with the same result as :meth:`scale`."""
        means, lows, highs = np.array([self.means, self.lows, self.highs], dtype=float)
        imputed = np.where(np.isfinite(vectors), vectors, means)
        return np.divide(
            imputed - lows,
            highs - lows,
            out=np.zeros(vectors.shape),
            where=highs > lows,
        )

    def _filled_sql(self) -> list[str]:
        return [
            f"coalesce({finite_sql(name)}, {double_sql(mean)})"
            for name, mean in zip(self.names, self.means)
        ]


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values in ``columns`` with each column's mean and add ``n_filled``."""
    return Scaler.fit(df, columns).impute(df)


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns`` to [0, 1] over the whole table, leaving missing values as null."""
    return Scaler.fit(df, columns).scale(df)


def minmax_scale_by_group(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Fill missing values with the group mean and scale ``columns`` to [0, 1] within each group.

    A column that is constant or all-missing in a group scales to 0 there. The statistics are aggregated and
    joined back rather than windowed, so a very large group is never shuffled to a single task.
    """
    stats = (
        _select_finite_values(df, columns, group_col)
        .groupBy(group_col)
        .agg(
            *(
                vector(f"{agg}({quoted(name)})" for name in columns).alias(
                    f"group_{agg}"
                )
                for agg in ("avg", "min", "max")
            )
        )
    )
    scaled = {
        name: f"coalesce(try_divide(coalesce({finite_sql(name)}, group_avg[{i}]) - group_min[{i}],"
        f" group_max[{i}] - group_min[{i}]), 0D)"
        for i, name in enumerate(columns)
    }
    joined = join_lookup(df, stats, [group_col], width=3 * len(columns))
    return _replace_columns(joined, scaled).selectExpr(*map(quoted, df.columns))


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return value and missing counts, min, max, mean and sample standard deviation per column (``measure``)."""
    long_df = _select_finite_values(df, columns, *by).unpivot(
        list(by), list(map(quoted, columns)), "measure", "value"
    )
    profile = long_df.groupBy(*by, "measure").agg(
        count("value").alias("n_values"),
        count_if(isnull("value")).alias("n_missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
    )
    if by:
        return profile
    # Return a row for every column, even when the input is empty.
    measures = df.sparkSession.tvf.explode(lit(list(columns))).toDF("measure")
    return measures.join(profile, "measure", "left").fillna(
        0, ["n_values", "n_missing"]
    )


def _select_finite_values(
    df: DataFrame, columns: Sequence[str], *keys: str
) -> DataFrame:
    require_columns(df, [*keys, *columns])
    return df.selectExpr(
        *map(quoted, keys),
        *(f"{finite_sql(name)} AS {quoted(name)}" for name in columns),
    )


def _replace_columns(df: DataFrame, sql_by_name: dict[str, str]) -> DataFrame:
    require_columns(df, sql_by_name)
    return df.selectExpr(
        *(
            f"{sql_by_name.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )
