"""Parse and validate the four source tables, and convert each to a feature matrix scaled to [0, 1]."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from covey.functions.text import (
    date_parts,
    epoch_seconds,
    is_blank,
    parse_currency,
    parse_date,
    parse_datetime,
)
from covey.functions.vectors import quoted
from covey.operators.columns import (
    assemble_features,
    drop_by_prefix,
    add_columns_with_pushdown_barrier,
    expand_feature_columns,
    require_columns,
)
from covey.operators.moments import RawSummary, summarize
from covey.operators.scaling import Scaler
from covey.runtime import materialize
from covey.sources import layouts
from covey.sources.layouts import PLANT_MEASURES, POST_COUNTS, PRICES, WEEKS, TableSpec
from covey.sources.output import Output
from covey.sources.tables import Source

STOCK_FEATURES = (
    "quarter_no",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "previous_weeks_volume",
    "next_weeks_open",
    "next_weeks_close",
    "percent_change_next_weeks_price",
    "day_no",
    "month_no",
)
ENGAGEMENT_FEATURES = ("published", *POST_COUNTS)

# Redundant columns that the sales exporter derives from the weekly quantities.
DERIVED_SALES_PREFIX = "normalized"
DERIVED_SALES_COLUMNS = ("min_qty", "max_qty")

# Column that preserves the raw row during parsing. Its presence also marks a DataFrame as already parsed.
_RAW_SUFFIX = "_as_read"


@dataclass(frozen=True)
class Dataset:
    """Feature extraction for one source table. Everything except fitting also supports streaming DataFrames.

    ``parse`` adds the numeric feature columns and a rejection ``reason``, which is null for valid rows.
    If ``imputes`` is true, missing values in ``features`` are imputed with column means. Methods accept
    either raw rows or the output of :meth:`parsed` or :meth:`load`.
    """

    name: str
    layout: TableSpec
    parse: Callable[[DataFrame], DataFrame]
    features: Sequence[str]
    imputes: bool

    def load(self, source: Source, output: Output) -> DataFrame:
        """Read and parse the source once, writing malformed lines to ``quarantine`` and invalid rows to ``rejected``."""
        raw, malformed_lines = source.read(output.spark, self.layout)
        if malformed_lines is not None:
            output.replace("quarantine", malformed_lines)
        parsed_df = materialize(self.parsed(raw))
        output.replace("rejected", self.rejected(parsed_df))
        return parsed_df

    def parsed(self, raw: DataFrame) -> DataFrame:
        """Return all rows with features and ``reason``. Invalid rows also keep the raw values of their schema columns."""
        if _RAW_SUFFIX in raw.columns:
            return raw
        input_df = require_columns(raw, self.layout.columns, f"The {self.name} input")
        parsed_df = self.parse(
            input_df.withColumn(
                _RAW_SUFFIX, F.expr(f"struct({', '.join(self.layout.columns)})")
            )
        )
        return parsed_df.withColumn(
            _RAW_SUFFIX, when(col("reason").isNotNull(), col(_RAW_SUFFIX))
        )

    def narrowed(self, raw: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Parse raw rows and prune columns not needed for fitting or projection. Parsed input is returned unchanged."""
        if _RAW_SUFFIX in raw.columns:
            return raw
        required_cols = dict.fromkeys(["row_id", *keep_cols, *self.features, "reason"])
        return self.parsed(raw).selectExpr(*required_cols, f"NULL AS {_RAW_SUFFIX}")

    def accepted(self, raw: DataFrame) -> DataFrame:
        """Return the valid rows, parsed but not scaled."""
        return self.parsed(raw).filter("reason IS NULL").drop("reason", _RAW_SUFFIX)

    def rejected(self, raw: DataFrame) -> DataFrame:
        """Return the invalid rows with their raw values and a rejection ``reason``."""
        return (
            self.parsed(raw)
            .filter("reason IS NOT NULL")
            .select(f"{_RAW_SUFFIX}.*", "reason")
        )

    def unscaled_points(
        self, raw: DataFrame, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Assemble the valid rows into feature vectors without scaling or imputation."""
        return assemble_features(self.accepted(raw), "row_id", self.features, keep_cols)

    def summarize(self, raw: DataFrame) -> RawSummary:
        """Compute feature means, bounds and moments over the valid rows."""
        return summarize(self.unscaled_points(raw), len(self.features), RawSummary)

    def points(
        self, raw: DataFrame, scaler: Scaler, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Assemble the valid rows into scaled feature vectors, passing through ``keep_cols``."""
        return assemble_features(
            scaler.scale(self.accepted(raw), self.imputes),
            "row_id",
            scaler.names,
            keep_cols,
        )


def prepare_dataset(
    dataset: Dataset, source: Source, output: Output, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Write a dataset's ``points`` and ``rejected`` tables, and return the points with one column per feature."""
    parsed_df = dataset.load(source, output)
    scaler = Scaler.fit(dataset.accepted(parsed_df), dataset.features)
    points = dataset.points(parsed_df, scaler, keep_cols).withColumnRenamed(
        "id", "row_id"
    )
    return expand_feature_columns(output.replace("points", points), scaler.names)


def _parse_stock(raw: DataFrame) -> DataFrame:
    """Parse the date and price columns, and count non-blank values that fail to parse in ``n_unreadable``."""
    parse_exprs = {"week_date": parse_date("week_date")} | {
        name: parse_currency(name) for name in PRICES
    }
    parsed_df = add_columns_with_pushdown_barrier(
        raw, {f"{name}_value": expr for name, expr in parse_exprs.items()}
    )
    is_malformed = {
        name: isnull(f"{name}_value") & ~is_blank(name) for name in parse_exprs
    }
    reason = coalesce(
        *(when(flag, f"unreadable {name}") for name, flag in is_malformed.items())
    )
    typed_cols = {
        **{name: col(f"{name}_value") for name in PRICES},
        "week_end": col("week_date_value"),
        **date_parts("week_date_value"),
        "n_unreadable": sum(flag.cast("int") for flag in is_malformed.values()),
    }
    return (
        add_columns_with_pushdown_barrier(parsed_df, {"reason": reason})
        .withColumns(typed_cols)
        .drop(*(f"{name}_value" for name in parse_exprs))
    )


def _parse_posts(raw: DataFrame) -> DataFrame:
    reason = (
        when(is_blank("status_published"), "missing status_published")
        .when(isnull("published_at"), "unreadable status_published")
        .otherwise(_first_missing_reason(POST_COUNTS))
    )
    parsed_df = add_columns_with_pushdown_barrier(
        raw, {"published_at": parse_datetime("status_published")}
    )
    return add_columns_with_pushdown_barrier(
        parsed_df, {"published": epoch_seconds("published_at"), "reason": reason}
    )


def _parse_sales(raw: DataFrame) -> DataFrame:
    return add_columns_with_pushdown_barrier(
        _drop_derived_sales(raw), {"reason": _first_missing_reason(WEEKS)}
    )


def _parse_plant_days(raw: DataFrame) -> DataFrame:
    return raw.drop("day_text").withColumn("reason", lit(None).cast("string"))


def _drop_derived_sales(raw: DataFrame) -> DataFrame:
    return drop_by_prefix(raw, DERIVED_SALES_PREFIX, also=DERIVED_SALES_COLUMNS)


def _first_missing_reason(col_names: Sequence[str]) -> Column:
    cases = " ".join(
        f"WHEN {quoted(name)} IS NULL THEN {f'missing {name}'!r}" for name in col_names
    )
    return F.expr(f"CASE {cases} END")


STOCK = Dataset(
    "stock", layouts.STOCK_WEEKS, _parse_stock, STOCK_FEATURES, imputes=True
)
ENGAGEMENT = Dataset(
    "engagement", layouts.SELLER_POSTS, _parse_posts, ENGAGEMENT_FEATURES, imputes=False
)
SALES = Dataset("sales", layouts.PRODUCT_WEEKS, _parse_sales, WEEKS, imputes=False)
SENSOR = Dataset(
    "sensor", layouts.PLANT_DAYS, _parse_plant_days, PLANT_MEASURES, imputes=True
)
DATASETS = {dataset.name: dataset for dataset in (STOCK, ENGAGEMENT, SALES, SENSOR)}
