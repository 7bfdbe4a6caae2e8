"""Schemas of all input tables and CSV feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Strings parsed as null in every feed, plus an extra null marker used by some exporters.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL")
QUESTION_MARK = "?"

# Price columns of the weekly stock data, stored as strings.
PRICES = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "next_weeks_open",
    "next_weeks_close",
)

# Engagement counts of a social media post.
POST_COUNTS = tuple(
    "num_reactions num_comments num_shares num_likes num_hearts num_cheers num_laughs num_tears num_frowns".split()
)

# Units of a product sold in each week of the year.
WEEKS = tuple(f"w{week}" for week in range(52))

# Daily wastewater plant measurements: inflow, primary settler, secondary settler, outflow, percent removed.
PLANT_MEASURES = tuple("""
    q_e zn_e ph_e dbo_e dqo_e ss_e ssv_e sed_e cond_e
    ph_p dbo_p ss_p ssv_p sed_p cond_p
    ph_d dbo_d dqo_d ss_d ssv_d sed_d cond_d
    ph_s dbo_s dqo_s ss_s ssv_s sed_s cond_s
    rd_dbo_p rd_ss_p rd_sed_p rd_dbo_s rd_dqo_s rd_dbo_g rd_dqo_g rd_ss_g rd_sed_g
    """.split())


@dataclass(frozen=True)
class CsvFeed:
    """Schema of a CSV feed: its ordered fields and their SQL types.

    ``header`` is the exact first line of every file, or ``None`` if the files have no header. A line whose
    ``key`` field is null is rejected.
    """

    name: str
    fields: Mapping[str, str]
    header: str | None
    null_tokens: tuple[str, ...] = NULL_TOKENS
    key: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table: its columns, their SQL types, and an optional source feed."""

    name: str
    columns: Mapping[str, str]
    feed: CsvFeed | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


_STOCK_FIELDS = {
    "quarter_no": "int",
    "stock": "string",
    "week_date": "string",
    "open_price": "string",
    "high_price": "string",
    "low_price": "string",
    "close_price": "string",
    "volume": "bigint",
    "percent_change_price": "double",
    "percent_change_volume_over_last_wk": "double",
    "previous_weeks_volume": "bigint",
    "next_weeks_open": "string",
    "next_weeks_close": "string",
    "percent_change_next_weeks_price": "double",
    "days_to_next_dividend": "int",
    "percent_return_next_dividend": "double",
}
_POST_FIELDS = {
    **dict.fromkeys(["status_id", "status_type", "status_published"], "string"),
    **dict.fromkeys(POST_COUNTS, "bigint"),
    **dict.fromkeys(["column1", "column2", "column3", "column4"], "string"),
}
_SALES_FIELDS = {
    "product_code": "string",
    **dict.fromkeys([*WEEKS, "min_qty", "max_qty"], "int"),
}
_PRODUCT_FIELDS = {
    **_SALES_FIELDS,
    **{f"normalized_{week}": "double" for week in range(len(WEEKS))},
}
_PLANT_FIELDS = {"day_text": "string", **dict.fromkeys(PLANT_MEASURES, "double")}

STOCK_FEED = CsvFeed("stock", _STOCK_FIELDS, ",".join(_STOCK_FIELDS))
POSTS_FEED = CsvFeed(
    "posts", _POST_FIELDS, ",".join(_POST_FIELDS), (*NULL_TOKENS, QUESTION_MARK)
)
PRODUCTS_FEED = CsvFeed(
    "products", _PRODUCT_FIELDS, ",".join(_PRODUCT_FIELDS), key="product_code"
)
PLANT_FEED = CsvFeed("plant", _PLANT_FIELDS, None, (*NULL_TOKENS, QUESTION_MARK))
FEEDS = (STOCK_FEED, POSTS_FEED, PRODUCTS_FEED, PLANT_FEED)

STOCK_WEEKS = TableSpec(
    "stock_weeks", {"row_id": "bigint", **_STOCK_FIELDS}, STOCK_FEED
)
SELLER_POSTS = TableSpec(
    "seller_posts",
    {"row_id": "bigint", "seller_id": "bigint", **_POST_FIELDS},
    POSTS_FEED,
)
PRODUCT_WEEKS = TableSpec(
    "product_weeks", {"row_id": "bigint", **_SALES_FIELDS}, PRODUCTS_FEED
)
PLANT_DAYS = TableSpec(
    "plant_days",
    {"row_id": "bigint", "plant_id": "bigint", **_PLANT_FIELDS},
    PLANT_FEED,
)

DELIVERY_LINES = TableSpec(
    "delivery_lines",
    {
        "file_id": "bigint",
        "line_no": "int",
        "feed": "string",
        "received_at": "timestamp_ntz",
        "line_text": "string",
    },
)
FEATURE_POINTS = TableSpec(
    "feature_points", {"point_id": "bigint", "features": "array<double>"}
)
POINT_LABELS = TableSpec(
    "point_labels",
    {
        "point_id": "bigint",
        "labeling": "string",
        "cluster_no": "int",
        "is_core": "boolean",
    },
)
POINT_VIEWS = TableSpec(
    "point_views",
    {"point_id": "bigint", "view_name": "string", "x": "double", "y": "double"},
)
PRESET_CENTROIDS = TableSpec(
    "preset_centres",
    {"preset": "string", "cluster_no": "int", "centre": "array<double>"},
)
EMBEDDINGS = TableSpec(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}
)
SALES_LOG = TableSpec("lineitem", {"l_partkey": "bigint", "l_quantity": "double"})
RUN_LOG = TableSpec(
    "run_log",
    {
        "entry_id": "bigint",
        "run_id": "bigint",
        "study_id": "bigint",
        "dataset": "string",
        "algorithm": "string",
        "k": "int",
        "eps": "double",
        "min_samples": "int",
        "linkage": "string",
        "pca_components": "int",
        "fit_seconds": "double",
        "sse": "double",
        "csm": "double",
        "n_clusters": "int",
        "noise_ratio": "double",
        "finished_at": "timestamp_ntz",
        "note": "string",
    },
)
