"""Loading, auditing and merging delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covey.plans import deliveries
from covey.queries.inputs import repeat_sql
from covey.sources import layouts
from covey.sources.layouts import DELIVERY_LINES, FEEDS, WEEKS, CsvFeed
from covey.sources.output import Output
from covey.sources.tables import load


def csv_scan_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered stock files into typed rows. Headers must match exactly; invalid lines are quarantined."""
    return _load_feed(spark, data_dir, layouts.STOCK_FEED)


def csv_scan_null_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered post files into typed rows, treating ``?`` as null."""
    return _load_feed(spark, data_dir, layouts.POSTS_FEED)


def csv_scan_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered product files into typed rows, rejecting lines with a missing key (the first field)."""
    return _load_feed(spark, data_dir, layouts.PRODUCTS_FEED)


def csv_scan_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse headerless plant files into typed rows using the declared schema."""
    return _load_feed(spark, data_dir, layouts.PLANT_FEED)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, rejected, blank and duplicate lines in each delivered file."""
    return deliveries.audit_deliveries(load(spark, data_dir, DELIVERY_LINES))


def upsert_product_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered corrections and new products into the sales table, returning one row per product."""
    existing_df = load(spark, data_dir, layouts.PRODUCT_WEEKS)
    lines_df = load(spark, data_dir, DELIVERY_LINES)
    merged_df = deliveries.upsert_products(
        existing_df, lines_df, Output.scratch(spark, "products")
    )
    return merged_df.select("product_code", "origin", *WEEKS)


def _load_feed(spark: SparkSession, data_dir: str, feed: CsvFeed) -> DataFrame:
    validated_df = deliveries.validate_delivered_lines(
        load(spark, data_dir, DELIVERY_LINES), feed
    )
    return deliveries.load_lines(
        validated_df, Output.scratch(spark, f"{feed.name}-deliveries")
    )


def _accepted_lines_sql(feed: CsvFeed) -> str:
    null_tokens_sql = repeat_sql("'{0}'", feed.null_tokens)
    text_exprs = []
    cast_exprs = []
    predicates = [f"{feed.key} IS NOT NULL"] if feed.key else []
    for position, (name, dtype) in enumerate(feed.fields.items(), 1):
        field_expr = (
            f"fields[{position}]"
            if dtype == "string"
            else f"rtrim(fields[{position}], ' ')"
        )
        text_exprs.append(
            f"CASE WHEN {field_expr} NOT IN ({null_tokens_sql}) THEN {field_expr} END AS {name}"
        )
        cast_exprs.append(f"try_cast({name} AS {dtype}) AS {name}")
        if dtype != "string":
            pattern = r"-?\d+(\.\d+)?([eE][+-]?\d+)?" if dtype == "double" else r"-?\d+"
            predicates.append(
                f"({name} IS NULL OR {name} SIMILAR TO '{pattern}' AND isfinite(try_cast({name} AS {dtype})))"
            )
    valid_files_sql = f"SELECT file_id FROM delivered WHERE line_no = 1 AND line_text = '{feed.header}'"
    return rf"""
        WITH delivered AS (SELECT DISTINCT * FROM delivery_lines WHERE feed = '{feed.name}'),
        cut AS (
            SELECT *, regexp_extract_all(line_text || ',', ' *("([^"]|"")*"([^",][^,]*)?|[^ ",][^,]*|),') AS pieces
            FROM delivered
            WHERE trim(line_text, ' ') <> '' {f"AND line_no <> 1 AND file_id IN ({valid_files_sql})" if feed.header else ""}
        ),
        unquoted AS (
            SELECT file_id, line_no, [
                CASE WHEN field LIKE '"%' THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"')
                ELSE field END FOR field IN [ltrim(left(piece, -1), ' ') FOR piece IN pieces]
            ] AS fields
            FROM cut WHERE array_to_string(pieces, '') = line_text || ',' AND len(pieces) = {len(feed.fields)}
        ),
        named AS MATERIALIZED (SELECT file_id, line_no, {", ".join(text_exprs)} FROM unquoted)
        SELECT file_id, line_no, {", ".join(cast_exprs)} FROM named WHERE {" AND ".join(predicates)}
    """


STOCK_LINES_SQL = _accepted_lines_sql(layouts.STOCK_FEED)
POST_LINES_SQL = _accepted_lines_sql(layouts.POSTS_FEED)
PRODUCT_LINES_SQL = _accepted_lines_sql(layouts.PRODUCTS_FEED)
PLANT_LINES_SQL = _accepted_lines_sql(layouts.PLANT_FEED)

DELIVERY_AUDIT_SQL = f"""
    WITH accepted AS ({repeat_sql("SELECT file_id, line_no FROM ({0})", [*map(_accepted_lines_sql, FEEDS)], " UNION ALL ")}),
    headers(feed, header) AS (VALUES {", ".join(str((feed.name, feed.header)) for feed in FEEDS if feed.header)}),
    counted AS (
        SELECT file_id, feed,
            CASE WHEN header IS NOT NULL THEN bool_or(line_no = 1 AND line_text IS NOT DISTINCT FROM header)
            END AS header_ok,
            count(DISTINCT line_no) AS n_lines,
            count(*) - count(DISTINCT line_no) AS n_repeats,
            count(DISTINCT line_no) FILTER (coalesce(trim(line_text, ' '), '') = '') AS n_blank,
            count(DISTINCT accepted.line_no) AS n_accepted
        FROM delivery_lines LEFT JOIN headers USING (feed) LEFT JOIN accepted USING (file_id, line_no)
        GROUP BY file_id, feed, header)
    SELECT *, n_lines - n_blank - n_accepted - coalesce(header_ok, false)::INT AS n_rejected FROM counted
"""

MERGED_PRODUCTS_SQL = f"""
    WITH stored AS (
        SELECT * FROM product_weeks QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY row_id DESC) = 1),
    arrived AS (
        SELECT * FROM ({PRODUCT_LINES_SQL}) JOIN delivery_lines USING (file_id, line_no)
        QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1)
    SELECT product_code,
        CASE WHEN file_id IS NULL THEN 'kept' WHEN row_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
        {repeat_sql("CASE WHEN file_id IS NULL THEN stored.{0} ELSE arrived.{0} END AS {0}", WEEKS)}
    FROM stored FULL JOIN arrived USING (product_code)
"""
