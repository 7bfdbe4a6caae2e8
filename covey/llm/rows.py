"""Row keys for joining results back to their input rows without carrying the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# The id plus a content checksum that distinguishes rows with the same id. Neither is ever null.
ROW_KEY = ["row_id", "row_check"]
ROW_KEY_SCHEMA = "row_id bigint, row_check int"


def coalesce_empty(name: str) -> Column:
    """Cast column ``name`` to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def row_key(id_column: str = "doc_id", *content_columns: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns from ``id_column`` and ``content_columns`` (``text`` by default)."""
    values = [coalesce_empty(name) for name in content_columns or ("text",)]
    row_id = coalesce(col(id_column).cast("long"), xxhash64(*values))
    return [row_id.alias("row_id"), F.hash(*values).alias("row_check")]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), coalesce_empty("text").alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, but also include the row key."""
    return select_texts(docs).select(*row_key(), "doc_id", "text")


def packed(docs: DataFrame) -> DataFrame:
    """Add the row key and nest the input columns in a ``doc`` struct to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("doc"))


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in ``excluded``, preserving all columns."""
    return (
        packed(docs)
        .join(excluded.select(*ROW_KEY), ROW_KEY, "left_anti")
        .select("doc.*")
    )
