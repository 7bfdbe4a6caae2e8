"""Parse CSV text into typed rows, validating every line.

Spark's built-in CSV reader cannot report which line of which file failed, or why. This module first loads files
as a table of *lines* ``(file_id, line_no, line_text)``, then validates each line using only SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_and,
    col,
    concat,
    count,
    format_string,
    get,
    isnull,
    left,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    split,
    transform,
    when,
    zip_with,
)

from covey.functions.text import is_blank
from covey.functions.vectors import finite_or_null, quoted
from covey.operators.columns import add_columns_with_pushdown_barrier
from covey.operators.skew import join_lookup, add_row_number, add_running_total
from covey.runtime import materialize
from covey.sources.layouts import NULL_TOKENS, CsvFeed

ACCEPTED = "accepted"
BLANK = "blank"
HEADER = "header"

# Match one field and its trailing comma. A field is either quoted (plus any text up to the comma) or unquoted.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'\G *+(?:"{_QUOTED_TEXT_PATTERN}"[^,]*+|(?!")[^,]*+),'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)'

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DOUBLE_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class ValidatedLines:
    """Lines of one feed with their parsed ``fields`` and a validation status in ``verdict``.

    The status is ``ACCEPTED``, ``BLANK``, ``HEADER`` or the rejection reason.
    """

    lines: DataFrame
    feed: CsvFeed

    def materialized(self) -> ValidatedLines:
        """Checkpoint the lines so that they are parsed only once for all downstream outputs."""
        return ValidatedLines(materialize(self.lines), self.feed)

    def accepted(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Return ``file_id``, ``line_no``, ``extra_columns`` and the typed fields of every valid data line."""
        cast_exprs = [
            f"try_cast(get(fields, {i}) AS {data_type}) AS {quoted(name)}"
            for i, (name, data_type) in enumerate(self.feed.fields.items())
        ]
        return self.lines.filter(col("verdict") == ACCEPTED).selectExpr(
            "file_id", "line_no", *extra_columns, *cast_exprs
        )

    def rejected(self) -> DataFrame:
        """Return the raw rejected lines with a ``reason`` column, for quarantine."""
        invalid_lines = self.lines.filter(~col("verdict").isin(ACCEPTED, BLANK, HEADER))
        return invalid_lines.drop("fields").withColumnRenamed("verdict", "reason")


def validate_lines(lines: DataFrame, feed: CsvFeed) -> ValidatedLines:
    """Parse and validate already deduplicated lines of one feed. A wrong or missing header rejects the whole file."""
    columns = lines.columns
    status = when(is_blank("line_text"), BLANK)
    if feed.header is not None:
        headers = lines.filter(
            (col("line_no") == 1) & (col("line_text") == feed.header)
        )
        lines = join_lookup(
            lines,
            headers.select("file_id", lit(True).alias("has_header")),
            ["file_id"],
            "left",
            width=2,
        )
        status = status.when(isnull("has_header"), "wrong or missing header").when(
            col("line_no") == 1, HEADER
        )
    status = (
        status.when(isnull("fields"), "unclosed quote")
        .when(
            col("n_fields") != len(feed.fields),
            format_string(f"%d fields, not {len(feed.fields)}", "n_fields"),
        )
        .when(
            col("unreadable") > 0,
            concat(
                lit("unreadable "),
                get(_string_array_literal(feed.fields), col("unreadable") - 1),
            ),
        )
    )
    if feed.key is not None:
        status = status.when(
            isnull(get("fields", list(feed.fields).index(feed.key))),
            f"missing {feed.key}",
        )

    types = _string_array_literal(feed.fields.values())
    tokenized = lines.withColumn("texts", split_fields("line_text"))
    values = zip_with(
        "texts",
        types,
        lambda text, data_type: _normalize_field(text, data_type, feed.null_tokens),
    )
    normalized = tokenized.withColumns({"fields": values, "n_fields": size("texts")})
    type_checked = normalized.withColumn(
        "unreadable", array_position(zip_with("fields", types, _is_parseable), False)
    )
    validated = add_columns_with_pushdown_barrier(
        type_checked, {"verdict": status.otherwise(ACCEPTED)}
    )
    return ValidatedLines(validated.select(*columns, "fields", "verdict"), feed)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_id, line_no, file_path, line_text)`` for all UTF-8 text files at ``path``.

    Large files are read in parallel splits. Files count from 1 by path, and lines from 1 within a file.
    Only the number of lines in each split is shuffled; the text stays where it was read.
    """
    scanned = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line_text"),
        )
    )
    split_keys = ["file_path", "split_start"]
    splits = scanned.groupBy(*split_keys).agg(
        count("*").alias("n_lines"), F.min("read_order").alias("first_read")
    )
    splits = add_running_total(
        splits, ["file_path"], ["split_start"], col("n_lines"), "lines_before"
    )
    files = add_row_number(
        splits.select("file_path").distinct(), [], ["file_path"], "file_index"
    )
    return join_lookup(
        scanned, splits.join(files, "file_path"), split_keys, width=32
    ).selectExpr(
        "file_index + 1 AS file_id",
        "int(lines_before + read_order - first_read + 1) AS line_no",
        "file_path",
        "line_text",
    )


def read_feed(spark: SparkSession, path: str, feed: CsvFeed) -> ValidatedLines:
    """Read and validate every line of the CSV files at ``path``."""
    return validate_lines(read_lines(spark, path), feed)


def read_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    null_tokens: Sequence[str] = (),
    key: int | None = None,
) -> DataFrame:
    """Read CSV files with schema inference, for exploration. A malformed line raises an error.

    Files must start with a header unless ``names`` is given. ``null_tokens`` extends the default null
    markers. A column is cast to bigint or double if all its values parse as that type. The column at
    index ``key`` is renamed to ``id``.
    """
    reader = spark.read.options(
        header=names is None, ignoreLeadingWhiteSpace=True, escape='"', mode="FAILFAST"
    )
    raw = reader.csv(
        path, schema=names and ", ".join(f"{quoted(name)} string" for name in names)
    )
    normalized = raw.replace([*NULL_TOKENS, *null_tokens], None)

    def infer_type(name: str) -> Column:
        value = rtrim(quoted(name))
        parses_as = {
            dtype: bool_and(_is_parseable(value, lit(dtype)))
            for dtype in ("bigint", "double")
        }
        return (
            when(parses_as["bigint"], "bigint")
            .when(parses_as["double"], "double")
            .otherwise("string")
        )

    types = normalized.agg(*map(infer_type, normalized.columns)).first()
    typed = normalized.selectExpr(
        *(
            f"cast({quoted(n)} AS {t}) AS {quoted(n)}"
            for n, t in zip(normalized.columns, types)
        )
    )
    return typed if key is None else typed.withColumnRenamed(typed.columns[key], "id")


def split_fields(column_name: str) -> Column:
    """Split CSV lines into fields, stripping leading spaces and enclosing quotes. An unclosed quote yields null."""
    line = col(column_name)
    terminated = concat(column_name, lit(","))
    tokens = regexp_extract_all(terminated, lit(_FIELD_PATTERN), 0)
    is_complete = length(array_join(tokens, "")) == length(terminated)
    return when(~line.contains('"'), split(ltrim(line), ", *")).when(
        is_complete, transform(tokens, _unquote)
    )


def _string_array_literal(values) -> Column:
    """Build a constant string array. The values must not contain newlines."""
    return split(lit("\n".join(values)), "\n")


def _unquote(piece: Column) -> Column:
    field = ltrim(left(piece, length(piece) - 1))
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)),
    ).otherwise(field)


def _normalize_field(
    text: Column, data_type: Column, null_tokens: Sequence[str]
) -> Column:
    value = when(data_type == "string", text).otherwise(rtrim(text))
    return when(~value.isin(*null_tokens), value)


def _is_parseable(value: Column, data_type: Column) -> Column:
    return (
        when(value.isNull() | (data_type == "string"), True)
        .when(
            data_type == "double",
            value.rlike(DOUBLE_PATTERN)
            & finite_or_null(value.try_cast("double")).isNotNull(),
        )
        .when(
            data_type == "int",
            value.rlike(INTEGER_PATTERN) & value.try_cast("int").isNotNull(),
        )
        .otherwise(value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull())
    )
