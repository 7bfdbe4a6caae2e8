"""Read input tables with their declared schemas: from Parquet, from CSV files, or as a stream."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft

from covey.functions.vectors import quoted
from covey.operators.columns import require_columns
from covey.sources.delimited import read_feed
from covey.sources.layouts import TableSpec

PARQUET, CSV = "parquet", "csv"

# CSV rows get the id file_id * 2**32 + line_no, which preserves file order and identifies the source line.
_LINE_BITS = 32


@dataclass(frozen=True)
class Source:
    """The path and file format of an input.

    ``header`` overrides the expected header line for CSV files exported with different column names; their
    fields are then matched by position.
    """

    path: str
    file_format: str = PARQUET
    header: str | None = None

    def read(
        self, spark: SparkSession, spec: TableSpec
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the table's rows and the rejected CSV lines (``None`` for Parquet)."""
        if self.file_format == PARQUET:
            return read_table(spark, self.path, spec), None
        if self.file_format != CSV or spec.feed is None:
            raise ValueError(f"{spec.name} cannot be read as {self.file_format}.")
        feed = replace(spec.feed, header=self.header or spec.feed.header)
        validated = read_feed(spark, self.path, feed).materialized()
        missing_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in spec.columns.items()
            if name not in feed.fields
        }
        row_id = shiftleft("file_id", _LINE_BITS) + col("line_no")
        rows = validated.accepted().withColumns({**missing_columns, "row_id": row_id})
        return rows.select(*missing_columns, *feed.fields), validated.rejected()


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{spec.name}.parquet"


def load(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, spec), spec)


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read Parquet and cast to the declared types. A missing column raises an error; extra columns are kept."""
    df = require_columns(
        spark.read.parquet(path), spec.columns, f"The {spec.name} table at {path}"
    )
    target_types = {
        name: spec.columns[name]
        for name, dtype in df.dtypes
        if spec.columns.get(name, dtype) != dtype
    }
    return df.withColumns(
        {name: col(quoted(name)).cast(dtype) for name, dtype in target_types.items()}
    )


def read_stream(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet as a stream from ``path``, which may be a directory of incoming files or a single file."""
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file source rejects a plain file path, but accepts a glob that matches either a file or a directory.
    return reader.parquet(f"{parent}{separator}{{{name}}}")
