"""The ``foreachBatch`` and Parquet file sinks used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from covey.runtime import materialize
from covey.sources.output import Output


def for_each_batch(
    stream_df: DataFrame,
    output: Output,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch, checkpointing offsets and state under ``name``.

    Each batch is first materialized exactly once. This commits the streaming state even if ``process_batch``
    skips an already written batch, and lets it reuse the DataFrame without recomputation.
    """
    writer = _create_stream_writer(stream_df, output, name, interval).outputMode(mode)
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(materialize(batch_df), batch_id)
    ).start()


def append_to_files(
    stream_df: DataFrame, output: Output, name: str, interval: str | None
) -> StreamingQuery:
    """Append to the Parquet directory ``output.location(name)`` using Spark's exactly-once file sink."""
    return (
        _create_stream_writer(stream_df, output, name, interval)
        .format("parquet")
        .start(output.location(name))
    )


def _create_stream_writer(
    stream_df: DataFrame, output: Output, name: str, interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", output.location(f"_streams/{name}")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
