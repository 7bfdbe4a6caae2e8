"""Detect and drop documents that contain an exact or approximate match of a benchmark item."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    sort_array,
    struct,
    transform,
    when,
)

from covey.limits import Limit
from covey.llm.batches import make_text_udf
from covey.llm.edits import MATCHES_TYPE, LeakConfig, PassageIndex
from covey.llm.rows import coalesce_empty
from covey.operators.skew import add_running_total
from covey.runtime import materialize, materialize_with_metrics

# Maximum bytes of benchmark text per index, excluding its last item. The index itself is about 12x that size.
# Bytes of a long item are counted once per overlapping passage that can contain them.
BENCHMARK_BYTES = Limit("spark.covey.llm.benchmarkBytes", 8_000_000)

# Approximates the index's tokenizer well enough to identify long items when sizing blocks.
_WORD = r"[\u3040-\u9fff]|[\p{L}\p{N}&&[^\u3040-\u9fff]]+"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, matches, short_matches)`` per document, given ``(item_id, text)`` benchmark rows.

    Each match has the item id, the passage's word count, and the word-level edit distance and end word offset of the
    closest occurrence. Exact matches of items shorter than ``config.min_words`` go in ``short_matches`` and do not
    count as contamination. Null and empty items never match, duplicate items count once, and items without an id
    are reported with a null id. If the benchmark is empty, no document is contaminated.

    Documents are never shuffled: the benchmark is sent to the executors in size-bounded blocks, one pass per block.
    """
    return _with_matches(docs.select("doc_id", "text"), benchmark, config).select(
        "doc.doc_id",
        _is_contaminated().alias("contaminated"),
        _sorted_matches(is_short=False).alias("matches"),
        _sorted_matches(is_short=True).alias("short_matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the documents that :func:`find_leaks` flags as contaminated, preserving all input columns."""
    return (
        _with_matches(docs, benchmark, config)
        .filter(~_is_contaminated())
        .select("doc.*")
    )


def _is_contaminated() -> Column:
    return exists("matches", lambda match: ~match["is_short"])


def _sorted_matches(is_short: bool) -> Column:
    filtered = F.filter("matches", lambda match: match["is_short"] == is_short)
    return sort_array(transform(filtered, lambda match: match.dropFields("is_short")))


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig
) -> DataFrame:
    df = docs.select(
        struct("*").alias("doc"), array().cast(MATCHES_TYPE).alias("matches")
    )
    for block_idx, index in enumerate(_build_passage_indexes(benchmark, config)):
        block_matches = make_text_udf(index.search, MATCHES_TYPE)(
            make_valid_utf8(coalesce_empty("doc.text"))
        )
        df = (materialize(df) if block_idx else df).withColumn(
            "matches", concat("matches", block_matches)
        )
    return df


def _build_passage_indexes(
    benchmark: DataFrame, config: LeakConfig
) -> Iterator[PassageIndex]:
    items = benchmark.select(
        col("item_id").cast("long"),
        make_valid_utf8(coalesce_empty("text")).alias("text"),
    )
    overlap_factor = -(-config.max_words // (config.max_edits(config.max_words) + 1))
    is_long = regexp_count("text", lit(_WORD)) > config.max_words
    n_bytes = octet_length("text").cast("long") * when(
        is_long, overlap_factor
    ).otherwise(1)
    items = add_running_total(
        items.filter("text != ''").distinct(), [], ["item_id", "text"], n_bytes, "at"
    )
    block_col = floor(col("at") / BENCHMARK_BYTES.of(benchmark))
    items, metrics = materialize_with_metrics(
        items, last_block=coalesce(F.max(block_col), lit(-1))
    )
    for block_idx in range(metrics["last_block"] + 1):
        block_items = items.filter(block_col == block_idx).toArrow()
        if block_items.num_rows:
            yield PassageIndex(
                block_items["item_id"].to_pylist(),
                block_items["text"].combine_chunks(),
                config,
            )
