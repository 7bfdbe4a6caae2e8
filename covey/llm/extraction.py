"""Extract the main text of web pages by diffing each page against the pages with the closest URLs.

Pages on the same host with similar paths share a template. Each page is parsed into text lines (``markup``), paired
with its two nearest neighbours by path on that host, and aligned with each by longest common subsequence. Lines shared
with both are removed as boilerplate. The comparison uses only line hashes, and pages with the same host and lines are
deduplicated first.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_size,
    array_union,
    arrays_overlap,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from covey.llm.batches import Columns, map_batches, map_texts, pick
from covey.llm.expressions import index_range, let
from covey.llm.markup import Line, read_lines
from covey.llm.rows import ROW_KEY, coalesce_empty, row_key
from covey.llm.urls import url_host, url_path
from covey.operators.skew import join_lookup, add_running_total, top_n_per_group
from covey.runtime import materialize, materialize_with_count, materialize_with_metrics

# Number of candidate neighbours on each side in path order, and how many of them a page is diffed against.
_REACH, _PARTNERS = 2, 2

_STRETCH_PAGES = 24
_PAGES_AT_ONCE = 64
_WIDENING = 8
_LINES_SCHEMA = "lines array<struct<text: string, place: bigint, is_heading: boolean>>, article_place bigint"

# A 128-bit hash of a page's host and lines. Duplicate pages share it regardless of their URL and markup.
_DEDUP_KEY = ["copy_high", "copy_low"]
_SHARED_SCHEMA = (
    "copy_high bigint, copy_low bigint, lacks_partners boolean, shared array<int>"
)


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, url, text, n_shared_lines)`` for every ``(page_id, url, html)`` row.

    The text has one line per block, in page order, with character references decoded and whitespace collapsed. It is
    empty for null or empty HTML. A page with no host, or the only page on its host, is cleaned using its markup alone.
    Pages with the same host and lines are duplicates and are diffed once, using the first path in sort order.
    Neighbours that contain every line of a page are skipped, however many there are. Inside a marked article, shared
    headings and paragraphs are kept as quotations; only lines in blocks with no page-specific text can be removed.
    """
    html = make_valid_utf8(coalesce_empty("html")).alias("text")
    keyed = pages.select(*row_key("page_id", "url", "html"), "page_id", "url", html)
    hashes = transform("lines", lambda line: xxhash64(line["text"]))
    parsed = (
        map_texts(keyed, _parse_pages, _LINES_SCHEMA)
        .withColumns({"host": url_host(col("url")), "hashes": hashes})
        .withColumns(
            {name: xxhash64(lit(name), "host", "hashes") for name in _DEDUP_KEY}
        )
    )

    page_hashes = parsed.select(
        *ROW_KEY, *_DEDUP_KEY, "host", url_path(col("url")).alias("path"), "hashes"
    )
    page_hashes = materialize(page_hashes).filter("host != '' AND size(hashes) > 0")
    deduplicated = top_n_per_group(page_hashes, _DEDUP_KEY, ["path", *ROW_KEY], 1).drop(
        "rank_no"
    )
    shared = _find_shared_lines(_index_by_path(materialize(deduplicated)))
    shared, metrics = materialize_with_metrics(shared, width=ceil(avg(size("shared"))))

    # Re-parsing is cheaper than persisting every text or carrying it through the shuffles above.
    cleaned = parsed.select("page_id", "url", "lines", "article_place", *_DEDUP_KEY)
    cleaned = join_lookup(
        cleaned,
        shared,
        _DEDUP_KEY,
        "left",
        width=len(_DEDUP_KEY) + (metrics["width"] or 0),
    )
    dropped = _boilerplate_lines(col("lines"), col("shared"), col("article_place"))
    content_indices = array_except(index_range(size("lines")), dropped)
    text = array_join(
        transform(content_indices, lambda i: col("lines")[i]["text"]), "\n"
    )
    return cleaned.select(
        "page_id",
        "url",
        text.alias("text"),
        size(dropped).cast("long").alias("n_shared_lines"),
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using linear memory (Hirschberg, 1975)."""
    common = set(left) & set(right)
    positions = [position for position, line in enumerate(left) if line in common]
    left, right = [left[position] for position in positions], [
        line for line in right if line in common
    ]
    return (
        positions
        if left == right
        else [positions[i] for i in _align(np.array(left), np.array(right))]
    )


def _align(left: np.ndarray, right: np.ndarray) -> list[int]:
    if len(left) <= 1 or not len(right):
        return np.flatnonzero(np.isin(left, right)).tolist()
    if np.array_equal(left, right):
        return list(range(len(left)))
    mid = len(left) // 2
    split = np.argmax(
        _lcs_prefix_lengths(left[:mid], right)
        + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    return _align(left[:mid], right[:split]) + [
        mid + i for i in _align(left[mid:], right[split:])
    ]


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths


def _parse_pages(pages: pa.Array) -> Columns:
    parsed = list(map(read_lines, pages.to_pylist()))
    main_blocks = [
        _find_main_block(lines) if has_article else None
        for lines, has_article in parsed
    ]
    return {"lines": [lines for lines, _ in parsed], "article_place": main_blocks}


def _find_main_block(lines: Sequence[Line]) -> int | None:
    """Return the DOM path hash of the block with the most non-heading text."""
    char_counts = Counter()
    for line in lines:
        char_counts[line.place] += 0 if line.is_heading else len(line.text)
    return max(char_counts, key=char_counts.get, default=None)


def _index_by_path(page_hashes: DataFrame) -> DataFrame:
    """Add a global row index ``at``, ordered by host and path, using a distributed sort."""
    sort_keys = ["host", "path", *ROW_KEY]
    partitioned = page_hashes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    index_columns = {
        "range_no": spark_partition_id(),
        "at": monotonically_increasing_id(),
    }
    partitioned = materialize(partitioned.withColumns(index_columns))
    offsets = partitioned.groupBy("range_no").agg(
        count("*").alias("size"), F.min("at").alias("first_at")
    )
    offsets = add_running_total(offsets, [], ["range_no"], col("size"), "n_before")
    index = expr("n_before + at - first_at AS at")
    return join_lookup(partitioned, offsets, ["range_no"]).select(
        *_DEDUP_KEY, "host", "path", "hashes", index
    )


def _find_shared_lines(pages: DataFrame) -> DataFrame:
    """Return the dedup key and ``shared`` line indices of pages that share lines with all their selected neighbours."""
    diffs, metrics = materialize_with_metrics(
        _diff_with_neighbours(_with_neighbours(pages)),
        n_lacking=count_if("lacks_partners"),
    )
    results = [diffs.filter("NOT lacks_partners")]
    if metrics["n_lacking"]:
        pending = pages.join(diffs.filter("lacks_partners"), _DEDUP_KEY, "left_semi")
        results.extend(map(_diff_with_neighbours, _with_far_neighbours(pending, pages)))
    return reduce(DataFrame.unionByName, results).drop("lacks_partners")


def _with_neighbours(pages: DataFrame) -> DataFrame:
    """Add ``neighbours``: the path and line hashes of adjacent pages on the same host, in path order.

    The window is partitioned into small overlapping buckets, so a host of any size is spread across all tasks.
    Neighbours that contain all of a page's lines are skipped, and ``lacks_partners`` is set if too few remain.
    """
    index = col("at")
    window = Window.partitionBy("stretch", "host").orderBy("at")
    lags = (sign * distance for distance in range(1, _REACH + 1) for sign in (1, -1))
    adjacent = array_compact(
        array(*(F.lag(struct("path", "hashes"), lag).over(window) for lag in lags))
    )
    return (
        pages.withColumn(
            "stretch",
            explode(
                F.sequence(_page_bucket(index - _REACH), _page_bucket(index + _REACH))
            ),
        )
        .withColumn("adjacent", adjacent)
        .filter(col("stretch") == _page_bucket(index))
        .withColumn(
            "neighbours",
            F.filter(
                "adjacent",
                lambda other: ~_contains_subsequence(other["hashes"], col("hashes")),
            ),
        )
        .withColumn(
            "lacks_partners",
            size("neighbours") < least(size("adjacent"), lit(_PARTNERS)),
        )
    )


def _with_far_neighbours(pending: DataFrame, pages: DataFrame) -> Iterator[DataFrame]:
    """Yield ``pending`` pages with ``neighbours``, widening the search until it finds enough or covers the host."""
    host_bounds = pages.groupBy("host").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )
    pending, n_pending = materialize_with_count(
        join_lookup(pending, host_bounds, ["host"])
    )
    index = col("at")
    other_index = col("other_at")
    radius = _STRETCH_PAGES
    candidate = struct("path", "hashes").alias("other")
    candidates = pages.select(
        "host", _page_bucket(index).alias("stretch"), index.alias("other_at"), candidate
    )
    neighbours = sort_array(collect_list(struct("distance", "is_after", "other")))[
        "other"
    ].alias("neighbours")
    while n_pending:
        low = greatest(index - radius, "first_at")
        high = least(index + radius, "last_at")
        pairs = (
            pending.withColumn(
                "stretch", explode(F.sequence(_page_bucket(low), _page_bucket(high)))
            )
            .join(candidates.hint("merge"), ["host", "stretch"])
            .filter(
                other_index.between(low, high)
                & ~_contains_subsequence(col("other.hashes"), col("hashes"))
            )
            .select(
                "at",
                "other",
                F.abs(other_index - index).alias("distance"),
                (other_index > index).alias("is_after"),
            )
        )
        nearest = (
            top_n_per_group(pairs, ["at", "is_after"], ["distance"], _REACH)
            .groupBy("at")
            .agg(neighbours)
        )
        can_expand = (low > col("first_at")) | (high < col("last_at"))
        needs_retry = can_expand & (
            coalesce(array_size("neighbours"), lit(0)) < _PARTNERS
        )
        searched = materialize(
            pending.join(nearest, "at", "left").withColumn(
                "lacks_partners", needs_retry
            )
        )
        yield searched.filter("NOT lacks_partners")
        pending, n_pending = materialize_with_count(
            searched.filter("lacks_partners").select(*pending.columns)
        )
        radius *= _WIDENING


def _page_bucket(index: Column) -> Column:
    return floor(index / _STRETCH_PAGES)


def _contains_subsequence(sequence: Column, subsequence: Column) -> Column:
    """Return whether all the hashes in ``subsequence`` occur in ``sequence`` in the same order."""
    n_matched = aggregate(
        sequence,
        lit(0),
        lambda acc, x: acc + get(subsequence, acc).eqNullSafe(x).cast("int"),
    )
    return (size(sequence) >= size(subsequence)) & (n_matched == size(subsequence))


def _diff_with_neighbours(paired: DataFrame) -> DataFrame:
    """Return ``_SHARED_SCHEMA`` rows for pages that share lines or still have too few neighbours."""
    has_overlap = exists(
        "neighbours", lambda other: arrays_overlap("hashes", other["hashes"])
    )
    paired = paired.select(
        *_DEDUP_KEY, "lacks_partners", "path", "hashes", "neighbours"
    )
    shared = map_batches(
        paired.filter(col("lacks_partners") | has_overlap),
        _diff_page_batches,
        _SHARED_SCHEMA,
    )
    return shared.filter("lacks_partners OR size(shared) > 0")


def _diff_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGES_AT_ONCE):
            pages = batch.slice(start, _PAGES_AT_ONCE)
            shared = [_common_lines(page) for page in pages.to_pylist()]
            yield {**pick(pages, [*_DEDUP_KEY, "lacks_partners"]), "shared": shared}


def _common_lines(page: dict) -> list[int]:
    """Return the indices of the lines that the page shares with all of its ``_PARTNERS`` nearest neighbours."""
    nearest = sorted(
        page["neighbours"],
        key=lambda other: -len(os.path.commonprefix([page["path"], other["path"]])),
    )
    alignments = [
        set(longest_common_subsequence(page["hashes"], other["hashes"]))
        for other in nearest[:_PARTNERS]
    ]
    return sorted(set.intersection(*alignments)) if alignments else []


def _boilerplate_lines(lines: Column, shared: Column, article_block: Column) -> Column:
    """Return the indices of the lines to drop: all shared lines except the headings and body of a marked article."""

    def exclude_content(body_blocks: Column) -> Column:
        return F.filter(
            shared,
            lambda i: ~(
                lines[i]["is_heading"] | array_contains(body_blocks, lines[i]["place"])
            ),
        )

    content_blocks = transform(
        array_except(index_range(size(lines)), shared), lambda i: lines[i]["place"]
    )
    return (
        when(shared.isNull(), array().cast("array<int>"))
        .when(article_block.isNull(), shared)
        .otherwise(
            let(array_union(content_blocks, array(article_block)), exclude_content)
        )
    )
