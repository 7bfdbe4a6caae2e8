"""Cluster near-duplicate documents using MinHash LSH, odd sketches and exact verification.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Nodes that match on a band of their MinHash signatures share a *bucket*.
3. Within a bucket, dissimilar pairs are pruned by the Hamming distance between their odd sketches.
4. The remaining pairs are verified on their full shingle sets, and the resulting edges form connected components.

Steps 3 and 4 run twice. The first pass compares each node only with the leader (smallest node) of each of its buckets,
which connects most of any duplicate cluster at linear cost. The second compares every node outside a bucket's largest
component with the bucket's other components, so no candidate is dropped, however large the bucket. Both steps work in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from covey.functions.matrices import union_sets
from covey.limits import Limit
from covey.llm.batches import (
    SLICE_BYTES,
    Columns,
    unflatten_lists,
    split_by_budget,
    expand_runs,
    flatten_bytes,
    flatten_lists,
    group_offsets,
    map_batches,
    map_texts,
    sizes_to_offsets,
    run_sums,
    slice_batches,
    rebatch_by_group,
)
from covey.llm.rows import ROW_KEY, select_keyed_texts, packed
from covey.llm.sketches import SKETCH_SCHEMA, SimilarityConfig
from covey.llm.words import mix64
from covey.operators.components import EDGE_SCHEMA, connected_components
from covey.operators.skew import join_lookup, explode_range, top_n_per_group
from covey.operators.tiles import GROUP_COLUMN
from covey.runtime import materialize

# Number of nodes on each side of a block when comparing sketches or shingle sets.
BLOCK_NODES = Limit("spark.covey.llm.blockNodes", 200)

# A node with more shingles than this counts as several nodes when sizing blocks.
_NODE_SHINGLES = 2_500

_PAIR_BATCH_SIZE = 1 << 16
_SHINGLE_SET_KEY = ["set_high", "set_low"]


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` and the row key for every document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that canonical document. A text
    with no words matches nothing. A row with a null id is kept only if every id in its component is null;
    ``component_id`` is then null too. Shingles are compared by their 64-bit hashes.
    """
    texts = select_keyed_texts(docs)
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY)
    sketched = materialize(map_texts(texts, similarity.sketch, SKETCH_SCHEMA))
    sketch_aggs = (
        first(name).alias(name) for name in ("n_shingles", "sketch", "bands")
    )
    nodes = materialize(
        sketched.filter("n_shingles > 0")
        .groupBy(*_SHINGLE_SET_KEY)
        .agg(
            F.min(sort_key).alias("first_row"),
            count("*").alias("n_copies"),
            *sketch_aggs,
        )
        .withColumn("node", monotonically_increasing_id())
    )
    clustered = materialize(
        nodes.join(_find_duplicate_components(nodes, texts, similarity), "node", "left")
        .filter("n_copies > 1 OR component IS NOT NULL")
        .select(
            *_SHINGLE_SET_KEY,
            "first_row",
            coalesce("component", "node").alias("component"),
        )
    )
    canonical_rows = clustered.groupBy("component").agg(
        F.min("first_row").alias("keeper")
    )
    canonical_by_set = join_lookup(clustered, canonical_rows, ["component"]).select(
        *_SHINGLE_SET_KEY, "keeper"
    )
    canonical_key = coalesce("keeper", sort_key)
    return join_lookup(
        sketched.drop("sketch", "bands"), canonical_by_set, _SHINGLE_SET_KEY, "left"
    ).select(
        "doc_id",
        "n_shingles",
        when(~canonical_key["lacks_id"], canonical_key["row_id"]).alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
        *ROW_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per near-duplicate cluster, with all its columns. Identical rows are also deduplicated."""
    canonical_keys = (
        find_near_duplicates(docs, similarity).filter("kept").select(*ROW_KEY)
    )
    return top_n_per_group(
        packed(docs).join(canonical_keys, ROW_KEY, "left_semi"), ROW_KEY, ROW_KEY, 1
    ).select("doc.*")


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for nodes with at least one edge."""
    banded = nodes.select("node", explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n_members")
    )
    members = materialize(
        join_lookup(banded, buckets.filter("n_members > 1"), ["bucket"])
    )
    candidates = materialize(_assign_home_blocks(nodes, members))
    node_texts = materialize(
        top_n_per_group(
            texts.join(candidates.drop("sketch"), ROW_KEY), ROW_KEY, ["node"], 1
        ).select("node", "text")
    )

    def find_edges(bucket_members: DataFrame) -> DataFrame:
        bucket_members = bucket_members.join(
            candidates.select("node", "home", "sketch"), "node"
        )
        return _verify_pairs(
            materialize(_find_candidate_pairs(bucket_members, similarity)),
            node_texts,
            similarity,
        )

    first_pass_cols = {
        "component": col("node"),
        "seeks": col("node") == col("leader"),
        "n_seekers": lit(1),
    }
    components = materialize(
        _resolve_components(find_edges(members.withColumns(first_pass_cols)))
    )

    labelled = materialize(
        members.join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .drop("leader")
    )
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .agg(count("*").alias("n_inside"))
        .groupBy("bucket")
        .agg(
            F.max(struct("n_inside", "component")).alias("largest"),
            count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    second_pass_cols = {
        "seeks": col("component") != col("largest.component"),
        "n_seekers": col("n_members") - col("largest.n_inside"),
    }
    remaining_edges = find_edges(
        join_lookup(labelled, unresolved_buckets, ["bucket"]).withColumns(
            second_pass_cols
        )
    )
    return _resolve_components(remaining_edges.union(components))


def _assign_home_blocks(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each node that shares a bucket to a bounded-size block of similar nodes, in the column ``home``.

    Pairs are verified block against block, so a text is shuffled once per candidate block instead of once per pair.
    """
    weight = greatest(col("n_shingles") / _NODE_SHINGLES, lit(1)).alias("room")
    node_groups = members.groupBy("node").agg(F.min("leader").alias("family"))
    grouped = materialize(
        nodes.join(node_groups, "node").select(
            "node", "first_row.*", "sketch", "family", weight
        )
    )
    block_counts = grouped.groupBy("family").agg(
        ceil(F.sum("room") / BLOCK_NODES.of(nodes)).alias("n_homes")
    )
    block_id = xxhash64("family", pmod(xxhash64("node"), coalesce("n_homes", lit(1))))
    with_block_counts = join_lookup(
        grouped, block_counts.filter("n_homes > 1"), ["family"], "left"
    )
    return with_block_counts.select("node", *ROW_KEY, "sketch", block_id.alias("home"))


def _find_candidate_pairs(
    bucket_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each probe node (flagged by ``seeks``) with the members of its bucket that have a similar sketch.

    Returns ``(tile, lefts, rights)``, where ``tile`` identifies the two nodes' ``home`` blocks.
    """
    block_size = BLOCK_NODES.of(bucket_members)
    n_probe_blocks = ceil(col("n_seekers") / block_size)
    n_member_blocks = ceil(col("n_members") / block_size)

    def hash_to_block(n_blocks: Column) -> Column:
        return pmod(xxhash64("node"), n_blocks)

    on_probe_side = col("visits")
    cell = when(
        on_probe_side, xxhash64("bucket", hash_to_block(n_probe_blocks), "block")
    )
    cells = (
        bucket_members.withColumn(
            "visits", explode(array_distinct(array(lit(False), "seeks")))
        )
        .withColumn(
            "block",
            explode_range(
                when(on_probe_side, n_member_blocks).otherwise(n_probe_blocks)
            ),
        )
        .withColumn(
            "cell",
            cell.otherwise(xxhash64("bucket", "block", hash_to_block(n_member_blocks))),
        )
        .select("cell", "visits", "seeks", "node", "component", "home", "sketch")
        .repartition("cell")
        .sortWithinPartitions("cell", "visits")
    )
    kernel = partial(_compare_sketches, max_odd_bits=similarity.max_odd_bits)
    return map_batches(
        cells, kernel, "tile bigint, lefts array<bigint>, rights array<bigint>"
    )


def _compare_sketches(
    batches: Iterator[pa.RecordBatch], max_odd_bits: int
) -> Iterator[Columns]:
    for batch, offsets in rebatch_by_group(batches, ["cell"]):
        on_probe_side, is_probe_node, node, component, block_id = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("visits", "seeks", "node", "component", "home")
        )
        sketches = (
            flatten_bytes(batch["sketch"])[0]
            .view(np.uint64)
            .reshape(batch.num_rows, -1)
        )
        probe_rows = np.flatnonzero(on_probe_side)
        cell_index = np.searchsorted(offsets, probe_rows, "right") - 1
        n_members = run_sums(~on_probe_side, offsets)[cell_index]
        for start, end in split_by_budget(n_members, _PAIR_BATCH_SIZE):
            probe_index, member_index = expand_runs(n_members[start:end])
            left = probe_rows[start + probe_index]
            right = offsets[cell_index[start + probe_index]] + member_index
            is_candidate = (component[left] != component[right]) & (
                ~is_probe_node[right] | (node[left] < node[right])
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_similar = (
                np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
                <= max_odd_bits
            )
            left, right = left[is_similar], right[is_similar]
            tiles = mix64((block_id[left] + block_id[right]).view(np.uint64)).view(
                np.int64
            )
            order = np.argsort(tiles, kind="stable")
            tile_offsets = group_offsets(tiles[order])
            yield {
                "tile": tiles[order[tile_offsets[:-1]]],
                "lefts": unflatten_lists(node[left[order]], tile_offsets),
                "rights": unflatten_lists(node[right[order]], tile_offsets),
            }


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify ``pairs`` on full shingle sets and return edges spanning the matches, at most one per node and tile."""
    distinct_nodes = array_distinct(
        flatten(collect_list(array_union("lefts", "rights")))
    )
    nodes = (
        pairs.groupBy("tile")
        .agg(distinct_nodes.alias("nodes"))
        .select("tile", explode("nodes").alias("node"))
    )
    tiles = nodes.join(node_texts, "node").unionByName(pairs, allowMissingColumns=True)
    kernel = partial(_compare_tiles, similarity=similarity)
    # Tile sizes are skewed. Range partitioning balances the tasks; hashing would give some of them several full tiles.
    return map_batches(
        tiles.repartitionByRange("tile").sortWithinPartitions("tile"),
        kernel,
        EDGE_SCHEMA,
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[Columns]:
    for batch, offsets in rebatch_by_group(batches, ["tile"]):
        tile_bytes = run_sums(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), offsets
        )
        for start, end in split_by_budget(tile_bytes, SLICE_BYTES):
            yield _compare_sets(
                batch.slice(offsets[start], offsets[end] - offsets[start]), similarity
            )


def _compare_sets(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    node_rows = batch.filter(batch["node"].is_valid())
    nodes, first_indices = np.unique(node_rows["node"].to_numpy(), return_index=True)
    sets = [
        similarity.shingle_sets(chunk["text"])
        for chunk in slice_batches([node_rows.take(first_indices)])
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
    vocabulary, codes = np.unique(
        np.concatenate([shingles for shingles, _ in sets]), return_inverse=True
    )
    codes_by_node = np.split(codes, sizes_to_offsets(sizes)[1:-1])

    left, right = (
        np.searchsorted(nodes, flatten_lists(batch[side])[0])
        for side in ("lefts", "rights")
    )
    left, right = np.divmod(np.unique(left * len(nodes) + right), len(nodes))
    n_shared = np.zeros(len(left), np.int64)
    in_left = np.zeros(len(vocabulary), bool)
    for start, end in pairwise(group_offsets(left).tolist()):
        left_codes, candidates = codes_by_node[left[start]], right[start:end]
        in_left[left_codes] = True
        right_codes = np.concatenate(
            [codes_by_node[candidate] for candidate in candidates.tolist()]
        )
        n_shared[start:end] = run_sums(
            in_left[right_codes], sizes_to_offsets(sizes[candidates])
        )
        in_left[left_codes] = False

    is_match = similarity.holds(n_shared, sizes[left], sizes[right])
    node_indices = np.arange(len(nodes))
    roots = union_sets(node_indices.copy(), left[is_match], right[is_match])
    return {
        "left_id": nodes[roots != node_indices],
        "right_id": nodes[roots[roots != node_indices]],
    }


def _resolve_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.withColumn(GROUP_COLUMN, lit(0).cast("long"))
    )
    return components.select(col("id").alias("node"), "component")
