"""Select the highest-scoring root-to-leaf paths in reply trees.

Messages are rows of ``(tree_id, message_id, parent_id, role, text, score)``. Ancestors are resolved by pointer doubling
with self-joins on ids only, so depth d takes log2(d) passes; join keys are salted for messages with very many replies.
The texts of a regular tree are then shuffled once. Trees with more than ``spark.covey.taskRows`` rows are partitioned
by message instead, and only the texts on a selected path are grouped together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    inline,
    isnull,
    lag,
    lit,
    make_valid_utf8,
    nanvl,
    sort_array,
    struct,
    transform,
    when,
)

from covey.limits import TASK_ROWS
from covey.llm.rows import coalesce_empty
from covey.operators.skew import join_lookup, top_n_per_group
from covey.runtime import (
    frees_stages,
    materialize,
    materialize_with_count,
    stage,
    stage_with_metrics,
)

# ``tree`` wraps the tree id in a struct to make joins on it null-safe.
_MESSAGE_KEY = ["tree", "message_id"]
_PATH_COLUMNS = ["leaf_id", "path_rank", "path_score"]

_MAX_TURN = 2**63 - 1


def select_best_paths(messages: DataFrame, n_paths: int = 1) -> DataFrame:
    """Return ``(tree_id, leaf_id, path_rank, path_score, turns)`` for the top ``n_paths`` paths in each tree.

    ``turns`` lists ``(role, text)`` from root to leaf. A path's score is the mean of its message scores, with null and
    NaN as 0; ties go to the lower leaf id. Messages with a null or missing parent are roots. Messages without an id,
    and those in or below a cycle, are excluded. Rows are deduplicated by id, keeping the highest by score, parent and
    text. Null roles and texts become empty strings, and rows with a null ``tree_id`` form a single tree.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
        "score"
    )
    rows = messages.filter(col("message_id").isNotNull()).select(
        struct("tree_id").alias("tree"),
        "message_id",
        struct(score, "parent_id").alias("link"),
        "role",
        "text",
    )
    nodes = rows.groupBy(*_MESSAGE_KEY).agg(
        F.max("link").alias("link"), count("*").alias("n_rows")
    )
    best_record = F.max(struct("link", coalesce_empty("text").alias("text"), "role"))
    return _build_paths(
        nodes.select(*_MESSAGE_KEY, "link.*", "n_rows"),
        rows,
        array(best_record),
        n_paths,
    )


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Like :func:`select_best_paths`, but for linear conversations given as ``(conv_id, turn, role, text)`` rows.

    All rows are kept, including duplicates. Rows are ordered by turn with nulls last, then by role and text.
    """
    rows = conversations.select(
        struct(col("conv_id").alias("tree_id")).alias("tree"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("message_id"),
        "role",
        "text",
    )
    previous_id = lag("message_id").over(
        Window.partitionBy("tree").orderBy("message_id")
    )
    nodes = rows.groupBy(*_MESSAGE_KEY).agg(count("*").alias("n_rows"))
    content = struct(isnull("role"), "role", isnull("text"), "text")
    sorted_content = sort_array(collect_list(when(isnull("seat"), content)))
    return _build_paths(
        nodes.withColumns({"parent_id": previous_id, "score": lit(0.0)}),
        rows,
        sorted_content,
        1,
    )


def _build_paths(
    nodes: DataFrame, rows: DataFrame, content_agg: Column, n_paths: int
) -> DataFrame:
    """Select the best paths through ``nodes`` and attach their texts.

    ``rows`` is unioned with one extra row for each position (``seat``) a message has on a selected path.
    ``content_agg`` aggregates each message's combined rows into an array of roles and texts.
    """

    def assemble_paths(df: DataFrame) -> DataFrame:
        content = transform(
            content_agg,
            lambda entry: struct(
                *(_as_text(entry[name]).alias(name) for name in ("role", "text"))
            ),
        )
        messages = df.groupBy(*_MESSAGE_KEY).agg(
            collect_list("seat").alias("seats"), content.alias("said")
        )
        turns = flatten(sort_array(collect_list(struct("turn", "said")))["said"])
        paths = (
            messages.select("tree", inline("seats"), "said")
            .groupBy("tree", *_PATH_COLUMNS)
            .agg(turns.alias("turns"))
        )
        return paths.select("tree.tree_id", *_PATH_COLUMNS, "turns")

    nodes = materialize(nodes)
    path_positions = _turns_of_best_paths(nodes, n_paths).select(
        *_MESSAGE_KEY, struct(*_PATH_COLUMNS, "turn").alias("seat")
    )
    rows = rows.unionByName(path_positions, allowMissingColumns=True)
    tree_sizes = nodes.groupBy("tree").agg(F.sum("n_rows").alias("n_rows"))
    large_trees, n_large = materialize_with_count(
        tree_sizes.filter(col("n_rows") > TASK_ROWS.of(nodes)).select("tree")
    )
    if not n_large:
        return assemble_paths(rows.repartition("tree"))
    regular_paths = assemble_paths(
        join_lookup(rows, large_trees, ["tree"], "left_anti", width=1).repartition(
            "tree"
        )
    )
    return regular_paths.union(
        assemble_paths(join_lookup(rows, large_trees, ["tree"], "left_semi", width=1))
    )


def _as_text(value: Column) -> Column:
    return make_valid_utf8(coalesce(value.cast("string"), lit("")))


@frees_stages
def _turns_of_best_paths(nodes: DataFrame, n_paths: int) -> DataFrame:
    """Rank the leaves, then expand each selected leaf into the messages on its path using binary lifting."""
    *ancestor_tables, root_paths = _build_ancestor_tables(nodes)
    parents = nodes.select("tree", col("parent_id").alias("message_id")).distinct()
    leaves = root_paths.filter("ancestor IS NULL").join(
        parents, _MESSAGE_KEY, "left_anti"
    )
    leaves = leaves.withColumns(
        {"path_score": col("total") / col("depth"), "leaf_id": col("message_id")}
    )
    top_leaves = top_n_per_group(
        leaves, ["tree"], [desc("path_score"), "leaf_id"], n_paths, "path_rank"
    )

    path_key = ["tree", *_PATH_COLUMNS]
    turns = top_leaves.select(*path_key, "message_id", (col("depth") - 1).alias("turn"))
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        current_turn = struct("message_id", "turn")
        ancestor_turn = struct(
            col("ancestor").alias("message_id"), (col("turn") - 2**level).alias("turn")
        )
        jumps = ancestors.filter("ancestor IS NOT NULL").select(
            *_MESSAGE_KEY, "ancestor"
        )
        turns = join_lookup(stage(turns), jumps, _MESSAGE_KEY, "left").select(
            *path_key, inline(array(current_turn, ancestor_turn))
        )
        turns = turns.filter("turn >= 0")
    return turns


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build one table per level k, mapping each message to its ``ancestor`` 2**k steps up, or null past the root.

    ``depth`` and ``total`` are the message count and score sum from the message up to that ancestor, exclusive. In the
    last table they cover the full path to the root, and only messages in or below a cycle still have an ancestor.
    """
    ancestors = nodes.selectExpr(
        *_MESSAGE_KEY, "parent_id AS ancestor", "1L AS depth", "score AS total"
    )
    ancestor_tables, n_unresolved = [], None
    while True:
        ancestors, metrics = stage_with_metrics(ancestors, n_climbing=count("ancestor"))
        ancestor_tables.append(ancestors)
        if metrics["n_climbing"] in (0, n_unresolved):
            return ancestor_tables
        n_unresolved = metrics["n_climbing"]
        unresolved = ancestors.filter("ancestor IS NOT NULL").selectExpr(
            "tree",
            "ancestor AS message_id",
            "struct(message_id, depth, total) AS below",
        )
        next_ancestors = join_lookup(
            unresolved, ancestors, _MESSAGE_KEY, "left"
        ).selectExpr(
            "tree",
            "below.message_id",
            "ancestor",
            "below.depth + coalesce(depth, 0) AS depth",
            "below.total + coalesce(total, 0) AS total",
        )
        ancestors = next_ancestors.unionByName(ancestors.filter("ancestor IS NULL"))
