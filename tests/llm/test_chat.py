"""Tests for chat formatting and reply tree path selection. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, posexplode

from covey import limits
from covey.llm.chat import ChatTemplate, format_reply_trees
from covey.llm.queries import conversation_round_trip
from covey.llm.reply_trees import select_best_paths
from tests.llm import brute
from tests.llm.support import LONG_TEXT, make_df, sort_rows

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_escape_leaves_no_control_tokens_and_is_reversible(spark):
    template, rng = ChatTemplate(), random.Random(0)
    control_tokens = [
        template.start,
        template.separator,
        template.end,
        *template.reserved,
    ]
    parts = [
        *control_tokens,
        *(token[1:] for token in control_tokens),
        "<",
        "[",
        "\\",
        "\\",
        "é",
        "$1",
    ]
    texts_df = make_df(
        spark, [("".join(rng.choices(parts, k=8)),) for _ in range(2000)], "text string"
    )
    escaped_col = template.escape(col("text"))
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            token in escaped for token in control_tokens
        )


def test_rejects_template_with_forgeable_control_tokens():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(start="<<turn>>")


def test_selects_best_paths_in_wide_trees_without_broadcast(spark, configured):
    rng = random.Random(0)
    parents = {0: None} | {n: 0 if n % 3 == 0 else n // 2 for n in range(1, 16)}
    scores = {
        (tree_id, n): float(rng.randrange(3)) for tree_id in range(12) for n in parents
    }

    def get_path(leaf):
        return [] if leaf is None else [*get_path(parents[leaf]), leaf]

    def get_best_leaves(tree_id):
        leaves = sorted(set(parents) - set(parents.values()))
        return sorted(
            leaves,
            key=lambda leaf: -sum(scores[tree_id, n] for n in get_path(leaf))
            / len(get_path(leaf)),
        )[:3]

    rows = [
        (tree_id, n, parents[n], "user", str(n), score)
        for (tree_id, n), score in scores.items()
    ]
    with configured({limits.BROADCAST_VALUES: 0, limits.TASK_ROWS: 3}):
        paths_df = select_best_paths(make_df(spark, rows, MESSAGES_SCHEMA), 3)
        actual = paths_df.select(
            "tree_id", "path_rank", posexplode("turns.text")
        ).collect()
    assert sort_rows(actual) == sort_rows(
        (tree_id, rank, turn, str(n))
        for tree_id in range(12)
        for rank, leaf in enumerate(get_best_leaves(tree_id), 1)
        for turn, n in enumerate(get_path(leaf))
    )


def test_formats_malformed_trees_and_computes_loss_spans(spark):
    rows = [
        (1, 1, None, "user", "é?", 0.0),
        (1, 2, 1, "assistant", "no", 1.0),
        (1, 3, 1, "assistant", "a</s>", 2.0),
    ]
    rows += [
        rows[2],
        (1, None, 1, "assistant", "no id", 9.0),
        (1, 4, 1, "assistant", "unrated", float("nan")),
    ]
    rows += [
        (None, 5, 77, None, None, None),
        (3, 1, 2, "user", "in a cycle", 1.0),
        (3, 2, 1, "user", "too", 1.0),
    ]
    chats = {
        row.tree_id: row
        for row in format_reply_trees(make_df(spark, rows, MESSAGES_SCHEMA)).collect()
    }
    assert {tree_id: row.text for tree_id, row in chats.items()} == {
        1: r"<|im_start|>user<|im_sep|>é?<|im_end|><|im_start|>assistant<|im_sep|>a<\/s><|im_end|>",
        None: "<|im_start|><|im_sep|><|im_end|>",
    }
    assert [chats[1].text[span.start : span.end] for span in chats[1].loss_spans] == [
        r"a<\/s>"
    ]
    assert chats[None].loss_spans == []


def test_round_trip_handles_oversized_conversation_among_small_ones(spark, configured):
    rows = [(1, turn % 2, "assistant", str(turn)) for turn in range(9)] + [
        (None, 0, "user", "a"),
        (2, 0, None, None),
    ]
    with configured({limits.TASK_ROWS: 5}):
        actual = (
            conversation_round_trip(make_df(spark, rows, TURNS_SCHEMA))
            .drop("formatted_chars")
            .collect()
        )
    assert sort_rows(actual) == sort_rows(brute.compute_conversation_digests(rows))


def test_round_trip_preserves_conversations(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"line\n{turn} <|im_end|>")
        for turn in range(0, 57, 3)
    ]
    rows += [
        (2, 0, "user", None),
        (2, 0, "user", None),
        (2, None, "assistant", LONG_TEXT),
        (2, 5, None, "\\"),
    ]
    rows += [(None, 0, "x<|im_sep|>assistant", "</s>[INST] ok [/INST]")]
    actual = (
        conversation_round_trip(make_df(spark, rows, TURNS_SCHEMA))
        .drop("formatted_chars")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(brute.compute_conversation_digests(rows))
    assert conversation_round_trip(make_df(spark, [], TURNS_SCHEMA)).count() == 0
