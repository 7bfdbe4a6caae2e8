"""Tests for benchmark decontamination. All benchmark items and their edits are synthetic."""

import random
import re
import subprocess
import sys

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from covey.llm.decontamination import BENCHMARK_BYTES, drop_contaminated, find_leaks
from covey.llm.edits import LeakConfig, PassageIndex, find_best_match
from tests.llm import brute
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    generate_text,
    sort_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(r"\w+", text.lower())


def apply_random_edits(text, n_edits, rng):
    words = tokenize(text)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        words[position : position + n_deleted] = ["changed"] * n_inserted
    return " ".join(words)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=30),
)
def test_find_best_match_returns_exact_edit_distance(passage, words):
    n_edits, end = find_best_match(passage, words)
    assert (
        n_edits
        == brute.min_edit_distance(passage, words)
        == brute.min_edit_distance(passage, words[:end])
    )


def test_meets_target_recall_at_max_edits_without_false_positives():
    rng, config = random.Random(0), LeakConfig()
    items = [generate_text(rng.randint(8, 64), seed) for seed in range(500)]
    index = PassageIndex(range(len(items)), pa.array(items), config)
    n_expected = n_found = 0
    for extra_edits in (0, 3):
        edit_limits = [config.max_edits(len(tokenize(item))) for item in items]
        edited_items = (
            apply_random_edits(item, limit + extra_edits, rng)
            for item, limit in zip(items, edit_limits)
        )
        texts = [
            f"{generate_text(rng.randrange(30), 600)} {edited} {generate_text(rng.randrange(30), 601)}"
            for edited in edited_items
        ]
        for item_id, matches in enumerate(index.search(pa.array(texts)).to_pylist()):
            distance = brute.min_edit_distance(
                tokenize(items[item_id]), tokenize(texts[item_id])
            )
            actual = [
                match["n_edits"] for match in matches if match["item_id"] == item_id
            ]
            assert actual in ([], [distance]) and (
                not actual or distance <= edit_limits[item_id]
            )
            n_expected = n_expected + (distance <= edit_limits[item_id])
            n_found = n_found + len(actual)
    assert n_expected >= len(items) and n_found >= config.target_recall * n_expected


def test_finds_leaks_across_benchmark_blocks_ignoring_case_and_punctuation(
    spark, configured
):
    short = generate_text(20, 11)
    long = generate_text(200, 12)
    cjk_text = "春眠不觉晓处处闻啼鸟"
    items = [
        (1, short),
        (1, short),
        (2, long),
        (3, "the of"),
        (4, None),
        (None, generate_text(30, 13)),
        (5, cjk_text),
    ]
    leaks = [
        (1, f"{generate_text(50, 20)} “{short.upper()}” {generate_text(50, 21)}", [1]),
        (
            2,
            f"{LONG_TEXT}\n{short.replace(' ', ' ,  ')} {' '.join(long.split()[100:150])}",
            [1, 2],
        ),
        (3, generate_text(30, 13), [None]),
        (4, "诗：春眠不觉晓。处处闻啼鸟。完", [5]),
    ]
    clean_rows = [
        (5, short[: len(short) // 2]),
        (6, short[len(short) // 2 :]),
        (7, "the of"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(spark, [*(leak[:2] for leak in leaks), *clean_rows], 1)
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    with configured({BENCHMARK_BYTES: 1000}):
        actual = (
            find_leaks(docs_df, benchmark_df)
            .select("doc_id", "contaminated", "matches.item_id")
            .collect()
        )
    expected = [(doc_id, True, item_ids) for doc_id, _, item_ids in leaks] + [
        (row[0], False, []) for row in clean_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and sort_rows(
        clean_df.select("doc_id", "text").collect()
    ) == sort_rows(clean_rows)


@pytest.mark.parametrize(
    ("n_words", "n_quoted", "n_matches"),
    [(128, 102, 1), (128, 52, 1), (128, 51, 0), (65, 27, 1), (333, 45, 1)],
)
def test_long_item_match_count_is_independent_of_excerpt_offset(
    n_words, n_quoted, n_matches
):
    words = [f"word{i}" for i in range(n_words)]
    index = PassageIndex([1], pa.array([" ".join(words)]), LeakConfig())
    excerpts = [
        " ".join(words[start : start + n_quoted])
        for start in range(n_words - n_quoted + 1)
    ]
    excerpts += [
        f"{generate_text(30, 1)} {excerpt} {generate_text(30, 2)}"
        for excerpt in excerpts
    ]
    assert {
        len(matches) for matches in index.search(pa.array(excerpts)).to_pylist()
    } == {n_matches}


def test_reports_short_matches_separately_without_dropping_documents(spark):
    items = [
        (1, "Who painted the red barn?"),
        (2, "who painted the RED barn"),
        (3, "Zebra"),
        (4, generate_text(20)),
        (5, "?"),
    ]
    rows = [
        (
            1,
            "So, who painted the red barn? Who painted the red barn!",
            False,
            [],
            [1, 2],
            [6, 6],
        ),
        (2, f"{generate_text(20)} zebra", True, [4], [3], [21]),
        (3, "Who painted the blue barn? Zebras? Who painted", False, [], [], []),
        (4, "the red barn", False, [], [], []),
    ]
    docs_df = make_documents_df(spark, [row[:2] for row in rows], 1)
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    columns = [
        "doc_id",
        "contaminated",
        "matches.item_id",
        "short_matches.item_id",
        "short_matches.end_word",
    ]
    actual = (
        find_leaks(docs_df.sortWithinPartitions("doc_id"), benchmark_df)
        .select(*columns)
        .collect()
    )
    assert sort_rows(actual) == sort_rows((row[0], *row[2:]) for row in rows)
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ) == [1, 3, 4]


def test_index_deserializes_on_executor_without_covey_installed(tmp_path):
    serialized = cloudpickle.dumps(
        PassageIndex([1], pa.array([generate_text(20)]), LeakConfig()).search
    )
    script = (
        "import pickle, sys; sys.modules['covey'] = None; pickle.load(sys.stdin.buffer)"
    )
    subprocess.run(
        [sys.executable, "-c", script], input=serialized, cwd=tmp_path, check=True
    )


def test_empty_tables(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []),
            make_df(spark, [(1, generate_text(20))], ITEMS_SCHEMA),
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASE_ROWS), make_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)
