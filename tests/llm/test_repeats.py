import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covey.llm.anchors import split_into_pieces
from covey.llm.repeats import SHARD_BYTES, remove_repeated_substrings
from covey.llm.suffixes import build_lcp_array, merge_runs, build_suffix_array
from tests.llm import brute
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    sort_rows,
)


def assert_matches_brute_force(spark, rows, length):
    actual = remove_repeated_substrings(
        make_documents_df(spark, rows), length
    ).collect()
    expected = brute.remove_repeated_spans([text for _, text in rows], length)
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in actual
    ) == sort_rows((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), min_size=1, max_size=40
    ),
    st.integers(1, 30),
)
def test_suffix_and_lcp_arrays_match_brute_force(fragments, max_lcp):
    text = b"".join(fragments)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prefix_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert (
        build_lcp_array(data, suffix_array, max_lcp).tolist()
        == np.minimum([0, *prefix_lengths], max_lcp).tolist()
    )


@given(st.lists(st.lists(st.integers(0, 9), min_size=1), min_size=1, max_size=6))
def test_merge_runs_returns_sorted_values_and_source_indices(runs):
    runs = [np.sort(run) for run in runs]
    merged, source_indices = merge_runs(runs)
    assert (
        merged.tolist()
        == np.concatenate(runs)[source_indices].tolist()
        == sorted(np.concatenate(runs))
    )
    assert sorted(source_indices) == list(range(len(source_indices)))


def test_window_anchor_is_independent_of_offset():
    text = generate_text(15_000).encode()
    pieces = split_into_pieces(
        np.frombuffer(text + b"xyz" + text, np.uint8),
        np.array([0, len(text), 2 * len(text) + 3]),
        200,
    )
    anchors, shifted_anchors = (
        np.repeat(pieces.anchor, pieces.n_windows * (pieces.text_no == text_index))
        for text_index in (0, 1)
    )
    assert (
        len(anchors) == len(text) - 199
        and anchors.tolist() == shifted_anchors[3:].tolist()
    )


def test_matches_respect_min_length_and_document_boundaries(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=700))
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"({passage[:200]})"),
        (3, f"<{passage[200:399]}>"),
        (4, passage[200:399]),
    ]
    rows += [
        (5, passage[400:550]),
        (6, passage[550:]),
        (7, passage[400:]),
        (8, "é" * 101),
        (9, "z" * 200),
    ]
    assert_matches_brute_force(spark, [*rows, (10, "ab " * 9000), *EDGE_CASE_ROWS], 200)


@pytest.mark.parametrize("length", [12, 60])
def test_merges_anchors_spanning_multiple_shards(spark, configured, length):
    rng = random.Random(length)
    passage = generate_text(20)[: length - 6]
    rows = [
        (n, passage.join("".join(rng.choices("ab", k=length)) for _ in range(2)))
        for n in range(250)
    ]
    with configured({SHARD_BYTES: 500}):
        assert_matches_brute_force(
            spark, [*rows, *[(n, generate_text(30)) for n in range(300, 400)]], length
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["no-documents", "no-windows"]
)
def test_handles_empty_or_short_input(spark, rows):
    assert_matches_brute_force(spark, rows, 200)
