"""Tests for rule-based quality scoring. Low-quality examples are generated by corrupting synthetic text."""

import random
from collections import Counter

import pytest

from covey.llm.rules import ABSTAIN, BAD, GOOD, VoteModel, score_by_rules
from tests.llm import brute
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    sort_rows,
)


def test_text_metrics_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b\t",
        "a a a a ",
        "\n",
        "\r\n",
        " \n",
        "#<é>",
        " ",
        "😀\v",
    ]
    rows = [
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(150)),
        *EDGE_CASE_ROWS,
    ]
    metric_names = list(brute.compute_text_metrics(""))
    actual = (
        score_by_rules(make_documents_df(spark, rows))[0]
        .select("doc_id", *metric_names, "kept")
        .collect()
    )
    expected = [
        (doc_id, *brute.compute_text_metrics(text).values()) for doc_id, text in rows
    ]
    assert sort_rows(row[:-1] for row in actual) == sort_rows(expected)
    assert not any(row.kept and row.base_failed for row in actual)


def test_vote_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies_on_good = (0.99, 0.95, 0.9, 0.7, 0.97)
    accuracies_on_bad = (0.9, 0.8, 0.85, 0.6, 0.5)

    def sample_votes():
        true_label, accuracies = (
            (GOOD, accuracies_on_good)
            if rng.random() < 0.7
            else (BAD, accuracies_on_bad)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = VoteModel.fit(
        Counter(sample_votes() for _ in range(50_000)), len(accuracies_on_good)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.right_on_good + model.right_on_bad == pytest.approx(
        accuracies_on_good + accuracies_on_bad, abs=0.05
    )


def test_rejection_requires_multiple_bad_votes(spark):
    clean_texts = [generate_text(80, seed) for seed in range(200)]
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "### "),
    ]
    corrupted_texts = [
        corrupt(text) for text in clean_texts[:20] for corrupt in corruptions
    ]
    without_stop_words = " ".join(
        word for word in clean_texts[0].split() if len(word) > 3
    )
    scores_df, _ = score_by_rules(
        make_documents_df(
            spark, list(enumerate([without_stop_words, *clean_texts, *corrupted_texts]))
        )
    )
    rows = sorted(scores_df.select("doc_id", "votes", "base_failed", "kept").collect())
    assert BAD in rows[0].votes and not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * 201 + [False] * 40


@pytest.mark.parametrize("n_docs", [0, 30])
def test_keeps_all_documents_in_clean_corpus(spark, n_docs):
    scores_df, _ = score_by_rules(
        make_documents_df(
            spark, [(seed, generate_text(25 + seed, seed)) for seed in range(n_docs)]
        )
    )
    assert [row.kept for row in scores_df.collect()] == [True] * n_docs
