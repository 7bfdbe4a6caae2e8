"""Tests for quality filtering. The sites, low-quality text and toxic examples are synthetic."""

import pytest

from covey.llm.classifier import fit_classifier
from covey.llm.quality import Site, drop_low_quality, score_quality, with_site_rates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    generate_text,
    sort_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_sparse_site_rates_shrink_towards_parent_rate(spark):
    def make_site_rows(host, path, n_good, n_bad):
        return [(host, f"{host}/{path}", p) for p in [0.9] * n_good + [0.1] * n_bad]

    rows = [
        row
        for host in range(8)
        for path in "ab"
        for row in make_site_rows(f"fine{host}", path, 28, 2)
    ]
    rows += [
        *make_site_rows("farm", "spam", 3, 97),
        *make_site_rows("farm", "blog", 25, 25),
        *make_site_rows("farm", "new", 1, 0),
    ]
    rows += [*make_site_rows("tiny", "a", 0, 3), *make_site_rows("lone", "a", 0, 1)]
    actual = with_site_rates(
        spark.createDataFrame(rows, "host string, path string, p_good double")
    ).collect()
    path_rates = {row.path: row.path_rate for row in actual}
    host_rates = {row.path: row.host_rate for row in actual}
    global_rate = sum(p for _, _, p in rows) / len(rows)
    assert path_rates["farm/spam"] == pytest.approx(0.124, abs=0.02) and path_rates[
        "fine0/a"
    ] == pytest.approx(0.85, abs=0.03)
    assert path_rates["farm/new"] == pytest.approx(
        host_rates["farm/new"]
    ) and path_rates["lone/a"] == pytest.approx(global_rate)
    assert (
        path_rates["farm/spam"] < path_rates["tiny/a"] < global_rate
        and host_rates["farm/blog"] < path_rates["farm/blog"] < 0.51
    )


def test_classifier_generalizes_to_unlabelled_documents(spark):
    def make_text(n):
        clean_text = generate_text(40 + n % 50, n)
        return {
            0: clean_text.upper().replace(" ", "!! "),
            1: f"{clean_text} snollygoster",
        }.get(n % 7, clean_text)

    rows = [
        (
            n,
            make_text(n),
            None if n % 50 == 0 else f"https://site{n % 5}.example/part{n % 2}/{n}",
        )
        for n in range(700)
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, url string")
    labels = [(n, int(n % 7 != 0), int(n % 7 == 1)) for n in range(350)] + [
        (2, None, None),
        (None, 0, 1),
        (-1, 0, 0),
    ]
    classifier = fit_classifier(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), max_examples=300
    )
    filtered_df = drop_low_quality(docs_df, classifier, Site.of_url())
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == [
        n for n in range(700) if n % 7 > 1
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd-rows", "no-documents"])
def test_keeps_all_rows_when_labels_are_empty(spark, rows):
    docs_df = make_documents_df(spark, rows)
    scores_df = score_quality(
        docs_df,
        fit_classifier(docs_df, make_df(spark, [], LABELS_SCHEMA)),
        Site("source", "lang"),
    )
    assert sort_rows(scores_df.select("doc_id", "kept").collect()) == sort_rows(
        (doc_id, True) for doc_id, _ in rows
    )
