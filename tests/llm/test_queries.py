"""Compare the corpus queries with brute-force implementations on the tables in the data directory."""

import hashlib
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from covey.llm import queries
from covey.llm.classifier import fit_classifier
from covey.llm.quality import score_quality
from covey.llm.rules import measure_texts
from tests.llm import brute
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    generate_text,
    sort_rows,
)

runs = pytest.mark.runs.with_args


def to_tuples(table, *columns):
    return list(zip(*(table[column].to_pylist() for column in columns)))


@pytest.fixture(scope="module")
def stored(data_dir):
    return lambda table_name, *columns: to_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet"), *columns
    )


@pytest.fixture(scope="module")
def texts(stored):
    return dict(stored("documents", "doc_id", "text"))


@runs(queries.page_texts)
def test_page_texts(result_of, stored):
    articles = [
        (page_id, brute.extract_article_text(html))
        for page_id, html in stored("pages", "page_id", "html")
    ]
    actual = to_tuples(result_of(queries.page_texts), "page_id", "text", "n_chars")
    assert sorted(actual) == sorted(
        (page_id, text, len(text)) for page_id, text in articles
    )


@runs(queries.personal_data)
def test_personal_data(result_of, texts):
    def build_expected_row(doc_id):
        spans = brute.find_base_spans(texts[doc_id])
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        return (
            doc_id,
            *counts,
            brute.sha256(",".join(":".join(map(str, span)) for span in spans)),
        )

    actual = to_tuples(
        result_of(queries.personal_data),
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
    )
    assert sorted(actual) == sorted(map(build_expected_row, texts))


@runs(queries.repeated_strings)
def test_repeated_strings(result_of, texts):
    actual = to_tuples(
        result_of(queries.repeated_strings),
        "doc_id",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert sorted(actual) == sorted(
        (
            doc_id,
            sum(end - start for start, end in removed_spans),
            len(removed_spans),
            brute.sha256(kept_bytes),
        )
        for doc_id, (removed_spans, kept_bytes) in zip(
            texts, brute.remove_repeated_spans(texts.values(), 200)
        )
    )


@runs(queries.benchmark_leaks)
def test_benchmark_leaks(result_of, stored, texts):
    benchmark_items = {
        (item_id, text.casefold())
        for item_id, text in stored("benchmark", "item_id", "text")
        if text
    }
    assert sorted(
        to_tuples(result_of(queries.benchmark_leaks), "doc_id", "item_ids")
    ) == sorted(
        (
            doc_id,
            sorted(
                item_id
                for item_id, item_text in benchmark_items
                if item_text in (text or "").casefold()
            ),
        )
        for doc_id, text in texts.items()
    )


@runs(queries.rule_verdicts)
def test_rule_verdicts(result_of, stored, texts):
    result = result_of(queries.rule_verdicts)
    quality_labels = dict(stored("labels", "doc_id", "quality"))
    expected = [
        (doc_id, *brute.compute_text_metrics(text).values())
        for doc_id, text in texts.items()
    ]
    assert sorted(
        to_tuples(result, "doc_id", *brute.compute_text_metrics(""))
    ) == sorted(expected)
    eval_rows = [
        row
        for row in result.to_pylist()
        if not row["base_failed"] and quality_labels.get(row["doc_id"]) is not None
    ]
    assert sum(
        row["kept"] == quality_labels[row["doc_id"]] for row in eval_rows
    ) > 0.97 * len(eval_rows)


@runs(queries.archived_pages)
def test_archived_pages(result_of, stored):
    payloads = [
        (page_id, (html or "").encode())
        for page_id, html in stored("pages", "page_id", "html")
    ]
    actual = to_tuples(
        result_of(queries.archived_pages), "page_id", "payload_bytes", "payload_digest"
    )
    assert sorted(actual) == sorted(
        (page_id, len(data), hashlib.sha1(data).hexdigest())
        for page_id, data in payloads
    )


@runs(queries.token_round_trip)
def test_token_round_trip(result_of, texts, processor):
    actual = to_tuples(
        result_of(queries.token_round_trip),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert sorted(actual) == sorted(
        (doc_id, *brute.compute_token_digests(processor, text))
        for doc_id, text in texts.items()
    )


@runs(queries.duplicate_groups)
def test_duplicate_groups(result_of, texts):
    groups = brute.find_duplicate_groups(texts, 3, 85)
    actual = to_tuples(
        result_of(queries.duplicate_groups),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )
    assert sorted(actual) == sorted(
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, (n_shingles, component_id) in groups.items()
    )


def test_quality_on_held_out_labels(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    docs_df, labels_df = (
        queries.table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores_df = score_quality(
        docs_df,
        fit_classifier(docs_df, labels_df.filter("doc_id % 2 = 0")),
        queries.DOCUMENT_SITE,
    )
    held_out_by_label = scores_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).groupBy("quality", "toxic")
    retention_rates = {
        (quality, toxic): rate
        for quality, toxic, rate in held_out_by_label.agg(
            expr("avg(int(kept))")
        ).collect()
    }
    assert (
        retention_rates[1, 0] > 0.99
        and retention_rates[0, 0] < 0.02
        and retention_rates[1, 1] < 0.1
    )


def test_pii_and_text_metric_plans_have_no_python_udf_or_shuffle(spark, data_dir):
    for df in (
        queries.personal_data(spark, data_dir),
        measure_texts(queries.table(spark, data_dir, "documents")),
    ):
        node = df._jdf.queryExecution().sparkPlan()
        node_names = []
        while node.children().nonEmpty():
            node, node_names = node.children().head(), [*node_names, node.nodeName()]
        assert set(node_names) == {"Project"}


@pytest.mark.parametrize(
    "is_empty", [False, True], ids=["planted-cases", "empty-tables"]
)
def test_pipeline_applies_every_stage(spark, tmp_path, processor, is_empty):
    # Synthetic cases: low-quality text, a near-duplicate, a leaked benchmark item and an email address.
    clean_rows = [(n, generate_text(100, n)) for n in range(1, 80)]
    benchmark_text = generate_text(25, 500)
    low_quality_rows = [
        (n, generate_text(100, n).replace(" ", "$$$ ")) for n in range(100, 120)
    ]
    injected_rows = [
        (200, f"{clean_rows[0][1]} too"),
        (201, f"{generate_text(90, 201)} {benchmark_text}"),
        (202, f"{generate_text(90, 202)} a@b.example"),
    ]
    labels = [
        (doc_id, int(doc_id < 100), 0)
        for doc_id, _ in [*clean_rows[::2], *low_quality_rows[::2]]
    ]
    tables = {
        "documents": make_documents_df(
            spark, [*clean_rows, *low_quality_rows, *injected_rows, *EDGE_CASE_ROWS]
        ),
        "labels": make_df(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": make_df(
            spark, [(1, benchmark_text)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        (df.limit(0) if is_empty else df).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    expected_docs = (
        []
        if is_empty
        else [
            *clean_rows,
            *set(EDGE_CASE_ROWS),
            (202, f"{generate_text(90, 202)} [EMAIL]"),
        ]
    )
    expected = [
        (doc_id, processor.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in expected_docs
    ]
    assert sort_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids").collect()
    ) == sort_rows(expected)
