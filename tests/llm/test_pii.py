"""Tests for PII detection and masking. All addresses and numbers are synthetic or issuer-published examples."""

import random

from covey.llm.pii import find_pii, mask_pii
from tests.llm import brute
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, sort_rows


def collect_pii_spans(spark, texts):
    return [
        row.spans
        for row in sorted(
            find_pii(make_documents_df(spark, list(enumerate(texts)))).collect()
        )
    ]


def test_base_spans_match_reference_patterns(spark):
    fragments = [
        "a",
        "é😀",
        "@",
        "b.c",
        ".",
        "-",
        "_",
        " ",
        "+1",
        "(",
        "25",
        "256",
        "007",
        "1.2.3.4",
        "4111 1111-11111111",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.999.4.5.6", "x@y.z " * 700, None, ""]
    actual = [
        [(span.kind, span.start, span.end) for span in spans if span.base]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [brute.find_base_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "SSN: 123-45-6789": ["ssn"],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
        "routing 111000025": ["routing"],
        "routing 111000026": [],
        "Visa 4222222222222": ["short_card"],
        "Visa order 4222222222222": [],
        "call (202) 555-0143": ["local_phone"],
        "call +1 (202) 555-0143": ["phone"],
    }
    assert [
        [span.kind for span in spans] for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_context_adjusts_score_without_dropping_base_span(spark):
    actual = collect_pii_spans(
        spark, ["server 10.0.0.1", "at 10.0.0.1", "version 10.0.0.1"]
    )
    assert [span.score for (span,) in actual] == [0.95, 0.6, 0.3]


def test_context_keyword_applies_to_all_matches_in_window(spark):
    cases = {
        "SSN: 123-45-6789, 234-56-7890, 345-67-8901": "SSN: [SSN], [SSN], [SSN]",
        "SSN: 666-45-6789, 234-56-7890": "SSN: 666-45-6789, [SSN]",
        "123-45-6789, 234-56-7890 (SSN)": "[SSN], [SSN] (SSN)",
        "call 202-555-0143 or 202-555-0144": "call [LOCAL_PHONE] or [LOCAL_PHONE]",
        "routing 111000025, 111000025": "routing [ROUTING], [ROUTING]",
        "Visa 4222222222222, 4222222222222": "Visa [SHORT_CARD], [SHORT_CARD]",
    }
    masked_df = mask_pii(make_documents_df(spark, list(enumerate(cases)))).select(
        "doc_id", "text"
    )
    assert [row.text for row in sorted(masked_df.collect())] == list(cases.values())


def test_context_window_is_measured_in_characters(spark):
    cases = {}
    for filler in " §€😀":
        for excess in (0, 1):
            cases[f"{'😀' * 50}SSN{filler * (37 + excess)}123-45-6789"] = 1 - excess
            cases[f"123-45-6789{filler * (17 + excess)}SSN{'😀' * 50}"] = 1 - excess
    assert [len(spans) for spans in collect_pii_spans(spark, cases)] == list(
        cases.values()
    )


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
    ]
    assert [
        [span.end for span in spans] for spans in collect_pii_spans(spark, texts)
    ] == [[], [], [], [200_003]]


def test_masking_changes_only_pii_spans(spark):
    rows = [
        (1, "é x@y.org, 10.0.0.1"),
        (2, "1.2.3.4@mail.example.com!"),
        (3, "ü a@b.c" * 600),
    ]
    expected = [(1, "é [EMAIL], [IP]"), (2, "[EMAIL]!"), (3, "ü [EMAIL]" * 600)]
    docs_df = make_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    masked_df = mask_pii(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    assert sort_rows(masked_df.select("doc_id", "text").collect()) == sort_rows(
        [*expected, *EDGE_CASE_ROWS]
    )


def test_no_documents(spark):
    assert collect_pii_spans(spark, []) == []
