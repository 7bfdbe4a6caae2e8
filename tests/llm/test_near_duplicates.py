import random

import numpy as np
import pyarrow as pa
import pytest

from covey import limits
from covey.llm.near_duplicates import (
    BLOCK_NODES,
    drop_near_duplicates,
    find_near_duplicates,
)
from covey.llm.sketches import SimilarityConfig
from tests.llm import brute
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    sort_rows,
)


def make_number_sequence_text(start, end):
    return " ".join(map(str, range(start, end)))


@pytest.mark.parametrize("n_shared", [1000, 950, 850, 750])
def test_odd_sketches_estimate_high_similarities(n_shared):
    config = SimilarityConfig(shingle_words=1)
    estimates = []
    for start in range(0, 40_000, 1000):
        sketches = config.sketch(
            pa.array(
                [
                    make_number_sequence_text(start, start + 1000),
                    make_number_sequence_text(start, start + n_shared),
                ]
            )
        )["sketch"]
        estimates.append(
            config.estimate(
                (int.from_bytes(sketches[0]) ^ int.from_bytes(sketches[1])).bit_count()
            )
        )
    assert (
        np.mean(estimates) == pytest.approx(n_shared / 1000, abs=0.01)
        and np.std(estimates) < 0.03
    )


def test_multi_block_buckets_match_brute_force(spark, configured):
    rng = random.Random(0)
    base_words = generate_text(120).split()

    def make_variant(n_changes):
        changed_indices = set(rng.sample(range(len(base_words)), n_changes))
        return " ".join(
            str(rng.random()) if i in changed_indices else word
            for i, word in enumerate(base_words)
        )

    variants = [make_variant(n % 7) for n in range(120)]
    outlier_duplicates = [f"{text} more" for text in variants[6::7]]
    transitive_chain = [
        make_number_sequence_text(5 * n, 5 * n + 100) for n in range(30)
    ]
    threshold_cases = [
        make_number_sequence_text(1000, 1102),
        make_number_sequence_text(1000, 1087),
        make_number_sequence_text(2000, 2102),
        make_number_sequence_text(2000, 2086),
    ]
    short_texts = ["A b", "a\tB", "a", "b a", "É", "é", "", None]
    texts = [
        *variants,
        *outlier_duplicates,
        *transitive_chain,
        *threshold_cases,
        *short_texts,
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with configured({BLOCK_NODES: 8, limits.BROADCAST_VALUES: 0, limits.TASK_ROWS: 20}):
        actual = find_near_duplicates(
            make_documents_df(spark, list(texts.items())), SimilarityConfig(3, 85)
        ).collect()
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in actual
    } == brute.find_duplicate_groups(texts, 3, 85)
    assert len(actual) == len(texts) and all(
        row.kept == (row.doc_id == row.component_id) for row in actual
    )


def test_keeps_one_row_per_duplicate_group(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, generate_text(60, 904)),
            (2**62 + 1, f"{LONG_TEXT} postscript"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        set(EDGE_CASE_ROWS)
    )
