"""Document quality and toxicity classifier using logistic regression on text statistics and discriminative words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    log,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from covey.llm.batches import (
    Columns,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    map_texts,
    run_sums,
    make_text_udf,
)
from covey.llm.rows import select_texts
from covey.llm.sketches import SimilarityConfig
from covey.llm.words import distinct_per_run, hash_ngrams, hash_alphanumeric_words
from covey.operators.skew import top_n_per_group
from covey.runtime import materialize, materialize_with_metrics

# The value of each label that marks a defect (low quality or toxic). The models are trained to predict this value.
NEGATIVE_LABELS = {"quality": 0, "toxic": 1}

# Byte classes used for ratio features: uppercase, digits, exclamations, sentence punctuation, newlines and symbols.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"!?",
    b".,",
    b"\n",
    b"#$%&*<>[\\]^_`{|}~",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_N_TEXT_STATS = len(_BYTE_CLASSES) + 3

# Knots for the piecewise-linear encoding of each ratio feature.
_KNOTS = np.array([0, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.45, 0.6, 0.8, 1])

# Word prefixes of this length are also terms, so rare word forms share the signal of their stem.
_STEM_BYTES = 6

# The log-likelihood gain a term needs to enter the vocabulary (one in a few thousand reaches it by chance),
# and the number of vocabulary hits per text at which the hit-count features saturate.
_LEAST_GAIN, _COUNTED_HITS = 6.5, 6

_L2_PENALTY = 0.1

# Prior log odds of a defect. Negative so that documents are presumed clean when there is no training data.
_DEFAULT_LOG_ODDS = -2.0


@dataclass(frozen=True)
class Classifier:
    """A fitted model: sorted vocabulary hashes, one weight column per label, and the fraction of clean examples."""

    vocabulary: np.ndarray
    weights: np.ndarray
    flawless_share: float

    def predict(self, texts: pa.Array) -> Columns:
        """Predict ``p_quality`` and ``p_toxic`` for a slice of texts."""
        defect_probs = _sigmoid(
            _DEFAULT_LOG_ODDS
            + _build_design_matrix(*_extract_features(texts, self.vocabulary))
            @ self.weights
        )
        return {
            f"p_{name}": prob if value else 1 - prob
            for (name, value), prob in zip(NEGATIVE_LABELS.items(), defect_probs.T)
        }


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_words: int = 256
) -> Classifier:
    """Train a classifier on binary ``labels`` with schema ``(doc_id, quality, toxic)``. Null labels are ignored.

    Uses at most ``max_examples`` labelled documents, sampled by id hash, and ``max_words`` words per label. Only
    their features are collected to the driver. If a document has conflicting labels, the defect takes precedence.
    """
    counts = {f"n_{name}": F.count(name) for name in NEGATIVE_LABELS} | {
        f"n_bad_{name}": F.sum(name) for name in NEGATIVE_LABELS
    }
    examples, totals = materialize_with_metrics(
        _sample_training_examples(docs, labels, max_examples), **counts
    )
    vocabulary = _select_vocabulary(
        examples, {name: value or 0 for name, value in totals.items()}, max_words
    )

    def featurize(texts: pa.Array) -> Columns:
        text_stats, flags = _extract_features(texts, vocabulary)
        return {"shapes": list(text_stats), "flags": list(flags)}

    sample = (
        map_texts(examples, featurize, "shapes array<double>, flags array<boolean>")
        .toArrow()
        .sort_by("doc_id")
    )
    widths = {"shapes": _N_TEXT_STATS, "flags": len(vocabulary) + _COUNTED_HITS}
    design = _build_design_matrix(
        *(
            flatten_lists(sample[name].combine_chunks())[0].reshape(-1, n)
            for name, n in widths.items()
        )
    )
    targets = np.column_stack(
        [
            sample[name].cast(pa.float64()).fill_null(np.nan).to_numpy()
            for name in NEGATIVE_LABELS
        ]
    )
    weights = np.column_stack(
        [_fit_logistic_regression(design, target) for target in targets.T]
    )
    clean_prior = (1 - _sigmoid(_DEFAULT_LOG_ODDS)) ** len(NEGATIVE_LABELS)
    return Classifier(
        vocabulary,
        weights,
        float(((targets != 1).all(axis=1).sum() + clean_prior) / (len(targets) + 1)),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample texts with their defect indicators, removing likely near-duplicates by minimum trigram hash."""
    targets = (
        F.max((col(name).cast("int") == value).cast("int")).alias(name)
        for name, value in NEGATIVE_LABELS.items()
    )
    labelled = (
        labels.groupBy("doc_id")
        .agg(*targets)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    hash_order = [xxhash64("doc_id"), "doc_id"]
    sampled = materialize(labelled.orderBy(*hash_order).limit(max_examples))
    texts = (
        select_texts(docs)
        .join(broadcast(sampled), "doc_id")
        .withColumn("text", make_valid_utf8("text"))
    )
    with_minhash = texts.withColumn(
        "family", make_text_udf(_min_trigram_hashes, "bigint")(col("text"))
    )
    deduplicated = top_n_per_group(
        with_minhash, ["family"], [*hash_order, "text"], 1
    ).drop("rank_no")
    return top_n_per_group(deduplicated, ["doc_id"], ["family"], 1).select(
        texts.columns
    )


def _min_trigram_hashes(texts: pa.Array) -> pa.Array:
    shingles, offsets = SimilarityConfig(shingle_words=3).shingle_sets(texts)
    return pa.array(
        np.append(shingles.view(np.int64), 0)[offsets[:-1]] * (np.diff(offsets) > 0)
    )


def _select_vocabulary(
    examples: DataFrame, totals: dict[str, int], max_words: int
) -> np.ndarray:
    """Select the terms with a significant positive association with a defect, using a likelihood-ratio test."""

    def log_likelihood(n_bad: Column, n: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / n)).otherwise(0.0)
            for count in (n_bad, n - n_bad)
        )

    def compute_gain(name: str) -> Column:
        n = F.count(name)
        n_bad = coalesce(F.sum(name), lit(0))
        total = lit(totals[f"n_{name}"])
        total_bad = lit(totals[f"n_bad_{name}"])
        split_log_likelihood = log_likelihood(n_bad, n) + log_likelihood(
            total_bad - n_bad, total - n
        )
        gain = split_log_likelihood - log_likelihood(total_bad, total)
        return struct(
            lit(name).alias("flaw"),
            when(n_bad * total > total_bad * n, gain).alias("gain"),
        )

    def extract_distinct_terms(texts: pa.Array) -> Columns:
        terms, offsets = hash_alphanumeric_words(texts, [_STEM_BYTES])
        return {
            "words": unflatten_lists(
                *distinct_per_run(
                    terms.ravel().view(np.int64), offsets * terms.shape[1]
                )
            )
        }

    gains = (
        map_texts(examples, extract_distinct_terms, "words array<bigint>")
        .select(explode("words").alias("word"), *NEGATIVE_LABELS)
        .groupBy("word")
        .agg(array(*map(compute_gain, NEGATIVE_LABELS)).alias("gains"))
        .select("word", inline("gains"))
        .filter(col("gain") > _LEAST_GAIN)
    )
    top_terms = (
        top_n_per_group(gains, ["flaw"], [desc("gain"), "word"], max_words)
        .select("word")
        .collect()
    )
    return np.unique(np.array([row.word for row in top_terms], np.int64))


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's statistics (byte-class ratios, repetition ratios, words per byte) and vocabulary flags."""
    data, byte_offsets = flatten_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    class_positions = (
        np.flatnonzero(classes == i + 1) for i in range(len(_BYTE_CLASSES))
    )
    counts = [
        np.diff(np.searchsorted(positions, byte_offsets))
        for positions in class_positions
    ]

    terms, offsets = hash_alphanumeric_words(texts, [_STEM_BYTES])
    words = terms[:, 0].copy()
    terms = terms.view(np.int64)
    n_words = np.diff(offsets)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    words_left = np.repeat(offsets[1:], n_words) - np.arange(len(words))
    n_adjacent_repeats = run_sums(
        (words == np.roll(words, -1)) & (words_left > 1), offsets
    )
    # The last two words of a text cannot start a trigram, so use their own hashes, salted by position.
    trigrams = np.where(
        words_left > 2, hash_ngrams(words, 3), words + words_left.astype(np.uint64)
    )
    trigrams, trigram_offsets = distinct_per_run(trigrams, offsets)
    repeats = [n_adjacent_repeats, n_words - np.diff(trigram_offsets)]

    # Smooth the ratios towards zero for very short texts, where a single character would dominate them.
    ratios = [
        *(count / (n_bytes + 50) for count in counts),
        *(count / (n_words + 10) for count in repeats),
    ]
    return np.column_stack([*ratios, n_words / n_bytes]), _word_flags(
        terms, offsets, vocabulary
    )


def _word_flags(
    terms: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    """Return per-text presence flags for each vocabulary term, then flags for more than 0, 1, 2, ... matching words."""
    presence = np.zeros((len(offsets) - 1, len(vocabulary)), bool)
    prefilter = np.zeros(1 << 16, bool)
    prefilter[vocabulary & 0xFFFF] = True
    candidates = np.flatnonzero(prefilter[terms & 0xFFFF])
    word_idx, form_idx = np.divmod(
        candidates[np.isin(terms.ravel()[candidates], vocabulary)], terms.shape[1]
    )
    presence[
        np.searchsorted(offsets, word_idx, "right") - 1,
        np.searchsorted(vocabulary, terms[word_idx, form_idx]),
    ] = True
    n_hits = np.diff(np.searchsorted(np.unique(word_idx), offsets))
    return np.hstack([presence, n_hits[:, None] > np.arange(_COUNTED_HITS)])


def _build_design_matrix(text_stats: np.ndarray, flags: np.ndarray) -> np.ndarray:
    ramps = (
        np.clip((ratio[:, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1)
        for ratio in text_stats.T
    )
    return np.hstack([np.ones((len(text_stats), 1)), *ramps, flags], dtype=np.float32)


def _fit_logistic_regression(design: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularized weights using Newton's method with step halving. Rows with a NaN target are ignored."""
    design, targets = design[~np.isnan(targets)], targets[~np.isnan(targets)]

    def log_odds(weights: np.ndarray) -> np.ndarray:
        return _DEFAULT_LOG_ODDS + (design @ weights.astype(np.float32)).astype(float)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * targets) * log_odds(weights)).sum()
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs = _sigmoid(log_odds(weights))
        prev_loss = loss(weights)
        scaled = (
            design * np.sqrt(probs * (1 - probs) + 1e-12).astype(np.float32)[:, None]
        )
        gradient = (
            design.T @ (probs - targets).astype(np.float32) + _L2_PENALTY * weights
        )
        step = np.linalg.solve(
            scaled.T @ scaled + _L2_PENALTY * np.eye(len(weights)), gradient
        )
        while loss(weights - step) > prev_loss and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step
        if prev_loss - loss(weights) <= 1e-5 * (1 + prev_loss):
            return weights


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
