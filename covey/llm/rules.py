"""Score text quality without labels, using weak supervision.

Each rule votes good or bad, or abstains. Expectation-maximisation (EM) estimates each rule's accuracy from the
agreement between rules (Dawid and Skene, 1979), and documents are filtered on their posterior probability of being
good. Unlike a filter where every rule must pass, a single borderline metric does not reject a document.

Metrics, votes and posteriors are built-in Spark expressions. Fitting only needs the document count per vote pattern,
a table of at most ``3 ** len(rules)`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from covey.llm.expressions import index_range, let
from covey.llm.rows import select_texts
from covey.runtime import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Texts with fewer words, or a higher percentage of words in repeated windows, are rejected regardless of votes.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

_MAX_RULES = 12
_SPACE = r"\x20\x09-\x0D"

# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "for", "with"),
    *("der", "die", "das", "und", "den", "von", "zu", "mit", "nicht", "ist"),
    *("le", "la", "les", "de", "des", "et", "un", "une", "du", "dans"),
    *("el", "los", "las", "que", "y", "en", "del", "se", "por", "con"),
)


@dataclass(frozen=True)
class Rule:
    """SQL conditions over the columns of :func:`measure_texts`. The rule abstains if neither is true."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """Return a column of ``GOOD``, ``BAD`` or ``ABSTAIN``. Every rule abstains on texts with no words."""
        abstain_if_empty = when(col("n_words") == 0, ABSTAIN)
        return (
            abstain_if_empty.when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_odd_chars <= 0.03 * word_chars",
        "n_odd_chars > 0.08 * word_chars AND n_odd_chars > 50",
    ),
    Rule(
        "plain_words",
        "n_odd_endings <= 0.1 * n_words",
        "n_odd_endings > 0.25 * n_words",
    ),
    Rule("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    Rule(
        "exclamations",
        "n_exclamations <= 0.02 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    Rule(
        "function_words",
        "n_function_words >= 3",
        "n_function_words < 2 AND n_words >= 30",
    ),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 9 * n_words",
        "word_chars > 12 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct_words >= 3 * sqrt(n_words)",
        "n_distinct_words < 2 * sqrt(n_words) - 2",
    ),
    Rule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_windows",
        "n_repeat_words <= 0.1 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """Label model holding the prior probability of a good document and each rule's accuracy per class."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        counts: Mapping[tuple[int, ...], int],
        n_rules: int,
        tolerance: float = 1e-8,
    ) -> VoteModel:
        """Fit the model to the document count per vote pattern, running EM until convergence.

        EM starts from a prior in which each rule passes nearly all good texts and detects half of the bad ones. The
        prior is weighted as 1% of the corpus, so a homogeneous corpus is not split into two classes.
        """
        prior = model = cls(0.8, (0.99,) * n_rules, (0.5,) * n_rules)
        for _ in range(1000):
            previous = model
            model = model._refitted(counts, prior, 1 + sum(counts.values()) / 100)
            if math.dist(previous._parameters(), model._parameters()) < tolerance:
                break
        return model

    def weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. Rules no better than chance get zero weight."""
        return [
            {
                GOOD: max(math.log(tpr / (1 - tnr)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - tpr) / tnr), 0.0),
            }
            for tpr, tnr in zip(self.right_on_good, self.right_on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(self._prior_log_odds())
        for i, weight in enumerate(self.weights()):
            log_odds += (
                when(votes[i] == GOOD, weight[GOOD])
                .when(votes[i] == BAD, weight[BAD])
                .otherwise(0)
            )
        return 1 / (1 + exp(-log_odds))

    def _refitted(
        self,
        counts: Mapping[tuple[int, ...], int],
        prior: VoteModel,
        prior_weight: float,
    ) -> VoteModel:
        weights, n_good = self.weights(), 0.0
        votes_on_good, votes_on_bad = (
            [dict.fromkeys(weight, 0.0) for weight in weights] for _ in range(2)
        )
        for votes, count in counts.items():
            log_odds = self._prior_log_odds() + sum(
                weight[vote] for weight, vote in zip(weights, votes)
            )
            expected_good = count / (1 + math.exp(-log_odds))
            n_good += expected_good
            for rule_idx, vote in enumerate(votes):
                votes_on_good[rule_idx][vote] += expected_good
                votes_on_bad[rule_idx][vote] += count - expected_good

        def smooth_rate(successes: float, failures: float, prior_rate: float) -> float:
            return (successes + prior_weight * prior_rate) / (
                successes + failures + prior_weight
            )

        return VoteModel(
            smooth_rate(n_good, sum(counts.values()) - n_good, prior.good_share),
            tuple(
                smooth_rate(tally[GOOD], tally[BAD], p)
                for tally, p in zip(votes_on_good, prior.right_on_good)
            ),
            tuple(
                smooth_rate(tally[BAD], tally[GOOD], p)
                for tally, p in zip(votes_on_bad, prior.right_on_bad)
            ),
        )

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.right_on_good, *self.right_on_bad


def score_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> tuple[DataFrame, VoteModel]:
    """Return each document's metrics, ``votes``, ``p_good``, ``base_failed`` and ``kept``, plus the fitted model.

    A document is kept if ``p_good`` is at least ``threshold``, unless it fails the base check: fewer than
    ``MIN_WORDS`` words (including null or empty text), or more than ``MAX_REPEAT_PERCENT`` percent of its words in
    repeated windows. The model is fitted on all rows, including duplicates.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"Between 1 and {_MAX_RULES} rules can vote.")
    votes_df = materialize(measure_texts(docs)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    pattern_counts = votes_df.groupBy("votes").count().collect()
    model = VoteModel.fit(
        {tuple(votes): count for votes, count in sorted(pattern_counts)}, len(rules)
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored_df = votes_df.withColumns(
        {"p_good": model.posterior(col("votes")), "base_failed": base_failed}
    )
    return (
        scored_df.withColumn(
            "kept", ~col("base_failed") & (col("p_good") >= threshold)
        ),
        model,
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text metrics used by the rules. Words are split on ASCII whitespace.

    Blank lines are not counted. ``n_odd_chars`` counts characters other than letters, whitespace and basic
    punctuation, and ``n_odd_endings`` counts words that end in one. ``n_function_words`` counts distinct function
    words.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    special_runs = regexp_extract_all(
        concat(text, lit(" ")), lit(rf"[^a-z{_SPACE}.,'\p{{L}}\p{{M}}]+\s?"), 0
    )
    tokenized_df = select_texts(docs).select(
        "doc_id",
        "text",
        regexp_extract_all(text, lit(f"[^{_SPACE}]+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias(
            "lines"
        ),
        concat_ws("", special_runs).alias("odd_runs"),
    )
    n_special_chars = length(regexp_replace("odd_runs", r"\s", ""))
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("odd_runs", lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_function_words": size(array_intersect(words, lit(list(FUNCTION_WORDS)))),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_exclamations": regexp_count("odd_runs", lit("!")),
        "n_odd_chars": n_special_chars,
        "n_odd_endings": length("odd_runs") - n_special_chars,
    }
    return tokenized_df.select(
        "doc_id", *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate ``WINDOW_WORDS``-word n-grams. Texts with no duplicates skip the sort."""

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(
            transform(
                F.filter(sorted_entries, is_duplicate), lambda entry: entry["start"]
            )
        )

    def count_repeats(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda text, i: struct(
                F.hash(text), text.alias("window"), i.alias("start")
            ),
        )
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats,
            let(let(sort_array(entries), find_duplicate_starts), count_covered),
        ).otherwise(0)

    starts = index_range(size(words) - WINDOW_WORDS + 1)
    return let(
        transform(
            starts, lambda i: concat_ws(" ", F.slice(words, i + 1, WINDOW_WORDS))
        ),
        count_repeats,
    )
