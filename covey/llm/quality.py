"""Filter documents by combining classifier scores with a per-site quality prior.

The hierarchical model has three levels: corpus, host and path. A site's rate of good documents is its mean classifier
probability, shrunk towards the rate of the parent level; sites with fewer documents are shrunk more. The shrinkage
strength is estimated from the between-site variance (empirical Bayes, by the method of moments). A document's
posterior combines its own likelihood ratio with the leave-one-out rate of its path.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

from covey.llm.batches import map_texts
from covey.llm.classifier import Classifier
from covey.llm.rows import ROW_KEY, coalesce_empty, row_key, exclude_rows
from covey.llm.urls import url_host, url_section
from covey.operators.skew import join_lookup
from covey.runtime import materialize, materialize_with_metrics

# Probability caps. Site priors are clipped more tightly so that strong document-level evidence always overrides them.
_SUREST_SITE, _SUREST_DOCUMENT = 0.99, 1 - 1e-9

# Prior weight, as a pseudo-count of documents, used when sites differ by no more than sampling noise.
_FULL_POOLING = 1e12


@dataclass(frozen=True)
class Site:
    """Columns or expressions for a document's host and its path within the host. Null is treated as its own site."""

    host: Column | str
    path: Column | str

    @classmethod
    def of_url(cls, column: str = "url") -> Site:
        """Build a site from the host and first path directory of a URL column."""
        return cls(url_host(col(column)), url_section(col(column)))


def score_quality(
    docs: DataFrame, classifier: Classifier, site: Site, threshold: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, kept, posterior, p_quality, p_toxic, host_rate, path_rate)`` and the row key per document.

    A document is kept if its ``posterior`` probability of being high quality and non-toxic is at least ``threshold``.
    Null and empty texts are classified like any other. All rows, including duplicates, count towards site rates.
    """
    keyed_docs = docs.select(
        *row_key(),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(site.host).alias("host"),
        xxhash64(site.host, lit("/"), site.path).alias("path"),
        make_valid_utf8(coalesce_empty("text")).alias("text"),
    )
    classified = materialize(
        map_texts(keyed_docs, classifier.predict, "p_quality double, p_toxic double")
    )
    with_rates = with_site_rates(
        classified.withColumn("p_good", col("p_quality") * (1 - col("p_toxic")))
    )
    base_rate = classifier.flawless_share
    log_likelihood_ratio = _log_odds(col("p_good"), _SUREST_DOCUMENT) - math.log(
        base_rate / (1 - base_rate)
    )
    posterior = 1 / (
        1 + exp(-log_likelihood_ratio - _log_odds(col("path_rate"), _SUREST_SITE))
    )
    score_columns = [
        posterior.alias("posterior"),
        "p_quality",
        "p_toxic",
        "host_rate",
        "path_rate",
    ]
    return with_rates.select(
        "doc_id", (posterior >= threshold).alias("kept"), *score_columns, *ROW_KEY
    )


def drop_low_quality(
    docs: DataFrame, classifier: Classifier, site: Site, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that :func:`score_quality` keeps, preserving all columns."""
    return exclude_rows(
        docs, score_quality(docs, classifier, site, threshold).filter("NOT kept")
    )


def with_site_rates(df: DataFrame) -> DataFrame:
    """Add ``host_rate`` and ``path_rate`` to ``(host, path, p_good)``. No two hosts may share a ``path``.

    Each rate is the leave-one-out posterior mean of ``p_good`` at that level. Rows are partially aggregated by path
    before the shuffle, so a site of any size contributes one row per task.
    """
    p = col("p_good")
    n = col("n")
    total = col("total")
    moments = [
        count("*").alias("n"),
        F.sum(p).alias("total"),
        F.sum(p * p).alias("squares"),
    ]
    path_stats = materialize(df.groupBy("host", "path").agg(*moments))
    host_stats = path_stats.groupBy("host").agg(
        F.sum(n).alias("n"),
        F.sum(total).alias("total"),
        count("*").alias("n_paths"),
        F.sum(col("squares") - total**2 / n).alias("within_paths"),
        (F.sum(total**2 / n) - F.sum(total) ** 2 / F.sum(n)).alias("between_paths"),
        (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("path_leverage"),
    )
    sum_exprs = {name: col(name) for name in host_stats.columns[1:]} | {
        "host_squares": total**2 / n,
        "size_squares": n**2,
    }
    host_stats, corpus_stats = materialize_with_metrics(
        host_stats,
        **{name: coalesce(F.sum(v), lit(0)) for name, v in sum_exprs.items()},
    )

    n_docs = max(corpus_stats["n"], 1)
    n_paths = corpus_stats["n_paths"]
    n_hosts = corpus_stats["n_rows"]
    mean = corpus_stats["total"] / n_docs
    within_var = (
        corpus_stats["within_paths"] / (n_docs - n_paths)
        if n_docs > n_paths
        else mean * (1 - mean)
    )
    between_hosts_ss = corpus_stats["host_squares"] - n_docs * mean**2
    host_weight = _prior_weight(
        within_var,
        between_hosts_ss,
        n_hosts - 1,
        n_docs - corpus_stats["size_squares"] / n_docs,
    )
    path_weight = _prior_weight(
        within_var,
        corpus_stats["between_paths"],
        n_paths - n_hosts,
        corpus_stats["path_leverage"],
    )

    host_sums = host_stats.select("host", n.alias("host_n"), total.alias("host_total"))
    site_stats = join_lookup(path_stats, host_sums, ["host"]).select(
        "path", "n", "total", "host_n", "host_total"
    )
    host_rate = (col("host_total") - p + host_weight * mean) / (
        col("host_n") - 1 + host_weight
    )
    path_rate = (total - p + path_weight * host_rate) / (n - 1 + path_weight)
    rates = [host_rate.alias("host_rate"), path_rate.alias("path_rate")]
    return join_lookup(df, site_stats, ["path"]).select(*df.columns, *rates)


def _prior_weight(
    within_var: float, between_ss: float, dof: int, leverage: float
) -> float:
    """Estimate the prior's pseudo-count: the ratio of within-site variance to true between-site variance."""
    excess_ss = between_ss - dof * within_var
    if dof <= 0 or excess_ss <= 0:
        return _FULL_POOLING
    return min(max(within_var * leverage / excess_ss, 1.0), _FULL_POOLING)


def _log_odds(probability: Column, max_probability: float) -> Column:
    clipped = least(
        greatest(probability, lit(1 - max_probability)), lit(max_probability)
    )
    return log(clipped / (1 - clipped))
