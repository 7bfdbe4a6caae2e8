"""Corpus pipeline from raw documents to token ids: quality filtering, dedup, decontamination, PII masking, encoding.

Each stage takes the session, the previous stage's output, and the data directory, which also contains the ``labels``
and ``benchmark`` tables. All stages except the last preserve the input columns. Null text is treated as empty,
duplicate rows are retained until the second stage, and all five stages accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from covey.llm.classifier import fit_classifier
from covey.llm.decontamination import drop_contaminated
from covey.llm.near_duplicates import drop_near_duplicates
from covey.llm.pii import mask_pii
from covey.llm.quality import drop_low_quality
from covey.llm.queries import DOCUMENT_SITE, load_piece_vocabulary, table
from covey.llm.rows import coalesce_empty
from covey.llm.sketches import SimilarityConfig
from covey.llm.tokens import encode_texts
from covey.runtime import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents based on classifier scores and site-level statistics."""
    return drop_low_quality(
        docs, fit_classifier(docs, table(spark, sf_dir, "labels")), DOCUMENT_SITE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, linked by 80% similarity of five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` by the change in text length."""
    n_chars = col("n_chars")
    text_length = length(coalesce_empty("text"))
    return mask_pii(docs.withColumn("n_chars", n_chars - text_length)).withColumn(
        "n_chars", n_chars + text_length
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text with SentencePiece, adding BOS and EOS ids, and return ``(doc_id, ids, n_tokens)``."""
    return encode_texts(docs, load_piece_vocabulary()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table. Each result is written under ``spark.checkpoint.dir`` and reread."""
    docs = table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
