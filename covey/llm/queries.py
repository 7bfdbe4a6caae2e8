"""Queries that run each operator on a full table in a data directory, reducing large outputs to counts and digests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat,
    concat_ws,
    length,
    lit,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from covey.llm.chat import ChatTemplate, format_conversations
from covey.llm.classifier import fit_classifier
from covey.llm.decontamination import find_leaks
from covey.llm.extraction import extract_text
from covey.llm.near_duplicates import find_near_duplicates
from covey.llm.pieces import Vocabulary
from covey.llm.pii import DETECTORS, find_pii
from covey.llm.quality import Site, score_quality
from covey.llm.repeats import remove_repeated_substrings
from covey.llm.rows import ROW_KEY
from covey.llm.rules import score_by_rules
from covey.llm.sketches import SimilarityConfig
from covey.llm.tokens import decode_ids, encode_texts, load_vocabulary
from covey.llm.warc import read_warc, write_warc
from covey.runtime import new_scratch_path

# The documents table has no URL, so use source as the host and language as the path within it.
DOCUMENT_SITE = Site(host="source", path="lang")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 32,000-piece vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, with boilerplate removed."""
    texts = extract_text(table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in every document, with counts and a digest of the four base kinds."""

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS if detector.base),
        sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every document after removing 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_substrings(
        table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and minimum word-level edit distance.

    Items too short to count as leaks are listed separately in ``short_item_ids``.
    """
    leaks = find_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        col("matches.item_id").alias("item_ids"),
        array_min("matches.n_edits").alias("fewest_edits"),
        col("short_matches.item_id").alias("short_item_ids"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the weighted vote of the quality rules."""
    scored, _ = score_by_rules(table(spark, data_dir, "documents"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "p_good")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, as read back from WARC archives written under ``spark.checkpoint.dir``."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(table(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir)
    record_type = when(col("error").isNull(), col("record_type")).otherwise(
        raise_error(col("error"))
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        record_type.alias("record_type"),
        "refers_to",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    vocabulary = load_piece_vocabulary()
    encoded = encode_texts(table(spark, data_dir, "documents"), vocabulary, packed=True)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def conversation_round_trip(conversations: DataFrame) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows, then hash the turns and loss text parsed from the output."""
    template = ChatTemplate()
    parsed = format_conversations(conversations, template).select(
        col("tree_id").alias("conv_id"),
        template.read_turns(col("text")).alias("turns"),
        array_join(template.read_masked(col("text"), col("loss_spans")), "").alias(
            "loss"
        ),
        length("text").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, using a classifier fitted on the labels and per-site priors."""
    docs = table(spark, data_dir, "documents")
    return score_quality(
        docs, fit_classifier(docs, table(spark, data_dir, "labels")), DOCUMENT_SITE
    ).drop(*ROW_KEY)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity of three-word shingles."""
    groups = find_near_duplicates(
        table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )
    return groups.drop(*ROW_KEY)
