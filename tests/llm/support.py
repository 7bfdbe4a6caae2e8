"""Synthetic test documents, including edge cases that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql.functions import create_map, length, lit

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row_id",
        "row_check",
        "doc",
        "node",
        "component",
        "anchor",
        "start",
        "words",
        "votes",
        "spans",
        "matches",
    ),
    *(
        "kept",
        "ids",
        "host",
        "path",
        "lines",
        "shared",
        "digest",
        "payload",
        "tree",
        "depth",
        "rank_no",
        "a.b",
    ),
)


def generate_text(n_words, seed=0):
    """Generate sentences of pseudowords and real stop words. Texts with different seeds share no long passage."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        pseudoword = "".join(
            rng.choices(
                ["ka", "lo", "mir", "ten", "su", "ré", "ban", "o", "vi", "ñu"], k=3
            )
        )
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.25
            else pseudoword
        )
        words.append(
            word.capitalize() if i % 12 == 0 else f"{word}." if i % 12 == 11 else word
        )
    return " ".join(words)


LONG_TEXT = generate_text(40_000, seed=9000)

# Null and empty texts, a duplicate row, a duplicate id, a null id, special characters and a very long text.
EDGE_CASE_ROWS = (
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (904, generate_text(60, 904)),
    (904, generate_text(60, 904)),
    (905, generate_text(60, 905)),
    (905, generate_text(60, 906)),
    (None, generate_text(60, 907)),
    (-908, "😀 \x00 naïve ▁ 漢字 <s>"),
    (2**62, LONG_TEXT),
)


def make_df(spark, rows, schema, n_partitions=3):
    """Create a DataFrame from rows and a DDL schema, with extra columns to expose name collisions."""
    names = [field.split()[0] for field in schema.split(", ")]
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)})
    extra_cols = {
        name: create_map(lit("extra"), lit(1))
        for name in CONFLICTING_COLUMN_NAMES
        if name not in names
    }
    return (
        spark.createDataFrame(table, schema)
        .repartition(n_partitions)
        .withColumns(extra_cols)
    )


def make_documents_df(spark, rows, n_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    metadata_cols = {
        "lang": lit(None).cast("string"),
        "source": lit("web"),
        "n_chars": length("text").cast("long"),
    }
    return make_df(spark, rows, "doc_id bigint, text string", n_partitions).withColumns(
        metadata_cols
    )


def sort_rows(rows):
    """Return the rows as sorted tuples for order-insensitive comparison, preserving duplicates."""
    return sorted(map(tuple, rows), key=repr)
