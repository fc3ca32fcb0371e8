"""Small made-up documents shared by the corpus tests, odd ones included."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SENTENCE = "the quick brown fox jumps over the lazy dog while seven grey wolves watch from the hill"


def documents(spark, texts):
    """A documents table of (doc_id, text) pairs."""
    return spark.createDataFrame([(i, t, "en", "made-up", None if t is None else len(t)) for i, t in texts], SCHEMA)


def odd_texts():
    """Null, empty and blank texts, a very long one, other scripts, and a repeated row."""
    return [(1, SENTENCE), (2, None), (3, ""), (4, " \t\r\n\x0b\x0c"), (5, "word " * 30_000), (6, "日本語 ñandú Straße 😀"),
            (7, SENTENCE.replace(" ", "\n")), (8, SENTENCE.upper()), (9, "one"), (9, "one")]


def with_clashing_columns(docs, *names):
    """``docs`` with extra columns that have an operator's own working names."""
    from pyspark.sql import functions as F
    return docs.withColumns({name: F.lit("clash") for name in names})
