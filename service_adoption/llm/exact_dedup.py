"""Exact deduplication of whole texts that stays even when one text fills a third of the corpus.

Texts are equal when they are identical after all white space is deleted. Copies are combined in
three steps, each of which groups by the digest *and* the whole normalised text, so two texts
that merely share a digest are never merged:

1. every map task combines its own copies (partial aggregation),
2. what is left of a text meets in one of ``salts`` groups, chosen by the map task,
3. the winners of the salted groups are combined into one row per text.

A text with a billion copies therefore reaches step 3 as at most ``salts`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from service_adoption.llm.common import document_key, keep_documents, read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _digested(docs: DataFrame) -> DataFrame:
    """Id, key, normalised text, its digests and the original's code points; null texts are empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select(F.col("doc_id"), document_key().alias("key"), F.char_length(text).alias("points"),
                        F.regexp_replace(text, WHITE_SPACE, "").alias("content"))
            .withColumn("digest", F.sha2("content", 256))
            .withColumn("check", F.xxhash64("content")))


def text_groups(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per different text: digest, check, keep_id, group_size and the kept row's key.

    Rows with a doc_id go before rows without one. Of these the row with the most code points in its
    original text stays, then the smallest doc_id.
    """
    better = F.struct(F.col("doc_id").isNotNull().alias("has_id"), "points", (-F.col("doc_id")).alias("minus_id"), "key")
    combined = (_digested(docs)
                .withColumn("salt", F.spark_partition_id() % salts)
                .groupBy("digest", "check", "content", "salt")
                .agg(F.max(better).alias("best"), F.count("*").alias("n"))
                .groupBy("digest", "check", "content")
                .agg(F.max("best").alias("best"), F.sum("n").alias("group_size")))
    return combined.select("digest", "check", (-F.col("best.minus_id")).alias("keep_id"), "group_size", "best.key")


def exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Reads only ``doc_id`` and ``text``. A null text counts as empty. Rows that repeat a doc_id with
    an equal text are the same document and get the same answer, also where the doc_id is null; an
    empty table gives no rows.
    """
    rows = _digested(docs).select("doc_id", "digest", "check")
    groups = text_groups(docs, salts)
    return (rows.join(groups, ["digest", "check"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """``docs`` with one row per different text, columns unchanged.

    Null texts count as empty, and documents without a doc_id stay only if no other of their group has one.
    """
    return keep_documents(docs, text_groups(docs, salts))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))
