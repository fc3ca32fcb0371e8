"""Pieces that several corpus operators share: reading a table, surviving documents, word splitting."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: str | None) -> list[bytes]:
    """The text's words as UTF-8: A-Z lower-cased, split at space, tab and line-break characters."""
    return (text or "").encode("utf-8", "replace").lower().split()


def once_per_process(make: Callable, *arguments: str) -> object:
    """``make(*arguments)``, kept for all tasks that this Python process runs.

    This package's functions arrive by value with new globals for each task, so what shall
    outlive a task, such as a loaded tokenizer, is kept as an entry of ``sys.modules``.
    """
    kept = sys.modules.setdefault("_kept_by_process", ModuleType("_kept_by_process")).__dict__
    key = " ".join([make.__qualname__, *arguments])
    if key not in kept:
        kept[key] = make(*arguments)
    return kept[key]


def document_key() -> Column:
    """What tells a document from others: its text's digest and its doc_id, if it has one."""
    return F.concat_ws("/", F.sha2(F.coalesce("text", F.lit("")), 256), F.col("doc_id").cast("string"))


def free_names(docs: DataFrame, *wanted: str) -> list[str]:
    """Working names like the wanted ones that no column of ``docs`` has, whatever its case."""
    taken, out = {column.lower() for column in docs.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def same_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs`` alone; a name may hold dots."""
    return rows.select(*[F.col(f"`{column.replace('`', '``')}`") for column in docs.columns])


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``document_key`` is in the column ``key`` of ``kept``, with unchanged columns.

    Rows with the same key are one document, so one of them stays. They are reduced before the
    shuffle, so a text that many rows without a doc_id repeat doesn't meet in one task, and the
    join works on the window's own partitioning.
    """
    key, copy = free_names(docs, "_key", "_copy")
    first = Window.partitionBy(key).orderBy(key)
    single = docs.withColumn(key, document_key()).withColumn(copy, F.row_number().over(first)).where(F.col(copy) == 1)
    return same_columns(single.join(kept.select(F.col("key").alias(key)), key, "left_semi"), docs)
