"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; what it keeps is written out and
read again as the next stage's documents. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from service_adoption.llm import exact_dedup, packing, quality, simhash
from service_adoption.llm.common import read_table
from service_adoption.session import new_run_folder


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, doesn't reject."""
    return quality.reject_poor_documents(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as pieces of full training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [("quality classifier", quality_classifier), ("exact dedup", drop_copies),
          ("near dedup", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, with each stage's result written to the shared work folder."""
    docs = read_table(spark, folder, "documents")
    out = new_run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
