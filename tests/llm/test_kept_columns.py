"""Filtering operators return their documents' columns with the values that they had."""

import pytest
from pyspark.sql import functions as F

from service_adoption.llm import exact_dedup, quality, simhash
from tests.llm.rows import SENTENCE, documents


@pytest.mark.parametrize("drop", ["quality", "exact", "near"])
def test_columns_with_working_names_and_dots_keep_their_values(spark, drop):
    rows = [(i, f"{SENTENCE} and number {i} of all {i * 7919} rows went home") for i in range(8)] + [(20, SENTENCE), (21, SENTENCE)]
    docs = documents(spark, rows).withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in (
        "quality_score", "_key", "_Copy", "key", "component", "fingerprint", "meta.url", "a`b")})
    labels = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality int")
    kept = {"quality": lambda: quality.reject_poor_documents(docs, labels), "exact": lambda: exact_dedup.drop_exact_duplicates(docs),
            "near": lambda: simhash.drop_near_duplicates(docs)}[drop]()
    assert kept.columns == docs.columns
    found, given = sorted(map(tuple, kept.collect())), set(map(tuple, docs.collect()))
    assert found and set(found) <= given and len(found) == {"quality": 10, "exact": 9}.get(drop, len(found))
