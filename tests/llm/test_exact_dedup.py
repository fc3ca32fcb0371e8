import hashlib
import re

from service_adoption.llm import exact_dedup
from tests.llm.rows import SCHEMA, SENTENCE, documents, odd_texts, with_clashing_columns


def brute_force(rows):
    squeezed = [(i, re.sub(r"[\x20\x09-\x0D]", "", t or ""), len(t or "")) for i, t in rows]
    out = []
    for i, content, _ in squeezed:
        group = [(-points, j) for j, other, points in squeezed if other == content]
        keep = min(group)[1]
        out.append((i, keep, len(group), i == keep, hashlib.sha256(content.encode()).hexdigest()))
    return sorted(out)


def test_every_row_is_assigned_as_by_brute_force(spark):
    docs = with_clashing_columns(documents(spark, odd_texts()), "content", "digest", "salt", "best", "n")
    found = exact_dedup.exact_duplicates(docs, salts=3)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == brute_force(odd_texts())


def test_one_row_per_text_stays_with_its_columns(spark):
    docs = documents(spark, odd_texts()).repartition(4)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 8, 9]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(empty).count() == exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_a_hot_text_is_combined_before_each_shuffle(spark):
    plan = exact_dedup.text_groups(documents(spark, odd_texts()))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_max") >= 2


def test_missing_and_repeated_ids_lose_no_text(spark):
    other, third = "a wholly different text about ships and harbours in the north", "numbers of the year as the office counted them"
    docs = documents(spark, [(None, SENTENCE + "  "), (1, SENTENCE), (None, other), (None, other), (1, third), (2, third)])
    kept = sorted(((r.doc_id, r.text) for r in exact_dedup.drop_exact_duplicates(docs).collect()), key=lambda r: r[1])
    assert kept == [(None, other), (1, third), (1, SENTENCE)]
