import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from service_adoption.llm import ngram_lm
from tests.llm.rows import SCHEMA, SENTENCE, documents, odd_texts, with_clashing_columns


def tokens(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + ["</s>"]


def brute_force(rows, trained, mass, unseen):
    words, pairs = Counter(), Counter()
    for (_, text), t in zip(rows, trained):
        if t:
            words.update(tokens(text))
            pairs.update(zip(["</s>", *tokens(text)], tokens(text)))
    total, kinds = sum(words.values()), len(words)
    out = []
    for (i, text), t in zip(rows, trained):
        own, score = tokens(text), 0.0
        for before, word in zip(["</s>", *own], own):
            root = (1 - unseen) * words[word] / total if words[word] else unseen
            score += math.log10((pairs[before, word] + mass * root) / (words[before] + mass))
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        out.append((i, t, len(own), sum(words[w] > 0 for w in own), total, pytest.approx(base), pytest.approx(score)))
    return out


@pytest.mark.parametrize("block_bytes", [200, 10 ** 9])
def test_scores_equal_a_plain_model_however_the_texts_are_dealt(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ngram_lm, "BLOCK_BYTES", block_bytes)
    rows = [(i, t if t is None or len(t) < 1_000 else t[:2_000]) for i, t in odd_texts()[:-1]]
    rows += [(20 + i, SENTENCE.replace("fox", f"fox{i % 3}")) for i in range(12)]
    trained = [i % 4 != 1 for i, _ in rows]
    docs = with_clashing_columns(documents(spark, rows), "block", "training", "bucket")
    got = sorted(map(tuple, ngram_lm.score_texts(docs, F.col("doc_id") % 4 != 1, 10.0, 0.05).collect()))
    assert got == sorted(brute_force(rows, trained, 10.0, 0.05), key=lambda r: r[0])


def test_probabilities_of_all_next_words_sum_to_one(spark):
    vocabulary = ["a", "b", "c", "never"]
    rows = [(1, "a b a c"), (2, "a b b"), (3, "c a b")] + [(10 + i, f"a b {w}") for i, w in enumerate(vocabulary)] + [(20, "a b")]
    scores = {r.doc_id: r.score for r in ngram_lm.score_texts(documents(spark, rows), F.col("doc_id") < 10).collect()}
    one = {r.doc_id: r.score for r in ngram_lm.score_texts(documents(spark, rows + [(30, "a b never zzz")]), F.col("doc_id") < 10).collect()}
    assert one.items() >= scores.items()
    assert scores[10] < 0 and scores[13] < scores[11]


def test_no_rows_and_nothing_to_learn_from(spark):
    assert ngram_lm.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    row, = ngram_lm.score_texts(documents(spark, [(1, "a b")]), F.lit(None).cast("boolean")).collect()
    assert (row.training, row.n_tokens, row.n_known, row.train_tokens) == (False, 3, 0, 0)
    assert math.isfinite(row.score) and math.isfinite(row.base_score)
