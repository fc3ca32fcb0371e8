import random

import numpy as np

from service_adoption.llm import quality
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns


def test_model_learns_single_effects_and_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, (6_000, 4))
    y = ((x[:, 0] * x[:, 1] > 0) | (x[:, 2] > 0.8)).astype(float)
    model = quality.fit(x[:4_000], y[:4_000], pairs=2)
    assert (0, 1) in model.pairs
    assert ((model.score(x[4_000:]) > 0.5) == y[4_000:]).mean() > 0.9


def test_one_class_or_no_labels_gives_a_constant():
    x = np.zeros((5, len(quality.FEATURES)))
    assert quality.fit(x, np.ones(5)).score(x).min() > 0.9
    assert quality.fit(x, np.zeros(5)).score(x).max() < 0.3
    assert quality.fit(x[:0], np.ones(0)).score(x).min() > 0.9


def labelled(spark):
    """Made-up texts: plain sentences are good, shouting and repetition are bad."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(rng.randint(20, 80))]
        rows.append((i + 100, " ".join(words) + "." if i % 4 else ("!! ".join(words).upper() if i % 8 else words[0] + " " + "spam " * 50)))
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i, _ in rows] + [(None, 1, 0), (101, None, 0), (100, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    return rows, labels


def test_held_out_texts_are_told_apart(spark):
    rows, labels = labelled(spark)
    docs = with_clashing_columns(documents(spark, rows + odd_texts()), "features", "label", "labelled_id")
    model = quality.train(docs, labels.where("doc_id % 3 != 0"))
    scores = {r.doc_id: r.quality_score for r in quality.score_documents(docs, model).collect()}
    held_out = [i for i, _ in rows if i % 3 == 0]
    assert np.mean([(scores[i] >= quality.THRESHOLD) == (i % 4 > 0) for i in held_out]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())


def test_rejecting_keeps_columns_and_good_rows(spark):
    rows, labels = labelled(spark)
    docs = documents(spark, rows)
    kept = quality.reject_poor_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len([i for i, _ in rows if i % 4 and i not in ids]) <= 3 and len([i for i in ids if i % 4 == 0]) <= 3
    assert quality.reject_poor_documents(spark.createDataFrame([], SCHEMA), labels).count() == 0
