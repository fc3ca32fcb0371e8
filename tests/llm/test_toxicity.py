import math
import random

import numpy as np
import pytest

from service_adoption.llm import toxicity
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns


def labelled(spark):
    """Made-up texts of many sentences; in toxic ones a single sentence holds a form of the invented stem 'grobnak'."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9)))
    rows, at_fault = [], {}
    for i in range(600):
        sentences = [" ".join(word() for _ in range(rng.randint(3, 9))).capitalize() for _ in range(rng.randint(1, 30))]
        if i % 4 == 0:
            at = rng.randrange(len(sentences))
            sentences[at] += " Grobnak" + word()
            at_fault[i + 100] = sum(len(s) + 2 for s in sentences[:at]), len(sentences[at])
        rows.append((i + 100, ". ".join(sentences) + "."))
    labels = spark.createDataFrame([(i, 1, int(i in at_fault)) for i, _ in rows] + [(None, 1, 1), (101, 1, None), (102, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    return rows, labels, at_fault


def test_held_out_documents_and_their_sentences_are_found(spark):
    rows, labels, at_fault = labelled(spark)
    docs = with_clashing_columns(documents(spark, rows + odd_texts()), "label", "toxicity", "n")
    model = toxicity.train(docs, labels.where("doc_id % 3 != 0"))
    scored = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    held_out = [i for i, _ in rows if i % 3 == 0]
    assert np.mean([(scored[i].toxicity >= toxicity.THRESHOLD) == (i in at_fault) for i in held_out]) > 0.97
    for i in held_out:
        if i in at_fault and scored[i].toxic_sentences:
            (start, length, score), = scored[i].toxic_sentences
            # All sentences but the first follow a full stop and a blank.
            assert abs(start + 1 - at_fault[i][0]) <= 1 and abs(length - 1 - at_fault[i][1]) <= 1 and score > 0.3
    assert all(0 <= r.toxicity <= 1 for r in scored.values())
    assert [scored[i].toxicity for i in (2, 3, 4)] == pytest.approx([model.leak] * 3) and not scored[2].toxic_sentences


def test_score_is_the_noisy_or_of_sentence_scores():
    model = toxicity.SentenceModel({"bad": 3.0, "ba-": 1.0, "worse": 5.0, "wor-": -1.0}, start=-4.0, leak=0.1)
    logistic = lambda z: 1 / (1 + math.exp(-z))
    # "bad" also has no beginning but "ba-", which is too short to be one.
    chances = [logistic(-4 + 3), logistic(-4 + 5 - 1), logistic(-4 + 3 + 5 - 1)]
    text = "All fine here. BAD! Worse, é worse\nnothing? bad 7 worse"
    score, found = model.score(text, locate=0.4)
    assert score == pytest.approx(1 - 0.9 * math.prod(1 - c for c in chances))
    assert [text[start:start + length] for start, length, _ in found] == [" Worse, é worse", " bad 7 worse"]
    assert [s for *_, s in found] == pytest.approx(chances[1:])


def test_one_class_no_labels_and_no_documents(spark):
    docs = documents(spark, odd_texts())
    labels = spark.createDataFrame([(1, 0), (3, 0)], "doc_id long, toxic int")
    assert toxicity.train(docs, labels).score("anything")[0] < toxicity.THRESHOLD
    assert toxicity.train(docs, labels.limit(0)).score("anything")[0] < toxicity.THRESHOLD
    assert toxicity.score_documents(spark.createDataFrame([], SCHEMA), toxicity.SentenceModel()).count() == 0
