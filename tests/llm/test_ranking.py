import math
import random
import re
from collections import Counter

import pytest

from service_adoption.llm import ranking
from tests.llm.rows import SENTENCE, documents, odd_texts, with_clashing_columns

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    counted = [(i, Counter(split(text))) for i, text in docs]
    n_docs = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counted:
            m = 75 + 25 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in split(text) if t in c)
            scored.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"TREE_ENTRIES": 900, "LEAF": 2, "ITEMS_AT_ONCE": 300, "COLUMNS": 7}])
def test_equals_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranking, name, value)
    rng = random.Random(2)
    words = [f"w{int(rng.expovariate(0.05))}" for _ in range(400)] + ["Éclair", "ÉCLAIR", "naïve", "Zürich2"]
    texts = [(100 + i, " ".join(rng.choices(words, k=rng.choice([3, 20, 80, 300])))) for i in range(300)]
    texts += [(500 + i, texts[i % 3][1]) for i in range(60)] + odd_texts()
    items = [(i, "-".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(25)]
    items += [(30, SENTENCE.upper()), (31, None), (32, ""), (33, "nowhere"), (34, "word word"), (35, texts[0][1])]
    docs = with_clashing_columns(documents(spark, texts), "item", "rank", "score").repartition(3)
    got = ranking.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == brute_force(texts, items, 20)


def test_no_documents_or_no_items(spark):
    docs, items = documents(spark, odd_texts()), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0
    twice = ranking.rank_documents(docs.where("doc_id = 9"), items)
    assert [(r.rank, r.doc_id) for r in twice.orderBy("rank").collect()] == [(1, 9), (2, 9)]
