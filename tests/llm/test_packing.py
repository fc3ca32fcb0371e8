import numpy as np
import pytest
from tokenizers import Tokenizer

from service_adoption.llm import packing
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns

TRICKY = ["don't stop, she'll've 3.14 10,000 ok?!", "ﬁne étude no-break space", "A<|endoftext|>b <|startoftext|>",
          "İstanbul ΣΑΣ ǅ", "a\x1cb\x85c", "x̸ ≠", "mixed123abc,,def", "m² ½ x₂y ⅷ", "\u0958\u0958 \u1100\u1161\u11a8 é́", "�‍👩‍👩‍👧"]


def test_word_by_word_ids_equal_the_tokenizer_on_whole_texts():
    texts = [t or "" for _, t in odd_texts()] + TRICKY + [" ".join(TRICKY)]
    encoder = packing.WordEncoder(packing.default_tokenizer(), size=5)
    whole = Tokenizer.from_file(packing.default_tokenizer())
    expected = [whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected
    for text, ids in zip(texts, expected):
        assert encoder.encode([text])[0].tolist() == ids, text


def test_hilbert_curve_visits_neighbours():
    for axes, depth in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(2 ** depth)] * axes), -1).reshape(-1, axes)
        keys = packing.hilbert_key(cells, depth)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("length", [8, 4096])
def test_pieces_rebuild_every_document(spark, length):
    rows = [r for r in odd_texts() if r[0] != 9] + [(i, "some shared words and number %d" % i) for i in range(50, 90)]
    docs = with_clashing_columns(documents(spark, rows), "ids", "position", "offset")
    pieces = packing.pack_documents(docs, packing.default_tokenizer(), length).collect()
    whole = Tokenizer.from_file(packing.default_tokenizer())
    for doc_id, text in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [x for p in own for x in np.frombuffer(p.ids, "<u4")] == ids
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for number in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        size = sum(p.length for p in own)
        assert size == length or size < length and size.bit_count() == 1


def test_repeated_rows_and_no_rows(spark):
    pieces = packing.pack_documents(documents(spark, [(9, "one"), (9, "one")]), packing.default_tokenizer()).collect()
    assert [(p.doc_id, p.length) for p in pieces].count((9, 2)) == 2
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), packing.default_tokenizer()).count() == 0
