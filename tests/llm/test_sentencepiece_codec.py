import os

import sentencepiece

from service_adoption.llm import sentencepiece_codec as codec
from pyspark.sql import functions as F
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TRICKY = ["  two  spaces   three ", "tabs\tand\nlines\n\n", "<s> </s> <unk> <0x41>", "emoji 😀👩‍👩‍👧 and \x00 control", "ﬁ Å Å",
          "aaaaaaaaaaaaaaaaaaaaaaaaaaa", "1234567890", "word,word;word", " "]


def test_ids_equal_the_original_library(spark):
    original = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = odd_texts() + [(100 + i, t) for i, t in enumerate(TRICKY)]
    docs = with_clashing_columns(documents(spark, rows), "piece_ids", "parity")
    encoded = codec.encode_documents(docs, MODEL)
    texts = [(r.doc_id, tuple(r.piece_ids), r.parity) for r in encoded.collect()]
    assert sorted(texts) == sorted((i, tuple(original.encode(t or "")), True) for i, t in rows)


def test_decoding_returns_the_text(spark):
    rows = odd_texts() + [(100 + i, t) for i, t in enumerate(TRICKY)]
    encoded = codec.encode_documents(documents(spark, rows), MODEL)
    back = encoded.select("doc_id", codec.decode_pieces(F.col("piece_ids"), MODEL).alias("back"), "round_trip").collect()
    assert sorted((r.doc_id, r.back) for r in back) == sorted((i, t or "") for i, t in rows)
    assert all(r.round_trip for r in back)


def test_tokenizer_decodes_like_the_piece_table():
    model = codec.PieceModel(MODEL)
    ids = model.encode(["naïve 😀 text"])[0][0].tolist()
    assert model.tokenizer.decode(ids).strip() == model.decode(ids) == "naïve 😀 text"


def test_no_rows(spark):
    assert codec.encode_documents(spark.createDataFrame([], SCHEMA), MODEL).count() == 0
