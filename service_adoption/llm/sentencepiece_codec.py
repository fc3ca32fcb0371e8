"""SentencePiece encoding and decoding with the tokenizers library as the engine.

The model file is read as the protobuf message it is: pieces with scores and kinds, the model type,
and the normaliser's settings. From these the same tokenizer is rebuilt: white space becomes the
marker character, with one more in front of the text; unigram models keep their scores, byte-pair
models get their merges in score order; characters outside the vocabulary fall back to bytes.

Pieces hold the marker only at their start, so a text's pieces are those of its marker-led segments,
and each different segment is encoded once. Every one is also encoded by the original library; a
text with any difference is reported in the column ``parity``.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from service_adoption.llm.common import once_per_process, read_table

MARK = "▁"
#: Numbers of the model file's format: kinds of pieces, and the type of a unigram model.
UNKNOWN, CONTROL, BYTE, UNIGRAM = 2, 3, 6, 1
AT_ONCE = 128


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, message[at:at + size]
            at += size


class Pieces:
    """A SentencePiece model file's vocabulary and settings, which is all that decoding needs."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            message = list(_fields(file.read()))
        pieces = [dict(_fields(value)) for field, value in message if field == 1]
        self.trainer = dict(_fields(b"".join(value for field, value in message if field == 2)))
        self.settings = dict(_fields(b"".join(value for field, value in message if field == 3)))
        self.pieces = [p[1].decode() for p in pieces]
        self.scores = [struct.unpack("<f", p.get(2, bytes(4)))[0] for p in pieces]
        self.kinds = [p.get(3, 1) for p in pieces]
        self.prefix = bool(self.settings.get(3, 1))
        self.bytes = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else p.replace(MARK, " ").encode()
                      for p, kind in zip(self.pieces, self.kinds)]

    def decode(self, ids: list[int]) -> str:
        text = b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


class PieceModel(Pieces):
    """The tokenizer rebuilt from a model file. At most about ``size`` segments are remembered."""

    def __init__(self, path: str, size: int = 400_000):
        super().__init__(path)
        unknown, fallback = self.kinds.index(UNKNOWN), BYTE in self.kinds
        if self.trainer.get(3, UNIGRAM) == UNIGRAM:
            model = models.Unigram(list(zip(self.pieces, self.scores)), unknown, fallback)
        else:
            model = models.BPE({p: i for i, p in enumerate(self.pieces)}, self._merges(), byte_fallback=fallback,
                               unk_token=self.pieces[unknown], fuse_unk=True)
        steps = [normalizers.Precompiled(self.settings[2])] if self.settings.get(2) else []
        if self.settings.get(4, 1):
            steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Strip()]
        self.normaliser = normalizers.Sequence(steps) if steps else None
        self.tokenizer = Tokenizer(model)
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.original = sentencepiece.SentencePieceProcessor(model_file=path)
        self.segments = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+" if not any(MARK in p.lstrip(MARK) for p in self.pieces)
                                   else r"(?s).+")
        self.size, self.known, self.differing = size, {}, set()

    def _merges(self) -> list[tuple[str, str]]:
        """Every pair of pieces that makes a piece, the best-scored result first."""
        ids = {p: i for i, p in enumerate(self.pieces) if self.kinds[i] not in (UNKNOWN, CONTROL, BYTE)}
        pairs = [(-self.scores[i], ids[p[:cut]], ids[p[cut:]]) for p, i in ids.items() for cut in range(1, len(p))
                 if p[:cut] in ids and p[cut:] in ids]
        return [(self.pieces[a], self.pieces[b]) for _, a, b in sorted(pairs)]

    def _learn(self, missing: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)]
        # The original library puts the marker in front by itself, but not in front of nothing.
        expected = self.original.encode([s[self.prefix:].replace(MARK, " ") for s in missing], num_threads=1)
        if ids != expected:
            self.differing.update(s for s, a, b in zip(missing, ids, expected)
                                  if a != b and a != (b or [self.original.piece_to_id(s)]))
        self.known.update(zip(missing, [array("i", a).tobytes() for a in ids]))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """Each text's ids, and whether the original library agrees on all of its segments."""
        split = []
        for text in texts:
            text = self.normaliser.normalize_str(text) if self.normaliser else text
            split.append(self.segments.findall((MARK if self.prefix and text else "") + text.replace(" ", MARK)))
        if len(self.known) > self.size:
            self.known, self.differing = {}, set()
        self._learn(list(set().union(*split).difference(self.known)))
        return [(np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32),
                 not self.differing or self.differing.isdisjoint(own)) for own in split]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, piece_ids, parity and round_trip (the ids decode to the text) for every row.

    Null texts are empty and have no pieces; repeated rows are encoded each, and no rows give no rows. The ids are
    decoded where they were made, so no text leaves the process again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = once_per_process(PieceModel, model)
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                texts = part.column(1).to_pylist()
                ids, parity = zip(*pieces.encode(texts))
                back = [pieces.decode(own.tolist()) == text for own, text in zip(ids, texts)]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(parity), pa.array(back)],
                    ["doc_id", "piece_ids", "parity", "round_trip"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id long, piece_ids array<int>, parity boolean, round_trip boolean"))


def decode_pieces(piece_ids: Column, model: str) -> Column:
    """The text of an array of piece ids; bytes that are no UTF-8 become replacement characters."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = once_per_process(Pieces, model)
        for batch in batches:
            yield pd.Series([pieces.decode(ids.tolist()) for ids in batch], dtype=object)

    return decode(piece_ids)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (encode_documents(read_table(spark, folder, "documents"), model)
            .select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "parity", "round_trip"))
