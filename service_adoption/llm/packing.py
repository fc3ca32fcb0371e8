"""Packing documents into training sequences along a space-filling curve.

Documents are tokenised, their hashed bag-of-token vectors are projected to three dimensions, and
the position along a Hilbert curve through that cube becomes the sort key, so documents that
follow each other are alike. Each range of the curve is one task, which cuts its stream of tokens
into full sequences. What is left at the end of a range is cut at powers of two, so no sequence
needs padding.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from service_adoption.llm.common import once_per_process, read_table, words

END_ID = 2
HASHED = 1024
DIMENSIONS = 3
DEPTH = 10
AT_ONCE = 256
LETTERS_THEN_MARKS = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]*)")


class WordEncoder:
    """Token ids of whole texts, encoding each different word only once.

    Exact for tokenizers that ignore case, drop white space, mark the end of a word in its last
    token and never join text across words. Letters and the punctuation after them are words of
    their own there, so both parts are looked up by themselves. When more than ``size`` words are
    known, the next call starts anew.
    """

    def __init__(self, path: str, size: int = 1_500_000):
        # Spark runs a process for each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.size, self.known = Tokenizer.from_file(path), size, {}
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        if not suffix or len(vocabulary) > 2 ** 16:
            raise ValueError(f"{path} has no word ends, or ids of more than 16 bits")
        self.ends_word = np.zeros(2 ** 16, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint16).tobytes() for e in encoded]

    def _learn(self, missing: set[bytes]) -> None:
        split, whole = {}, []
        for word in missing:
            found = LETTERS_THEN_MARKS.fullmatch(word.decode())
            if found and (found[1].isascii() or unicodedata.normalize("NFC", found[1]).lower().isalpha()):
                split[word] = found.groups()
            else:
                whole.append(word)
        parts = list({part for own in split.values() for part in own if part})
        # Long lines of single-word parts cost less than as many short texts.
        lines = b"".join(self._ids([" ".join(parts[i:i + 500]) for i in range(0, len(parts), 500)]))
        cuts = [0, *(2 * np.flatnonzero(self.ends_word[np.frombuffer(lines, np.uint16)]) + 2).tolist()]
        each = [lines[a:b] for a, b in zip(cuts, cuts[1:])]
        # Should the tokenizer see more words than there are parts, they are encoded one by one.
        ids = dict(zip(parts, each if len(each) == len(parts) else self._ids(parts))) | {"": b""}
        self.known.update((word, ids[letters] + ids[marks]) for word, (letters, marks) in split.items())
        self.known.update(zip(whole, self._ids([word.decode() for word in whole])))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [words(text) for text in texts]
        if len(self.known) > self.size:
            self.known = {}
        self._learn(set().union(*split).difference(self.known))
        return [np.frombuffer(b"".join([self.known[w] for w in own]), np.uint16) for own in split]


def hilbert_key(cells: np.ndarray, depth: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points (one row each, ``depth`` bits an axis)."""
    axes = [a.astype(np.int64) for a in cells.T]
    for level in range(depth - 1, 0, -1):
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(upper, below, swapped)
            axes[i] = axes[i] ^ swapped if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(depth - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(turn)
    for level in range(depth - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> level & 1
    return key


def curve_position(texts_ids: list[np.ndarray]) -> np.ndarray:
    """Hilbert key of each document's hashed token counts, projected to a few dimensions."""
    counts = np.stack([np.bincount(ids % HASHED, minlength=HASHED) for ids in texts_ids]).astype(float)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    projected = counts @ np.random.default_rng(0).standard_normal((HASHED, DIMENSIONS))
    cells = (np.tanh(projected) + 1) / 2 * 2 ** DEPTH
    return hilbert_key(np.minimum(cells.astype(np.int64), 2 ** DEPTH - 1), DEPTH)


def tokenise(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, curve position, and ids (16-bit, with the end id) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_process(WordEncoder, tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                ids = [np.append(x, np.uint16(end_id)) for x in encoder.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(curve_position(ids)), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "position", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, position long, ids binary")


def _fill(pieces: Iterable[tuple], lengths: Iterator[int]) -> Iterator[list[tuple]]:
    """Cuts (doc_id, start, doc_tokens, ids) into sequences of the given lengths; the last may stay open."""
    sequence, length = [], next(lengths)
    offset = 0
    for doc_id, start, doc_tokens, ids in pieces:
        while len(ids):
            part, ids = ids[:length - offset], ids[length - offset:]
            sequence.append((doc_id, start, doc_tokens, part, offset))
            start, offset = start + len(part), offset + len(part)
            if offset == length:
                yield sequence
                sequence, offset, length = [], 0, next(lengths, 1)
    if sequence:
        yield sequence


def _sequences(docs: Iterable[tuple], length: int) -> Iterator[list[tuple]]:
    """Full sequences, then the remaining tokens in sequences whose lengths are powers of two."""
    for sequence in _fill(docs, repeat(length)):
        used = sequence[-1][4] + len(sequence[-1][3])
        if used == length:
            yield sequence
        else:
            powers = [1 << k for k in range(used.bit_length() - 1, -1, -1) if used >> k & 1]
            yield from _fill((piece[:4] for piece in sequence), iter(powers))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = END_ID) -> DataFrame:
    """Sequences of at most ``length`` tokens, one row per piece of a document.

    Columns: doc_id, start and length (in the document's ids), doc_tokens, sequence_id, offset (in
    the sequence), ids (little-endian unsigned 32-bit). Every id of every row is in exactly one piece.
    A null or empty text is just its end id; rows that repeat a doc_id are packed each; an empty
    table gives no rows. Equal documents share a position, so doc_id also takes part in the
    ranges and no group of copies has to fit into one task. Reads only doc_id and text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        rows = ((doc, 0, len(ids) // 2, np.frombuffer(ids, np.uint16))
                for batch in batches for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for number, sequence in enumerate(_sequences(rows, length), first):
            doc_id, start, doc_tokens, ids, offset = zip(*sequence)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array(doc_tokens, pa.int64()), pa.array([number] * len(ids), pa.int64()), pa.array(offset, pa.int64()),
                 pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    # Range sorting samples its input first; without the checkpoint it would tokenise twice.
    tokens = tokenise(docs, tokenizer, end_id).checkpoint()
    return (tokens.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
            .select("doc_id", "ids")
            .mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum in place of each piece's ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
