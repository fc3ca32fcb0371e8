"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Every text is tokenised whole by both. Where tokens of both end at the same byte and both go on with a
token that starts with a space, the text is cut, so a document becomes a series of short windows of token
ids. The same words give the same windows again and again, so each different window is aligned only once.
Neither tokenizer joins a word with a single space after it, so where a text has no other spaces, its
words' tokens are remembered as well, and every word is a window.

How many documents link a pair of ids is counted over the whole corpus. Documents are handled in blocks:
a block counts its own pairs first, equal pairs of all blocks are added up, and each block gets back the
sums of the pairs that it holds. No task needs all pairs, and no pair needs all documents in one task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from service_adoption.llm.common import once_per_process, read_table
from service_adoption.llm.sentencepiece_codec import MARK, Pieces
from service_adoption.session import new_run_folder

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space that is more than a single space between words.
OTHER_SPACES = re.compile(r"^\s|\s\s|\s$|^$")
AT_ONCE = 128
#: Linked pairs of documents in one block, and windows that a process remembers.
BLOCK_LINKS, REMEMBERED = 2_000_000, 300_000
#: Marks ids of the second tokenizer in a window.
OF_B = np.int32(-2 ** 31)
BLOCK = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, "
         "sizes binary, links binary, times binary, pairs array<long>, documents array<long>")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _letters() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable ones stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(plain)))}


class ByteTokenizer:
    """The byte-level BPE of a tokenizers file; strings of special tokens inside a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special, letters = {t["content"] for t in content["added_tokens"]}, _letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        merged = [bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" "))) for m in content["model"]["merges"]]
        if [ranks[token] for token in merged] != sorted(ranks[token] for token in merged):
            raise ValueError(f"{path} doesn't number its tokens in the order of their merges")
        self.encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A SentencePiece model that puts a space in front of a text by itself."""

    def __init__(self, path: str):
        pieces = Pieces(path)
        self.bytes = pieces.bytes
        self.joins_words = any(MARK in piece.lstrip(MARK) for piece in pieces.pieces)
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Aligner:
    """Windows of whole texts, each different one aligned once. When many are known, the next batch starts anew."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = ByteTokenizer(byte_file), PieceTokenizer(piece_file)
        self.lengths = [np.array([len(t) for t in own.bytes]) for own in (self.a, self.b)]
        self.spaced = [np.array([t.startswith(b" ") for t in own.bytes]) for own in (self.a, self.b)]
        #: Ids as text, each with the comma or the sign that closes a group's ids behind it.
        self.written = [f"{i}{mark}" for own, close in ((self.a, "|"), (self.b, ";")) for mark in ("," + close) for i in range(len(own.bytes))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        #: The window of each word, or -1 where the tokens don't spell it.
        self.by_word: dict[str, int] = {}
        self.text: list[str] = []
        # Per window: its tokens of either kind and its groups, and where its links (a << 32 | b) start and end in ``links``.
        self.sizes = np.empty((3, 0), np.int64)
        self.links = np.empty(0, np.int64)
        self.ends = np.zeros(1, np.int64)

    def learn(self, keys: list[bytes]) -> None:
        """Aligns all new windows in one sweep: each covers the same bytes in both tokenizers, so they stay in step."""
        if not keys:
            return
        found = np.frombuffer(b"".join(keys), np.int32)
        of_b, ends = found < 0, np.cumsum([len(key) // 4 for key in keys])
        ids = [found[~of_b], found[of_b] & ~OF_B]
        last_b = np.cumsum(of_b)[ends - 1] - 1
        last = [ends - last_b - 2, last_b]
        a_end, b_end = (np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids))
        first = np.searchsorted(b_end, a_end - self.lengths[0][ids[0]], "right")
        overlapping = np.searchsorted(b_end, a_end) - first + 1
        pairs = np.repeat(ids[0].astype(np.int64), overlapping) << 32 | ids[1][_runs(first, overlapping)]
        shared = np.intersect1d(a_end, b_end, True)
        # Written out, the ids of A in a group come before those of B.
        cuts = [np.append(0, np.searchsorted(end, shared) + 1) for end in (a_end, b_end)]
        group = [np.searchsorted(shared, end) for end in (a_end, b_end)]
        closes = [shared[own] == end for own, end in zip(group, (a_end, b_end))]
        order = np.empty(len(a_end) + len(b_end), np.int64)
        order[np.arange(len(a_end)) + cuts[1][group[0]]] = ids[0] + closes[0] * len(self.a.bytes)
        order[np.arange(len(b_end)) + cuts[0][group[1] + 1]] = ids[1] + closes[1] * len(self.b.bytes) + 2 * len(self.a.bytes)
        written, at = [self.written[i] for i in order.tolist()], [0, *(last[0] + last[1] + 2).tolist()]
        self.text += ["".join(written[i:j]) for i, j in zip(at, at[1:])]
        groups_so_far = group[0][last[0]] + 1
        so_far = np.stack([last[0] + 1, last[1] + 1, groups_so_far])
        self.sizes = np.concatenate([self.sizes, np.diff(so_far, prepend=0)], 1)
        self.ends = np.concatenate([self.ends, len(self.links) + np.cumsum(overlapping)[last[0]]])
        self.links = np.concatenate([self.links, pairs])
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys))))

    def windows(self, text: str, a: list[int], b: list[int]) -> list[bytes]:
        """The text's windows in order, each as its ids of A and of B; none if the tokens don't spell the text."""
        whole = b" " + text.encode("utf-8", "replace")
        # The byte-level tokenizer can spell anything.
        if not text or b"".join([self.b.bytes[i] for i in b]) != whole:
            return []
        ids = [np.array(own, np.int32) for own in (a, b)]
        ends = [np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids)]
        # Byte positions before a token that starts with a space, for each tokenizer; the text's end is one as well.
        before = [np.append(end[:-1][spaced[own[1:]]], len(whole)) for end, spaced, own in zip(ends, self.spaced, ids)]
        shared = np.intersect1d(*before, True)
        (i, j), (k, m) = ((cuts, cuts[1:]) for cuts in ([0, *((np.searchsorted(end, shared) + 1) * 4).tolist()] for end in ends))
        a_ids, b_ids = ids[0].tobytes(), (ids[1] | OF_B).tobytes()
        return [a_ids[w:x] + b_ids[y:z] for w, x, y, z in zip(i, j, k, m)]

    def learn_words(self, words: list[str]) -> None:
        """Windows of words that follow a single space, which are tokenised in long lines."""
        found = dict(chain(*(self._line(words[at:at + 1000]) for at in range(0, len(words), 1000))))
        self.learn(list(set(found.values()).difference(self.known, [None])))
        self.by_word.update((word, -1 if window is None else self.known[window]) for word, window in found.items())

    def _line(self, words: list[str]) -> list[tuple[str, bytes | None]]:
        line = " ".join(words)
        windows = self.windows(line, *self.a.encode([line]), *self.b.encode([line]))
        if len(windows) == len(words):
            return list(zip(words, windows))
        # One of them can't be spelt, which shall not concern the others.
        return [(line, None)] if len(words) == 1 else self._line(words[::2]) + self._line(words[1::2])

    def numbers(self, texts: list[str]) -> list[list[int]]:
        """The numbers of each text's windows in order."""
        words = [None if self.b.joins_words or OTHER_SPACES.search(text) else text.split(" ") for text in texts]
        self.learn_words(list(set().union(*filter(None, words)).difference(self.by_word)))
        out = [[self.by_word[word] for word in own] if own else [-1] for own in words]
        rest = [i for i, own in enumerate(out) if -1 in own]
        whole = [texts[i] for i in rest]
        windows = [self.windows(*own) for own in zip(whole, self.a.encode(whole), self.b.encode(whole))]
        self.learn(list(set().union(*windows).difference(self.known)))
        for i, own in zip(rest, windows):
            out[i] = [self.known[window] for window in own]
        return out

    def documents(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """Per text: tokens of either kind, groups, their digest, and its linked pairs with how often each occurs."""
        if len(self.known) > REMEMBERED:
            self.forget()
        for numbers in self.numbers([text or "" for text in texts]):
            if numbers:
                at = np.array(numbers)
                pairs, times = np.unique(self.links[_runs(self.ends[at], self.ends[at + 1] - self.ends[at])], return_counts=True)
                digest = sha256("".join([self.text[n] for n in numbers])[:-1].encode()).hexdigest()
                yield *self.sizes[:, at].sum(1).tolist(), digest, pairs, times
            else:
                yield 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)


def _block(number: int, rows: list[tuple]) -> pa.RecordBatch:
    doc_id, n_a, n_b, n_groups, digests, pairs, times = zip(*rows)
    every = np.concatenate(pairs)
    # A document holds a pair once, so a pair's occurrences here are the documents that link it.
    unique, links, documents = np.unique(every, return_inverse=True, return_counts=True)
    arrays = [x.astype(np.int32).tobytes() for x in (np.array([len(p) for p in pairs]), links, np.concatenate(times))]
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), *(pa.array([list(x)], pa.list_(pa.int64())) for x in (doc_id, n_a, n_b, n_groups)),
         pa.array([list(digests)], pa.list_(pa.string())), *(pa.array([x], pa.binary()) for x in arrays),
         pa.array([unique], pa.list_(pa.int64())), pa.array([documents], pa.list_(pa.int64()))], _names(BLOCK))


def _answer(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """A block's documents with their figures; ``counts`` has the corpus's figures for the block's pairs."""
    if not len(blocks):
        return pa.table({name: pa.array([], pa.string() if name.endswith("sha256") else pa.int64()) for name in _names(RESULT)})
    row = {name: blocks[name][0].values if pa.types.is_list(blocks[name].type) else np.frombuffer(blocks[name][0].as_py(), np.int32)
           for name in _names(BLOCK)[1:10]}
    documents, best = np.zeros((2, len(row["pairs"])), np.int64)
    at = np.searchsorted(row["pairs"].to_numpy(), counts["pair"].to_numpy())
    documents[at], best[at] = counts["documents"].to_numpy(), counts["best"].to_numpy()
    ends = np.cumsum(row["sizes"])
    sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], ends])])
            for x in (row["times"].astype(np.int64), row["times"] * best[row["links"]], row["times"] * documents[row["links"]])]
    return pa.table([*(row[name] for name in _names(RESULT)[:4]), *map(pa.array, sums), row["groups_sha256"]], names=_names(RESULT))


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and of a SentencePiece model (B) align in each text.

    Returns, per row of ``docs`` (doc_id, text): the numbers of tokens, of groups (between byte positions where
    tokens of both end) and of links (pairs of overlapping tokens); ``n_best``, the links to a partner that
    no other of the same A token exceeds in documents; ``count_sum``, the documents over all links; and a digest
    of the groups. Both tokenizers see the text after a space. Null and empty texts, and those that either tokenizer can't
    spell, have no tokens. Rows that repeat a doc_id, or have none, are documents of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = once_per_process(Aligner, byte_file, piece_file)
        number, rows, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                rows += [(doc, *found) for doc, found in zip(part.column(0).to_pylist(), aligner.documents(part.column(1).to_pylist()))]
                held += sum(len(row[-1]) for row in rows[-part.num_rows:])
                if held > BLOCK_LINKS:
                    yield _block(number, rows)
                    number, rows, held = number + 1, [], 0
        if rows:
            yield _block(number, rows)

    spark = docs.sparkSession
    folder = new_run_folder(spark, "alignment")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK).write.parquet(folder)
    held = spark.read.parquet(folder).select("block", F.explode(F.arrays_zip("pairs", "documents")).alias("p")).select("block", F.col("p.pairs").alias("pair"), "p.documents")
    counts = held.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best"))
    answers = held.select("block", "pair").join(counts, "pair")
    return (spark.read.parquet(folder).drop("documents").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_answer, RESULT))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's alignment between the byte-level and the SentencePiece vocabulary in the folder TOKENIZER_DIR."""
    files = os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                           os.path.join(files, "piece_bpe_32k.model"))
