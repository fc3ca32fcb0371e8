"""Bigram language model as a weighted backoff automaton, trained and applied without a central model.

The automaton's states are the words seen in training, plus a root. A state has an arc for every
word that followed it, and a failure arc to the root, which has an arc for every word. Weights come
from Dirichlet smoothing: with c the training counts and p(w) the root's probability, word w after
state h has (c(h w) + mass * p(w)) / (c(h) + mass), which needs no list of a state's other arcs.

The automaton grows with the corpus, so no task holds it all. Documents are dealt into blocks of
bounded text. Each block sends every word and word pair it holds, once, with its own training
count; equal ones meet in one range of hash values and are added up; and each block gets back the
sums that differ from its own counts. That is exactly the part of the automaton its texts can visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from service_adoption.llm.common import read_table, words

END = b" "
BLOCK_BYTES = 8_000_000
CHAIN = np.uint64(0x9E3779B97F4A7C15)
NO_ARC = 1.0
MASS = 500.0
UNSEEN = 0.03
REQUESTS = "bucket long, block long, pairs boolean, keys binary, counts binary"
ANSWERS = "block long, pairs boolean, keys binary, counts binary, new_words long"
SCORES = "doc_id long, training boolean, n_tokens long, n_known long, count_logs double, score double, new_words long"


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' lowest bytes first, then the higher ones, which the shuffle's codec then shrinks."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _unpack(planes: bytes) -> np.ndarray:
    return np.cumsum(_numbers(planes), dtype=np.uint64)


def _table(rows: list[tuple], like: str) -> pa.Table:
    names, kinds = zip(*(column.split() for column in like.split(", ")))
    kind = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "double": pa.float64()}
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(c, kind[k]) for c, k in zip(columns, kinds)], names=names)


class Block:
    """The different words and word pairs of some texts, with their counts in training texts.

    All texts form one stream in which an end follows each, and another one stands before the first,
    so a text's first word always follows an end.
    """

    def __init__(self, docs: pa.Table):
        digest, end = xxhash.xxh64_intdigest, np.array([xxhash.xxh64_intdigest(END)], np.uint64)
        stream, lengths = [end], []
        for text in docs["text"]:
            found = words(text.as_py())
            stream += [np.fromiter(map(digest, found), np.uint64, len(found)), end]
            lengths.append(len(found) + 1)
        tokens = np.concatenate(stream)
        trained = np.repeat(docs["training"].to_numpy().astype(float), lengths)
        self.lengths = lengths
        self.words, self.word_at = np.unique(tokens[1:], return_inverse=True)
        self.state_at = np.concatenate([self.word_at[-1:], self.word_at[:-1]])
        self.pairs, self.first, self.pair_at = np.unique(tokens[:-1] * CHAIN + tokens[1:], return_index=True, return_inverse=True)
        self.word_counts = np.bincount(self.word_at, trained).astype(np.int64)
        self.pair_counts = np.bincount(self.pair_at, trained).astype(np.int64)

    def requests(self, block: int, buckets: int) -> list[tuple]:
        """All keys with this block's counts, cut into equal ranges of hash values."""
        rows, edges = [], np.arange(buckets, dtype=np.uint64) * np.uint64((2 ** 64 - 1) // buckets)
        for pairs, keys, counts in ((False, self.words, self.word_counts), (True, self.pairs, self.pair_counts)):
            cuts = np.append(np.searchsorted(keys, edges), len(keys))
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                at = slice(cuts[b], cuts[b + 1])
                rows.append((b, block, pairs, _pack(keys[at]), _planes(counts[at])))
        return rows

    def learn(self, answers: pa.Table) -> None:
        """Replaces counts by the corpus's where they differ."""
        for row in answers.to_pylist():
            keys, counts = (self.pairs, self.pair_counts) if row["pairs"] else (self.words, self.word_counts)
            counts[np.searchsorted(keys, _unpack(row["keys"]))] = _numbers(row["counts"])

    def scores(self, total: int, mass: float, unseen: float) -> Iterator[tuple]:
        """Per text: tokens, known tokens, sum of log10(count + 0.5), log10 of the text's probability."""
        chance = np.where(self.word_counts > 0, (1 - unseen) * self.word_counts / max(total, 1), unseen)
        lower, after = chance[self.word_at[self.first]], self.word_counts[self.state_at[self.first]]
        arcs = np.log10((self.pair_counts + mass * lower) / (after + mass))
        arcs = np.where(self.pair_counts > 0, arcs, NO_ARC)
        root, failure = np.log10(chance), np.log10(mass / (self.word_counts + mass))
        known, logs = self.word_counts > 0, np.log10(self.word_counts + 0.5)
        at = 0
        for length in self.lengths:
            own, pairs = self.word_at[at:at + length], self.pair_at[at:at + length]
            score = traverse(float(failure[self.state_at[at]]), arcs[pairs].tolist(), root[own].tolist(), failure[own].tolist())
            yield length, int(known[own].sum()), float(logs[own].sum()), score
            at += length


def traverse(leave: float, arcs: list[float], root: list[float], failure: list[float]) -> float:
    """One pass from left to right over a text's words, given each word's possible arcs.

    ``leave`` is the weight of the current state's failure arc. Each word takes the state's own arc,
    or else the failure arc and the root's arc, and becomes the next state.
    """
    score = 0.0
    for arc, low, next_leave in zip(arcs, root, failure):
        score += arc if arc != NO_ARC else leave + low
        leave = next_leave
    return score


def _add_up(requests: pa.Table) -> pa.Table:
    """Corpus counts of one hash range, for each block where they differ from its own.

    ``new_words`` counts each different training word once, in the first block that has it.
    """
    rows = []
    for pairs in (False, True):
        part = requests.filter(pc.equal(requests["pairs"], pairs))
        if not len(part):
            continue
        keys = [_unpack(k) for k in part["keys"].to_pylist()]
        own = [_numbers(c) for c in part["counts"].to_pylist()]
        unique, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.bincount(at, np.concatenate(own), len(unique)).astype(np.uint64)
        ends = np.cumsum([len(k) for k in keys])
        new = np.bincount(np.searchsorted(ends, first[totals > 0], side="right"), minlength=len(keys))
        for block, k, c, end, n in zip(part["block"].to_pylist(), keys, own, ends, new):
            total = totals[at[end - len(k):end]]
            other = total != c
            rows.append((block, pairs, _pack(k[other]), _planes(total[other]), 0 if pairs else int(n)))
    return _table(rows, ANSWERS)


def score_texts(docs: DataFrame, training: Column, mass: float = MASS, unseen: float = UNSEEN) -> DataFrame:
    """Every text's probability under a model of the rows where ``training`` holds.

    Returns doc_id, training, n_tokens, n_known, train_tokens, base_score (each word's smoothed
    frequency alone) and score, both log10. A text's end counts as a token. Null texts are empty and
    consist of their end; a null ``training`` is false; repeated rows are scored, and counted, each.
    ``mass`` is the weight of the root against a state's own counts, ``unseen`` the share kept for
    words outside the training texts.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    size, total = rows.mapInArrow(_size, "bytes long, tokens long").agg(F.sum("bytes"), F.sum("tokens")).first()
    blocks = (size or 0) // BLOCK_BYTES + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    def request(key: tuple, texts: pa.Table) -> pa.Table:
        return _table(Block(texts).requests(key[0].as_py(), blocks), REQUESTS)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts)
        block.learn(answers)
        new = [sum(answers["new_words"].to_pylist())] + [0] * (len(texts) - 1)
        found = zip(texts["doc_id"].to_pylist(), texts["training"].to_pylist(), block.scores(total or 0, mass, unseen), new)
        return _table([(doc, trained, *values, n) for doc, trained, values, n in found], SCORES)

    answers = (dealt.groupBy("block").applyInArrow(request, REQUESTS)
               .groupBy("bucket").applyInArrow(_add_up, ANSWERS))
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES).checkpoint()
    different = scored.agg(F.sum("new_words")).first()[0] or 0
    share = math.log10((total or 0) + 0.5 * (different + 1))
    return scored.select("doc_id", "training", "n_tokens", "n_known", F.lit(total or 0).cast("long").alias("train_tokens"),
                         (F.col("count_logs") - F.col("n_tokens") * share).alias("base_score"), "score")


def _size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """UTF-8 bytes of all texts, and tokens of the training texts."""
    for batch in batches:
        texts, trained = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        tokens = sum(len(words(text)) + 1 for text, t in zip(texts, trained) if t)
        yield pa.RecordBatch.from_arrays([pa.array([batch.column(1).nbytes]), pa.array([tokens])], ["bytes", "tokens"])


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a model of four fifths of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return (score_texts(read_table(spark, folder, "documents"), ~held_out)
            .select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
