"""Ranked lexical search: every item's best-scoring documents, found in frequent-pattern trees.

Only terms that some item asks for matter, so each document shrinks to the counts of those. With its
terms ordered from frequent to rare, documents that begin alike share a path of a tree. Every node
knows the highest count of each term and the smallest length factor below it, and from these an
upper bound for any document there. Per item the tree is searched depth first, best bound first, and
a branch is left out only when its bound is below the scores already found.

A document's score for an item sums, over the item's terms (repeats included),
``w * ((1000000000 * tf) div (1000 * tf + 12 * m))``: ``w`` grows with the term's rarity, ``tf`` counts it
in the document, and the length factor ``m`` is 100 for a document of average length.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from service_adoption.llm.common import read_table

#: Letters and digits stay, A-Z become lower case, other ASCII separates terms.
PLAIN = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
#: Characters of the items searched for in one pass over the documents.
ITEMS_AT_ONCE = 8_000_000
#: Counts kept in one tree, and documents below a node that isn't split further.
TREE_ENTRIES, LEAF = 2_000_000, 48
#: Terms have a highest count of their own in each node; beyond so many, rare ones share one.
COLUMNS = 4096
BLOCKS = "docs binary, lengths binary, sizes binary, terms binary, counts binary, df binary"


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()


def restricted_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per block of documents: ids, numbers of terms, and the counts of terms in ``vocabulary``.

    ``df`` holds, for each term of the vocabulary, in how many of the block's documents it occurs.
    """
    size = len(vocabulary)

    def block(parts: list[tuple]) -> pa.RecordBatch:
        docs, lengths, sizes, ranks, counts = (np.concatenate(x) for x in zip(*parts))
        df = np.bincount(ranks, minlength=size).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in (docs, lengths, sizes, ranks, counts, df)],
                                          [column.split()[0] for column in BLOCKS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [terms(text) for text in part.column(1).to_pylist()]
                lengths = np.array([len(own) for own in found], np.int64)
                numbers = np.array([vocabulary.get(t, -1) for own in found for t in own], np.int64)
                known = numbers >= 0
                keys, counts = np.unique((np.repeat(np.arange(len(found)), lengths) * size + numbers)[known], return_counts=True)
                parts.append((part.column(0).to_numpy(), lengths, np.bincount(keys // size, minlength=len(found)),
                              (keys % size).astype(np.int32), counts.astype(np.int32)))
                held += len(keys) + len(found)
                if held > TREE_ENTRIES:
                    yield block(parts)
                    parts, held = [], 0
        if parts:
            yield block(parts)

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCKS)


def impact(weights: np.ndarray, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What terms add to a document's score; it never falls with more ``tf`` or less ``m``."""
    return weights * (1_000_000_000 * tf // np.maximum(1000 * tf + 12 * m, 1))


@dataclass
class Corpus:
    """Figures over all documents: those with a term, their terms in total, and the weight of each term."""

    documents: int
    total: int
    weights: np.ndarray

    def length_factor(self, lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * self.documents // max(self.total, 1)


class PatternTree:
    """The documents of a block as paths of terms, from the most frequent to the rarest.

    ``rank`` numbers the terms by falling frequency. Documents are sorted by their paths, so a node is
    a range of documents. Below the root they are first told apart by length, to the nearest power of
    two, which keeps the bounds tight. Documents with equal counts and length are one entry, of
    which only the ``k`` smallest ids can ever be among an item's ``k`` best.
    """

    def __init__(self, row: dict, corpus: Corpus, rank: np.ndarray, k: int):
        docs, lengths, sizes = (np.frombuffer(row[c], np.int64) for c in ("docs", "lengths", "sizes"))
        ranks, counts = rank[np.frombuffer(row["terms"], np.int32)], np.frombuffer(row["counts"], np.int32)
        order = np.lexsort((ranks, np.repeat(np.arange(len(docs)), sizes)))
        ranks, counts = ranks[order], counts[order]
        ends = np.cumsum(sizes)
        m, path, tf = corpus.length_factor(lengths), ranks.astype(">u4"), counts.astype(">u4")
        entries: dict[tuple, list[int]] = {}
        for i in np.flatnonzero(sizes).tolist():
            at = slice(ends[i] - sizes[i], ends[i])
            entries.setdefault((int(lengths[i]).bit_length(), path[at].tobytes(), int(m[i]), tf[at].tobytes()), []).append(int(docs[i]))
        keys = sorted(entries)
        self.ids = [sorted(entries[key])[:k] for key in keys]
        self.m = np.array([key[2] for key in keys], np.int64)
        self.ranks = np.frombuffer(b"".join(key[1] for key in keys), ">u4").astype(np.int64)
        self.tf = np.frombuffer(b"".join(key[3] for key in keys), ">u4").astype(np.int64)
        self.sizes = np.array([len(key[1]) // 4 for key in keys], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.impacts = impact(corpus.weights[self.ranks], self.tf, np.repeat(self.m, self.sizes))
        self.weights, self.width = corpus.weights, min(COLUMNS, len(corpus.weights))
        self._grow(np.array([key[0] for key in keys], np.int64))

    def _grow(self, band: np.ndarray) -> None:
        """Splits the root, then each node with many documents by their next term."""
        self.ranges, self.children = [(0, len(self.ids))], [[]]
        open_nodes = [(0, -1)]
        while open_nodes:
            node, depth = open_nodes.pop()
            low, high = self.ranges[node]
            while high - low > LEAF:
                at = self.starts[low:high] + depth
                step = (np.where(depth < self.sizes[low:high], self.ranks[np.minimum(at, len(self.ranks) - 1)], -1)
                        if depth >= 0 else band[low:high])
                cuts = [low, *(np.flatnonzero(np.diff(step)) + low + 1).tolist(), high]
                depth += 1
                if len(cuts) > 2:
                    for a, b in self._gathered(cuts):
                        self.children[node].append(len(self.ranges))
                        open_nodes.append((len(self.ranges), depth))
                        self.ranges.append((a, b))
                        self.children.append([])
                    break
                if depth > self.sizes[low:high].max():
                    break
        self.most = np.zeros((len(self.ranges), self.width), np.int32)
        self.least = np.zeros(len(self.ranges), np.int64)
        for node in range(len(self.ranges) - 1, -1, -1):
            low, high = self.ranges[node]
            if self.children[node]:
                self.most[node] = self.most[self.children[node]].max(0)
            else:
                own = slice(self.starts[low], self.starts[high])
                np.maximum.at(self.most[node], self.ranks[own] % self.width, self.tf[own])
            self.least[node] = self.m[low:high].min(initial=0 if low == high else np.iinfo(np.int64).max)

    @staticmethod
    def _gathered(cuts: list[int]) -> Iterator[tuple[int, int]]:
        """Neighbouring small branches share a node, so that no node is there for a few documents."""
        start = cuts[0]
        for a, b in zip(cuts[1:], [*cuts[2:], None]):
            if b is None or b - start > LEAF:
                yield start, a
                start = a

    def best(self, asked: np.ndarray, repeats: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(score, -doc_id) of the ``k`` best documents for the terms ``asked``, in no order."""
        wanted = np.zeros(len(self.weights), np.int64)
        wanted[asked] = repeats
        most = self.most[:, asked % self.width].astype(np.int64)
        bounds = impact(self.weights[asked], most, self.least[:, None]) @ repeats
        found: list[tuple[int, int]] = []
        stack = [0]
        while stack:
            node = stack.pop()
            if bounds[node] < (found[0][0] if len(found) == k else 1):
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bounds.__getitem__)
                continue
            low, high = self.ranges[node]
            own = slice(self.starts[low], self.starts[high])
            scores = np.add.reduceat(self.impacts[own] * wanted[self.ranks[own]], self.starts[low:high] - self.starts[low])
            for i in np.flatnonzero(scores >= (found[0][0] if len(found) == k else 1)).tolist():
                for doc in self.ids[low + i]:
                    if len(found) < k:
                        heapq.heappush(found, (int(scores[i]), -doc))
                    else:
                        heapq.heappushpop(found, (int(scores[i]), -doc))
        return found


def _search(blocks: DataFrame, items: list[tuple[int, dict[int, int]]], corpus: Corpus, rank: np.ndarray, k: int) -> DataFrame:
    """Each block's best documents for each item."""
    asked = [(item, *(np.array(x, np.int64) for x in zip(*((rank[t], n) for t, n in own.items())))) for item, own in items if own]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree = PatternTree(row, corpus, rank, k)
                found = [(item, -doc, score) for item, terms, repeats in asked for score, doc in tree.best(terms, repeats, k)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*found)) or [()] * 3],
                                                 ["item", "doc_id", "score"])

    return blocks.select(*[c.split()[0] for c in BLOCKS.split(", ")][:-1]).mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-scoring documents of each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score (above 0); ties go to the smaller doc_id. Null
    texts have no terms. Documents that repeat a doc_id are ranked each, those without one are left
    out altogether, and items that repeat an item_id or have none are answered each by themselves. Items are searched
    for in groups of bounded size, each in one pass over the documents, so any number of them will do.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = size // ITEMS_AT_ONCE + 1
    numbered = items.select("item_id", "text").withColumn("item", F.monotonically_increasing_id()).checkpoint()
    found = None
    for group in range(groups):
        own = [(r.item, Counter(terms(r.text))) for r in numbered.where(F.pmod("item", F.lit(groups)) == group).toLocalIterator()]
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(c for _, c in own))))}
        if not vocabulary:
            continue
        blocks = restricted_vectors(docs, vocabulary).checkpoint()
        part = _search(blocks, [(i, {vocabulary[t]: n for t, n in c.items()}) for i, c in own],
                       *_figures(blocks, len(vocabulary)), k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = numbered.where("false").select("item", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score"))


def _figures(blocks: DataFrame, terms: int) -> tuple[Corpus, np.ndarray]:
    """The corpus's figures, with terms numbered by falling frequency, and that number of each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, documents, total = np.zeros(terms, np.int64), 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], np.int64)
                df, documents, total = df + np.frombuffer(row["df"], np.int64), documents + np.count_nonzero(lengths), total + lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, terms)), pa.array(np.concatenate([[documents, total], df]))], ["term", "n"])

    counted = dict(blocks.select("lengths", "df").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    documents, total = counted.get(-2, 0), counted.get(-1, 0)
    df = np.array([counted.get(t, 0) for t in range(terms)], np.int64)
    order = np.argsort(-df, kind="stable")
    rank = np.empty(terms, np.int64)
    rank[order] = np.arange(terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df[order].tolist()], np.int64)
    return Corpus(documents, total, weights), rank


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents for each benchmark item, to find texts that may have leaked from a benchmark."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
