"""SimHash near-duplicate groups by covering locality-sensitive hashing.

A text's fingerprint takes each of its 64 bits from the majority of its hashed word shingles. Two
texts are linked when their fingerprints differ in few bits, and groups are the connected components.

Links are found through bit masks built from linear algebra over two elements. With ``r`` the
largest distance, every bit position gets a vector of r + 1 bits, and each non-zero vector ``v``
gives one table, which keeps the bit positions whose vector has an odd overlap with ``v``. Up to r
differing positions leave some ``v`` that overlaps none of them oddly, so the pair is equal under
that table's mask: no link is ever missed. Equal fingerprints are merged first, so a text with any
number of copies is one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from service_adoption.llm.common import document_key, keep_documents, read_table, words

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The text's fingerprint as a signed 64-bit number; a text without words has 0."""
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, n // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id, key and fingerprint of every row; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(prints, pa.int64())],
                                             ["doc_id", "key", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), "text", document_key().alias("key"))
            .mapInArrow(run, "doc_id long, key string, fingerprint long"))


def covering_masks(distance: int) -> list[int]:
    """2^(distance+1) - 1 masks, one of which hides any ``distance`` bit positions."""
    vectors = [1 + i % (2 ** (distance + 1) - 1) for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2)
            for v in range(1, 2 ** (distance + 1))]


def _signed(mask: int) -> int:
    return mask - 2 ** BITS if mask >= 2 ** (BITS - 1) else mask


def _linked(ids: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among one bucket's fingerprints, found breadth first.

    Only fingerprints not reached yet are compared, so a dense group costs little more than its size.
    """
    links, left, prints = [], np.arange(len(ids)), prints.view(np.uint64)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            reached, left = left[near], left[~near]
            links += [(int(ids[at]), int(ids[i])) for i in reached]
            queue += reached.tolist()
    return links


def _bucket_links(buckets: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) inside each row's ``members``, a bounded list of ids and fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            ids, prints = (c.to_numpy() for c in members.flatten().flatten())
            bounds = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())])
            links = [x for a, b in zip(bounds[:-1], bounds[1:]) for x in _linked(ids[a:b], prints[a:b], distance)]
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return buckets.select("members").mapInArrow(run, "a long, b long")


def _with_centres(crowded: DataFrame, masks: list[int], distance: int) -> DataFrame:
    """Each member with every fingerprint at up to half the distance that its bucket leaves open.

    A linked pair of one bucket differs in open bits only and so shares such a centre, while few
    different fingerprints can surround one centre, however large the bucket was.
    """
    half = (distance + 1) // 2

    def flips(mask: int) -> np.ndarray:
        open_bits = [1 << i for i in range(BITS) if not mask >> i & 1]
        found = {0}
        for _ in range(half):
            found |= {f ^ b for f in found for b in open_bits}
        return np.array(sorted(f for f in found if f.bit_count() <= half), np.uint64).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_table = {}
        for batch in batches:
            for table, a, fp in zip(*(c.to_pylist() for c in batch.columns)):
                if table not in by_table:
                    by_table[table] = flips(masks[table])
                n = len(by_table[table])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(by_table[table] ^ fp), pa.array(np.full(n, a)), pa.array(np.full(n, fp))],
                    ["centre", "id", "fingerprint"])

    return (crowded.select("table_no", "id", "fingerprint")
            .mapInArrow(run, "centre long, id long, fingerprint long").distinct())


def near_links(classes: DataFrame, distance: int, largest: int = 20_000) -> DataFrame:
    """Links between different fingerprints (id, fingerprint) at up to ``distance`` bits.

    Not every pair is returned, but every pair is connected through the links. Buckets with more
    than ``largest`` different fingerprints are dealt anew by shared centres.
    """
    masks = covering_masks(distance)
    tables = F.array(*[F.struct(F.lit(i).alias("table_no"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("key"))
                       for i, m in enumerate(masks)])
    bucket = Window.partitionBy("table_no", "key")
    entries = (classes.select("id", "fingerprint", F.explode(tables).alias("t"))
               .select("id", "fingerprint", "t.table_no", "t.key")
               .withColumn("size", F.count("*").over(bucket)).where("size > 1"))
    members = F.collect_list(F.struct("id", "fingerprint")).alias("members")
    small = entries.where(F.col("size") <= largest).groupBy("table_no", "key").agg(members)
    crowded = _with_centres(entries.where(F.col("size") > largest), masks, distance)
    shared = crowded.groupBy("centre").agg(members).where(F.size("members") > 1)
    return _bucket_links(small.select("members").union(shared.select("members")), distance).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id (id, component_id), for any length of chain.

    Alternates two steps until nothing changes: every id links its larger neighbours to its smallest
    one, then its smaller neighbours and itself to the smallest. The number of rounds grows with
    the logarithm of the graph, and each round's links are checkpointed to the shared folder.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = state
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, F.col("u") == F.col("w")).select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "w")
        small = (large.join(least, F.col("a") == F.col("w")).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("w", "m")))
        edges = small.distinct().checkpoint()


def _grouped(prints: DataFrame, distance: int) -> DataFrame:
    """Each different fingerprint with its group's first document: class, component_id and key.

    Fingerprints, not ids, are linked, as ids can be missing or stand for several texts. Documents
    with an id go first, then the smallest id.
    """
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    classes = prints.groupBy(F.col("fingerprint").alias("class")).agg(F.min(first).alias("first"))
    links = near_links(classes.select(F.col("class").alias("id"), F.col("class").alias("fingerprint")), distance)
    members = (classes.join(components(links), F.col("class") == F.col("id"), "left")
               .select("class", "first", F.coalesce("component_id", "class").alias("component")))
    firsts = members.groupBy("component").agg(F.min("first").alias("first"))
    return members.select("class", "component").join(firsts, "component").select("class", F.col("first.doc_id").alias("component_id"), "first.key")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (hex), component_id.

    ``component_id`` is the smallest doc_id reachable over links of at most ``distance`` bits, and
    null if no document there has one. Null and empty texts have fingerprint zero and are linked
    like any other. Reads only doc_id and text.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    # Written out, the groups are a plain input of the join, and only such a join lets adaptive
    # execution split the documents of one very common fingerprint over several tasks.
    groups = _grouped(prints, distance).drop("key").checkpoint()
    return (prints.join(groups, F.col("fingerprint") == F.col("class"), "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with the first document of each near-duplicate group, columns unchanged.

    That is the one with the smallest doc_id; documents without one stay if no other of their group has one.
    """
    return keep_documents(docs, _grouped(fingerprints(docs, shingle).checkpoint(), distance))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
