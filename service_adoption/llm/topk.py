"""Exact top-k inner-product search over an impact-ordered index, processed score at a time.

In a block of vectors each dimension has a posting list ordered by component, cut into segments of
equal quantised impact. Measured from the least useful component, every contribution to a query is
positive. A query adds up segments by descending impact; what a vector has so far is a lower bound
of its score, and with the most that each dimension has left it is an upper one. Processing stops
only when these bounds prove that few vectors can still be among the best, and those are scored exactly.

Queries are dealt into blocks as well, which pass each block of vectors one after the other. A task
holds one block of either kind at a time, so memory stays bounded for any number of vectors and queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from service_adoption.llm.common import read_table

LEVELS = 8
VECTORS_AT_ONCE, QUERIES_AT_ONCE = 16_384, 512


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and the whole numbers floor(scale * x) of every vector that is complete.

    Null vectors, and those with a null, infinite or undefined component, are left out.
    """
    number = F.col("embedding").cast("array<double>")
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(number, lambda x: F.floor(x * scale).cast("long")).alias("vector")))


def _packed(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Rows (block, ids, type, numbers) of about ``size`` vectors each, and the number of blocks."""
    blocks = vectors.count() // size + 1

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        vector = rows["vector"].combine_chunks()
        lengths = vector.value_lengths().to_numpy()
        matrix = np.zeros((len(rows), max(lengths.max(), 1)), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vector.flatten().to_numpy()
        number = "<i2" if matrix.min() >= -2 ** 15 and matrix.max() < 2 ** 15 else "<i8"
        return pa.table({"block": [key[0].as_py()], "ids": [rows["vec_id"].to_numpy().tobytes()],
                         "type": [number], "numbers": [matrix.astype(number).tobytes()]})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return dealt.groupBy("block").applyInArrow(pack, "block long, ids binary, type string, numbers binary"), blocks


class ImpactIndex:
    """Posting lists of a block of vectors (one row each), with segments of equal quantised impact."""

    def __init__(self, rows: np.ndarray):
        self.rows, columns = rows, rows.T
        self.order = np.argsort(columns, axis=1, kind="stable")
        self.sorted = np.take_along_axis(columns, self.order, 1)
        self.low, self.high = self.sorted[:, 0], self.sorted[:, -1]
        steps = np.linspace(self.low, self.high + 1, LEVELS + 1)
        self.cuts = np.array([np.searchsorted(line, edges) for line, edges in zip(self.sorted, steps.T)])

    def candidates(self, query: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """Positions of vectors that may be among the ``k`` best, all ties included; never ``own``."""
        base = np.minimum(query * self.low, query * self.high)
        starts, ends = self.cuts[:, :-1], self.cuts[:, 1:]
        filled = starts < ends
        edge = np.where(query[:, None] > 0, ends - 1, np.minimum(starts, len(self.rows) - 1))
        impact = np.take_along_axis(self.sorted, edge, 1) * query[:, None] - base[:, None]
        segments = np.flatnonzero(filled & (impact > 0))
        segments = segments[np.argsort(-impact.ravel()[segments], kind="stable")]
        dimension = segments // LEVELS
        # What a dimension has left is the impact of its next segment.
        left = np.zeros(len(query), np.int64)
        rest = np.zeros(len(segments) + 1, np.int64)
        for i in range(len(segments) - 1, -1, -1):
            now = impact.ravel()[segments[i]]
            rest[i] = rest[i + 1] + now - left[dimension[i]]
            left[dimension[i]] = now
        so_far = np.zeros(len(self.rows), np.int64)
        so_far[own] = np.iinfo(np.int64).min // 2
        k = min(k, len(self.rows))
        for done, (segment, d) in enumerate(zip(segments.tolist(), dimension.tolist())):
            if done % len(query) == 0 and done:
                bound = np.partition(so_far, -k)[-k] - rest[done]
                if np.count_nonzero(so_far >= bound) <= 8 * k:
                    return np.flatnonzero(so_far >= bound)
            a, b = self.cuts[d, segment % LEVELS], self.cuts[d, segment % LEVELS + 1]
            so_far[self.order[d, a:b]] += self.sorted[d, a:b] * query[d] - base[d]
        return np.flatnonzero(so_far >= np.partition(so_far, -k)[-k])


def _search(k: int):
    """Finds every query's best in each vector block. A block comes first, then all blocks of queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = index = ids = None
        for row in (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
            row_ids = np.frombuffer(row["ids"], np.int64)
            numbers = np.frombuffer(row["numbers"], row["type"]).reshape(len(row_ids), -1).astype(np.int64)
            if not row["asks"]:
                block, index, ids = row["block"], ImpactIndex(numbers), row_ids
                continue
            if row["block"] != block:  # no vector fell into this block
                continue
            # Zeros fill up shorter vectors, so what one side lacks adds nothing to a score.
            width = index.rows.shape[1]
            queries = np.pad(numbers[:, :width], ((0, 0), (0, max(width - numbers.shape[1], 0))))
            found = []
            for query_id, query in zip(row_ids, queries):
                at = index.candidates(query, np.flatnonzero(ids == query_id), k)
                at = at[ids[at] != query_id]
                scores = index.rows[at] @ query
                best = np.lexsort((ids[at], -scores))[:k]
                found.append(np.stack([np.full(len(best), query_id), ids[at][best], scores[best]]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, 1)], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(table: DataFrame, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each row where ``queries`` holds with every other row.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and fewer
    than ``k`` rows come back if there are fewer other vectors. Rows of ``table`` (vec_id,
    embedding) that repeat a vec_id count as that query's own, and the query is asked once, with the
    smallest of its vectors. Shorter vectors are filled with zeros.
    """
    vectors = whole_vectors(table, scale)
    packed, blocks = _packed(vectors, VECTORS_AT_ONCE)
    asked, _ = _packed(vectors.where(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), QUERIES_AT_ONCE)
    everywhere = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    # Only the queries are copied. Sorting puts a block of vectors before its queries, so its index is built once.
    dealt = (packed.withColumn("asks", F.lit(False)).unionByName(everywhere.withColumn("asks", F.lit(True)))
             .repartition(blocks, "block").sortWithinPartitions("block", "asks"))
    found = dealt.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
