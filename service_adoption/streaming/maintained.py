"""Micro-batch plumbing shared by the streaming jobs.

The monthly datasets are written through ``foreachBatch`` into a ``VersionedTable``:
batch n reads the newest version before n, merges the batch into it and writes version n.
A batch replayed after a failure therefore rebuilds the same version from the same input,
and the query's checkpoint records which input is done. (Tables of events, leases and
contracts are merged part by part instead; see ``events`` and ``upserts``.)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from service_adoption.sources.sinks import VersionedTable


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files appended to ``folder``, read as a stream under ``schema``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def add_counts(prev: DataFrame | None, delta: DataFrame, keys: list[str],
               measures: list[str]) -> DataFrame:
    """Key-wise sum of two count tables; NULL keys group together."""
    if prev is None:
        return delta.select(*keys, *measures)
    both = prev.select(*keys, *measures).unionByName(delta.select(*keys, *measures))
    return both.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def run_into_table(stream: DataFrame, table: VersionedTable, checkpoint: str,
                   merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                   output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` so that each batch becomes ``merge(previous version, batch)``.

    Runs until all input present at start is processed (``availableNow``); call
    ``awaitTermination`` on the result. Rerun with the same checkpoint to resume.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        prev = table.read(before=batch_id)
        table.write(batch_id, merge(prev, batch))

    return (stream.writeStream.outputMode(output_mode).foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
