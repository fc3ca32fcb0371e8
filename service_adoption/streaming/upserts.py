"""Change feeds merged into their tables as streams.

The per-key reduction of the batch jobs (the winning contract change, the latest
lease events) runs as a streaming aggregation, so Spark's state store holds one row
per key and emits the new value of every key a batch touched. Each batch writes
only the rows of these keys, which replace the older ones. A table
row keeps its base row and its newest value beside the merged row, and both batch
and stream derive the merged row by the same expression, so the table always equals
the batch merge of the input so far, whatever the batch split, replays or restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from service_adoption.plans import changefeed
from service_adoption.sources import schemas
from service_adoption.sources.keyed import KeyedTable
from service_adoption.streaming.maintained import file_stream


def start_contract_upsert(spark: SparkSession, landing: str, base: DataFrame, out: str,
                          checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Merge change files from ``landing`` into the contract table under ``out``, which starts as ``base``."""
    changes = file_stream(spark, landing, schemas.CONTRACT_CHANGES, files_per_batch)
    return _run(changefeed.winning_changes(changes), "contract_id", base, changefeed.contract_after,
                KeyedTable(spark, out, "key"), checkpoint)


def start_lease_state(spark: SparkSession, landing: str, base: DataFrame, out: str,
                      checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Merge event files from ``landing`` into the lease table under ``out``, which starts as ``base``."""
    events = file_stream(spark, landing, schemas.LEASING_EVENTS, files_per_batch)
    return _run(changefeed.lease_event_summary(events), "lease_id", base.select(*changefeed.LEASE_BASE),
                changefeed.lease_after, KeyedTable(spark, out, "key"), checkpoint)


def merged_table(spark: SparkSession, out: str) -> DataFrame:
    """The table under ``out`` after the newest batch; deleted rows are gone."""
    return KeyedTable(spark, out, "key").read().where(F.col("row").isNotNull()).select("row.*")


def _run(stream: DataFrame, key: str, base: DataFrame, after: Callable[[Column, Column], Column],
         table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Starts the stream; version 0 of the table is the base, batch n writes version n + 1."""
    no_base = F.lit(None).cast(base.schema)
    no_change = F.lit(None).cast(stream.schema)
    row = after(F.col("base"), F.col("change")).alias("row")
    if table.latest() is None:
        start = base.select(F.col("id").alias("key"), F.struct(*base.columns).alias("base"), no_change.alias("change"))
        table.upsert(0, start.select("*", row))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(F.col(key).alias("key"), F.struct(*batch.columns).alias("change")).persist()
        current = table.read(before=batch_id + 1)
        if current is None:
            rows = changes.select("key", no_base.alias("base"), "change")
        else:
            # The rows to change are picked out first, so the rest of the table isn't shuffled.
            bases = current.select("key", "base").join(changes.select("key"), "key", "left_semi")
            rows = changes.join(bases, "key", "left").select("key", "base", "change")
        table.upsert(batch_id + 1, rows.select("*", row))
        changes.unpersist()

    return (stream.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
