"""A live list of contracts that nobody books under, although their employer consented long ago.

The stream reduces the lease events to two times per contract that only ever grow: its latest booking and its
latest event. Spark's state store holds each event's first delivery, and a batch merges its contracts' times
into a table, so replays and other batch splits leave the same times. The latest event of all is the
present. The list follows from these times and the contracts whenever it is read: a contract
appears once its days have passed, also if no event of its own ever arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from service_adoption.config import DEFAULT, Config
from service_adoption.functions import dates
from service_adoption.operators.history import earliest_by_key
from service_adoption.sources import schemas
from service_adoption.sources.keyed import KeyedTable
from service_adoption.streaming.maintained import file_stream

FIRST = ["event_type", "contract_id", "event_time"]


def start_idle_contracts(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the query on event files from ``landing``; it runs to the end of the input present at start."""
    events = earliest_by_key(file_stream(spark, landing, schemas.LEASING_EVENTS, files_per_batch), "event_id", ["received_at"], FIRST)
    table = KeyedTable(spark, out, "contract_id")

    def latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch if current is None else batch.unionByName(current.select(*batch.columns))
        return rows.groupBy("contract_id").agg(*[F.max(c).alias(c) for c in ("last_booking", "last_event")])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        booked_at = F.when(F.col("event_type") == F.lit("package_booked"), F.col("event_time"))
        table.merge(batch_id, batch.groupBy("contract_id").agg(F.max(booked_at).alias("last_booking"), F.max("event_time").alias("last_event")),
                    latest)

    return (events.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def idle_contracts(spark: SparkSession, out: str, contracts: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Running current-offer contracts without a booking since consent, ``cfg.idle_days`` of which have passed by now.

    Before the first events there is no present, so the list is empty.
    """
    open_since = F.date_add("consent_date", cfg.idle_days)
    asked = contracts.where((F.col("version") == F.lit(cfg.current_version)) & F.col("state_id").isin(*cfg.running_contract_states)
                            & F.col("consent_date").isNotNull()).select(
        F.col("id").alias("contract_id"), "partner_id", "consent_date", open_since.alias("overdue_since"))
    seen = KeyedTable(spark, out, "contract_id").read()
    if seen is None:
        return asked.limit(0)
    due = asked.where(dates.midnight("overdue_since") <= seen.agg(F.max("last_event")).scalar())
    later = (due["contract_id"] == seen["contract_id"]) & (seen["last_booking"] > dates.midnight(due["consent_date"]))
    return due.join(seen, later, "left_anti")
