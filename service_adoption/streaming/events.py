"""Daily lease-event counts from the live event stream.

An event is on time when its earliest delivery arrives within ``allowed_lateness``
of the event. The stream keeps each event's earliest delivery in a table with one part
per period of event days, where redeliveries meet it again. A batch rewrites the periods it
has events for, then takes their counts and late events from the rows just written. Periods
that receive nothing any more are never read again, so the work of a batch doesn't grow with
the feed's history, and the result is independent of arrival order, batches and restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from service_adoption.config import DEFAULT, Config
from service_adoption.plans.changefeed import lease_event_dedup
from service_adoption.sources import schemas
from service_adoption.sources.keyed import KeyedTable
from service_adoption.streaming.maintained import file_stream

KEYS = ["event_date", "event_type"]
# Days of events in one part: fewer mean smaller rewrites, more mean fewer files.
PERIOD_DAYS = 30


def _period(day: Column) -> Column:
    return F.floor(F.unix_date(day) / PERIOD_DAYS).cast("int")


def _late(cfg: Config):
    lateness = F.make_dt_interval(F.lit(cfg.allowed_lateness.days), F.lit(0), F.lit(0),
                                  F.lit(cfg.allowed_lateness.seconds))
    return F.col("received_at") > F.col("event_time") + lateness


def _by_event(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "event_id", part=_period(F.to_date("event_time")))


def _daily(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "event_date", part=_period(F.col("event_date")))


def start_event_daily(spark: SparkSession, landing: str, out: str, late_out: str,
                      checkpoint: str, cfg: Config = DEFAULT,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Start the query; it runs to the end of the input present at start. First deliveries
    go to ``<out>/events``, counts to ``<out>/daily``, and late events to ``late_out``."""
    events = file_stream(spark, landing, schemas.LEASING_EVENTS, files_per_batch)
    first, daily, late = _by_event(spark, f"{out}/events"), _daily(spark, f"{out}/daily"), _by_event(spark, late_out)

    def earliest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        return lease_event_dedup(batch if current is None else current.unionByName(batch))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        periods = first.merge(batch_id, batch, earliest)
        rows = first.read(periods)
        if rows is not None:
            counts = (rows.where(~_late(cfg)).groupBy(F.to_date("event_time").alias("event_date"), "event_type")
                      .agg(F.count(F.lit(1)).alias("events")))
            daily.write_parts(batch_id, counts, periods)
            late.write_parts(batch_id, rows.where(_late(cfg)), periods)

    return (events.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def event_daily_result(spark: SparkSession, out: str) -> DataFrame:
    return _daily(spark, f"{out}/daily").read().select(*KEYS, "events")


def late_events(spark: SparkSession, late_out: str) -> DataFrame | None:
    """The events that were never on time, as first delivered; None if there are none."""
    return _by_event(spark, late_out).read()
