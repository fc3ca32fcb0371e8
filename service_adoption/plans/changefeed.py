"""Applying the contract change feed and the lease event feed.

Both feeds arrive at least once and out of order. Every job here reduces a feed to
one aggregate per key (the winning change, the latest event of each kind) before
it meets the base table, so redeliveries, arrival order and hot keys do not
matter, and the base table joins a key-unique frame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT, Config
from service_adoption.functions import dates
from service_adoption.functions.predicates import live_lease
from service_adoption.operators.history import (
    earliest_by_key, latest_by_key, latest_where, month_end_totals, next_time_by_key, previous_value_by_key)
from service_adoption.sources import schemas

CONTRACT_IMAGE = [f.name for f in schemas.LR_CONTRACT.fields if f.name not in ("id", "write_date")]
HISTORY_IMAGE = ["bike_services_version", "bike_service_consent_date", "bike_service_consent_option",
                 "bike_service_consent_status", "authorised_employee_count", "state_id"]
EVENT_COLUMNS = [f.name for f in schemas.LEASING_EVENTS.fields]


EPOCH = dt.datetime(1970, 1, 1)


def first_arrival_first(received_at: str = "received_at"):
    """Larger for earlier arrivals: ordering by it descending puts a change's first
    delivery ahead of its redeliveries, which may be incomplete."""
    return F.timestamp_diff("MICROSECOND", F.col(received_at), F.lit(EPOCH))


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per contract, the change with the greatest (changed_at, change_seq), as first
    delivered."""
    ranked = changes.withColumn("_arrival", first_arrival_first())
    return latest_by_key(ranked, "contract_id", ["changed_at", "change_seq", "_arrival"],
                         ["op", *CONTRACT_IMAGE]).drop("_arrival")


def contract_after(base: Column, change: Column) -> Column:
    """The contract row that a base row and its winning change (structs, either may be NULL) leave.

    The base row stays when no change is later than its write_date; otherwise a
    winning delete removes the id (NULL) and a create or update replaces the row,
    with write_date set to the change time. Ids only in the feed are created.
    """
    later = F.coalesce(change["changed_at"] > base["write_date"], change.isNotNull())
    changed = F.struct(change["contract_id"].alias("id"), *[change[c].alias(c) for c in CONTRACT_IMAGE],
                       change["changed_at"].alias("write_date"))
    kept = F.struct(*[base[c].alias(c) for c in ("id", *CONTRACT_IMAGE, "write_date")])
    return F.when(~later, kept).when(change["op"] != F.lit("d"), changed)


def apply_contract_changes(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Merge per-contract winning changes into the contract table."""
    b = base.select(F.col("id").alias("_id"), F.struct(*base.columns).alias("b"))
    w = winners.select(F.col("contract_id").alias("_cid"), F.struct(*winners.columns).alias("w"))
    return (b.join(w, F.col("_id") == F.col("_cid"), "full")
            .select(contract_after(F.col("b"), F.col("w")).alias("row"))
            .where(F.col("row").isNotNull()).select("row.*"))


def contract_snapshot_upsert(base: DataFrame, changes: DataFrame) -> DataFrame:
    return apply_contract_changes(base, winning_changes(changes))


def contract_history(changes: DataFrame) -> DataFrame:
    """Validity periods of each contract's after-images.

    Of a contract's changes at one instant only the greatest change_seq counts, as
    first delivered. Each remaining non-delete change is valid until the contract's
    next remaining change of any kind; the last one is current.
    """
    per_instant = latest_by_key(
        changes.withColumn("_k", F.struct("contract_id", "changed_at"))
        .withColumn("_arrival", first_arrival_first()),
        "_k", ["change_seq", "_arrival"], ["op", *HISTORY_IMAGE])
    per_instant = per_instant.select(F.col("_k.contract_id").alias("contract_id"),
                                     F.col("_k.changed_at").alias("changed_at"),
                                     "change_seq", "op", *HISTORY_IMAGE)
    periods = next_time_by_key(per_instant, "contract_id", "changed_at", "valid_to")
    return (periods.where(F.col("op") != F.lit("d"))
            .select("contract_id", "change_seq", F.col("changed_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *HISTORY_IMAGE))


def lease_event_dedup(events: DataFrame) -> DataFrame:
    """Each event once, as its earliest delivery."""
    others = [c for c in EVENT_COLUMNS if c not in ("event_id", "received_at")]
    return earliest_by_key(events, "event_id", ["received_at"], others).select(*EVENT_COLUMNS)


def lease_event_summary(events: DataFrame) -> DataFrame:
    """Per lease: the latest event carrying a state, the latest package event and the
    latest event time. Redelivered events change none of these."""
    package_event = F.col("event_type").isin("package_booked", "package_cancelled")
    return events.groupBy("lease_id").agg(
        latest_where(F.col("state").isNotNull(), "event_time", "event_id", "state").alias("st"),
        latest_where(package_event, "event_time", "event_id", "event_type",
                     "service_configuration_id").alias("pk"),
        F.max("event_time").alias("last_event"))


def lease_after(base: Column, summary: Column) -> Column:
    """Current state, package and update time of a lease, from its base row and event summary.

    An event applies when it is later than the lease's write_date. Since that test
    is monotone in event time, the latest applying event of a kind is the latest
    event of that kind whenever that one applies. NULL for events of unknown leases.
    """
    written = base["write_date"]

    def applies(time: Column) -> Column:
        return F.coalesce(time > written, F.lit(False))

    state, package, last = summary["st"], summary["pk"], summary["last_event"]
    booked = F.when(package["event_type"] == F.lit("package_booked"), package["service_configuration_id"])
    return F.when(base.isNotNull(), F.struct(
        base["id"].alias("lease_id"),
        F.when(applies(state["event_time"]), state["state"]).otherwise(base["state"]).alias("state"),
        F.when(applies(package["event_time"]), booked).otherwise(base["service_configuration_id"])
        .alias("service_configuration_id"),
        F.when(applies(last), last).otherwise(written).alias("updated_at")))


LEASE_BASE = ["id", "state", "service_configuration_id", "write_date"]


def apply_lease_events(base: DataFrame, summary: DataFrame) -> DataFrame:
    """Current state, package and update time of every base lease."""
    b = base.select(F.col("id").alias("_id"), F.struct(*LEASE_BASE).alias("b"))
    s = summary.select(F.col("lease_id").alias("_lid"), F.struct(*summary.columns).alias("s"))
    return (b.join(s, F.col("_id") == F.col("_lid"), "left")
            .select(lease_after(F.col("b"), F.col("s")).alias("row")).select("row.*"))


def lease_state_upsert(base: DataFrame, events: DataFrame) -> DataFrame:
    return apply_lease_events(base, lease_event_summary(events))


def lease_state_transitions(events: DataFrame) -> DataFrame:
    """Lease state changes per month of the event: the lease's previous state (NULL for
    its first state event) and the new one, in event-time order with the event id
    breaking ties. Each event counts once, whatever its redeliveries, and an event
    that repeats the lease's current state is no change."""
    states = (lease_event_dedup(events).where(F.col("state").isNotNull())
              .select("lease_id", "event_id", "event_time", "state"))
    steps = previous_value_by_key(states, "lease_id", "event_time", "event_id", "state", "from_state")
    return (steps.where(~F.col("from_state").eqNullSafe(F.col("state")))
            .groupBy(dates.month_start("event_time").alias("month"), "from_state",
                     F.col("state").alias("to_state"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def live_lease_history(leases: DataFrame, events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Live leases per package at every month's end, as they stood then, although many have ended since.

    A lease's row and its events each set some of its state, package and change type. What a month set
    last is kept per lease and month and holds until a later month sets it anew; a lease then adds to its
    package's total in the months in which something changed.
    """
    first = lease_event_dedup(events)
    kind, fields = F.col("event_type"), ["state", "service_configuration_id", "elv_change_type_id"]
    booked, changed = kind == F.lit("package_booked"), kind == F.lit("change_requested")
    sets = {"state": F.col("state").isNotNull(), "service_configuration_id": booked | (kind == F.lit("package_cancelled")),
            "elv_change_type_id": changed}
    value = {"state": F.col("state"), "service_configuration_id": F.when(booked, F.col("service_configuration_id")),
             "elv_change_type_id": F.col("elv_change_type_id")}
    # Of equally dated records a lease's row is the latest, then the greatest event.
    at = F.col("event_time"), F.lit(False).alias("is_row"), F.col("event_id")
    row_at = F.col("write_date").alias("event_time"), F.lit(True).alias("is_row"), F.lit(0).cast("long").alias("event_id")
    records = (leases.select(F.col("id").alias("lease_id"), F.col("write_date").alias("dated"), F.lit(True).alias("is_row"),
                             *[F.struct(*row_at, F.col(f).alias("value")).alias(f) for f in fields])
               .unionByName(first.select("lease_id", F.col("event_time").alias("dated"), F.lit(False).alias("is_row"),
                                         *[F.when(sets[f], F.struct(*at, value[f].alias("value"))).alias(f) for f in fields])))
    monthly = (records.groupBy("lease_id", dates.month_start("dated").alias("month"))
               .agg(F.max("is_row").alias("is_row"), *[F.max(f).alias(f) for f in fields]))
    lease = Window.partitionBy("lease_id")
    held = monthly.select("month", F.lead("month").over(lease.orderBy("month")).alias("until"), F.max("is_row").over(lease).alias("known"),
                          *[F.max(f).over(lease.orderBy("month"))["value"].alias(f) for f in fields]).where("known")
    live = held.where(live_lease(cfg, change_type_id="elv_change_type_id"))
    steps = (live.select("month", F.col("service_configuration_id").alias("package_id"), F.lit(1).cast("long").alias("leases"))
             .unionByName(live.where("until is not null").select(F.col("until").alias("month"), F.col("service_configuration_id").alias("package_id"),
                                                                 F.lit(-1).cast("long").alias("leases"))))
    return month_end_totals(steps, "package_id", "leases", [], held.agg(F.max("month")).scalar())
