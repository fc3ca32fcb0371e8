"""Adoption figures with two time axes: what was true at a month's end, and what the records showed on a later day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT, Config
from service_adoption.functions import dates
from service_adoption.operators.history import earliest_by_key, month_end_totals
from service_adoption.plans.migration import RECORD


def _records(lr_contract: DataFrame, changes: DataFrame) -> DataFrame:
    """Each contract's latest record per month of its date and day of its arrival, as a struct that sorts by date.

    A contract with very many changes has at most one row per month and day here.
    """
    first = earliest_by_key(changes, "change_seq", ["received_at"], ["contract_id", "op", "changed_at", *RECORD])
    rows = (lr_contract.select(F.col("id").alias("contract_id"), F.col("write_date").alias("dated"), F.col("write_date").alias("received"),
                               F.lit(True).alias("is_row"), F.lit(0).cast("long").alias("change_seq"), F.lit("u").alias("op"), *RECORD)
            .unionByName(first.select("contract_id", F.col("changed_at").alias("dated"), F.col("received_at").alias("received"),
                                      F.lit(False).alias("is_row"), "change_seq", "op", *RECORD)))
    return (rows.groupBy("contract_id", dates.month_start("dated").alias("month"), F.to_date("received").alias("day"))
            .agg(F.max(F.struct("dated", "is_row", "change_seq", "op", *RECORD)).alias("record")))


def _adding(rows: DataFrame, record: str, sign: int, cfg: Config, *keys: Column) -> DataFrame:
    """What the rows' records add to (or with ``sign`` -1 take from) their version's figures."""
    r = F.col(record)
    counts = (r["op"] != F.lit("d")) & r["state_id"].isin(*cfg.running_contract_states)
    return rows.where(counts).select(*keys, r["bike_services_version"].alias("version"), F.lit(sign).cast("long").alias("contracts"),
                                     (F.coalesce(r["authorised_employee_count"], F.lit(0)) * sign).cast("long").alias("employees"))


def adoption_as_known(lr_contract: DataFrame, changes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Running contracts and entitled employees per month's end and offer version, as known then and as corrected later.

    There is a row for each month's last day, and one for every later day whose arrivals changed the figures.
    Figures known in time are running sums of the months in which a contract's record changed. Only
    late arrivals are then looked at month by month: each replaces, from its arrival on, the record that
    was the latest one in every month that was already over.
    """
    records = _records(lr_contract, changes)
    last = records.agg(F.max("month")).scalar()
    sums = F.sum("contracts").alias("contracts"), F.sum("employees").alias("employees")

    # Known in time: a record shows from the month on in which it is both dated and received.
    shown = (records.groupBy("contract_id", F.greatest("month", dates.month_start("day")).alias("month"))
             .agg(F.max("record").alias("record")).where(F.col("month") <= last))
    by_month = Window.partitionBy("contract_id").orderBy("month")
    held = shown.select("month", F.max("record").over(by_month).alias("record"), F.lead("month").over(by_month).alias("until"))
    steps = (_adding(held, "record", 1, cfg, F.col("month"))
             .unionByName(_adding(held.where("until is not null"), "record", -1, cfg, F.col("until").alias("month"))))
    in_time = (month_end_totals(steps, "version", "contracts", ["employees"], last)
               .select("month", "version", F.last_day("month").alias("known_on"), "contracts", "employees"))

    # Known late: months that were over when a record for them arrived.
    over = F.least(F.add_months(dates.month_start("day"), -1), last)
    late = (records.where(F.col("month") <= over)
            .select(F.col("contract_id").alias("_contract"), F.explode(F.sequence("month", over, F.expr("INTERVAL 1 MONTH"))).alias("_month"), F.col("day").alias("known_on"))
            .distinct())
    seen = (F.col("contract_id") == F.col("_contract")) & (F.col("month") <= F.col("_month")) & (F.col("day") <= F.col("known_on"))
    revised = (records.join(late, seen).groupBy("_contract", F.col("_month").alias("month"), "known_on")
               .agg(F.max("record").alias("after"), F.max(F.when(F.col("day") < F.col("known_on"), F.col("record"))).alias("before")))
    at = F.col("month"), F.col("known_on")
    corrections = (_adding(revised, "after", 1, cfg, *at).unionByName(_adding(revised, "before", -1, cfg, *at))
                   .groupBy("month", "version", "known_on").agg(*sums).where("contracts != 0 or employees != 0"))
    until_then = Window.partitionBy("month", "version").orderBy("known_on")
    return in_time.unionByName(corrections.select(*in_time.columns)).select(
        "month", "version", "known_on", F.sum("contracts").over(until_then).alias("contracts"),
        F.sum("employees").over(until_then).alias("employees"))
