"""How employers and their employees' bookings move from the legacy to the current offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT, Config
from service_adoption.functions import dates
from service_adoption.functions import predicates as P
from service_adoption.operators.history import earliest_by_key, latest_by_key, next_time_by_key
from service_adoption.plans.changefeed import lease_event_dedup
from service_adoption.sources.tables import Tables


def migrated_contracts(t: Tables, cfg: Config) -> DataFrame:
    """Current-offer contracts signed before the cutover whose employer has consented."""
    return t.contracts.where((F.col("version") == F.lit(cfg.current_version)) & P.signed_before_cutover(cfg)
                             & F.col("consent_date").isNotNull())


def consent_lag_by_month(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Days from signing to consent of migrated contracts, per consent month. Quantiles are
    values that occur; they count days, so a group holds at most one entry per calendar day."""
    lag = F.datediff("consent_date", "sign_date")
    return (migrated_contracts(t, cfg).select(dates.month_start("consent_date").alias("month"), lag.alias("lag"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("contracts"), F.min("lag").alias("min_days"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_days"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lag)").cast("int").alias("p90_days"),
                 F.max("lag").alias("max_days"), F.avg("lag").alias("mean_days")))


def booking_before_after_migration(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Live leases of each migrated contract, and the share with a package, before and after consent."""
    contracts = migrated_contracts(t, cfg).select(F.col("id").alias("contract_id"), "consent_date")
    after = F.col("created_at") > dates.midnight("consent_date")
    booked = F.col("package_id").isNotNull()
    counts = (t.leases.where(P.live_lease(cfg)).select("contract_id", "created_at", "package_id")
              .join(contracts, "contract_id").groupBy("contract_id")
              .agg(F.count_if(~after).alias("leases_before"), F.count_if(~after & booked).alias("booked_before"),
                   F.count_if(after).alias("leases_after"), F.count_if(after & booked).alias("booked_after")))

    def rate(side: str):
        leases = F.col(f"leases_{side}")
        return F.when(leases > 0, F.col(f"booked_{side}") / leases).alias(f"rate_{side}")
    return counts.select("contract_id", "leases_before", "booked_before", rate("before"),
                         "leases_after", "booked_after", rate("after"))


RECORD = ["bike_services_version", "authorised_employee_count", "state_id"]


def contract_records(lr_contract: DataFrame, changes: DataFrame, span) -> DataFrame:
    """The latest record of each contract in each ``span`` of its date (a function of the column ``dated``).

    Records are the contract's row, dated write_date, and its changes as first delivered. Of equally
    dated ones the row is the latest, then the greatest change_seq.
    """
    first = earliest_by_key(changes, "change_seq", ["received_at"], ["contract_id", "op", "changed_at", *RECORD])
    records = (lr_contract.select(F.col("id").alias("contract_id"), F.col("write_date").alias("dated"),
                                  F.lit(True).alias("is_row"), F.lit(0).cast("long").alias("change_seq"), F.lit("u").alias("op"), *RECORD)
               .unionByName(first.select("contract_id", F.col("changed_at").alias("dated"), F.lit(False).alias("is_row"),
                                         "change_seq", "op", *RECORD)))
    keyed = records.withColumn("_k", F.struct("contract_id", span(F.col("dated")).alias("at")))
    return latest_by_key(keyed, "_k", ["dated", "is_row", "change_seq"], ["op", *RECORD]).select("_k.*", "op", *RECORD)


def offer_adoption_history(lr_contract: DataFrame, changes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Running contracts and their entitled employees per offer version at the end of every month.

    A contract's last record of a month holds until its next month with a record. It adds to its
    version's totals in the first and leaves them in the second, so the totals are running sums
    over months, and no contract is repeated for the months between.
    """
    monthly = next_time_by_key(contract_records(lr_contract, changes, dates.month_start), "contract_id", "at", "until")
    counts = (F.col("op") != F.lit("d")) & F.coalesce(F.col("state_id").isin(*cfg.running_contract_states), F.lit(False))
    size = F.col("authorised_employee_count").cast("long")
    amounts = [F.when(counts, value).otherwise(F.lit(0)).cast("long").alias(name) for name, value in (
        ("contracts", F.lit(1)), ("sized", size.isNotNull().cast("int")), ("employees", F.coalesce(size, F.lit(0))))]
    names = ["contracts", "sized", "employees"]
    steps = monthly.select("at", "until", F.col("bike_services_version").alias("version"), *amounts)
    changed = (steps.select(F.col("at").alias("month"), "version", *names)
               .union(steps.where(F.col("until").isNotNull()).select("until", "version", *[-F.col(n) for n in names]))
               .groupBy("month", "version").agg(*[F.sum(n).alias(n) for n in names]))
    # From here on there is at most one row per calendar month and version.
    so_far = Window.partitionBy("version").orderBy("month")
    following = F.coalesce(F.lead("month").over(so_far), F.add_months(F.max("month").over(Window.partitionBy()), 1))
    totals = changed.select("version", "month", following.alias("until"), *[F.sum(n).over(so_far).alias(n) for n in names])
    return (totals.where(F.col("contracts") > 0)
            .select(F.explode(F.sequence("month", F.add_months("until", -1), F.expr("INTERVAL 1 MONTH"))).alias("month"),
                    "version", "contracts", F.when(F.col("sized") > 0, F.col("employees")).alias("employees")))


def bookings_by_offer_at_booking(events: DataFrame, lr_contract: DataFrame, changes: DataFrame) -> DataFrame:
    """Package bookings per month, package, and the contract's offer version when booked and now.

    Every contract's time is cut into periods of one record each, the first one from before its
    records, so a booking meets exactly one period of its contract.
    """
    records = next_time_by_key(contract_records(lr_contract, changes, lambda dated: dated), "contract_id", "at", "until")
    version = F.when(F.col("op") != F.lit("d"), F.col("bike_services_version"))
    whole = records.groupBy("contract_id").agg(F.min("at").alias("first"), F.max_by(version, F.col("at")).alias("version_now"))
    periods = (records.select("contract_id", "at", "until", version.alias("version_then"))
               .unionByName(whole.select("contract_id", F.lit(None).cast("timestamp_ntz").alias("at"), F.col("first").alias("until"),
                                         F.lit(None).cast("string").alias("version_then")))
               .join(whole.select("contract_id", "version_now"), "contract_id").withColumnRenamed("contract_id", "_contract"))
    bookings = (lease_event_dedup(events).where(F.col("event_type") == F.lit("package_booked"))
                .select("contract_id", "event_time", F.col("service_configuration_id").alias("package_id")))
    during = ((F.col("contract_id") == F.col("_contract")) & F.coalesce(F.col("event_time") >= F.col("at"), F.lit(True))
              & F.coalesce(F.col("event_time") < F.col("until"), F.lit(True)))
    return (bookings.join(periods, during, "left")
            .groupBy(dates.month_start("event_time").alias("month"), "package_id", "version_then", "version_now")
            .agg(F.count(F.lit(1)).alias("bookings")))


def package_retention(events: DataFrame) -> DataFrame:
    """Per month and package, bookings started then: how many were kept, cancelled or replaced.

    After an event a lease holds the booked package or none, whatever came before, so an event
    matters exactly if it differs from the one before it. Windows hold one lease's package events.
    """
    booked = F.col("event_type") == F.lit("package_booked")
    held = F.when(booked, F.col("service_configuration_id"))
    package_events = (lease_event_dedup(events)
                      .where((booked & F.col("service_configuration_id").isNotNull()) | (F.col("event_type") == F.lit("package_cancelled")))
                      .select("lease_id", "event_id", "event_time", held.alias("package_id")))
    in_order = Window.partitionBy("lease_id").orderBy("event_time", "event_id")
    changes = (package_events.withColumn("before", F.lag("package_id").over(in_order))
               .where(~F.col("before").eqNullSafe(F.col("package_id"))))
    stays = changes.select("package_id", F.col("event_time").alias("start"), F.lead("event_time").over(in_order).alias("end"),
                           F.lead("package_id").over(in_order).alias("next_package")).where(F.col("package_id").isNotNull())
    ended = F.col("end").isNotNull()
    days = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end")) / F.lit(86_400_000_000)
    return (stays.groupBy(dates.month_start("start").alias("month"), "package_id")
            .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(~ended).alias("kept"),
                 F.count_if(ended & F.col("next_package").isNull()).alias("cancelled"),
                 F.count_if(ended & F.col("next_package").isNotNull()).alias("replaced"), F.avg(days).alias("mean_days")))
