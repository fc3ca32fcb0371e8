"""What migrating to the current offer does to bookings: how soon employees book, and how booking rates move."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT, Config
from service_adoption.functions import dates
from service_adoption.functions import predicates as P
from service_adoption.plans.migration import migrated_contracts
from service_adoption.sources.tables import Tables


def time_to_first_booking(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Share of migrated contracts still waiting for their first booking, by days since the employer's consent.

    A contract without a booking yet is watched up to the last day on file and then leaves the count
    of those at risk, so recent migrations don't make employers look slow (a Kaplan-Meier curve).
    Bookings are reduced to one row per contract and day before they meet the contracts, and the running
    figures are taken over one row per number of days.
    """
    last_day = t.leases.agg(F.max(F.to_date("created_at"))).scalar()
    contracts = (migrated_contracts(t, cfg).where(F.col("consent_date") <= last_day)
                 .select(F.col("id").alias("contract_id"), "consent_date"))
    days = (t.leases.where(P.live_lease(cfg) & F.col("package_id").isNotNull())
            .groupBy("contract_id", F.to_date("created_at").alias("day")).agg(F.max("created_at").alias("latest")))
    first = (days.join(contracts, "contract_id").where(F.col("latest") > dates.midnight("consent_date"))
             .groupBy("contract_id").agg(F.min("day").alias("first_day")))
    watched = contracts.join(first, "contract_id", "left").select(
        F.datediff(F.coalesce("first_day", last_day), "consent_date").alias("days"), F.col("first_day").isNotNull().alias("booked"))
    per_day = watched.groupBy("days").agg(F.count(F.lit(1)).alias("ended"), F.count_if("booked").alias("booked"))
    at_risk = per_day.select("days", F.sum("ended").over(Window.orderBy(F.desc("days"))).alias("at_risk"), "booked").where("booked > 0")
    still_waiting = F.product(1 - F.col("booked") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "booked", still_waiting.alias("waiting_share"))


TRAITS = ["signing_year", "is_mandatory", "size_digits"]


def migration_effect_matched(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Booking rates of migrated contracts before and after consent, next to those of peers that never migrated.

    Peers are legacy contracts with the same traits, and a migrated contract's consent day divides
    their leases as well, so what changed for everybody cancels out. Peers' leases are added up per traits and day,
    and a running sum answers for every consent day, so no contract is ever paired with its peers.
    """
    contracts = t.contracts.where(P.signed_before_cutover(cfg)).select(
        F.col("id").alias("contract_id"), "version", "consent_date", F.year("sign_date").alias("signing_year"), "is_mandatory",
        F.length(F.col("employee_count").cast("string")).alias("size_digits"))
    migrated = contracts.where((F.col("version") == F.lit(cfg.current_version)) & F.col("consent_date").isNotNull())
    peers = contracts.where((F.col("version") == F.lit(cfg.legacy_version)) & F.col("consent_date").isNull())
    # A lease counts as before a consent from the first midnight on that it doesn't come after.
    day = F.to_date("created_at")
    from_day = F.when(F.col("created_at") > dates.midnight(day), F.date_add(day, 1)).otherwise(day)
    leases = (t.leases.where(P.live_lease(cfg)).groupBy("contract_id", from_day.alias("day"))
              .agg(F.count(F.lit(1)).alias("leases"), F.count("package_id").alias("booked")))

    before = F.col("day") <= F.col("consent_date")
    own = (leases.join(migrated, "contract_id").groupBy("contract_id", "consent_date", *TRAITS)
           .agg(*[F.sum(F.when(side, F.col(n)).otherwise(F.lit(0))).alias(f"own_{n}_{name}")
                  for name, side in (("before", before), ("after", ~before)) for n in ("leases", "booked")]))
    daily = (leases.join(peers.select("contract_id", *TRAITS), "contract_id").groupBy(*TRAITS, "day")
             .agg(F.sum("leases").alias("leases"), F.sum("booked").alias("booked"), F.lit(False).alias("asked")))
    asked = migrated.select(*TRAITS, F.col("consent_date").alias("day")).distinct().select(
        "*", F.lit(0).cast("long").alias("leases"), F.lit(0).cast("long").alias("booked"), F.lit(True).alias("asked"))
    whole = Window.partitionBy(*TRAITS)
    so_far = whole.orderBy("day")
    divided = daily.unionByName(asked).select(
        *[F.col(n).alias(f"_{n}") for n in TRAITS], F.col("day").alias("_day"), "asked",
        *[F.sum(n).over(so_far).alias(f"peers_{n}_before") for n in ("leases", "booked")],
        *[(F.sum(n).over(whole) - F.sum(n).over(so_far)).alias(f"peers_{n}_after") for n in ("leases", "booked")]).where("asked")
    same = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in TRAITS], F.col("consent_date") == F.col("_day"))

    names = ["own_before", "own_after", "peers_before", "peers_after"]

    def rate(name: str):
        who, when = name.split("_")
        leases = F.col(f"{who}_leases_{when}")
        return F.when(leases > 0, F.col(f"{who}_booked_{when}") / leases).alias(name)

    return (own.join(divided, same).select(dates.month_start("consent_date").alias("month"), *[rate(n) for n in names]).dropna(subset=names)
            .groupBy("month").agg(F.count(F.lit(1)).alias("contracts"), *[F.avg(n).alias(n) for n in names])
            .withColumn("effect", (F.col("own_after") - F.col("own_before")) - (F.col("peers_after") - F.col("peers_before"))))
