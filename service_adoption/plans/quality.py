"""Data-quality audits: rows the conversion reports cannot see or should not contain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT, Config
from service_adoption.functions import dates
from service_adoption.functions import predicates as P
from service_adoption.operators.keys import duplicate_keys, rows_without_reference
from service_adoption.plans.populations import with_package_names
from service_adoption.sources.tables import Tables


def legacy_package_audit(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Live gated current-offer leases that still hold a legacy package and were not
    created on the service start day, with employer, dates and elapsed times.

    One row per lease, so lease rows do meet a join here: contracts are joined to
    their employers first, so the lease rows are shuffled once, on the contract id,
    where adaptive execution splits a hot contract's partition when the contract
    side is too large to broadcast. Package names come from a broadcast lookup cut
    to the legacy ids. Leases here have no change type by definition, so both
    change-type columns are NULL without a lookup.
    """
    leases = (t.leases.where(P.live_lease(cfg) & P.legacy_package(cfg))
              .select("name", "contract_id", "created_at", "package_id", "changed"))
    partners = t.partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"))
    contracts = (t.contracts.where(F.col("version") == F.lit(cfg.current_version))
                 .select(F.col("id").alias("contract_id"), "partner_id", "sign_date", "consent_date")
                 .join(partners, "partner_id"))
    gate = F.coalesce(F.col("consent_date"), F.lit(cfg.cutover))
    service_start = F.coalesce(F.col("consent_date"), F.col("sign_date"))
    kept = (leases.join(contracts, "contract_id")
            .where((F.col("created_at") > dates.midnight(gate))
                   & (F.to_date("created_at") != service_start)))
    return (with_package_names(kept, t.packages, only_ids=cfg.legacy_packages)
            .select(F.col("name").alias("lease_name"),
                    F.lit(None).cast("bigint").alias("change_type_id"),
                    F.lit(None).cast("string").alias("change_type_name"),
                    "changed", "package_name", "partner_name", "sign_date", "created_at",
                    dates.whole_seconds_between(F.col("sign_date"), F.col("created_at"))
                    .alias("seconds_since_signing"),
                    service_start.alias("service_start"),
                    F.datediff(F.to_date("created_at"), service_start).alias("days_since_service_start")))


def orphan_lease_audit(leases: DataFrame, contracts: DataFrame) -> DataFrame:
    """Raw leases whose contract reference is NULL or points to no contract."""
    orphans = rows_without_reference(leases, "contract_id", contracts.select("id"), "id")
    return orphans.select(
        F.col("id").alias("lease_id"), "name", "contract_id", "create_date", "state",
        F.when(F.col("contract_id").isNull(), F.lit("no_contract_id"))
        .otherwise(F.lit("unknown_contract")).alias("reason"))


def contracts_missing_partner(contracts: DataFrame, partners: DataFrame) -> DataFrame:
    """Raw contracts whose employer reference is NULL or points to no employer."""
    orphans = rows_without_reference(contracts, "partner_id", partners.select("id"), "id")
    return orphans.select(
        F.col("id").alias("contract_id"), "partner_id",
        F.col("bike_services_version").alias("version"),
        F.col("authorised_employee_count").alias("employee_count"), "state_id",
        F.when(F.col("partner_id").isNull(), F.lit("no_partner_id"))
        .otherwise(F.lit("unknown_partner")).alias("reason"))


def duplicate_key_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values occurring in two or more rows, per table, with how many distinct
    whole rows share each. ``tables`` maps a table name to (frame, key column)."""
    out = None
    for name, (df, key) in tables.items():
        part = duplicate_keys(df, key).select(F.lit(name).alias("table_name"), "key_value",
                                              "occurrences", "distinct_rows")
        out = part if out is None else out.unionByName(part)
    return out
