"""Runnable jobs: each takes a Spark session and the folder holding the extracts
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that must write (dashboard datasets, merged tables, quarantine tables) write
below the session's shared work folder, ``spark.checkpoint.dir``, and return what
they wrote, read back. Report logic lives in ``service_adoption.plans``; these
functions only wire sources to it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT, Config
from service_adoption.plans import (
    changefeed, concentration, current, effect, employers, known, legacy, migration, quality, rates, rollout)
from service_adoption.session import new_run_folder, work_root
from service_adoption.sources import loading, sinks
from service_adoption.sources.tables import read_source, read_tables

# Legacy conversion -----------------------------------------------------------------


def _published(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replaces one dashboard dataset; returned ordered by month, NULL months last."""
    root = f"{work_root(spark)}/service_adoption/dashboard"
    return sinks.publish(spark, {name: df.coalesce(1)}, root)[name].orderBy(F.asc_nulls_last("month"))


def legacy_conversion_dataset(spark: SparkSession, folder: str, cfg: Config = DEFAULT) -> DataFrame:
    """Writes the legacy dataset to its dashboard folder and returns it by month."""
    return _published(spark, "legacy_conversion_dataset",
                      legacy.legacy_conversion_dataset(read_tables(spark, folder), cfg))


def legacy_leases_monthly(spark, folder, cfg=DEFAULT):
    return legacy.legacy_leases_monthly(read_tables(spark, folder), cfg)


def legacy_leases_monthly_optional(spark, folder, cfg=DEFAULT):
    return legacy.legacy_leases_monthly_optional(read_tables(spark, folder), cfg)


def legacy_package_split(spark, folder, cfg=DEFAULT):
    return legacy.legacy_package_split(read_tables(spark, folder), cfg)


def legacy_package_split_optional(spark, folder, cfg=DEFAULT):
    return legacy.legacy_package_split_optional(read_tables(spark, folder), cfg)


def legacy_leases_excluding_start_day(spark, folder, cfg=DEFAULT):
    return legacy.legacy_leases_excluding_start_day(read_tables(spark, folder), cfg)


def legacy_leases_mixed_grain(spark, folder, cfg=DEFAULT):
    return legacy.legacy_leases_mixed_grain(read_tables(spark, folder), cfg)


def legacy_split_all_contracts(spark, folder, cfg=DEFAULT):
    return legacy.legacy_split_all_contracts(read_tables(spark, folder), cfg)


def legacy_packages_by_instant(spark, folder, cfg=DEFAULT):
    return legacy.legacy_packages_by_instant(read_tables(spark, folder), cfg)


def legacy_packages_by_month(spark, folder, cfg=DEFAULT):
    return legacy.legacy_packages_by_month(read_tables(spark, folder), cfg)


def legacy_contract_tier_split(spark, folder, cfg=DEFAULT):
    return legacy.legacy_contract_tier_split(read_tables(spark, folder), cfg)


# Current conversion ----------------------------------------------------------------

def new_contracts_monthly(spark, folder, cfg=DEFAULT):
    return current.new_contracts_monthly(read_tables(spark, folder), cfg)


def new_contracts_mixed_grain(spark, folder, cfg=DEFAULT):
    return current.new_contracts_mixed_grain(read_tables(spark, folder), cfg)


def eligible_employees_monthly(spark, folder, cfg=DEFAULT):
    return current.eligible_employees_monthly(read_tables(spark, folder), cfg)


def eligible_employees_mixed_grain(spark, folder, cfg=DEFAULT):
    return current.eligible_employees_mixed_grain(read_tables(spark, folder), cfg)


def eligible_employees_by_version(spark, folder, cfg=DEFAULT):
    return current.eligible_employees_by_version(read_tables(spark, folder), cfg)


def eligible_employees_cumulative(spark, folder, cfg=DEFAULT):
    return current.eligible_employees_cumulative(read_tables(spark, folder), cfg)


def eligible_employees_migrated(spark, folder, cfg=DEFAULT):
    return current.eligible_employees_migrated(read_tables(spark, folder), cfg)


def current_leases_monthly(spark, folder, cfg=DEFAULT):
    return current.current_leases_monthly(read_tables(spark, folder), cfg)


def current_leases_monthly_optional(spark, folder, cfg=DEFAULT):
    return current.current_leases_monthly_optional(read_tables(spark, folder), cfg)


def current_package_split(spark, folder, cfg=DEFAULT):
    return current.current_package_split(read_tables(spark, folder), cfg)


def current_package_split_optional(spark, folder, cfg=DEFAULT):
    return current.current_package_split_optional(read_tables(spark, folder), cfg)


def current_leases_excluding_start_day(spark, folder, cfg=DEFAULT):
    return current.current_leases_excluding_start_day(read_tables(spark, folder), cfg)


def current_leases_mixed_grain(spark, folder, cfg=DEFAULT):
    return current.current_leases_mixed_grain(read_tables(spark, folder), cfg)


def current_leases_by_state(spark, folder, cfg=DEFAULT):
    return current.current_leases_by_state(read_tables(spark, folder), cfg)


def current_leases_by_package(spark, folder, cfg=DEFAULT):
    return current.current_leases_by_package(read_tables(spark, folder), cfg)


def leases_without_service(spark, folder, cfg=DEFAULT):
    return current.leases_without_service(read_tables(spark, folder), cfg)


def leases_without_service_naive(spark, folder, cfg=DEFAULT):
    return current.leases_without_service_naive(read_tables(spark, folder), cfg)


def lease_split_by_version(spark, folder, cfg=DEFAULT):
    return current.lease_split_by_version(read_tables(spark, folder), cfg)


def package_tier_audit(spark, folder, cfg=DEFAULT):
    return current.package_tier_audit(read_tables(spark, folder), cfg)


def current_conversion_dataset(spark: SparkSession, folder: str, cfg: Config = DEFAULT) -> DataFrame:
    """Writes the chained current-offer dataset to its dashboard folder and returns it by month."""
    return _published(spark, "current_conversion_dataset",
                      current.current_conversion_dataset(read_tables(spark, folder), cfg))


def current_conversion_aligned(spark, folder, cfg=DEFAULT):
    return current.current_conversion_aligned(read_tables(spark, folder), cfg)


def conversion_rates(spark, folder, cfg=DEFAULT):
    t = read_tables(spark, folder)
    return rates.conversion_rates(legacy.legacy_conversion_dataset(t, cfg),
                                  current.current_conversion_aligned(t, cfg), cfg)


# Roll-out ----------------------------------------------------------------------------

def opt_out_contract_count(spark, folder, cfg=DEFAULT):
    return rollout.opt_out_contract_count(read_tables(spark, folder), cfg)


def consent_dataset(spark, folder, cfg=DEFAULT):
    return rollout.consent_dataset(read_tables(spark, folder), cfg)


def consent_overview(spark, folder, cfg=DEFAULT):
    return rollout.consent_overview(read_tables(spark, folder), cfg)


def weekly_migrations(spark, folder, cfg=DEFAULT):
    return rollout.weekly_migrations(read_tables(spark, folder), cfg)


def weekly_migrations_iso(spark, folder, cfg=DEFAULT):
    return rollout.weekly_migrations_iso(read_tables(spark, folder), cfg)


def missing_consent_option(spark, folder, cfg=DEFAULT):
    return rollout.missing_consent_option(read_tables(spark, folder), cfg)


def change_type_listing(spark, folder, cfg=DEFAULT):
    return rollout.change_type_listing(read_tables(spark, folder), cfg)


# Concentration -------------------------------------------------------------------------

def top_contracts_by_version(spark, folder, cfg=DEFAULT):
    return concentration.top_contracts_by_version(read_tables(spark, folder), cfg)


def top_contracts_detail(spark, folder, cfg=DEFAULT):
    return concentration.top_contracts_detail(read_tables(spark, folder), cfg)


def cumulative_employees(spark, folder, cfg=DEFAULT):
    return concentration.cumulative_employees(read_tables(spark, folder), cfg)


def total_eligible_employees(spark, folder, cfg=DEFAULT):
    return concentration.total_eligible_employees(read_tables(spark, folder), cfg)


def employee_coverage(spark, folder, cfg=DEFAULT):
    return concentration.employee_coverage(read_tables(spark, folder), cfg)


def employee_coverage_approx(spark, folder, cfg=DEFAULT):
    return concentration.employee_coverage_approx(read_tables(spark, folder), cfg)


def employee_size_histogram(spark, folder, cfg=DEFAULT):
    return concentration.employee_size_histogram(read_tables(spark, folder), cfg)


def contract_size_quantiles_approx(spark, folder, cfg=DEFAULT):
    return concentration.contract_size_quantiles_approx(read_tables(spark, folder), cfg)


# Employers -------------------------------------------------------------------------------

def employer_migration_status(spark, folder, cfg=DEFAULT):
    return employers.employer_migration_status(read_tables(spark, folder), cfg)


def booking_rate_by_size_band(spark, folder, cfg=DEFAULT):
    return employers.booking_rate_by_size_band(read_tables(spark, folder), cfg)


def time_to_first_lease(spark, folder, cfg=DEFAULT):
    return employers.time_to_first_lease(read_tables(spark, folder), cfg)


# Migration -------------------------------------------------------------------------------

def consent_lag_by_month(spark, folder, cfg=DEFAULT):
    return migration.consent_lag_by_month(read_tables(spark, folder), cfg)


def booking_before_after_migration(spark, folder, cfg=DEFAULT):
    return migration.booking_before_after_migration(read_tables(spark, folder), cfg)


def offer_adoption_history(spark, folder, cfg=DEFAULT):
    return migration.offer_adoption_history(read_source(spark, folder, "lr_contract"),
                                            read_source(spark, folder, "contract_changes"), cfg)


def bookings_by_offer_at_booking(spark, folder):
    return migration.bookings_by_offer_at_booking(read_source(spark, folder, "leasing_events"),
                                                  read_source(spark, folder, "lr_contract"),
                                                  read_source(spark, folder, "contract_changes"))


def package_retention(spark, folder):
    return migration.package_retention(read_source(spark, folder, "leasing_events"))


def time_to_first_booking(spark, folder, cfg=DEFAULT):
    return effect.time_to_first_booking(read_tables(spark, folder), cfg)


def migration_effect_matched(spark, folder, cfg=DEFAULT):
    return effect.migration_effect_matched(read_tables(spark, folder), cfg)


def adoption_as_known(spark, folder, cfg=DEFAULT):
    return known.adoption_as_known(read_source(spark, folder, "lr_contract"), read_source(spark, folder, "contract_changes"), cfg)


def live_lease_history(spark, folder, cfg=DEFAULT):
    return changefeed.live_lease_history(read_source(spark, folder, "lr_contract_leasing"), read_source(spark, folder, "leasing_events"), cfg)


def rollout_worklist(spark, folder, cfg=DEFAULT):
    return concentration.rollout_worklist(read_tables(spark, folder), cfg)


def employer_near_duplicates(spark, folder):
    return employers.employer_near_duplicates(read_source(spark, folder, "res_partner"))


def employer_master(spark, folder):
    """Writes the mapping from every employer row to its master record, and the master records."""
    mapping = table_of(spark, "employer_mapping").replace(
        employers.employer_mapping(read_source(spark, folder, "res_partner")))
    master = employers.employer_master(mapping, read_source(spark, folder, "lr_contract"))
    return _written(spark, master, "employer_master")


# Data quality ----------------------------------------------------------------------------

def legacy_package_audit(spark, folder, cfg=DEFAULT):
    return quality.legacy_package_audit(read_tables(spark, folder), cfg)


def orphan_lease_audit(spark, folder):
    return quality.orphan_lease_audit(read_source(spark, folder, "lr_contract_leasing"),
                                      read_source(spark, folder, "lr_contract"))


def contracts_missing_partner(spark, folder):
    return quality.contracts_missing_partner(read_source(spark, folder, "lr_contract"),
                                             read_source(spark, folder, "res_partner"))


AUDITED_KEYS = {
    "res_partner": "id",
    "lr_contract": "id",
    "lr_contract_leasing": "id",
    "bike_service_configuration": "id",
    "elv_change_type": "id",
    "contract_changes": "change_seq",
    "leasing_events": "event_id",
}


def duplicate_key_audit(spark, folder):
    return quality.duplicate_key_audit(
        {name: (read_source(spark, folder, name), key) for name, key in AUDITED_KEYS.items()})


# Change feeds ----------------------------------------------------------------------------

def table_of(spark: SparkSession, job: str) -> sinks.VersionedTable:
    """The lasting table that a job's runs replace, below the shared work folder."""
    return sinks.VersionedTable(spark, f"{work_root(spark)}/service_adoption/tables/{job}")


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    return table_of(spark, job).replace(df)


def contract_snapshot_upsert(spark, folder):
    """Writes the merged contract table; the merge is a pure function of the base table
    and the feed, so rerunning it writes the same table."""
    merged = changefeed.contract_snapshot_upsert(read_source(spark, folder, "lr_contract"),
                                                 read_source(spark, folder, "contract_changes"))
    return _written(spark, merged, "contract_snapshot_upsert")


def contract_history(spark, folder):
    history = changefeed.contract_history(read_source(spark, folder, "contract_changes"))
    return _written(spark, history, "contract_history")


def lease_event_dedup(spark, folder):
    deduped = changefeed.lease_event_dedup(read_source(spark, folder, "leasing_events"))
    return _written(spark, deduped, "lease_event_dedup")


def lease_state_upsert(spark, folder):
    updated = changefeed.lease_state_upsert(read_source(spark, folder, "lr_contract_leasing"),
                                            read_source(spark, folder, "leasing_events"))
    return _written(spark, updated, "lease_state_upsert")


def lease_state_transitions(spark, folder):
    return changefeed.lease_state_transitions(read_source(spark, folder, "leasing_events"))


# Loading -------------------------------------------------------------------------------

def load_contracts(spark, folder):
    root = new_run_folder(spark, "load_contracts")
    return loading.load_contracts(spark, folder, f"{root}/contracts", f"{root}/quarantine")


def load_leases(spark, folder):
    root = new_run_folder(spark, "load_leases")
    return loading.load_leases(spark, folder, f"{root}/leases", f"{root}/quarantine")


def load_lookups(spark, folder):
    return loading.load_lookups(spark, folder, new_run_folder(spark, "load_lookups"))


def incremental_lease_load(spark, folder, span: dt.timedelta = dt.timedelta(days=180)):
    """Catches up in runs of at most ``span`` of write time each. Each source folder has a lasting
    table, where the next call goes on."""
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return loading.incremental_lease_load(spark, folder, f"{work_root(spark)}/service_adoption/tables/leases/{source}", span)


# Dashboard -----------------------------------------------------------------------------

def export_conversion_dataset(spark, folder, cfg=DEFAULT):
    """Exports the legacy dataset as CSV and returns the export read back."""
    df = legacy.legacy_conversion_dataset(read_tables(spark, folder), cfg)
    path = f"{new_run_folder(spark, 'export')}/legacy_conversion_dataset"
    sinks.export_csv(df, path, single_file=True)
    return sinks.read_csv(spark, path, df.schema)


def dashboard_refresh(spark: SparkSession, folder: str, root: str | None = None,
                      cfg: Config = DEFAULT) -> DataFrame:
    """Rebuilds the four dashboard datasets from one read of the inputs and publishes
    them together; returns dataset and row_count.

    Every input is opened and its schema checked before anything is written, so a
    missing table fails the refresh with the previous datasets untouched. What several
    datasets share is computed once and checkpointed to the shared folder, so all four
    come from the same snapshot and the leases are scanned once per offer.
    """
    t = read_tables(spark, folder, with_lookups=False, strict=True)
    out = root or f"{work_root(spark)}/service_adoption/dashboard_refresh"
    v1 = legacy.v1_monthly(t, cfg).checkpoint()
    v2 = current.v2_monthly(t, cfg).checkpoint()
    legacy_ds = legacy.legacy_conversion_dataset(t, cfg, monthly=v1).checkpoint()
    aligned = current.current_conversion_aligned(t, cfg, lease=v2).checkpoint()
    datasets = {
        "legacy_conversion_dataset": legacy_ds,
        "current_conversion_dataset": current.current_conversion_dataset(t, cfg, lease=v2),
        "current_conversion_aligned": aligned,
        "conversion_rates": rates.conversion_rates(legacy_ds, aligned, cfg),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
              for name, df in sinks.publish(spark, datasets, out).items()]
    return reduce(DataFrame.unionByName, counts)
