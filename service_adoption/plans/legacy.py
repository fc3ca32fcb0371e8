"""Legacy-offer (1.0) conversion reports, keyed by the month a lease starts.

All of them read one population (``v1_lease_counts``) and one aggregate; the
single-month reports are projections of it, so the dashboard dataset needs a
single pass over the leases instead of one pass per measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT, Config
from service_adoption.functions import dates
from service_adoption.functions import predicates as P
from service_adoption.plans.populations import (
    contract_lease_counts, tier_sums, v1_lease_counts, with_package_names)
from service_adoption.sources.tables import Tables

MEASURES = ("leases", "inspection", "full_service", "no_service")


def _split_sums(cfg: Config, cond=None, suffix: str = "") -> list:
    pkg = F.col("package_id")
    picks = {
        "leases": P.legacy_or_no_package(cfg),
        "inspection": pkg == F.lit(cfg.inspection_package),
        "full_service": pkg == F.lit(cfg.full_service_package),
        "no_service": pkg.isNull(),
    }
    return [P.count_where(c if cond is None else (cond & c)).alias(k + suffix) for k, c in picks.items()]


def v1_monthly(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """One row per start month with a V1 lease: all measures, the optional-service
    measures and ``opt_rows``, the number of V1 leases under optional contracts."""
    counts = v1_lease_counts(
        t, cfg, keys={"month": dates.month_start("start_date"), "package_id": F.col("package_id")},
        contract_cols=("is_mandatory",))
    opt = P.service_optional()
    return counts.groupBy("month").agg(
        *_split_sums(cfg),
        *_split_sums(cfg, opt, "_opt"),
        P.count_where(opt).alias("opt_rows"))


def legacy_conversion_dataset(t: Tables, cfg: Config = DEFAULT,
                              monthly: DataFrame | None = None) -> DataFrame:
    """Dashboard dataset: the four monthly reports side by side, ordered by month.

    The optional-service measures are NULL in a month without any V1 lease under
    an optional-service contract, as an outer join of the separate reports gives.
    ``monthly`` may supply a precomputed ``v1_monthly``.
    """
    m = v1_monthly(t, cfg) if monthly is None else monthly
    has_opt = F.col("opt_rows") > 0
    opt_cols = [F.when(has_opt, F.col(k + "_opt")).alias(k + "_opt") for k in MEASURES]
    return (m.select("month", "leases", opt_cols[0], "inspection", "full_service", "no_service",
                     *opt_cols[1:])
            .orderBy(F.asc_nulls_last("month")))


def legacy_leases_monthly(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return v1_monthly(t, cfg).select("month", "leases")


def legacy_leases_monthly_optional(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return v1_monthly(t, cfg).where(F.col("opt_rows") > 0).select("month", "leases_opt")


def legacy_package_split(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return v1_monthly(t, cfg).select("month", "inspection", "full_service", "no_service")


def legacy_package_split_optional(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return (v1_monthly(t, cfg).where(F.col("opt_rows") > 0)
            .select("month", "inspection_opt", "full_service_opt", "no_service_opt"))


def legacy_leases_excluding_start_day(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Legacy or no-package V1 leases per start month, leaving out leases created on
    the contract's service start day (consent date, else signing date)."""
    counts = v1_lease_counts(
        t, cfg, keys={"month": dates.month_start("start_date"), "package_id": F.col("package_id")},
        contract_cols=("sign_date",))
    service_start = F.coalesce(F.col("consent_date"), F.col("sign_date"))
    return (counts.where(F.col("created_day") != service_start)
            .groupBy("month").agg(P.count_where(P.legacy_or_no_package(cfg)).alias("leases")))


def legacy_leases_mixed_grain(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Legacy or no-package V1 leases per creation bucket: ISO weeks inside the month
    of ``cfg.as_of``, months elsewhere."""
    counts = v1_lease_counts(t, cfg, keys={"package_id": F.col("package_id")})
    return (counts.groupBy(dates.mixed_grain("created_day", cfg.as_of).alias("month"))
            .agg(P.count_where(P.legacy_or_no_package(cfg)).alias("leases")))


def legacy_split_all_contracts(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Package split of every live lease starting after the cutover, with no contract
    lookup at all; leases without a known contract count too."""
    pkg = F.col("package_id")
    one = F.lit(1)
    return (t.leases.where(P.live_lease(cfg) & (F.col("start_date") > F.lit(cfg.cutover)))
            .groupBy(dates.month_start("start_date").alias("month"))
            .agg(P.count_where(pkg == F.lit(cfg.inspection_package), one).alias("inspection"),
                 P.count_where(pkg == F.lit(cfg.full_service_package), one).alias("full_service"),
                 P.count_where(pkg.isNull(), one).alias("no_service"))
            .orderBy("month"))


def _legacy_package_counts(t: Tables, cfg: Config, keys: dict) -> DataFrame:
    """Live legacy-package leases starting after the cutover under legacy-offer
    contracts; no consent gate."""
    return contract_lease_counts(
        t, cfg, keys=keys,
        lease_where=(P.live_lease(cfg) & (F.col("start_date") > F.lit(cfg.cutover))
                     & P.legacy_package(cfg)),
        contract_where=F.col("version") == F.lit(cfg.legacy_version),
        gate=None)


def legacy_packages_by_instant(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Legacy-package leases per package and exact creation instant, labelled with the
    creation month; months repeat across rows."""
    counts = _legacy_package_counts(
        t, cfg, {"created_at": F.col("created_at"), "package_id": F.col("package_id")})
    per_instant = counts.groupBy("package_id", "created_at").agg(F.sum("n").alias("leases"))
    return (with_package_names(per_instant, t.packages, only_ids=cfg.legacy_packages)
            .select(dates.month_start("created_at").alias("month"), "leases", "package_id",
                    "package_name"))


def legacy_packages_by_month(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    counts = _legacy_package_counts(
        t, cfg, {"month": dates.month_start("created_at"), "package_id": F.col("package_id")})
    per_month = counts.groupBy("month", "package_id").agg(F.sum("n").alias("leases"))
    return (with_package_names(per_month, t.packages)
            .select("month", "package_id", "package_name", "leases")
            .orderBy("month", "package_id"))


def legacy_contract_tier_split(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Current-offer tiers booked on live leases of legacy-offer contracts that start
    after the cutover, per creation month; no consent gate."""
    counts = contract_lease_counts(
        t, cfg,
        keys={"month": dates.month_start("created_at"), "package_id": F.col("package_id")},
        lease_where=P.live_lease(cfg) & (F.col("start_date") > F.lit(cfg.cutover)),
        contract_where=F.col("version") == F.lit(cfg.legacy_version),
        gate=None)
    per_package = counts.groupBy("month", "package_id").agg(F.sum("n").alias("n"))
    return (with_package_names(per_package, t.packages)
            .groupBy("month")
            .agg(*tier_sums(cfg), P.count_where(F.col("package_id").isNull()).alias("no_service")))
