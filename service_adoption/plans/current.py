"""Current-offer (2.0) conversion reports.

Contract parts (new contracts by signing month, eligible employees by consent
month) are plain filtered aggregates. Lease parts come from one aggregate of the
V2 population per (start month, package, optional); tier names are looked up on
that aggregate, so the package table never meets a lease row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT, Config
from service_adoption.functions import dates
from service_adoption.functions import predicates as P
from service_adoption.plans.populations import (
    contract_lease_counts, tier_sums, v2_lease_counts, with_package_names)
from service_adoption.sources.tables import Tables

LEASE_MEASURES = ("leases", "leases_opt", "basis", "komfort", "unlimited", "no_service",
                  "basis_opt", "komfort_opt", "unlimited_opt", "no_service_opt")
DATASET_COLUMNS = ("month", "new_contracts", "new_employees", "eligible_employees",
                   *LEASE_MEASURES)


def _current_running(cfg: Config):
    return (F.col("version") == F.lit(cfg.current_version)) & P.running_contract(cfg)


# Contract parts ------------------------------------------------------------------

def new_contracts_monthly(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Running current-offer contracts signed on or after the cutover, per signing month."""
    return (t.contracts.where(_current_running(cfg) & (F.col("sign_date") >= F.lit(cfg.cutover)))
            .groupBy(dates.month_start("sign_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_contracts"),
                 F.sum("employee_count").alias("new_employees")))


def new_contracts_mixed_grain(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return (t.contracts.where(_current_running(cfg) & (F.col("sign_date") >= F.lit(cfg.cutover)))
            .groupBy(dates.mixed_grain("sign_date", cfg.as_of).alias("month"))
            .agg(F.count(F.lit(1)).alias("new_contracts"),
                 F.sum("employee_count").alias("new_employees")))


def eligible_employees_monthly(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Entitled employees of running current-offer contracts per consent month.

    A per-month sum, not a running total; contracts without a consent date form
    the NULL month.
    """
    return (t.contracts.where(_current_running(cfg))
            .groupBy(dates.month_start("consent_date").alias("month"))
            .agg(F.sum("employee_count").alias("eligible_employees")))


def eligible_employees_mixed_grain(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return (t.contracts.where(_current_running(cfg))
            .groupBy(dates.mixed_grain("consent_date", cfg.as_of).alias("month"))
            .agg(F.sum("employee_count").alias("eligible_employees")))


def eligible_employees_by_version(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per consent month: employees of current-offer running contracts (other versions
    add 0) and of all running contracts."""
    current = F.col("version") == F.lit(cfg.current_version)
    return (t.contracts.where(P.running_contract(cfg))
            .groupBy(dates.month_start("consent_date").alias("month"))
            .agg(F.sum(F.when(current, F.col("employee_count")).otherwise(F.lit(0)))
                 .alias("eligible_employees_v2"),
                 F.sum("employee_count").alias("eligible_employees_all")))


def eligible_employees_cumulative(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Monthly eligible employees with their running total over consent months.

    The window runs over the month table, one row per calendar month, so its single
    partition is bounded by the calendar and not by the contracts.
    """
    from pyspark.sql import Window
    monthly = eligible_employees_monthly(t, cfg).where(F.col("month").isNotNull())
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.select(
                "month", "eligible_employees",
                F.sum(F.coalesce(F.col("eligible_employees"), F.lit(0))).over(w)
                .alias("cumulative_eligible"))
            .orderBy("month"))


def eligible_employees_migrated(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Running current-offer contracts signed before the cutover, per consent month:
    the existing employers that migrated."""
    return (t.contracts.where(_current_running(cfg) & P.signed_before_cutover(cfg))
            .groupBy(dates.month_start("consent_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.sum("employee_count").alias("eligible_employees")))


# Lease parts ---------------------------------------------------------------------

def v2_monthly(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """One row per start month (NULL included) with a V2 lease.

    leases / leases_opt count current or no-package leases; the tier columns and
    no_service count all V2 leases by package name; ``opt_rows`` counts V2 leases
    under optional-service contracts. Counts are first reduced to one row per
    (month, package, optional), at most months x packages x 2 rows, and only that
    frame meets the package table, whatever join strategy Spark picks for it.
    """
    counts = v2_lease_counts(
        t, cfg, keys={"month": dates.month_start("start_date"), "package_id": F.col("package_id")},
        contract_cols=("is_mandatory",))
    per_package = (counts.groupBy("month", "package_id",
                                  F.coalesce(P.service_optional(), F.lit(False)).alias("opt"))
                   .agg(F.sum("n").alias("n")))
    opt = F.col("opt")
    no_pkg = F.col("package_id").isNull()
    return (with_package_names(per_package, t.packages)
            .groupBy("month")
            .agg(P.count_where(P.current_or_no_package(cfg)).alias("leases"),
                 P.count_where(opt & P.current_or_no_package(cfg)).alias("leases_opt"),
                 *tier_sums(cfg),
                 P.count_where(no_pkg).alias("no_service"),
                 *tier_sums(cfg, opt, "_opt"),
                 P.count_where(opt & no_pkg).alias("no_service_opt"),
                 P.count_where(opt).alias("opt_rows")))


def _tiers(cfg: Config, suffix: str = "") -> list[str]:
    return [c + suffix for c in (*cfg.tier_columns, "no_service")]


def current_leases_monthly(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return v2_monthly(t, cfg).where(F.col("leases") > 0).select("month", "leases")


def current_leases_monthly_optional(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return v2_monthly(t, cfg).where(F.col("leases_opt") > 0).select("month", "leases_opt")


def current_package_split(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return v2_monthly(t, cfg).select("month", *_tiers(cfg))


def current_package_split_optional(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return v2_monthly(t, cfg).where(F.col("opt_rows") > 0).select("month", *_tiers(cfg, "_opt"))


def current_leases_excluding_start_day(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    counts = v2_lease_counts(
        t, cfg, keys={"month": dates.month_start("start_date"), "package_id": F.col("package_id")},
        contract_cols=("sign_date",))
    service_start = F.coalesce(F.col("consent_date"), F.col("sign_date"))
    return (counts.where((F.col("created_day") != service_start) & P.current_or_no_package(cfg))
            .groupBy("month").agg(F.sum("n").alias("leases")))


def current_leases_mixed_grain(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    counts = v2_lease_counts(t, cfg, keys={"package_id": F.col("package_id")})
    return (counts.where(P.current_or_no_package(cfg))
            .groupBy(dates.mixed_grain("created_day", cfg.as_of).alias("month"))
            .agg(F.sum("n").alias("leases")))


def current_leases_by_state(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    counts = v2_lease_counts(t, cfg, keys={"state": F.col("state")})
    return counts.groupBy("state").agg(F.sum("n").alias("leases")).select("leases", "state")


def current_leases_by_package(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    counts = v2_lease_counts(t, cfg, keys={"package_id": F.col("package_id")})
    per_package = counts.groupBy("package_id").agg(F.sum("n").alias("leases"))
    return with_package_names(per_package, t.packages).select("package_id", "package_name", "leases")


def leases_without_service(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """V2 leases with no package; equals the sum of ``no_service`` over all months."""
    counts = v2_lease_counts(t, cfg, keys={"package_id": F.col("package_id")})
    return counts.agg(F.coalesce(P.count_where(F.col("package_id").isNull()), F.lit(0))
                      .cast("bigint").alias("leases"))


def leases_without_service_naive(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """The rough count of leases without service that earlier dashboard figures used,
    kept for comparison: contracts without a consent date drop out, and changed
    leases are not excluded."""
    counts = contract_lease_counts(
        t, cfg, keys={},
        lease_where=F.col("state").isin(*cfg.live_lease_states) & F.col("package_id").isNull(),
        contract_where=F.col("version") == F.lit(cfg.current_version),
        gate="consent")
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("leases"))


def lease_split_by_version(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Live gated leases of every contract, per offer version: legacy packages,
    current tiers and no service."""
    counts = contract_lease_counts(
        t, cfg, keys={"package_id": F.col("package_id")},
        lease_where=P.live_lease(cfg), contract_where=None, contract_cols=("version",))
    per_package = counts.groupBy("version", "package_id").agg(F.sum("n").alias("n"))
    return (with_package_names(per_package, t.packages)
            .groupBy("version")
            .agg(F.sum("n").alias("leases"),
                 P.count_where(P.legacy_package(cfg)).alias("legacy_package"),
                 *tier_sums(cfg),
                 P.count_where(F.col("package_id").isNull()).alias("no_service")))


def package_tier_audit(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Every package, and every unknown package id a V2 lease uses, checked against the
    tier naming rule, with its number of V2 leases."""
    counts = v2_lease_counts(t, cfg, keys={"package_id": F.col("package_id")})
    used = (counts.where(F.col("package_id").isNotNull())
            .groupBy("package_id").agg(F.sum("n").alias("v2_leases")))
    known = t.packages.select(F.col("id").alias("package_id"), F.col("name").alias("package_name"),
                              F.lit(True).alias("known"))
    tiers = sum((F.coalesce(P.tier_hit(p), F.lit(False)).cast("int") for p in cfg.tier_phrases),
                F.lit(0))
    return (known.join(used, "package_id", "full")
            .select("package_id", "package_name",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known"),
                    tiers.cast("int").alias("tiers"),
                    P.legacy_package(cfg).alias("legacy"),
                    F.coalesce(F.col("v2_leases"), F.lit(0)).cast("bigint").alias("v2_leases")))


# Combined datasets ---------------------------------------------------------------
#
# The six parts A-F each have at most one row per month. A is the new-contract
# table, B the eligible-employee table; C-F are all read from the single V2 lease
# aggregate: C has a month when it has current or no-package leases, D whenever it
# has V2 leases, E when it has such leases under optional contracts, F whenever it
# has optional-contract leases. Both datasets are computed from one union of A, B
# and that aggregate, grouped by month, so the leases are scanned once.

PART_COLUMNS = {
    "a": ("new_contracts", "new_employees"),
    "b": ("eligible_employees",),
    "c": ("leases",),
    "d": ("basis", "komfort", "unlimited", "no_service"),
    "e": ("leases_opt",),
    "f": ("basis_opt", "komfort_opt", "unlimited_opt", "no_service_opt"),
}


def _by_month(t: Tables, cfg: Config, lease: DataFrame | None) -> DataFrame:
    """One row per month value (NULL included) with every part's measures and a
    ``has_<part>`` flag telling whether that part has a row for the month."""
    lease = v2_monthly(t, cfg) if lease is None else lease
    a = new_contracts_monthly(t, cfg).withColumn("has_a", F.lit(True))
    b = eligible_employees_monthly(t, cfg).withColumn("has_b", F.lit(True))
    cf = lease.select("month", *LEASE_MEASURES,
                      (F.col("leases") > 0).alias("has_c"), F.lit(True).alias("has_d"),
                      (F.col("leases_opt") > 0).alias("has_e"), (F.col("opt_rows") > 0).alias("has_f"))
    union = a.unionByName(b, allowMissingColumns=True).unionByName(cf, allowMissingColumns=True)
    flags = [f"has_{p}" for p in PART_COLUMNS]
    return union.groupBy("month").agg(
        *[F.max(c).alias(c) for c in DATASET_COLUMNS[1:]],
        *[F.coalesce(F.max(f), F.lit(False)).alias(f) for f in flags])


def _row(month, parts: str) -> Column:
    """An output row holding the measures of ``parts`` (where that part has the
    month) and NULL elsewhere."""
    part_of = {c: p for p, cols in PART_COLUMNS.items() for c in cols}
    fields = [month.cast("date").alias("month")]
    for c in DATASET_COLUMNS[1:]:
        p = part_of[c]
        value = F.when(F.col(f"has_{p}"), F.col(c)) if p in parts else F.lit(None)
        fields.append(value.cast("bigint").alias(c))
    return F.struct(*fields)


def current_conversion_aligned(t: Tables, cfg: Config = DEFAULT,
                               lease: DataFrame | None = None) -> DataFrame:
    """The parts with exactly one row per month value, NULL month included.

    ``lease`` may supply the V2 monthly aggregate, for example one maintained by a
    stream; by default it is computed from ``t.leases``.
    """
    return (_by_month(t, cfg, lease).select(F.inline(F.array(_row(F.col("month"), "abcdef"))))
            .orderBy(F.asc_nulls_last("month")))


def current_conversion_dataset(t: Tables, cfg: Config = DEFAULT,
                               lease: DataFrame | None = None) -> DataFrame:
    """The parts combined by the dashboard's chain of full outer joins.

    The chain joins the parts by plain equality (NULL never matches):
    B on A's month, C on the first non-NULL month of A and B, D on that of A, B, C,
    E on that of A, B, and F on that of A, B, E, and shows A's month only. Since
    every part has at most one row per month, the chain's rows follow from which
    parts have a month, and are built here in one pass instead of five joins:

    - a month of A or B: one row with every part's values, labelled if A has it;
    - any other month: one row for C with D, and one for E with F, each unlabelled
      and present when either of its parts has the month;
    - the NULL month: one row per part that has a NULL-month group.
    """
    has = {p: F.col(f"has_{p}") for p in PART_COLUMNS}
    m = F.col("month")
    no_month = F.lit(None)
    in_ab = has["a"] | has["b"]
    candidates = [
        (m.isNotNull() & in_ab, _row(F.when(has["a"], m), "abcdef")),
        (m.isNotNull() & ~in_ab & (has["c"] | has["d"]), _row(no_month, "cd")),
        (m.isNotNull() & ~in_ab & (has["e"] | has["f"]), _row(no_month, "ef")),
        *[(m.isNull() & has[p], _row(no_month, p)) for p in PART_COLUMNS],
    ]
    rows = F.filter(F.array(*[F.when(cond, row) for cond, row in candidates]),
                    lambda r: r.isNotNull())
    return (_by_month(t, cfg, lease).select(F.inline(rows))
            .orderBy(F.asc_nulls_last("month")))
