"""Package booking rates of both offers, the figures the dashboard plots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT, Config

LEGACY_PACKAGES = ("inspection", "full_service", "no_service")


def _long(df: DataFrame, version: str, packages: tuple[str, ...], any_of: tuple[str, ...]) -> DataFrame:
    """One row per source row, scope and package, via a single ``stack``."""
    entries = []
    for scope, suffix, base in (("all", "", "leases"), ("optional", "_opt", "leases_opt")):
        for p in packages:
            entries.append((scope, p, F.col(p + suffix), F.col(base)))
        total = None
        for p in any_of:
            total = F.col(p + suffix) if total is None else total + F.col(p + suffix)
        entries.append((scope, "any", total, F.col(base)))
    args = []
    for scope, package, booked, leases in entries:
        args += [F.lit(scope), F.lit(package), booked.cast("bigint"), leases.cast("bigint")]
    stacked = df.select("month", F.stack(F.lit(len(entries)), *args).alias(
        "scope", "package", "booked", "leases"))
    return stacked.select(
        F.lit(version).alias("version"), "scope", "month", "package", "booked", "leases",
        F.when(F.col("leases") != 0, F.col("booked").cast("double") / F.col("leases").cast("double"))
        .alias("rate"))


def conversion_rates(legacy_dataset: DataFrame, current_aligned: DataFrame,
                     cfg: Config = DEFAULT) -> DataFrame:
    """Booking rate per month, offer, scope and package.

    Scope ``all`` divides a package count by ``leases``, scope ``optional`` its
    ``_opt`` count by ``leases_opt``. Package ``any`` sums the packages other than
    no_service. The rate is NULL when either side is NULL or there are no leases.
    """
    current_packages = (*cfg.tier_columns, "no_service")
    legacy = _long(legacy_dataset, "legacy", LEGACY_PACKAGES, LEGACY_PACKAGES[:2])
    current = _long(current_aligned, "current", current_packages, tuple(cfg.tier_columns))
    return legacy.unionByName(current)
