"""Roll-out figures: consent of the employers signed before the cutover, their weekly
migration to the current offer, and the lookup listings the dashboard shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT, Config
from service_adoption.functions import predicates as P
from service_adoption.sources.tables import Tables


def opt_out_contract_count(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Contracts signed before the cutover whose employer opted out (exact text match)."""
    return (t.contracts.where(P.signed_before_cutover(cfg)
                              & (F.col("consent_option") == F.lit(cfg.opt_out_value)))
            .agg(F.count(F.lit(1)).alias("contracts")))


def consent_dataset(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Consent fields of every contract signed before the cutover; repeats kept."""
    return (t.contracts.where(P.signed_before_cutover(cfg))
            .select("consent_option", "consent_status", "version", "consent_date", "sign_date"))


def consent_overview(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Contracts signed before the cutover per version, consent option and status."""
    return (t.contracts.where(P.signed_before_cutover(cfg))
            .groupBy("version", "consent_option", "consent_status")
            .agg(F.count(F.lit(1)).alias("contracts")))


def _pre_cutover_current(t: Tables, cfg: Config) -> DataFrame:
    return t.contracts.where(P.signed_before_cutover(cfg)
                             & (F.col("version") == F.lit(cfg.current_version)))


def weekly_migrations(t: Tables, cfg: Config = DEFAULT, iso_year: bool = False) -> DataFrame:
    """Current-offer contracts signed before the cutover per consent week.

    ``year`` is the calendar year by default, so 2025-12-29 falls in (2025, 1);
    ``iso_year=True`` uses the ISO week-numbering year instead.
    """
    d = F.col("consent_date")
    year = F.expr("extract(YEAROFWEEK FROM consent_date)") if iso_year else F.year(d)
    return (_pre_cutover_current(t, cfg)
            .groupBy(year.cast("int").alias("year"), F.weekofyear(d).cast("int").alias("week"))
            .agg(F.count(F.lit(1)).alias("contracts"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("week")))


def weekly_migrations_iso(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return weekly_migrations(t, cfg, iso_year=True)


def missing_consent_option(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Current-offer contracts signed before the cutover without a consent option,
    with their employer's name; unknown employers drop out."""
    contracts = _pre_cutover_current(t, cfg).where(F.col("consent_option").isNull())
    partners = t.partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"))
    return contracts.join(partners, "partner_id").select("partner_id", "consent_option",
                                                         "partner_name")


def change_type_listing(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """The change-type lookup table as stored."""
    return t.change_types.select("id", "code", "name", "sequence")
