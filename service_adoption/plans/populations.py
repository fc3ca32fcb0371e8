"""Lease populations shared by the conversion reports.

A report filters and narrows the leases in their scan and joins them to the filtered
contracts at once, so lease rows are shuffled at most once; months and packages are
counted after the join, where Spark combines them map-side. One employer's contract
may hold a large share of all leases: its contract row is unique, so adaptive
execution can split that join partition, and broadcasts the contracts when their
measured size allows. The consent gate compares a creation instant with a date at
midnight, and needs only the creation day and whether the lease came after midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from service_adoption.config import Config
from service_adoption.functions import dates
from service_adoption.functions import predicates as P
from service_adoption.sources.tables import Tables


def narrow_leases(leases: DataFrame, where: Column | None, keys: dict[str, Column]) -> DataFrame:
    """Leases matching ``where`` with only what a report counts by.

    Output: contract_id, created_day, after_midnight, *keys, n (1, to be summed).
    """
    rows = leases if where is None else leases.where(where)
    created_day = F.to_date("created_at")
    return rows.select(
        "contract_id", created_day.alias("created_day"),
        (F.col("created_at") > dates.midnight(created_day)).alias("after_midnight"),
        *[c.alias(k) for k, c in keys.items()], F.lit(1).cast("long").alias("n"))


def contract_lease_counts(
    t: Tables,
    cfg: Config,
    *,
    keys: dict[str, Column],
    lease_where: Column | None,
    contract_where: Column | None,
    contract_cols: tuple[str, ...] = (),
    gate: str | None = "fallback",
) -> DataFrame:
    """Narrow leases inner-joined to their contract and filtered by the consent gate.

    gate: ``"fallback"`` keeps leases created after the consent day, or after the
    cutover when the contract has no consent date; ``"consent"`` drops contracts
    without a consent date; ``None`` applies no gate.
    """
    leases = narrow_leases(t.leases, lease_where, keys)
    contracts = t.contracts if contract_where is None else t.contracts.where(contract_where)
    contracts = contracts.select(F.col("id").alias("contract_id"), "consent_date", *contract_cols)
    joined = leases.join(contracts, "contract_id")
    if gate is None:
        return joined
    if gate == "fallback":
        boundary = F.coalesce(F.col("consent_date"), F.lit(cfg.cutover))
    elif gate == "consent":
        boundary = F.col("consent_date")
    else:
        raise ValueError(f"unknown gate {gate!r}")
    return joined.where(dates.created_after(F.col("created_day"), F.col("after_midnight"), boundary))


def v1_lease_counts(t: Tables, cfg: Config, keys: dict[str, Column],
                    contract_cols: tuple[str, ...] = ()) -> DataFrame:
    """Legacy population: live leases starting after the cutover under legacy-offer
    contracts, created after the consent gate."""
    return contract_lease_counts(
        t, cfg, keys=keys,
        lease_where=P.live_lease(cfg) & (F.col("start_date") > F.lit(cfg.cutover)),
        contract_where=F.col("version") == F.lit(cfg.legacy_version),
        contract_cols=contract_cols)


def v2_lease_counts(t: Tables, cfg: Config, keys: dict[str, Column],
                    contract_cols: tuple[str, ...] = ()) -> DataFrame:
    """Current population: live leases under current-offer contracts created after the
    consent gate; no start-date condition."""
    return contract_lease_counts(
        t, cfg, keys=keys,
        lease_where=P.live_lease(cfg),
        contract_where=F.col("version") == F.lit(cfg.current_version),
        contract_cols=contract_cols)


def with_package_names(counts: DataFrame, packages: DataFrame,
                       only_ids: tuple[int, ...] | None = None) -> DataFrame:
    """Adds ``package_name`` to rows keyed by ``package_id``; NULL when absent.

    Called on aggregated rows, so the lookup joins a frame of at most
    (groups x packages) rows and never touches lease rows. When the rows can only
    carry ``only_ids``, the lookup is cut to those ids, a table bounded by their
    number of (unique) ids, and broadcast; rows keyed by few package ids then never
    meet in a shuffle on that key.
    """
    names = packages.select(F.col("id").alias("package_id"), F.col("name").alias("package_name"))
    if only_ids is not None:
        names = F.broadcast(names.where(F.col("package_id").isin(*only_ids)))
    return counts.join(names, "package_id", "left")


def tier_sums(cfg: Config, cond: Column | None = None, suffix: str = "") -> list[Column]:
    """One conditional count per tier phrase, named by ``cfg.tier_columns``."""
    out = []
    for phrase, name in zip(cfg.tier_phrases, cfg.tier_columns):
        hit = P.tier_hit(phrase)
        out.append(P.count_where(hit if cond is None else (cond & hit)).alias(name + suffix))
    return out


def _gated_rows(t: Tables, cfg: Config, lease_where: Column, contract_where: Column) -> DataFrame:
    contracts = t.contracts.where(contract_where).select(
        F.col("id").alias("contract_id"), "partner_id", "sign_date", "version", "consent_date",
        "consent_option", "is_mandatory", "employee_count", "state_id")
    boundary = F.coalesce(F.col("consent_date"), F.lit(cfg.cutover))
    return (t.leases.where(lease_where).join(contracts, "contract_id")
            .where(F.col("created_at") > dates.midnight(boundary)))


def v1_leases(t: Tables, cfg: Config) -> DataFrame:
    """The legacy population as rows: lease columns with their contract's columns.

    For ad-hoc questions (extra filters, other groupings); the reports use
    ``v1_lease_counts``, which carries only the columns they count by.
    """
    return _gated_rows(t, cfg, P.live_lease(cfg) & (F.col("start_date") > F.lit(cfg.cutover)),
                       F.col("version") == F.lit(cfg.legacy_version))


def v2_leases(t: Tables, cfg: Config) -> DataFrame:
    """The current population as rows; see ``v1_leases``."""
    return _gated_rows(t, cfg, P.live_lease(cfg), F.col("version") == F.lit(cfg.current_version))
