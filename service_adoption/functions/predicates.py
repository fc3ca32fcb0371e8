"""Row predicates shared by the reports, written as Catalyst expressions.

SQL's three-valued logic is kept on purpose: a NULL input makes a predicate NULL,
which ``where`` drops and ``when`` treats as false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from service_adoption.config import Config


def live_lease(cfg: Config, state: str = "state", change_type_id: str = "change_type_id") -> Column:
    """The lease is in a live state and was never changed."""
    return F.col(state).isin(*cfg.live_lease_states) & F.col(change_type_id).isNull()


def running_contract(cfg: Config, state_id: str = "state_id") -> Column:
    return F.col(state_id).isin(*cfg.running_contract_states)


def service_optional(is_mandatory: str = "is_mandatory") -> Column:
    """Service is not mandatory under the contract; NULL does not qualify."""
    return F.col(is_mandatory) == F.lit(False)


def legacy_package(cfg: Config, package_id: str = "package_id") -> Column:
    return F.col(package_id).isin(*cfg.legacy_packages)


def legacy_or_no_package(cfg: Config, package_id: str = "package_id") -> Column:
    return F.col(package_id).isNull() | legacy_package(cfg, package_id)


def current_or_no_package(cfg: Config, package_id: str = "package_id") -> Column:
    """No package, or any package that is not a legacy one (unknown ids included)."""
    return F.col(package_id).isNull() | ~legacy_package(cfg, package_id)


def tier_hit(phrase: str, package_name: str = "package_name") -> Column:
    """Case-sensitive substring test of a tier phrase against a package name."""
    return F.col(package_name).contains(phrase)


def signed_before_cutover(cfg: Config, sign_date: str = "sign_date") -> Column:
    return F.col(sign_date) < F.lit(cfg.cutover)


def count_where(cond: Column, weight: str | Column = "n") -> Column:
    """Sum of ``weight`` over rows where ``cond`` holds; 0 when none does."""
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.sum(F.when(cond, w).otherwise(F.lit(0)))
