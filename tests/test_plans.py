"""Physical-plan properties: one lease scan per dataset, no Python on the data path,
no nested-loop or Cartesian joins, and windows that sit above aggregates."""

from __future__ import annotations

import contextlib
import io

import pytest

from service_adoption import jobs
from service_adoption.plans import current, legacy
from service_adoption.sources.tables import read_tables
from tests.conftest import data_folder

REPORTS = [
    "legacy_conversion_dataset", "legacy_leases_monthly", "legacy_package_split",
    "legacy_leases_excluding_start_day", "legacy_leases_mixed_grain", "legacy_split_all_contracts",
    "legacy_packages_by_instant", "legacy_packages_by_month", "legacy_contract_tier_split",
    "new_contracts_monthly", "eligible_employees_cumulative", "current_leases_monthly",
    "current_package_split", "current_leases_by_package", "leases_without_service",
    "lease_split_by_version", "package_tier_audit", "current_conversion_dataset",
    "current_conversion_aligned", "conversion_rates", "weekly_migrations", "missing_consent_option",
    "top_contracts_detail", "cumulative_employees", "employee_coverage", "employee_coverage_approx",
    "employee_size_histogram", "contract_size_quantiles_approx", "legacy_package_audit",
    "orphan_lease_audit", "duplicate_key_audit", "contract_history", "lease_state_upsert",
    "consent_lag_by_month", "booking_before_after_migration", "offer_adoption_history",
    "bookings_by_offer_at_booking", "package_retention",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")
BAD_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def report(spark, name):
    return getattr(jobs, name)(spark, data_folder("sf0.001"))


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_nested_loop_joins(spark, name):
    plan = plan_of(report(spark, name))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in BAD_JOINS if n in plan]


DATASETS = {
    "legacy_conversion_dataset": legacy.legacy_conversion_dataset,
    "current_conversion_dataset": current.current_conversion_dataset,
    "current_conversion_aligned": current.current_conversion_aligned,
    "current_package_split": current.current_package_split,
}


@pytest.mark.parametrize("name", sorted(DATASETS))
def test_dataset_scans_leases_once(spark, name):
    plan = plan_of(DATASETS[name](read_tables(spark, data_folder("sf0.001"))))
    scans = [line for line in plan.splitlines()
             if line.startswith("Location:") and "lr_contract_leasing" in line]
    assert len(scans) == 1


def test_filters_and_columns_reach_the_lease_scan(spark):
    plan = plan_of(legacy.legacy_conversion_dataset(read_tables(spark, data_folder("sf0.001"))))
    scan = plan[plan.index("lr_contract_leasing"):]
    assert "PushedFilters: [IsNotNull(start_leasing), In(state, [active,ending]), IsNull(elv_change_type_id)" in scan
    read_schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema:"))
    assert "name" not in read_schema and "write_date" not in read_schema


def test_running_total_window_is_above_the_histogram(spark):
    plan = plan_of(report(spark, "cumulative_employees"))
    physical = plan.split("\n\n")[0]
    assert "Window" in physical and "HashAggregate" in physical
    lines = physical.splitlines()
    first_window = next(i for i, line in enumerate(lines) if "Window" in line)
    assert any("HashAggregate" in line for line in lines[first_window:])


def test_leases_are_shuffled_once(spark):
    """With broadcasts off, as for large contract tables, only the join moves lease rows."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        physical = plan_of(legacy.legacy_leases_monthly(read_tables(spark, data_folder("sf0.001")))).split("\n\n")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = physical.splitlines()
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    assert sum("Exchange" in line for line in lines[join:]) == 2  # one for the leases, one for the contracts
    assert sum("Aggregate" in line for line in lines[join:]) == 0
