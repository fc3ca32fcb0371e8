"""Laws that hold between reports, on the regular extracts and on the odd copy."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT
from service_adoption.plans import concentration, current, legacy, rollout
from service_adoption.sources.tables import read_tables
from tests.conftest import data_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    return read_tables(spark, data_folder(request.param))


def totals(df, cols):
    return df.agg(*[F.sum(c).alias(c) for c in cols]).first().asDict()


def test_legacy_leases_are_the_sum_of_their_splits(t):
    rows = legacy.legacy_conversion_dataset(t).collect()
    for r in rows:
        assert r.leases == r.inspection + r.full_service + r.no_service
        if r.leases_opt is not None:
            assert r.leases_opt == r.inspection_opt + r.full_service_opt + r.no_service_opt
            assert r.leases_opt <= r.leases and r.inspection_opt <= r.inspection
            assert r.full_service_opt <= r.full_service and r.no_service_opt <= r.no_service


def test_packages_by_month_is_packages_by_instant_summed(t):
    by_instant = (legacy.legacy_packages_by_instant(t).groupBy("month", "package_id")
                  .agg(F.sum("leases").alias("leases")))
    by_month = legacy.legacy_packages_by_month(t).select("month", "package_id", "leases")
    assert sorted(by_instant.collect()) == sorted(by_month.collect())


def test_chained_and_aligned_current_datasets_have_equal_totals(t):
    cols = list(current.DATASET_COLUMNS[1:])
    assert totals(current.current_conversion_dataset(t), cols) == totals(
        current.current_conversion_aligned(t), cols)


def test_aligned_dataset_has_one_row_per_month(t):
    df = current.current_conversion_aligned(t)
    assert df.count() == df.select("month").distinct().count()


def test_leases_without_service_equals_monthly_no_service(t):
    assert current.leases_without_service(t).first().leases == totals(
        current.current_package_split(t), ["no_service"])["no_service"]


def test_largest_running_total_is_the_employee_total_when_top_k_covers_all(t):
    cfg = dataclasses.replace(DEFAULT, top_k=10_000_000)
    top = concentration.cumulative_employees(t, cfg).agg(F.max("cumulative_employees")).first()[0]
    assert top == concentration.total_eligible_employees(t).first().employees
    hist = concentration.employee_size_histogram(t).agg(F.max("cumulative_employees")).first()[0]
    assert hist == top


def test_consent_overview_counts_the_consent_dataset(t):
    assert totals(rollout.consent_overview(t), ["contracts"])["contracts"] == rollout.consent_dataset(t).count()


def test_coverage_approx_equals_exact(t):
    assert concentration.employee_coverage_approx(t).collect() == concentration.employee_coverage(t).collect()


def test_quantiles_are_within_the_rank_error(t):
    sizes = sorted(r[0] for r in t.contracts.select("employee_count").collect() if r[0] is not None)
    n = len(sizes)
    for r in concentration.contract_size_quantiles_approx(t).collect():
        positions = [i + 1 for i, v in enumerate(sizes) if v == r.employee_count]
        assert positions and min(abs(p - r.quantile * n) for p in positions) <= 0.001 * n + 1
