"""The row-level populations agree with the pre-aggregated ones, and support the
ad-hoc variants the reports leave to callers: extra filters and other groupings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT
from service_adoption.functions import dates
from service_adoption.functions import predicates as P
from service_adoption.plans import current, legacy
from service_adoption.plans.populations import v1_leases, v2_leases
from service_adoption.sources.tables import read_tables
from tests.conftest import data_folder
from tests.fixture_tables import fixture_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    return read_tables(spark, data_folder(request.param))


def test_row_populations_match_the_monthly_reports(t):
    by_month = (v1_leases(t, DEFAULT).groupBy(dates.month_start("start_date").alias("month"))
                .agg(P.count_where(P.legacy_or_no_package(DEFAULT), F.lit(1)).alias("leases")))
    assert sorted(by_month.collect()) == sorted(legacy.legacy_leases_monthly(t).collect())
    assert v2_leases(t, DEFAULT).where(F.col("package_id").isNull()).count() == (
        current.leases_without_service(t).first().leases)


def test_extra_filters_on_the_population(spark):
    t = fixture_tables(spark)
    v1 = v1_leases(t, DEFAULT)
    # Only legacy packages; only contracts signed before the cutover; consent option present.
    assert v1.where(P.legacy_package(DEFAULT)).count() == 3
    assert v1.where(P.signed_before_cutover(DEFAULT)).count() == 4
    assert v2_leases(t, DEFAULT).where(F.col("consent_option").isNotNull()).count() == 6


def test_employee_sum_conditional_on_version(spark):
    t = fixture_tables(spark)
    got = {r.month: (r.eligible_employees_v2, r.eligible_employees_all)
           for r in current.eligible_employees_by_version(t).collect()}
    # Contract 4 (current offer, 20 employees) has no consent date; contracts 1 and 2
    # (legacy offer) add 0 to the current-offer sum but count in the total.
    assert got[None] == (20, 170)
