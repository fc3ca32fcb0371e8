"""Worked results on the hand fixture, row order included where a report is ordered."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest

from service_adoption.config import DEFAULT
from service_adoption.plans import concentration, current, employers, legacy, quality, rates, rollout
from tests.fixture_tables import fixture_tables

D = dt.date
JUN, JUL, AUG, SEP, DEC = (D(2025, m, 1) for m in (6, 7, 8, 9, 12))


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_legacy_conversion_dataset_keeps_null_for_months_without_optional_leases(t):
    assert rows(legacy.legacy_conversion_dataset(t)) == [
        (JUL, 3, 3, 2, 0, 1, 2, 0, 1),
        (AUG, 1, None, 0, 1, 0, None, None, None),
    ]


def test_legacy_parts(t):
    assert sorted(rows(legacy.legacy_leases_monthly(t))) == [(JUL, 3), (AUG, 1)]
    assert rows(legacy.legacy_leases_monthly_optional(t)) == [(JUL, 3)]
    assert sorted(rows(legacy.legacy_package_split(t))) == [(JUL, 2, 0, 1), (AUG, 0, 1, 0)]
    assert rows(legacy.legacy_package_split_optional(t)) == [(JUL, 2, 0, 1)]


ALIGNED = [
    (JUN, 1, 20, None, None, None, None, None, None, None, None, None, None, None),
    (JUL, None, None, 50, 3, 2, 0, 1, 0, 1, 0, 1, 0, 0),
    (SEP, None, None, None, 1, 1, 0, 0, 0, 1, 0, 0, 0, 1),
    (DEC, None, None, None, None, None, None, None, None, None, None, None, None, None),
    (None, None, None, 20, 1, 1, 1, 0, 0, 0, 1, 0, 0, 0),
]


def test_current_conversion_aligned(t):
    assert rows(current.current_conversion_aligned(t)) == ALIGNED


def test_current_conversion_dataset_splits_rows_like_the_join_chain(t):
    got = rows(current.current_conversion_dataset(t))
    assert len(got) == 10
    assert [r[0] for r in got] == [JUN] + [None] * 9
    # Same values as the aligned form, spread over more rows.
    for col in range(1, 14):
        assert (sum(r[col] or 0 for r in got) == sum(r[col] or 0 for r in ALIGNED))


def test_rollout_reports(t):
    assert rows(rollout.opt_out_contract_count(t)) == [(2,)]
    assert len(rows(rollout.consent_dataset(t))) == 5
    assert rows(rollout.missing_consent_option(t)) == [(2, None, "Beta")]
    assert rows(rollout.weekly_migrations(t)) == [(2025, 1, 2), (2025, 28, 1)]
    assert rows(rollout.change_type_listing(t)) == [(1, "TRANSFER", "Transfer", 10)]


def test_iso_year_moves_late_december_into_next_year(t):
    assert rows(rollout.weekly_migrations_iso(t)) == [(2025, 1, 1), (2025, 28, 1), (2026, 1, 1)]


def test_split_and_package_listings(t):
    assert rows(legacy.legacy_split_all_contracts(t)) == [
        (JUL, 3, 1, 2), (AUG, 0, 1, 0), (SEP, 0, 0, 1)]
    assert sorted(rows(legacy.legacy_packages_by_instant(t))) == [
        (JUN, 1, 1, "Plan Inspection"), (JUN, 1, 1, "Plan Inspection"), (JUL, 1, 3, "Plan FullService")]
    assert rows(legacy.legacy_packages_by_month(t)) == [
        (JUN, 1, "Plan Inspection", 2), (JUL, 3, "Plan FullService", 1)]


def test_lease_counts(t):
    assert rows(current.leases_without_service_naive(t)) == [(1,)]
    assert rows(current.leases_without_service(t)) == [(2,)]
    assert sorted(rows(current.current_leases_by_state(t))) == [(1, "ending"), (6, "active")]


def test_legacy_package_audit_finds_lease_i_only(t):
    got = quality.legacy_package_audit(t).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.lease_name, r.partner_name, r.seconds_since_signing, r.days_since_service_start) == (
        "i", "Gamma", 37_800_000, 2)
    assert r.change_type_id is None and r.change_type_name is None


def test_largest_contracts(t):
    cfg = dataclasses.replace(DEFAULT, top_k=3)
    assert sorted(rows(concentration.top_contracts_by_version(t, cfg)), key=str) == sorted(
        [(2, 150, "1.0"), (0, None, "2.0")], key=str)
    detail = rows(concentration.top_contracts_detail(t, cfg))
    assert [(r[0], r[1]) for r in detail] == [(1, 5), (2, 1), (3, 2)]


def test_cumulative_employees_share_totals_between_ties(t):
    cfg = dataclasses.replace(DEFAULT, top_k=4)
    assert rows(concentration.cumulative_employees(t, cfg)) == [(None,), (700,), (600,), (500,)]
    assert rows(concentration.total_eligible_employees(t)) == [(720,)]


def test_employee_coverage(t):
    assert rows(concentration.employee_coverage(t)) == [(100, 2, 600)]
    assert rows(concentration.employee_coverage_approx(t)) == [(100, 2, 600)]


def test_conversion_rates_any_package(t):
    r = rates.conversion_rates(legacy.legacy_conversion_dataset(t), current.current_conversion_aligned(t))
    got = {(x.version, x.month): (x.booked, x.leases) for x in r.collect()
           if x.package == "any" and x.scope == "all" and x.month in (JUL, AUG)}
    assert got[("legacy", JUL)] == (2, 3)
    assert got[("legacy", AUG)] == (1, 1)
    assert got[("current", JUL)] == (1, 3)


def as_of(day):
    return dataclasses.replace(DEFAULT, as_of=day)


def unordered(df):
    """Rows in the order of their values, NULLs first."""
    return sorted(rows(df), key=lambda r: [(v is not None, v) for v in r])


def test_week_buckets_inside_the_reporting_month(t):
    monday = D(2025, 6, 23)
    assert unordered(legacy.legacy_leases_mixed_grain(t, as_of(D(2025, 6, 30)))) == [(monday, 3), (JUL, 1)]
    assert unordered(legacy.legacy_leases_mixed_grain(t)) == [(JUN, 3), (JUL, 1)]
    assert rows(current.new_contracts_mixed_grain(t, as_of(D(2025, 6, 1)))) == [(monday, 1, 20)]
    # Sunday the 20th and Monday the 21st fall into different weeks.
    assert unordered(current.current_leases_mixed_grain(t, as_of(D(2025, 7, 31)))) == [
        (JUN, 1), (D(2025, 7, 7), 1), (D(2025, 7, 14), 1), (D(2025, 7, 21), 1), (AUG, 1)]
    assert unordered(current.eligible_employees_mixed_grain(t, as_of(D(2025, 7, 1)))) == [
        (None, 20), (D(2025, 7, 7), 50), (DEC, None)]


def test_leases_created_on_the_service_start_day_are_left_out(t):
    assert unordered(legacy.legacy_leases_excluding_start_day(t)) == [(JUL, 3), (AUG, 1)]
    # Lease g was created on its employer's consent day.
    assert unordered(current.current_leases_excluding_start_day(t)) == [(None, 1), (JUL, 2), (SEP, 1)]


def test_splits_by_package_and_version(t):
    assert unordered(legacy.legacy_contract_tier_split(t)) == [(JUN, 0, 0, 0, 1), (JUL, 0, 0, 0, 0)]
    assert unordered(current.current_leases_by_package(t)) == [
        (None, None, 2), (1, "Plan Inspection", 1), (3, "Plan FullService", 1), (4, "Plan Basis", 1),
        (5, "Plan Komfort", 1), (8, None, 1)]
    # Lease d, created at eight on the cutover day, passes the gate at midnight.
    assert unordered(current.lease_split_by_version(t)) == [("1.0", 5, 4, 0, 0, 0, 1), ("2.0", 7, 2, 1, 1, 0, 2)]
    assert unordered(current.package_tier_audit(t)) == [
        (1, "Plan Inspection", True, 0, True, 1), (2, "Plan Other", True, 0, False, 0),
        (3, "Plan FullService", True, 0, True, 1), (4, "Plan Basis", True, 1, False, 1),
        (5, "Plan Komfort", True, 1, False, 1), (6, "Plan Unlimited", True, 1, False, 0),
        (7, "Plan Komfort Plus", True, 1, False, 0), (8, None, False, 0, False, 1)]


def test_eligible_employees_over_time(t):
    assert rows(current.eligible_employees_cumulative(t)) == [(JUL, 50, 50), (DEC, None, 50)]
    # Contract 4, signed on the cutover day itself, is no migrated one.
    assert unordered(current.eligible_employees_migrated(t)) == [(JUL, 1, 50), (DEC, 1, None)]


def test_employer_views(t):
    assert unordered(employers.employer_migration_status(t)) == [
        (1, "Alpha", 2, 1, 1, 1, 120, 20, 3, 1), (2, "Beta", 2, 1, 1, 0, 50, None, 1, 0),
        (3, "Gamma", 1, 0, 1, 1, 50, 50, 0, 6)]
    assert rows(employers.booking_rate_by_size_band(t)) == [("10-99", 2, 7, 5, 5 / 7)]
    assert unordered(employers.time_to_first_lease(t)) == [
        (D(2025, 1, 1), 1, 0, None, 0, 0), (JUL, 1, 1, 0.0, 1, 1), (DEC, 1, 0, None, 0, 0)]


def test_employers_entered_more_than_once(spark):
    """Made-up names: composed and decomposed letters, case, white space and sharp s agree; accents count."""
    partners = spark.createDataFrame(
        [(5, "M\u00fcller  GmbH"), (2, " mu\u0308ller\u00a0gmbh\t"), (3, "Muller GmbH"), (7, "Stra\u00dfe"), (8, "STRASSE"),
         (9, None), (10, " "), (11, "")], "id long, name string")
    contracts = spark.createDataFrame(
        [(1, 5, 10), (2, 2, None), (3, 2, 7), (4, 9, None), (5, None, 100), (6, 99, 100)],
        "id long, partner_id long, authorised_employee_count int")
    mapping = employers.employer_mapping(partners)
    assert {r.id: r.employer_id for r in mapping.collect()} == {5: 2, 2: 2, 3: 3, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11}
    got = {r.employer_id: tuple(r)[2:] for r in employers.employer_master(mapping, contracts).collect()}
    assert got == {2: (2, 3, 17), 3: (1, 0, 0), 7: (2, 0, 0), 9: (1, 1, 0), 10: (1, 0, 0), 11: (1, 0, 0)}
