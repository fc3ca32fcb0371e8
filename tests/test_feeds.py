"""Worked results of the feed merges on made-up changes and events: ties at one instant,
redeliveries that lost fields, late arrivals, deletes and repeated states."""

from __future__ import annotations

import datetime as dt

import pytest

from service_adoption.plans import changefeed
from service_adoption.sources import schemas


def day(n, hour=0):
    return dt.datetime(2025, 1, n, hour)


def frame(spark, schema, rows):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def changes(spark):
    def change(seq, contract, op, changed, received, version=None):
        return {"change_seq": seq, "contract_id": contract, "op": op, "changed_at": changed, "received_at": received,
                "bike_services_version": version}
    return frame(spark, schemas.CONTRACT_CHANGES, [
        change(1, 1, "u", day(10), day(11), "late"),
        change(3, 2, "u", day(12), day(13), "winner"), change(2, 2, "u", day(12), day(14), "loser"),
        change(3, 2, "u", day(12), day(20)),  # a redelivery without its fields
        change(4, 3, "c", day(5), day(6), "new"),
        change(6, 4, "d", day(7), day(7)), change(5, 4, "c", day(6), day(9), "gone"),
    ])


def test_contract_snapshot_upsert(spark, changes):
    base = frame(spark, schemas.LR_CONTRACT, [
        {"id": i, "bike_services_version": "base", "state_id": 5, "write_date": day(10)} for i in (1, 2, 9)])
    merged = changefeed.contract_snapshot_upsert(base, changes)
    # Contract 1's change is no later than its row, so the row stays.
    assert {r.id: (r.bike_services_version, r.write_date) for r in merged.collect()} == {
        1: ("base", day(10)), 2: ("winner", day(12)), 3: ("new", day(5)), 9: ("base", day(10))}
    again = changefeed.contract_snapshot_upsert(merged, changes)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_contract_history(changes):
    got = {(r.contract_id, r.change_seq): (r.valid_from, r.valid_to, r.is_current, r.bike_services_version)
           for r in changefeed.contract_history(changes).collect()}
    assert got == {(1, 1): (day(10), None, True, "late"), (2, 3): (day(12), None, True, "winner"),
                   (3, 4): (day(5), None, True, "new"), (4, 5): (day(6), day(7), False, "gone")}


@pytest.fixture(scope="module")
def events(spark):
    def event(i, lease, kind, at, received, state=None, package=None):
        return {"event_id": i, "lease_id": lease, "event_type": kind, "event_time": at, "received_at": received,
                "state": state, "service_configuration_id": package, "source": "made-up"}
    return frame(spark, schemas.LEASING_EVENTS, [
        event(1, 1, "created", day(1), day(1), "offer"),
        event(2, 1, "state_changed", day(2), day(3), "active"), event(2, 1, "state_changed", day(2), day(2), "active"),
        event(3, 1, "state_changed", day(4), day(4), "active"),  # repeats the state
        event(5, 1, "state_changed", day(6), day(6), "ended"), event(4, 1, "state_changed", day(6), day(9), "ending"),
        event(6, 1, "package_booked", day(5), day(5), package=4), event(7, 1, "package_cancelled", day(7), day(7)),
        event(8, 2, "state_changed", day(8), day(8), "active"), event(9, 2, "package_booked", day(9), day(9), package=5),
        event(10, 77, "created", day(9), day(9), "offer"),
    ])


def test_lease_event_dedup(events):
    got = {r.event_id: r.received_at for r in changefeed.lease_event_dedup(events).collect()}
    assert len(got) == 10 and got[2] == day(2)


def test_lease_state_upsert(spark, events):
    base = frame(spark, schemas.LR_CONTRACT_LEASING, [
        {"id": 1, "name": "a", "create_date": day(1), "state": "offer", "service_configuration_id": 3, "write_date": day(1)},
        {"id": 2, "name": "b", "create_date": day(1), "state": "draft", "write_date": day(8)},
        {"id": 3, "name": "c", "create_date": day(1), "state": "ended", "service_configuration_id": 1, "write_date": day(2)}])
    # Lease 2's state event is no later than its row; lease 77 is unknown.
    assert sorted(map(tuple, changefeed.lease_state_upsert(base, events).collect())) == [
        (1, "ended", None, day(7)), (2, "draft", 5, day(9)), (3, "ended", 1, day(2))]


def test_lease_state_transitions_count_real_changes_only(events):
    month = dt.date(2025, 1, 1)
    assert sorted(map(tuple, changefeed.lease_state_transitions(events).collect()), key=str) == sorted([
        (month, None, "offer", 2), (month, "offer", "active", 1), (month, "active", "ending", 1),
        (month, "ending", "ended", 1), (month, None, "active", 1)], key=str)
