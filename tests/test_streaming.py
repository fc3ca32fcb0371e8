"""Streaming jobs end equal to their batch counterparts after a stop and restart.

The test lands a source table as several files in two parts and runs each job
twice on one checkpoint, then compares the maintained table with the batch job.
"""

from __future__ import annotations

import collections
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from service_adoption.plans import changefeed, current, legacy
from service_adoption.sources.keyed import KeyedTable
from service_adoption.sources.tables import contracts_from_source, read_source, read_tables
from service_adoption.streaming import conversion, events, idle, upserts
from tests.conftest import data_folder
from tests.oracle import assert_same_rows, duckdb_for, rows_of

CHUNKS = 4


def land_in_two_parts(df, landing, start, order_col=None):
    key = F.col(order_col) if order_col else F.xxhash64(*df.columns)
    chunked = df.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy(key)))
    for half in (range(1, CHUNKS // 2 + 1), range(CHUNKS // 2 + 1, CHUNKS + 1)):
        for c in half:
            chunked.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(landing)
        result = start()
        for q in (result if isinstance(result, tuple) else (result,)):
            q.awaitTermination()


def same(a, b):
    assert a.columns == b.columns
    assert collections.Counter(rows_of(a.collect())) == collections.Counter(rows_of(b.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_legacy_conversion_stream_equals_batch(spark, scratch, folder):
    src = data_folder(folder)
    contracts = contracts_from_source(read_source(spark, src, "lr_contract"))
    leases = read_source(spark, src, "lr_contract_leasing")
    land_in_two_parts(leases, f"{scratch}/landing", lambda: conversion.start_legacy_conversion(
        spark, f"{scratch}/landing", contracts, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1))
    same(conversion.legacy_conversion_result(spark, f"{scratch}/out"),
         legacy.legacy_conversion_dataset(read_tables(spark, src)))


def test_current_conversion_stream_equals_batch(spark, scratch):
    src = data_folder("odd")
    t = read_tables(spark, src)
    leases = read_source(spark, src, "lr_contract_leasing")
    land_in_two_parts(leases, f"{scratch}/landing", lambda: conversion.start_current_conversion(
        spark, f"{scratch}/landing", t.contracts, t.packages, f"{scratch}/out", f"{scratch}/ck",
        files_per_batch=1))
    same(conversion.current_conversion_result(spark, f"{scratch}/out", t.contracts, t.packages),
         current.current_conversion_aligned(t))


def test_contract_upsert_stream_equals_batch_merge(spark, scratch):
    src = data_folder("odd")
    base = read_source(spark, src, "lr_contract")
    feed = read_source(spark, src, "contract_changes")
    land_in_two_parts(feed, f"{scratch}/landing", lambda: upserts.start_contract_upsert(
        spark, f"{scratch}/landing", base, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1),
        order_col="received_at")
    same(upserts.merged_table(spark, f"{scratch}/out"),
         changefeed.contract_snapshot_upsert(base, feed))


def test_lease_state_stream_equals_batch_update(spark, scratch):
    src = data_folder("odd")
    base = read_source(spark, src, "lr_contract_leasing")
    feed = read_source(spark, src, "leasing_events")
    land_in_two_parts(feed, f"{scratch}/landing", lambda: upserts.start_lease_state(
        spark, f"{scratch}/landing", base, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1),
        order_col="received_at")
    same(upserts.merged_table(spark, f"{scratch}/out"),
         changefeed.lease_state_upsert(base, feed))


def test_event_daily_counts_each_on_time_event_once(spark, scratch):
    src = data_folder("odd")
    feed = read_source(spark, src, "leasing_events")
    land_in_two_parts(feed, f"{scratch}/landing", lambda: events.start_event_daily(
        spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/late", f"{scratch}/ck",
        files_per_batch=1), order_col="received_at")
    got = events.event_daily_result(spark, f"{scratch}/out")
    # Brute force: earliest delivery per event, on time when within three days.
    first = changefeed.lease_event_dedup(feed)
    on_time = first.where(F.col("received_at") <= F.col("event_time") + F.expr("INTERVAL 3 DAYS"))
    expected = (on_time.groupBy(F.to_date("event_time").alias("event_date"), "event_type")
                .agg(F.count(F.lit(1)).alias("events")))
    same(got, expected)
    late = events.late_events(spark, f"{scratch}/late")
    expected_late = first.where(F.col("received_at") > F.col("event_time") + F.expr("INTERVAL 3 DAYS"))
    assert sorted(r.event_id for r in late.collect()) == sorted(
        r.event_id for r in expected_late.collect())


def test_replayed_batch_rewrites_the_same_version(spark, scratch):
    """Running a finished stream again on its checkpoint processes nothing new."""
    src = data_folder("sf0.001")
    contracts = contracts_from_source(read_source(spark, src, "lr_contract"))
    leases = read_source(spark, src, "lr_contract_leasing")
    def start():
        return conversion.start_legacy_conversion(
            spark, f"{scratch}/landing", contracts, f"{scratch}/out", f"{scratch}/ck")
    land_in_two_parts(leases, f"{scratch}/landing", start)
    before = rows_of(conversion.legacy_conversion_result(spark, f"{scratch}/out").collect())
    start().awaitTermination()
    after = rows_of(conversion.legacy_conversion_result(spark, f"{scratch}/out").collect())
    assert before == after


def test_a_batch_replayed_after_its_table_commit_changes_nothing(spark, scratch, monkeypatch):
    """The stream stops between the table's commit and its own checkpoint's, then runs the batch again."""
    src = data_folder("odd")
    base, feed = read_source(spark, src, "lr_contract"), read_source(spark, src, "contract_changes")
    feed.repartition(3).write.parquet(f"{scratch}/landing")

    def start():
        return upserts.start_contract_upsert(spark, f"{scratch}/landing", base, f"{scratch}/out", f"{scratch}/ck",
                                             files_per_batch=1)
    upsert, done = KeyedTable.upsert, []

    def upsert_then_stop(self, version, *args):
        upsert(self, version, *args)
        if version == 2 and not done:
            done.append(version)
            raise RuntimeError("stopped after the table's commit")

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_stop)
    with pytest.raises(Exception, match="stopped after"):
        start().awaitTermination()
    assert KeyedTable(spark, f"{scratch}/out", "key").latest() == 2
    committed = upserts.merged_table(spark, f"{scratch}/out").count()
    assert committed > 0
    start().awaitTermination()
    same(upserts.merged_table(spark, f"{scratch}/out"), changefeed.contract_snapshot_upsert(base, feed))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_idle_contracts_equal_reference_sql_after_a_stop_and_a_replay(spark, scratch, folder):
    src = data_folder(folder)
    contracts = contracts_from_source(read_source(spark, src, "lr_contract"))
    assert idle.idle_contracts(spark, f"{scratch}/out", contracts).count() == 0
    start = lambda checkpoint: idle.start_idle_contracts(spark, f"{scratch}/landing", f"{scratch}/out", checkpoint, files_per_batch=1)
    land_in_two_parts(read_source(spark, src, "leasing_events"), f"{scratch}/landing", lambda: start(f"{scratch}/ck"), "received_at")
    sql = (Path(idle.__file__).parent / "idle_contracts.sql").read_text()
    assert_same_rows(idle.idle_contracts(spark, f"{scratch}/out", contracts), duckdb_for(src), sql)
    # A lost checkpoint replays everything into the same tables.
    start(f"{scratch}/another").awaitTermination()
    assert_same_rows(idle.idle_contracts(spark, f"{scratch}/out", contracts), duckdb_for(src), sql)
