"""Loads with quarantine and schema checks, the incremental load's restart safety,
the CSV export round trip and the all-or-nothing dashboard refresh."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from service_adoption import jobs
from service_adoption.plans import legacy
from service_adoption.sources import loading, sinks
from service_adoption.sources.keyed import KeyedTable
from service_adoption.sources.tables import SchemaMismatch, read_source, read_tables
from tests.conftest import data_folder


def _copy_with(spark, folder, scratch, name, transform):
    """Copy the extracts of ``folder`` into ``scratch``, transforming one table."""
    for t in ("lr_contract", "lr_contract_leasing", "bike_service_configuration", "elv_change_type",
              "res_partner"):
        df = spark.read.parquet(f"{folder}/{t}.parquet")
        (transform(df) if t == name else df).write.parquet(f"{scratch}/{t}.parquet")
    return scratch


def test_load_contracts_quarantines_null_and_repeated_ids(spark, scratch):
    # Made-up dirty rows: a repeated id and a NULL id added to a real extract.
    def dirty(df):
        extra = df.limit(2).withColumn("id", F.when(F.col("id") == F.col("id"), F.lit(None)))
        return df.unionByName(df.limit(1)).unionByName(extra.limit(1))
    src = _copy_with(spark, data_folder("sf0.001"), f"{scratch}/src", "lr_contract", dirty)
    good = loading.load_contracts(spark, src, f"{scratch}/contracts", f"{scratch}/quarantine")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    raw = spark.read.parquet(f"{src}/lr_contract.parquet")
    assert good.count() + bad.count() == raw.count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} == {"null_id", "repeated_id"}
    assert bad.where(F.col("reason") == "repeated_id").count() == 2
    assert "write_date" not in good.columns and "sign_date" in good.columns


def test_load_fails_on_missing_column_or_changed_type(spark, scratch):
    src = _copy_with(spark, data_folder("sf0.001"), f"{scratch}/a", "lr_contract",
                     lambda df: df.drop("state_id"))
    with pytest.raises(SchemaMismatch, match="missing column state_id"):
        loading.load_contracts(spark, src, f"{scratch}/c", f"{scratch}/q")
    src = _copy_with(spark, data_folder("sf0.001"), f"{scratch}/b", "lr_contract_leasing",
                     lambda df: df.withColumn("contract_id", F.col("contract_id").cast("string")))
    with pytest.raises(SchemaMismatch, match="contract_id is string"):
        loading.load_leases(spark, src, f"{scratch}/l", f"{scratch}/q")


def test_load_lookups_counts_add_up(spark, scratch):
    out = {r.table_name: r for r in loading.load_lookups(spark, data_folder("odd"), scratch).collect()}
    assert set(out) == set(loading.LOOKUPS)
    for r in out.values():
        assert r.rows_in == r.rows_kept + r.rows_quarantined


def _holds_every_lease(spark, src, table):
    raw = read_source(spark, src, "lr_contract_leasing")
    assert table.count() == table.select("lease_id").distinct().count() == raw.count()
    mismatched = (table.alias("t").join(raw.alias("r"), F.col("t.lease_id") == F.col("r.id"))
                  .where(F.col("t.name") != F.col("r.name")))
    assert mismatched.count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_incremental_load_is_complete_in_every_time_zone(spark, scratch, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        src = data_folder("sf0.001")
        _holds_every_lease(spark, src, loading.incremental_lease_load(spark, src, scratch, dt.timedelta(days=180)))
    finally:
        monkeypatch.undo()
        time.tzset()


def test_incremental_load_survives_a_stop_before_commit(spark, scratch):
    src = data_folder("sf0.001")
    job = loading.IncrementalLeaseLoad(spark, src, scratch, span=dt.timedelta(days=300))
    assert job.run_once()
    # A run stopped after writing rows of the next version, but before its commit.
    next_version = job.store.latest() + 1
    job.table().limit(5).write.parquet(f"{scratch}/data/{next_version:012d}-stopped/part=0")
    restarted = loading.IncrementalLeaseLoad(spark, src, scratch, span=dt.timedelta(days=300))
    restarted.run_until_current()
    _holds_every_lease(spark, src, restarted.table())


def test_a_run_that_does_not_move_the_mark_fails(spark, scratch, monkeypatch):
    job = loading.IncrementalLeaseLoad(spark, data_folder("sf0.001"), scratch, span=dt.timedelta(days=300))
    monkeypatch.setattr(job.store, "upsert", lambda *_: None)
    with pytest.raises(RuntimeError):
        job.run_until_current()


def test_export_round_trip(spark, scratch):
    t = read_tables(spark, data_folder("odd"))
    df = legacy.legacy_conversion_dataset(t)
    sinks.export_csv(df, f"{scratch}/export", single_file=True)
    sinks.export_csv(df, f"{scratch}/export", single_file=True)
    back = sinks.read_csv(spark, f"{scratch}/export", df.schema)
    assert back.collect() == df.collect()
    header = spark.read.text(f"{scratch}/export").first()[0]
    assert header == ",".join(df.columns)


def test_dashboard_refresh_is_all_or_nothing(spark, scratch):
    src = data_folder("sf0.001")
    out = f"{scratch}/dash"
    first = {r.dataset: r.row_count for r in jobs.dashboard_refresh(spark, src, out).collect()}
    assert set(first) == {"legacy_conversion_dataset", "current_conversion_dataset",
                          "current_conversion_aligned", "conversion_rates"}
    jobs.dashboard_refresh(spark, src, out)
    for name, n in first.items():
        assert spark.read.parquet(f"{out}/{name}").count() == n
    missing = f"{scratch}/missing"
    spark.read.parquet(f"{src}/lr_contract.parquet").write.parquet(f"{missing}/lr_contract.parquet")
    with pytest.raises(Exception):
        jobs.dashboard_refresh(spark, missing, out)
    for name, n in first.items():
        assert spark.read.parquet(f"{out}/{name}").count() == n


def test_export_writes_iso_dates_and_empty_nulls(spark, scratch):
    from tests.fixture_tables import fixture_tables
    df = legacy.legacy_conversion_dataset(fixture_tables(spark))
    sinks.export_csv(df, f"{scratch}/fixture_export", single_file=True)
    lines = [r[0] for r in spark.read.text(f"{scratch}/fixture_export").collect()]
    assert lines == [",".join(df.columns), "2025-07-01,3,3,2,0,1,2,0,1", "2025-08-01,1,,0,1,0,,,"]


def test_versioned_table_ignores_a_version_without_commit(spark, scratch):
    table = sinks.VersionedTable(spark, f"{scratch}/versions")
    assert table.read() is None
    table.write(0, spark.createDataFrame([(1, "a")], "k long, v string"))
    # A writer stopped after the data but before the commit leaves version 0 current.
    spark.createDataFrame([(2, "b")], "k long, v string").write.parquet(f"{scratch}/versions/data/version=1")
    assert table.latest() == 0 and [tuple(r) for r in table.read().collect()] == [(1, "a")]
    table.write(1, spark.createDataFrame([(3, "c")], "k long, v string"))
    assert table.latest() == 1 and table.latest(before=1) == 0


def test_an_earlier_result_can_still_be_read_after_the_next_run(spark):
    for job in (jobs.legacy_conversion_dataset, jobs.contract_snapshot_upsert, jobs.export_conversion_dataset):
        first = job(spark, data_folder("sf0.001"))
        second = job(spark, data_folder("sf0.001"))
        assert first.count() == second.count() > 0


def test_a_merge_rewrites_only_the_parts_it_touches(spark, scratch):
    table = KeyedTable(spark, scratch, "k", parts=8)
    assert table.read() is None
    table.upsert(0, spark.createDataFrame([(i, "old") for i in range(50)], "k long, v string"))
    change = spark.createDataFrame([(7, "new"), (99, "new")], "k long, v string")
    replace = lambda current, new: current.join(new, "k", "left_anti").unionByName(new)
    for _ in range(2):  # a replayed version changes nothing
        touched = table.merge(1, change, replace)
        assert dict(map(tuple, table.read().select("k", "v").collect())) == {i: "old" for i in range(50)} | {7: "new", 99: "new"}
    assert len(touched) <= 2
    for folder in sinks.names_in(spark, f"{scratch}/data"):
        if folder.startswith("000000000001"):
            assert len([n for n in sinks.names_in(spark, f"{scratch}/data/{folder}") if n.startswith("part=")]) <= 2


def _rows_written(spark, table, version):
    folders = [f for f in sinks.names_in(spark, f"{table.path}/data") if f.startswith(f"{version:012d}")]
    return sum(spark.read.parquet(f"{table.path}/data/{f}").count() for f in folders)


def test_an_upsert_writes_what_it_changes_and_leaves_readers_alone(spark, scratch):
    table, expected = KeyedTable(spark, scratch, "k"), {i: "old" for i in range(20_000)} | {None: "old"}
    table.upsert(0, spark.createDataFrame(list(expected.items()), "k long, v string"))
    for version in range(1, 4):
        change = {i: f"new {version}" for i in [None, *range(version * 50, version * 50 + 100)]}
        rows = spark.createDataFrame(list(change.items()), "k long, v string")
        table.upsert(version, rows)
        assert _rows_written(spark, table, version) == 101
        reader, expected = table.read(), expected | change
        table.upsert(version, rows)  # replayed while someone reads
        for found in (reader, table.read()):
            assert sorted(map(repr, map(tuple, found.select("k", "v").collect()))) == sorted(map(repr, expected.items()))
    assert dict(map(tuple, table.read(before=1).select("k", "v").collect()))[60] == "old"


def test_parts_with_many_changes_are_written_anew(spark, scratch):
    table = KeyedTable(spark, scratch, "k", parts=2)
    for version in range(3):
        table.upsert(version, spark.range(version * 10, 100).select(F.col("id").alias("k"), F.lit(version).alias("v")))
    assert {r.k: r.v for r in table.read().collect()} == {i: min(i // 10, 2) for i in range(100)}
    assert all(len(writes) == 1 for writes in table._in_force().values())


def test_incremental_load_goes_on_where_the_last_call_ended(spark, scratch):
    leases = read_source(spark, data_folder("sf0.001"), "lr_contract_leasing")
    middle = leases.agg(F.expr("percentile_approx(unix_micros(cast(write_date as timestamp)), 0.9)")).first()[0]
    early = F.unix_micros(F.col("write_date").cast("timestamp")) <= middle
    source = f"{scratch}/lr_contract_leasing.parquet"
    leases.where(early).write.parquet(source)
    first = jobs.incremental_lease_load(spark, scratch)
    assert first.count() == leases.where(early).select("id").distinct().count()
    leases.where(~early).write.mode("append").parquet(source)
    spark.catalog.refreshByPath(source)
    _holds_every_lease(spark, scratch, jobs.incremental_lease_load(spark, scratch))


@pytest.mark.parametrize("report", [jobs.legacy_leases_monthly_optional, jobs.new_contracts_monthly])
def test_reports_fail_on_a_missing_column(spark, scratch, report):
    src = _copy_with(spark, data_folder("sf0.001"), f"{scratch}/src", "lr_contract",
                     lambda df: df.drop("is_bike_service_mandatory"))
    with pytest.raises(SchemaMismatch, match="is_bike_service_mandatory"):
        report(spark, src)


def test_a_large_part_is_written_by_several_tasks(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).withColumn("text", F.sha2(F.col("id").cast("string"), 256))
        table = KeyedTable(spark, f"{scratch}/table", "id", parts=1)
        table.write_parts(0, rows, {0})
    finally:
        spark.conf.set(size, before)
    assert len(table.read().inputFiles()) > 1 and table.read().count() == 200_000


def test_incremental_load_of_an_empty_extract_gives_an_empty_table(spark, scratch):
    leases = read_source(spark, data_folder("sf0.001"), "lr_contract_leasing")
    leases.limit(0).write.parquet(f"{scratch}/source/lr_contract_leasing.parquet")
    table = loading.incremental_lease_load(spark, f"{scratch}/source", f"{scratch}/table")
    assert table.columns == loading.LEASE_COLUMNS and table.count() == 0
