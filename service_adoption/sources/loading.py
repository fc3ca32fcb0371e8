"""Loading raw extracts into the working tables.

Each load reads a source under its declared schema (failing on a missing column
or a changed type), splits off rows whose id is NULL or repeated into a quarantine
table with a reason, and writes the rest as the working table.
``IncrementalLeaseLoad`` keeps the lease table current by last-write time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from service_adoption.operators.history import latest_by_key
from service_adoption.operators.keys import split_on_key
from service_adoption.sources import schemas
from service_adoption.sources.keyed import KeyedTable
from service_adoption.sources.sinks import write_table
from service_adoption.sources.tables import read_source, renamed

REASONS = {"null_key": "null_id", "repeated_key": "repeated_id"}


def _reasoned(bad: DataFrame) -> DataFrame:
    reason = F.col("reason")
    for k, v in REASONS.items():
        reason = F.when(F.col("reason") == k, F.lit(v)).otherwise(reason)
    return bad.withColumn("reason", reason)


def quarantine_split(df: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    good, bad = split_on_key(df, key)
    return good, _reasoned(bad)


def _load(spark: SparkSession, folder: str, name: str, renames: dict[str, str],
          target: str, quarantine: str) -> DataFrame:
    good, bad = quarantine_split(read_source(spark, folder, name, strict=True))
    write_table(renamed(good, renames), target)
    write_table(bad, quarantine)
    return spark.read.parquet(target)


def load_contracts(spark: SparkSession, folder: str, target: str, quarantine: str) -> DataFrame:
    """Working contract table (renamed, write_date dropped) from ``lr_contract``."""
    return _load(spark, folder, "lr_contract", schemas.CONTRACT_RENAMES, target, quarantine)


def load_leases(spark: SparkSession, folder: str, target: str, quarantine: str) -> DataFrame:
    """Working lease table (renamed, write_date dropped) from ``lr_contract_leasing``."""
    return _load(spark, folder, "lr_contract_leasing", schemas.LEASE_RENAMES, target, quarantine)


LOOKUPS = ("res_partner", "bike_service_configuration", "elv_change_type")


def load_lookups(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Kept and quarantined rows of each lookup table under ``root``, and per table the
    number of rows read, kept and quarantined, counted from what was written."""
    parts = []
    for name in LOOKUPS:
        good, bad = quarantine_split(read_source(spark, folder, name, strict=True))
        write_table(good, f"{root}/{name}")
        write_table(bad, f"{root}/{name}_quarantine")
        written = (spark.read.parquet(f"{root}/{name}").select(F.lit(True).alias("kept"))
                   .unionByName(spark.read.parquet(f"{root}/{name}_quarantine")
                                .select(F.lit(False).alias("kept"))))
        parts.append(written.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("kept")).alias("rows_kept"),
            F.count_if(~F.col("kept")).alias("rows_quarantined"))
            .select(F.lit(name).alias("table_name"), "rows_in", "rows_kept", "rows_quarantined"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Incremental lease load ----------------------------------------------------------

LEASE_COLUMNS = list(schemas.LEASE_RENAMES.values())


def _instant(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal. A Python datetime passed to ``F.lit`` would be read in the
    machine's time zone instead."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


class IncrementalLeaseLoad:
    """Restartable upsert of leases into a working table by last-write time.

    The table keeps each row's write_date, and the greatest one committed is the high-water
    mark. A run reads source rows above the mark (and at most ``span`` above the first of them),
    keeps each lease's latest write, and lays them over the table's older rows.
    A run stopped before its commit leaves table and mark as they were, so the next run reads the
    same rows again: no gaps and no duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, target: str,
                 span: dt.timedelta | None = None):
        self.spark, self.folder, self.span = spark, folder, span
        self.store = KeyedTable(spark, target, "lease_id")

    def mark(self) -> dt.datetime | None:
        rows = self.store.last_changes()
        return None if rows is None else rows.agg(F.max("write_date")).first()[0]

    def table(self) -> DataFrame:
        """The working table; without rows as long as no run has found any."""
        rows = self.store.read()
        if rows is None:
            rows = renamed(read_source(self.spark, self.folder, "lr_contract_leasing").limit(0), schemas.LEASE_RENAMES)
        return rows.select(*LEASE_COLUMNS)

    def run_once(self) -> bool:
        """Loads the next rows; False when the source has nothing above the mark."""
        mark = self.mark()
        rows = read_source(self.spark, self.folder, "lr_contract_leasing")
        rows = rows if mark is None else rows.where(F.col("write_date") > _instant(mark))
        # Starting from the first write above the mark, a quiet period longer than the span
        # doesn't end the catch-up early.
        first = rows.agg(F.min("write_date")).first()[0]
        if first is None:
            return False
        if self.span is not None:
            rows = rows.where(F.col("write_date") <= _instant(first + self.span))
        new = latest_by_key(renamed(rows, schemas.LEASE_RENAMES, keep=("write_date",)), "lease_id", ["write_date"],
                            [c for c in LEASE_COLUMNS if c != "lease_id"]).select(*LEASE_COLUMNS, "write_date")
        self.store.upsert((self.store.latest() or 0) + 1, new)
        reached = self.mark()
        if reached is None or mark is not None and reached <= mark:
            raise RuntimeError(f"the load read rows above {mark} but only reached {reached}")
        return True

    def run_until_current(self) -> int:
        runs = 0
        while self.run_once():
            runs += 1
        return runs


def incremental_lease_load(spark: SparkSession, folder: str, target: str,
                           span: dt.timedelta | None = None) -> DataFrame:
    """Run the incremental load until it has caught up; the working lease table."""
    job = IncrementalLeaseLoad(spark, folder, target, span)
    job.run_until_current()
    return job.table()
