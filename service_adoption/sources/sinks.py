"""Writing datasets for the dashboard, and tables that each run replaces whole.

``publish`` writes a set of datasets as one refresh. Every dataset is first written to a
folder of its own run; only when all of them are complete do copies take the place of
``<root>/<dataset>``, by renaming. A plain reader of that folder therefore finds one complete
dataset, a failed refresh leaves the previous ones in place, and frames returned by
earlier runs stay readable. Replaced files are left to the storage's retention.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def _store(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of a folder's entries in any store that Spark can reach; none if it doesn't exist."""
    path, store = _store(spark, folder)
    return [entry.getPath().getName() for entry in store.listStatus(path)] if store.exists(path) else []


def _move(spark: SparkSession, source: str, target: str) -> None:
    (path, store), (to, _) = _store(spark, source), _store(spark, target)
    store.mkdirs(to.getParent())
    if not store.rename(path, to):
        raise OSError(f"could not move {source} to {target}")


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the CSV folder at ``path``: a header line, dates as YYYY-MM-DD and NULL
    as an empty field. ``single_file`` keeps row order in one part file and is meant
    for dashboard-sized frames only."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("nullValue", "")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


def new_run_id() -> str:
    """Sortable by time: the newest run has the greatest id."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def publish(spark: SparkSession, datasets: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Replace every dataset under ``root`` in one refresh; the datasets as this run wrote them."""
    run = new_run_id()
    written = {}
    for name, df in datasets.items():
        df.write.parquet(f"{root}/_runs/{run}/{name}")
        written[name] = spark.read.parquet(f"{root}/_runs/{run}/{name}")
    for name, df in written.items():
        df.write.parquet(f"{root}/_ready/{run}/{name}")
    for name in datasets:
        if name in names_in(spark, root):
            _move(spark, f"{root}/{name}", f"{root}/_replaced/{run}/{name}")
        _move(spark, f"{root}/_ready/{run}/{name}", f"{root}/{name}")
    return written


COMMIT = T.StructType([T.StructField("version", T.LongType())])


def _version(commit: str) -> int:
    return int(commit.removeprefix("v").partition("-")[0])


class VersionedTable:
    """A table kept as numbered versions: ``data/version=<n>`` and, written after it,
    ``commits/v<n>``. Version n counts only once its commit exists, so a writer
    stopped mid-write leaves the previous version current, and rewriting version n
    with the same input (a replayed stream batch) changes nothing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def newest_commit(self, before: int | None = None) -> str | None:
        """The name of the newest complete commit, or of the newest for a version below ``before``."""
        commits = f"{self.path}/commits"
        for name in sorted(names_in(self.spark, commits), reverse=True):
            if (before is None or _version(name) < before) and "_SUCCESS" in names_in(self.spark, f"{commits}/{name}"):
                return name
        return None

    def latest(self, before: int | None = None) -> int | None:
        """The newest committed version, or the newest below ``before``."""
        name = self.newest_commit(before)
        return None if name is None else _version(name)

    def read(self, version: int | None = None, before: int | None = None) -> DataFrame | None:
        v = version if version is not None else self.latest(before)
        return None if v is None else self.spark.read.parquet(f"{self.path}/data/version={v}")

    def write(self, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/data/version={version}")
        (self.spark.createDataFrame([(version,)], COMMIT).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/commits/v{version:012d}"))

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version; the table as this run wrote it."""
        latest = self.latest()
        version = 0 if latest is None else latest + 1
        self.write(version, df)
        return self.read(version)
