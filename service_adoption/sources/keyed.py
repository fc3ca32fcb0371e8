"""A table that jobs merge changes into, part by part.

An upsert adds a small file of changed rows to each part it touches, and readers lay them over the
part's older rows. A part whose changes have outgrown those older rows is written anew, so an upsert
costs about what it changes, and reading at most twice the part.

Every write has a folder of its own, and a small commit written after it lists the folders in force.
A run stopped before its commit leaves the previous state in force, and neither later writes nor a
replayed run disturb whoever is reading. Superseded files are left to the storage's retention.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from service_adoption.sources.sinks import VersionedTable, names_in

COMMIT = "part int, version long, folder string, rows long"
# A part is also written anew when its changes lie in more folders than this.
CHANGED_FOLDERS = 20

#: The folders in force of every part, oldest first: (version, folder, rows).
Folders = dict[int, list[tuple[int, str, int]]]


class KeyedTable(VersionedTable):
    """Rows kept in numbered parts. A row's part comes from its key's hash, or from ``part`` if given.

    Files lie in ``data/<write>/part=<part>``; each folder in ``commits`` lists all that is in force.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, parts: int = 16, part: Column | None = None):
        super().__init__(spark, path)
        self.key = key
        self.part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int") if part is None else F.coalesce(part, F.lit(-1))

    def _in_force(self, before: int | None = None) -> Folders:
        name, out = self.newest_commit(before), {}
        if name is not None:
            for r in sorted(self.spark.read.schema(COMMIT).parquet(f"{self.path}/commits/{name}").collect()):
                out.setdefault(r.part, []).append((r.version, r.folder, r.rows))
        return out

    def _files(self, folders: list[tuple[int, str]]) -> DataFrame | None:
        """All rows of the given (part, folder) pairs."""
        paths = [f"{self.path}/data/{folder}/part={part}" for part, folder in folders]
        return self.spark.read.parquet(*paths) if paths else None

    def _rows(self, parts: Folders) -> DataFrame | None:
        """The parts' rows, with each changed one in place of the older rows with its key."""
        rows = self._files([(part, writes[0][1]) for part, writes in parts.items()])
        added = self._files([(part, folder) for part, writes in parts.items() for _, folder, _ in writes[1:]])
        if added is None:
            return rows
        # Names of folders start with their version, so the greatest path holds the newest row.
        newest = added.groupBy(self.key).agg(F.max_by(F.struct(*added.columns), F.col("_metadata.file_path")).alias("_new"))
        changed = newest.select(F.col(self.key).alias("_changed"))
        return (rows.join(changed, rows[self.key].eqNullSafe(changed["_changed"]), "left_anti")
                .unionByName(newest.select("_new.*")))

    def read(self, parts: set[int] | None = None, before: int | None = None) -> DataFrame | None:
        """The newest committed rows, of all or some parts; None if there are none."""
        return self._rows({p: writes for p, writes in self._in_force(before).items() if parts is None or p in parts})

    def last_changes(self) -> DataFrame | None:
        """The rows written by the newest version that changed any, and maybe others of their parts."""
        found = [(version, part, folder) for part, writes in self._in_force().items() for version, folder, _ in writes[-1:]]
        return self._files([(part, folder) for version, part, folder in found if version == max(found)[0]])

    def _write(self, version: int, rows: DataFrame) -> Folders:
        """Writes ``rows`` to a new folder, a large part by several tasks; what each part got."""
        folder = f"{version:012d}-{uuid.uuid4().hex[:12]}"
        target = f"{self.path}/data/{folder}"
        rows.withColumn("part", self.part).hint("rebalance", "part").write.partitionBy("part").parquet(target)
        if not any("part=" in name for name in names_in(self.spark, target)):
            return {}
        counts = self.spark.read.schema("part int").parquet(target).groupBy("part").count().collect()
        return {r[0]: [(version, folder, r[1])] for r in counts}

    def _commit(self, version: int, parts: Folders) -> None:
        entries = [(part, *write) for part, writes in sorted(parts.items()) for write in writes]
        attempt = sum(name.startswith(f"v{version:012d}") for name in names_in(self.spark, f"{self.path}/commits"))
        (self.spark.createDataFrame(entries, COMMIT).coalesce(1)
         .write.parquet(f"{self.path}/commits/v{version:012d}-{attempt:06d}"))

    def upsert(self, version: int, rows: DataFrame) -> None:
        """Writes ``version`` as the newest older one with ``rows`` in place of those with their keys.

        Each key may occur once in ``rows``. Writing a version again replaces it.
        """
        parts = self._in_force(before=version)
        for part, added in self._write(version, rows).items():
            parts[part] = parts.get(part, []) + added
        grown = {part: writes for part, writes in parts.items() if len(writes) > CHANGED_FOLDERS + 1
                 or sum(count for _, _, count in writes[1:]) > writes[0][2]}
        if grown:
            parts |= self._write(version, self._rows(grown))
        self._commit(version, parts)

    def merge(self, version: int, changes: DataFrame,
              apply: Callable[[DataFrame | None, DataFrame], DataFrame]) -> set[int]:
        """Writes ``version`` as the newest older one with ``changes`` applied; the touched parts.

        ``apply`` gets the current rows of all touched parts (None if there are none) and the
        changes, and returns the parts' new rows. Writing a version again replaces it.
        """
        changes = changes.persist()
        touched = {r[0] for r in changes.select(self.part).distinct().collect()}
        self.write_parts(version, apply(self.read(touched, before=version), changes), touched)
        changes.unpersist()
        return touched

    def write_parts(self, version: int, rows: DataFrame, touched: set[int]) -> None:
        """Writes ``version`` with ``rows`` as all that the touched parts hold."""
        kept = {part: writes for part, writes in self._in_force(before=version).items() if part not in touched}
        self._commit(version, kept | self._write(version, rows))
