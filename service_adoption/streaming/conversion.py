"""Conversion datasets kept current while lease files arrive.

Each micro-batch of new lease rows is aggregated with the same batch code as the
reports (pre-aggregated, joined to the static contract table) and its additive
monthly counts are added to the maintained table. Every measure is a count, so
the sum over batches equals the count over all leases, whatever the batch split.
The NULL-versus-0 rules of the datasets are applied when reading the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from service_adoption.config import DEFAULT, Config
from service_adoption.plans import current, legacy
from service_adoption.sources import schemas
from service_adoption.sources.sinks import VersionedTable
from service_adoption.sources.tables import Tables, leases_from_source
from service_adoption.streaming.maintained import add_counts, file_stream, run_into_table

LEGACY_COUNTS = [*legacy.MEASURES, *[m + "_opt" for m in legacy.MEASURES], "opt_rows"]


def current_counts(cfg: Config) -> list[str]:
    tiers = [*cfg.tier_columns, "no_service"]
    return ["leases", "leases_opt", *tiers, *[t + "_opt" for t in tiers], "opt_rows"]


def start_legacy_conversion(spark: SparkSession, landing: str, contracts: DataFrame, out: str,
                            checkpoint: str, cfg: Config = DEFAULT,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain the legacy monthly counts from lease files in ``landing``."""
    stream = file_stream(spark, landing, schemas.LR_CONTRACT_LEASING, files_per_batch)

    def merge(prev, batch):
        t = Tables(contracts=contracts, leases=leases_from_source(batch), packages=None)
        return add_counts(prev, legacy.v1_monthly(t, cfg), ["month"], LEGACY_COUNTS)

    return run_into_table(stream, VersionedTable(spark, out), checkpoint, merge)


def legacy_conversion_result(spark: SparkSession, out: str) -> DataFrame:
    """The maintained legacy conversion dataset, shaped like the batch report."""
    counts = VersionedTable(spark, out).read()
    has_opt = F.col("opt_rows") > 0
    opt = {m: F.when(has_opt, F.col(m + "_opt")).alias(m + "_opt") for m in legacy.MEASURES}
    return (counts.select("month", "leases", opt["leases"], "inspection", "full_service",
                          "no_service", opt["inspection"], opt["full_service"], opt["no_service"])
            .orderBy(F.asc_nulls_last("month")))


def start_current_conversion(spark: SparkSession, landing: str, contracts: DataFrame,
                             packages: DataFrame, out: str, checkpoint: str,
                             cfg: Config = DEFAULT,
                             files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain the current-offer monthly lease counts from lease files in ``landing``."""
    stream = file_stream(spark, landing, schemas.LR_CONTRACT_LEASING, files_per_batch)
    measures = current_counts(cfg)

    def merge(prev, batch):
        t = Tables(contracts=contracts, leases=leases_from_source(batch), packages=packages)
        return add_counts(prev, current.v2_monthly(t, cfg), ["month"], measures)

    return run_into_table(stream, VersionedTable(spark, out), checkpoint, merge)


def current_conversion_result(spark: SparkSession, out: str, contracts: DataFrame,
                              packages: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The aligned current-offer dataset from the maintained lease counts and the
    static contract parts."""
    lease = VersionedTable(spark, out).read()
    t = Tables(contracts=contracts, leases=None, packages=packages)
    return current.current_conversion_aligned(t, cfg, lease=lease)
