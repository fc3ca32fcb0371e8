"""Customer-size concentration: the largest contracts, running employee totals and
the size above which contracts hold a given share of entitled employees.

Everything starts from the size histogram, one row per distinct employee count,
which map-side combining builds cheaply however many contracts there are.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT, Config
from service_adoption.functions import predicates as P
from service_adoption.operators.running import running_in_order, totals_from_largest
from service_adoption.sources.tables import Tables

SIZE = "employee_count"


def size_histogram(contracts: DataFrame) -> DataFrame:
    """employee_count (NULL included), contracts, employees."""
    return (contracts.groupBy(SIZE)
            .agg(F.count(F.lit(1)).alias("contracts"), F.sum(SIZE).alias("employees")))


def _cumulative_histogram(contracts: DataFrame) -> DataFrame:
    return totals_from_largest(size_histogram(contracts), SIZE, ("contracts", "employees"))


def employee_size_histogram(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Contracts per distinct non-NULL size, with totals from the largest size down."""
    return (_cumulative_histogram(t.contracts)
            .select(SIZE, "contracts",
                    (F.col(SIZE).cast("bigint") * F.col("contracts")).alias("employees"),
                    F.col("cum_contracts").alias("cumulative_contracts"),
                    F.col("cum_employees").alias("cumulative_employees")))


def total_eligible_employees(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return t.contracts.agg(F.sum(SIZE).alias("employees"))


def cumulative_employees(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Running employee total over contracts from largest to smallest, for the first
    ``top_k`` contracts in that order (NULL sizes first, with a NULL total).

    Tied contracts share one total, which includes ties cut off by the limit, so the
    values do not depend on which tied rows are kept.
    """
    totals = _cumulative_histogram(t.contracts).select(SIZE, F.col("cum_employees"))
    top = t.contracts.select(SIZE).orderBy(F.desc_nulls_first(SIZE)).limit(cfg.top_k)
    return (top.join(totals, top[SIZE].eqNullSafe(totals[SIZE]), "left")
            .select(F.col("cum_employees").alias("cumulative_employees"))
            .orderBy(F.desc_nulls_first("cumulative_employees")))


def _coverage_row(cum: DataFrame, share: str) -> DataFrame:
    """The largest size whose contracts, with all larger ones, reach ``share`` of all
    employees; one row, NULLs when there is no sized contract."""
    reach = F.col("cum_employees") >= F.col("total_employees") * F.lit(Decimal(share))
    best = F.max_by(F.struct(F.col(SIZE).alias("min_size"), F.col("cum_contracts").alias("contracts"),
                             F.col("cum_employees").alias("employees")), F.col(SIZE))
    return cum.where(reach).agg(best.alias("b")).select("b.min_size", "b.contracts", "b.employees")


def employee_coverage(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return _coverage_row(_cumulative_histogram(t.contracts), cfg.coverage_share)


def employee_coverage_approx(t: Tables, cfg: Config = DEFAULT, bucket_bits: int = 12) -> DataFrame:
    """Coverage size for contract tables too large for a full size histogram.

    Pass one counts contracts per bucket of ``2**bucket_bits`` consecutive sizes and
    finds the bucket where the running share crosses ``coverage_share``. Pass two
    builds the histogram of that bucket only. Neither pass holds more than
    (number of buckets + bucket width) rows, and the answer is exact.
    """
    sized = t.contracts.where(F.col(SIZE).isNotNull()).select(
        SIZE, F.shiftright(F.col(SIZE), bucket_bits).alias("bucket"))
    buckets = sized.groupBy("bucket").agg(F.count(F.lit(1)).alias("contracts"),
                                          F.sum(SIZE).alias("employees"))
    coarse = totals_from_largest(buckets, "bucket", ("contracts", "employees"))
    share = F.lit(Decimal(cfg.coverage_share))
    crossing = (coarse.where(F.col("cum_employees") >= F.col("total_employees") * share)
                .agg(F.max_by(F.struct("bucket", "cum_contracts", "cum_employees", "contracts",
                                       "employees", "total_employees"), F.col("bucket")).alias("x"))
                .select(F.col("x.bucket").alias("bucket"),
                        (F.col("x.cum_contracts") - F.col("x.contracts")).alias("above_contracts"),
                        (F.col("x.cum_employees") - F.col("x.employees")).alias("above_employees"),
                        F.col("x.total_employees").alias("all_employees")))
    # A single row: broadcasting it is bounded by construction.
    inside = sized.join(F.broadcast(crossing), "bucket")
    fine = (inside.groupBy(SIZE, "above_contracts", "above_employees", "all_employees")
            .agg(F.count(F.lit(1)).alias("contracts"), F.sum(SIZE).alias("employees")))
    w = Window.orderBy(F.desc(SIZE)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = fine.select(
        SIZE,
        (F.col("above_contracts") + F.sum("contracts").over(w)).alias("cum_contracts"),
        (F.col("above_employees") + F.sum("employees").over(w)).alias("cum_employees"),
        F.col("all_employees").alias("total_employees"))
    return _coverage_row(cum, cfg.coverage_share)


def contract_size_quantiles_approx(t: Tables, cfg: Config = DEFAULT,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate size quantiles from Spark's mergeable quantile sketch; the rank
    error is at most N / ``accuracy``. No rows when no contract has a size."""
    qs = list(cfg.size_quantiles)
    stats = t.contracts.agg(
        F.count(SIZE).alias("n"),
        F.percentile_approx(SIZE, qs, accuracy).alias("values"))
    return (stats.where(F.col("n") > 0)
            .select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                           F.col("values").alias(SIZE))).alias("z"))
            .select(F.col("z.quantile").cast("double").alias("quantile"),
                    F.col(f"z.{SIZE}").cast("int").alias(SIZE)))


# Largest running contracts -------------------------------------------------------

def top_contracts(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """The ``top_k`` largest running contracts with a known employer, in rank order.

    Identical candidate rows count once. NULL sizes rank first; ties go by contract
    id, then by the remaining columns so the ranking is deterministic. Spark runs
    the ordered limit as a per-partition top-k merged in one task of at most
    ``top_k`` rows per partition.
    """
    partners = t.partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"))
    candidates = (t.contracts.where(P.running_contract(cfg))
                  .select(F.col("id").alias("contract_id"), SIZE, "version", "partner_id")
                  .join(partners, "partner_id")
                  .select("contract_id", SIZE, "version", "partner_id", "partner_name")
                  .distinct())
    order = [F.desc_nulls_first(SIZE), F.asc("contract_id"), F.asc_nulls_first("version"),
             F.asc_nulls_first("partner_id"), F.asc_nulls_first("partner_name")]
    return candidates.orderBy(*order).limit(cfg.top_k)


def top_contracts_detail(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    top = top_contracts(t, cfg)
    # The window runs over at most top_k rows.
    w = Window.orderBy(F.desc_nulls_first(SIZE), F.asc("contract_id"), F.asc_nulls_first("version"),
                       F.asc_nulls_first("partner_id"), F.asc_nulls_first("partner_name"))
    return (top.select(F.row_number().over(w).cast("int").alias("rank"), "contract_id", SIZE,
                       "version", "partner_id", "partner_name")
            .orderBy("rank"))


def top_contracts_by_version(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per version among the largest contracts: sized contracts and their employees."""
    return (top_contracts(t, cfg).groupBy("version")
            .agg(F.count(SIZE).alias("contracts"), F.sum(SIZE).alias("employees"))
            .select("contracts", "employees", "version"))


def rollout_worklist(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Running contracts that are still to move to the current offer, largest first.

    Each row says which share of all entitled employees the current offer reaches once this contract
    and all before it have moved, and whether it is still needed for the coverage share.
    """
    running = t.contracts.where(P.running_contract(cfg)).select(
        F.col("id").alias("contract_id"), "partner_id", F.coalesce("employee_count", F.lit(0)).cast("long").alias("employees"),
        F.coalesce(F.col("version") == F.lit(cfg.current_version), F.lit(False)).alias("moved"))
    total = running.agg(F.sum("employees")).scalar()
    moved = F.coalesce(running.where("moved").agg(F.sum("employees")).scalar(), F.lit(0))
    ranked = running_in_order(running.where("not moved").drop("moved"), [F.desc("employees"), F.asc("contract_id")], ("employees",))
    reached = F.col("cum_employees") + moved
    return ranked.select(
        "position", "contract_id", "partner_id", "employees", reached.alias("employees_reached"),
        F.when(total != 0, reached / total).alias("share_reached"),
        (reached - F.col("employees") < total * F.lit(Decimal(cfg.coverage_share))).alias("needed"))
