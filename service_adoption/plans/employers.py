"""Employer-level roll-out views: where each employer stands in the migration, and
whether booking rates differ with employer size."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from service_adoption.config import DEFAULT, Config
from service_adoption.functions import predicates as P
from service_adoption.operators.near import MATCHES, nearest_in_group
from service_adoption.plans.populations import v1_lease_counts, v2_lease_counts
from service_adoption.sources.tables import Tables

# Upper bounds (exclusive) and labels of the employer-size bands, by order of magnitude.
SIZE_BANDS = ((10, "0-9"), (100, "10-99"), (1000, "100-999"), (10000, "1000-9999"))
TOP_BAND = "10000+"
UNKNOWN_BAND = "unknown"
# Runs of Unicode white space.
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def size_band(size: Column) -> Column:
    band = F.when(size.isNull(), F.lit(UNKNOWN_BAND))
    for upper, label in SIZE_BANDS:
        band = band.when(size < upper, F.lit(label))
    return band.otherwise(F.lit(TOP_BAND))


def _per_contract(counts: DataFrame, name: str) -> DataFrame:
    return counts.groupBy("contract_id").agg(F.sum("n").alias(name))


def employer_migration_status(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per employer on file with at least one contract: its contracts by offer version,
    opted-out contracts, entitled employees overall and under the current offer, and
    the legacy (V1) and current (V2) population leases under its contracts.

    Contracts are reduced per employer before the employer names are joined, so an
    employer with many contracts meets the join as one row.
    """
    v1 = _per_contract(v1_lease_counts(t, cfg, keys={}), "v1_leases")
    v2 = _per_contract(v2_lease_counts(t, cfg, keys={}), "v2_leases")
    current = F.col("version") == F.lit(cfg.current_version)
    per_employer = (t.contracts.where(F.col("partner_id").isNotNull())
                    .select(F.col("id").alias("contract_id"), "partner_id", "version",
                            "consent_option", "employee_count")
                    .join(v1, "contract_id", "left").join(v2, "contract_id", "left")
                    .groupBy("partner_id")
                    .agg(F.count(F.lit(1)).alias("contracts"),
                         P.count_where(F.col("version") == F.lit(cfg.legacy_version), F.lit(1))
                         .alias("legacy_contracts"),
                         P.count_where(current, F.lit(1)).alias("current_contracts"),
                         P.count_where(F.col("consent_option") == F.lit(cfg.opt_out_value), F.lit(1))
                         .alias("opted_out_contracts"),
                         F.sum("employee_count").alias("employees"),
                         F.sum(F.when(current, F.col("employee_count"))).alias("current_employees"),
                         F.coalesce(F.sum("v1_leases"), F.lit(0)).cast("bigint").alias("v1_leases"),
                         F.coalesce(F.sum("v2_leases"), F.lit(0)).cast("bigint").alias("v2_leases")))
    partners = t.partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"))
    return (per_employer.join(partners, "partner_id")
            .select("partner_id", "partner_name", "contracts", "legacy_contracts", "current_contracts",
                    "opted_out_contracts", "employees", "current_employees", "v1_leases", "v2_leases"))


def booking_rate_by_size_band(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Current-offer (V2) leases and the share that booked a package, per employer-size
    band of their contract (order of magnitude of entitled employees)."""
    counts = v2_lease_counts(t, cfg, keys={"package_id": F.col("package_id")},
                             contract_cols=("employee_count",))
    booked = F.col("package_id").isNotNull()
    per_band = (counts.groupBy(size_band(F.col("employee_count")).alias("size_band"))
                .agg(F.countDistinct("contract_id").alias("contracts"),
                     F.sum("n").alias("leases"),
                     P.count_where(booked).alias("with_package")))
    return per_band.select(
        "size_band", "contracts", "leases", "with_package",
        F.when(F.col("leases") != 0, F.col("with_package") / F.col("leases")).alias("rate"))


def time_to_first_lease(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per consent month of current-offer contracts: how many have a current-population
    lease, the mean number of days from consent to their first one, and how many had
    it within 30 and within 90 days."""
    first = (v2_lease_counts(t, cfg, keys={}).groupBy("contract_id")
             .agg(F.min("created_day").alias("first_day")))
    consented = (t.contracts.where((F.col("version") == F.lit(cfg.current_version))
                                   & F.col("consent_date").isNotNull())
                 .select(F.col("id").alias("contract_id"), "consent_date"))
    days = F.datediff(F.col("first_day"), F.col("consent_date"))
    return (consented.join(first, "contract_id", "left")
            .groupBy(F.trunc("consent_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.count("first_day").alias("contracts_with_lease"),
                 F.avg(days).alias("avg_days_to_first_lease"),
                 P.count_where(days <= 30, F.lit(1)).alias("within_30_days"),
                 P.count_where(days <= 90, F.lit(1)).alias("within_90_days")))


def _same_name_key() -> Callable[[Column], Column]:
    """Equal for names that differ only in case, white space or the composition of characters; NULL
    for no name. Spark has no function for canonical Unicode forms, so this one runs in Python."""
    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        upper = names.fillna("").map(lambda name: unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).upper()))
        plain = upper.str.replace(SPACES, " ", regex=True).str.strip(" ")
        return plain.where(plain != "", None)
    return key


def employer_mapping(partners: DataFrame) -> DataFrame:
    """Every employer row (id, name) with employer_id, the smallest id of the rows with its name.

    Rows without a name stand for themselves.
    """
    keyed = partners.select("id", "name", _same_name_key()(F.col("name")).alias("_key"))
    first = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("id").alias("employer_id"))
    return keyed.join(first, "_key", "left").select("id", "name", F.coalesce("employer_id", "id").alias("employer_id"))


def employer_master(mapping: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per employer: a name, its rows on file, its contracts and their entitled employees.

    Contracts are added up per employer row before they meet the mapping.
    """
    sizes = (contracts.where(F.col("partner_id").isNotNull()).groupBy(F.col("partner_id").alias("_id"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("authorised_employee_count").alias("size")))
    ids = mapping.select("id", "employer_id").distinct()
    owned = (ids.join(sizes, F.col("id") == F.col("_id")).groupBy("employer_id")
             .agg(F.sum("n").alias("contracts"), F.sum("size").alias("employees")))
    rows = mapping.groupBy("employer_id").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("entries"))
    return (rows.join(owned, "employer_id", "left")
            .select("employer_id", "name", "entries", F.coalesce("contracts", F.lit(0)).cast("long").alias("contracts"),
                    F.coalesce("employees", F.lit(0)).cast("long").alias("employees")))


def _with_parts(employers: DataFrame) -> DataFrame:
    """Adds ``parts``, the different runs of three characters of ``name`` with the employers that have each, rare ones first.

    Parts of more than a thousandth of all employers are told from rarer ones, whose number is given as 0. There can
    be at most a thousand times the mean length of a name of them, so they fit into a broadcast.
    """
    length = F.length("name")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(length - 2, F.lit(1))), lambda at: F.substr("name", at, F.lit(3)))
    each = employers.select("employer_id", F.explode(F.array_distinct(runs)).alias("part"))
    frequent = (each.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") * 1000 > employers.agg(F.count(F.lit(1))).scalar()))
    return (each.join(F.broadcast(frequent), "part", "left").groupBy("employer_id")
            .agg(F.sort_array(F.collect_set(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "part"))).alias("parts")))


def employer_near_duplicates(partners: DataFrame, tenths: int = 7, most: int = 20000) -> DataFrame:
    """Employers whose names share at least ``tenths`` tenths of their parts, each with its closest match.

    Names that share so many parts must share one of their first, rarest ones, so only employers that do are
    compared, each pair under its first common part alone. The employers of a part that more than ``most`` have are
    dealt to several homes, and each two homes are compared by a task of their own. Names that differ only in case,
    white space or the composition of characters are one employer, with the smallest of their ids.
    """
    employers = (partners.select("id", _same_name_key()(F.col("name")).alias("name")).where(F.col("name").isNotNull())
                 .groupBy("name").agg(F.min("id").alias("employer_id")).where(F.col("employer_id").isNotNull()))
    size = F.size("parts")
    first = F.slice("parts", F.lit(1), size - F.ceil(size * tenths / 10).cast("int") + 1)
    # No name holds a tab any more, so it can fill up names of one or two characters.
    text = F.array_join(F.transform("parts", lambda p: F.rpad(p["part"], 3, "\t")), "")
    homes = F.ceil(F.greatest(F.col("first.n"), F.lit(1)) / most).cast("int")
    other = F.explode(F.sequence(F.lit(0), homes - 1))
    dealt = (_with_parts(employers).select(F.col("employer_id").alias("id"), text.alias("parts"), size.alias("size"), F.posexplode(first).alias("at", "first"))
             .select("id", "at", "parts", "size", F.col("first.part").alias("part"), F.pmod(F.xxhash64("id"), homes).cast("int").alias("home"),
                     other.alias("other"))
             .select("id", "at", "parts", "size", "part", "home", F.least("home", "other").alias("left"), F.greatest("home", "other").alias("right")))
    # A set number of partitions: comparing takes long for few bytes, so they must not be merged by size.
    tasks = int(partners.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matches = (dealt.repartition(tasks, "part", "left", "right").groupBy("part", "left", "right")
               .applyInArrow(nearest_in_group(tenths), MATCHES))
    closest = F.max(F.struct("similarity", (-F.col("closest_id")).alias("id")))
    return (matches.groupBy(F.col("id").alias("employer_id")).agg(F.sum("near").alias("near"), closest.alias("closest"))
            .select("employer_id", "near", (-F.col("closest.id")).alias("closest_id"), F.col("closest.similarity").alias("similarity")))
