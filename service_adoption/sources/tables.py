"""Reading the back-office extracts under declared schemas.

``read_source`` checks a table's stored schema against the declared one before any
job runs, so a missing column or a changed type fails at once instead of
producing NULLs. ``read_tables`` renames the columns the reports use to working
names; the rename is a projection, so filters and column pruning still reach the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from service_adoption.sources import schemas


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def source_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


_checked: set[tuple[str, str]] = set()


def read_source(spark: SparkSession, folder: str, name: str, strict: bool = False) -> DataFrame:
    """One source table read under its declared schema.

    The stored schema is compared with the declared one the first time that an
    application reads the table, and every time with ``strict=True``, which loads use; a
    missing column or a changed type raises SchemaMismatch.
    """
    path = source_path(folder, name)
    declared = schemas.SOURCE_SCHEMAS[name]
    read = (spark.sparkContext.applicationId, path)
    if strict or read not in _checked:
        check_schema(name, spark.read.parquet(path).schema, declared)
        _checked.add(read)
    return spark.read.schema(declared).parquet(path)


def renamed(df: DataFrame, renames: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in renames.items()], *keep)


@dataclass(frozen=True)
class Tables:
    """The working tables every report reads.

    contracts: id, partner_id, sign_date, version, consent_date, consent_option,
        consent_status, is_mandatory, employee_count, state_id
    leases: lease_id, name, contract_id, created_at, start_date, state, package_id,
        change_type_id, changed
    packages: id, name
    partners: id, name
    change_types: id, code, name, sequence
    """

    contracts: DataFrame
    leases: DataFrame
    packages: DataFrame
    partners: DataFrame | None = None
    change_types: DataFrame | None = None


def contracts_from_source(lr_contract: DataFrame) -> DataFrame:
    return renamed(lr_contract, schemas.CONTRACT_RENAMES)


def leases_from_source(lr_contract_leasing: DataFrame) -> DataFrame:
    return renamed(lr_contract_leasing, schemas.LEASE_RENAMES)


def read_tables(spark: SparkSession, folder: str, with_lookups: bool = True,
                strict: bool = False) -> Tables:
    """The working tables from a folder of ``<name>.parquet`` extracts.

    ``with_lookups=False`` skips employers and change types, for jobs that must
    not depend on them; ``strict`` is passed to ``read_source``.
    """
    def read(name):
        return read_source(spark, folder, name, strict=strict)
    return Tables(
        contracts=contracts_from_source(read("lr_contract")),
        leases=leases_from_source(read("lr_contract_leasing")),
        packages=read("bike_service_configuration").select("id", "name"),
        partners=read("res_partner").select("id", "name") if with_lookups else None,
        change_types=read("elv_change_type") if with_lookups else None,
    )
