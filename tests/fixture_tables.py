"""A hand-sized fixture: six contracts and fifteen leases built to hit every boundary
of the conversion rules (cutover day, consent day at midnight, NULL consent, changed
and cancelled leases, unknown packages, NULL start dates). All values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from service_adoption.sources.tables import Tables

D = dt.date
TS = dt.datetime

CONTRACTS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("partner_id", T.LongType()),
    T.StructField("sign_date", T.DateType()), T.StructField("version", T.StringType()),
    T.StructField("consent_date", T.DateType()), T.StructField("consent_option", T.StringType()),
    T.StructField("consent_status", T.StringType()), T.StructField("is_mandatory", T.BooleanType()),
    T.StructField("employee_count", T.IntegerType()), T.StructField("state_id", T.IntegerType()),
])
CONTRACT_ROWS = [
    (1, 1, D(2024, 3, 1), "1.0", None, "opt-out", "pending", False, 100, 5),
    (2, 2, D(2024, 4, 1), "1.0", None, "opt-in", "pending", True, 50, 7),
    (3, 3, D(2024, 5, 1), "2.0", D(2025, 7, 10), "opt-out", "accepted", False, 50, 8),
    (4, 1, D(2025, 6, 25), "2.0", None, None, None, None, 20, 12),
    (5, 2, D(2023, 1, 1), "2.0", D(2025, 12, 29), None, "accepted", True, None, 13),
    (6, None, D(2023, 2, 1), "2.0", D(2025, 1, 2), "opt-in", "accepted", False, 500, 1),
]

LEASES = T.StructType([
    T.StructField("lease_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("contract_id", T.LongType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("start_date", T.DateType()), T.StructField("state", T.StringType()),
    T.StructField("package_id", T.LongType()), T.StructField("change_type_id", T.LongType()),
    T.StructField("changed", T.BooleanType()),
])
_LEASES = [
    ("a", 1, TS(2025, 6, 26, 9), D(2025, 7, 1), "active", 1, None, False),
    ("b", 1, TS(2025, 6, 27, 9), D(2025, 7, 1), "ending", None, None, False),
    ("c", 2, TS(2025, 7, 2, 9), D(2025, 8, 1), "active", 3, None, False),
    ("d", 1, TS(2025, 6, 25, 8), D(2025, 6, 25), "active", 1, None, False),
    ("e", 1, TS(2025, 6, 28, 9), D(2025, 7, 1), "active", 1, None, False),
    ("f", 3, TS(2025, 7, 10, 0), D(2025, 7, 15), "active", 4, None, False),
    ("g", 3, TS(2025, 7, 10, 9), D(2025, 7, 15), "active", 5, None, False),
    ("h", 3, TS(2025, 8, 5, 9), D(2025, 9, 1), "ending", None, None, False),
    ("i", 3, TS(2025, 7, 12, 12), D(2025, 7, 20), "active", 3, None, False),
    ("j", 4, TS(2025, 6, 26, 9), D(2025, 7, 1), "active", None, None, False),
    ("k", 3, TS(2025, 7, 11, 9), D(2025, 7, 15), "active", 6, 1, True),
    ("l", 3, TS(2025, 7, 11, 9), D(2025, 7, 15), "cancelled", 6, None, False),
    ("m", 3, TS(2025, 7, 20, 9), None, "active", 4, None, False),
    ("n", 3, TS(2025, 7, 21, 9), D(2025, 7, 25), "active", 8, None, False),
    ("o", 3, TS(2025, 7, 10, 15), D(2025, 7, 15), "active", 1, None, False),
]
LEASE_ROWS = [(i + 1, *row) for i, row in enumerate(_LEASES)]

PACKAGE_ROWS = [(1, "Plan Inspection"), (2, "Plan Other"), (3, "Plan FullService"), (4, "Plan Basis"),
                (5, "Plan Komfort"), (6, "Plan Unlimited"), (7, "Plan Komfort Plus")]
PARTNER_ROWS = [(1, "Alpha"), (2, "Beta"), (3, "Gamma")]
CHANGE_TYPE_ROWS = [(1, "TRANSFER", "Transfer", 10)]


def fixture_tables(spark: SparkSession) -> Tables:
    return Tables(
        contracts=spark.createDataFrame(CONTRACT_ROWS, CONTRACTS),
        leases=spark.createDataFrame(LEASE_ROWS, LEASES),
        packages=spark.createDataFrame(PACKAGE_ROWS, "id bigint, name string"),
        partners=spark.createDataFrame(PARTNER_ROWS, "id bigint, name string"),
        change_types=spark.createDataFrame(CHANGE_TYPE_ROWS,
                                           "id bigint, code string, name string, sequence int"),
    )
