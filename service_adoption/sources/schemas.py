"""Declared schemas of the back-office extracts and the renames to working names."""

from __future__ import annotations

from pyspark.sql import types as T

LR_CONTRACT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("partner_id", T.LongType()),
    T.StructField("lrv_sign_date", T.DateType()),
    T.StructField("bike_services_version", T.StringType()),
    T.StructField("bike_service_consent_date", T.DateType()),
    T.StructField("bike_service_consent_option", T.StringType()),
    T.StructField("bike_service_consent_status", T.StringType()),
    T.StructField("is_bike_service_mandatory", T.BooleanType()),
    T.StructField("authorised_employee_count", T.IntegerType()),
    T.StructField("state_id", T.IntegerType()),
    T.StructField("write_date", T.TimestampNTZType()),
])

LR_CONTRACT_LEASING = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("contract_id", T.LongType()),
    T.StructField("create_date", T.TimestampNTZType()),
    T.StructField("start_leasing", T.DateType()),
    T.StructField("state", T.StringType()),
    T.StructField("service_configuration_id", T.LongType()),
    T.StructField("elv_change_type_id", T.LongType()),
    T.StructField("elv_changed", T.BooleanType()),
    T.StructField("write_date", T.TimestampNTZType()),
])

BIKE_SERVICE_CONFIGURATION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

ELV_CHANGE_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sequence", T.IntegerType()),
])

RES_PARTNER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("write_date", T.TimestampNTZType()),
])

_CONTRACT_IMAGE = [f for f in LR_CONTRACT.fields if f.name not in ("id", "write_date")]

CONTRACT_CHANGES = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("contract_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    *_CONTRACT_IMAGE,
])

LEASING_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("lease_id", T.LongType()),
    T.StructField("contract_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("state", T.StringType()),
    T.StructField("service_configuration_id", T.LongType()),
    T.StructField("elv_change_type_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("note", T.StringType()),
])

# Source table name -> declared schema.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "lr_contract": LR_CONTRACT,
    "lr_contract_leasing": LR_CONTRACT_LEASING,
    "bike_service_configuration": BIKE_SERVICE_CONFIGURATION,
    "elv_change_type": ELV_CHANGE_TYPE,
    "res_partner": RES_PARTNER,
    "contract_changes": CONTRACT_CHANGES,
    "leasing_events": LEASING_EVENTS,
}

# Source column -> working column, for the two tables the reports rename.
CONTRACT_RENAMES: dict[str, str] = {
    "id": "id",
    "partner_id": "partner_id",
    "lrv_sign_date": "sign_date",
    "bike_services_version": "version",
    "bike_service_consent_date": "consent_date",
    "bike_service_consent_option": "consent_option",
    "bike_service_consent_status": "consent_status",
    "is_bike_service_mandatory": "is_mandatory",
    "authorised_employee_count": "employee_count",
    "state_id": "state_id",
}

LEASE_RENAMES: dict[str, str] = {
    "id": "lease_id",
    "name": "name",
    "contract_id": "contract_id",
    "create_date": "created_at",
    "start_leasing": "start_date",
    "state": "state",
    "service_configuration_id": "package_id",
    "elv_change_type_id": "change_type_id",
    "elv_changed": "changed",
}
