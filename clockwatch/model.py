"""Schemas of the four stored tables and of the raw batch inputs.

The registry is ``monitored_servers 1--* server_addresses 1--* service_probes
*--1 probe_sites``.  ``service_probes`` is the one large table; it carries the
derived partition column ``probe_date`` (UTC date of the send time).
Durations are stored as signed microseconds.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SERVERS = "monitored_servers"
ADDRESSES = "server_addresses"
SITES = "probe_sites"
PROBES = "service_probes"
STORED_TABLES = (SERVERS, ADDRESSES, SITES, PROBES)

METADATA_COLUMNS = ["display_name", "display_description", "display_location", "notes"]

SERVERS_SCHEMA = StructType(
    [
        StructField("server_id", LongType(), False),
        StructField("owner_id", StringType(), False),
        StructField("dns_name", StringType(), False),
        StructField("display_name", StringType(), True),
        StructField("display_description", StringType(), True),
        StructField("display_location", StringType(), True),
        StructField("notes", StringType(), True),
    ]
)

ADDRESSES_SCHEMA = StructType(
    [
        StructField("server_address_id", LongType(), False),
        StructField("server_id", LongType(), False),
        StructField("address", StringType(), False),
    ]
)

SITES_SCHEMA = StructType(
    [
        StructField("probe_site_id", IntegerType(), False),
        StructField("site_location_id", StringType(), False),
    ]
)

PROBES_SCHEMA = StructType(
    [
        StructField("probe_attempt_id", LongType(), False),
        StructField("probe_site_id", IntegerType(), False),
        StructField("server_address_id", LongType(), False),
        StructField("time_request_sent", TimestampType(), False),
        StructField("time_response_received", TimestampType(), True),
        StructField("round_trip_us", LongType(), True),
        StructField("utc_offset_us", LongType(), True),
        StructField("probe_date", DateType(), False),
    ]
)

SCHEMAS = {
    SERVERS: SERVERS_SCHEMA,
    ADDRESSES: ADDRESSES_SCHEMA,
    SITES: SITES_SCHEMA,
    PROBES: PROBES_SCHEMA,
}

PROBE_COLUMNS = [f.name for f in PROBES_SCHEMA.fields]

# Raw inputs received by the batch jobs.
PROBE_REPORTS_SCHEMA = StructType(
    [
        StructField("site_location_id", StringType(), True),
        StructField("address", StringType(), True),
        StructField("time_request_sent", StringType(), True),
        StructField("time_response_received", StringType(), True),
        StructField("round_trip_time", StringType(), True),
        StructField("estimated_utc_offset", StringType(), True),
        StructField("arrived_at", TimestampType(), False),
    ]
)

REGISTRATION_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_seq", LongType(), False),
        StructField("owner_id", StringType(), True),
        StructField("body", StringType(), False),
    ]
)

DNS_RECORDS_SCHEMA = StructType(
    [
        StructField("dns_name", StringType(), False),
        StructField("address", StringType(), False),
    ]
)

DELETE_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_seq", LongType(), False),
        StructField("owner_id", StringType(), False),
        StructField("dns_name", StringType(), False),
    ]
)

EXPECTED_SERVERS_SCHEMA = StructType(
    [
        StructField("dns_name", StringType(), False),
        StructField("display_name", StringType(), True),
        StructField("display_description", StringType(), True),
        StructField("display_location", StringType(), True),
        StructField("notes", StringType(), True),
        StructField("server_addresses", ArrayType(StringType(), True), True),
    ]
)

# Logs kept beside the stored tables.
DELETED_ADDRESSES_SCHEMA = StructType(
    [
        StructField("server_address_id", LongType(), False),
        StructField("server_id", LongType(), False),
        StructField("owner_id", StringType(), False),
        StructField("dns_name", StringType(), False),
        StructField("address", StringType(), False),
    ]
)

PROBE_KEYS_SCHEMA = StructType(
    [
        StructField("probe_attempt_id", LongType(), False),
        StructField("probe_key", LongType(), True),
    ]
)

INPUT_SCHEMAS = {
    "probe_reports": PROBE_REPORTS_SCHEMA,
    "registration_requests": REGISTRATION_REQUESTS_SCHEMA,
    "dns_records": DNS_RECORDS_SCHEMA,
    "delete_requests": DELETE_REQUESTS_SCHEMA,
    "expected_servers": EXPECTED_SERVERS_SCHEMA,
    "deleted_addresses": DELETED_ADDRESSES_SCHEMA,
    "probe_keys": PROBE_KEYS_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """The four stored tables as DataFrames."""

    servers: DataFrame
    addresses: DataFrame
    sites: DataFrame
    probes: DataFrame

    def with_(self, **changes: DataFrame) -> "Tables":
        return replace(self, **changes)

    def by_name(self) -> dict[str, DataFrame]:
        return {
            SERVERS: self.servers,
            ADDRESSES: self.addresses,
            SITES: self.sites,
            PROBES: self.probes,
        }
