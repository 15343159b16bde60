"""Probe history in display form.

``server_history`` answers "what did the probes see for my servers in the
last N seconds?": one row per probe with ISO 8601 times and durations in
seconds.  Probes without a response show no response time and no durations,
even when durations were stored.

The owner (and optional address or name) filter is applied to the address
dimension, which is then small enough to broadcast, so the probe scan is
filtered by date and time in the Parquet reader and never shuffled for the
join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockwatch.functions.ids import uuid_text
from clockwatch.functions.timefmt import iso8601, total_seconds
from clockwatch.model import Tables
from clockwatch.operators.joins import probe_facts
from clockwatch.operators.predicates import (
    address_is,
    mask_unanswered,
    name_is,
    owned_by,
    sent_within,
)

HISTORY_SECONDS = 604_800  # one week

HISTORY_COLUMNS = [
    "dns_name",
    "address",
    "probe_site",
    "request_sent",
    "response_received",
    "round_trip_time_secs",
    "local_remote_utc_offset_secs",
]
EXPORT_SCHEMA = "owner_id string, " + ", ".join(
    f"{name} {'double' if name.endswith('_secs') else 'string'}" for name in HISTORY_COLUMNS
)

# Display order: name, address (address order), send time, site id, attempt id.
HISTORY_ORDER = ["dns_name", "address_key", "time_request_sent", "probe_site_id", "probe_attempt_id"]

_PROBE_COLUMNS = [
    "probe_attempt_id",
    "probe_site_id",
    "server_address_id",
    "time_request_sent",
    "time_response_received",
    "round_trip_us",
    "utc_offset_us",
]


def history_filter(
    owner: str | None, address: str | None = None, dns_name: str | None = None
) -> Column | None:
    """Owner filter, narrowed to one address (which wins) or one name."""
    cond = owned_by(uuid_text(owner)) if owner is not None else None
    extra = None
    if address is not None:
        extra = address_is(address)
    elif dns_name is not None:
        extra = name_is(dns_name)
    if extra is None:
        return cond
    return extra if cond is None else cond & extra


def history_facts(
    t: Tables,
    seconds: int,
    now: datetime | str | None,
    owner: str | None = None,
    address: str | None = None,
    dns_name: str | None = None,
) -> DataFrame:
    """Joined probes of the window with display columns and sort keys."""
    facts = probe_facts(
        t.probes.where(sent_within(seconds, now)),
        t.servers,
        t.addresses,
        t.sites,
        _PROBE_COLUMNS,
        address_filter=history_filter(owner, address, dns_name),
    )
    received = F.col("time_response_received")
    return facts.select(
        "owner_id",
        "dns_name",
        "address",
        F.col("site_location_id").alias("probe_site"),
        iso8601(F.col("time_request_sent")).alias("request_sent"),
        iso8601(received).alias("response_received"),
        mask_unanswered(total_seconds(F.col("round_trip_us"))).alias("round_trip_time_secs"),
        mask_unanswered(total_seconds(F.col("utc_offset_us"))).alias(
            "local_remote_utc_offset_secs"
        ),
        "address_key",
        "time_request_sent",
        "probe_site_id",
        "probe_attempt_id",
    )


def server_history(
    t: Tables,
    owner: str,
    seconds: int = HISTORY_SECONDS,
    now: datetime | str | None = None,
    address: str | None = None,
    dns_name: str | None = None,
) -> DataFrame:
    """One owner's probes of the last ``seconds`` before ``now``, in display order.

    The window includes its start and has no end, so future-dated probes
    appear.  ``address`` (any valid spelling) or ``dns_name`` (exact) narrows
    the result; the address wins when both are given.
    """
    facts = history_facts(t, seconds, now, owner, address, dns_name)
    return facts.orderBy(*HISTORY_ORDER).select(*HISTORY_COLUMNS)


def history_all_owners(
    t: Tables, seconds: int = HISTORY_SECONDS, now: datetime | str | None = None
) -> DataFrame:
    """``server_history`` for every owner at once, with ``owner_id``; unordered."""
    return history_facts(t, seconds, now).select("owner_id", *HISTORY_COLUMNS)


def export_history(
    t: Tables, path: str, seconds: int = HISTORY_SECONDS, now: datetime | str | None = None
) -> None:
    """Write every owner's history partitioned by ``owner_id``.

    Rows are range-partitioned on (owner, name, address, time) rather than
    hashed on the owner alone, so the largest owner is written by many tasks.
    """
    facts = history_facts(t, seconds, now)
    (
        facts.repartitionByRange("owner_id", "dns_name", "address_key", "time_request_sent")
        .sortWithinPartitions(*(["owner_id"] + HISTORY_ORDER))
        .select("owner_id", *HISTORY_COLUMNS)
        .write.mode("errorifexists")
        .partitionBy("owner_id")
        .parquet(path)
    )
