"""The five stored views of the probe store.

* ``unanswered_probes``: probes without a response, all owners, all time.
* ``sorted_utc_offsets``: every probe ranked per owner by offset magnitude.
* ``probe_history``: raw rows of one owner's address in a trailing window.
* ``latest_probe_time``: last send time per site id.
* ``most_recent_probes``: the newest probes over all owners.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockwatch.functions.ids import uuid_text
from clockwatch.functions.timefmt import seconds_field
from clockwatch.model import Tables
from clockwatch.operators.joins import probe_facts
from clockwatch.operators.predicates import address_is, is_unanswered, owned_by, sent_within
from clockwatch.operators.ranking import top_n

PROBE_HISTORY_SECONDS = 8_640_000  # 100 days
RECENT_PROBES = 20


def unanswered_probes(t: Tables) -> DataFrame:
    """Probes with no response time, joined to owner, site, name and address.

    Ordered by owner, name, send time, then address in address order.
    """
    probes = t.probes.where(is_unanswered())
    facts = probe_facts(
        probes,
        t.servers,
        t.addresses,
        t.sites,
        ["probe_site_id", "server_address_id", "time_request_sent"],
    )
    return facts.orderBy("owner_id", "dns_name", "time_request_sent", "address_key").select(
        F.col("owner_id").alias("server_owner"),
        F.col("site_location_id").alias("probe_site"),
        "dns_name",
        "address",
        "time_request_sent",
    )


def sorted_utc_offsets(t: Tables) -> DataFrame:
    """Every joined probe with its signed offset, smallest magnitude first per owner.

    Null offsets sort after all others.  The whole probe table is sorted
    (range-partitioned on the full key, so one large owner spreads over
    many tasks).
    """
    facts = probe_facts(
        t.probes,
        t.servers,
        t.addresses,
        t.sites,
        ["probe_site_id", "server_address_id", "time_request_sent", "utc_offset_us"],
    )
    return facts.orderBy(
        F.col("owner_id"),
        F.abs("utc_offset_us").asc_nulls_last(),
        F.col("dns_name"),
        F.col("address_key"),
        F.col("time_request_sent"),
    ).select(
        F.col("owner_id").alias("server_owner"),
        F.col("site_location_id").alias("probe_site"),
        "dns_name",
        "address",
        "time_request_sent",
        "utc_offset_us",
    )


def probe_history(
    t: Tables,
    owner: str,
    address: str,
    now: datetime | str | None = None,
    seconds: int = PROBE_HISTORY_SECONDS,
) -> DataFrame:
    """Stored rows of one owner's address sent at or after ``now - seconds``.

    Sites are not joined, so probes of deleted sites stay; nothing is masked.
    """
    facts = probe_facts(
        t.probes.where(sent_within(seconds, now)),
        t.servers,
        t.addresses,
        None,
        [
            "probe_attempt_id",
            "probe_site_id",
            "server_address_id",
            "time_request_sent",
            "time_response_received",
            "round_trip_us",
            "utc_offset_us",
        ],
        address_filter=owned_by(uuid_text(owner)) & address_is(address),
    )
    return facts.orderBy(
        "dns_name", "address_key", "time_request_sent", "probe_site_id", "probe_attempt_id"
    ).select(
        "dns_name",
        "address",
        "time_request_sent",
        "probe_site_id",
        "time_response_received",
        "round_trip_us",
        "utc_offset_us",
    )


def latest_probe_time(t: Tables) -> DataFrame:
    """Latest send time per site id present in the probe table (no join)."""
    return (
        t.probes.groupBy("probe_site_id")
        .agg(F.max("time_request_sent").alias("latest_request_sent"))
        .orderBy("probe_site_id")
    )


def most_recent_probes(t: Tables, n: int = RECENT_PROBES) -> DataFrame:
    """The ``n`` newest joined probes, durations reduced to their seconds field.

    Orphan probes are dropped by the joins before the limit.  Ties on send
    time go to the larger attempt id.
    """
    facts = probe_facts(
        t.probes,
        t.servers,
        t.addresses,
        t.sites,
        [
            "probe_attempt_id",
            "probe_site_id",
            "server_address_id",
            "time_request_sent",
            "round_trip_us",
            "utc_offset_us",
        ],
    )
    return recent_probe_columns(
        top_n(facts, n, [F.desc("time_request_sent"), F.desc("probe_attempt_id")])
    )


def recent_probe_columns(facts: DataFrame) -> DataFrame:
    return facts.select(
        "time_request_sent",
        F.col("site_location_id").alias("probe_site"),
        "dns_name",
        "address",
        seconds_field(F.col("utc_offset_us")).alias("utc_offset"),
        seconds_field(F.col("round_trip_us")).alias("round_trip"),
    )
