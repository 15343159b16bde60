"""Per-address and per-owner rankings over the whole probe store.

The latest probe of an address is a ``max`` over a struct ordered by (send
time, attempt id): a hash aggregate with map-side partial results, so the
address that receives a large share of all probes costs one partial row
per task.  Per-owner top-k uses ``row_number() <= n``, which Spark plans
with a partial group limit before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockwatch.model import Tables
from clockwatch.operators.joins import (
    BROADCAST_ROWS,
    address_dimension,
    join_dimension,
    probe_facts,
)
from clockwatch.operators.predicates import sent_within
from clockwatch.operators.ranking import top_n_per_group
from clockwatch.plans.views import RECENT_PROBES
from clockwatch.functions.timefmt import seconds_field

_MEASUREMENT = [
    "probe_attempt_id",
    "probe_site_id",
    "server_address_id",
    "time_request_sent",
    "time_response_received",
    "round_trip_us",
    "utc_offset_us",
]
_RANKED = ["probe_attempt_id", "probe_site_id", "server_address_id", "time_request_sent", "utc_offset_us"]


def _sited(t: Tables, columns: list[str]) -> DataFrame:
    """Probes whose site exists (sites are few and size-checked)."""
    return join_dimension(
        t.probes.select(*columns), t.sites.select("probe_site_id"), "probe_site_id", "left_semi"
    )


def latest_probe_per_address(t: Tables) -> DataFrame:
    """Each address's newest joined probe (ties: larger attempt id).

    The maximum is taken over raw probes first (map-side partial results),
    so only one row per address meets the registry join.
    """
    latest = _sited(t, _MEASUREMENT).groupBy("server_address_id").agg(
        F.max(
            F.struct(
                "time_request_sent",
                "probe_attempt_id",
                "probe_site_id",
                "time_response_received",
                "round_trip_us",
                "utc_offset_us",
            )
        ).alias("p")
    )
    dim = address_dimension(t.servers, t.addresses)
    joined = join_dimension(latest, dim, "server_address_id", bound=t.addresses)
    joined = joined.withColumn("probe_site_id", F.col("p.probe_site_id"))
    return join_dimension(joined, t.sites, "probe_site_id").select(
        "owner_id",
        "dns_name",
        "address",
        F.col("p.probe_attempt_id").alias("probe_attempt_id"),
        F.col("site_location_id").alias("probe_site"),
        F.col("p.time_request_sent").alias("time_request_sent"),
        F.col("p.time_response_received").alias("time_response_received"),
        F.col("p.round_trip_us").alias("round_trip_us"),
        F.col("p.utc_offset_us").alias("utc_offset_us"),
    )


def _owner_candidates(t: Tables, probes: DataFrame, n: int, order: list) -> DataFrame:
    """Joined probes that can be among an owner's first ``n`` in ``order``.

    An owner's first n are among its addresses' first n.  Those are found before
    the registry is joined, so that the many rows a task sorts hold only numbers.
    """
    sited = join_dimension(probes, t.sites.select("probe_site_id"), "probe_site_id", "left_semi", BROADCAST_ROWS)
    reduced = top_n_per_group(sited, ["server_address_id"], n, order, rank_col="_address_rank")
    return probe_facts(reduced, t.servers, t.addresses, t.sites, probes.columns)


def most_recent_probes_per_owner(t: Tables, n: int = RECENT_PROBES) -> DataFrame:
    """Each owner's ``n`` newest joined probes, ranked from 1."""
    order = [F.desc("time_request_sent"), F.desc("probe_attempt_id")]
    columns = [*_RANKED, "round_trip_us"]
    facts = _owner_candidates(t, t.probes.select(*columns), n, order)
    top = top_n_per_group(facts, ["owner_id"], n, order)
    return top.select(
        "owner_id",
        F.col("rank").cast("int").alias("rank"),
        "probe_attempt_id",
        "time_request_sent",
        F.col("site_location_id").alias("probe_site"),
        "dns_name",
        "address",
        seconds_field(F.col("utc_offset_us")).alias("utc_offset"),
        seconds_field(F.col("round_trip_us")).alias("round_trip"),
    )


def largest_offsets_per_owner(t: Tables, n: int = RECENT_PROBES) -> DataFrame:
    """Each owner's ``n`` probes with the largest offset magnitude, ranked from 1."""
    order = [F.abs("utc_offset_us").desc(), F.desc("probe_attempt_id")]
    known = t.probes.where(F.col("utc_offset_us").isNotNull())
    facts = _owner_candidates(t, known.select(*_RANKED), n, order)
    top = top_n_per_group(facts, ["owner_id"], n, order)
    return top.select(
        "owner_id",
        F.col("rank").cast("int").alias("rank"),
        "probe_attempt_id",
        F.col("site_location_id").alias("probe_site"),
        "dns_name",
        "address",
        "time_request_sent",
        "utc_offset_us",
    )


def unprobed_addresses(
    t: Tables, seconds: int = 604_800, now: datetime | str | None = None
) -> DataFrame:
    """Stored addresses with no probe (from an existing site) in the window.

    ``last_request_sent`` is the address's latest probe from an existing
    site, null when it was never probed.  One aggregation over the probes
    gives both the latest send time and the count inside the window.
    """
    probes = _sited(t, ["probe_site_id", "server_address_id", "time_request_sent", "probe_date"])
    per_address = probes.groupBy("server_address_id").agg(
        F.max("time_request_sent").alias("last_request_sent"),
        F.count(F.when(sent_within(seconds, now), True)).alias("n_recent"),
    )
    dim = address_dimension(t.servers, t.addresses)
    return (
        dim.join(per_address, "server_address_id", "left")
        .where(F.coalesce(F.col("n_recent"), F.lit(0)) == 0)
        .select("owner_id", "dns_name", "address", "last_request_sent")
    )
