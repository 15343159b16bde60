"""History and list answers as nested JSON documents.

The history document of an owner is ``{name: {address: [record, ...]}}``
with records in send-time order; the list document is ``{"servers": {name:
{metadata..., "server_addresses": [...]}}}``.  Both are built level by
level (address, then name, then owner), so each grouping step only carries
already-reduced values.  One owner's document is one value by definition;
``history_document_parts`` gives the per-address level for owners whose
history is too large for one value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockwatch.functions.ids import uuid_text
from clockwatch.model import METADATA_COLUMNS, Tables
from clockwatch.plans.history import HISTORY_SECONDS, history_facts
from clockwatch.plans.listing import listed_servers

_JSON_OPTIONS = {"ignoreNullFields": "false"}

RECORD_FIELDS = [
    "probe_site",
    "request_sent",
    "response_received",
    "round_trip_time_secs",
    "local_remote_utc_offset_secs",
]


def to_document(value: Column) -> Column:
    """JSON text of a struct or map, writing nulls instead of omitting them."""
    return F.to_json(value, _JSON_OPTIONS)


def history_records(
    t: Tables,
    seconds: int,
    now: datetime | str | None,
    owner: str | None = None,
    address: str | None = None,
    dns_name: str | None = None,
) -> DataFrame:
    """One row per (owner, name, address): the ordered array of probe records."""
    facts = history_facts(t, seconds, now, owner, address, dns_name)
    entry = F.struct(
        F.col("time_request_sent").alias("t"),
        F.col("probe_site_id").alias("s"),
        F.col("probe_attempt_id").alias("i"),
        F.struct(*RECORD_FIELDS).alias("r"),
    )
    return facts.groupBy("owner_id", "dns_name", "address").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["r"]).alias("records")
    )


def history_document_parts(
    t: Tables, seconds: int = HISTORY_SECONDS, now: datetime | str | None = None
) -> DataFrame:
    """Per (owner, name, address): the JSON array of that address's records."""
    return history_records(t, seconds, now).select(
        "owner_id", "dns_name", "address", to_document(F.col("records")).alias("records")
    )


def _nest_history(records: DataFrame) -> DataFrame:
    """(owner, name, address, records) to one ``owner_id, document`` row per owner."""
    by_name = records.groupBy("owner_id", "dns_name").agg(
        F.map_from_entries(F.collect_list(F.struct("address", "records"))).alias("addresses")
    )
    return by_name.groupBy("owner_id").agg(
        to_document(
            F.map_from_entries(F.collect_list(F.struct("dns_name", "addresses")))
        ).alias("document")
    )


def history_documents(
    t: Tables, seconds: int = HISTORY_SECONDS, now: datetime | str | None = None
) -> DataFrame:
    """One history document per owner with probes in the window."""
    return _nest_history(history_records(t, seconds, now))


def _one_owner(spark, owner: str) -> DataFrame:
    return spark.createDataFrame([(uuid_text(owner),)], "owner_id string")


def history_document_for_owner(
    t: Tables,
    owner: str,
    seconds: int = HISTORY_SECONDS,
    now: datetime | str | None = None,
    address: str | None = None,
    dns_name: str | None = None,
) -> DataFrame:
    """Exactly one row: the owner's history document, ``{}`` when nothing matches."""
    docs = _nest_history(history_records(t, seconds, now, owner, address, dns_name))
    return (
        _one_owner(t.probes.sparkSession, owner)
        .join(docs, "owner_id", "left")
        .select("owner_id", F.coalesce("document", F.lit("{}")).alias("document"))
    )


def _list_entries(t: Tables, owner: str | None) -> DataFrame:
    servers = listed_servers(t, owner)
    return servers.groupBy("owner_id").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "dns_name",
                    F.struct(*METADATA_COLUMNS, "server_addresses").alias("server"),
                )
            )
        ).alias("servers")
    )


def server_list_documents(t: Tables) -> DataFrame:
    """One list document per owner; ``{"servers": {}}`` when none is listed."""
    owners = t.servers.select("owner_id").distinct()
    return (
        owners.join(_list_entries(t, None), "owner_id", "left")
        .select(
            "owner_id",
            to_document(
                F.struct(
                    F.coalesce(
                        "servers", F.create_map().cast("map<string,struct<display_name:string,display_description:string,display_location:string,notes:string,server_addresses:array<string>>>")
                    ).alias("servers")
                )
            ).alias("document"),
        )
    )


def server_list_document_for_owner(t: Tables, owner: str) -> DataFrame:
    """Exactly one row: the owner's list document, empty server map if none."""
    entries = _list_entries(t, owner)
    return (
        _one_owner(t.probes.sparkSession, owner)
        .join(entries, "owner_id", "left")
        .select(
            "owner_id",
            F.when(F.col("servers").isNull(), F.lit('{"servers":{}}'))
            .otherwise(to_document(F.struct("servers")))
            .alias("document"),
        )
    )
