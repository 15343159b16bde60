"""Server lists and registry summaries.

Addresses are aggregated per server before meeting the server rows, so the
wide metadata columns (notes run to kilobytes) are never shuffled for the
grouping; each server's address list is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockwatch.functions.ids import uuid_text
from clockwatch.functions.ip import stored_address_key, stored_family
from clockwatch.model import METADATA_COLUMNS, Tables
from clockwatch.operators.predicates import name_is, owned_by

LIST_COLUMNS = ["dns_name", *METADATA_COLUMNS, "server_addresses"]


def addresses_by_server(addresses: DataFrame) -> DataFrame:
    """``server_id`` with its distinct addresses in address order."""
    return addresses.groupBy("server_id").agg(
        F.transform(
            F.array_sort(
                F.collect_set(F.struct(stored_address_key(F.col("address")).alias("k"), F.col("address").alias("a")))
            ),
            lambda x: x["a"],
        ).alias("server_addresses")
    )


def listed_servers(t: Tables, owner: str | None = None) -> DataFrame:
    """Servers with at least one address, with ``owner_id`` and ordered addresses."""
    servers = t.servers
    addresses = t.addresses
    if owner is not None:
        servers = servers.where(owned_by(uuid_text(owner)))
        addresses = addresses.join(servers.select("server_id"), "server_id", "left_semi")
    return servers.join(addresses_by_server(addresses), "server_id").select(
        "owner_id", *LIST_COLUMNS
    )


def server_list(t: Tables, owner: str) -> DataFrame:
    """One owner's servers having an address, ordered by name (code point order)."""
    return listed_servers(t, owner).orderBy("dns_name").select(*LIST_COLUMNS)


def server_list_all_owners(t: Tables) -> DataFrame:
    """Every owner's listed servers, with ``owner_id``; unordered."""
    return listed_servers(t)


def server_detail(t: Tables, dns_name: str) -> DataFrame:
    """The named server's owner, name, metadata and each address (null if none)."""
    server = t.servers.where(name_is(dns_name))
    return server.join(t.addresses, "server_id", "left").select(
        "owner_id", "dns_name", *METADATA_COLUMNS, "address"
    )


def owner_fleet_summary(t: Tables) -> DataFrame:
    """Per owner: servers, servers without an address, IPv4 and IPv6 addresses."""
    per_server = t.addresses.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("n_addresses"),
        F.count(F.when(stored_family(F.col("address")) == 4, True)).alias("n_ipv4"),
        F.count(F.when(stored_family(F.col("address")) == 6, True)).alias("n_ipv6"),
    )
    return (
        t.servers.select("server_id", "owner_id")
        .join(per_server, "server_id", "left")
        .groupBy("owner_id")
        .agg(
            F.count(F.lit(1)).alias("n_servers"),
            F.count(F.when(F.col("n_addresses").isNull(), True)).alias("n_without_address"),
            F.coalesce(F.sum("n_ipv4"), F.lit(0)).cast("bigint").alias("n_ipv4"),
            F.coalesce(F.sum("n_ipv6"), F.lit(0)).cast("bigint").alias("n_ipv6"),
        )
    )
