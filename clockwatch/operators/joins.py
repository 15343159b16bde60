"""Joining the probe fact table to the registry dimensions.

Probe rows are many; sites are few, servers and addresses grow with the
registry.  A dimension side is broadcast only after its row count has been
checked against a bound, otherwise the join falls back to a shuffle join.
The count is distributed (one partial count per task); where a cheaper
table bounds the dimension's rows (the unfiltered address table bounds any
filtered address dimension, and a bare Parquet count reads only footers)
that table is counted instead.

The fact side is skewed: one address can receive a large share of all
probes.  In the shuffle path the keys holding more than ``hot_rows`` fact
rows are found with a map-side-combined count, their few dimension rows are
broadcast to join those facts in place, and only the remaining facts are
shuffled.  Adaptive execution additionally splits any skewed partition that
is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockwatch.functions.ip import stored_address_key

# Dimension rows that may be broadcast to every executor.  An address
# dimension row (ids, owner, name, address, key) is about 150 bytes, so the
# bound keeps a broadcast near 150 MB.
BROADCAST_ROWS = 1_000_000
# A key with more fact rows than this is joined without a shuffle.
HOT_KEY_ROWS = 5_000_000


def has_at_most(df: DataFrame, n: int) -> bool:
    """True when ``df`` has at most ``n`` rows.

    A plain count: partial counts per task, one row each to the final sum.
    (A ``limit`` would funnel up to n rows from every task into one.)
    """
    return df.count() <= n


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str | list[str],
    how: str = "inner",
    broadcast_rows: int | None = None,
    hot_rows: int | None = None,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to ``dim`` on ``key`` columns (unique in ``dim``).

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, always
    keeping the fact side's rows as the driving side.  ``bound`` is an
    optional cheaper DataFrame with at least as many rows as ``dim``.
    """
    broadcast_rows = BROADCAST_ROWS if broadcast_rows is None else broadcast_rows
    hot_rows = HOT_KEY_ROWS if hot_rows is None else hot_rows
    small = bound is not None and has_at_most(bound, broadcast_rows)
    if small or has_at_most(dim, broadcast_rows):
        return facts.join(F.broadcast(dim), key, how)
    return _split_hot_keys(facts, dim, key, how, broadcast_rows, hot_rows)


def _split_hot_keys(
    facts: DataFrame,
    dim: DataFrame,
    key: str | list[str],
    how: str,
    broadcast_rows: int,
    hot_rows: int,
) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    hot = (
        facts.where(present)
        .groupBy(*keys)
        .count()
        .where(F.col("count") > hot_rows)
        .select(*keys)
    )
    # At most (fact rows / hot_rows) keys can be hot; check before broadcasting.
    # Cached so the one pass over the facts' keys serves the count and the joins.
    hot = hot.cache()
    n_hot = hot.count()
    if n_hot == 0 or n_hot > broadcast_rows:
        hot.unpersist()
        return facts.join(dim, key, how)
    hot_dim = dim.join(F.broadcast(hot), key, "left_semi")
    hot_facts = facts.join(F.broadcast(hot), key, "left_semi")
    cold_facts = facts.join(F.broadcast(hot), key, "left_anti")
    hot_part = hot_facts.join(F.broadcast(hot_dim), key, how)
    cold_part = cold_facts.join(dim, key, how)
    return hot_part.unionByName(cold_part)


def address_dimension(servers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Addresses with their server's owner, name and an address-order key.

    The key is computed here, once per address, instead of once per probe.
    """
    return addresses.join(servers, "server_id").select(
        "server_address_id",
        "server_id",
        "owner_id",
        "dns_name",
        "address",
        stored_address_key(F.col("address")).alias("address_key"),
    )


def probe_facts(
    probes: DataFrame,
    servers: DataFrame,
    addresses: DataFrame,
    sites: DataFrame | None,
    probe_columns: list[str],
    address_filter: Column | None = None,
) -> DataFrame:
    """Probes joined (inner) to address, server and, when given, site.

    ``address_filter`` restricts the address dimension before the join, so an
    owner or name filter shrinks the broadcast side instead of the probe scan.
    Probes whose address or site no longer exists are dropped.
    """
    dim = address_dimension(servers, addresses)
    if address_filter is not None:
        dim = dim.where(address_filter)
    facts = join_dimension(
        probes.select(*probe_columns), dim, "server_address_id", bound=addresses
    )
    if sites is not None:
        facts = join_dimension(facts, sites, "probe_site_id")
    return facts
