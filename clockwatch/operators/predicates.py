"""Filters shared by the queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from clockwatch.functions.ip import address_key_of
from clockwatch.functions.timefmt import cutoff


def owned_by(owner: str) -> Column:
    """Servers of one owner (owner ids are stored in lower case)."""
    return F.col("owner_id") == F.lit(owner.lower())


def sent_within(seconds: int, now: datetime | str | None) -> Column:
    """Probes sent at or after ``now - seconds``; no upper bound.

    The redundant ``probe_date`` bound lets a date-partitioned store skip
    whole partitions; the timestamp bound reaches the Parquet row groups.
    """
    start = cutoff(now, seconds)
    return (F.col("probe_date") >= F.lit(start.date())) & (
        F.col("time_request_sent") >= F.lit(start)
    )


def address_is(address: str) -> Column:
    """Stored address equal by value to ``address`` (any valid spelling).

    An invalid address matches nothing.
    """
    key = address_key_of(address)
    if key is None:
        return F.lit(False)
    return F.col("address_key") == F.lit(key)


def name_is(dns_name: str) -> Column:
    """Exact, case-sensitive name equality."""
    return F.col("dns_name") == F.lit(dns_name)


def is_unanswered() -> Column:
    return F.col("time_response_received").isNull()


def name_like(pattern: str) -> Column:
    """SQL LIKE on the whole name, case-sensitive; only ``%`` and ``_`` are special."""
    return F.col("dns_name").like(pattern.replace("\\", "\\\\"))


def mask_unanswered(value: Column) -> Column:
    """Null for probes without a response, whatever was stored."""
    return F.when(F.col("time_response_received").isNotNull(), value)
