"""Tables as the monitoring service's own database has them, converted to the stored tables.

The database names some columns differently and holds addresses, owners and
durations in types of its own, which leave it as text: ``10.0.0.9/32``, a UUID,
``-00:01:01.5`` or ``1 day 02:00:00``.  Every value is kept exactly.  A row with a value
that cannot be converted goes to a quarantine table as it came, with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clockwatch.functions.ids import uuid_canonical
from clockwatch.functions.ip import ip_canonical
from clockwatch.functions.timefmt import parse_instant, parse_interval_us, utc_date
from clockwatch.model import ADDRESSES, PROBES, SCHEMAS, SERVERS, SITES, Tables

# Stored column: its name in the database, where that differs.
SOURCE_NAMES = {
    SERVERS: {"owner_id": "owner_cognito_id"},
    ADDRESSES: {},
    SITES: {},
    PROBES: {
        "server_address_id": "server_address",
        "round_trip_us": "round_trip_time",
        "utc_offset_us": "estimated_utc_offset",
    },
}


def host_address(text: Column) -> Column:
    """Canonical address from text with or without its full prefix length; null for a network."""
    return ip_canonical(F.regexp_replace(text, r"^([0-9.]+)/32$|^(.*:.*)/128$", "$1$2"))


CONVERSIONS = {
    "owner_id": uuid_canonical,
    "address": host_address,
    "time_request_sent": parse_instant,
    "time_response_received": parse_instant,
    "round_trip_us": parse_interval_us,
    "utc_offset_us": parse_interval_us,
}


def convert_table(source: DataFrame, name: str, kept_at: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored form of one database table, and the rows that have none, with a ``reason``.

    A column that already has its stored type (a reader may deliver instants) is
    taken as it is, except text, which is always checked.  With ``kept_at``, a new
    folder, rows are converted once and kept there, however often the results are read.
    """
    fields = [field for field in SCHEMAS[name] if field.name != "probe_date"]
    values, problems = [], []
    for field in fields:
        column = SOURCE_NAMES[name].get(field.name, field.name)
        text, given = F.col(column), source.schema[column].dataType
        if field.name in CONVERSIONS and isinstance(given, StringType):
            value = CONVERSIONS[field.name](text)
        else:
            value = text.try_cast(field.dataType)
        values.append(value.alias(field.name))
        missing = F.col(field.name).isNull()
        problems.append(F.when(missing & F.col(f"source.`{column}`").isNotNull(), f"{column} is not valid"))
        if not field.nullable:
            problems.append(F.when(missing, f"{column} is missing"))
    checked = source.select(F.struct(*source.columns).alias("source"), *values).withColumn("reason", F.coalesce(*problems))
    # Filters below aren't pushed through a generator, so each value is parsed once and not again to test it.
    converted = checked.select(F.inline(F.array(F.struct(*checked.columns))))
    if kept_at is not None:
        converted = converted.withColumn("source", F.when(F.col("reason").isNotNull(), F.col("source")))
        converted.write.parquet(kept_at)
        converted = source.sparkSession.read.schema(converted.schema).parquet(kept_at)
    stored = converted.where("reason IS NULL").select(*[field.name for field in fields])
    if name == PROBES:
        stored = stored.withColumn("probe_date", utc_date(F.col("time_request_sent")))
    return stored, converted.where("reason IS NOT NULL").select("source.*", "reason")


def convert_tables(sources: dict[str, DataFrame], kept_at: str) -> tuple[Tables, dict[str, DataFrame]]:
    """All four tables in stored form, and each table's quarantined rows; both are kept in a new folder."""
    done = {name: convert_table(sources[name], name, f"{kept_at}/{name}") for name in (SERVERS, ADDRESSES, SITES, PROBES)}
    return Tables(*(stored for stored, _ in done.values())), {name: bad for name, (_, bad) in done.items()}
