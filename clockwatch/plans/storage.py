"""Typed table sets on storage, and the catalog views for SQL users."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clockwatch.functions.ids import uuid_text
from clockwatch.model import PROBES, PROBE_COLUMNS, STORED_TABLES, Tables
from clockwatch.operators.joins import join_dimension
from clockwatch.plans import quality, views
from clockwatch.sources.tables import (
    read_tables,
    require_new_location,
    table_path,
    write_probes,
    write_tables,
)


def load_probe_store(
    spark: SparkSession, source_root: str, target_root: str
) -> tuple[DataFrame, DataFrame]:
    """Read the four tables with declared schemas, validate, write a typed set.

    Fails with a message naming table and column when a file does not fit
    its declared schema.  Returns ``(counts, violations)``: rows read and
    written per table, and ``check_constraints`` of the written set.
    """
    require_new_location(source_root, target_root)
    source = read_tables(spark, source_root, validate=True)
    write_tables(source, target_root)
    written = read_tables(spark, target_root)
    rows = []
    for name in STORED_TABLES:
        read_n = source.by_name()[name].count()
        written_n = written.by_name()[name].count()
        rows.append((name, read_n, written_n))
    counts = spark.createDataFrame(rows, "table_name string, n_rows_read bigint, n_rows_written bigint")
    return counts, quality.check_constraints(written)


def compact_probe_store(probes: DataFrame, target_root: str, source_root: str | None = None) -> DataFrame:
    """Rewrite probes partitioned by date and sorted by address and time.

    Every row is kept unchanged; the result is the rewritten store.
    """
    if source_root is not None:
        require_new_location(source_root, target_root)
    path = table_path(target_root, PROBES)
    write_probes(probes, path)
    return probes.sparkSession.read.parquet(path).select(*PROBE_COLUMNS)


VIEW_NAMES = (
    "unanswered_probes",
    "sorted_utc_offsets",
    "probe_history",
    "latest_probe_time",
    "most_recent_probes",
)

# SQL functions giving the address-order key of an address text (plain
# dotted or colon spelling, any case, blanks around), the same key as
# ``clockwatch.functions.ip.stored_address_key``.
_ADDRESS_KEY_FUNCTIONS = [
    """
CREATE OR REPLACE TEMPORARY FUNCTION clockwatch_v4_key(a STRING) RETURNS STRING RETURN
concat('4',
       lpad(lower(conv(split_part(a, '.', 1), 10, 16)), 2, '0'),
       lpad(lower(conv(split_part(a, '.', 2), 10, 16)), 2, '0'),
       lpad(lower(conv(split_part(a, '.', 3), 10, 16)), 2, '0'),
       lpad(lower(conv(split_part(a, '.', 4), 10, 16)), 2, '0'))
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION clockwatch_group_count(part STRING) RETURNS INT RETURN
CASE WHEN part = '' THEN 0 ELSE length(part) - length(replace(part, ':', '')) + 1 END
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION clockwatch_v6_full(a STRING) RETURNS STRING RETURN
CASE WHEN a LIKE '%::%' THEN concat_ws(':',
    nullif(substring_index(a, '::', 1), ''),
    substring('0:0:0:0:0:0:0:0', 1,
              (8 - clockwatch_group_count(substring_index(a, '::', 1))
                 - clockwatch_group_count(substring_index(a, '::', -1))) * 2 - 1),
    nullif(substring_index(a, '::', -1), ''))
ELSE a END
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION clockwatch_v6_key(f STRING) RETURNS STRING RETURN
concat('6', lpad(split_part(f, ':', 1), 4, '0'), lpad(split_part(f, ':', 2), 4, '0'),
            lpad(split_part(f, ':', 3), 4, '0'), lpad(split_part(f, ':', 4), 4, '0'),
            lpad(split_part(f, ':', 5), 4, '0'), lpad(split_part(f, ':', 6), 4, '0'),
            lpad(split_part(f, ':', 7), 4, '0'), lpad(split_part(f, ':', 8), 4, '0'))
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION clockwatch_address_key(address STRING) RETURNS STRING RETURN
CASE WHEN lower(trim(address)) LIKE '%:%'
     THEN clockwatch_v6_key(clockwatch_v6_full(lower(trim(address))))
     ELSE clockwatch_v4_key(lower(trim(address))) END
""",
]

# The probe_history table function: stored rows of one owner's address in
# a trailing window, sites not joined, nothing masked.
_PROBE_HISTORY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION probe_history(
    owner STRING, address STRING, now TIMESTAMP, seconds BIGINT)
RETURNS TABLE (dns_name STRING, address STRING, time_request_sent TIMESTAMP,
               probe_site_id INT, time_response_received TIMESTAMP,
               round_trip_us BIGINT, utc_offset_us BIGINT)
RETURN
SELECT r.dns_name, r.address, r.time_request_sent, r.probe_site_id, r.time_response_received,
       r.round_trip_us, r.utc_offset_us
FROM clockwatch_probe_history_rows r
WHERE r.owner_id = lower(probe_history.owner)
  AND r.address_key = clockwatch_address_key(probe_history.address)
  AND r.probe_date >= to_date(probe_history.now - make_dt_interval(0, 0, 0, probe_history.seconds))
  AND r.time_request_sent >= probe_history.now - make_dt_interval(0, 0, 0, probe_history.seconds)
ORDER BY r.dns_name, r.address_key, r.time_request_sent, r.probe_site_id
"""


def register_views(t: Tables) -> list[str]:
    """Register the four tables and the five views in the session catalog.

    ``probe_history`` is a table function of owner, address (any plain
    spelling), now and seconds (see :func:`probe_history_sql`); the other
    views take no parameters.  Returns the registered names.
    """
    from clockwatch.operators.joins import address_dimension

    spark = t.probes.sparkSession
    for name, df in t.by_name().items():
        df.createOrReplaceTempView(name)
    views.unanswered_probes(t).createOrReplaceTempView("unanswered_probes")
    views.sorted_utc_offsets(t).createOrReplaceTempView("sorted_utc_offsets")
    views.latest_probe_time(t).createOrReplaceTempView("latest_probe_time")
    views.most_recent_probes(t).createOrReplaceTempView("most_recent_probes")
    rows = t.probes.join(address_dimension(t.servers, t.addresses), "server_address_id")
    rows.createOrReplaceTempView("clockwatch_probe_history_rows")
    for statement in _ADDRESS_KEY_FUNCTIONS:
        spark.sql(statement)
    spark.sql(_PROBE_HISTORY_FUNCTION)
    return list(STORED_TABLES) + list(VIEW_NAMES)


def probe_history_sql(
    spark: SparkSession, owner: str, address: str, now: datetime, seconds: int
) -> DataFrame:
    """``SELECT *`` from the registered ``probe_history`` function with named arguments."""
    return spark.sql(
        "SELECT * FROM probe_history(owner => :owner, address => :address, now => :now, seconds => :seconds)",
        args={"owner": uuid_text(owner), "address": address, "now": now, "seconds": int(seconds)},
    )


def view_counts(spark: SparkSession, names: list[str], probe_history: DataFrame) -> DataFrame:
    """Row count of ``SELECT *`` from each registered name."""
    rows = []
    for name in names:
        df = probe_history if name == "probe_history" else spark.table(name)
        rows.append((name, df.count()))
    return spark.createDataFrame(rows, "view_name string, n_rows bigint")


def probes_with_servers(t: Tables) -> DataFrame:
    """Every probe with its server's owner, name and address, null where these no longer exist."""
    dim = t.addresses.join(t.servers, "server_id").select("server_address_id", "owner_id", "dns_name", "address")
    return join_dimension(t.probes, dim, "server_address_id", "left", bound=t.addresses).select(
        *PROBE_COLUMNS, "owner_id", "dns_name", "address"
    )
