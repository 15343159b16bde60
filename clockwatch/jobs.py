"""Runnable jobs: each query run over a table-set folder.

Every ``run_*`` function takes ``(spark, tables_dir)`` plus optional
arguments and returns a DataFrame.  Arguments left out get reproducible
defaults taken from the data:

* ``now``: the fixed ``REPORT_TIME``, so that a report never depends on which
  probes have arrived and planning it reads none;
* ``owner``, ``address``, ``dns_name``: those of the first registered
  server and address (lowest ids).

Jobs that write tables take ``out_dir``; when it is omitted a new folder is
made under the session's checkpoint directory.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clockwatch.functions.timefmt import utc_instant
from clockwatch.model import Tables
from clockwatch.model import ADDRESSES, PROBES, SERVERS, SITES, STORED_TABLES
from clockwatch.plans import (
    deletes,
    documents,
    history,
    ingest,
    listing,
    loading,
    outages,
    quality,
    rankings,
    registry,
    reseed,
    resolution,
    retention,
    statistics,
    storage,
    views,
)
from clockwatch.session import checkpoint_dir, configure_session
from clockwatch.streaming import probes as streams
from clockwatch.sources.database import convert_tables
from clockwatch.sources.tables import (
    read_input, read_tables, require_new_location, table_path, write_table, write_tables,
)


# The instant that reports look back from unless told otherwise.
REPORT_TIME = datetime(2026, 6, 1, tzinfo=timezone.utc)


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    configure_session(spark)
    return read_tables(spark, tables_dir)


def _now(now: datetime | str | None) -> datetime:
    return REPORT_TIME if now is None else utc_instant(now)


def first_server(t: Tables):
    """The registered server with the lowest id."""
    return t.servers.orderBy("server_id").select("owner_id", "dns_name").first()


def first_address(t: Tables) -> str:
    """The registered address with the lowest id."""
    return t.addresses.orderBy("server_address_id").select("address").first()[0]


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir``, or a new folder for this run under the checkpoint directory."""
    if out_dir:
        return out_dir
    return f"{checkpoint_dir(spark).rstrip('/')}/clockwatch-output/{job}-{uuid.uuid4().hex}"


# ---------------------------------------------------------------- history


def run_server_history(spark, tables_dir, owner=None, seconds=history.HISTORY_SECONDS, now=None):
    t = _tables(spark, tables_dir)
    owner = owner or first_server(t).owner_id
    return history.server_history(t, owner, seconds, _now(now))


def run_server_history_by_address(
    spark, tables_dir, owner=None, address=None, seconds=history.HISTORY_SECONDS, now=None
):
    t = _tables(spark, tables_dir)
    owner = owner or first_server(t).owner_id
    address = address or first_address(t)
    return history.server_history(t, owner, seconds, _now(now), address=address)


def run_server_history_by_name(
    spark, tables_dir, owner=None, dns_name=None, seconds=history.HISTORY_SECONDS, now=None
):
    t = _tables(spark, tables_dir)
    first = first_server(t)
    return history.server_history(
        t, owner or first.owner_id, seconds, _now(now), dns_name=dns_name or first.dns_name
    )


def run_history_all_owners(
    spark, tables_dir, seconds=history.HISTORY_SECONDS, now=None, out_dir=None
):
    """Write every owner's history partitioned by owner and return the written rows."""
    t = _tables(spark, tables_dir)
    path = f"{output_dir(spark, 'history_all_owners', out_dir)}/history"
    history.export_history(t, path, seconds, _now(now))
    return spark.read.schema(history.EXPORT_SCHEMA).parquet(path).select("owner_id", *history.HISTORY_COLUMNS)


# ---------------------------------------------------------------- views


def run_unanswered_probes(spark, tables_dir):
    return views.unanswered_probes(_tables(spark, tables_dir))


def run_sorted_utc_offsets(spark, tables_dir):
    return views.sorted_utc_offsets(_tables(spark, tables_dir))


def run_probe_history(
    spark, tables_dir, owner=None, address=None, now=None, seconds=views.PROBE_HISTORY_SECONDS
):
    t = _tables(spark, tables_dir)
    owner = owner or first_server(t).owner_id
    address = address or first_address(t)
    return views.probe_history(t, owner, address, _now(now), seconds)


def run_latest_probe_time(spark, tables_dir):
    return views.latest_probe_time(_tables(spark, tables_dir))


def run_most_recent_probes(spark, tables_dir, n=views.RECENT_PROBES):
    return views.most_recent_probes(_tables(spark, tables_dir), n)


# ---------------------------------------------------------------- lists


def run_server_list(spark, tables_dir, owner=None):
    t = _tables(spark, tables_dir)
    return listing.server_list(t, owner or first_server(t).owner_id)


def run_server_list_all_owners(spark, tables_dir):
    return listing.server_list_all_owners(_tables(spark, tables_dir))


def run_server_detail(spark, tables_dir, dns_name=None):
    t = _tables(spark, tables_dir)
    return listing.server_detail(t, dns_name or first_server(t).dns_name)


def run_owner_fleet_summary(spark, tables_dir):
    return listing.owner_fleet_summary(_tables(spark, tables_dir))


# ---------------------------------------------------------------- documents


def run_history_documents(spark, tables_dir, seconds=history.HISTORY_SECONDS, now=None):
    t = _tables(spark, tables_dir)
    return documents.history_documents(t, seconds, _now(now))


def run_history_document_for_owner(
    spark, tables_dir, owner=None, seconds=history.HISTORY_SECONDS, now=None, address=None,
    dns_name=None,
):
    t = _tables(spark, tables_dir)
    return documents.history_document_for_owner(
        t, owner or first_server(t).owner_id, seconds, _now(now), address, dns_name
    )


def run_history_document_parts(spark, tables_dir, seconds=history.HISTORY_SECONDS, now=None):
    t = _tables(spark, tables_dir)
    return documents.history_document_parts(t, seconds, _now(now))


def run_server_list_documents(spark, tables_dir):
    return documents.server_list_documents(_tables(spark, tables_dir))


def run_server_list_document_for_owner(spark, tables_dir, owner=None):
    t = _tables(spark, tables_dir)
    return documents.server_list_document_for_owner(t, owner or first_server(t).owner_id)


# ---------------------------------------------------------------- rankings


def run_latest_probe_per_address(spark, tables_dir):
    return rankings.latest_probe_per_address(_tables(spark, tables_dir))


def run_most_recent_probes_per_owner(spark, tables_dir, n=views.RECENT_PROBES):
    return rankings.most_recent_probes_per_owner(_tables(spark, tables_dir), n)


def run_largest_offsets_per_owner(spark, tables_dir, n=views.RECENT_PROBES):
    return rankings.largest_offsets_per_owner(_tables(spark, tables_dir), n)


def run_unprobed_addresses(spark, tables_dir, seconds=history.HISTORY_SECONDS, now=None):
    t = _tables(spark, tables_dir)
    return rankings.unprobed_addresses(t, seconds, _now(now))


# ---------------------------------------------------------------- statistics


def run_offset_quantiles_by_address(spark, tables_dir):
    return statistics.offset_quantiles_by_address(_tables(spark, tables_dir))


def run_round_trip_quantiles_by_site(spark, tables_dir):
    return statistics.round_trip_quantiles_by_site(_tables(spark, tables_dir))


def run_distinct_addresses_by_site_day(spark, tables_dir):
    return statistics.distinct_addresses_by_site_day(_tables(spark, tables_dir))


def run_clock_drift_by_address(spark, tables_dir):
    return statistics.clock_drift_by_address(_tables(spark, tables_dir))


def run_owner_daily_health(spark, tables_dir):
    """Per owner and UTC day: probes, unanswered share and median round trip."""
    return statistics.owner_daily_health(_tables(spark, tables_dir))


def run_address_outages(spark, tables_dir):
    return outages.address_outages(_tables(spark, tables_dir))


def run_site_clock_disagreement(spark, tables_dir):
    return statistics.site_clock_disagreement(_tables(spark, tables_dir))


def run_stale_addresses_after_reregistration(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return resolution.stale_addresses_after_reregistration(t, read_input(spark, tables_dir, "deleted_addresses"))


def run_unanswered_summary_by_site_day(spark, tables_dir):
    return statistics.unanswered_summary_by_site_day(_tables(spark, tables_dir))


# ---------------------------------------------------------------- registration


def run_canonical_addresses(spark, tables_dir):
    configure_session(spark)
    return registry.canonical_addresses(read_input(spark, tables_dir, "dns_records"))


def run_parse_registrations(spark, tables_dir):
    configure_session(spark)
    return registry.parse_registrations(read_input(spark, tables_dir, "registration_requests"))


def run_resolve_addresses(spark, tables_dir):
    configure_session(spark)
    parsed = registry.parse_registrations(read_input(spark, tables_dir, "registration_requests"))
    names = parsed.where(F.col("status") == "ok").select("dns_name")
    return registry.resolve_addresses(names, read_input(spark, tables_dir, "dns_records"))


def run_address_claim_conflicts(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return registry.address_claim_conflicts(read_input(spark, tables_dir, "dns_records"), t.addresses)


def run_register_servers_batch(spark, tables_dir, out_dir=None):
    """Register the request batch; new registry tables go to ``out_dir``."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "register_servers_batch", out_dir)
    require_new_location(tables_dir, out)
    receipts, _, _ = registry.register_servers_batch(
        t,
        read_input(spark, tables_dir, "registration_requests"),
        read_input(spark, tables_dir, "dns_records"),
        out,
    )
    return receipts


# ---------------------------------------------------------------- loading


def run_load_servers(spark, tables_dir, owner=None, out_dir=None):
    """Insert the expected-server records for one owner; write the new servers table."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "load_servers", out_dir)
    require_new_location(tables_dir, out)
    decisions, servers = loading.load_servers(
        t, read_input(spark, tables_dir, "expected_servers"), owner or first_server(t).owner_id
    )
    decisions = decisions.checkpoint(eager=True)
    write_table(servers, out, SERVERS)
    return decisions


def run_load_addresses(spark, tables_dir, out_dir=None):
    """Insert the DNS records as addresses by server name; write the new addresses table."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "load_addresses", out_dir)
    require_new_location(tables_dir, out)
    decisions, addresses = loading.load_addresses(t, read_input(spark, tables_dir, "dns_records"))
    decisions = decisions.checkpoint(eager=True)
    write_table(addresses, out, ADDRESSES)
    return decisions


def load_sites_into(spark, tables_dir, codes, out_dir=None):
    """Insert site ``codes``; write the new sites table and return the decisions."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "load_sites", out_dir)
    require_new_location(tables_dir, out)
    decisions, sites = loading.load_sites(t, codes)
    decisions = decisions.checkpoint(eager=True)
    write_table(sites, out, SITES)
    return decisions


# ---------------------------------------------------------------- probe ingest


def run_ingest_probe_reports(spark, tables_dir, out_dir=None, default_site=False):
    """Load the probe reports into a new store folder; return the appended probes."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "ingest_probe_reports", out_dir)
    require_new_location(tables_dir, out)
    written, _ = ingest.ingest_into_store(
        t, read_input(spark, tables_dir, "probe_reports"), out, default_site
    )
    return written


def run_ingest_probe_reports_default_site(spark, tables_dir, out_dir=None):
    return run_ingest_probe_reports(spark, tables_dir, out_dir, default_site=True)


# ---------------------------------------------------------------- deletes


def _write_remaining(remaining, out, names):
    write_tables(remaining, out, names)


def run_delete_servers_batch(spark, tables_dir, out_dir=None, owner_must_match=False):
    """Apply the delete requests; write the remaining servers, addresses and probes."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "delete_servers", out_dir)
    require_new_location(tables_dir, out)
    result, remaining = deletes.delete_servers(
        t, read_input(spark, tables_dir, "delete_requests"), owner_must_match
    )
    result = result.checkpoint(eager=True)
    _write_remaining(remaining, out, (SERVERS, ADDRESSES, PROBES))
    return result


def run_delete_servers_for_owner(spark, tables_dir, out_dir=None):
    return run_delete_servers_batch(spark, tables_dir, out_dir, owner_must_match=True)


def run_delete_servers_like(spark, tables_dir, pattern="%.test", out_dir=None):
    """Delete servers by LIKE pattern (default: names under the reserved .test domain)."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "delete_servers_like", out_dir)
    require_new_location(tables_dir, out)
    result, remaining = deletes.delete_servers_like(t, pattern)
    result = result.checkpoint(eager=True)
    _write_remaining(remaining, out, (SERVERS, ADDRESSES, PROBES))
    return result


def run_delete_sites(spark, tables_dir, codes=None, out_dir=None):
    """Delete sites by code (all sites by default) with their probes."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "delete_sites", out_dir)
    require_new_location(tables_dir, out)
    result, remaining = deletes.delete_sites(t, codes)
    result = result.checkpoint(eager=True)
    _write_remaining(remaining, out, (SITES, PROBES))
    return result


# ---------------------------------------------------------------- quality


def run_check_constraints(spark, tables_dir):
    return quality.check_constraints(_tables(spark, tables_dir))


def run_reconcile_servers(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return quality.reconcile_servers(t, read_input(spark, tables_dir, "expected_servers"))


def run_purge_orphan_probes(spark, tables_dir, out_dir=None):
    """Write the probe store without orphans; return the removed probes and why."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "purge_orphan_probes", out_dir)
    require_new_location(tables_dir, out)
    orphans, kept = quality.purge_orphan_probes(t)
    orphans = orphans.checkpoint(eager=True)
    write_table(kept, out, PROBES)
    return orphans


def run_drop_repeated_deliveries(spark, tables_dir, out_dir=None):
    """Write the probe store without measurements delivered again; return the removed probes."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "drop_repeated_deliveries", out_dir)
    require_new_location(tables_dir, out)
    keys = read_input(spark, tables_dir, "probe_keys")
    removed = retention.repeated_deliveries(t.probes, keys).checkpoint(eager=True)
    write_table(retention.without_probes(t.probes, removed), out, PROBES)
    return removed


def run_archive_old_probes(spark, tables_dir, keep_days=retention.KEEP_DAYS, now=None, out_dir=None):
    """Write daily summaries of old probes and a store with the newer ones; return the summaries."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "archive_old_probes", out_dir)
    require_new_location(tables_dir, out)
    old, kept = retention.split_by_age(t.probes, _now(now), keep_days)
    summaries, path = retention.daily_summaries(old), f"{out}/daily_summaries.parquet"
    summaries.write.parquet(path)
    write_table(kept, out, PROBES)
    return spark.read.schema(summaries.schema).parquet(path)


def run_refresh_server_addresses(spark, tables_dir, out_dir=None):
    """Write the addresses that the DNS records give now; return what became of each address."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "refresh_server_addresses", out_dir)
    require_new_location(tables_dir, out)
    decisions, addresses = resolution.refresh_server_addresses(t, read_input(spark, tables_dir, "dns_records"))
    write_table(addresses, out, ADDRESSES)
    return decisions


# ---------------------------------------------------------------- storage


def import_source_database(spark, export_dir, out_dir=None):
    """Convert an export of the service's own database; return its probes with their servers.

    ``export_dir`` holds ``<table>.parquet`` with the database's column names and
    text values.  All four tables are written in stored form, and the rows that
    cannot be converted under ``quarantine``.
    """
    configure_session(spark)
    out = output_dir(spark, "import_source_database", out_dir)
    require_new_location(export_dir, out)
    tables, rejected = convert_tables({
        name: spark.read.parquet(table_path(export_dir, name)) for name in STORED_TABLES
    }, f"{checkpoint_dir(spark)}/converted-{uuid.uuid4().hex}")
    write_tables(tables, out)
    for name, rows in rejected.items():
        rows.write.parquet(table_path(f"{out}/quarantine", name))
    return storage.probes_with_servers(read_tables(spark, out))


def run_load_probe_store(spark, tables_dir, out_dir=None):
    """Validate and rewrite the four tables as a typed set; return the row counts."""
    configure_session(spark)
    out = output_dir(spark, "load_probe_store", out_dir)
    counts, violations = storage.load_probe_store(spark, tables_dir, out)
    path = f"{out}/constraint_violations"
    violations.write.parquet(path)
    missing = spark.read.schema(violations.schema).parquet(path).where(F.col("rule").startswith("not_null:")).first()
    if missing is not None:
        column = missing.rule.removeprefix("not_null:")
        raise ValueError(f"table {missing.table_name}: column {column} has {missing.n_rows} null values")
    return counts


def run_compact_probe_store(spark, tables_dir, out_dir=None):
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "compact_probe_store", out_dir)
    return storage.compact_probe_store(t.probes, out, source_root=tables_dir)


def run_register_views(spark, tables_dir, owner=None, address=None, now=None,
                       seconds=views.PROBE_HISTORY_SECONDS):
    """Register tables and views; return the row count of each registered name."""
    t = _tables(spark, tables_dir)
    names = storage.register_views(t)
    ph = storage.probe_history_sql(
        spark, owner or first_server(t).owner_id, address or first_address(t), _now(now), seconds
    )
    return storage.view_counts(spark, names, ph)


# ---------------------------------------------------------------- streaming


def _run_stream(start, out):
    query = start(f"{out}/_checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_latest_probe_time(spark, source_dir, out_dir=None):
    """Stream probe files under ``source_dir`` through the per-site maximum."""
    configure_session(spark)
    out = output_dir(spark, "stream_latest_probe_time", out_dir)
    source = streams.read_probe_stream(spark, source_dir)
    _run_stream(lambda ck: streams.start_latest_probe_time(source, f"{out}/result", ck), out)
    return spark.read.schema(streams.LATEST_SCHEMA).parquet(f"{out}/result")


def stream_unanswered_probes(spark, tables_dir, source_dir, out_dir=None):
    """Stream probe files under ``source_dir`` through the unanswered join."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "stream_unanswered_probes", out_dir)
    source = streams.read_probe_stream(spark, source_dir)
    _run_stream(lambda ck: streams.start_unanswered_probes(source, t, f"{out}/result", ck), out)
    return spark.read.schema(streams.UNANSWERED_SCHEMA).parquet(f"{out}/result")


def stream_most_recent_probes(spark, tables_dir, source_dir, out_dir=None, n=views.RECENT_PROBES):
    """Stream probe files under ``source_dir`` through the top-n snapshots."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "stream_most_recent_probes", out_dir)
    source = streams.read_probe_stream(spark, source_dir)
    _run_stream(lambda ck: streams.start_most_recent_probes(source, t, f"{out}/result", ck, n), out)
    return streams.current_most_recent_probes(spark, f"{out}/result")


def stream_ingest_probe_reports(spark, tables_dir, source_dir, out_dir=None, default_site=False):
    """Stream report files under ``source_dir`` into a new store; return the ingested probes."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "stream_ingest_probe_reports", out_dir)
    source = streams.read_report_stream(spark, source_dir)
    _run_stream(
        lambda ck: streams.start_report_ingest(source, t, f"{out}/store", ck, default_site), out
    )
    return streams.ingested_probes(spark, f"{out}/store")


# ---------------------------------------------------------------- seed


def run_reseed_registry(spark, tables_dir, owner=None, out_dir=None):
    """Reset and reload the registry into a new table set; return table row counts."""
    t = _tables(spark, tables_dir)
    out = output_dir(spark, "reseed_registry", out_dir)
    require_new_location(tables_dir, out)
    tables, counts, rejected_addresses, rejected_reports = reseed.reseed_registry(
        t,
        read_input(spark, tables_dir, "expected_servers"),
        read_input(spark, tables_dir, "probe_reports"),
        owner or first_server(t).owner_id,
    )
    counts = counts.checkpoint(eager=True)
    write_tables(tables, out)
    rejected_addresses.write.parquet(f"{out}/address_quarantine.parquet")
    rejected_reports.write.parquet(f"{out}/{ingest.QUARANTINE}.parquet")
    return counts
