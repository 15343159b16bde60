"""Loading, ingesting, deleting and purging, checked against plain models."""

import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from clockwatch import jobs
from clockwatch.plans import  quality
from clockwatch.sources.tables import read_input, read_tables
from tests import models
from tests.conftest import data_dir, duck, duck_rows, multiset, rows_of
from clockwatch.plans.sql import query_sql

OWNER = "00000000-0000-4000-8000-000000000000"


def test_load_sites_matches_sql(spark):
    got = rows_of(jobs.load_sites_into(spark, data_dir("sf0.01"), ["qzx01", "vei02", "qzx01", "qzy02"]))
    want = duck_rows(duck(data_dir("sf0.01")), query_sql("load_sites"))
    assert multiset(got) == multiset(want)


_INSTANT = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)$")
_SECONDS = re.compile(r"^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*seconds?\s*$")


def _instant(text):
    if text is None:
        return None, True
    m = _INSTANT.match(text.strip())
    if not m:
        return None, False
    zone = m.group(4)
    zone = "+00:00" if zone == "Z" else (zone + ":00" if len(zone) == 3 else zone[:3] + ":" + zone[-2:])
    frac = (m.group(3) or ".0")[1:].ljust(6, "0")
    try:
        value = datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}{zone}")
    except ValueError:
        return None, False
    return value.astimezone(timezone.utc).replace(tzinfo=None), True


def _micros(text):
    if text is None:
        return None, True
    m = _SECONDS.match(text)
    if not m:
        return None, False
    return int((Decimal(m.group(1)) * 1_000_000).quantize(Decimal(1), rounding="ROUND_HALF_UP")), True


def _ingest_model(t, reports, default_site):
    sites = {r.site_location_id: r.probe_site_id for r in t.sites.collect()}
    lowest = min(sites.values())
    addresses = {models.canonical(r.address)[2]: r.server_address_id for r in t.addresses.collect()}
    accepted, rejected = [], 0
    for r in reports:
        site = sites.get(r.site_location_id) if r.site_location_id is not None else (lowest if default_site else None)
        c = models.canonical(r.address)
        address = addresses.get(c[2]) if c else None
        sent, sent_ok = _instant(r.time_request_sent)
        received, received_ok = _instant(r.time_response_received)
        rt, rt_ok = _micros(r.round_trip_time)
        off, off_ok = _micros(r.estimated_utc_offset)
        if site is None or address is None or sent is None or not (received_ok and rt_ok and off_ok):
            rejected += 1
            continue
        if rt is None and received is not None:
            rt = (received - sent) // timedelta(microseconds=1)
        accepted.append((site, address, sent, received, rt, off, sent.date()))
    return accepted, rejected


SQL_JOBS = {
    "delete_servers_batch": jobs.run_delete_servers_batch,
    "delete_servers_for_owner": jobs.run_delete_servers_for_owner,
    "delete_servers_like": jobs.run_delete_servers_like,
    "delete_sites": jobs.run_delete_sites,
    "purge_orphan_probes": jobs.run_purge_orphan_probes,
    "check_constraints": jobs.run_check_constraints,
    "compact_probe_store": jobs.run_compact_probe_store,
    "load_probe_store": jobs.run_load_probe_store,
    "register_views": jobs.run_register_views,
}


def test_purge_keeps_everything_else(spark):
    t = read_tables(spark, data_dir("odd"))
    orphans, kept = quality.purge_orphan_probes(t)
    assert orphans.count() + kept.count() == t.probes.count()
    assert kept.join(orphans, "probe_attempt_id").count() == 0


def test_reconcile_servers(spark):
    t = read_tables(spark, data_dir("odd"))
    expected = read_input(spark, data_dir("odd"), "expected_servers")
    got = {tuple(r) for r in quality.reconcile_servers(t, expected).collect()}
    servers = {r.dns_name: r for r in t.servers.collect()}
    stored = {}
    for r in t.addresses.collect():
        stored.setdefault(r.server_id, []).append(r.address)

    def text(addresses):
        valid, invalid = {}, set()
        for a in addresses or []:
            c = models.canonical(a)
            if c:
                valid[c[2]] = c[0]
            else:
                invalid.add(a.strip())
        return ",".join([valid[k] for k in sorted(valid)] + sorted(invalid)), set(valid), bool(invalid)

    want = set()
    for r in expected.collect():
        s = servers.get(r.dns_name)
        if s is None:
            want.add((r.dns_name, "server", r.dns_name, None))
            continue
        for c in models.METADATA:
            if r[c] != s[c]:
                want.add((r.dns_name, c, r[c], s[c]))
        e_text, e_keys, e_bad = text(r.server_addresses)
        a_text, a_keys, _ = text(stored.get(s.server_id, []))
        if e_bad or e_keys != a_keys:
            want.add((r.dns_name, "server_addresses", e_text, a_text))
    assert got == want
