"""Outages, retention, DNS changes and the import of the original database.  All rows here are made up."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from conftest import data_dir, duck, duck_rows, multiset, norm, rows_of
from pyspark.sql import functions as F

from clockwatch import jobs
from clockwatch.functions.timefmt import parse_interval_us
from clockwatch.model import ADDRESSES, INPUT_SCHEMAS, PROBES, SCHEMAS, SERVERS, SITES, Tables
from clockwatch.plans import outages, resolution, retention, statistics
from clockwatch.plans.sql import query_sql
from clockwatch.sources.database import convert_table
from clockwatch.sources.tables import read_table, read_tables

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
OWNERS = ["11111111-2222-3333-4444-555555555555", "66666666-7777-8888-9999-000000000000"]


def registry(spark, probes, servers=("a.example", "b.example"), addresses=None) -> Tables:
    """Two servers with an address each, three sites, and the given probes."""
    addresses = addresses or [(10, 1, "10.0.0.1"), (20, 2, "2001:db8::1")]
    return Tables(
        spark.createDataFrame(
            [(i + 1, OWNERS[i % 2], name, None, None, None, None) for i, name in enumerate(servers)], SCHEMAS[SERVERS]
        ),
        spark.createDataFrame(addresses, SCHEMAS[ADDRESSES]),
        spark.createDataFrame([(1, "aaa01"), (2, "bbb01"), (3, "ccc01")], SCHEMAS[SITES]),
        spark.createDataFrame(probes, SCHEMAS[PROBES]),
    )


def probe(attempt, minutes, answered=True, address=10, site=1, offset=5, round_trip=7):
    sent = START + timedelta(minutes=minutes)
    return attempt, site, address, sent, sent if answered else None, round_trip, offset, sent.date()


@pytest.mark.parametrize("name, run", [
    ("address_outages", jobs.run_address_outages),
    ("site_clock_disagreement", jobs.run_site_clock_disagreement),
    ("stale_addresses_after_reregistration", jobs.run_stale_addresses_after_reregistration),
    ("drop_repeated_deliveries", jobs.run_drop_repeated_deliveries),
    ("archive_old_probes", jobs.run_archive_old_probes),
])
def test_jobs_match_sql(spark, name, run):
    for folder in ("sf0.01", "odd"):
        want = duck_rows(duck(data_dir(folder)), query_sql(name))
        assert want and multiset(rows_of(run(spark, data_dir(folder)))) == multiset(want), folder


def test_outage_over_several_hours_is_one(spark):
    # Lost from minute 50 on; the next two hours have no answer at all, the one after has.
    lost = [probe(i, 50 + 25 * i, answered=False, site=1 + i % 2) for i in range(6)]
    t = registry(spark, [
        probe(90, 40), *lost, probe(91, 200), probe(92, 201, answered=False),
        probe(93, 60, answered=False, address=99), probe(94, 60, answered=False, site=9),
    ])
    got = {row.first_attempt_id: row for row in outages.address_outages(t).collect()}
    assert set(got) == {0, 92}
    assert (got[0].n_probes, got[0].n_sites, got[92].n_probes, got[92].ended_at) == (6, 2, 1, None)
    assert norm(got[0].ended_at) == norm(START + timedelta(minutes=200))
    assert norm(got[0].last_lost_at) == norm(START + timedelta(minutes=175))


def test_outages_against_a_walk_through_each_address(spark):
    rng = random.Random(8)
    probes = [
        probe(i, rng.randrange(900), rng.random() < 0.4, rng.choice([10, 10, 20]), rng.randrange(1, 4)) for i in range(400)
    ]
    want = []
    for address in (10, 20):
        run = []
        for row in sorted((p for p in probes if p[2] == address), key=lambda p: (p[3], p[0])) + [None]:
            if row and row[4] is None:
                run.append(row)
            elif run:
                want.append((run[0][0], len(run), len({p[1] for p in run}), row and row[3]))
                run = []
    got = outages.address_outages(registry(spark, probes)).select("first_attempt_id", "n_probes", "n_sites", "ended_at")
    assert multiset(rows_of(got)) == multiset([tuple(map(norm, row)) for row in want])
    assert sum(row[1] for row in want) == sum(p[4] is None for p in probes)


def test_repeated_deliveries(spark):
    probes = spark.createDataFrame([probe(i, i // 2) for i in range(1, 8)], SCHEMAS[PROBES])
    keys = spark.createDataFrame(
        [(0, 5), (1, None), (2, None), (3, 5), (4, 5), (5, 5), (6, 6), (99, 6)], INPUT_SCHEMAS["probe_keys"]
    )
    removed = retention.repeated_deliveries(probes, keys)
    assert multiset(rows_of(removed)) == [(4, 5, 3), (5, 5, 3)]
    left = retention.without_probes(probes, removed)
    assert multiset(rows_of(left)) == multiset(rows_of(probes.where("probe_attempt_id NOT IN (4, 5)")))
    assert retention.repeated_deliveries(left, keys).count() == 0


def test_written_stores_hold_the_rest(spark, out_dir):
    source = read_tables(spark, data_dir("sf0.001")).probes
    removed = jobs.run_drop_repeated_deliveries(spark, data_dir("sf0.001"), out_dir=f"{out_dir}/once")
    left = read_table(spark, f"{out_dir}/once", PROBES)
    assert removed.count() > 0 and removed.count() + left.count() == source.count()
    summaries = jobs.run_archive_old_probes(spark, data_dir("sf0.001"), out_dir=f"{out_dir}/archive")
    kept = read_table(spark, f"{out_dir}/archive", PROBES)
    assert summaries.agg(F.sum("n_probes")).first()[0] + kept.count() == source.count()
    assert multiset(rows_of(kept)) == multiset(rows_of(source.where("probe_date >= '2026-05-02'")))


def test_site_spread_ignores_a_constant(spark):
    rng = random.Random(4)
    probes = [probe(i, rng.randrange(120), offset=rng.randrange(-50, 50), site=rng.randrange(1, 4)) for i in range(90)]
    shifted = [(*p[:6], p[6] + 123_456, p[7]) for p in probes]
    columns = ["hour", "n_sites", "n_probes", "lowest_site", "highest_site", "spread_us"]
    a, b = (
        multiset(rows_of(statistics.site_clock_disagreement(registry(spark, rows)).select(*columns)))
        for rows in (probes, shifted)
    )
    assert a == b and len(a) == 2
    tied = [probe(i, 1, site=3 - i) for i in range(3)]
    row = statistics.site_clock_disagreement(registry(spark, tied)).first()
    assert (row.lowest_site, row.highest_site, row.spread_us) == ("aaa01", "aaa01", 0)


def test_refreshed_addresses(spark):
    names = ["a.example", "b.example", "c.example", "silent.example"]
    addresses = [
        (10, 1, "10.0.0.1"), (11, 1, "10.0.0.2"), (20, 2, "2001:db8::1"), (30, 3, "10.0.0.3"), (40, 4, "10.0.0.4"),
    ]
    records = spark.createDataFrame([
        ("a.example", "10.0.0.1"), ("a.example", " 2001:DB8:0::1 "), ("a.example", "10.0.0.4"), ("a.example", "no address"),
        ("b.example", "10.0.0.9"), ("b.example", "10.0.0.8"), ("b.example", "10.0.0.8"), ("c.example", "10.0.0.9"),
        ("c.example", "10.0.0.3"), ("A.example", "10.0.0.7"), ("silent.example", "300.1.1.1"),
    ], INPUT_SCHEMAS["dns_records"])
    t = registry(spark, [], names, addresses)
    decisions, after = resolution.refresh_server_addresses(t, records)
    got = {(row.server_id, row.address): (row.status, row.server_address_id) for row in decisions.collect()}
    new = {key: got.pop(key) for key in [(1, "2001:db8::1"), (2, "10.0.0.8")]}
    assert {status for status, _ in new.values()} == {"added"} and {i for _, i in new.values()} == {41, 42}
    assert got == {
        (1, "10.0.0.1"): ("kept", 10), (1, "10.0.0.2"): ("removed", 11), (1, "10.0.0.4"): ("conflict", None),
        (2, "2001:db8::1"): ("removed", 20), (2, "10.0.0.9"): ("conflict", None),
        (3, "10.0.0.9"): ("conflict", None), (3, "10.0.0.3"): ("kept", 30),
    }
    again, unchanged = resolution.refresh_server_addresses(t.with_(addresses=after), records)
    assert {row.status for row in again.collect()} == {"kept", "conflict"}
    assert multiset(rows_of(unchanged)) == multiset(rows_of(after))


def test_stale_address_of_another_owner(spark):
    t = registry(spark, [probe(1, 1, address=5), probe(2, 9, False, address=5, site=9), probe(3, 1, address=6)])
    deleted = spark.createDataFrame([
        (5, 77, OWNERS[1], "a.example", "10.0.0.1"), (6, 77, OWNERS[1], "A.example", "10.0.0.1"),
        (7, 77, OWNERS[1], "a.example", "10.0.0.7"), (10, 78, OWNERS[0], "a.example", "10.0.0.1"),
    ], INPUT_SCHEMAS["deleted_addresses"])
    assert rows_of(resolution.stale_addresses_after_reregistration(t, deleted)) == [
        (5, 77, "a.example", "10.0.0.1", 1, 10, 2, norm(START + timedelta(minutes=9)))
    ]


def test_interval_text(spark):
    hour = 3_600_000_000
    cases = {
        "-00:01:01.5": -61_500_000, "00:00:00.000001": 1, "1 day 02:00:00": 26 * hour, "-1 days +02:00:00": -22 * hour,
        "-2 days -01:00:00": -49 * hour, "3 days": 72 * hour, "100:00:00": 100 * hour, "": None, "1 mon": None,
        "00:61:00": None, "1 day02:00:00": None, " 01:00:00": None, "junk": None, None: None,
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert [row[0] for row in df.select(parse_interval_us(F.col("text"))).collect()] == list(cases.values())


def test_database_rows_are_converted_or_quarantined(spark):
    good = (1, 2, 3, "2026-03-04 05:06:07.000001+00", None, "-00:00:00.25", None)
    rows = [
        good, (2, 2, 3, "2026-03-04 05:06:07+02", "2026-03-04 03:06:08+00", None, "1 day 00:00:00"),
        (3, 2, 3, "yesterday", None, None, None), (4, 2, 3, good[3], None, "1 mon", None), (5, 2, None, good[3], None, None, None),
    ]
    source = spark.createDataFrame(
        rows, "probe_attempt_id long, probe_site_id int, server_address long, time_request_sent string,"
        " time_response_received string, round_trip_time string, estimated_utc_offset string",
    )
    stored, rejected = convert_table(source, PROBES)
    assert stored.columns == SCHEMAS[PROBES].fieldNames()
    sent = datetime(2026, 3, 4, 5, 6, 7, 1)
    assert multiset(rows_of(stored)) == [
        (1, 2, 3, sent, None, -250_000, None, sent.date()),
        (2, 2, 3, datetime(2026, 3, 4, 3, 6, 7), datetime(2026, 3, 4, 3, 6, 8), None, 86_400_000_000, sent.date()),
    ]
    assert {row.probe_attempt_id: row.reason for row in rejected.collect()} == {
        3: "time_request_sent is not valid", 4: "round_trip_time is not valid", 5: "server_address is missing",
    }
    addresses = spark.createDataFrame(
        [(1, 1, "10.0.0.9/32"), (2, 1, "2001:DB8::1/128"), (3, 1, "10.0.0.7"), (4, 1, "10.0.0.0/8")], "server_address_id long,"
        " server_id long, address string",
    )
    stored, rejected = convert_table(addresses, ADDRESSES)
    assert [row.address for row in stored.collect()] == ["10.0.0.9", "2001:db8::1", "10.0.0.7"]
    assert [row.address for row in rejected.collect()] == ["10.0.0.0/8"]


def test_converted_rows_are_read_from_where_they_are_kept(spark, out_dir):
    rows = [(1, 1, "10.0.0.9/32"), (2, 1, "10.0.0.0/8")]
    source = spark.createDataFrame(rows, "server_address_id long, server_id long, address string")
    stored, rejected = convert_table(source, ADDRESSES, f"{out_dir}/kept")
    assert rows_of(stored) == [(1, 1, "10.0.0.9")]
    assert rows_of(rejected) == [(2, 1, "10.0.0.0/8", "address is not valid")]
    assert all(df.inputFiles()[0].startswith(f"file://{out_dir}/kept") for df in (stored, rejected))
