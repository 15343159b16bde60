"""Edge cases of windows, ordering, masking and the recent-probes limit.

All rows are made up for the test.
"""

from datetime import datetime, timedelta

from clockwatch.model import PROBES_SCHEMA, SERVERS_SCHEMA, ADDRESSES_SCHEMA, SITES_SCHEMA, Tables
from clockwatch.plans import history, views

OWNER = "00000000-0000-4000-8000-000000000000"
NOW = datetime(2019, 1, 16)
WEEK = 604800


def _tables(spark, probes):
    servers = spark.createDataFrame([(1, OWNER, "edge.example.org", None, None, None, None)], SERVERS_SCHEMA)
    addresses = spark.createDataFrame([(1, 1, "2001:db8::1"), (2, 1, "10.0.0.1")], ADDRESSES_SCHEMA)
    sites = spark.createDataFrame([(1, "pdx01"), (2, "iad01")], SITES_SCHEMA)
    rows = [(i, site, addr, sent, recv, rt, off, sent.date()) for i, (site, addr, sent, recv, rt, off) in enumerate(probes, 1)]
    return Tables(servers, addresses, sites, spark.createDataFrame(rows, PROBES_SCHEMA))


def test_window_bounds_and_spelling(spark):
    start = NOW - timedelta(seconds=WEEK)
    t = _tables(spark, [
        (1, 1, start, start, 1, 1),
        (1, 1, start - timedelta(microseconds=1), None, None, None),
        (1, 1, NOW + timedelta(hours=3), None, None, None),
    ])
    rows = history.server_history(t, OWNER, WEEK, NOW, address="2001:DB8:0:0:0:0:0:1").collect()
    assert [r.request_sent for r in rows] == ["2019-01-09T00:00:00+00:00", "2019-01-16T03:00:00+00:00"]
    assert history.server_history(t, OWNER, WEEK, NOW, address="300.1.1.1").count() == 0


def test_site_order_masking_and_repeats(spark):
    sent = datetime(2019, 1, 15, 1, 2, 3)
    received = sent + timedelta(seconds=1)
    t = _tables(spark, [
        (2, 1, sent, received, 1_000_000, 400),
        (1, 1, sent, received, 1_000_000, 400),
        (1, 1, sent, received, 1_000_000, 400),
        (1, 2, sent, None, 5_000, -61_500_000),
        (1, 2, sent + timedelta(seconds=5), received, None, 3_000),
    ])
    rows = history.server_history(t, OWNER, WEEK, NOW).collect()
    assert [r.address for r in rows] == ["10.0.0.1", "10.0.0.1", "2001:db8::1", "2001:db8::1", "2001:db8::1"]
    v6 = [r for r in rows if r.address == "2001:db8::1"]
    assert [r.probe_site for r in v6] == ["pdx01", "pdx01", "iad01"]
    unanswered = rows[0]
    assert unanswered.response_received is None and unanswered.round_trip_time_secs is None
    assert unanswered.local_remote_utc_offset_secs is None
    assert rows[1].round_trip_time_secs is None and rows[1].local_remote_utc_offset_secs == 0.003
    recent = {r.address: r for r in views.most_recent_probes(t).collect() if r.utc_offset is not None and r.utc_offset < 0}
    assert recent["10.0.0.1"].utc_offset == -1.5
    stored = views.probe_history(t, OWNER, "10.0.0.1", NOW, WEEK).collect()
    assert stored[0].utc_offset_us == -61_500_000 and stored[0].round_trip_us == 5_000


def test_offset_order(spark):
    sent = datetime(2019, 1, 15)
    t = _tables(spark, [(1, 1, sent, sent, 1, -5000), (1, 1, sent, sent, 1, 3000), (1, 1, sent, sent, 1, None)])
    assert [r.utc_offset_us for r in views.sorted_utc_offsets(t).collect()] == [3000, -5000, None]


def test_recent_limit_keeps_highest_ids(spark):
    from clockwatch.plans import rankings

    sent = datetime(2019, 1, 15)
    t = _tables(spark, [(1, 1, sent, sent, 1, 1)] * 21)
    assert views.most_recent_probes(t).count() == 20
    ranked = rankings.most_recent_probes_per_owner(t).orderBy("rank").collect()
    assert [r.probe_attempt_id for r in ranked] == list(range(21, 1, -1))
