"""Approximate statistics within their stated error, exact counts exact."""

import math

from clockwatch.plans import statistics
from clockwatch.sources.tables import read_tables
from tests.conftest import data_dir, duck


def _within_rank(value, ordered, q):
    n = len(ordered)
    lo = min(max(math.ceil((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return ordered[lo - 1] <= value <= ordered[hi - 1]


def test_offset_quantiles_by_address(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    got = {r.address: r for r in statistics.offset_quantiles_by_address(t).collect()}
    con = duck(data_dir("sf0.01"))
    exact = con.execute(
        """SELECT a.address, list(abs(p.utc_offset_us) ORDER BY abs(p.utc_offset_us))
           FROM service_probes p JOIN server_addresses a USING (server_address_id)
           JOIN monitored_servers s ON s.server_id = a.server_id
           WHERE p.time_response_received IS NOT NULL AND p.utc_offset_us IS NOT NULL
           GROUP BY a.address"""
    ).fetchall()
    assert set(got) == {a for a, _ in exact}
    for address, values in exact:
        r = got[address]
        assert r.n == len(values)
        assert _within_rank(r.p50_abs_offset_us, values, 0.5)
        assert _within_rank(r.p95_abs_offset_us, values, 0.95)


def test_round_trip_quantiles_by_site(spark):
    t = read_tables(spark, data_dir("odd"))
    got = {r.probe_site: r for r in statistics.round_trip_quantiles_by_site(t).collect()}
    exact = duck(data_dir("odd")).execute(
        """SELECT s.site_location_id, list(p.round_trip_us ORDER BY p.round_trip_us)
           FROM service_probes p JOIN probe_sites s USING (probe_site_id)
           WHERE p.time_response_received IS NOT NULL AND p.round_trip_us IS NOT NULL
           GROUP BY s.site_location_id"""
    ).fetchall()
    assert set(got) == {s for s, _ in exact}
    for site, values in exact:
        r = got[site]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50_round_trip_us), (0.9, r.p90_round_trip_us), (0.99, r.p99_round_trip_us)):
            assert _within_rank(v, values, q)


def test_distinct_addresses_by_site_day(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    got = {(r.probe_site, r.probe_date): r for r in statistics.distinct_addresses_by_site_day(t).collect()}
    exact = duck(data_dir("sf0.01")).execute(
        """SELECT s.site_location_id, p.probe_date, count(*), count(DISTINCT p.server_address_id)
           FROM service_probes p JOIN probe_sites s USING (probe_site_id)
           GROUP BY 1, 2"""
    ).fetchall()
    assert set(got) == {(s, d) for s, d, _, _ in exact}
    for site, day, n, distinct in exact:
        r = got[(site, day)]
        assert r.n_probes == n
        assert abs(r.approx_addresses - distinct) <= 0.05 * distinct


def test_clock_drift_by_address(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    got = {r.address: r for r in statistics.clock_drift_by_address(t).collect()}
    exact = duck(data_dir("sf0.01")).execute(
        """WITH pts AS (
             SELECT a.address, (epoch_us(p.time_request_sent) - epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00')) / 1e6 AS x,
                    p.utc_offset_us::DOUBLE AS y
             FROM service_probes p JOIN server_addresses a USING (server_address_id)
             JOIN monitored_servers s ON s.server_id = a.server_id
             WHERE p.time_response_received IS NOT NULL AND p.utc_offset_us IS NOT NULL)
           SELECT address, count(*), regr_slope(y, x) * 86400, regr_intercept(y, x)
           FROM pts GROUP BY address HAVING count(DISTINCT x) >= 2"""
    ).fetchall()
    assert set(got) == {a for a, *_ in exact}
    for address, n, drift, start in exact:
        r = got[address]
        assert r.n == n
        assert math.isclose(r.drift_us_per_day, drift, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.offset_at_start_us, start, rel_tol=1e-6, abs_tol=1e-3)


def test_owner_daily_health(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    got = {(r.owner_id, r.probe_date): r for r in statistics.owner_daily_health(t).collect()}
    exact = duck(data_dir("sf0.01")).execute(
        """SELECT s.owner_id, p.probe_date, count(*), count(*) FILTER (WHERE p.time_response_received IS NULL),
                  list(p.round_trip_us ORDER BY p.round_trip_us)
                      FILTER (WHERE p.time_response_received IS NOT NULL AND p.round_trip_us IS NOT NULL)
           FROM service_probes p JOIN server_addresses a USING (server_address_id)
           JOIN monitored_servers s ON s.server_id = a.server_id
           JOIN probe_sites USING (probe_site_id)
           GROUP BY 1, 2"""
    ).fetchall()
    assert set(got) == {(o, d) for o, d, *_ in exact}
    for owner, day, n, unanswered, values in exact:
        r = got[(owner, day)]
        assert (r.n_probes, r.n_unanswered) == (n, unanswered)
        assert math.isclose(r.unanswered_share, unanswered / n)
        if values:
            assert _within_rank(r.p50_round_trip_us, values, 0.5)
        else:
            assert r.p50_round_trip_us is None
