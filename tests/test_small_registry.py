"""Exact results on a small registry built with the loaders.

Two owners, four servers, six addresses, five sites and seven probe reports,
all made up for this test.  Everything is loaded by natural keys.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clockwatch.plans import documents, history, listing, quality, registry, statistics, views
from clockwatch.sources.tables import empty_tables
from tests.conftest import rows_of

ANN, BEN = "a0a0a0a0-1111-4222-8333-444444444444", "b1b1b1b1-1111-4222-8333-444444444444"
NOW, DAY = "2024-03-10T12:00:00Z", 86_400
SITES = ["osl02", "cpt01", "akl03", "lim01", "nbo02"]
NAMES = {ANN: ["tick.test", "tock.test", "idle.test"], BEN: ["beat.test"]}
ADDRESSES = [
    ("tick.test", "203.0.113.9"), ("tick.test", "203.0.113.10"), ("tock.test", "2001:db8:5::1"),
    ("beat.test", "198.51.100.77"), ("beat.test", "2001:db8:9::a"), ("beat.test", "198.51.100.8"),
]
REPORT_SCHEMA = (
    "site_location_id string, address string, time_request_sent string, time_response_received string,"
    " round_trip_time string, estimated_utc_offset string, arrived_at timestamp"
)
REPORTS = [
    ("akl03", "203.0.113.9", "2024-03-10 11:00:00+00", "2024-03-10 11:00:00.25+00", None, "-0.5 seconds", datetime(2024, 3, 10, 11, 1)),
    ("osl02", "203.0.113.9", "2024-03-10 11:00:00+00", "2024-03-10 11:00:01.5+00", "1.25 seconds", "0.002 seconds", datetime(2024, 3, 10, 11, 2)),
    ("osl02", "203.0.113.10", "2024-03-09 06:30:00.5+00", None, None, None, datetime(2024, 3, 10, 11, 3)),
    ("cpt01", "2001:DB8:5::1", "2024-03-09 12:00:00+00", "2024-03-09 12:01:01.5+00", None, "61.5 seconds", datetime(2024, 3, 10, 11, 4)),
    ("lim01", "198.51.100.8", "2024-03-10 09:00:00+00", "2024-03-10 09:00:00.1+00", None, "0.01 seconds", datetime(2024, 3, 10, 11, 5)),
    ("lim01", "198.51.100.8", "2024-03-10 09:00:00+00", "2024-03-10 09:00:00.1+00", None, "0.01 seconds", datetime(2024, 3, 10, 11, 6)),
    ("zzz99", "198.51.100.8", "2024-03-10 09:00:00+00", None, None, None, datetime(2024, 3, 10, 11, 7)),
]


def test_strict_registrations(spark):
    bodies = ['{"a": "{\\"notes\\": \\"x\\"}"}', "{'a': {}}", '{"a": {}} trailing', '{"a": {"notes": "x"}}']
    rows = [(i, ANN, body) for i, body in enumerate(bodies)] + [(4, ANN + "\n", bodies[3])]
    got = registry.parse_registrations(spark.createDataFrame(rows, "request_seq bigint, owner_id string, body string"))
    assert [r.status for r in got.orderBy("request_seq").collect()] == ["rejected"] * 3 + ["ok", "rejected"]
