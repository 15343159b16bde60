"""Column functions against Python's own formatting and parsing."""

from datetime import datetime, timezone

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from clockwatch.functions.ip import ip_key, ip_parts
from clockwatch.functions.timefmt import iso8601, parse_instant, parse_seconds_us, seconds_field
from tests import models


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.ip_addresses(v=4), st.ip_addresses(v=6)), min_size=1, max_size=60))
def test_ip_parts_agree_with_ipaddress(spark, addresses):
    spellings = []
    for a in addresses:
        spellings += [str(a), a.exploded, str(a).upper()]
    df = spark.createDataFrame([(s,) for s in spellings], "t string")
    rows = df.select("t", ip_parts(F.col("t")).alias("p")).collect()
    for r in rows:
        want = models.canonical(r.t)
        assert (r.p.canonical, r.p.family) == (want[0], want[1])
    keys = sorted((r.p.key, models.canonical(r.t)[2]) for r in rows)
    assert [k[1] for k in keys] == sorted(k[1] for k in keys)


def test_address_order_and_rejects(spark):
    df = spark.createDataFrame([(s,) for s in ["10.0.0.10", "::1", "10.0.0.9"]], "t string")
    ordered = [r.t for r in df.orderBy(ip_parts(F.col("t"))["key"]).collect()]
    assert ordered == ["10.0.0.9", "10.0.0.10", "::1"]
    bad = spark.createDataFrame(
        [(s,) for s in ["300.1.1.1", "1::2::3", "10.0.0.0/8", "", ":::", "1:2:3:4:5:6:7:8:9", "01.2.3.4",
                        "::ffff:300.1.2.3", "12345::", "g::1"]],
        "t string",
    )
    assert bad.where(ip_parts(F.col("t")).isNotNull()).count() == 0
    assert bad.where(ip_key(F.col("t")).isNotNull()).count() == 0
    mapped = spark.createDataFrame([("::ffff:1.2.3.4",), (" ::FFFF:1.2.3.4 ",)], "t string")
    assert {r[0] for r in mapped.select(ip_key(F.col("t"))).collect()} == {"6" + "0" * 20 + "ffff01020304"}


def test_iso8601_matches_isoformat(spark):
    values = [
        datetime(2019, 1, 1, 1, 2, 3, tzinfo=timezone.utc),
        datetime(2019, 1, 1, 1, 2, 3, 123456, tzinfo=timezone.utc),
        datetime(2026, 6, 1, 5, 58, 4, 100, tzinfo=timezone.utc),
    ]
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp")
    got = [r[0] for r in df.select(iso8601(F.col("ts"))).collect()]
    assert got == [v.isoformat() for v in values]


def test_parse_instant_and_seconds(spark):
    texts = ["2026-03-04 05:06:07.123456+00", "2026-03-04T05:06:07Z", "2026-03-04 10:36:07.5+05:30",
             "2026-02-30 00:00:00+00", "yesterday", None]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r[0] for r in df.select(parse_instant(F.col("s"))).collect()]
    assert got[0] == datetime(2026, 3, 4, 5, 6, 7, 123456)
    assert got[1] == datetime(2026, 3, 4, 5, 6, 7)
    assert got[2] == datetime(2026, 3, 4, 5, 6, 7, 500000)
    assert got[3:] == [None, None, None]
    durations = ["0.007 seconds", "-0.0042 seconds", "1 second", "junk", "61.5 seconds"]
    df = spark.createDataFrame([(s,) for s in durations], "s string")
    us = [r[0] for r in df.select(parse_seconds_us(F.col("s"))).collect()]
    assert us == [7000, -4200, 1_000_000, None, 61_500_000]
    fields = spark.createDataFrame([(-61_500_000,), (61_500_000,), (None,)], "us bigint")
    assert [r[0] for r in fields.select(seconds_field(F.col("us"))).collect()] == [-1.5, 1.5, None]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.ip_addresses(v=4), st.ip_addresses(v=6)), min_size=1, max_size=40))
def test_local_key_equals_column_key(spark, addresses):
    from clockwatch.functions.ip import address_key_of, stored_address_key

    texts = [str(a) for a in addresses] + [a.exploded.upper() for a in addresses]
    df = spark.createDataFrame([(s,) for s in texts], "t string")
    for r in df.select("t", ip_parts(F.col("t"))["key"].alias("k"), ip_key(F.col("t")).alias("f")).collect():
        assert address_key_of(r.t) == r.k == r.f
    canon = df.select(ip_parts(F.col("t"))["canonical"].alias("c"))
    for r in canon.select("c", ip_parts(F.col("c"))["key"].alias("k"), stored_address_key(F.col("c")).alias("s")).collect():
        assert r.k == r.s
    for bad in ["300.1.1.1", "1::2::3", "10.0.0.0/8", "", "fe80::1%eth0"]:
        assert address_key_of(bad) is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.datetimes(min_value=datetime(1971, 1, 1), max_value=datetime(2100, 1, 1)), min_size=1, max_size=50))
def test_iso8601_agrees_with_isoformat(spark, values):
    aware = [v.replace(tzinfo=timezone.utc) for v in values]
    df = spark.createDataFrame([(v,) for v in aware], "ts timestamp")
    got = [r[0] for r in df.select(iso8601(F.col("ts"))).collect()]
    assert got == [v.isoformat() for v in aware]
