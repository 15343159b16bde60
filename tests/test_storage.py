"""Typed table sets, compaction and catalog views."""

import os

import pytest
from pyspark.sql import functions as F

from clockwatch import jobs
from clockwatch.model import PROBE_COLUMNS, STORED_TABLES
from clockwatch.plans import storage, views
from clockwatch.sources.tables import read_tables
from tests.conftest import data_dir, multiset, rows_of


def test_load_probe_store_round_trip(spark, out_dir):
    target = os.path.join(out_dir, "set")
    counts, violations = storage.load_probe_store(spark, data_dir("odd"), target)
    source = read_tables(spark, data_dir("odd"))
    written = read_tables(spark, target)
    for r in counts.collect():
        assert r.n_rows_read == r.n_rows_written == source.by_name()[r.table_name].count()
    for name in STORED_TABLES:
        cols = source.by_name()[name].columns
        assert multiset(rows_of(written.by_name()[name].select(*cols))) == multiset(
            rows_of(source.by_name()[name].select(*cols))
        )
    assert written.probes.where(F.col("probe_date") != F.to_date("time_request_sent")).count() == 0
    assert violations.count() > 0  # the store holds orphan probes


def test_load_probe_store_rejects_a_bad_schema(spark, out_dir):
    bad = os.path.join(out_dir, "bad")
    t = read_tables(spark, data_dir("sf0.001"))
    for name, df in t.by_name().items():
        if name == "probe_sites":
            df = df.withColumn("probe_site_id", F.col("probe_site_id").cast("string"))
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(ValueError, match="probe_sites.*probe_site_id"):
        storage.load_probe_store(spark, bad, os.path.join(out_dir, "never"))


def test_compact_keeps_every_row(spark, out_dir):
    probes = read_tables(spark, data_dir("odd")).probes
    compacted = storage.compact_probe_store(probes, out_dir)
    assert multiset(rows_of(compacted)) == multiset(rows_of(probes.select(*PROBE_COLUMNS)))
    assert any(d.startswith("probe_date=") for d in os.listdir(os.path.join(out_dir, "service_probes.parquet")))


def test_register_views_match_queries(spark):
    counts = {r.view_name: r.n_rows for r in jobs.run_register_views(spark, data_dir("sf0.01")).collect()}
    t = read_tables(spark, data_dir("sf0.01"))
    assert counts["service_probes"] == t.probes.count()
    assert counts["unanswered_probes"] == views.unanswered_probes(t).count()
    assert counts["most_recent_probes"] == 20
    owner = t.servers.where("server_id = 1").first().owner_id
    now = "2026-06-01T00:00:00Z"
    direct = views.probe_history(t, owner, "10.91.209.233", now)
    assert counts["probe_history"] == direct.count()
    from clockwatch.functions.timefmt import utc_instant

    via_sql = storage.probe_history_sql(spark, owner.upper(), "10.91.209.233", utc_instant(now), 8640000)
    assert rows_of(via_sql) == rows_of(direct)
    spelled = storage.probe_history_sql(spark, owner, " 010.91.209.233 ".replace("010", "10"), utc_instant(now), 8640000)
    assert rows_of(spelled) == rows_of(direct)
    from clockwatch.functions.ip import address_key_of

    keys = t.addresses.selectExpr("address", "clockwatch_address_key(upper(address)) AS k").collect()
    assert all(address_key_of(r.address) == r.k for r in keys)
    assert spark.sql("SELECT count(*) FROM sorted_utc_offsets").first()[0] == views.sorted_utc_offsets(t).count()


def test_refuses_to_write_over_its_input(spark):
    with pytest.raises(ValueError):
        storage.load_probe_store(spark, data_dir("sf0.001"), data_dir("sf0.001"))
