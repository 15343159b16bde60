"""Streaming jobs end equal to their batch queries and resume without change."""

import os

from pyspark.sql import functions as F

from clockwatch import jobs
from clockwatch.plans import views
from clockwatch.sources.tables import read_tables
from clockwatch.streaming import probes as streams
from tests.conftest import data_dir, multiset, rows_of

COLUMNS = ["probe_site_id", "server_address_id", "time_request_sent", "time_response_received",
           "round_trip_us", "utc_offset_us", "probe_date"]


def _arrive(df, column, folder, parts=3):
    """Write ``df`` as ``parts`` files in ``column`` order, one after another."""
    ordered = sorted(r[0] for r in df.select(column).distinct().collect())
    cuts = [ordered[len(ordered) * i // parts] for i in range(1, parts)]
    edges = [None, *cuts, None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col(column) >= lo
        if hi is not None:
            cond &= F.col(column) < hi
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_probe_streams_equal_batch_and_resume(spark, out_dir):
    t = read_tables(spark, data_dir("odd"))
    source = _arrive(t.probes, "probe_attempt_id", os.path.join(out_dir, "in"))
    latest = os.path.join(out_dir, "latest")
    first = rows_of(jobs.stream_latest_probe_time(spark, source, latest))
    again = rows_of(jobs.stream_latest_probe_time(spark, source, latest))
    assert multiset(first) == multiset(again) == multiset(rows_of(views.latest_probe_time(t)))

    unanswered = os.path.join(out_dir, "unanswered")
    jobs.stream_unanswered_probes(spark, data_dir("odd"), source, unanswered)
    again = rows_of(jobs.stream_unanswered_probes(spark, data_dir("odd"), source, unanswered))
    assert multiset(again) == multiset(rows_of(views.unanswered_probes(t)))

    recent = os.path.join(out_dir, "recent")
    got = rows_of(jobs.stream_most_recent_probes(spark, data_dir("odd"), source, recent))
    assert got == rows_of(views.most_recent_probes(t))


def test_first_file_of_orphans_and_a_table_that_does_not_grow(spark, out_dir):
    t = read_tables(spark, data_dir("sf0.001"))
    orphans = t.probes.limit(5).withColumn("server_address_id", F.lit(-1).cast("bigint"))
    source, out = os.path.join(out_dir, "in"), os.path.join(out_dir, "recent")
    orphans.coalesce(1).write.mode("append").parquet(source)
    assert rows_of(jobs.stream_most_recent_probes(spark, data_dir("sf0.001"), source, out)) == []
    # Each run resumes from the checkpoint, with one more file that has arrived.
    for part in range(3):
        t.probes.where(F.col("probe_attempt_id") % 3 == part).coalesce(1).write.mode("append").parquet(source)
        got = rows_of(jobs.stream_most_recent_probes(spark, data_dir("sf0.001"), source, out))
    assert got == rows_of(views.most_recent_probes(t))
    assert spark.read.parquet(f"{out}/result").select("version").distinct().count() == 2


def test_newest_probes_with_a_registry_too_large_to_broadcast(spark, out_dir, monkeypatch):
    monkeypatch.setattr(streams, "RESENT_ROWS", 0)
    source = os.path.join(out_dir, "in")
    t = read_tables(spark, data_dir("sf0.001"))
    t.probes.repartition(3).write.parquet(source)
    got = jobs.stream_most_recent_probes(spark, data_dir("sf0.001"), source, os.path.join(out_dir, "recent"))
    assert rows_of(got) == rows_of(views.most_recent_probes(t))


def test_only_small_registries_are_broadcast_in_each_batch(spark, out_dir, monkeypatch):
    t = read_tables(spark, data_dir("sf0.001"))
    source = os.path.join(out_dir, "in")
    t.probes.write.parquet(source)
    found = []
    for rows in (streams.RESENT_ROWS, 0):
        monkeypatch.setattr(streams, "RESENT_ROWS", rows)
        plan = streams.unanswered_probes_stream(streams.read_probe_stream(spark, source), t)
        found.append("broadcast" in plan._jdf.queryExecution().analyzed().toString())
    assert found == [True, False]


def test_small_files_share_a_batch(spark, out_dir):
    source, out = os.path.join(out_dir, "in"), os.path.join(out_dir, "latest")
    read_tables(spark, data_dir("sf0.001")).probes.repartition(6).write.parquet(source)
    jobs.stream_latest_probe_time(spark, source, out)
    assert [name for name in os.listdir(f"{out}/_checkpoint/commits") if name.isdigit()] == ["0"]


def test_large_registries_are_not_broadcast_for_being_small_on_disk(spark, monkeypatch):
    monkeypatch.setattr(streams, "RESENT_ROWS", 0)
    t = read_tables(spark, data_dir("sf0.001"))
    joined = streams.unanswered_probes_stream(t.probes, t)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert multiset(rows_of(joined)) == multiset(rows_of(views.unanswered_probes(t)))
