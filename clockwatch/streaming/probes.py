"""Structured Streaming jobs over arriving probe rows and probe reports.

* latest send time per site: a streaming ``max`` aggregation (no watermark,
  so late rows always count), its complete result written per micro-batch;
* unanswered probes: a stream-static join to the registry dimensions,
  appended through the exactly-once file sink;
* the newest probes: a top-n table that each micro-batch replaces by the top-n
  of itself and its own rows;
* report ingest: each micro-batch is parsed like the batch job and written
  under its batch id, so a replayed batch overwrites its own output and
  attempt ids continue above everything committed before it.

Every job keeps its progress in a checkpoint location and resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clockwatch.model import PROBE_COLUMNS, PROBE_REPORTS_SCHEMA, PROBES_SCHEMA, Tables
from clockwatch.operators.joins import address_dimension, has_at_most
from clockwatch.operators.predicates import is_unanswered
from clockwatch.plans import ingest
from clockwatch.plans.views import RECENT_PROBES, recent_probe_columns
from clockwatch.sources.tables import path_exists
from clockwatch.session import configure_session

# Files that have arrived are taken together up to this size, as each micro-batch has fixed costs.
BATCH_SIZE = 1 << 30
# A broadcast table goes through the driver again in every micro-batch, so only small ones are.
RESENT_ROWS = 20_000


def _read_stream(spark: SparkSession, path: str, schema: StructType, batch_size: int) -> DataFrame:
    configure_session(spark)
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_size).parquet(path)


def read_probe_stream(spark: SparkSession, path: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Probe rows arriving as Parquet files under ``path``."""
    return _read_stream(spark, path, PROBES_SCHEMA, batch_size)


def read_report_stream(spark: SparkSession, path: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Raw probe reports arriving as Parquet files, read with the all-text schema."""
    return _read_stream(spark, path, PROBE_REPORTS_SCHEMA, batch_size)


def _static_side(dim: DataFrame, bound: DataFrame) -> DataFrame:
    """``dim`` broadcast if ``bound`` has few rows, else kept from being broadcast by its size on disk."""
    return dim.hint("broadcast" if has_at_most(bound, RESENT_ROWS) else "merge")


def _joined(stream: DataFrame, t: Tables) -> DataFrame:
    addresses = address_dimension(_static_side(t.servers, t.servers), t.addresses)
    facts = stream.join(_static_side(addresses, t.addresses), "server_address_id")
    return facts.join(_static_side(t.sites, t.sites), "probe_site_id")


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------ latest send time


LATEST_SCHEMA = "probe_site_id int, latest_request_sent timestamp"


def latest_probe_time_stream(probes: DataFrame) -> DataFrame:
    """Running latest send time per site id."""
    return probes.groupBy("probe_site_id").agg(F.max("time_request_sent").alias("latest_request_sent"))


def start_latest_probe_time(
    probes: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write the complete per-site result after every micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = latest_probe_time_stream(probes).writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


# ------------------------------------------------------------ unanswered probes


UNANSWERED_SCHEMA = (
    "server_owner string, probe_site string, dns_name string, address string, time_request_sent timestamp"
)


def unanswered_probes_stream(probes: DataFrame, t: Tables) -> DataFrame:
    """Unanswered probes joined to owner, site, name and address (unordered)."""
    return _joined(probes.where(is_unanswered()), t).select(
        F.col("owner_id").alias("server_owner"),
        F.col("site_location_id").alias("probe_site"),
        "dns_name",
        "address",
        "time_request_sent",
    )


def start_unanswered_probes(
    probes: DataFrame, t: Tables, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each micro-batch's rows through the exactly-once file sink."""
    writer = (
        unanswered_probes_stream(probes, t)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
    )
    return _start(writer, checkpoint, available_now)


# ------------------------------------------------------------ newest probes


TOP_SCHEMA = (
    "probe_attempt_id bigint, time_request_sent timestamp, probe_site_id int, site_location_id string,"
    " dns_name string, address string, utc_offset_us bigint, round_trip_us bigint, version bigint, slot int"
)


def _stored_top(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the stored table; no rows before the first one."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], TOP_SCHEMA)
    stored = spark.read.schema(TOP_SCHEMA).parquet(path)
    latest = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version").eqNullSafe(F.lit(latest)))


def start_most_recent_probes(
    probes: DataFrame,
    t: Tables,
    out_path: str,
    checkpoint: str,
    n: int = RECENT_PROBES,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a table of the ``n`` newest joined probes current after every micro-batch.

    Versions take turns in two slots: a batch writes over the version before the
    last one, so a stop in the middle leaves a whole table, and no more than
    two are kept.  Rows are told apart by attempt id, so replaying a batch
    changes nothing.
    """
    order = [F.desc("time_request_sent"), F.desc("probe_attempt_id")]
    columns = ["probe_attempt_id", "time_request_sent", "probe_site_id", "site_location_id",
               "dns_name", "address", "utc_offset_us", "round_trip_us"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = batch.select(*columns).orderBy(*order).limit(n)
        # At most n rows; held locally so the table is not read while it is written.
        kept = _stored_top(spark, out_path).where(F.col("version") <= batch_id).select(*columns).collect()
        candidates = candidates.unionByName(spark.createDataFrame(kept, candidates.schema))
        top = candidates.dropDuplicates(["probe_attempt_id"]).orderBy(*order).limit(n)
        (
            top.withColumns({"version": F.lit(batch_id).cast("bigint"), "slot": F.lit(batch_id % 2)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(out_path)
        )

    writer = _joined(probes, t).writeStream.foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def current_most_recent_probes(spark: SparkSession, out_path: str) -> DataFrame:
    """The stored table in display columns and order."""
    return recent_probe_columns(_stored_top(spark, out_path).orderBy(F.desc("time_request_sent"), F.desc("probe_attempt_id")))


# ------------------------------------------------------------ report ingest


def start_report_ingest(
    reports: DataFrame,
    t: Tables,
    store_root: str,
    checkpoint: str,
    default_site: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest report micro-batches into ``store_root``.

    Accepted probes go to ``service_probes`` and rejects to the quarantine,
    both partitioned by ``ingest_batch`` (and probes by ``probe_date``), with
    dynamic partition overwrite, so a replayed batch replaces its own
    output.  After its rows are written a batch records its id high-water
    mark under ``_ingest_commits``; the next batch starts above the largest
    mark recorded by earlier batches (or the stored maximum), so ids are
    unique across batches and restarts without rescanning ingested probes.
    """
    root = store_root.rstrip("/")
    probes_path = f"{root}/service_probes.parquet"
    quarantine_path = f"{root}/{ingest.QUARANTINE}.parquet"
    commits_path = f"{root}/_ingest_commits"
    stored_max = t.probes.agg(F.max("probe_attempt_id")).first()[0] or 0

    def overwrite_batch(df: DataFrame, path: str, parts: list[str], batch_id: int) -> None:
        (
            df.withColumn("ingest_batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(path)
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        after = stored_max
        if path_exists(spark, commits_path):
            marks = spark.read.schema("high_water_mark bigint, ingest_batch int").parquet(commits_path)
            earlier = marks.where(F.col("ingest_batch") < batch_id)
            after = max(after, earlier.agg(F.max("high_water_mark")).first()[0] or 0)
        accepted, rejected, hwm = ingest.ingest_probe_reports(
            t, batch, default_site, after=after, broadcast_rows=RESENT_ROWS
        )
        overwrite_batch(accepted, probes_path, ["ingest_batch", "probe_date"], batch_id)
        overwrite_batch(rejected, quarantine_path, ["ingest_batch"], batch_id)
        mark = spark.createDataFrame([(int(hwm),)], "high_water_mark bigint")
        overwrite_batch(mark, commits_path, ["ingest_batch"], batch_id)

    writer = reports.writeStream.foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def ingested_probes(spark: SparkSession, store_root: str) -> DataFrame:
    """Probes written by the streaming ingest, in the store's columns."""
    path = f"{store_root.rstrip('/')}/service_probes.parquet"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PROBES_SCHEMA)
    return spark.read.schema(PROBES_SCHEMA).parquet(path).select(*PROBE_COLUMNS)
