"""Keeping the probe store small and clean: repeated deliveries and old probes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockwatch.functions.timefmt import utc_instant
from clockwatch.operators.joins import join_dimension

KEEP_DAYS = 30


def repeated_deliveries(probes: DataFrame, probe_keys: DataFrame) -> DataFrame:
    """Stored probes that deliver a measurement again, with the one that stays.

    Probes with the same key from the prober are one measurement, and the
    lowest attempt id stays.  Probes without a key are never repeats.  Only keys
    that occur twice are looked up in the store.
    """
    keyed = probe_keys.where("probe_key IS NOT NULL").select("probe_attempt_id", "probe_key")
    repeated = keyed.groupBy("probe_key").agg(
        F.min("probe_attempt_id").alias("low"), F.max("probe_attempt_id").alias("high")
    ).where("low < high").select("probe_key")
    candidates = join_dimension(keyed, repeated, "probe_key", "left_semi").distinct()
    stored = join_dimension(probes.select("probe_attempt_id"), candidates, "probe_attempt_id")
    kept = stored.groupBy("probe_key").agg(F.min("probe_attempt_id").alias("kept_attempt_id"))
    return stored.join(kept, "probe_key").where("probe_attempt_id > kept_attempt_id").select(
        "probe_attempt_id", "probe_key", "kept_attempt_id"
    ).distinct()


def without_probes(probes: DataFrame, removed: DataFrame) -> DataFrame:
    """The probes whose attempt id isn't in ``removed``."""
    return join_dimension(probes, removed.select("probe_attempt_id"), "probe_attempt_id", "left_anti")


def split_by_age(probes: DataFrame, now: datetime | str, keep_days: int = KEEP_DAYS) -> tuple[DataFrame, DataFrame]:
    """Probes sent before the retention period, and the others; whole UTC days, so folders are pruned."""
    first_kept = (utc_instant(now) - timedelta(days=keep_days)).date()
    return probes.where(F.col("probe_date") < first_kept), probes.where(F.col("probe_date") >= first_kept)


def daily_summaries(probes: DataFrame) -> DataFrame:
    """Counts, sums and extremes per address, site and day, which can be added up over longer periods.

    Offsets and round trips are those of answered probes.
    """
    answered = F.col("time_response_received").isNotNull()
    columns = [
        F.count(F.lit(1)).alias("n_probes"), F.sum((~answered).cast("bigint")).alias("n_unanswered"),
    ]
    for column, one, many in (
        ("utc_offset_us", "offset_us", "offsets"), ("round_trip_us", "round_trip_us", "round_trips"),
    ):
        value = F.when(answered, F.col(column))
        columns += [
            F.count(value).alias(f"n_{many}"), F.sum(value).alias(f"sum_{one}"),
            F.min(value).alias(f"min_{one}"), F.max(value).alias(f"max_{one}"),
        ]
    return probes.groupBy("server_address_id", "probe_site_id", "probe_date").agg(*columns)
