"""Outages: unbroken runs of unanswered probes of one address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clockwatch.model import Tables
from clockwatch.operators.joins import address_dimension, join_dimension


def address_outages(t: Tables) -> DataFrame:
    """One row per longest run of unanswered probes, all sites together.

    A run is told apart by the answered probe that ends it (none for a run
    that still lasts).  That probe is looked for within the hour first, so that
    an address with many probes is spread over many tasks; where the hour has
    none, it is the first answered probe of a later hour.  Parts of a run that
    reach over several hours share their ending probe and meet there.
    """
    probes = join_dimension(
        t.probes.select(
            "probe_attempt_id", "probe_site_id", "server_address_id", "time_request_sent",
            F.col("time_response_received").isNotNull().alias("answered"),
        ),
        t.sites.select("probe_site_id"), "probe_site_id", "left_semi",
    ).select(
        "server_address_id", F.date_trunc("hour", "time_request_sent").alias("hour"), "probe_site_id", "answered",
        F.struct(F.col("time_request_sent").alias("sent"), F.col("probe_attempt_id").alias("id")).alias("probe"),
    )
    hour = ["server_address_id", "hour"]
    answer = F.when(F.col("answered"), F.col("probe"))
    # Latest first, so the last answered probe seen is the next one in time.
    later_in_hour = Window.partitionBy(*hour).orderBy(F.desc("probe")).rowsBetween(Window.unboundedPreceding, 0)
    parts = (
        probes.withColumn("end", F.last(answer, ignorenulls=True).over(later_in_hour))
        .where(~F.col("answered")).groupBy(*hour, "end").agg(
            F.min("probe").alias("first"), F.max("probe").alias("last"),
            F.count(F.lit(1)).alias("n"), F.collect_set("probe_site_id").alias("sites"),
        )
    )
    later_hours = Window.partitionBy("server_address_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = probes.groupBy(*hour).agg(F.min(answer).alias("first_answer")).select(
        *hour, F.last("first_answer", ignorenulls=True).over(later_hours).alias("later_end")
    )
    runs = (
        parts.join(ahead, hour).withColumn("end", F.coalesce("end", "later_end"))
        .groupBy("server_address_id", "end").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_probes"),
            F.size(F.array_distinct(F.flatten(F.collect_list("sites")))).cast("bigint").alias("n_sites"),
        )
    )
    dim = address_dimension(t.servers, t.addresses)
    return join_dimension(runs, dim, "server_address_id", bound=t.addresses).select(
        "owner_id", "dns_name", "server_address_id", "address", F.col("first.id").alias("first_attempt_id"),
        F.col("first.sent").alias("started_at"), F.col("last.sent").alias("last_lost_at"),
        F.col("end.sent").alias("ended_at"), "n_probes", "n_sites",
    )
