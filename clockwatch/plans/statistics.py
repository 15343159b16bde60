"""Fleet statistics: quantiles, coverage, drift and unanswered rates.

Every statistic is a mergeable aggregate (counts, quantile sketches,
HyperLogLog, regression moments), so probes are reduced per task before
the shuffle and the dimensions are joined to the small aggregated result.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockwatch.model import Tables
from clockwatch.operators.joins import address_dimension, join_dimension

# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# log2 of the sketch's registers for distinct counts: about 1% error on large
# groups, next to none on groups of a few hundred.
DISTINCT_SKETCH_BITS = 14
DRIFT_EPOCH = datetime(2026, 3, 1, tzinfo=timezone.utc)
SECONDS_PER_DAY = 86_400


def _answered(probes: DataFrame) -> DataFrame:
    return probes.where(F.col("time_response_received").isNotNull())


def _with_address(t: Tables, per_address: DataFrame) -> DataFrame:
    dim = address_dimension(t.servers, t.addresses).select(
        "server_address_id", "owner_id", "dns_name", "address"
    )
    return join_dimension(per_address, dim, "server_address_id", bound=t.addresses)


def offset_quantiles_by_address(t: Tables) -> DataFrame:
    """Per address: answered probes with an offset, median and p95 of |offset|."""
    probes = _answered(t.probes).where(F.col("utc_offset_us").isNotNull())
    per_address = probes.groupBy("server_address_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(
            F.abs("utc_offset_us"), [0.5, 0.95], QUANTILE_ACCURACY
        ).alias("q"),
    )
    return _with_address(t, per_address).select(
        "owner_id",
        "dns_name",
        "address",
        "n",
        F.col("q")[0].cast("double").alias("p50_abs_offset_us"),
        F.col("q")[1].cast("double").alias("p95_abs_offset_us"),
    )


def round_trip_quantiles_by_site(t: Tables) -> DataFrame:
    """Per existing site: answered probes with a round trip, p50, p90 and p99."""
    probes = _answered(t.probes).where(F.col("round_trip_us").isNotNull())
    per_site = probes.groupBy("probe_site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("round_trip_us", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return join_dimension(per_site, t.sites, "probe_site_id").select(
        F.col("site_location_id").alias("probe_site"),
        "n",
        F.col("q")[0].cast("double").alias("p50_round_trip_us"),
        F.col("q")[1].cast("double").alias("p90_round_trip_us"),
        F.col("q")[2].cast("double").alias("p99_round_trip_us"),
    )


def distinct_addresses_by_site_day(t: Tables) -> DataFrame:
    """Per existing site and UTC day: probes and estimated distinct addresses.

    Every (site, day) has one sketch, merged from the tasks that saw it.
    """
    counted = t.probes.groupBy("probe_site_id", "probe_date").agg(
        F.count(F.lit(1)).alias("n_probes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("server_address_id", DISTINCT_SKETCH_BITS))
        .cast("double").alias("approx_addresses"),
    )
    return join_dimension(counted, t.sites, "probe_site_id").select(
        F.col("site_location_id").alias("probe_site"), "probe_date", "n_probes", "approx_addresses"
    )


def unanswered_summary_by_site_day(t: Tables) -> DataFrame:
    """Per existing site and UTC day: probes sent and probes unanswered."""
    per_day = t.probes.groupBy("probe_site_id", "probe_date").agg(
        F.count(F.lit(1)).alias("n_probes"),
        F.count(F.when(F.col("time_response_received").isNull(), True)).alias("n_unanswered"),
    )
    return join_dimension(per_day, t.sites, "probe_site_id").select(
        F.col("site_location_id").alias("probe_site"), "probe_date", "n_probes", "n_unanswered"
    )


def clock_drift_by_address(t: Tables, epoch: datetime = DRIFT_EPOCH) -> DataFrame:
    """Least-squares drift of each address's offset over time.

    x = seconds since ``epoch``, y = offset in microseconds, over answered
    probes with an offset; addresses need two distinct x values.
    ``drift_us_per_day`` is the slope times 86400 and ``offset_at_start_us``
    the intercept at ``epoch``.
    """
    x = (
        F.unix_micros("time_request_sent") - F.lit(int(epoch.timestamp() * 1_000_000))
    ) / F.lit(1_000_000.0)
    probes = _answered(t.probes).where(F.col("utc_offset_us").isNotNull())
    fits = (
        probes.select("server_address_id", x.alias("x"), F.col("utc_offset_us").cast("double").alias("y"))
        .groupBy("server_address_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("x").alias("x_min"),
            F.max("x").alias("x_max"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
        )
        .where(F.col("x_min") < F.col("x_max"))
    )
    return _with_address(t, fits).select(
        "owner_id",
        "dns_name",
        "address",
        "n",
        (F.col("slope") * SECONDS_PER_DAY).alias("drift_us_per_day"),
        F.col("intercept").alias("offset_at_start_us"),
    )


def owner_daily_health(t: Tables) -> DataFrame:
    """Per owner and UTC day: probes, unanswered probes and share, median round trip.

    Probes are joined to address, server and site (orphans dropped).  The
    median is the approximate 0.5 quantile of the stored round trip over
    answered probes (null when none).  Counts and the quantile sketch are
    reduced per task before the shuffle, so a large owner costs one partial
    row per task and day.
    """
    from clockwatch.operators.joins import probe_facts

    facts = probe_facts(
        t.probes,
        t.servers,
        t.addresses,
        t.sites,
        ["probe_site_id", "server_address_id", "probe_date", "time_response_received", "round_trip_us"],
    )
    answered = F.col("time_response_received").isNotNull()
    daily = facts.groupBy("owner_id", "probe_date").agg(
        F.count(F.lit(1)).alias("n_probes"),
        F.count(F.when(~answered, True)).alias("n_unanswered"),
        F.percentile_approx(F.when(answered, F.col("round_trip_us")), 0.5, QUANTILE_ACCURACY).alias("p50"),
    )
    return daily.select(
        "owner_id",
        "probe_date",
        "n_probes",
        "n_unanswered",
        (F.col("n_unanswered") / F.col("n_probes")).alias("unanswered_share"),
        F.col("p50").cast("double").alias("p50_round_trip_us"),
    )


def site_clock_disagreement(t: Tables) -> DataFrame:
    """Per address and hour measured by several sites, how far apart their median offsets are.

    A bad server clock shifts all sites alike; a bad path or site clock stands
    out.  The exact median counts equal values per task before the shuffle, and
    its groups are one site's probes of one address in one hour.  Ties between
    sites go to the first code.
    """
    hour = F.date_trunc("hour", "time_request_sent").alias("hour")
    measured = join_dimension(
        _answered(t.probes).where("utc_offset_us IS NOT NULL").select(
            "server_address_id", "probe_site_id", hour, "utc_offset_us"
        ),
        t.sites, "probe_site_id",
    )
    by_site = measured.groupBy("server_address_id", "hour", F.col("site_location_id").alias("site")).agg(
        F.median("utc_offset_us").alias("offset"), F.count(F.lit(1)).alias("n")
    )
    by_hour = by_site.groupBy("server_address_id", "hour").agg(
        F.count(F.lit(1)).alias("n_sites"), F.sum("n").alias("n_probes"),
        F.min(F.struct("offset", "site")).alias("low"),
        F.min(F.struct((-F.col("offset")).alias("negated"), "site", "offset")).alias("high"),
    ).where("n_sites > 1")
    return join_dimension(
        by_hour, t.addresses.select("server_address_id", "address"), "server_address_id"
    ).select(
        "server_address_id", "address", "hour", "n_sites", "n_probes",
        F.col("low.site").alias("lowest_site"), F.col("low.offset").alias("lowest_offset_us"),
        F.col("high.site").alias("highest_site"), F.col("high.offset").alias("highest_offset_us"),
        (F.col("high.offset") - F.col("low.offset")).alias("spread_us"),
    )
