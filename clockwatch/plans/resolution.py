"""Following servers through DNS changes and new registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockwatch.functions.ip import ip_parts, stored_address_key
from clockwatch.model import Tables
from clockwatch.operators.joins import join_dimension
from clockwatch.operators.keys import assign_ids, high_water_mark


def refresh_server_addresses(t: Tables, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring stored addresses in line with new DNS answers; give the decisions and the new address table.

    Servers without an answer keep their addresses.  For the others each stored
    or answered address is ``kept``, ``removed``, ``added``, or a ``conflict`` when it is
    also answered for another server or held by one without an answer.  An
    address that one server loses and another gains moves, under a new id.
    """
    part = ip_parts(F.col("address"))
    answers = (
        join_dimension(records.select("dns_name", "address"), t.servers.select("dns_name", "server_id"), "dns_name")
        .select("server_id", "dns_name", part["key"].alias("key"), part["canonical"].alias("answer"))
        .where("key IS NOT NULL").distinct().checkpoint(eager=True)
    )
    resolved = answers.select("server_id").distinct()
    stored = t.addresses.withColumn("key", stored_address_key(F.col("address")))
    own = join_dimension(stored, answers.select("server_id", "dns_name").distinct(), "server_id")
    fixed = join_dimension(stored, resolved, "server_id", "left_anti").select("key")
    contested = (
        answers.groupBy("key").agg(F.count_distinct("server_id").alias("n")).where("n > 1").select("key")
        .unionByName(join_dimension(fixed, answers.select("key").distinct(), "key", "left_semi"))
        .distinct().withColumn("contested", F.lit(True))
    )
    decided = (
        own.join(answers.withColumnRenamed("dns_name", "answered_name"), ["server_id", "key"], "full")
        .join(contested, "key", "left")
        .select(
            "server_id", F.coalesce("dns_name", "answered_name").alias("dns_name"),
            F.coalesce("address", "answer").alias("address"), "key", "server_address_id",
            F.when(F.col("answer").isNull(), "removed").when(F.col("address").isNotNull(), "kept")
            .when(F.col("contested"), "conflict").otherwise("added").alias("status"),
        ).checkpoint(eager=True)
    )
    added = assign_ids(
        decided.where("status = 'added'").drop("server_address_id"), "server_address_id", ["server_id", "key"],
        high_water_mark(t.addresses, "server_address_id"),
    )
    columns = ["server_id", "dns_name", "address", "status", "server_address_id"]
    decisions = decided.where("status <> 'added'").select(*columns).unionByName(added.select(*columns))
    removed = decided.where("status = 'removed'").select("server_address_id")
    kept = join_dimension(t.addresses, removed, "server_address_id", "left_anti")
    return decisions, kept.unionByName(added.select(*t.addresses.columns))


def stale_addresses_after_reregistration(t: Tables, deleted: DataFrame) -> DataFrame:
    """Deleted addresses that old probes still name although the server is registered again.

    Probes are counted per old id first, so the probe table meets only ids.
    """
    gone = join_dimension(deleted, t.addresses.select("server_address_id"), "server_address_id", "left_anti")
    successors = gone.join(
        t.servers.select("dns_name", F.col("server_id").alias("new_server_id")), "dns_name"
    ).where("new_server_id <> server_id").withColumn("key", stored_address_key(F.col("address")))
    now_held = t.addresses.select(
        F.col("server_id").alias("new_server_id"), stored_address_key(F.col("address")).alias("key"), "server_address_id"
    ).groupBy("new_server_id", "key").agg(F.min("server_address_id").alias("new_address_id"))
    probed = join_dimension(
        t.probes.select("server_address_id", "time_request_sent"),
        successors.select("server_address_id").distinct(), "server_address_id", "left_semi", bound=deleted,
    ).groupBy("server_address_id").agg(
        F.count(F.lit(1)).alias("n_probes"), F.max("time_request_sent").alias("last_request_sent")
    )
    return successors.join(probed, "server_address_id").join(now_held, ["new_server_id", "key"], "left").select(
        F.col("server_address_id").alias("old_address_id"), F.col("server_id").alias("old_server_id"), "dns_name",
        "address", "new_server_id", "new_address_id", "n_probes", "last_request_sent",
    )
