"""Integrity of the stored tables and reconciliation with expected servers.

Parquet enforces no keys, so the registry's rules are checked as queries:
primary and unique keys by grouping, foreign keys by anti-joins, not-null
by counting.  Orphan probes (the store is append-only and nothing cascades
into it) can be purged into a new store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockwatch.functions.ip import ip_key, ip_parts
from clockwatch.model import ADDRESSES, METADATA_COLUMNS, PROBES, SERVERS, SITES, Tables
from clockwatch.operators.joins import join_dimension

def _repeated(
    df: DataFrame, table: str, rule: str, value: Column, same: Column | None = None
) -> DataFrame:
    """Values occurring more than once (nulls excluded).

    ``same`` groups values that are equal though spelled differently; the
    reported key is then the smallest spelling.
    """
    same = value if same is None else same
    return (
        df.select(value.alias("v"), same.alias("g"))
        .where(F.col("v").isNotNull())
        .groupBy("g")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("v").alias("v"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.col("v").cast("string").alias("key"),
            "n_rows",
        )
    )


def _missing_parent(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str, weight: str | None = None
) -> DataFrame:
    """Referenced values without a parent row, with the number of referencing rows.

    ``weight`` names the column that tells how many rows a row of ``child`` stands for.
    """
    refs = (
        child.select(F.col(column).alias("v"), (F.col(weight) if weight else F.lit(1)).alias("n"))
        .where(F.col("v").isNotNull())
        .groupBy("v")
        .agg(F.sum("n").alias("n_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("v")).where(F.col("v").isNotNull()).distinct()
    return join_dimension(refs, parents, "v", "left_anti", bound=parent).select(
        F.lit(table).alias("table_name"),
        F.lit(f"foreign_key:{column}").alias("rule"),
        F.col("v").cast("string").alias("key"),
        "n_rows",
    )


def _is_null(*columns: str) -> dict[str, Column]:
    return {c: F.col(c).isNull().cast("bigint") for c in columns}


def _nulls(df: DataFrame, table: str, nulls: dict[str, Column]) -> DataFrame:
    """One row per column holding nulls, all counted in one pass from the nulls each row stands for."""
    counts = df.agg(*[F.sum(n).alias(c) for c, n in nulls.items()])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("n")) for c in nulls])
        ).alias("x")
    )
    return stacked.where(F.col("x.n") > 0).select(
        F.lit(table).alias("table_name"),
        F.concat(F.lit("not_null:"), F.col("x.c")).alias("rule"),
        F.lit(None).cast("string").alias("key"),
        F.col("x.n").cast("bigint").alias("n_rows"),
    )


def check_constraints(t: Tables) -> DataFrame:
    """Every violation of the keys, foreign keys and not-null rules.

    The probes are read twice: for repeated ids, and for a table of row counts
    by address and site that serves all their other rules.
    """
    by_parents = (
        t.probes.groupBy("server_address_id", "probe_site_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(n).alias(c) for c, n in _is_null("probe_attempt_id", "time_request_sent").items()],
        )
        .checkpoint(eager=True)
    )
    parts = [
        _repeated(t.servers, SERVERS, "primary_key:server_id", F.col("server_id")),
        _repeated(t.addresses, ADDRESSES, "primary_key:server_address_id", F.col("server_address_id")),
        _repeated(t.sites, SITES, "primary_key:probe_site_id", F.col("probe_site_id")),
        _repeated(t.probes, PROBES, "primary_key:probe_attempt_id", F.col("probe_attempt_id")),
        _repeated(t.servers, SERVERS, "unique:dns_name", F.col("dns_name")),
        _repeated(
            t.addresses,
            ADDRESSES,
            "unique:address",
            F.col("address"),
            F.coalesce(ip_key(F.col("address")), F.col("address")),
        ),
        _repeated(t.sites, SITES, "unique:site_location_id", F.col("site_location_id")),
        _missing_parent(t.addresses, ADDRESSES, "server_id", t.servers, "server_id"),
        _missing_parent(by_parents, PROBES, "server_address_id", t.addresses, "server_address_id", "n"),
        _missing_parent(by_parents, PROBES, "probe_site_id", t.sites, "probe_site_id", "n"),
        _nulls(t.servers, SERVERS, _is_null("server_id", "owner_id", "dns_name")),
        _nulls(t.addresses, ADDRESSES, _is_null("server_address_id", "server_id", "address")),
        _nulls(t.sites, SITES, _is_null("probe_site_id", "site_location_id")),
        _nulls(
            by_parents,
            PROBES,
            {
                "probe_attempt_id": F.col("probe_attempt_id"),
                "time_request_sent": F.col("time_request_sent"),
                **{c: n * F.col("n") for c, n in _is_null("probe_site_id", "server_address_id").items()},
            },
        ),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def orphan_probes(t: Tables) -> DataFrame:
    """Probes whose address or site no longer exists, with the reason."""
    tagged = join_dimension(
        t.probes.select("probe_attempt_id", "server_address_id", "probe_site_id"),
        t.addresses.select("server_address_id", F.lit(True).alias("has_address")).distinct(),
        "server_address_id",
        "left",
    )
    tagged = join_dimension(
        tagged, t.sites.select("probe_site_id", F.lit(True).alias("has_site")).distinct(),
        "probe_site_id", "left",
    )
    no_address = F.col("has_address").isNull()
    no_site = F.col("has_site").isNull()
    return tagged.where(no_address | no_site).select(
        "probe_attempt_id",
        F.when(no_address & no_site, F.lit("both"))
        .when(no_address, F.lit("address"))
        .otherwise(F.lit("site"))
        .alias("reason"),
    )


def purge_orphan_probes(t: Tables) -> tuple[DataFrame, DataFrame]:
    """``(orphans, kept)``: orphan probes with reasons, and every other probe unchanged."""
    kept = join_dimension(
        t.probes, t.addresses.select("server_address_id").distinct(), "server_address_id", "left_semi"
    )
    kept = join_dimension(kept, t.sites.select("probe_site_id").distinct(), "probe_site_id", "left_semi")
    return orphan_probes(t), kept


def _address_text(entries: Column) -> Column:
    """Addresses joined by ',': valid ones in address order, then invalid texts."""
    valid = F.transform(
        F.array_sort(F.filter(entries, lambda e: e["k"].isNotNull())), lambda e: e["canonical"]
    )
    invalid = F.array_sort(
        F.transform(F.filter(entries, lambda e: e["k"].isNull()), lambda e: e["text"])
    )
    return F.array_join(F.concat(valid, invalid), ",")


def _address_entries(addresses: Column) -> Column:
    """Distinct (key, canonical, text) entries of an address array (null = empty)."""

    def entry(a: Column) -> Column:
        parts = ip_parts(a)
        trimmed = F.regexp_replace(a, r"^\s+|\s+$", "")
        return F.struct(
            parts["key"].alias("k"),
            parts["canonical"].alias("canonical"),
            F.when(parts["key"].isNull(), trimmed).alias("text"),
        )

    return F.array_distinct(
        F.transform(F.coalesce(addresses, F.array().cast("array<string>")), entry)
    )


def reconcile_servers(t: Tables, expected: DataFrame) -> DataFrame:
    """Missing servers and differing fields between ``expected`` and the registry."""
    stored_lists = t.addresses.groupBy("server_id").agg(
        F.collect_list("address").alias("stored_addresses")
    )
    stored = t.servers.join(stored_lists, "server_id", "left").select(
        "dns_name",
        *[F.col(c).alias(f"stored_{c}") for c in METADATA_COLUMNS],
        F.lit(True).alias("found"),
        _address_entries(F.col("stored_addresses")).alias("actual_entries"),
    )
    rows = expected.distinct().select(
        "dns_name", *METADATA_COLUMNS, _address_entries(F.col("server_addresses")).alias("expected_entries")
    ).join(stored, "dns_name", "left")

    def keyset(entries: str) -> Column:
        return F.array_sort(F.transform(F.filter(F.col(entries), lambda e: e["k"].isNotNull()), lambda e: e["k"]))

    has_invalid = F.exists(F.col("expected_entries"), lambda e: e["k"].isNull())
    diffs = [
        F.when(
            F.col("found").isNull(),
            F.struct(F.lit("server").alias("field"), F.col("dns_name").alias("expected"), F.lit(None).cast("string").alias("actual")),
        )
    ]
    for c in METADATA_COLUMNS:
        diffs.append(
            F.when(
                F.col("found").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"stored_{c}")),
                F.struct(F.lit(c).alias("field"), F.col(c).alias("expected"), F.col(f"stored_{c}").alias("actual")),
            )
        )
    diffs.append(
        F.when(
            F.col("found").isNotNull()
            & (has_invalid | (keyset("expected_entries") != keyset("actual_entries"))),
            F.struct(
                F.lit("server_addresses").alias("field"),
                _address_text(F.col("expected_entries")).alias("expected"),
                _address_text(F.col("actual_entries")).alias("actual"),
            ),
        )
    )
    exploded = rows.select("dns_name", F.explode(F.array(*diffs)).alias("d")).where(F.col("d").isNotNull())
    return exploded.select("dns_name", "d.field", "d.expected", "d.actual").distinct()
