"""Registering servers in batches.

An add-server request registers one server: its body is decoded (the
first key is the DNS name, its object the metadata), the name is
resolved, and the server is inserted with its addresses all or nothing; a
request whose name or any address is already taken is rejected whole and
claims nothing.  Here a whole batch of requests is decided at once with
the same outcome as handling them one by one in ``request_seq`` order.

Deciding a batch is a lexicographically-first independent set over
"claims" (the name and each address).  It runs in rounds: every undecided
request that holds the lowest sequence number on all of its claims is
accepted, every request sharing a claim with a newly accepted one is
rejected, and the rest go to the next round.  Each round is a few
aggregations over the claim rows, checkpointed to cut lineage; the number
of rounds is the length of the longest chain of conflicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockwatch.functions.ids import uuid_canonical
from clockwatch.functions.ip import ip_parts, stored_address_key
from clockwatch.model import ADDRESSES, METADATA_COLUMNS, SERVERS, Tables
from clockwatch.operators.joins import join_dimension
from clockwatch.operators.keys import assign_ids, high_water_mark
from clockwatch.sources.tables import write_table

_METADATA_SCHEMA = ", ".join(f"{c} string" for c in METADATA_COLUMNS)


def canonical_addresses(records: DataFrame) -> DataFrame:
    """One row per distinct raw address text: canonical spelling and family."""
    texts = records.select(F.col("address").alias("address_text")).distinct()
    parts = ip_parts(F.col("address_text"))
    return texts.select(
        "address_text",
        parts["canonical"].alias("canonical"),
        parts["family"].cast("int").alias("family"),
    )


_STRICT = {"allowSingleQuotes": "false"}


def _first_entry(body: Column) -> tuple[Column, Column]:
    """(first key, its last value if that is an object, as JSON text) of an object body."""
    first = F.get(F.json_object_keys(body), 0)
    entries = F.map_entries(F.from_json(body, "map<string,variant>", _STRICT))
    value = F.try_element_at(F.filter(entries, lambda e: e["key"] == first), F.lit(-1))["value"]
    return first, F.when(F.schema_of_variant(value).startswith("OBJECT"), F.to_json(value))


def _is_one_object(body: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    It must be the only element of an array, and what follows it in an object
    must still be read; a closing bracket too many breaks the second.
    """
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", _STRICT)
    after = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')), "body string, end int", _STRICT)["end"]
    return F.json_object_keys(body).isNotNull() & F.coalesce((F.size(alone) == 1) & (after == 1), F.lit(False))


def parse_registrations(requests: DataFrame) -> DataFrame:
    """Decode request bodies and validate owners; one row per request.

    ``status`` is ``ok`` or ``rejected`` with a ``reason``.  With a repeated
    first key the last value counts; later keys and unknown fields are
    ignored.
    """
    first, value = _first_entry(F.col("body"))
    # Decode each body once; the checks below refer to the decoded columns.
    decoded = requests.select(
        "request_seq",
        F.col("owner_id").alias("owner_text"),
        _is_one_object(F.col("body")).alias("is_object"),
        first.alias("dns_name"),
        value.alias("value"),
    ).select("*", F.from_json("value", _METADATA_SCHEMA).alias("meta"))
    owner = uuid_canonical(F.col("owner_text"))
    c = F.col
    reason = (
        F.when(~c("is_object"), F.lit("body is not a JSON object"))
        .when(c("dns_name").isNull(), F.lit("body has no keys"))
        .when(
            c("value").isNull() | c("meta").isNull(),
            F.lit("first value is not an object"),
        )
        .when(c("owner_text").isNull(), F.lit("owner is missing"))
        .when(owner.isNull(), F.lit("owner is not a UUID"))
    )
    parsed = decoded.select(
        "request_seq",
        owner.alias("owner_id"),
        "dns_name",
        "meta",
        reason.alias("reason"),
    )
    return parsed.select(
        "request_seq",
        "owner_id",
        "dns_name",
        *[F.col("meta")[c].alias(c) for c in METADATA_COLUMNS],
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
    )


def _resolved_by_name(records: DataFrame) -> DataFrame:
    """Per name: distinct valid canonical addresses, split by family, in address order."""
    parts = ip_parts(F.col("address"))
    valid = records.select("dns_name", parts.alias("p")).where(F.col("p").isNotNull())
    entries = F.array_sort(F.collect_set(F.struct(F.col("p.key"), F.col("p.canonical"), F.col("p.family"))))

    def family(n: int) -> Column:
        return F.transform(F.filter(F.col("e"), lambda x: x["family"] == n), lambda x: x["canonical"])

    return (
        valid.groupBy("dns_name")
        .agg(entries.alias("e"))
        .select("dns_name", family(4).alias("ipv4"), family(6).alias("ipv6"))
    )


def resolve_addresses(names: DataFrame, records: DataFrame) -> DataFrame:
    """Attach ``ipv4`` and ``ipv6`` lists to each distinct name (empty if none)."""
    empty = F.array().cast("array<string>")
    return (
        names.select("dns_name")
        .distinct()
        .join(_resolved_by_name(records), "dns_name", "left")
        .select(
            "dns_name",
            F.coalesce("ipv4", empty).alias("ipv4"),
            F.coalesce("ipv6", empty).alias("ipv6"),
        )
    )


def address_claim_conflicts(records: DataFrame, addresses: DataFrame) -> DataFrame:
    """Resolved addresses already stored or claimed by two or more names."""
    parts = ip_parts(F.col("address"))
    claims = (
        records.select("dns_name", parts["canonical"].alias("address"), parts["key"].alias("k"))
        .where(F.col("k").isNotNull())
        .groupBy("k", "address")
        .agg(F.countDistinct("dns_name").alias("n_names"))
    )
    stored = addresses.select(stored_address_key(F.col("address")).alias("k"), "server_id")
    return (
        claims.join(stored, "k", "left")
        .where(F.col("server_id").isNotNull() | (F.col("n_names") >= 2))
        .select("address", "n_names", F.col("server_id").alias("stored_server_id"))
    )


def contested_claims(claims: DataFrame) -> DataFrame:
    """The rows of ``claims`` (request_seq, claim) whose claim is made by several requests."""
    contested = (
        claims.groupBy("claim")
        .agg(F.min("request_seq").alias("first_seq"), F.max("request_seq").alias("last_seq"))
        .where(F.col("first_seq") < F.col("last_seq"))
        .select("claim")
    )
    return claims.join(contested, "claim", "left_semi").select("request_seq", "claim")


def _decide_rounds(claims: DataFrame) -> DataFrame:
    """Accepted ``request_seq`` values of the lexicographically-first independent set.

    ``claims`` holds (request_seq, claim) for requests that passed every
    check against the stored registry.  Requests that share no claim are
    accepted at once; the rounds see only contested claims.
    """
    claims = claims.checkpoint(eager=True)
    undecided = contested_claims(claims).checkpoint(eager=True)
    accepted = claims.select("request_seq").distinct().join(undecided, "request_seq", "left_anti")
    while not undecided.isEmpty():
        first_on_claim = undecided.groupBy("claim").agg(F.min("request_seq").alias("first_seq"))
        winners = (
            join_dimension(undecided, first_on_claim, "claim", bound=undecided)
            .groupBy("request_seq")
            .agg(F.bool_and(F.col("request_seq") == F.col("first_seq")).alias("first"))
            .where("first")
            .select("request_seq")
            .checkpoint(eager=True)
        )
        won = undecided.join(winners, "request_seq", "left_semi").select("claim").distinct()
        losers = undecided.join(won, "claim", "left_semi").select("request_seq").distinct()
        undecided = (
            undecided.join(winners.unionByName(losers), "request_seq", "left_anti")
            .checkpoint(eager=True)
        )
        accepted = accepted.unionByName(winners)
    return accepted


def register_servers(
    t: Tables, requests: DataFrame, records: DataFrame
) -> tuple[DataFrame, Tables, int, int]:
    """Decide a batch of registration requests.

    Returns ``(receipts, tables, server_hwm, address_hwm)``: one receipt per
    request, the table set with the accepted servers and addresses added
    (new ids above the stored maxima, a server's IPv4 addresses numbered
    before its IPv6 ones), and the new id high-water marks.
    """
    spark = requests.sparkSession
    parsed = parse_registrations(requests).checkpoint(eager=True)
    ok = parsed.where(F.col("status") == "ok")
    resolved = resolve_addresses(ok, records)

    # Batch-sized and used by every later step: resolved once.
    requests_with_addresses = ok.join(resolved, "dns_name", "left").checkpoint(eager=True)
    claims = requests_with_addresses.select(
        "request_seq",
        F.explode(
            F.concat(
                F.array(F.concat(F.lit("n:"), F.col("dns_name"))),
                # Resolved addresses are canonical already.
                F.transform(
                    F.concat("ipv4", "ipv6"), lambda a: F.concat(F.lit("a:"), stored_address_key(a))
                ),
            )
        ).alias("claim"),
    )
    # Claims already held in the registry; the registry is filtered map-side
    # against the batch's (small) set of claims before anything is shuffled.
    batch_claims = claims.select("claim").distinct()
    stored_claims = join_dimension(
        t.servers.select(F.concat(F.lit("n:"), "dns_name").alias("claim")).unionByName(
            t.addresses.select(F.concat(F.lit("a:"), stored_address_key(F.col("address"))).alias("claim"))
        ),
        batch_claims,
        "claim",
        "left_semi",
    ).distinct()
    held = claims.join(stored_claims, "claim", "left_semi")
    name_taken = held.where(F.col("claim").startswith("n:")).select(
        "request_seq", F.lit("name already registered").alias("why")
    )
    address_taken = held.where(F.col("claim").startswith("a:")).select(
        "request_seq", F.lit("address already registered").alias("why")
    )
    blocked = (
        name_taken.unionByName(address_taken)
        .groupBy("request_seq")
        .agg(F.min("why").alias("why"))
        .checkpoint(eager=True)
    )
    open_claims = claims.join(blocked, "request_seq", "left_anti")
    accepted = _decide_rounds(open_claims).withColumn("accepted", F.lit(True))

    after_server = high_water_mark(t.servers, "server_id")
    decided = (
        requests_with_addresses.join(accepted, "request_seq", "left")
        .join(blocked, "request_seq", "left")
    )
    new_servers = assign_ids(
        decided.where(F.col("accepted")), "server_id", ["request_seq"], after_server
    )
    server_rows = new_servers.select(
        "server_id", "owner_id", "dns_name", *METADATA_COLUMNS
    )
    after_address = high_water_mark(t.addresses, "server_address_id")
    address_rows = new_servers.select(
        "server_id",
        "request_seq",
        F.posexplode(F.concat("ipv4", "ipv6")).alias("pos", "address"),
    )
    address_rows = assign_ids(
        address_rows, "server_address_id", ["request_seq", "pos"], after_address
    ).select("server_address_id", "server_id", "address")

    receipts = (
        parsed.join(
            decided.select("request_seq", "accepted", "why", "ipv4", "ipv6"), "request_seq", "left"
        )
        .join(new_servers.select("request_seq", "server_id"), "request_seq", "left")
        .select(
            "request_seq",
            "dns_name",
            F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
            F.when(F.col("accepted"), F.lit(None).cast("string"))
            .otherwise(
                F.coalesce(
                    F.col("reason"),
                    F.col("why"),
                    F.lit("name or address taken by an earlier request in the batch"),
                )
            )
            .alias("reason"),
            "server_id",
            "ipv4",
            "ipv6",
        )
    )
    tables = t.with_(
        servers=t.servers.unionByName(server_rows),
        addresses=t.addresses.unionByName(address_rows),
    )
    n_servers = new_servers.count()
    n_addresses = address_rows.count()
    return receipts, tables, after_server + n_servers, after_address + n_addresses


def register_servers_batch(
    t: Tables, requests: DataFrame, records: DataFrame, out_root: str
) -> tuple[DataFrame, int, int]:
    """Register a batch and write the new registry tables to ``out_root``.

    Returns the receipts (read from the written tables' ids) and the new
    server and address id high-water marks.
    """
    receipts, tables, server_hwm, address_hwm = register_servers(t, requests, records)
    receipts = receipts.checkpoint(eager=True)
    write_table(tables.servers, out_root, SERVERS)
    write_table(tables.addresses, out_root, ADDRESSES)
    return receipts, server_hwm, address_hwm
