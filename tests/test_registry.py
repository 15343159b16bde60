"""Address canonicalization, request parsing, resolution and batch registration."""

import pytest

from clockwatch.plans import registry
from clockwatch.sources.tables import read_input, read_tables
from tests import models
from tests.conftest import data_dir


def test_canonical_addresses_match_ipaddress(spark):
    # Made-up address texts covering every accepted and rejected form.
    extra = ["300.1.1.1", "1::2::3", "10.0.0.0/8", "", "  10.0.0.9 ", "2001:DB8:0:0:0:0:0:1",
             "::ffff:1.2.3.4", "1:0:0:1:0:0:0:1", "0:0:1:0:0:1:0:0", "01.2.3.4", "fe80::1%eth0", ":::"]
    records = read_input(spark, data_dir("odd"), "dns_records").unionByName(
        spark.createDataFrame([("made.up", a) for a in extra], "dns_name string, address string")
    )
    rows = registry.canonical_addresses(records).collect()
    texts = {r.address for r in records.collect()}
    assert {r.address_text for r in rows} == texts
    for r in rows:
        want = models.canonical(r.address_text)
        assert (r.canonical, r.family) == ((want[0], want[1]) if want else (None, None)), r
        if r.canonical is not None:
            again = models.canonical(r.canonical)
            assert again[0] == r.canonical


def test_parse_registrations(spark):
    # Made-up request bodies: repeated keys, non-objects, bad owners.
    extra = [
        (10_001, "00000000-0000-4000-8000-000000000000", '{"a": {"notes": "k"}, "b": 3}'),
        (10_002, "00000000-0000-4000-8000-000000000000", '{"a": {"notes": "1"}, "a": {"notes": "2"}}'),
        (10_003, "00000000-0000-4000-8000-000000000000", "{}"),
        (10_004, "00000000-0000-4000-8000-000000000000", '{"a": null}'),
        (10_005, "00000000-0000-4000-8000-000000000000", "nope"),
        (10_006, "00000000-0000-4000-8000-00000000000Z", '{"a": {}}'),
        (10_007, None, '{"a": {}}'),
        (10_008, "ABCDEF00-0000-4000-8000-000000000000", '{"x": {"display_name": "caf\\u00e9"}}'),
    ]
    extra += [(11_000 + i, "00000000-0000-4000-8000-000000000000", body) for i, body in enumerate([
        '{"a": {}}]', '{"a": {}}] junk', '{"a": {}}, "b": {}', '{"a": {}}, {"b": {}}', '{"a": {}}}', '{"a": "{}"}',
        '{"a": {"notes":"x"}, "b": {"c":1,"c":2}}', '{"a": {"notes":"x","notes":"y"}}', ' {"a": {}} ',
    ])]
    requests = read_input(spark, data_dir("odd"), "registration_requests").unionByName(
        spark.createDataFrame(extra, "request_seq bigint, owner_id string, body string")
    )
    got = {r.request_seq: r for r in registry.parse_registrations(requests).collect()}
    for seq, owner, body in [tuple(r) for r in requests.collect()]:
        r = got[seq]
        parsed = models.parse_body(body)
        ok = parsed is not None and models.owner_of(owner) is not None
        assert r.status == ("ok" if ok else "rejected"), (seq, body, owner)
        if ok:
            assert r.dns_name == parsed[0]
            assert r.owner_id == models.owner_of(owner)
            assert {c: r[c] for c in models.METADATA} == parsed[1]
    assert got[10_001].dns_name == "a" and got[10_001].notes == "k"
    assert got[10_002].notes == "2"


def test_resolve_addresses(spark):
    requests = read_input(spark, data_dir("sf0.01"), "registration_requests")
    records = read_input(spark, data_dir("sf0.01"), "dns_records")
    names = registry.parse_registrations(requests).where("status = 'ok'").select("dns_name")
    got = {r.dns_name: (list(r.ipv4), list(r.ipv6)) for r in registry.resolve_addresses(names, records).collect()}
    model = models.resolved([tuple(r) for r in records.collect()])
    want_names = {r.dns_name for r in names.collect()}
    assert set(got) == want_names
    for name in want_names:
        assert got[name] == model.get(name, ([], []))


def test_address_claim_conflicts(spark):
    t = read_tables(spark, data_dir("odd"))
    records = read_input(spark, data_dir("odd"), "dns_records")
    got = {r.address: (r.n_names, r.stored_server_id) for r in registry.address_claim_conflicts(records, t.addresses).collect()}
    names = {}
    for name, text in [tuple(r) for r in records.collect()]:
        c = models.canonical(text)
        if c:
            names.setdefault(c[0], set()).add(name)
    stored = {r.address: r.server_id for r in t.addresses.collect()}
    want = {a: (len(n), stored.get(a)) for a, n in names.items() if a in stored or len(n) >= 2}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_batch_equals_one_at_a_time(spark, folder, out_dir):
    t = read_tables(spark, data_dir(folder))
    requests = read_input(spark, data_dir(folder), "registration_requests")
    records = read_input(spark, data_dir(folder), "dns_records")
    receipts, server_hwm, address_hwm = registry.register_servers_batch(t, requests, records, out_dir)
    got = {r.request_seq: r for r in receipts.collect()}
    model = models.register_sequentially(
        [tuple(r) for r in requests.collect()],
        [tuple(r) for r in records.collect()],
        [r.dns_name for r in t.servers.collect()],
        [r.address for r in t.addresses.collect()],
    )
    assert set(got) == set(model)
    for seq, (status, name, v4, v6) in model.items():
        r = got[seq]
        assert r.status == status, (seq, r)
        if status == "accepted":
            assert (r.dns_name, list(r.ipv4), list(r.ipv6)) == (name, v4, v6)
            assert r.reason is None
        else:
            assert r.reason and r.server_id is None
    max_id = t.servers.agg({"server_id": "max"}).first()[0]
    new_ids = [r.server_id for r in got.values() if r.status == "accepted"]
    assert len(set(new_ids)) == len(new_ids) and all(i > max_id for i in new_ids)
    written = read_tables(spark, out_dir.rstrip("/")) if False else None
    servers = spark.read.parquet(f"{out_dir}/monitored_servers.parquet")
    addresses = spark.read.parquet(f"{out_dir}/server_addresses.parquet")
    assert servers.count() == t.servers.count() + len(new_ids)
    n_new_addresses = sum(len(r.ipv4) + len(r.ipv6) for r in got.values() if r.status == "accepted")
    assert addresses.count() == t.addresses.count() + n_new_addresses
    assert server_hwm == max_id + len(new_ids)
    assert addresses.select("address").distinct().count() == addresses.count()


def test_rejected_request_claims_nothing(spark, out_dir):
    t = read_tables(spark, data_dir("sf0.001"))
    owner = "00000000-0000-4000-8000-000000000000"
    # Made-up requests A{x}, B{x,y}, C{y}: B loses x to A, so C may take y.
    requests = spark.createDataFrame(
        [(1, owner, '{"a.example": {}}'), (2, owner, '{"b.example": {}}'), (3, owner, '{"c.example": {}}'),
         (4, owner, '{"d.example": {}}')],
        "request_seq bigint, owner_id string, body string",
    )
    records = spark.createDataFrame(
        [("a.example", "10.250.0.1"), ("b.example", "10.250.0.1"), ("b.example", "10.250.0.2"),
         ("c.example", "10.250.0.2")],
        "dns_name string, address string",
    )
    receipts, _, _ = registry.register_servers_batch(t, requests, records, out_dir)
    status = {r.request_seq: r.status for r in receipts.collect()}
    assert status == {1: "accepted", 2: "rejected", 3: "accepted", 4: "accepted"}


def test_only_shared_claims_are_contested(spark):
    def contested(*rows):
        claims = spark.createDataFrame(rows, "request_seq bigint, claim string")
        return sorted(tuple(row) for row in registry.contested_claims(claims).collect())

    assert contested((1, "n:a"), (1, "a:1"), (2, "n:b"), (2, "a:2"), (2, "a:2")) == []
    assert contested((1, "n:a"), (1, "a:1"), (2, "n:b"), (2, "a:1"), (3, "n:c")) == [(1, "a:1"), (2, "a:1")]
