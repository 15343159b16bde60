"""JSON documents parse back to the flat history and list rows."""

import json
from collections import defaultdict

from clockwatch import jobs
from clockwatch.plans import documents, history, listing
from clockwatch.sources.tables import read_tables
from tests.conftest import data_dir

NOW = "2026-06-01T00:00:00Z"
FIELDS = documents.RECORD_FIELDS


def _history_by_owner(spark, folder):
    t = read_tables(spark, data_dir(folder))
    facts = history.history_facts(t, 604800, NOW).orderBy("owner_id", *history.HISTORY_ORDER)
    nested = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for r in facts.collect():
        nested[r.owner_id][r.dns_name][r.address].append({f: r[f] for f in FIELDS})
    return t, {o: {n: dict(a) for n, a in names.items()} for o, names in nested.items()}


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) < 1e-9
    return a == b


def _same(doc, want):
    assert set(doc) == set(want)
    for name, addrs in want.items():
        assert set(doc[name]) == set(addrs)
        for addr, records in addrs.items():
            got = doc[name][addr]
            assert len(got) == len(records)
            for g, w in zip(got, records):
                assert set(g) == set(FIELDS)
                assert all(_close(g[f], w[f]) if w[f] is not None else g[f] is None for f in FIELDS)


def test_history_documents_rebuild_flat_rows(spark):
    t, want = _history_by_owner(spark, "sf0.01")
    docs = {r.owner_id: json.loads(r.document) for r in documents.history_documents(t, 604800, NOW).collect()}
    assert set(docs) == set(want)
    for owner, doc in docs.items():
        _same(doc, want[owner])


def test_history_document_parts_rebuild_documents(spark):
    t, want = _history_by_owner(spark, "odd")
    parts = documents.history_document_parts(t, 604800, NOW).collect()
    rebuilt = defaultdict(lambda: defaultdict(dict))
    for r in parts:
        rebuilt[r.owner_id][r.dns_name][r.address] = json.loads(r.records)
    assert set(rebuilt) == set(want)
    for owner in want:
        _same({n: dict(a) for n, a in rebuilt[owner].items()}, want[owner])


def test_history_document_for_owner_and_empty_owner(spark):
    t, want = _history_by_owner(spark, "sf0.01")
    owner = t.servers.where("server_id = 1").first().owner_id
    row = documents.history_document_for_owner(t, owner.upper(), 604800, NOW).collect()
    assert len(row) == 1 and row[0].owner_id == owner
    _same(json.loads(row[0].document), want[owner])
    nobody = "0f0f0f0f-0000-4000-8000-000000000000"
    row = documents.history_document_for_owner(t, nobody, 604800, NOW).collect()
    assert [(r.owner_id, json.loads(r.document)) for r in row] == [(nobody, {})]
    address = t.addresses.where("server_address_id = 1").first().address
    row = documents.history_document_for_owner(t, owner, 604800, NOW, address=address).first()
    doc = json.loads(row.document)
    assert all(set(a) == {address} for a in doc.values())


def test_server_list_documents(spark):
    t = read_tables(spark, data_dir("odd"))
    lists = defaultdict(dict)
    for r in listing.server_list_all_owners(t).collect():
        lists[r.owner_id][r.dns_name] = {
            "display_name": r.display_name,
            "display_description": r.display_description,
            "display_location": r.display_location,
            "notes": r.notes,
            "server_addresses": list(r.server_addresses),
        }
    owners = {r.owner_id for r in t.servers.select("owner_id").collect()}
    docs = {r.owner_id: json.loads(r.document) for r in documents.server_list_documents(t).collect()}
    assert set(docs) == owners
    for owner in owners:
        assert docs[owner] == {"servers": lists.get(owner, {})}
    first = t.servers.where("server_id = 1").first().owner_id
    row = documents.server_list_document_for_owner(t, first).collect()
    assert len(row) == 1 and json.loads(row[0].document) == {"servers": lists[first]}
    nobody = "0f0f0f0f-0000-4000-8000-000000000000"
    row = documents.server_list_document_for_owner(t, nobody).collect()
    assert json.loads(row[0].document) == {"servers": {}}


def test_document_jobs_run(spark):
    for run in (jobs.run_history_document_for_owner, jobs.run_server_list_document_for_owner):
        assert run(spark, data_dir("sf0.001")).count() == 1
