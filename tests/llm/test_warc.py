"""Web archives against plain Python.  All pages here are made up for these tests."""

import gzip
import hashlib
import random

import pytest

from clockwatch.llm import warc
from clockwatch.llm.scratch import new_folder

SCHEMA = "page_id bigint, url string, html string, captures string, digest int"
WHEN = "2026-01-02T03:04:05Z"
LONG = "<p>copied page</p>" * 100
PAGES = [
    (1, "https://www.example.com/b?x=1#part", LONG), (7, "http://example.com:8080/a", LONG),
    (3, "http://example.com/", LONG), (4, None, None), (5, "", "short"), (6, "no url at all", "short"),
    (8, "http://example.com/\r\nWARC-Type: fake", "\r\n\r\nWARC/1.1\r\n" * 90), (9, "http://[bad", "é🙂" * 300),
    (10, "http://example.com/long", "word " * 400_000), (10, "http://example.com/long", "word " * 400_000),
    (None, "http://example.com/none", LONG),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*page, "x", 1) for page in PAGES], SCHEMA).repartition(3)


def test_archives_give_back_every_page(spark, pages):
    path = new_folder(spark, "archives")
    warc.write_archives(pages, path, WHEN, archive_bytes=500)
    index = warc.capture_index(spark, path, captures_per_range=4)
    got = index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    want = []
    for page_id, _, html in PAGES:
        body = (html or "").encode()
        refers_to = 7 if html == LONG and page_id != 7 else None
        kind = "revisit" if refers_to else "response"
        want.append((page_id, len(body), hashlib.sha1(body).hexdigest(), kind, refers_to))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    read = warc.payloads(index, index, path).collect()
    assert sorted((str(r.page_id), bytes(r.payload)) for r in read) == sorted(
        (str(page[0]), (page[2] or "").encode()) for page in PAGES
    )


def test_index_is_in_order_across_partitions(spark):
    rng = random.Random(5)
    rows = [(i, f"http://s{rng.choice([1, 1, 1, rng.randrange(9)])}.example.org/", f"{i}") for i in range(500)]
    path = new_folder(spark, "archives")
    warc.write_archives(
        spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(5), path, WHEN
    )
    index = warc.capture_index(spark, path, captures_per_range=40)
    keys = [tuple(row) for row in index.select("url_key", "captured_at", "page_id").collect()]
    assert keys == sorted((warc.url_key(url), WHEN, i) for i, url, _ in rows)
    parts = index.mapInArrow(
        lambda batches: (b.select(["page_id"]) for b in batches if len(b)), "page_id bigint"
    ).rdd.mapPartitions(lambda rows: [len(list(rows))]).collect()
    # One host has most pages, and is still cut into ranges.
    assert len(parts) > 6 and max(parts) <= 120


def test_no_pages(spark, pages):
    path = new_folder(spark, "archives")
    warc.write_archives(pages.where("false"), path, WHEN)
    assert warc.capture_index(spark, path).collect() == []


def test_records_are_separate_gzip_members():
    records = [warc.page_record(i, "http://a.example/", WHEN, b"x" * i, "00" * 20, None) for i in range(3)]
    text = gzip.decompress(b"".join(records))
    assert text.count(b"WARC/1.1\r\n") == 3 and b"WARC-Target-URI: http://a.example/\r\n" in text


@pytest.mark.parametrize("sizes", [[], [0], [3], [2, 0, 5], [1] * 7, [4, 9, 2, 2, 6, 1]])
def test_loser_tree_merges_runs(sizes):
    rng = random.Random(len(sizes))
    runs = [sorted((rng.randrange(6),) for _ in range(size)) for size in sizes]
    merged = [(runs[run][place], run, place) for run, place in warc.merge_runs(runs)]
    assert merged == sorted((value, run, place) for run, values in enumerate(runs) for place, value in enumerate(values))


def test_url_keys():
    assert warc.url_key("HTTPS://User@WWW.Example.com:443/A?b=1#c") == "com,example,www)/A?b=1"
    assert warc.url_key("http://example.com:81") == "com,example:81)/"
    assert [warc.url_key(text) for text in (None, "", "plain", "http://[bad")] == ["", "", "plain", "http://[bad"]
