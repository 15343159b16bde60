"""Web archives: pages written as WARC files, and an ordered index of their captures.

``write_archives`` stores each page as one WARC 1.1 record, compressed by
itself, so that a record can be read at its offset.  Of the pages with the same
payload one is a ``response`` and the others are ``revisit`` records that
refer to it and hold no payload of their own.

``capture_index`` reads the archives back.  Each archive gives a run of
captures, sorted by URL key and time in the task that read it.  The runs are
cut at common boundaries, and each range of keys is merged by a loser tree over
its runs.  Partitions follow each other in key order, so the index lists the
whole capture history of each URL, and one URL may reach over many ranges.

A task that is run again writes archives under new names; only those that a
finished task has listed are ever read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clockwatch.llm.scratch import written
from clockwatch.operators.joins import join_dimension

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 28
READ_BYTES, FEED_BYTES = 1 << 20, 1 << 13
CAPTURES_PER_RANGE, SAMPLES_PER_RANGE = 100_000, 4
ROWS_AT_ONCE = 10_000
ARCHIVES = "archives"
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_TYPE = pa.struct([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("refers_to", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
])
CAPTURE_SCHEMA = ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else 'string'}" for f in CAPTURE_TYPE)


def url_key(url: str | None) -> str:
    """A key that keeps a site's pages together: the host's labels from the last to the first, then the path.

    Scheme, user, default port and fragment don't count.  A text that is no
    URL is its own key; a null one has the empty key.
    """
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url or ""
    place = ",".join(reversed(host.split("."))) + ("" if port in (None, 80, 443) else f":{port}")
    return f"{place}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


# -- records --------------------------------------------------------------------


def _uri(page_id: int | None) -> str:
    return f"<{RECORD_ID}{'' if page_id is None else page_id}>"


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def _record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """One compressed record.  Blanks and control characters in a value are percent-encoded."""
    lines = ["WARC/1.1"]
    for name, value in [*headers, ("Content-Length", str(len(block)))]:
        if value is not None:
            lines.append(f"{name}: {re.sub(r'[\x00-\x20\x7f]', lambda c: f'%{ord(c[0]):02X}', value)}")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0)


def page_record(
    page_id: int | None, url: str | None, captured_at: str, payload: bytes, digest: str, refers_to: int | None
) -> bytes:
    """The record of one page; with ``refers_to`` a revisit, which keeps the HTTP headers alone."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = refers_to is not None
    return _record([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _uri(page_id)),
        ("WARC-Date", captured_at),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("WARC-Refers-To", _uri(refers_to) if revisit else None),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("Content-Type", "application/http;msgtype=response"),
    ], head.encode() + (b"" if revisit else payload))


@dataclass
class Record:
    """A record as read from an archive, with its place there."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, offset: int, length: int, data: bytes) -> Record:
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        return cls(offset, length, headers, rest[: int(headers["Content-Length"])])

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2]

    def capture(self, archive: str) -> tuple:
        """The record's line in the index; a response's digest is taken from its payload again."""
        revisit = self.headers["WARC-Type"] == "revisit"
        stated = base64.b32decode(self.headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        digest = stated if revisit else hashlib.sha1(self.payload).hexdigest()
        if digest != stated:
            raise ValueError(f"{archive}: the payload at {self.offset} is damaged")
        http_head = self.block.partition(b"\r\n\r\n")[0].decode()
        size = int(re.search(r"(?m)^Content-Length: (\d+)", http_head)[1]) if revisit else len(self.payload)
        url = self.headers.get("WARC-Target-URI")
        return (
            url_key(url), self.headers["WARC-Date"], _page_of(self.headers["WARC-Record-ID"]), url,
            self.headers["WARC-Type"], digest, size, _page_of(self.headers.get("WARC-Refers-To")),
            archive, self.offset, self.length,
        )


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a folder, and the folder's path there."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path)))


def read_archive(stream: pa.NativeFile) -> Iterator[Record]:
    """The records of one archive in order, one in memory at a time."""
    unpack, parts, start, at = zlib.decompressobj(31), [], 0, 0
    while chunk := stream.read(READ_BYTES):
        view, here = memoryview(chunk), 0
        while here < len(view):
            piece = view[here : here + FEED_BYTES]
            parts.append(unpack.decompress(piece))
            used = len(piece) - len(unpack.unused_data)
            here, at = here + used, at + used
            if unpack.eof:
                yield Record.parse(start, at - start, b"".join(parts))
                unpack, parts, start = zlib.decompressobj(31), [], at
    if parts:
        raise ValueError("the archive ends inside a record")


# -- writing --------------------------------------------------------------------


def write_archives(
    pages: DataFrame, path: str, captured_at: str | Column, id_col: str = "page_id", url_col: str = "url",
    text_col: str = "html", revisit_bytes: int = REVISIT_BYTES, archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per page to WARC files in the folder ``path``, which must not exist yet.

    ``captured_at`` is an ISO 8601 UTC text, for all pages or by row.  Of the
    pages with equal payloads of at least ``revisit_bytes``, the one with the
    largest id becomes the response; repeated rows of that id are responses too.
    A null text is an empty payload, a null URL is left out of its record, and a
    null id gives a record without a number.  Other columns are not used.
    """
    payload = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
        (F.lit(captured_at) if isinstance(captured_at, str) else captured_at).alias("captured_at"),
        payload.alias("payload"), F.sha1(payload).alias("digest"),
    )
    repeated = written(
        rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 AND original IS NOT NULL").drop("n"),
        "repeated-payloads",
    )
    refers_to = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    records = join_dimension(rows, repeated, "digest", "left").select(
        "page_id", "url", "captured_at", "payload", "digest", refers_to.alias("refers_to")
    )

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(path)
        system.create_dir(folder, recursive=True)
        stream, name, size, done = None, "", 0, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if stream is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    stream, size = system.open_output_stream(f"{folder}/{name}", compression=None), 0
                record = page_record(*row)
                stream.write(record)
                size += len(record)
                if size >= archive_bytes:
                    stream.close()
                    stream = None
                    done.append(name)
        if stream is not None:
            stream.close()
            done.append(name)
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["archive"])

    records.mapInArrow(archived, "archive string").write.parquet(f"{path}/{ARCHIVES}")


# -- reading --------------------------------------------------------------------


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of every archive, each archive's sorted by URL key, time and page."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(path)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                with system.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                    run = sorted((record.capture(name) for record in read_archive(stream)), key=sort_key)
                columns = [pa.array(values, f.type) for values, f in zip(zip(*run), CAPTURE_TYPE)]
                yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(list(CAPTURE_TYPE)))

    archives = spark.read.schema("archive string").parquet(f"{path}/{ARCHIVES}")
    return archives.repartition(max(1, archives.count())).mapInArrow(indexed, CAPTURE_SCHEMA)


def sort_key(capture: tuple) -> tuple:
    """URL key, time, and page with null first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple[int, int]]:
    """Run and position of each element of sorted runs, in the order of all of them.

    A loser tree: each inner node remembers the loser of its match, so taking
    the winner replays only the matches between its leaf and the root.  Equal
    elements come in the order of their runs.
    """
    k = len(runs)
    places = [0] * k
    # An exhausted run compares above every element.
    heads = [(False, run[0], i) if run else (True, (), i) for i, run in enumerate(runs)]
    losers: list[int] = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] < heads[b] else (b, a)
    best = winners[1] if k > 1 else 0
    while k and not heads[best][0]:
        yield best, places[best]
        places[best] += 1
        run = runs[best]
        heads[best] = (False, run[places[best]], best) if places[best] < len(run) else (True, (), best)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                losers[node], best = best, losers[node]
            node //= 2


def capture_index(spark: SparkSession, path: str, captures_per_range: int = CAPTURES_PER_RANGE) -> DataFrame:
    """All captures of a folder of archives, in the order of URL key, time and page.

    The order holds within partitions and from one partition to the next.
    """
    runs = written(capture_runs(spark, path), "capture-runs")
    every = max(1, captures_per_range // SAMPLES_PER_RANGE)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The first place depends on the run, so that short runs count by their size.
            first = zlib.crc32((batch["archive"][0].as_py() + batch["url_key"][0].as_py()).encode()) % every
            yield batch.take(pa.array(range(first, len(batch), every), pa.int64()))

    keys = ["url_key", "captured_at", "page_id"]
    sample = runs.select(*keys, "archive").mapInArrow(
        sampled, "url_key string, captured_at string, page_id bigint, archive string"
    )
    bounds = sorted(sort_key(row) for row in sample.collect())[SAMPLES_PER_RANGE - 1 :: SAMPLES_PER_RANGE]
    shared = spark.sparkContext.broadcast(bounds)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut sorted captures where an archive or a range ends; every block is sorted."""
        for batch in batches:
            numbers = [bisect_left(shared.value, sort_key(row)) for row in zip(*(batch[k].to_pylist() for k in keys))]
            places = list(zip(numbers, batch["archive"].to_pylist()))
            starts = [i for i, place in enumerate(places) if i == 0 or place != places[i - 1]]
            captures = pa.StructArray.from_arrays(batch.columns, fields=list(CAPTURE_TYPE))
            yield pa.RecordBatch.from_arrays([
                pa.array([numbers[i] for i in starts], pa.int32()),
                pa.ListArray.from_arrays(pa.array([*starts, len(batch)], pa.int32()), captures),
            ], ["key_range", "captures"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = defaultdict(list)
        for batch in batches:
            for number, block in zip(batch["key_range"].to_pylist(), batch["captures"]):
                blocks[number].append(pa.RecordBatch.from_struct_array(block.values))
        for number in sorted(blocks):
            found = blocks.pop(number)
            runs = [[*map(sort_key, zip(*(block[k].to_pylist() for k in keys)))] for block in found]
            starts = [0, *accumulate(map(len, runs))]
            order = pa.array((starts[run] + place for run, place in merge_runs(runs)), pa.int64())
            yield from pa.Table.from_batches(found).take(order).combine_chunks().to_batches(max_chunksize=ROWS_AT_ONCE)

    blocks = runs.mapInArrow(cut, f"key_range int, captures array<struct<{CAPTURE_SCHEMA.replace(' ', ':').replace(',:', ', ')}>>")
    return blocks.repartitionById(len(bounds) + 1, "key_range").mapInArrow(merged, CAPTURE_SCHEMA)


def payloads(captures: DataFrame, index: DataFrame, path: str) -> DataFrame:
    """Read the pages of some captures at their places in the archives: ``page_id`` and ``payload``.

    ``index`` is the whole index; a revisit is read from the response it refers to.
    """
    places = index.where("record_type = 'response'").groupBy(F.col("page_id").alias("response")).agg(
        F.min_by(F.struct("archive", "offset"), F.struct("archive", "offset")).alias("place")
    )
    own = F.col("record_type") == "response"
    wanted = captures.join(places, F.when(~own, F.col("refers_to")) == F.col("response"), "left").select(
        "page_id", F.when(own, F.struct("archive", "offset")).otherwise(F.col("place")).alias("place")
    ).select("page_id", "place.*")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(path)
        for batch in batches:
            for page_id, archive, offset in zip(*(column.to_pylist() for column in batch.columns)):
                with system.open_input_file(f"{folder}/{archive}") as file:
                    file.seek(offset)
                    payload = next(read_archive(file)).payload
                yield pa.RecordBatch.from_arrays(
                    [pa.array([page_id], pa.int64()), pa.array([payload], pa.binary())], ["page_id", "payload"]
                )

    return wanted.mapInArrow(read, "page_id bigint, payload binary")
