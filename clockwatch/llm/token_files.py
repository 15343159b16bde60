"""Token-id files: one long array of ids with Elias-Fano coded document ends.

A table of documents becomes a folder of Parquet files.  Each row is a segment:
the ids of consecutive documents end to end (two bytes an id where the
vocabulary allows, else four) and where each document ends.  The ends are an
increasing sequence, stored as Elias-Fano code: the low bits of every value
packed, the high bits as gaps in unary, about two bits and the low part per
document.  ``EliasFano.select`` reads one end without decoding the others.

Segments follow ascending document id over the whole folder.  Rows with equal
ids stay next to each other; a null id sorts first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_TOKENS = 1 << 20
CACHED_WORDS = 1_000_000
SEGMENTS, PARTS = "segments", "parts"
SEGMENT_SCHEMA = (
    "part int, segment int, first_token bigint, n_tokens bigint, id_bytes int, doc_ids array<bigint>,"
    " token_ids binary, low_bits int, low binary, high binary"
)


@dataclass
class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    size: int
    low_bits: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        low_bits = max(0, int(values[-1]) // n).bit_length() - 1 if n and values[-1] >= n else 0
        shifts = np.arange(low_bits)
        low = np.packbits((values[:, None] >> shifts & 1).astype(np.uint8), bitorder="little")
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        return cls(n, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes())

    def __post_init__(self) -> None:
        # Ones before each 64-byte block of the high part: the select directory.
        bits = np.frombuffer(self.high, np.uint8)
        self._before = np.concatenate([[0], np.cumsum(np.add.reduceat(
            np.bitwise_count(bits).astype(np.int64), np.arange(0, len(bits), 64)
        ))]) if len(bits) else np.zeros(1, np.int64)

    def _low_part(self, first: int, count: int) -> np.ndarray:
        start, stop = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(
            np.frombuffer(self.low, np.uint8)[start // 8 : -(-stop // 8)], bitorder="little"
        )[start % 8 : start % 8 + stop - start]
        return bits.reshape(count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """Value number ``i``, reading one block of the high part."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        block = int(np.searchsorted(self._before, i, side="right")) - 1
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[block * 64 : block * 64 + 64], bitorder="little")
        place = block * 512 + int(np.flatnonzero(bits)[i - self._before[block]])
        return (place - i << self.low_bits) + int(self._low_part(i, 1)[0])

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (ones - np.arange(self.size) << self.low_bits) + self._low_part(0, self.size)


class WordEncoder:
    """Token ids of texts, with each distinct word encoded once.

    For tokenizers that drop white space and lower the case, and in which a run
    of letters is encoded by itself: there the ids of a text are those of its
    words, one after the other.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if max(end_id + 1, self.tokenizer.get_vocab_size()) <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.dtype).tobytes()
        self.known: dict[str, bytes] = {}
        self.marks = {mark: self._ids(mark) for mark in ".,"}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _encode_letters(self, words: list[str]) -> None:
        """Encode words made of letters in one call, and cut the ids where words end."""
        done = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        places = np.array(done.word_ids, np.int64)
        if not len(places) or places[-1] + 1 != len(words):
            self.known.update((word, self._ids(word)) for word in words)
            return
        ids, width = np.array(done.ids, self.dtype).tobytes(), self.dtype.itemsize
        ends = (np.searchsorted(places, np.arange(len(words)), side="right") * width).tolist()
        self.known.update(zip(words, (ids[a:b] for a, b in zip([0, *ends], ends))))

    def _ends_in_letter(self, stem: str) -> bool:
        """Whether the tokenizer sees a letter last; lower-casing can leave a mark there, as in ``İ``."""
        if stem.isascii() or self.tokenizer.normalizer is None:
            return stem[-1:].isalpha()
        return self.tokenizer.normalizer.normalize_str(stem[-1:])[-1:].isalpha()

    def _learn(self, words: set[str]) -> None:
        """Encode new words; one that ends in a full stop or comma reuses its letters."""
        known, stems = self.known, {}
        for word in words:
            stem = word.lower() if word.isascii() else word
            if stem[-1:] in self.marks and self._ends_in_letter(stem[:-1]):
                stems[word] = stem[:-1], self.marks[stem[-1]]
            else:
                stems[word] = stem, b""
        new = {stem for stem, _ in stems.values() if stem not in known}
        letters = [stem for stem in new if stem.isalpha()]
        for start in range(0, len(letters), 1000):
            self._encode_letters(letters[start : start + 1000])
        known.update((stem, self._ids(stem)) for stem in new if not stem.isalpha())
        known.update((word, known[stem] + mark) for word, (stem, mark) in stems.items())

    def encode(self, text: str) -> bytes:
        """The ids of one text and the end id, as little-endian integers."""
        words = text.replace("\n", " ").split(" ")
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if new := set(words).difference(self.known):
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words)) + self.end


@cache
def shared_encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """One encoder per Python worker, so that its words outlive a task."""
    return WordEncoder(tokenizer_file, end_id)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, add ``end_id`` to each, and write the folder ``path``.

    A null text is empty and becomes the end id alone.  An empty table gives a
    folder without segments.  ``path`` must not exist yet.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer_file, end_id), TaskContext.get().partitionId()
        width, schema = encoder.dtype.itemsize, segment_schema
        ids, texts, size, number, first = [], [], 0, 0, 0

        def segment() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(text) // width for text in texts]))
            row = (part, number, first, size, width, ids, b"".join(texts), ends.low_bits, ends.low, ends.high)
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                ids.append(doc_id)
                texts.append(encoder.encode(text or ""))
                size += len(texts[-1]) // width
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    ids, texts, size, number, first = [], [], 0, number + 1, first + size
        if ids:
            yield segment()

    segment_schema = pa.schema([
        ("part", pa.int32()), ("segment", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
        ("id_bytes", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("token_ids", pa.binary()),
        ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
    ])
    spark = docs.sparkSession
    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    (
        ordered.repartitionByRange("id").sortWithinPartitions("id")
        .mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(f"{path}/{SEGMENTS}")
    )
    # One row per written partition: the ids in all partitions before it.
    sizes = (
        spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/{SEGMENTS}")
        .groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    )
    starts = accumulate((row.n for row in sizes), initial=0)
    spark.createDataFrame(
        [(row.part, start) for row, start in zip(sizes, starts)], "part int, part_start bigint"
    ).coalesce(1).write.parquet(f"{path}/{PARTS}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it in the folder) and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers, the end id last.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                places = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"])
                ends = np.array([*map(places.select, range(places.size))], np.int64)
                ids = np.frombuffer(row["token_ids"], f"<u{row['id_bytes']}").astype("<u4").tobytes()
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["first_token"] + row["part_start"], pa.int64()),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ], names=["doc_id", "start", "token_ids"])

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/{SEGMENTS}")
    parts = spark.read.schema("part int, part_start bigint").parquet(f"{path}/{PARTS}")
    return segments.join(F.broadcast(parts), "part").mapInArrow(
        documents, "doc_id bigint, start bigint, token_ids binary"
    )
