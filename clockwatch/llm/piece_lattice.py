"""SentencePiece encoding and decoding by joins to the piece table.

The substrings of a word that are pieces are the edges of its lattice.  They are
found by joining the table of piece beginnings once for each length: a substring
stays in the join as long as it begins a piece.  The best path to each position
then follows from those before it (Viterbi), for many words in one step.

Each distinct word of a few hundred texts is encoded once.  The piece table has the
size of the vocabulary and goes to every worker; texts stay where they were read,
so nothing is shuffled and no dictionary grows with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from clockwatch.llm.pieces import Pieces

# Words are cut where no piece reaches across: at spaces, and between letters and other characters.
WORD = regex.compile(r" *[\p{L}\p{M}]+| *[^\p{L}\p{M} \n]+| +|\n")
# A text's parts each follow a space; of several spaces the others belong to the part.
PART = re.compile(r" ( *[^ ]*)")
# Texts and ids that a worker has in hand at once, beside the batch it was given.
TEXT_BYTES_AT_ONCE = 4_000_000
IDS_AT_ONCE = 500_000
# Characters whose edges are held at once; a longer word is taken by itself.
LATTICE_CHARACTERS = 100_000
CHARACTER_BITS = 21


class PieceTable:
    """Beginnings of pieces, keyed by the beginning one character shorter and the last character."""

    def __init__(self, pieces: Pieces) -> None:
        rows = {"": 0}
        for piece in pieces.ids:
            if WORD.fullmatch(piece) is None:
                raise ValueError(f"piece {piece!r} reaches over two words")
            for end in range(1, len(piece) + 1):
                rows.setdefault(piece[:end], len(rows))
        keys = np.array([rows[text[:-1]] << CHARACTER_BITS | ord(text[-1]) for text in rows if text], np.int64)
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], (order + 1).astype(np.int32)
        # The last row stands for a character without a piece.
        self.unknown, self.longest = len(rows), pieces.longest
        self.ids = np.array([*(pieces.ids.get(text, -1) for text in rows), -1], np.int32)
        self.scores = np.array([*(pieces.scores.get(text, -np.inf) for text in rows), pieces.unknown_score])
        self.byte_ids = np.array(pieces.byte_ids, np.int32)

    def _edges(self, characters: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """The table row of the piece that ends at each character, by length, longest first; 0 for none."""
        edges = np.zeros((len(characters), self.longest), np.int32)
        start, row = np.arange(len(characters)), np.zeros(len(characters), np.int64)
        for length in range(1, self.longest + 1):
            inside = start + length <= word_ends[start]
            start, row = start[inside], row[inside]
            key = row << CHARACTER_BITS | characters[start + length - 1]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[place] == key
            start, row = start[found], self.rows[place[found]].astype(np.int64)
            edges[start + length - 1, -length] = row
        edges[self.ids[edges[:, -1]] < 0, -1] = self.unknown
        return edges

    def _best_paths(self, words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, end to end, and how many each has; longer words come first.

        On equal scores the longer last piece wins.
        """
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        edges = self._edges(characters, np.repeat(ends, lengths))
        # Scores of the best paths to the start of each word and behind each of its characters.
        first = starts + np.arange(len(words))
        best, taken = np.zeros(len(characters) + len(words)), np.zeros(len(characters), np.int64)
        reaching = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="right")
        for end in range(1, lengths[0] + 1):
            n, most = reaching[end], min(end, self.longest)
            here, last = first[:n] + end, starts[:n] + end - 1
            scores = best[here[:, None] - np.arange(most, 0, -1)] + self.scores[edges[last, self.longest - most :]]
            choice = scores.argmax(1)
            best[here], taken[last] = scores[np.arange(n), choice], most - choice
        on_path, last = np.zeros(len(characters), bool), ends - 1
        while len(last):
            on_path[last] = True
            before = last - taken[last]
            inside = before >= starts
            last, starts = before[inside], starts[inside]
        places = np.flatnonzero(on_path)
        ids = self.ids[edges[places, -taken[places]]]
        # A character without a piece is spelled by one byte piece for each of its bytes.
        strange = characters[places]
        widths = np.where(ids < 0, 1 + (strange > 0x7F) + (strange > 0x7FF) + (strange > 0xFFFF), 1)
        spelled = strange[ids < 0].astype("<u4").tobytes().decode("utf-32-le").encode()
        before = np.concatenate([[0], np.cumsum(widths)])[np.searchsorted(places, np.concatenate([[0], ends]))]
        ids = np.repeat(ids, widths)
        ids[ids < 0] = self.byte_ids[np.frombuffer(spelled, np.uint8)]
        return ids, np.diff(before)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """The ids of each word as the bytes of 32-bit integers."""
        lengths = np.array([*map(len, words)], np.int64)
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        done = [
            self._best_paths([words[i] for i in order[a:b].tolist()], lengths[a:b])
            for a, b in _slices(lengths, LATTICE_CHARACTERS)
        ]
        ids, sizes = (np.concatenate(column) for column in zip(*done))
        return _cut(ids, sizes).take(pa.array(np.argsort(order)))

    def encode(self, texts: list[str | None]) -> pa.Array:
        """The list of ids of each text; null and empty texts have none."""
        parts, ends = [], [0]
        for text in texts:
            if text:
                parts += PART.findall(" " + text) if "  " in text or text[0] == " " else text.split(" ")
            ends.append(len(parts))
        if not parts:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        distinct = pa.array(parts, pa.string()).dictionary_encode()
        words, cuts = [], [0]
        for part in _strings(distinct.dictionary):
            if part.isalpha():
                words.append(" " + part)
            else:
                words += WORD.findall(" " + part)
            cuts.append(len(words))
        words = pa.array(words, pa.string()).dictionary_encode()
        ids, places = _joined(self._encode_words(_strings(words.dictionary)).take(words.indices))
        sizes = np.diff(places[cuts])
        ids, places = _joined(_cut(ids, sizes).take(distinct.indices))
        return pa.ListArray.from_arrays(pa.array(places[ends]), pa.array(ids))


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Start and end of consecutive slices whose sizes add up to about ``most``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    return pairwise([0, *cuts.tolist(), len(sizes)])


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


def _cut(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive ids as one binary value for each size."""
    places = np.concatenate([[0], np.cumsum(sizes)]) * 4
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(ids)]
    )


def _joined(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all binary values, end to end, and where each value starts, with the end."""
    _, places, ids = values.buffers()
    places = np.frombuffer(places, np.int32)[: len(values) + 1] // 4
    return np.frombuffer(ids, np.int32)[: places[-1]], places


def encode(
    docs: DataFrame, pieces: Pieces, text_col: str = "text", result_col: str = "piece_ids"
) -> DataFrame:
    """Add the piece ids of each text; null and empty texts have none.

    All columns and rows are kept, repeated ones too.  A column already named
    ``result_col`` is replaced.
    """
    docs = docs.drop(result_col)
    schema = StructType([*docs.schema.fields, StructField(result_col, ArrayType(IntegerType()))])
    table = docs.sparkSession.sparkContext.broadcast(PieceTable(pieces))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy().astype(np.int64)
            for start, end in _slices(sizes, TEXT_BYTES_AT_ONCE):
                part = batch.slice(start, end - start)
                lists = table.value.encode(part[text_col].to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], schema.names)

    # Not a function of a column: that would be computed again for every column made from its result.
    return docs.mapInArrow(encoded, schema)


def decode(df: DataFrame, pieces: Pieces, ids_col: str = "piece_ids", result_col: str = "decoded") -> DataFrame:
    """Add the text that a list of piece ids stands for; null gives null."""
    texts = pieces.texts()
    table = df.sparkSession.sparkContext.broadcast([texts.get(i, b"") for i in range(max(texts) + 1)])

    def spelled(lists: pa.Array, known: pa.Array) -> Iterator[str | None]:
        """Each text without the space that it was given in front."""
        _, places, letters = known.take(lists.flatten()).buffers()
        ends = np.frombuffer(places, np.int32)
        start = 0
        for size in lists.value_lengths().to_pylist():
            stop = start + (size or 0)
            yield None if size is None else str(letters[ends[start] : ends[stop]], "utf-8", "replace")[1:] if size else ""
            start = stop

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        known = pa.array(table.value, pa.binary())
        sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return pa.concat_arrays([
            pa.array(spelled(lists.slice(start, end - start), known), pa.string())
            for start, end in _slices(sizes, IDS_AT_ONCE)
        ])

    return df.withColumn(result_col, decoded(F.col(ids_col)))
