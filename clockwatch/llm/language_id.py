"""Language identification by prediction with partial matching.

For every language a byte model counts which byte followed each context of
0 to ``ORDER`` bytes.  The cost of a byte is the length of its code: the
longest known context that has seen the byte codes it, and every longer known
context that has not charges an escape.  The counts are frozen after training,
so a text's cost is the sum over its bytes of a function of ``ORDER`` + 1
neighbouring bytes.  The language with the shortest code wins.

Training takes about ``texts_per_language`` texts of each language, chosen by
a hash of the text, so the model's size does not grow with the table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockwatch.llm.texts import slices_by_size, utf8_values

ORDER = 3
UNDETERMINED = "und"
SLICE_BYTES = 1 << 20
TRAINING_PARTS = 8
WORD_CHARACTERS = re.compile(r"[^\W\d_]+")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; signs for numbers such as ½ or Ⅷ are none."""
    return any(any(map(str.isalpha, run[0])) for run in WORD_CHARACTERS.finditer(text))


def packed_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``ORDER`` before it as one integer, and each text's length.

    Texts start after a run of line feeds.
    """
    start = b"\n" * ORDER
    flat = np.frombuffer(b"".join(start + text for text in texts), np.uint8).astype(np.uint32)
    grams = flat[ORDER:].copy()
    for back in range(1, ORDER + 1):
        grams |= flat[ORDER - back : len(flat) - back] << np.uint32(8 * back)
    lengths = np.array([len(text) for text in texts])
    # Drop the positions where the next text's starting run is the last byte.
    inside = np.ones(len(grams) + ORDER, bool)
    starts = np.cumsum(lengths + ORDER)[:-1]
    for step in range(ORDER):
        inside[starts - ORDER + step] = False
    return grams[inside[: len(grams)]], lengths


@dataclass(frozen=True)
class ContextTree:
    """Code lengths of one language: per order, the known grams and contexts, sorted."""

    grams: list[np.ndarray]
    gram_bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escape_bits: list[np.ndarray]

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build all orders from the counts of the longest grams."""
        tree = cls([], [], [], [])
        for order in range(ORDER + 1):
            known, place = np.unique(grams & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            times = np.bincount(place, weights=counts)
            contexts, place = np.unique(known >> np.uint32(8), return_inverse=True)
            distinct = np.bincount(place)
            total = np.bincount(place, weights=times) + distinct
            tree.grams.append(known)
            tree.gram_bits.append(np.log2(total[place] / times))
            tree.contexts.append(contexts)
            tree.escape_bits.append(np.log2(total / distinct))
        return tree

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each gram after the bytes before it."""
        bits = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            short = grams[open_] & np.uint32((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(self.grams[order], short), len(self.grams[order]) - 1)
            seen = self.grams[order][at] == short
            bits[open_[seen]] += self.gram_bits[order][at[seen]]
            open_, context = open_[~seen], short[~seen] >> np.uint32(8)
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            bits[open_] += np.where(self.contexts[order][at] == context, self.escape_bits[order][at], 0)
        bits[open_] += 8
        return bits


def train(labelled: DataFrame, text_col: str, language_col: str, texts_per_language: int = 400) -> dict[str, ContextTree]:
    """Fit one context tree per language from a bounded sample of labelled texts.

    Rows with a null text or language are ignored.  Repeated texts count once.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).where(
        "text IS NOT NULL AND language IS NOT NULL"
    )
    # Copies have one hash, so the share is of a language's distinct texts.
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    sizes = hashed.select("language", "hash").distinct().groupBy("language").count()
    share = F.lit(float(texts_per_language)) / F.col("count")
    place = F.pmod("hash", F.lit(1_000_003)) / 1_000_003.0
    sample = hashed.join(F.broadcast(sizes), "language").where(place < share).select("language", "text", "hash").distinct()
    # A language's texts meet in a few tasks, which count their common grams once.
    sample = sample.repartition("language", F.pmod("hash", F.lit(TRAINING_PARTS)))

    def count(batches):
        for batch in batches:
            languages = np.array(batch["language"].to_pylist(), object)
            texts = utf8_values(batch["text"])
            for language in set(languages.tolist()):
                own = [texts[i] for i in np.flatnonzero(languages == language)]
                grams, counts = np.unique(packed_grams(own)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "language": pa.array([language] * len(grams), pa.string()),
                    "gram": grams.astype(np.int64), "n": counts.astype(np.int64),
                })

    counted = sample.mapInArrow(count, "language string, gram bigint, n bigint")
    table = counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    return {
        str(language): ContextTree.from_counts(
            part["gram"].to_numpy(np.uint32), part["n"].to_numpy(float)
        )
        for language, part in sorted(table.groupby("language"), key=lambda item: item[0])
    }


def total_bits(texts: list[bytes], trees: list[ContextTree]) -> np.ndarray:
    """Code length of each text under each tree."""
    grams, lengths = packed_grams(texts)
    distinct, place = np.unique(grams, return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), lengths)
    return np.column_stack([
        np.bincount(owner, weights=tree.code_lengths(distinct)[place], minlength=len(texts))
        for tree in trees
    ])


def add_language(
    df: DataFrame, trees: dict[str, ContextTree], text_col: str = "text", result_col: str = "language"
) -> DataFrame:
    """Add a struct column: the language, its probability among the learned ones, bits per byte.

    The probability takes all languages as equally likely beforehand.  A null
    text, a text without any letter, or a model without languages gives
    ``und`` with probability 0.  Equal code lengths go to the first language
    in name order.  A column already named ``result_col`` is replaced.
    """
    names, models = list(trees), df.sparkSession.sparkContext.broadcast(list(trees.values()))

    @F.arrow_udf("struct<language: string, probability: double, bits_per_byte: double>")
    def predicted(column: pa.Array) -> pa.Array:
        texts = utf8_values(column)
        out = []
        for part in slices_by_size(texts, SLICE_BYTES) if names else [texts]:
            bits = total_bits(part, models.value) if names else None
            for i, text in enumerate(part):
                if not names or not has_letter(text.decode("utf-8", "replace")):
                    out.append((UNDETERMINED, 0.0, None))
                    continue
                best = int(bits[i].argmin())
                odds = np.exp2(np.maximum(bits[i, best] - bits[i], -1000)).sum()
                out.append((names[best], 1 / odds, bits[i, best] / len(text)))
        return pa.array(
            [dict(zip(("language", "probability", "bits_per_byte"), row)) for row in out],
            pa.struct([("language", pa.string()), ("probability", pa.float64()), ("bits_per_byte", pa.float64())]),
        )

    return df.withColumn(result_col, predicted(F.col(text_col)))
