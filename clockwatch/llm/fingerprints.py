"""Locality-sensitive document fingerprints: a quartile bucket digest.

Every position of a text gives a triplet of bytes (the byte itself and the
ones 3 and 7 places on), which is hashed into one of 128 buckets.  The digest
keeps, for each bucket, which quartile of the text's own bucket counts it
falls into (two bits), and the logarithm of the text's length.  Texts that
share most of their content share most quartiles, so two digests can be
compared without the texts.

A null text is treated as empty.  Equal texts have equal fingerprints; the
empty text has the all-zero one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from clockwatch.llm.texts import slices_by_size, utf8_values

BUCKETS = 128
GAPS = (3, 7)
# Mean quartile difference of two unrelated digests with evenly used quartiles.
UNRELATED_STEP = 1.25
# Each eighth of a doubling in length adds this much difference, up to the limit.
LENGTH_STEP, LENGTH_LIMIT = 1 / 128, 0.25
SLICE_BYTES = 4 << 20


def bucket_counts(texts: list[bytes]) -> np.ndarray:
    """Triplets of each text in each bucket; short texts are padded with zeros."""
    pad = GAPS[-1]
    flat = np.frombuffer((b"\0" * pad).join(texts) + b"\0" * (2 * pad), np.uint8).astype(np.uint32)
    n = len(flat) - pad
    triplets = flat[:n] | flat[GAPS[0] : GAPS[0] + n] << 8 | flat[pad:] << 16
    buckets = (triplets * np.uint32(0x9E3779B1)) >> np.uint32(32 - 7)
    # Positions belong to text 0, its padding, text 1, its padding, and so on.
    lengths = np.full(2 * len(texts), pad)
    lengths[::2] = [len(text) for text in texts]
    owner = np.repeat(np.arange(2 * len(texts)), lengths)
    counts = np.bincount(owner * BUCKETS + buckets, minlength=2 * len(texts) * BUCKETS)
    return counts.reshape(len(texts), 2, BUCKETS)[:, 0]


def digests(texts: list[bytes]) -> list[str]:
    """Fingerprints as hexadecimal text: one byte of length, then the quartiles."""
    if not texts:
        return []
    counts = bucket_counts(texts)
    ranked = np.sort(counts, axis=1)
    codes = sum(
        (counts > ranked[:, BUCKETS * q // 4 - 1, None]).astype(np.uint8) for q in (1, 2, 3)
    )
    packed = codes[:, 0::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
    lengths = np.log2(1 + np.array([len(text) for text in texts], float)) * 8
    rows = np.column_stack([np.minimum(lengths.round(), 255).astype(np.uint8), packed])
    return [row.tobytes().hex() for row in rows]


def likenesses(left: list[str], right: list[str]) -> np.ndarray:
    """1 minus the bounded difference of fingerprint pairs: 1 for equal ones, never below 0."""
    a, b = (
        np.frombuffer(bytes.fromhex("".join(side)), np.uint8).reshape(len(side), -1)
        for side in (left, right)
    )
    length = np.abs(a[:, 0].astype(int) - b[:, 0])
    p, q = (
        np.stack([side[:, 1:] >> shift & 3 for shift in (6, 4, 2, 0)], axis=2).astype(int)
        for side in (a, b)
    )
    apart = np.abs(p - q).sum(axis=(1, 2))
    # Short texts use few buckets, so they are unrelated at a smaller distance.
    most = np.minimum(UNRELATED_STEP * BUCKETS, np.maximum(p, q).sum(axis=(1, 2)))
    difference = apart / np.maximum(most, 1) + np.minimum(length * LENGTH_STEP, LENGTH_LIMIT)
    return 1 - np.minimum(difference, 1)


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Column function: the fingerprint of a text column."""
    texts = utf8_values(text)
    return pa.array(
        [digest for part in slices_by_size(texts, SLICE_BYTES) for digest in digests(part)],
        pa.string(),
    )


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Column function: how alike two fingerprints are, 0 to 1; null if either is null."""
    pairs = list(zip(left.to_pylist(), right.to_pylist()))
    both = [i for i, (a, b) in enumerate(pairs) if a and b]
    out: list[float | None] = [None] * len(pairs)
    if both:
        values = likenesses([pairs[i][0] for i in both], [pairs[i][1] for i in both])
        for i, value in zip(both, values.tolist()):
            out[i] = value
    return pa.array(out, pa.float64())
