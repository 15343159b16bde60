"""Text columns inside Arrow tasks.

Words are runs of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), which is
how ``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# The same words as a Java regular expression, for SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8_values(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null becomes the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def slices_by_size(texts: list[bytes], most_bytes: int) -> Iterator[list[bytes]]:
    """Consecutive slices of about ``most_bytes``; a longer text has its own slice."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most_bytes:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]
