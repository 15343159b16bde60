"""Owner identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def uuid_canonical(text: Column) -> Column:
    """Lower-case UUID in 8-4-4-4-12 form (input in any case); null otherwise."""
    lowered = F.lower(text)
    return F.when(lowered.rlike(rf"\A{UUID_PATTERN}\z"), lowered)


def uuid_text(owner: str) -> str:
    """Validate an owner argument and return it in lower case."""
    import re

    if owner is None or not re.fullmatch(UUID_PATTERN, owner.lower()):
        raise ValueError(f"owner must be a UUID, got {owner!r}")
    return owner.lower()
