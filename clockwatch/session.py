"""Session settings the library relies on.

All timestamps are UTC instants.  Text renderings (ISO 8601 strings, UTC
dates for partitioning) are computed in the session time zone, so the
session is pinned to UTC before any query runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime SQL settings: UTC rendering, adaptive execution with skew handling,
# microsecond Parquet timestamps (INT96 carries no usable statistics), and the
# last value of a repeated key in JSON, as most parsers have it.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the queries need and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster uses for checkpoints and scratch tables.

    Jobs that must cut lineage (id assignment, iterative rounds) write there.
    The folder must be on storage every executor can reach, so it is never
    invented here; configure ``spark.checkpoint.dir`` for the session.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise ValueError("spark.checkpoint.dir is not set for this session")
    return path
