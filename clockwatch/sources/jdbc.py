"""Reading and writing the four tables through JDBC.

The probe table is read in parallel: Spark splits the id range
``[min, max]`` of ``probe_attempt_id`` into ``num_partitions`` ranges, one
query each.  Dimensions are read in one query.  ``read_jdbc`` is for tables
written by ``write_jdbc``; ``read_source_jdbc`` reads the monitoring service's own
database, whose names and types ``clockwatch.sources.database`` converts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clockwatch.model import ADDRESSES, PROBES, SCHEMAS, SERVERS, SITES, Tables
from clockwatch.session import configure_session
from clockwatch.functions.timefmt import utc_date


def _typed(df: DataFrame, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    cols = {c.lower(): c for c in df.columns}
    out = []
    for field in schema.fields:
        if field.name == "probe_date" and "probe_date" not in cols:
            out.append(utc_date(F.col(cols["time_request_sent"])).alias("probe_date"))
        else:
            out.append(F.col(cols[field.name.lower()]).cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_source_jdbc(
    spark: SparkSession, url: str, properties: dict[str, str], num_partitions: int = 64
) -> dict[str, DataFrame]:
    """The four tables by name with the database's own columns; probes read in ``num_partitions`` id ranges."""
    configure_session(spark)
    sources = {name: spark.read.jdbc(url, name, properties=properties) for name in SCHEMAS}
    lo, hi = spark.read.jdbc(
        url,
        f'(SELECT MIN("probe_attempt_id") AS lo, MAX("probe_attempt_id") AS hi FROM {PROBES}) b',
        properties=properties,
    ).first() or (None, None)
    if lo is not None:
        sources[PROBES] = spark.read.jdbc(
            url,
            PROBES,
            column="probe_attempt_id",
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=num_partitions,
            properties=properties,
        )
    return sources


def read_jdbc(
    spark: SparkSession, url: str, properties: dict[str, str], num_partitions: int = 64
) -> Tables:
    """The four tables, written by ``write_jdbc``, with their stored types."""
    sources = read_source_jdbc(spark, url, properties, num_partitions)
    return Tables(*(_typed(sources[name], name) for name in (SERVERS, ADDRESSES, SITES, PROBES)))


def write_jdbc(
    t: Tables, url: str, properties: dict[str, str], mode: str = "errorifexists", batch_size: int = 10_000
) -> None:
    """Write the four tables (probes without the derived ``probe_date``)."""
    for name, df in t.by_name().items():
        if name == PROBES:
            df = df.drop("probe_date")
        df.write.option("batchsize", batch_size).jdbc(url, name, mode=mode, properties=properties)
