"""Reading and writing a table set.

A table set is a folder holding ``<name>.parquet`` for each stored table (a
file or a folder of part files).  Tables are read with their declared
schemas; nothing is inferred.  Probes are written partitioned by
``probe_date`` with microsecond timestamps, so date filters prune whole
folders and time filters reach the row-group statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clockwatch.model import (
    ADDRESSES,
    INPUT_SCHEMAS,
    PROBES,
    PROBE_COLUMNS,
    SCHEMAS,
    SERVERS,
    SITES,
    Tables,
)
from clockwatch.session import configure_session


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def _type_text(dtype) -> str:
    return dtype.simpleString()


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Fail with a message naming table and column when ``found`` does not fit."""
    by_name = {f.name: f for f in found.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise ValueError(f"table {name}: column {field.name} is missing")
        got = by_name[field.name].dataType
        if got != field.dataType:
            raise ValueError(
                f"table {name}: column {field.name} has type {_type_text(got)}, "
                f"declared {_type_text(field.dataType)}"
            )


def read_table(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """One stored table with its declared schema.

    With ``validate`` the file schema (Parquet footers only) is compared with
    the declared one first.
    """
    schema = SCHEMAS.get(name) or INPUT_SCHEMAS[name]
    path = table_path(root, name)
    if validate:
        check_schema(name, spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, root: str, validate: bool = False) -> Tables:
    """The four stored tables of the set at ``root``."""
    configure_session(spark)
    return Tables(
        servers=read_table(spark, root, SERVERS, validate),
        addresses=read_table(spark, root, ADDRESSES, validate),
        sites=read_table(spark, root, SITES, validate),
        probes=read_table(spark, root, PROBES, validate),
    )


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw batch input (probe reports, requests, DNS records...)."""
    configure_session(spark)
    return read_table(spark, root, name)


def empty_tables(spark: SparkSession) -> Tables:
    """A table set with no rows."""
    configure_session(spark)

    def empty(name: str) -> DataFrame:
        return spark.createDataFrame([], SCHEMAS[name])

    return Tables(empty(SERVERS), empty(ADDRESSES), empty(SITES), empty(PROBES))


def _probe_rows(probes: DataFrame) -> DataFrame:
    return probes.select(*PROBE_COLUMNS)


def write_probes(probes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write probes partitioned by UTC send date, clustered by address and time.

    Rows are range-partitioned on (date, address, time) so each task writes
    a few date folders of sorted rows and a hot address spreads over several
    tasks instead of one.
    """
    spark = probes.sparkSession
    configure_session(spark)
    (
        _probe_rows(probes)
        .repartitionByRange("probe_date", "server_address_id", "time_request_sent")
        .sortWithinPartitions("probe_date", "server_address_id", "time_request_sent")
        .write.mode(mode)
        .partitionBy("probe_date")
        .parquet(path)
    )


def append_probes(probes: DataFrame, root: str) -> None:
    """Append probe rows to the store of the table set at ``root``."""
    write_probes(probes, table_path(root, PROBES), mode="append")


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Write one table of a set; probes are partitioned, dimensions are not."""
    if name == PROBES:
        write_probes(df, table_path(root, name))
    else:
        df.select(*SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(
            table_path(root, name)
        )


def write_tables(tables: Tables, root: str, names: tuple[str, ...] | None = None) -> None:
    """Write a table set (or the named tables of it) to a new folder."""
    for name, df in tables.by_name().items():
        if names is None or name in names:
            write_table(df, root, name)


def same_path(a: str, b: str) -> bool:
    return a.rstrip("/") == b.rstrip("/")


def require_new_location(source_root: str, target_root: str) -> None:
    """Refuse to write a table set over the set being read."""
    if same_path(source_root, target_root):
        raise ValueError("the output table set must not be the input table set")


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))
