import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from clockwatch.session import configure_session

TABLES = [
    "monitored_servers",
    "server_addresses",
    "probe_sites",
    "service_probes",
    "probe_reports",
    "registration_requests",
    "dns_records",
    "delete_requests",
    "expected_servers",
    "deleted_addresses",
    "probe_keys",
]


def data_dir(name: str) -> str:
    """A folder of the shared test tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clockwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clockwatch-test-ckpt-"))
    configure_session(session)
    yield session


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="clockwatch-test-out-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, date):
        return value
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def multiset(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))
