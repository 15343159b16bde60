"""A table set survives a round trip through an embedded in-memory database."""

from clockwatch.sources.jdbc import read_jdbc, write_jdbc
from clockwatch.sources.tables import read_tables
from tests.conftest import data_dir, multiset, rows_of

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_round_trip(spark):
    try:
        spark._jvm.java.lang.Class.forName(DERBY["driver"])
    except Exception:
        import pytest

        pytest.skip("embedded Derby driver not on the classpath")
    url = "jdbc:derby:memory:clockwatch_roundtrip;create=true"
    t = read_tables(spark, data_dir("sf0.001"))
    write_jdbc(t, url, DERBY)
    back = read_jdbc(spark, url, DERBY, num_partitions=4)
    for name, df in t.by_name().items():
        assert back.by_name()[name].schema.simpleString() == df.schema.simpleString(), name
        assert multiset(rows_of(back.by_name()[name])) == multiset(rows_of(df)), name
    assert back.probes.rdd.getNumPartitions() == 4
