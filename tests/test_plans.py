"""Physical plans: pruned scans, top-k without a full sort, no Python UDFs."""

from clockwatch.operators.joins import join_dimension
from clockwatch.plans import history, rankings, statistics, views
from clockwatch.sources.tables import read_tables
from tests.conftest import data_dir, multiset, rows_of


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_pushes_the_window_into_the_scan(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    owner = t.servers.where("server_id = 1").first().owner_id
    plan = _plan(history.server_history(t, owner, 604800, "2026-06-01T00:00:00Z"))
    assert "GreaterThanOrEqual(probe_date" in plan
    assert "BroadcastHashJoin" in plan


def test_top_k_and_no_python(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    assert "TakeOrderedAndProject" in _plan(views.most_recent_probes(t))
    for df in (views.sorted_utc_offsets(t), rankings.most_recent_probes_per_owner(t),
               statistics.offset_quantiles_by_address(t)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in _plan(rankings.most_recent_probes_per_owner(t))


def test_hot_key_split_equals_plain_join(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    dim = t.addresses.select("server_address_id", "address")
    plain = t.probes.join(dim, "server_address_id")
    for how in ("inner", "left", "left_anti"):
        split = join_dimension(t.probes, dim, "server_address_id", how, broadcast_rows=20, hot_rows=1000)
        assert "Union" in _plan(split)
        plain = t.probes.join(dim, "server_address_id", how)
        assert multiset(rows_of(split)) == multiset(rows_of(plain))


def test_large_registry_path_gives_the_same_rankings(spark, monkeypatch):
    t = read_tables(spark, data_dir("odd"))
    small = [multiset(rows_of(f(t))) for f in (rankings.most_recent_probes_per_owner,
                                               rankings.largest_offsets_per_owner,
                                               rankings.latest_probe_per_address)]
    monkeypatch.setattr(rankings, "BROADCAST_ROWS", 20)
    monkeypatch.setattr("clockwatch.operators.joins.BROADCAST_ROWS", 20)
    monkeypatch.setattr("clockwatch.operators.joins.HOT_KEY_ROWS", 1000)
    assert "Union" in _plan(rankings.largest_offsets_per_owner(t))
    large = [multiset(rows_of(f(t))) for f in (rankings.most_recent_probes_per_owner,
                                               rankings.largest_offsets_per_owner,
                                               rankings.latest_probe_per_address)]
    assert small == large


def test_rankings_sort_probes_before_names_are_joined(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    for ranked in (rankings.largest_offsets_per_owner(t), rankings.most_recent_probes_per_owner(t)):
        assert "WindowGroupLimit [server_address_id" in _plan(ranked)
