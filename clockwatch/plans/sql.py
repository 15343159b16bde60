"""Plain SQL statements of query results, for checking the DataFrame plans.

Each ``<query>.sql`` file beside this module states, in DuckDB's dialect
over the stored tables registered under their own names, what one query
returns for its standard arguments (owner and address of the first
registered server, report time 2026-06-01T00:00:00Z).  ``address_order.sql``
is shared: it gives every stored address a text key in address order.
"""

from __future__ import annotations

from importlib import resources

_SAME_ADDRESS = "AND d.address = (SELECT address FROM server_addresses WHERE server_address_id = 1)"
_SAME_NAME = "AND d.dns_name = (SELECT dns_name FROM monitored_servers WHERE server_id = 1)"

# Queries whose statement is another query's file, with one more filter or
# none (the streaming forms end equal to their batch queries).
_VARIANTS = {
    "server_history": ("server_history", ""),
    "server_history_by_address": ("server_history", _SAME_ADDRESS),
    "server_history_by_name": ("server_history", _SAME_NAME),
    "stream_latest_probe_time": ("latest_probe_time", ""),
    "stream_unanswered_probes": ("unanswered_probes", ""),
    "stream_most_recent_probes": ("most_recent_probes", ""),
}

# register_views: the row count of every registered name.
_VIEW_COUNT_SOURCES = [
    ("monitored_servers", "monitored_servers"),
    ("server_addresses", "server_addresses"),
    ("probe_sites", "probe_sites"),
    ("service_probes", "service_probes"),
    ("unanswered_probes", None),
    ("sorted_utc_offsets", None),
    ("probe_history", None),
    ("latest_probe_time", None),
    ("most_recent_probes", None),
]


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    names = {
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "address_order.sql"
    }
    return sorted(names | set(_VARIANTS) | {"register_views"})


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _view_counts() -> str:
    parts = []
    for view, table in _VIEW_COUNT_SOURCES:
        source = table if table else f"({_strip_comments(query_sql(view))})"
        parts.append(f"SELECT '{view}' AS view_name, count(*) AS n_rows FROM {source} AS v")
    return "-- Row count of every registered table and view.\n" + "\nUNION ALL\n".join(parts)


def query_sql(name: str) -> str:
    """The statement for query ``name`` with shared parts filled in."""
    if name == "register_views":
        return _view_counts()
    base, extra = _VARIANTS.get(name, (name, ""))
    text = _read(base)
    return text.format(address_order=_read("address_order"), extra_filter=extra)
