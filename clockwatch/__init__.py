"""Batch and streaming analytics for fleets of monitored NTP time servers.

The registry (servers and their IP addresses), the probe sites and the probe
store are ordinary Spark DataFrames.  Every query is a function from
DataFrames to a DataFrame, so Catalyst plans the joins, pushes the filters
into the Parquet scans and decides how to shuffle.
"""

from clockwatch.model import Tables
from clockwatch.session import configure_session

__all__ = ["Tables", "configure_session"]
