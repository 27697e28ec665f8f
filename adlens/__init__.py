"""adlens: mobile advertising log analytics as composable Spark DataFrame jobs.

Raw bid-log lines become a typed ad log; the log feeds funnel reports by region,
carrier, network, device, operating system, channel and app; events are tagged
and the tags summed into user profiles; device ids seen together are merged into
users with connected components; stored reverse-geocoder answers give business
areas and point-of-interest counts.  Every function maps DataFrames to
DataFrames and stays inside Spark's built-in expressions.
"""

__all__ = ["schema"]
