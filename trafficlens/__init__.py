"""trafficlens: hotspot and congestion analytics for geotagged traffic tickets, on Spark.

The library turns a ticket feed into enforcement priorities: density clusters of parking
tickets, road and point-of-interest context, a traffic disruption index, BPR delay and cost
estimates, forecasts of hourly ticket volume, clearance scenarios and tow-truck routes.
Every job is a DataFrame-to-DataFrame function, so Catalyst plans it and it scales with
the cluster.
"""

__version__ = "0.1.0"
