"""farebox: trip-record analytics on Spark.

Loads raw taxi trip records of several fleets, validates them into one typed
table of clean trips, attaches pickup and drop-off zones, and answers volume,
fare, passenger, anomaly, flow-graph and model questions over them.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can push filters to the scan, prune columns and pick
join strategies.
"""

__version__ = "0.1.0"
