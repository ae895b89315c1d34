"""cinemetric: Spark-native analytics for rated catalogues, key-value operation logs
and labelled metric samples.

Every operator is a function from DataFrame to DataFrame built from Spark's own
expressions, so Catalyst can prune columns, push filters into the scan and plan the
shuffles. Reports (``cinemetric.plans``) compose the operators; jobs write their
tables under a directory the caller names.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
