"""skylane: airport congestion analytics on Spark.

Aircraft position reports are parsed, assigned to their nearest tracked
airport, classified into traffic flags and aggregated per airport over
one-minute windows. The same DataFrame functions serve batch jobs,
Structured Streaming jobs and dashboard queries over the stored result
tables.
"""

from skylane.config import TrackerConfig, DEFAULT_CONFIG

__all__ = ["TrackerConfig", "DEFAULT_CONFIG"]
