"""Time bucketing that does not depend on the session time zone.

Buckets are aligned to the Unix epoch in UTC, computed on microseconds,
so an hour or minute bucket is the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US


def floor_time(ts: Column, width_us: int) -> Column:
    """Floor a timestamp to an epoch-aligned bucket of ``width_us`` microseconds."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def hour_start(ts: Column) -> Column:
    return floor_time(ts, HOUR_US)


def minute_start(ts: Column) -> Column:
    return floor_time(ts, MINUTE_US)


def micros(td: timedelta) -> int:
    return int(td.total_seconds() * 1_000_000)


def minutes_between(t0: Column, t1: Column) -> Column:
    """Exact minutes from ``t0`` to ``t1`` as a double."""
    return (F.unix_micros(t1) - F.unix_micros(t0)).cast("double") / F.lit(60e6)


def plus_micros(ts: Column, us: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(us))
