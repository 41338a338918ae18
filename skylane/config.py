"""Tunable parameters of the congestion tracker, in one frozen object.

Defaults are the values the tracker has always used: a 50 km catchment,
one-minute windows, the traffic-flag thresholds, the score weights, a
three-minute holding gap and a two-minute freshness limit for the
dashboard tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone


@dataclass(frozen=True)
class Box:
    """A latitude/longitude box, all bounds inclusive."""

    lamin: float
    lamax: float
    lomin: float
    lomax: float


@dataclass(frozen=True)
class TrackerConfig:
    # geometry
    radius_km: float = 50.0
    earth_radius_km: float = 6371.0
    # windows
    window_seconds: int = 60
    # traffic flags (metres, metres per second, kilometres)
    low_altitude_m: float = 5000.0
    climb_rate_ms: float = 1.0
    arrival_altitude_m: float = 500.0
    departure_altitude_m: float = 2000.0
    holding_min_altitude_m: float = 1000.0
    holding_max_altitude_m: float = 4000.0
    holding_max_rate_ms: float = 2.0
    holding_max_distance_km: float = 35.0
    runway_altitude_m: float = 1500.0
    # congestion score weights
    w_inbound: float = 2.0
    w_outbound: float = 1.5
    w_holding: float = 2.5
    w_runway: float = 1.0
    w_aircraft: float = 0.5
    # state tracking
    holding_gap: timedelta = timedelta(minutes=3)
    visit_gap: timedelta = timedelta(minutes=10)
    freshness: timedelta = timedelta(minutes=2)
    # coverage of the feed poller
    coverage_boxes: tuple = (Box(44.5, 50.0, 5.0, 18.5),)
    # a literal per-airport expression is used up to this many tracked
    # airports; beyond it the nearest-airport search switches to a grid join
    max_literal_airports: int = 24
    # time bucket used to split scans that compare consecutive reports of a key
    scan_bucket: timedelta = timedelta(minutes=1)
    # tasks that share such a scan; unset, Spark's shuffle settings decide
    scan_tasks: int | None = None


DEFAULT_CONFIG = TrackerConfig()

# Default "now" for the dashboard tables and the default chart range.
DEFAULT_AS_OF = datetime(2026, 5, 18, 5, 0, 0, tzinfo=timezone.utc)
DEFAULT_RANGE = (
    datetime(2026, 5, 18, 4, 20, 0, tzinfo=timezone.utc),
    datetime(2026, 5, 18, 5, 20, 0, tzinfo=timezone.utc),
)
# The time range that a repair of the stored window results covers by default.
DEFAULT_REPAIR = (
    datetime(2026, 5, 18, 5, 0, 0, tzinfo=timezone.utc),
    datetime(2026, 5, 18, 9, 0, 0, tzinfo=timezone.utc),
)

# Dashboard colour bands: (lower bound inclusive, label), ascending.
SCORE_BANDS = ((None, "green"), (30.0, "yellow"), (50.0, "orange"), (70.0, "red"))
RUNWAY_BANDS = ((None, "green"), (5.0, "yellow"), (10.0, "red"))
HOLDING_BANDS = ((None, "yellow"), (5.0, "orange"), (10.0, "red"))
