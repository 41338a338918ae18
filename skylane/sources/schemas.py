"""Explicit schemas of every table the tracker reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, I, L, B, TS = StringType(), DoubleType(), IntegerType(), LongType(), BooleanType(), TimestampType()

POSITION_MESSAGES = _s(("seq", L), ("observed_at", TS), ("received_at", TS), ("feed_partition", I),
                       ("msg_key", S), ("value", S))

FEED_STATES = _s(("poll_id", L), ("polled_at", TS), ("id", S), ("callsign", S), ("originCountry", S),
                 ("timePosition", TS), ("location", _s(("lat", D), ("lon", D))),
                 ("barometricAltitude", D), ("geometricAltitude", D), ("velocity", D), ("heading", D),
                 ("verticalRate", D), ("onGround", B), ("sensors", ArrayType(I, True)))

REGISTRATIONS = _s(("icao24", S), ("typecode", S), ("operatoricao", S), ("built", S))
AIRCRAFT_METADATA = REGISTRATIONS

AIRPORTS = _s(("icao_code", S), ("name", S), ("city", S), ("country", S), ("latitude", D),
              ("longitude", D), ("radius_km", D), ("tracked_ord", I))

AIRPORT_METRICS = _s(("airport_icao", S), ("window_start", TS), ("window_end", TS),
                     ("inbound_count", I), ("outbound_count", I), ("arrivals", I), ("departures", I),
                     ("holding_count", I), ("runway_load", I), ("congestion_score", D), ("created_at", TS))

CONGESTION_HISTORY = _s(("airport_icao", S), ("ts", TS), ("congestion_score", D),
                        ("inbound_count", I), ("holding_count", I))

INBOUND_AIRCRAFT = _s(("icao24", S), ("airport_icao", S), ("callsign", S), ("latitude", D),
                      ("longitude", D), ("altitude_m", D), ("velocity_ms", D), ("heading", D),
                      ("on_ground", B), ("distance_km", D), ("last_seen", TS))

HOLDING_AIRCRAFT = _s(("icao24", S), ("airport_icao", S), ("callsign", S), ("altitude_m", D),
                      ("holding_since", TS), ("holding_duration_min", D), ("last_seen", TS))

ENRICHED_REPORTS = _s(("seq", L), ("observed_at", TS), ("icao24", S), ("callsign", S),
                      ("airport_icao", S), ("distance_km", D), ("latitude", D), ("longitude", D),
                      ("altitude_m", D), ("velocity_ms", D), ("heading", D), ("on_ground", B),
                      ("vert_rate", D), ("is_inbound", B), ("is_outbound", B), ("is_arrival", B),
                      ("is_departure", B), ("is_holding", B), ("runway_load", I))

QUARANTINE = _s(("seq", L), ("observed_at", TS), ("reason", S), ("value", S))

TABLES = {
    "position_messages": POSITION_MESSAGES,
    "feed_states": FEED_STATES,
    "registrations": REGISTRATIONS,
    "aircraft_metadata": AIRCRAFT_METADATA,
    "airports": AIRPORTS,
    "airport_metrics": AIRPORT_METRICS,
    "congestion_history": CONGESTION_HISTORY,
    "inbound_aircraft": INBOUND_AIRCRAFT,
    "holding_aircraft": HOLDING_AIRCRAFT,
}
