"""Per-aircraft state: latest inbound report, holding sessions, visits, ground events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.config import DEFAULT_CONFIG, TrackerConfig
from skylane.functions.time import hour_start, micros, minutes_between
from skylane.operators.enrich import ENRICH_POSITION_REPORTS_SQL
from skylane.operators.scans import bucket_of, gap_sessions, running_last, with_previous

INBOUND_COLUMNS = ["icao24", "airport_icao", "callsign", "latitude", "longitude", "altitude_m",
                   "velocity_ms", "heading", "on_ground", "distance_km", "last_seen"]
HOLDING_COLUMNS = ["icao24", "airport_icao", "callsign", "altitude_m", "holding_since",
                   "holding_duration_min", "last_seen"]
_STATE = ["callsign", "latitude", "longitude", "altitude_m", "velocity_ms", "heading",
          "on_ground", "distance_km"]


def inbound_latest(enriched: DataFrame) -> DataFrame:
    """Latest inbound report per (icao24, airport_icao); it overwrites every column.

    ``max`` over a struct led by ``(observed_at, seq)`` picks the latest
    report; the partial aggregate keeps at most one row per key and input
    split before the shuffle, so a busy aircraft costs no more than a quiet
    one.
    """
    last = F.max(F.struct("observed_at", "seq", *_STATE)).alias("r")
    return (enriched.where("is_inbound")
            .groupBy("icao24", "airport_icao").agg(last)
            .select("icao24", "airport_icao", *[f"r.{c}" for c in _STATE],
                    F.col("r.observed_at").alias("last_seen")))


def holding_sessions(enriched: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Holding reports per (icao24, airport_icao) split at gaps over the holding gap.

    A gap of exactly the limit continues the session; non-holding reports
    never end one.
    """
    rows = enriched.where("is_holding").select("icao24", "airport_icao", "observed_at", "seq",
                                               "callsign", "altitude_m")
    s = gap_sessions(rows.withColumn("_end", F.col("observed_at")), ["icao24", "airport_icao"],
                     "observed_at", "_end", "seq", micros(cfg.holding_gap),
                     {"reports": ("count", "seq"), "callsign": ("last", "callsign"),
                      "altitude_m": ("last", "altitude_m")})
    return s.select("icao24", "airport_icao",
                    F.col("session_start").alias("holding_since"),
                    F.col("session_end").alias("last_seen"),
                    minutes_between(F.col("session_start"), F.col("session_end")).alias("holding_duration_min"),
                    F.col("reports").cast("long").alias("reports"), "callsign", "altitude_m")


def latest_session(sessions: DataFrame) -> DataFrame:
    """The session with the greatest ``holding_since`` per (icao24, airport_icao)."""
    last = F.max(F.struct("holding_since", "callsign", "altitude_m", "holding_duration_min",
                          "last_seen")).alias("r")
    return (sessions.groupBy("icao24", "airport_icao").agg(last)
            .select("icao24", "airport_icao", "r.callsign", "r.altitude_m", "r.holding_since",
                    "r.holding_duration_min", "r.last_seen"))


def holding_current(enriched: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    return latest_session(holding_sessions(enriched, cfg))


def airport_visits(enriched: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reports per (icao24, airport_icao) split at silences over the visit gap."""
    rows = enriched.select("icao24", "airport_icao", "observed_at", "seq", "altitude_m",
                           "on_ground", "is_holding")
    s = gap_sessions(rows.withColumn("_end", F.col("observed_at")), ["icao24", "airport_icao"],
                     "observed_at", "_end", "seq", micros(cfg.visit_gap),
                     {"reports": ("count", "seq"), "min_altitude_m": ("min", "altitude_m"),
                      "touched_ground": ("bool_or", "on_ground"), "held": ("bool_or", "is_holding")})
    return s.select("icao24", "airport_icao", F.col("session_start").alias("first_seen"),
                    F.col("session_end").alias("last_seen"),
                    F.col("reports").cast("long").alias("reports"),
                    "min_altitude_m", "touched_ground", "held")


def landings_and_takeoffs(enriched: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ground-state changes between consecutive reports of an aircraft at an airport."""
    rows = enriched.select("icao24", "airport_icao", "observed_at", "seq", "on_ground")
    p = with_previous(rows, ["icao24", "airport_icao"], ["observed_at", "seq"], ["on_ground"],
                      bucket_of(F.col("observed_at"), micros(cfg.scan_bucket)), tasks=cfg.scan_tasks)
    ev = (F.when(F.col("on_ground") & ~F.col("prev_on_ground"), F.lit("landing"))
          .when(~F.col("on_ground") & F.col("prev_on_ground"), F.lit("takeoff")))
    return (p.select("seq", "icao24", "airport_icao", ev.alias("event"), F.col("observed_at").alias("at"))
            .where(F.col("event").isNotNull()))


def inbound_row_fault(known_airport: Column) -> Column:
    """Why the inbound table refuses a report; null if it takes it."""
    return (F.when(F.col("icao24").isNull() | F.col("airport_icao").isNull(), F.lit("null_key"))
            .when(F.char_length("icao24") > 10, F.lit("icao24_length"))
            .when(F.char_length("callsign") > 20, F.lit("callsign_length"))
            .when(F.char_length("airport_icao") > 4, F.lit("airport_length"))
            .when(~known_airport, F.lit("unknown_airport")))


def validate_inbound_rows(inbound_reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Accept or reject inbound report rows against the inbound table's constraints.

    The airport check is a left join to the airport codes (a small
    dimension; Spark broadcasts it by its measured size).
    """
    codes = airports.select(F.col("icao_code").alias("_code")).distinct()
    df = inbound_reports.join(codes, F.col("airport_icao") == F.col("_code"), "left")
    reason = inbound_row_fault(F.col("_code").isNotNull())
    return df.select("*", reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())


def fits_holding_table() -> Column:
    """Whether the holding table accepts a report (icao24 <= 10, callsign <= 20 characters)."""
    return (F.char_length("icao24") <= 10) & (F.col("callsign").isNull() | (F.char_length("callsign") <= 20))


def holding_rows_accepted(holding_reports: DataFrame) -> DataFrame:
    return holding_reports.where(fits_holding_table())


# ---- the same results in plain SQL, over tables registered under their own names ----

INBOUND_LATEST_SQL = f"""
WITH e AS ({ENRICH_POSITION_REPORTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY icao24, airport_icao ORDER BY observed_at DESC, seq DESC) AS rn
      FROM e WHERE is_inbound)
SELECT icao24, airport_icao, callsign, latitude, longitude, altitude_m, velocity_ms, heading, on_ground,
       distance_km, observed_at AS last_seen
FROM r WHERE rn = 1
"""


def _gap_sessions_sql(where: str, gap_seconds: int) -> str:
    return f"""
WITH e AS ({ENRICH_POSITION_REPORTS_SQL}),
h AS (SELECT * FROM e WHERE {where}),
g AS (SELECT *, lag(observed_at) OVER (PARTITION BY icao24, airport_icao ORDER BY observed_at, seq) AS prev FROM h),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(observed_at) - epoch(prev) > {gap_seconds} THEN 1 ELSE 0 END)
                OVER (PARTITION BY icao24, airport_icao ORDER BY observed_at, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
"""


HOLDING_SESSIONS_SQL = _gap_sessions_sql("is_holding", 180) + """
SELECT icao24, airport_icao, min(observed_at) AS holding_since, max(observed_at) AS last_seen,
       (epoch_us(max(observed_at)) - epoch_us(min(observed_at))) / 60e6 AS holding_duration_min,
       count(DISTINCT seq) AS reports,
       arg_max_null(callsign, (observed_at, seq)) AS callsign,
       arg_max_null(altitude_m, (observed_at, seq)) AS altitude_m
FROM s GROUP BY icao24, airport_icao, sid
"""

HOLDING_CURRENT_SQL = f"""
WITH x AS ({HOLDING_SESSIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY icao24, airport_icao ORDER BY holding_since DESC) AS rn FROM x)
SELECT icao24, airport_icao, callsign, altitude_m, holding_since, holding_duration_min, last_seen FROM r WHERE rn = 1
"""

AIRPORT_VISITS_SQL = _gap_sessions_sql("true", 600) + """
SELECT icao24, airport_icao, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       count(DISTINCT seq) AS reports, min(altitude_m) AS min_altitude_m,
       bool_or(on_ground) AS touched_ground, bool_or(is_holding) AS held
FROM s GROUP BY icao24, airport_icao, sid
"""

LANDINGS_AND_TAKEOFFS_SQL = f"""
WITH e AS ({ENRICH_POSITION_REPORTS_SQL}),
g AS (SELECT *, lag(on_ground) OVER (PARTITION BY icao24, airport_icao ORDER BY observed_at, seq) AS prev FROM e)
SELECT seq, icao24, airport_icao,
       CASE WHEN on_ground AND NOT prev THEN 'landing' ELSE 'takeoff' END AS event, observed_at AS at
FROM g WHERE prev IS NOT NULL AND prev <> on_ground
"""

VALIDATE_INBOUND_ROWS_SQL = f"""
WITH e AS ({ENRICH_POSITION_REPORTS_SQL})
SELECT seq, icao24, airport_icao, reason IS NULL AS accepted, reason
FROM (
  SELECT e.seq, e.icao24, e.airport_icao,
    CASE WHEN e.icao24 IS NULL OR e.airport_icao IS NULL THEN 'null_key'
         WHEN length(e.icao24) > 10 THEN 'icao24_length'
         WHEN length(e.callsign) > 20 THEN 'callsign_length'
         WHEN length(e.airport_icao) > 4 THEN 'airport_length'
         WHEN e.airport_icao NOT IN (SELECT icao_code FROM airports) THEN 'unknown_airport' END AS reason
  FROM e WHERE e.is_inbound)
"""


def holding_time_by_airport(sessions: DataFrame) -> DataFrame:
    """Sessions started, aircraft involved, total and longest minutes per airport and hour."""
    return (sessions.groupBy("airport_icao", hour_start(F.col("holding_since")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("icao24").alias("aircraft"),
                 F.sum("holding_duration_min").alias("total_holding_min"),
                 F.max("holding_duration_min").alias("max_holding_min")))


HOLDING_TIME_BY_AIRPORT_SQL = f"""
WITH x AS ({HOLDING_SESSIONS_SQL})
SELECT airport_icao, to_timestamp(floor(epoch(holding_since) / 3600) * 3600) AS hour_start, count(*) AS sessions,
       count(DISTINCT icao24) AS aircraft, sum(holding_duration_min) AS total_holding_min,
       max(holding_duration_min) AS max_holding_min
FROM x GROUP BY 1, 2
"""


def holding_altitude_profile(enriched: DataFrame, band_m: float = 300.0) -> DataFrame:
    """Which holding levels an airport uses: holding reports and aircraft per altitude band and hour.

    ``band_floor_m`` is the altitude rounded down to a multiple of
    ``band_m``. Reports are counted once per ``seq``; each report falls in one
    band, so the per-aircraft counts add up exactly.
    """
    rows = enriched.where("is_holding").select(
        "airport_icao", hour_start(F.col("observed_at")).alias("hour_start"),
        (F.floor(F.col("altitude_m") / F.lit(band_m)) * F.lit(band_m)).alias("band_floor_m"), "icao24", "seq")
    per_aircraft = (rows.groupBy("airport_icao", "hour_start", "band_floor_m", "icao24")
                    .agg(F.count_distinct("seq").alias("reports")))
    return (per_aircraft.groupBy("airport_icao", "hour_start", "band_floor_m")
            .agg(F.sum("reports").cast("long").alias("reports"), F.count(F.lit(1)).alias("aircraft")))


HOLDING_ALTITUDE_PROFILE_SQL = f"""
WITH e AS ({ENRICH_POSITION_REPORTS_SQL})
SELECT airport_icao, to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS hour_start,
       floor(altitude_m / 300.0) * 300.0 AS band_floor_m, count(DISTINCT seq) AS reports,
       count(DISTINCT icao24) AS aircraft
FROM e WHERE is_holding GROUP BY 1, 2, 3
"""


def go_arounds(enriched: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG,
               low_altitude_m: float = 500.0, within: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Approaches broken off: a low inbound pass followed by a climb-out without landing.

    Per (icao24, airport_icao), reports in (observed_at, seq) order. A
    go-around is the first outbound report after an airborne inbound report
    below ``low_altitude_m`` (the low pass) when it comes at most ``within``
    after the low pass, no ground report lies between them and no outbound
    report lies between them. One row per such climb report.
    """
    rows = enriched.select("icao24", "airport_icao", "observed_at", "seq", "on_ground", "is_inbound",
                           "is_outbound", "altitude_m")
    low = ~F.col("on_ground") & F.col("is_inbound") & (F.col("altitude_m") < F.lit(low_altitude_m))
    marked = running_last(rows, ["icao24", "airport_icao"], ["observed_at", "seq"],
                          {"low_at": low, "ground_at": F.col("on_ground"), "climb_at": F.col("is_outbound")},
                          bucket_of(F.col("observed_at"), micros(cfg.scan_bucket)), cfg.scan_tasks)
    gap_ok = (F.unix_micros("observed_at") - F.unix_micros("low_at")) <= F.lit(micros(within))
    cond = (F.col("is_outbound") & F.col("low_at").isNotNull() & gap_ok
            & (F.col("ground_at").isNull() | (F.col("ground_at") < F.col("low_at")))
            & (F.col("climb_at").isNull() | (F.col("climb_at") < F.col("low_at"))))
    return (marked.where(cond)
            .select("seq", "icao24", "airport_icao", "low_at", F.col("observed_at").alias("climb_at"),
                    "altitude_m"))


GO_AROUNDS_SQL = f"""
WITH e AS ({ENRICH_POSITION_REPORTS_SQL}),
m AS (
  SELECT *,
    max(CASE WHEN NOT on_ground AND is_inbound AND altitude_m < 500 THEN observed_at END) OVER w AS low_at,
    max(CASE WHEN on_ground THEN observed_at END) OVER w AS ground_at,
    max(CASE WHEN is_outbound THEN observed_at END) OVER w AS climb_before
  FROM e
  WINDOW w AS (PARTITION BY icao24, airport_icao ORDER BY observed_at, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, icao24, airport_icao, low_at, observed_at AS climb_at, altitude_m
FROM m
WHERE is_outbound AND low_at IS NOT NULL AND epoch_us(observed_at) - epoch_us(low_at) <= 300000000
  AND (ground_at IS NULL OR ground_at < low_at) AND (climb_before IS NULL OR climb_before < low_at)
"""
