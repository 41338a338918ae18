"""Keyed merges of new results into the stored result tables (pure DataFrames).

Writers in ``skylane.sinks`` persist the merged frames; keeping the merge
logic here lets batch jobs, streaming micro-batches and tests share it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.config import DEFAULT_CONFIG, TrackerConfig
from skylane.functions.time import micros, minutes_between
from skylane.operators.scans import gap_sessions
from skylane.operators.tracking import HOLDING_COLUMNS, INBOUND_COLUMNS, holding_rows_accepted
from skylane.operators.windows import METRIC_COLUMNS

METRIC_KEYS = ["airport_icao", "window_start"]
STATE_KEYS = ["icao24", "airport_icao"]


def upsert_airport_metrics(stored: DataFrame, new: DataFrame, now=None) -> DataFrame:
    """Replace stored rows by new rows with the same (airport, window start).

    ``created_at`` keeps its stored value, null included; new keys get
    ``now`` (default: the query's current timestamp; a column of ``new`` may be given). The stored table is
    never shuffled: untouched rows pass a left anti join against the new keys
    and the touched rows are found with a left semi join, both against the
    small new side, which Spark broadcasts when its measured size allows.
    """
    now_col = F.current_timestamp() if now is None else F.lit(now)
    n = new.select(*METRIC_COLUMNS, now_col.alias("_now"))
    keys = n.select(*METRIC_KEYS)
    untouched = stored.select(*METRIC_COLUMNS, "created_at").join(keys, METRIC_KEYS, "left_anti")
    old_created = (stored.join(keys, METRIC_KEYS, "left_semi")
                   .select(*METRIC_KEYS, F.col("created_at").alias("_created"), F.lit(True).alias("_s")))
    replaced = (n.join(old_created, METRIC_KEYS, "left")
                .withColumn("created_at", F.when(F.col("_s"), F.col("_created")).otherwise(F.col("_now")))
                .select(*METRIC_COLUMNS, "created_at"))
    return untouched.unionByName(replaced)


def history_rows(metrics: DataFrame) -> DataFrame:
    """Congestion history rows for window results, stamped with the window end."""
    return metrics.select("airport_icao", F.col("window_end").alias("ts"), "congestion_score",
                          "inbound_count", "holding_count")


def append_congestion_history(stored: DataFrame, metrics: DataFrame) -> DataFrame:
    return stored.select("airport_icao", "ts", "congestion_score", "inbound_count",
                         "holding_count").unionByName(history_rows(metrics))


def without_range(stored: DataFrame, window_start: Column, start: datetime, end: datetime) -> DataFrame:
    """Stored rows whose window doesn't start in [start, end)."""
    return stored.where((window_start < F.lit(start)) | (window_start >= F.lit(end)))


def upsert_inbound_aircraft(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Per key, the new row unless the stored row was seen later; nothing deleted."""
    s = stored.select(*INBOUND_COLUMNS).withColumn("_new", F.lit(False))
    n = latest.select(*INBOUND_COLUMNS).withColumn("_new", F.lit(True))
    vals = [c for c in INBOUND_COLUMNS if c not in STATE_KEYS and c != "last_seen"]
    best = F.max(F.struct("last_seen", "_new", *vals)).alias("r")
    return (s.unionByName(n).groupBy(*STATE_KEYS).agg(best)
            .select(*STATE_KEYS, *[f"r.{c}" for c in vals], "r.last_seen")
            .select(*INBOUND_COLUMNS))


def upsert_holding_aircraft(stored: DataFrame, holding_reports: DataFrame,
                            cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Continue stored holding sessions with new holding reports."""
    return continue_holdings(stored, holding_rows_accepted(holding_reports).select(
        *STATE_KEYS, F.col("observed_at").alias("_start"), F.col("observed_at").alias("_end"),
        "seq", "callsign", "altitude_m"), cfg)


def continue_holdings(stored: DataFrame, new: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Continue stored holding sessions with new intervals ``_start`` to ``_end``, or points.

    A stored row is an interval ``[holding_since, last_seen]``. Items of a key merge into
    sessions separated by gaps over the holding gap, and the latest session becomes the
    key's row. Keys without new items keep their stored row unchanged.
    """
    old = stored.select(*STATE_KEYS, F.col("holding_since").alias("_start"),
                        F.col("last_seen").alias("_end"), F.lit(-1).cast("long").alias("seq"),
                        "callsign", "altitude_m")
    touched = new.select(*STATE_KEYS).distinct()
    old_touched = old.join(touched, STATE_KEYS, "left_semi")
    sessions = gap_sessions(old_touched.unionByName(new), STATE_KEYS, "_start", "_end", "seq",
                            micros(cfg.holding_gap),
                            {"callsign": ("last", "callsign"), "altitude_m": ("last", "altitude_m")})
    latest = (sessions.groupBy(*STATE_KEYS)
              .agg(F.max(F.struct("session_start", "session_end", "callsign", "altitude_m")).alias("r"))
              .select(*STATE_KEYS, "r.callsign", "r.altitude_m",
                      F.col("r.session_start").alias("holding_since"),
                      minutes_between(F.col("r.session_start"), F.col("r.session_end")).alias("holding_duration_min"),
                      F.col("r.session_end").alias("last_seen")))
    untouched = stored.select(*HOLDING_COLUMNS).join(touched, STATE_KEYS, "left_anti")
    return untouched.unionByName(latest.select(*HOLDING_COLUMNS))


def expire_stale_aircraft(inbound: DataFrame, holding: DataFrame, as_of, max_age) -> DataFrame:
    """State rows not refreshed since ``as_of - max_age`` (inclusive)."""
    limit = F.lit(as_of) - F.expr(f"INTERVAL {int(max_age.total_seconds())} SECONDS")
    cols = ["icao24", "airport_icao", "last_seen"]
    i = inbound.where(F.col("last_seen") <= limit).select(F.lit("inbound").alias("state"), *cols)
    h = holding.where(F.col("last_seen") <= limit).select(F.lit("holding").alias("state"), *cols)
    return i.unionByName(h)


def remove_rows(table: DataFrame, listed: DataFrame, keys=STATE_KEYS) -> DataFrame:
    """The table without the listed keys (what an expiry run writes back)."""
    return table.join(listed.select(*keys).distinct(), list(keys), "left_anti")


# ---- the same results in plain SQL, over tables registered under their own names ----

def _sql(name: str):
    from skylane.operators import enrich, tracking, windows
    return {"enrich": enrich.ENRICH_POSITION_REPORTS_SQL, "metrics": windows.AIRPORT_WINDOW_METRICS_SQL,
            "validate": tracking.VALIDATE_INBOUND_ROWS_SQL}[name]


def append_congestion_history_sql() -> str:
    return f"""
SELECT airport_icao, ts, congestion_score, inbound_count, holding_count FROM congestion_history
UNION ALL
SELECT airport_icao, window_end, congestion_score, inbound_count, holding_count FROM ({_sql('metrics')})
"""


def upsert_inbound_aircraft_sql() -> str:
    return f"""
WITH e AS ({_sql('enrich')}),
v AS ({_sql('validate')}),
a AS (SELECT e.* FROM e JOIN v ON v.seq = e.seq WHERE v.accepted),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY icao24, airport_icao
                                                  ORDER BY observed_at DESC, seq DESC) AS rn FROM a) WHERE rn = 1),
u AS (
  SELECT icao24, airport_icao, callsign, latitude, longitude, altitude_m, velocity_ms, heading, on_ground,
         distance_km, last_seen, 0 AS src FROM inbound_aircraft
  UNION ALL
  SELECT icao24, airport_icao, callsign, latitude, longitude, altitude_m, velocity_ms, heading, on_ground,
         distance_km, observed_at, 1 FROM n)
SELECT icao24, airport_icao, callsign, latitude, longitude, altitude_m, velocity_ms, heading, on_ground,
       distance_km, last_seen
FROM (SELECT *, row_number() OVER (PARTITION BY icao24, airport_icao ORDER BY last_seen DESC, src DESC) AS rn FROM u)
WHERE rn = 1
"""


EXPIRE_STALE_AIRCRAFT_SQL = """
SELECT 'inbound' AS state, icao24, airport_icao, last_seen FROM inbound_aircraft
WHERE last_seen <= TIMESTAMPTZ '2026-05-18 05:00:00+00' - INTERVAL 30 MINUTE
UNION ALL
SELECT 'holding', icao24, airport_icao, last_seen FROM holding_aircraft
WHERE last_seen <= TIMESTAMPTZ '2026-05-18 05:00:00+00' - INTERVAL 30 MINUTE
"""
