"""Per-airport one-minute window metrics.

Two chained aggregations: the last report of each aircraft per airport and
window, then counts over those last reports. The first one keys on
``(airport, window, aircraft)``, so a handful of airports never caps the
parallelism, and its map-side partial aggregate shrinks the shuffle to at
most one row per aircraft, airport and window per input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.config import DEFAULT_CONFIG, TrackerConfig
from skylane.functions.rounding import round_half_even, round_half_even_sql
from skylane.functions.time import floor_time
from skylane.operators.enrich import ENRICH_POSITION_REPORTS_SQL

FLAGS = ("is_inbound", "is_outbound", "is_arrival", "is_departure", "is_holding")
METRIC_COLUMNS = ["airport_icao", "window_start", "window_end", "inbound_count", "outbound_count",
                  "arrivals", "departures", "holding_count", "runway_load", "congestion_score"]


def with_window(reports: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.withColumn("window_start",
                              floor_time(F.col("observed_at"), cfg.window_seconds * 1_000_000))


def last_report_per_window(enriched: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (airport_icao, window_start, icao24): its latest report.

    Latest is the greatest ``observed_at``, ties broken by the greatest
    ``seq``; ``max`` over a struct led by those two fields picks it, and is
    unaffected by redelivered copies.
    """
    last = F.max(F.struct("observed_at", "seq", *FLAGS, "runway_load")).alias("r")
    return (with_window(enriched, cfg)
            .groupBy("airport_icao", "window_start", "icao24")
            .agg(last)
            .select("airport_icao", "window_start", "icao24", "r.seq", "r.observed_at",
                    *[f"r.{f}" for f in FLAGS], "r.runway_load"))


def raw_congestion_score(inbound, outbound, holding, runway, aircraft, cfg: TrackerConfig = DEFAULT_CONFIG):
    """The weighted score before rounding to 2 decimals."""
    return (F.lit(cfg.w_inbound) * inbound + F.lit(cfg.w_outbound) * outbound
            + F.lit(cfg.w_holding) * holding + F.lit(cfg.w_runway) * runway
            + F.lit(cfg.w_aircraft) * aircraft)


def window_metrics(last_reports: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts, runway load and congestion score per non-empty airport window."""
    return scored(last_reports.groupBy("airport_icao", "window_start").agg(*window_counts()), cfg)


def window_counts() -> list[Column]:
    """The counts of a window over its aircraft's last reports."""
    return [F.count_if("is_inbound").alias("inbound_count"), F.count_if("is_outbound").alias("outbound_count"),
            F.count_if("is_arrival").alias("arrivals"), F.count_if("is_departure").alias("departures"),
            F.count_if("is_holding").alias("holding_count"), F.sum("runway_load").alias("runway_load"),
            F.count(F.lit(1)).alias("aircraft")]


def scored(agg: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows with their counts -> rows of window metrics."""
    window_us = cfg.window_seconds * 1_000_000
    raw = raw_congestion_score(F.col("inbound_count"), F.col("outbound_count"), F.col("holding_count"),
                               F.col("runway_load"), F.col("aircraft"), cfg)
    return agg.withColumn("_score", raw).select(
        "airport_icao", "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_us)).alias("window_end"),
        *[F.col(c).cast("int").alias(c) for c in
          ("inbound_count", "outbound_count", "arrivals", "departures", "holding_count", "runway_load")],
        round_half_even("_score", 2).alias("congestion_score"))


def airport_window_metrics(enriched: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    return window_metrics(last_report_per_window(enriched, cfg), cfg)


# ---- the same results in plain SQL, over tables registered under their own names ----

_MINUTE_SQL = "to_timestamp(floor(epoch(observed_at) / 60) * 60)"

LAST_REPORT_PER_WINDOW_SQL = f"""
WITH e AS ({ENRICH_POSITION_REPORTS_SQL}),
r AS (SELECT *, {_MINUTE_SQL} AS window_start,
             row_number() OVER (PARTITION BY airport_icao, {_MINUTE_SQL}, icao24
                                ORDER BY observed_at DESC, seq DESC) AS rn
      FROM e)
SELECT airport_icao, window_start, icao24, seq, observed_at, is_inbound, is_outbound, is_arrival,
       is_departure, is_holding, runway_load
FROM r WHERE rn = 1
"""

AIRPORT_WINDOW_METRICS_SQL = f"""
WITH l AS ({LAST_REPORT_PER_WINDOW_SQL}),
g AS (
  SELECT airport_icao, window_start,
         count_if(is_inbound) AS i, count_if(is_outbound) AS o, count_if(is_arrival) AS a,
         count_if(is_departure) AS d, count_if(is_holding) AS h, sum(runway_load) AS r, count(*) AS n
  FROM l GROUP BY 1, 2)
SELECT airport_icao, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       CAST(i AS INTEGER) AS inbound_count, CAST(o AS INTEGER) AS outbound_count,
       CAST(a AS INTEGER) AS arrivals, CAST(d AS INTEGER) AS departures,
       CAST(h AS INTEGER) AS holding_count, CAST(r AS INTEGER) AS runway_load,
       {round_half_even_sql('2.0 * i + 1.5 * o + 2.5 * h + 1.0 * r + 0.5 * n', 2)} AS congestion_score
FROM g
"""
