"""Dashboard panels over the stored result tables.

"Latest window" is the greatest ``window_start`` in the whole metrics
table, however old; airports without a row in it are absent. Airport
names sort under Unicode collation, so accented names sort next to
their base letters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.config import (DEFAULT_AS_OF, DEFAULT_CONFIG, DEFAULT_RANGE, HOLDING_BANDS,
                            RUNWAY_BANDS, SCORE_BANDS, TrackerConfig)
from skylane.functions.bands import band
from skylane.functions.rounding import round_display_decimal, round_half_even
from skylane.functions.time import minute_start


def latest_window(metrics: DataFrame) -> DataFrame:
    """Rows of the greatest ``window_start``; a semi join against one row."""
    latest = metrics.agg(F.max("window_start").alias("window_start"))
    return metrics.join(F.broadcast(latest), "window_start", "left_semi")


def _named(rows: DataFrame, airports: DataFrame) -> DataFrame:
    """Inner join to the airport dimension on the airport code."""
    dim = airports.select(F.col("icao_code").alias("airport_icao"), "name",
                          F.col("latitude").alias("ap_latitude"),
                          F.col("longitude").alias("ap_longitude"))
    return rows.join(dim, "airport_icao", "inner")


def unicode_order(c: str):
    return F.collate(F.col(c), "UNICODE")


def busiest_airports(metrics: DataFrame, airports: DataFrame) -> DataFrame:
    return (_named(latest_window(metrics), airports)
            .select(F.col("name").alias("airport"), "congestion_score")
            .orderBy(F.col("congestion_score").desc_nulls_last()))


def arrivals_vs_departures(metrics: DataFrame, airports: DataFrame) -> DataFrame:
    return (_named(latest_window(metrics), airports)
            .select(F.col("name").alias("airport"), "arrivals", "departures")
            .orderBy(unicode_order("airport")))


def congestion_over_time(history: DataFrame, airports: DataFrame,
                         start: datetime = DEFAULT_RANGE[0], end: datetime = DEFAULT_RANGE[1]) -> DataFrame:
    """Mean score per minute and airport name; retried duplicates count twice."""
    rows = history.where(F.col("ts").between(F.lit(start), F.lit(end)))
    return (_named(rows, airports)
            .groupBy(minute_start(F.col("ts")).alias("time"), F.col("name").alias("metric"))
            .agg(F.avg("congestion_score").alias("congestion"))
            .orderBy("time"))


def runway_load_now(metrics: DataFrame, airports: DataFrame) -> DataFrame:
    return (_named(latest_window(metrics).where(F.col("runway_load") > 0), airports)
            .select(F.col("name").alias("airport"), "runway_load")
            .orderBy(F.col("runway_load").desc()))


def congestion_map(metrics: DataFrame, airports: DataFrame) -> DataFrame:
    return (_named(latest_window(metrics), airports)
            .select("name", F.col("ap_latitude").alias("latitude"),
                    F.col("ap_longitude").alias("longitude"), "congestion_score"))


def _fresh(rows: DataFrame, as_of: datetime, cfg: TrackerConfig) -> DataFrame:
    limit = F.lit(as_of) - F.expr(f"INTERVAL {int(cfg.freshness.total_seconds())} SECONDS")
    return rows.where(F.col("last_seen") > limit)


def _with_metadata(rows: DataFrame, metadata: DataFrame) -> DataFrame:
    meta = metadata.select("icao24", F.col("typecode").alias("type"),
                           F.col("operatoricao").alias("operator"))
    return rows.join(meta, "icao24", "left")


def _column_filters(rows: DataFrame, filters: dict | None) -> DataFrame:
    """The panels' ad-hoc filters: each output column to its allowed values."""
    for col, allowed in (filters or {}).items():
        rows = rows.where(F.col(col).isin(list(allowed)))
    return rows


def inbound_overview(inbound: DataFrame, airports: DataFrame, metadata: DataFrame,
                     as_of: datetime = DEFAULT_AS_OF, cfg: TrackerConfig = DEFAULT_CONFIG,
                     filters: dict | None = None) -> DataFrame:
    rows = _with_metadata(_named(_fresh(inbound, as_of, cfg), airports), metadata)
    return _column_filters(rows.orderBy(unicode_order("name"), F.col("distance_km").asc_nulls_last())
            .select(F.col("name").alias("airport"), "callsign", "type", "operator", "icao24",
                    round_half_even("altitude_m", 0).alias("altitude_m"),
                    round_half_even("velocity_ms", 0).alias("velocity_ms"),
                    round_display_decimal(F.col("distance_km"), 1).alias("distance_km"),
                    "on_ground"), filters)


def holding_overview(holding: DataFrame, airports: DataFrame, metadata: DataFrame,
                     as_of: datetime = DEFAULT_AS_OF, cfg: TrackerConfig = DEFAULT_CONFIG,
                     filters: dict | None = None) -> DataFrame:
    rows = _fresh(holding, as_of, cfg).where(F.col("holding_duration_min") >= 1)
    rows = _with_metadata(_named(rows, airports), metadata)
    return _column_filters(rows.orderBy(F.col("holding_duration_min").desc())
                           .select(F.col("name").alias("airport"), "callsign", "type", "operator", "icao24",
                                   round_half_even("altitude_m", 0).alias("altitude_m"),
                                   round_display_decimal(F.col("holding_duration_min"), 1).alias("holding_min")),
                           filters)


def severity_bands(metrics: DataFrame, airports: DataFrame) -> DataFrame:
    return (_named(latest_window(metrics), airports)
            .select(F.col("name").alias("airport"), "congestion_score",
                    band(F.col("congestion_score"), SCORE_BANDS).alias("score_band"),
                    "runway_load",
                    band(F.col("runway_load"), RUNWAY_BANDS).alias("runway_band")))


def holding_bands(holding: DataFrame, airports: DataFrame, metadata: DataFrame,
                  as_of: datetime = DEFAULT_AS_OF, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = holding_overview(holding, airports, metadata, as_of, cfg)
    return rows.select("airport", "icao24", "holding_min",
                       band(F.col("holding_min"), HOLDING_BANDS).alias("band"))


def congestion_series_pivot(history: DataFrame, airports: DataFrame,
                            start: datetime = DEFAULT_RANGE[0], end: datetime = DEFAULT_RANGE[1]) -> DataFrame:
    """One row per minute, one column per airport name (mean score; gaps null).

    The column names come from the airport dimension, so the pivot needs no
    extra pass over the history.
    """
    names = [r.name for r in airports.select("name").distinct().orderBy("name").collect()]
    long = congestion_over_time(history, airports, start, end)
    return (long.groupBy("time").pivot("metric", names).agg(F.first("congestion"))
            .orderBy("time"))
