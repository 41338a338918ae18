"""Entry points: one function per query, each taking (spark, data_dir).

``data_dir`` is a folder holding the tracker's tables as
``<name>.parquet``. Every function returns a DataFrame over those tables or,
where the job stores its results, over the tables it wrote. Only the tracked
airports reach the driver, to be written into the plan.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.config import DEFAULT_CONFIG, DEFAULT_REPAIR, TrackerConfig
from skylane.operators import (analytics, approx, catchments, enrich, feed, forecast, landing_times,
                               merges, metadata, parse, pauses, score_weights, tracking, windows)
from skylane.plans import dashboard
from skylane.session import fresh_work_dir
from skylane.sinks import reprocess
from skylane.sinks.ingest import store_reports
from skylane.sinks.store import TableStore
from skylane.sources import schemas
from skylane.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ---- ingest -----------------------------------------------------------------

def parse_position_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_position_messages(_t(spark, data_dir).position_messages)


def quarantine_corrupt_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.quarantine_corrupt_messages(_t(spark, data_dir).position_messages)


def assign_nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return enrich.assign_nearest_airport(t.position_messages, t.airports)


def enrich_position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest job: stores usable reports and corrupt messages, and returns the stored reports."""
    t = _t(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "enrich_position_reports"))
    return store_reports(t.position_messages, t.airports, store)[0]


def _enriched(t: Tables, dedupe: bool = False) -> DataFrame:
    return enrich.enrich_position_reports(t.position_messages, t.airports, dedupe=dedupe)


SCAN_MESSAGES = 250_000     # messages for each task of a scan that compares consecutive reports


def _scanning(t: Tables) -> TrackerConfig:
    """Settings with more scan tasks for a longer feed, so that what one task holds stays the same."""
    tasks = t.position_messages.count() // SCAN_MESSAGES + 1
    return replace(DEFAULT_CONFIG, scan_tasks=max(tasks, t.spark.sparkContext.defaultParallelism))


def _stored_once(store: TableStore, df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read back, for results used several times: the feed is parsed once."""
    store.write_version(df, name, 1)
    return store.read(name, df.schema)


# ---- windows ----------------------------------------------------------------

def last_report_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.last_report_per_window(_enriched(_t(spark, data_dir)))


def airport_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.airport_window_metrics(_enriched(_t(spark, data_dir)))


# ---- dashboard --------------------------------------------------------------

def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dashboard.busiest_airports(t.airport_metrics, t.airports)


def arrivals_vs_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dashboard.arrivals_vs_departures(t.airport_metrics, t.airports)


def congestion_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dashboard.congestion_over_time(t.congestion_history, t.airports)


def runway_load_now(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dashboard.runway_load_now(t.airport_metrics, t.airports)


def congestion_map(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dashboard.congestion_map(t.airport_metrics, t.airports)


def inbound_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dashboard.inbound_overview(t.inbound_aircraft, t.airports, t.aircraft_metadata)


def holding_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dashboard.holding_overview(t.holding_aircraft, t.airports, t.aircraft_metadata)


def severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dashboard.severity_bands(t.airport_metrics, t.airports)


def holding_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dashboard.holding_bands(t.holding_aircraft, t.airports, t.aircraft_metadata)


def congestion_series_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dashboard.congestion_series_pivot(t.congestion_history, t.airports)


# ---- tracking ---------------------------------------------------------------

def inbound_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.inbound_latest(_enriched(_t(spark, data_dir)))


def holding_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.holding_sessions(_enriched(_t(spark, data_dir)))


def holding_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.holding_current(_enriched(_t(spark, data_dir)))


def airport_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.airport_visits(_enriched(_t(spark, data_dir)))


def landings_and_takeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return tracking.landings_and_takeoffs(_enriched(t), _scanning(t))


def validate_inbound_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted/rejected inbound rows; rejected rows are also written to quarantine."""
    t = _t(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "validate_inbound_rows"))
    checked = tracking.validate_inbound_rows(_enriched(t).where("is_inbound"), t.airports)
    out = _stored_once(store, checked.select("seq", "icao24", "airport_icao", "accepted", "reason").distinct(),
                       "inbound_checks")
    store.write_version(out.where("NOT accepted"), "inbound_rejects", 1)
    return out


# ---- analytics --------------------------------------------------------------

def airport_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.airport_hourly_traffic(_enriched(_t(spark, data_dir)))


def traffic_by_aircraft_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return analytics.traffic_by_aircraft_type(_enriched(t), t.aircraft_metadata)


def traffic_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return analytics.traffic_by_operator(_enriched(t), t.aircraft_metadata)


def unregistered_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return analytics.unregistered_aircraft(_enriched(t), t.aircraft_metadata)


def aircraft_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.aircraft_activity_summary(_enriched(_t(spark, data_dir)))


def aircraft_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.aircraft_last_position(_enriched(_t(spark, data_dir)))


def catchment_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.catchment_switches(windows.last_report_per_window(_enriched(_t(spark, data_dir))))


def hourly_congestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_congestion_summary(_t(spark, data_dir).congestion_history)


def history_metrics_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return analytics.history_metrics_mismatch(t.airport_metrics, t.congestion_history)


def peak_congestion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.peak_congestion_windows(_t(spark, data_dir).airport_metrics)


def congestion_rank_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.congestion_rank_per_window(windows.airport_window_metrics(_enriched(_t(spark, data_dir))))


def rolling_congestion_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_congestion_average(_t(spark, data_dir).airport_metrics)


def congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.congestion_alerts(_t(spark, data_dir).airport_metrics)


def repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.repeated_reports(_t(spark, data_dir).position_messages)


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_reports(_t(spark, data_dir).position_messages)


# ---- registry and feed --------------------------------------------------------

def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata.registry_conflicts(_t(spark, data_dir).registrations)


def load_aircraft_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap load; writes the merged table as a new version and returns it."""
    t = _t(spark, data_dir)
    merged = metadata.load_aircraft_metadata(t.registrations, t.aircraft_metadata)
    store = TableStore(spark, fresh_work_dir(spark, "load_aircraft_metadata"))
    store.write_version(merged, "aircraft_metadata", 1)
    return store.read("aircraft_metadata", schemas.AIRCRAFT_METADATA)


def flatten_feed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.flatten_feed_states(_t(spark, data_dir).feed_states)


def coverage_box_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.coverage_box_filter(feed.flatten_feed_states(_t(spark, data_dir).feed_states))


def publish_state_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes gzip-compressed JSON text messages and returns what was written."""
    out = feed.publish_state_messages(_t(spark, data_dir).feed_states)
    folder = f"{fresh_work_dir(spark, 'publish_state_messages')}/messages"
    out.write.option("compression", "gzip").text(folder)
    return spark.read.text(folder)


# ---- merges into stored tables ------------------------------------------------

def upsert_airport_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "upsert_airport_metrics"))
    new = _stored_once(store, windows.airport_window_metrics(_enriched(t)), "new_windows")
    store.write_version(merges.upsert_airport_metrics(t.airport_metrics, new), "airport_metrics", 1)
    return store.read("airport_metrics", schemas.AIRPORT_METRICS)


def append_congestion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "append_congestion_history"))
    new = merges.history_rows(windows.airport_window_metrics(_enriched(t)))
    store.append_batch(new, "congestion_history", 0)
    return t.congestion_history.unionByName(store.read_appended("congestion_history",
                                                                schemas.CONGESTION_HISTORY))


def upsert_inbound_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "upsert_inbound_aircraft"))
    checked = _stored_once(store, tracking.validate_inbound_rows(_enriched(t).where("is_inbound"), t.airports),
                           "inbound_checks")
    store.write_version(checked.where("NOT accepted").select("seq", "icao24", "airport_icao", "reason").distinct(),
                        "inbound_rejects", 1)
    latest = tracking.inbound_latest(checked.where("accepted"))
    store.write_version(merges.upsert_inbound_aircraft(t.inbound_aircraft, latest), "inbound_aircraft", 1)
    return store.read("inbound_aircraft", schemas.INBOUND_AIRCRAFT)


def upsert_holding_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "upsert_holding_aircraft"))
    new = _stored_once(store, _enriched(t).where("is_holding").select(
        "icao24", "airport_icao", "observed_at", "seq", "callsign", "altitude_m"), "holding_reports")
    store.write_version(merges.upsert_holding_aircraft(t.holding_aircraft, new), "holding_aircraft", 1)
    return store.read("holding_aircraft", schemas.HOLDING_AIRCRAFT)


def expire_stale_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists stale state rows and writes both state tables without them."""
    from skylane.config import DEFAULT_AS_OF
    from datetime import timedelta
    t = _t(spark, data_dir)
    listed = merges.expire_stale_aircraft(t.inbound_aircraft, t.holding_aircraft, DEFAULT_AS_OF,
                                          timedelta(minutes=30))
    store = TableStore(spark, fresh_work_dir(spark, "expire_stale_aircraft"))
    store.write_version(listed, "expired", 1)
    expired = store.read("expired", listed.schema)
    store.write_version(merges.remove_rows(t.inbound_aircraft, expired.where("state = 'inbound'")),
                        "inbound_aircraft", 1)
    store.write_version(merges.remove_rows(t.holding_aircraft, expired.where("state = 'holding'")),
                        "holding_aircraft", 1)
    return expired


# ---- approximate aggregates and catchment geometry ----------------------------

def approx_distinct_aircraft_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_aircraft_hourly(_enriched(_t(spark, data_dir)))


def approx_altitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_altitude_quantiles(_enriched(_t(spark, data_dir), dedupe=True))


def approx_top_transponders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_transponders(_t(spark, data_dir).position_messages)


def airport_catchment_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return catchments.airport_catchment_overlaps(_t(spark, data_dir).airports)


def catchment_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return catchments.catchment_overlap_groups(_t(spark, data_dir).airports)


def processing_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window metrics by arrival time: each report is stamped with ``received_at``."""
    t = _t(spark, data_dir)
    arrived = t.position_messages.withColumn("observed_at", F.col("received_at"))
    return windows.airport_window_metrics(enrich.enrich_position_reports(arrived, t.airports, dedupe=False))


def feed_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return analytics.feed_quality_summary(t.position_messages, t.airports)


def holding_time_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.holding_time_by_airport(tracking.holding_sessions(_enriched(_t(spark, data_dir))))


def holding_altitude_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.holding_altitude_profile(_enriched(_t(spark, data_dir)))


def go_arounds(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return tracking.go_arounds(_enriched(t), _scanning(t))


def feed_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    return pauses.feed_pauses(_t(spark, data_dir).position_messages)


def predict_landing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return landing_times.predict_landing_times(_enriched(t), cfg=_scanning(t))


def calibrate_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "calibrate_score_weights"))
    return score_weights.calibrate_score_weights(_stored_once(store, _enriched(t).select(
        "icao24", "airport_icao", "observed_at", "seq", "on_ground", *windows.FLAGS, "runway_load"), "reports"), _scanning(t))


# ---- jobs over the stored history -------------------------------------------------

def forecast_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_congestion(_t(spark, data_dir).congestion_history)


def reprocess_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs both stored result tables for the default range and returns the congestion history."""
    t = _t(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "reprocess_time_range"))
    stored = {"airport_metrics": t.airport_metrics, "congestion_history": t.congestion_history}
    reprocess.reprocess_time_range(t.position_messages, t.airports, store, *DEFAULT_REPAIR, stored)
    return store.read("congestion_history", schemas.CONGESTION_HISTORY)
