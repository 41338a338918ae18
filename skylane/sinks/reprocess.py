"""Repair of stored window results: a time range is computed again from the raw messages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.config import DEFAULT_CONFIG, TrackerConfig
from skylane.functions.time import plus_micros
from skylane.operators import enrich, merges, windows
from skylane.sinks.store import TableStore


def reprocess_time_range(messages: DataFrame, airports: DataFrame, store: TableStore, start: datetime, end: datetime,
                         stored: dict[str, DataFrame], cfg: TrackerConfig = DEFAULT_CONFIG) -> None:
    """Replace what ``airport_metrics`` and ``congestion_history`` hold for windows that start in [start, end).

    Both tables are written as new versions in ``store``; ``stored`` gives their contents where the store has none yet.
    Each new version is the last one's rows outside the range and the new results, so it makes no difference whether
    the range was replaced before. After a stop at any point, also between the two tables, the job is simply run again.
    Only messages observed in the range are parsed. The range must consist of whole windows.
    """
    length = timedelta(seconds=cfg.window_seconds)
    if any(t.timestamp() % cfg.window_seconds for t in (start, end)):
        raise ValueError("the range must start and end with a window")
    inside = messages.where((F.col("observed_at") >= F.lit(start)) & (F.col("observed_at") < F.lit(end)))
    new = windows.airport_window_metrics(enrich.enrich_position_reports(inside, airports, cfg, dedupe=False), cfg).persist()
    try:
        for name, rows, window_start in (
                ("airport_metrics", new.withColumn("created_at", F.current_timestamp()), F.col("window_start")),
                ("congestion_history", merges.history_rows(new), plus_micros(F.col("ts"), -int(length.total_seconds()) * 1_000_000))):
            version = store.latest_version(name)
            schema = stored[name].schema
            before = stored[name] if version is None else store.read(name, schema, version)
            store.write_version(merges.without_range(before, window_start, start, end).unionByName(rows.select(*schema.names)),
                                name, (version or 0) + 1)
    finally:
        new.unpersist()
