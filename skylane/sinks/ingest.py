"""Stores what the ingest step makes of the feed: one table of usable reports, one of corrupt messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skylane.config import DEFAULT_CONFIG, TrackerConfig
from skylane.operators import enrich, parse
from skylane.sinks.store import TableStore
from skylane.sources.schemas import ENRICHED_REPORTS, QUARANTINE


def store_reports(messages: DataFrame, airports: DataFrame, store: TableStore,
                  cfg: TrackerConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Write the tables ``position_reports`` and ``quarantine`` and return both as stored.

    The messages are decoded once for both tables.
    """
    decoded = parse.without_usable_text(parse.decode_messages(messages.select("seq", "observed_at", "value"))).persist()
    try:
        store.write_version(parse.corrupt_messages(decoded).distinct(), "quarantine", 1)
        reports = enrich.enrich_reports(parse.typed_reports(decoded), enrich.tracked_airports(airports, cfg), cfg)
        store.write_version(reports.distinct(), "position_reports", 1)
    finally:
        decoded.unpersist()
    return store.read("position_reports", ENRICHED_REPORTS), store.read("quarantine", QUARANTINE)
