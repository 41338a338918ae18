"""The tracker's streaming jobs.

Every job reads its source with an explicit schema, is one streaming query, and keeps progress and state in a
checkpoint folder. After a stop it resumes there, and a replayed micro-batch changes nothing:

* ``run_tracker`` keeps the result tables as running state (``streaming.state``);
* ``run_ingest`` stores each report and each corrupt message once, ``run_archive`` each raw message once, in
  Spark's exactly-once file sink. Messages delivered again are known by their ``seq``, which the state store keeps;
* ``run_publish_states`` publishes feed states as messages.

Nothing is dropped for lateness. ``trigger_once`` runs a job over everything available and stops, which is how tests
and back-fills run it; a deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from skylane.config import DEFAULT_CONFIG, TrackerConfig
from skylane.functions.time import hour_start
from skylane.operators import enrich, feed, tracking
from skylane.sources.schemas import ENRICHED_REPORTS, POSITION_MESSAGES, QUARANTINE
from skylane.streaming.state import STATE_STORE, running_state, state_rows

TABLE_KINDS = {"airport_metrics": "window", "inbound_aircraft": "inbound", "holding_aircraft": "holding"}


@dataclass
class StreamRun:
    checkpoint: str
    trigger_once: bool = True
    processing_time: str = "15 seconds"


def start(writer, run: StreamRun):
    """Start a query with its state in RocksDB; the session's own settings stay as they were."""
    spark = SparkSession.active()
    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        writer = writer.option("checkpointLocation", run.checkpoint)
        writer = writer.trigger(availableNow=True) if run.trigger_once else writer.trigger(processingTime=run.processing_time)
        query = writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if run.trigger_once:
        query.awaitTermination()
    return query


def run_tracker(messages: DataFrame, airports: DataFrame, run: StreamRun, tables: tuple[str, ...] = tuple(TABLE_KINDS),
                cfg: TrackerConfig = DEFAULT_CONFIG, arrival_time: bool = False):
    """Consume a message stream and keep the chosen result tables current; ``TrackerState`` reads them.

    ``airport_metrics`` includes the congestion history. The stream is read, parsed and enriched once for all tables;
    corrupt messages and rejected inbound rows are set aside. With ``arrival_time`` each message is stamped with the time it
    is processed (constant within a micro-batch), so windows follow the wall clock; replays then differ.
    """
    if arrival_time:
        messages = messages.withColumn("observed_at", F.current_timestamp())
    reports = enrich.reports_and_corrupt_messages(messages, enrich.tracked_airports(airports, cfg), cfg)
    codes = airports.select(F.col("icao_code").alias("_code")).distinct()
    checked = (reports.join(codes, F.col("airport_icao") == F.col("_code"), "left")
               .withColumn("rejected", tracking.inbound_row_fault(F.col("_code").isNotNull())))
    kinds = tuple(TABLE_KINDS[t] for t in tables) + ("corrupt",) + (("rejected",) if "inbound_aircraft" in tables else ())
    rows = running_state(state_rows(checked, kinds, cfg))
    return start(rows.writeStream.format("noop").outputMode("update"), run)      # the state is the result


# ---- tables of single messages ------------------------------------------------------------------

def _once(rows: DataFrame, copies_within: str | None) -> DataFrame:
    """Rows without later copies of a ``seq``. With ``copies_within`` a ``seq`` is forgotten that long after its arrival."""
    if copies_within is None:
        return rows.dropDuplicates(["seq"])
    return rows.withWatermark("received_at", copies_within).dropDuplicatesWithinWatermark(["seq"])


_INGESTED = StructType([*ENRICHED_REPORTS.fields, *[f for f in QUARANTINE.fields if f.name in ("reason", "value")],
                        StructField("kind", StringType()), StructField("day", DateType())])


def run_ingest(messages: DataFrame, airports: DataFrame, folder: str, run: StreamRun, cfg: TrackerConfig = DEFAULT_CONFIG):
    """Store every enriched report, and every corrupt message with its reason, by kind and day of observation."""
    reports = enrich.reports_and_corrupt_messages(messages, enrich.tracked_airports(airports, cfg), cfg)
    rows = _once(reports, None).withColumns({"kind": F.when(F.col("reason").isNull(), "report").otherwise("corrupt"),
                                             "day": F.to_date("observed_at")})
    return start(rows.writeStream.format("parquet").partitionBy("kind", "day").option("path", folder), run)


def stored_reports(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INGESTED).parquet(folder).where("kind = 'report'").select(*ENRICHED_REPORTS.fieldNames())


def stored_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INGESTED).parquet(folder).where("kind = 'corrupt'").select(*QUARANTINE.fieldNames())


_ARCHIVED = StructType([*POSITION_MESSAGES.fields, StructField("observed_hour", TimestampType()), StructField("hour", StringType())])


def _hour_name(ts):
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd-HH")


def run_archive(messages: DataFrame, folder: str, run: StreamRun, copies_within: str | None = None):
    """Store every raw message once and unchanged, by hour of observation, before the feed's retention deletes it.

    ``copies_within`` (such as ``"2 hours"``) bounds the state where the feed never repeats a message later than that.
    """
    rows = _once(messages.select(*POSITION_MESSAGES.fieldNames()), copies_within)
    rows = rows.withColumns({"observed_hour": hour_start(F.col("observed_at")), "hour": _hour_name(F.col("observed_at"))})
    return start(rows.writeStream.format("parquet").partitionBy("hour").option("path", folder), run)


def read_archive(spark: SparkSession, folder: str, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Archived messages observed in [start, end); only the folders of those hours are read."""
    rows = spark.read.schema(_ARCHIVED).parquet(folder)
    if start is not None:
        rows = rows.where((F.col("hour") >= _hour_name(F.lit(start))) & (F.col("observed_at") >= F.lit(start)))
    if end is not None:
        rows = rows.where((F.col("hour") <= _hour_name(F.lit(end - timedelta(microseconds=1)))) & (F.col("observed_at") < F.lit(end)))
    return rows.drop("hour")


# ---- publishing ---------------------------------------------------------------------------------

def run_publish_states(states: DataFrame, out_folder: str, run: StreamRun, boxes=None,
                       cfg: TrackerConfig = DEFAULT_CONFIG):
    """Publish polled feed states as gzip JSON text with Spark's exactly-once file sink."""
    msgs = feed.publish_state_messages(states, boxes, cfg)
    return start(msgs.writeStream.format("text").option("compression", "gzip").option("path", out_folder), run)


def run_publish_states_kafka(states: DataFrame, servers: str, topic: str, run: StreamRun, boxes=None,
                             cfg: TrackerConfig = DEFAULT_CONFIG):
    """Publish polled feed states to a gzip-compressed Kafka topic, keyed by transponder id.

    Spark's Kafka sink needs its connector on the classpath; the topic then
    holds the same messages as ``run_publish_states`` writes to files.
    """
    flat = feed.coverage_box_filter(feed.flatten_feed_states(states), boxes, cfg)
    return start(feed.keyed_state_messages(flat).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers).option("topic", topic)
                  .option("kafka.compression.type", "gzip"), run)
