"""Window metrics published once, when the window has closed, for readers that can't take corrections.

A window closes ``delay`` after its end by the clock of arriving messages. Reports that arrive in time count; later ones
are stored apart with the window they missed. The stream must deliver messages in the order of ``received_at``.

Spark emits a window once its watermark has passed the end. That watermark has to follow all messages, usable or not,
so each message also sends a tick: a row without an aircraft whose time is that of its arrival.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from skylane.config import DEFAULT_CONFIG, TrackerConfig
from skylane.functions.time import micros
from skylane.operators import enrich, windows
from skylane.sources.schemas import AIRPORT_METRICS, ENRICHED_REPORTS, QUARANTINE
from skylane.streaming.jobs import StreamRun, start

DELAY = timedelta(seconds=30)
_METRICS = StructType([f for f in AIRPORT_METRICS.fields if f.name in windows.METRIC_COLUMNS])
_ASIDE = StructType([*ENRICHED_REPORTS.fields, *[f for f in QUARANTINE.fields if f.name in ("reason", "value")],
                     StructField("window_start", TimestampType()), StructField("kind", StringType())])


def _in_time(cfg: TrackerConfig, delay: timedelta):
    closes = F.unix_micros("window_start") + cfg.window_seconds * 1_000_000 + micros(delay)
    return F.unix_micros("received_at") <= closes


def closed_windows(messages: DataFrame, airports: list, cfg: TrackerConfig = DEFAULT_CONFIG, delay: timedelta = DELAY) -> DataFrame:
    """The stream of window metrics, one row for each airport and closed window with a report in time."""
    whole, tick = (F.struct(v.alias("value"), F.lit(t).alias("tick")) for v, t in ((F.col("value"), False), (F.lit(None).cast("string"), True)))
    rows = enrich.reports_and_corrupt_messages(
        messages.select("seq", "observed_at", "received_at", F.inline(F.array(whole, tick))), airports, cfg, keep=("received_at", "tick"))
    rows = windows.with_window(rows, cfg).where(F.col("tick") | (F.col("reason").isNull() & _in_time(cfg, delay)))
    # Watermarks count milliseconds. Rounded up less one, a tick reaches a closing time only if it came after it.
    arrived = F.timestamp_millis(F.ceil(F.unix_micros("received_at") / 1000) - 1)
    length = f"{cfg.window_seconds} seconds"
    flags = [*windows.FLAGS, "runway_load"]
    last = (rows.select(F.when(F.col("tick"), arrived).otherwise(F.col("window_start")).alias("clock"), "observed_at", "seq", *flags,
                        *[F.when(~F.col("tick"), F.col(c)).alias(c) for c in ("airport_icao", "icao24")])
            .withWatermark("clock", f"{micros(delay) // 1000} milliseconds")
            .groupBy(F.window("clock", length), "airport_icao", "icao24").agg(F.max(F.struct("observed_at", "seq", *flags)).alias("r")))
    counted = (last.select("window", "airport_icao", *[f"r.{c}" for c in flags])
               .groupBy(F.window("window", length), "airport_icao")
               .agg(*windows.window_counts(), F.count("airport_icao").alias("named"))
               .where("named > 0"))         # not by airport: that filter would move down and take the ticks away
    return windows.scored(counted.select("*", F.col("window.start").alias("window_start")), cfg)


def run_closed_windows(messages: DataFrame, airports: DataFrame, folder: str, run: StreamRun,
                       cfg: TrackerConfig = DEFAULT_CONFIG, delay: timedelta = DELAY) -> None:
    """Store closed windows below ``folder``, and late reports and corrupt messages, each once, beside them."""
    tracked = enrich.tracked_airports(airports, cfg)
    closed = closed_windows(messages, tracked, cfg, delay)
    start(closed.writeStream.format("parquet").option("path", f"{folder}/windows"), StreamRun(f"{run.checkpoint}/windows", run.trigger_once, run.processing_time))
    rows = windows.with_window(enrich.reports_and_corrupt_messages(messages, tracked, cfg, keep=("received_at",)), cfg)
    aside = (rows.where(F.col("reason").isNotNull() | ~_in_time(cfg, delay)).dropDuplicates(["seq"]).drop("received_at")
             .withColumn("kind", F.when(F.col("reason").isNull(), "late").otherwise("corrupt")))
    start(aside.writeStream.format("parquet").partitionBy("kind").option("path", f"{folder}/aside"),
          StreamRun(f"{run.checkpoint}/aside", run.trigger_once, run.processing_time))


def read_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_METRICS).parquet(f"{folder}/windows").select(*windows.METRIC_COLUMNS)


def read_late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that came too late, with the window they missed."""
    return (spark.read.schema(_ASIDE).parquet(f"{folder}/aside").where("kind = 'late'")
            .select(*ENRICHED_REPORTS.fieldNames(), "window_start"))
