"""The tracker's running state, kept by Spark's own state store.

One streaming aggregation holds everything that the result tables need. A row of state is

* for each airport, minute and aircraft, its last report (``window``);
* for each aircraft and airport, its last inbound report (``inbound``);
* for each aircraft, airport and stretch as long as the holding gap, the first and the last holding
  report in it (``holding``). Reports of one stretch always belong to one session;
* for each corrupt message or rejected row, the reason (``corrupt``, ``rejected``).

All of it is a minimum or maximum over reports, so it doesn't matter in which order they arrive, how late, how often,
or in which micro-batch. Spark commits the state with the stream's progress: a restart or a replayed batch
changes nothing, and a batch costs what it touches, however many came before.

``TrackerState`` reads the state as tables, merged into the stored tables that the tracker started from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.config import DEFAULT_CONFIG, TrackerConfig
from skylane.functions.time import floor_time, micros
from skylane.operators import merges, tracking, windows
from skylane.sources import schemas

KEYS = ["kind", "airport_icao", "icao24", "slot", "id"]
DETAILS = {
    "flags": [*windows.FLAGS, "runway_load"],
    "position": ["latitude", "longitude", "velocity_ms", "heading", "on_ground", "distance_km"],
    "name": ["callsign", "altitude_m"],
    "problem": ["reason", "value"],
}
# RocksDB keeps state on disk and saves only what a batch changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def state_rows(reports: DataFrame, kinds: tuple[str, ...], cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows that each report adds to the state, for the kinds wanted.

    ``reports`` are enriched reports with the ``reason`` and ``value`` of corrupt messages and, as ``rejected``, why the
    inbound table refuses a row.
    """
    usable = F.col("reason").isNull()
    stretch = lambda us: floor_time(F.col("observed_at"), us)
    held = F.col("is_holding") & tracking.fits_holding_table()
    chosen = {
        "window": (usable, stretch(cfg.window_seconds * 1_000_000), None, ["flags"]),
        "inbound": (usable & F.col("is_inbound") & F.col("rejected").isNull(), None, None, ["position", "name"]),
        "holding": (usable & held, stretch(micros(cfg.holding_gap)), None, ["name"]),
        "corrupt": (~usable, None, F.col("seq"), ["problem"]),
        "rejected": (usable & F.col("is_inbound") & F.col("rejected").isNotNull(), None, F.col("seq"), ["problem"]),
    }

    def row(kind: str):
        _, slot, number, parts = chosen[kind]
        detail = {p: F.struct(*[F.col("rejected").alias("reason") if c == "reason" and kind == "rejected" else F.col(c)
                                for c in columns]) for p, columns in DETAILS.items()}
        empty = {p: F.when(F.lit(False), d) for p, d in detail.items()}
        return F.struct(
            F.lit(kind).alias("kind"), *[F.when(F.lit(kind != "corrupt"), F.col(c)).alias(c) for c in ("airport_icao", "icao24")],
            (F.lit(None).cast("timestamp") if slot is None else slot).alias("slot"),
            (F.lit(None).cast("long") if number is None else number).alias("id"),
            F.struct("observed_at", "seq", *[(detail if p in parts else empty)[p].alias(p) for p in DETAILS]).alias("last"))

    added = F.array_compact(F.array(*[F.when(chosen[k][0], row(k)) for k in kinds]))
    return reports.select("observed_at", F.current_timestamp().alias("now"), F.inline(added))


def running_state(rows: DataFrame) -> DataFrame:
    """The streaming aggregation: first and last report, and first processing time, for each key."""
    return rows.groupBy(*KEYS).agg(F.min("observed_at").alias("first"), F.max("last").alias("last"), F.min("now").alias("since"))


class TrackerState:
    """The current result tables of a tracker run, read from its checkpoint folder."""

    def __init__(self, spark: SparkSession, checkpoint: str, stored: dict[str, DataFrame] | None = None,
                 cfg: TrackerConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.checkpoint = checkpoint
        self.stored = stored or {}
        self.cfg = cfg

    def _rows(self, kind: str) -> DataFrame:
        found = self.spark.read.format("statestore").load(self.checkpoint)
        # The reader names aggregates by their function, so they are named anew by position.
        last = found.schema["value"].dataType.fields[1].dataType.simpleString()
        value = F.col("value").cast(f"struct<first:timestamp,last:{last},since:timestamp>")
        return found.where(F.col("key.kind") == kind).select("key.*", value.alias("v")).select(*KEYS, "v.*")

    def _stored(self, name: str) -> DataFrame:
        schema = schemas.TABLES[name]
        return self.stored[name].select(*schema.fieldNames()) if name in self.stored else self.spark.createDataFrame([], schema)

    def _metrics(self) -> tuple[DataFrame, DataFrame]:
        """New window results, and when each window was first written."""
        last = self._rows("window").withColumnRenamed("slot", "window_start")
        rows = last.select("airport_icao", "window_start", "icao24", "last.flags.*")
        written = last.groupBy("airport_icao", "window_start").agg(F.min("since").alias("created_at"))
        return windows.window_metrics(rows, self.cfg), written

    def airport_metrics(self) -> DataFrame:
        new, written = self._metrics()
        return merges.upsert_airport_metrics(self._stored("airport_metrics"), new.join(written, merges.METRIC_KEYS), F.col("created_at"))

    def congestion_history(self) -> DataFrame:
        return merges.append_congestion_history(self._stored("congestion_history"), self._metrics()[0])

    def inbound_aircraft(self) -> DataFrame:
        latest = self._rows("inbound").select("icao24", "airport_icao", "last.position.*", "last.name.*",
                                              F.col("last.observed_at").alias("last_seen"))
        return merges.upsert_inbound_aircraft(self._stored("inbound_aircraft"), latest)

    def holding_aircraft(self) -> DataFrame:
        stretches = self._rows("holding").select("icao24", "airport_icao", F.col("first").alias("_start"),
                                                 F.col("last.observed_at").alias("_end"), "last.seq", "last.name.*")
        return merges.continue_holdings(self._stored("holding_aircraft"), stretches, self.cfg)

    def quarantine(self) -> DataFrame:
        return self._rows("corrupt").select(F.col("id").alias("seq"), "last.observed_at", "last.problem.*")

    def rejected_inbound_rows(self) -> DataFrame:
        return self._rows("rejected").select(F.col("id").alias("seq"), "icao24", "airport_icao", "last.problem.reason")
