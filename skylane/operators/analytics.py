"""Reports over enriched position reports and the stored history.

Distinct counts are computed in two steps: first per (group, aircraft),
where each report's ``seq`` belongs to exactly one row, then summed per
group. That avoids Spark's row expansion for several distinct aggregates
in one query, and the partial aggregate absorbs a hot aircraft before the
shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.config import DEFAULT_CONFIG, SCORE_BANDS, TrackerConfig
from skylane.functions.bands import band, band_rank
from skylane.functions.time import hour_start, micros
from skylane.operators.enrich import (ENRICH_POSITION_REPORTS_SQL, NEAREST_AIRPORT_SQL, tracked_airports,
                                      with_nearest_distance)
from skylane.operators.parse import DECODED_MESSAGES_SQL, PARSE_POSITION_MESSAGES_SQL, decode_messages
from skylane.operators.scans import bucket_of, trailing_range, with_previous
from skylane.operators.windows import AIRPORT_WINDOW_METRICS_SQL, LAST_REPORT_PER_WINDOW_SQL


def airport_hourly_traffic(enriched: DataFrame) -> DataFrame:
    per_aircraft = (enriched.withColumn("hour_start", hour_start(F.col("observed_at")))
                    .groupBy("airport_icao", "hour_start", "icao24")
                    .agg(F.count_distinct("seq").alias("reports"),
                         F.bool_or("is_inbound").alias("i"), F.bool_or("is_outbound").alias("o"),
                         F.bool_or("is_holding").alias("h"), F.bool_or("on_ground").alias("g")))
    return (per_aircraft.groupBy("airport_icao", "hour_start")
            .agg(F.sum("reports").cast("long").alias("reports"),
                 F.count(F.lit(1)).alias("aircraft"),
                 F.count_if("i").alias("inbound_aircraft"), F.count_if("o").alias("outbound_aircraft"),
                 F.count_if("h").alias("holding_aircraft"), F.count_if("g").alias("ground_aircraft")))


def _meta(metadata: DataFrame, col: str, alias: str) -> DataFrame:
    return metadata.select("icao24", F.col(col).alias(alias))


def traffic_by_aircraft_type(enriched: DataFrame, metadata: DataFrame) -> DataFrame:
    """Distinct aircraft and reports per airport, hour and type code.

    The registry join happens after the first aggregation, on one row per
    aircraft, airport and hour rather than on every report.
    """
    per_aircraft = (enriched.withColumn("hour_start", hour_start(F.col("observed_at")))
                    .groupBy("airport_icao", "hour_start", "icao24")
                    .agg(F.count_distinct("seq").alias("reports")))
    return (per_aircraft.join(_meta(metadata, "typecode", "typecode"), "icao24", "left")
            .groupBy("airport_icao", "hour_start", "typecode")
            .agg(F.count(F.lit(1)).alias("aircraft"), F.sum("reports").cast("long").alias("reports")))


def traffic_by_operator(enriched: DataFrame, metadata: DataFrame) -> DataFrame:
    per_aircraft = (enriched.groupBy("airport_icao", "icao24")
                    .agg(F.count_distinct("seq").alias("reports"), F.bool_or("is_inbound").alias("i")))
    return (per_aircraft.join(_meta(metadata, "operatoricao", "operator"), "icao24", "left")
            .groupBy("airport_icao", "operator")
            .agg(F.count(F.lit(1)).alias("aircraft"), F.count_if("i").alias("inbound_aircraft"),
                 F.sum("reports").cast("long").alias("reports")))


def unregistered_aircraft(enriched: DataFrame, metadata: DataFrame) -> DataFrame:
    per_airport = (enriched.groupBy("icao24", "airport_icao")
                   .agg(F.count_distinct("seq").alias("reports"),
                        F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen")))
    per_aircraft = (per_airport.groupBy("icao24")
                    .agg(F.sum("reports").cast("long").alias("reports"),
                         F.count(F.lit(1)).alias("airports"),
                         F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
    return per_aircraft.join(metadata.select("icao24"), "icao24", "left_anti")


def aircraft_activity_summary(enriched: DataFrame) -> DataFrame:
    """One row per aircraft. Callsigns are grouped first, so no sets of them are built per report."""
    per_callsign = (enriched.groupBy("icao24", "airport_icao", "callsign")
                    .agg(F.count_distinct("seq").alias("reports"),
                         F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"),
                         F.max("altitude_m").alias("max_altitude_m")))
    return (per_callsign.groupBy("icao24")
            .agg(F.sum("reports").cast("long").alias("reports"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.size(F.collect_set("airport_icao")).cast("long").alias("airports"),
                 F.array_sort(F.collect_set("callsign")).alias("callsigns"),
                 F.max("max_altitude_m").alias("max_altitude_m")))


def aircraft_last_position(enriched: DataFrame) -> DataFrame:
    last = F.max(F.struct("observed_at", "seq", "airport_icao", "callsign", "latitude", "longitude",
                          "altitude_m", "on_ground")).alias("r")
    per_airport = (enriched.groupBy("icao24", "airport_icao")
                   .agg(last, F.count_distinct("seq").alias("reports")))
    out = per_airport.groupBy("icao24").agg(F.max("r").alias("r"), F.sum("reports").cast("long").alias("reports"))
    return out.select("icao24", "r.seq", "r.observed_at", "r.airport_icao", "r.callsign", "r.latitude",
                      "r.longitude", "r.altitude_m", "r.on_ground", "reports")


def catchment_switches(last_reports: DataFrame) -> DataFrame:
    g = (last_reports.groupBy("window_start", "icao24")
         .agg(F.array_sort(F.collect_set("airport_icao")).alias("airports")))
    return (g.withColumn("n_airports", F.size("airports").cast("int"))
            .where(F.col("n_airports") >= 2))


def hourly_congestion_summary(history: DataFrame) -> DataFrame:
    """Hourly mean and peak per airport; retried duplicate writes count once.

    One shuffle by (airport, hour) serves both the duplicate removal and the
    aggregation: both group on supersets of that partitioning.
    """
    return (history.withColumn("hour_start", hour_start(F.col("ts")))
            .repartition("airport_icao", "hour_start")
            .distinct()
            .groupBy("airport_icao", "hour_start")
            .agg(F.count(F.lit(1)).alias("windows"), F.avg("congestion_score").alias("mean_score"),
                 F.max("congestion_score").alias("max_score"), F.avg("inbound_count").alias("mean_inbound")))


def history_metrics_mismatch(metrics: DataFrame, history: DataFrame) -> DataFrame:
    """Metrics rows missing from or differing in the history, and orphaned history."""
    m = metrics.select("airport_icao", "window_end", F.col("congestion_score").alias("m_s"),
                       F.col("inbound_count").alias("m_i"), F.col("holding_count").alias("m_h"))
    h = history.select("airport_icao", F.col("ts").alias("window_end"),
                       F.col("congestion_score").alias("h_s"), F.col("inbound_count").alias("h_i"),
                       F.col("holding_count").alias("h_h"))
    keys = ["airport_icao", "window_end"]
    differs = (~F.col("m_s").eqNullSafe(F.col("h_s")) | ~F.col("m_i").eqNullSafe(F.col("h_i"))
               | ~F.col("m_h").eqNullSafe(F.col("h_h")))
    # one pass: every matched pair, metrics-only and history-only row is classified
    issue = (F.when(F.col("h_present").isNull(), F.lit("missing"))
             .when(F.col("m_present").isNull(), F.lit("orphan"))
             .when(differs, F.lit("differs")))
    m2 = m.withColumn("m_present", F.lit(True))
    h2 = h.withColumn("h_present", F.lit(True))
    joined = m2.join(h2, keys, "full_outer")
    return joined.select(*keys, issue.alias("issue")).where(F.col("issue").isNotNull()).distinct()


def peak_congestion_windows(metrics: DataFrame, top: int = 5) -> DataFrame:
    """Top windows per airport by score (null last), later window first on ties.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so each task ships at most k rows per airport.
    """
    w = Window.partitionBy("airport_icao").orderBy(F.col("congestion_score").desc_nulls_last(),
                                                   F.col("window_start").desc())
    return (metrics.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("airport_icao", F.col("rank").cast("int"), "window_start", "window_end",
                    "congestion_score", "inbound_count", "holding_count"))


def congestion_rank_per_window(metrics: DataFrame) -> DataFrame:
    w = Window.partitionBy("window_start")
    wr = w.orderBy(F.col("congestion_score").desc())
    return metrics.select("airport_icao", "window_start", "congestion_score",
                          F.rank().over(wr).cast("int").alias("rank"),
                          F.count(F.lit(1)).over(w).cast("int").alias("airports_in_window"),
                          (F.col("congestion_score") / F.sum("congestion_score").over(w)).alias("share"))


def rolling_congestion_average(metrics: DataFrame, reach: timedelta = timedelta(minutes=14),
                               bucket: timedelta = timedelta(days=1)) -> DataFrame:
    """Mean score over the airport's stored windows in the trailing 15 minutes."""
    rows = metrics.select("airport_icao", "window_start", "congestion_score")
    out = trailing_range(rows, ["airport_icao"], "window_start", micros(reach), micros(bucket),
                         {"avg_score_15m": F.avg("congestion_score"), "n_windows": F.count(F.lit(1))})
    return out.withColumn("n_windows", F.col("n_windows").cast("int"))


def congestion_alerts(metrics: DataFrame, bucket: timedelta = timedelta(days=1)) -> DataFrame:
    """Rows whose band is higher than the band of the airport's previous scored row."""
    rows = (metrics.where(F.col("congestion_score").isNotNull())
            .select("airport_icao", "window_start", "congestion_score"))
    p = with_previous(rows, ["airport_icao"], ["window_start"], ["congestion_score"],
                      bucket_of(F.col("window_start"), micros(bucket)), dedupe=False)
    return (p.where(band_rank(F.col("congestion_score"), SCORE_BANDS)
                    > band_rank(F.col("prev_congestion_score"), SCORE_BANDS))
            .select("airport_icao", "window_start", "congestion_score",
                    band(F.col("congestion_score"), SCORE_BANDS).alias("band"),
                    band(F.col("prev_congestion_score"), SCORE_BANDS).alias("previous_band")))


def repeated_reports(messages: DataFrame) -> DataFrame:
    """The same position text and observation time under several sequence numbers.

    One pass, grouped on the text's SHA-256, so that the texts themselves are not shuffled.
    """
    text = F.sha2(F.col("value").cast("binary"), 256).alias("_text")
    g = (messages.groupBy("observed_at", text)
         .agg(F.min(F.struct("seq", "msg_key")).alias("first"),
              F.count_distinct("seq").alias("n_seq"), F.count(F.lit(1)).alias("n_rows")))
    return (g.where(F.col("n_seq") >= 2)
            .select(F.col("first.seq").alias("first_seq"), "observed_at",
                    F.col("first.msg_key").alias("msg_key"), "n_seq", "n_rows"))


def late_reports(messages: DataFrame, threshold_s: float = 30.0, seq_bucket: int = 1 << 20) -> DataFrame:
    """Messages observed more than ``threshold_s`` before the newest earlier observation.

    ``high`` is the greatest ``observed_at`` among rows with a smaller
    ``seq``: a running maximum in ``seq`` order. It is computed per range of
    ``seq_bucket`` sequence numbers, plus the maximum of all earlier ranges
    taken from a one-row-per-range summary, so no task scans the whole feed.
    """
    rows = messages.select("seq", "observed_at", "received_at", "msg_key",
                           F.floor(F.col("seq") / F.lit(seq_bucket)).cast("long").alias("_b"))
    summary = rows.groupBy("_b").agg(F.max("observed_at").alias("_m"))
    summary = summary.select("_b", F.max("_m").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    w = Window.partitionBy("_b").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_in", F.max("observed_at").over(w))
    j = within.join(summary, "_b", "left")
    high = F.greatest(F.col("_in"), F.col("_before"))
    late = (F.unix_micros(high) - F.unix_micros(F.col("observed_at"))).cast("double") / F.lit(1e6)
    return (j.select("seq", "observed_at", "received_at", late.alias("lateness_s"), "msg_key")
            .where(F.col("lateness_s") > F.lit(threshold_s))
            .distinct())


# ---- the same results in plain SQL, over tables registered under their own names ----

_HOUR = "to_timestamp(floor(epoch({x}) / 3600) * 3600)"
_E = f"e AS ({ENRICH_POSITION_REPORTS_SQL})"

AIRPORT_HOURLY_TRAFFIC_SQL = f"""
WITH {_E}
SELECT airport_icao, {_HOUR.format(x='observed_at')} AS hour_start, count(DISTINCT seq) AS reports,
       count(DISTINCT icao24) AS aircraft,
       count(DISTINCT icao24) FILTER (WHERE is_inbound) AS inbound_aircraft,
       count(DISTINCT icao24) FILTER (WHERE is_outbound) AS outbound_aircraft,
       count(DISTINCT icao24) FILTER (WHERE is_holding) AS holding_aircraft,
       count(DISTINCT icao24) FILTER (WHERE on_ground) AS ground_aircraft
FROM e GROUP BY 1, 2
"""

TRAFFIC_BY_AIRCRAFT_TYPE_SQL = f"""
WITH {_E}
SELECT e.airport_icao, {_HOUR.format(x='e.observed_at')} AS hour_start, m.typecode,
       count(DISTINCT e.icao24) AS aircraft, count(DISTINCT e.seq) AS reports
FROM e LEFT JOIN aircraft_metadata m ON m.icao24 = e.icao24 GROUP BY 1, 2, 3
"""

TRAFFIC_BY_OPERATOR_SQL = f"""
WITH {_E}
SELECT e.airport_icao, m.operatoricao AS operator, count(DISTINCT e.icao24) AS aircraft,
       count(DISTINCT e.icao24) FILTER (WHERE e.is_inbound) AS inbound_aircraft, count(DISTINCT e.seq) AS reports
FROM e LEFT JOIN aircraft_metadata m ON m.icao24 = e.icao24 GROUP BY 1, 2
"""

UNREGISTERED_AIRCRAFT_SQL = f"""
WITH {_E}
SELECT icao24, count(DISTINCT seq) AS reports, count(DISTINCT airport_icao) AS airports,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM e WHERE icao24 NOT IN (SELECT icao24 FROM aircraft_metadata) GROUP BY 1
"""

AIRCRAFT_ACTIVITY_SUMMARY_SQL = f"""
WITH {_E}
SELECT icao24, count(DISTINCT seq) AS reports, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       count(DISTINCT airport_icao) AS airports,
       coalesce(list_sort(list_distinct(list(callsign) FILTER (WHERE callsign IS NOT NULL))), []) AS callsigns,
       max(altitude_m) AS max_altitude_m
FROM e GROUP BY 1
"""

AIRCRAFT_LAST_POSITION_SQL = f"""
WITH {_E},
r AS (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY observed_at DESC, seq DESC) AS rn,
             count(*) OVER (PARTITION BY icao24) AS reports FROM e)
SELECT icao24, seq, observed_at, airport_icao, callsign, latitude, longitude, altitude_m, on_ground, reports
FROM r WHERE rn = 1
"""

CATCHMENT_SWITCHES_SQL = f"""
WITH l AS ({LAST_REPORT_PER_WINDOW_SQL})
SELECT window_start, icao24, list_sort(list(DISTINCT airport_icao)) AS airports,
       CAST(count(DISTINCT airport_icao) AS INTEGER) AS n_airports
FROM l GROUP BY 1, 2 HAVING count(DISTINCT airport_icao) >= 2
"""

HOURLY_CONGESTION_SUMMARY_SQL = f"""
SELECT airport_icao, {_HOUR.format(x='ts')} AS hour_start, count(*) AS windows,
       avg(congestion_score) AS mean_score, max(congestion_score) AS max_score, avg(inbound_count) AS mean_inbound
FROM (SELECT DISTINCT * FROM congestion_history) GROUP BY 1, 2
"""

HISTORY_METRICS_MISMATCH_SQL = """
SELECT airport_icao, window_end, 'missing' AS issue FROM airport_metrics m
WHERE NOT EXISTS (SELECT 1 FROM congestion_history h WHERE h.airport_icao = m.airport_icao AND h.ts = m.window_end)
UNION
SELECT DISTINCT m.airport_icao, m.window_end, 'differs' FROM airport_metrics m JOIN congestion_history h
  ON h.airport_icao = m.airport_icao AND h.ts = m.window_end
WHERE h.congestion_score IS DISTINCT FROM m.congestion_score OR h.inbound_count IS DISTINCT FROM m.inbound_count
   OR h.holding_count IS DISTINCT FROM m.holding_count
UNION
SELECT DISTINCT airport_icao, ts, 'orphan' FROM congestion_history h
WHERE NOT EXISTS (SELECT 1 FROM airport_metrics m WHERE h.airport_icao = m.airport_icao AND h.ts = m.window_end)
"""

PEAK_CONGESTION_WINDOWS_SQL = """
SELECT airport_icao, CAST(rank AS INTEGER) AS rank, window_start, window_end, congestion_score, inbound_count,
       holding_count
FROM (SELECT *, row_number() OVER (PARTITION BY airport_icao
                                   ORDER BY congestion_score DESC NULLS LAST, window_start DESC) AS rank
      FROM airport_metrics)
WHERE rank <= 5
"""

CONGESTION_RANK_PER_WINDOW_SQL = f"""
WITH m AS ({AIRPORT_WINDOW_METRICS_SQL})
SELECT airport_icao, window_start, congestion_score,
       CAST(rank() OVER (PARTITION BY window_start ORDER BY congestion_score DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY window_start) AS INTEGER) AS airports_in_window,
       congestion_score / sum(congestion_score) OVER (PARTITION BY window_start) AS share
FROM m
"""

ROLLING_CONGESTION_AVERAGE_SQL = """
SELECT airport_icao, window_start, congestion_score,
       avg(congestion_score) OVER w AS avg_score_15m, CAST(count(*) OVER w AS INTEGER) AS n_windows
FROM airport_metrics
WINDOW w AS (PARTITION BY airport_icao ORDER BY window_start
             RANGE BETWEEN INTERVAL 14 MINUTE PRECEDING AND CURRENT ROW)
"""

CONGESTION_ALERTS_SQL = """
WITH b AS (
  SELECT airport_icao, window_start, congestion_score,
         CASE WHEN congestion_score >= 70 THEN 3 WHEN congestion_score >= 50 THEN 2
              WHEN congestion_score >= 30 THEN 1 ELSE 0 END AS r
  FROM airport_metrics WHERE congestion_score IS NOT NULL),
p AS (SELECT *, lag(r) OVER (PARTITION BY airport_icao ORDER BY window_start) AS pr FROM b)
SELECT airport_icao, window_start, congestion_score,
       ['green', 'yellow', 'orange', 'red'][r + 1] AS band, ['green', 'yellow', 'orange', 'red'][pr + 1] AS previous_band
FROM p WHERE pr IS NOT NULL AND r > pr
"""

REPEATED_REPORTS_SQL = """
SELECT min(seq) AS first_seq, observed_at, arg_min_null(msg_key, seq) AS msg_key, count(DISTINCT seq) AS n_seq,
       count(*) AS n_rows
FROM position_messages GROUP BY observed_at, value HAVING count(DISTINCT seq) >= 2
"""

LATE_REPORTS_SQL = """
WITH d AS (SELECT DISTINCT seq, observed_at, received_at, msg_key FROM position_messages),
h AS (SELECT *, max(observed_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM d)
SELECT seq, observed_at, received_at, (epoch_us(high) - epoch_us(observed_at)) / 1e6 AS lateness_s, msg_key
FROM h WHERE (epoch_us(high) - epoch_us(observed_at)) / 1e6 > 30
"""


def feed_quality_summary(messages: DataFrame, airports: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per stream partition and hour: rows, messages and what became of them.

    Every message gets one status (its corruption reason, ``no_position``,
    ``out_of_range`` or ``kept``); copies of a message share it. Counting
    per (partition, hour, seq) first makes the message counts exact without
    a distinct aggregate per status.
    """
    decoded = decode_messages(messages.select("seq", "observed_at", "feed_partition", "value"))
    lat, lon = F.col("m.latitude"), F.col("m.longitude")
    with_pos = decoded.select("seq", "observed_at", "feed_partition", "reason",
                              F.when(F.col("reason").isNull(), lat).alias("latitude"),
                              F.when(F.col("reason").isNull(), lon).alias("longitude"))
    near = with_nearest_distance(with_pos, tracked_airports(airports, cfg), cfg)
    status = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_position"))
              .when(F.col("distance_raw") <= F.lit(cfg.radius_km), F.lit("kept"))
              .otherwise(F.lit("out_of_range")))
    per_msg = (near.select("feed_partition", hour_start(F.col("observed_at")).alias("hour_start"), "seq",
                           status.alias("status"))
               .groupBy("feed_partition", "hour_start", "seq")
               .agg(F.count(F.lit(1)).alias("rows"), F.max("status").alias("status")))
    counts = [F.count_if(F.col("status") == s).alias(s) for s in
              ("not_json", "not_object", "bad_type", "no_position", "out_of_range", "kept")]
    return (per_msg.groupBy("feed_partition", "hour_start")
            .agg(F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("messages"), *counts))


FEED_QUALITY_SUMMARY_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
p AS ({PARSE_POSITION_MESSAGES_SQL}),
n AS ({NEAREST_AIRPORT_SQL}),
msg AS (SELECT DISTINCT seq, feed_partition, {_HOUR.format(x='observed_at')} AS hour_start FROM position_messages),
rc AS (SELECT feed_partition, {_HOUR.format(x='observed_at')} AS hour_start, count(*) AS rows
       FROM position_messages GROUP BY 1, 2),
st AS (
  SELECT msg.*, CASE WHEN d.reason IS NOT NULL THEN d.reason
                     WHEN p.seq IS NULL THEN 'no_position'
                     WHEN n.seq IS NULL THEN 'out_of_range' ELSE 'kept' END AS status
  FROM msg JOIN d ON d.seq = msg.seq LEFT JOIN p ON p.seq = msg.seq LEFT JOIN n ON n.seq = msg.seq)
SELECT st.feed_partition, st.hour_start, any_value(rc.rows) AS rows, count(*) AS messages,
       count_if(status = 'not_json') AS not_json, count_if(status = 'not_object') AS not_object,
       count_if(status = 'bad_type') AS bad_type, count_if(status = 'no_position') AS no_position,
       count_if(status = 'out_of_range') AS out_of_range, count_if(status = 'kept') AS kept
FROM st JOIN rc ON rc.feed_partition = st.feed_partition AND rc.hour_start = st.hour_start
GROUP BY 1, 2
"""
