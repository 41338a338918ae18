"""Nearest-airport assignment and traffic classification.

Both are narrow, per-row column expressions: no shuffle and no state, so
the same plan serves batch files and micro-batches of a stream.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.config import DEFAULT_CONFIG, TrackerConfig
from skylane.functions.geo import Airport, haversine_term, nearest_airport, term_to_km
from skylane.functions.rounding import round_half_even, round_half_even_sql
from skylane.operators.parse import (PARSE_POSITION_MESSAGES_SQL, decode_messages, parse_position_messages,
                                     typed_reports, without_usable_text)

ENRICHED_COLUMNS = ["seq", "observed_at", "icao24", "callsign", "airport_icao", "distance_km",
                    "latitude", "longitude", "altitude_m", "velocity_ms", "heading", "on_ground",
                    "vert_rate", "is_inbound", "is_outbound", "is_arrival", "is_departure",
                    "is_holding", "runway_load"]


def tracked_airports(airports: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG):
    """The airports reports may be assigned to, in tie-break order.

    Small sets become literals in the plan: at most
    ``cfg.max_literal_airports + 1`` rows are fetched to the driver. Beyond
    the cap the tracked airports stay a DataFrame and the search runs as a
    grid join (``with_nearest_distance`` picks the form).
    """
    tracked = airports.where(F.col("tracked_ord").isNotNull())
    rows = (tracked.select("icao_code", "latitude", "longitude", "tracked_ord")
            .orderBy("tracked_ord", "icao_code")
            .limit(cfg.max_literal_airports + 1)
            .collect())
    if len(rows) > cfg.max_literal_airports:
        return tracked
    return [Airport(r.icao_code, float(r.latitude), float(r.longitude), int(r.tracked_ord)) for r in rows]


GRID_CELL_DEG = 0.5


def airport_cell_index(tracked: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG,
                       cell_deg: float = GRID_CELL_DEG) -> DataFrame:
    """One row per grid cell any catchment touches, with its candidate airports.

    Each airport is listed under every cell within its radius (latitude
    span from the radius, longitude span widened for the cell row's highest
    latitude, wrapped at 180 degrees). The index grows with the airport set,
    not with the reports.
    """
    km_per_deg = cfg.earth_radius_km * math.pi / 180.0
    reach = cfg.radius_km * 1.01 / km_per_deg + cell_deg
    ncols = int(round(360 / cell_deg))
    ap = tracked.select(F.col("icao_code").alias("icao"), F.col("latitude").alias("lat"),
                        F.col("longitude").alias("lon"), F.col("tracked_ord").alias("ord"))
    rows = ap.select("*", F.explode(F.sequence(
        F.floor((F.col("lat") - reach) / cell_deg).cast("int"),
        F.floor((F.col("lat") + reach) / cell_deg).cast("int"))).alias("cy"))
    top = F.greatest(F.abs(F.col("cy") * cell_deg), F.abs((F.col("cy") + 1) * cell_deg))
    span = F.least(F.ceil((F.lit(reach) / F.cos(F.radians(F.least(top, F.lit(89.0))))) / cell_deg).cast("int"),
                   F.lit(ncols // 2))
    rows = rows.select("*", F.explode(F.sequence(-span, span)).alias("dx"))
    rows = rows.select("icao", "lat", "lon", "ord", "cy",
                       F.pmod(F.floor(F.col("lon") / cell_deg).cast("int") + F.col("dx"), F.lit(ncols)).alias("cx"))
    return (rows.groupBy("cy", "cx")
            .agg(F.array_sort(F.collect_set(F.struct("ord", "icao", "lat", "lon"))).alias("cands")))


def _nearest_by_grid(reports: DataFrame, tracked: DataFrame, cfg: TrackerConfig,
                     cell_deg: float = GRID_CELL_DEG) -> DataFrame:
    """Nearest airport through an equi-join on the report's grid cell.

    The cell index is small and joined by Spark's size-checked broadcast
    (sort-merge beyond the threshold); the per-report minimum over the cell's
    candidates is an array expression, so reports are never shuffled. Reports
    in cells no catchment touches keep a null winner.
    """
    ncols = int(round(360 / cell_deg))
    idx = airport_cell_index(tracked, cfg, cell_deg)
    keyed = reports.withColumn("_cy", F.floor(F.col("latitude") / cell_deg).cast("int")) \
                   .withColumn("_cx", F.pmod(F.floor(F.col("longitude") / cell_deg).cast("int"), F.lit(ncols)))
    j = keyed.join(idx, (F.col("_cy") == F.col("cy")) & (F.col("_cx") == F.col("cx")), "left")
    lat, lon = F.col("latitude"), F.col("longitude")
    best = F.array_min(F.transform(F.col("cands"), lambda c: F.struct(
        haversine_term(lat, lon, c["lat"], c["lon"]).alias("a"), c["ord"].alias("ord"), c["icao"].alias("icao"))))
    return j.withColumn("_best", best).drop("_cy", "_cx", "cy", "cx", "cands")


def with_nearest_distance(reports: DataFrame, airports: list[Airport],
                          cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the nearest tracked ``airport_icao`` and the unrounded ``distance_raw``.

    The winner is computed once and emitted through a generator, so a later
    radius filter does not re-evaluate the per-airport terms.
    """
    if isinstance(airports, DataFrame):
        with_best = _nearest_by_grid(reports, airports, cfg)
    else:
        with_best = reports.withColumn("_best", nearest_airport("latitude", "longitude", airports))
    dist = term_to_km(F.col("_best.a"), cfg.earth_radius_km)
    return (with_best
            .select("*", F.inline(F.array(F.struct(
                F.col("_best.icao").alias("airport_icao"), dist.alias("distance_raw")))))
            .drop("_best"))


def with_nearest_airport(reports: DataFrame, airports: list[Airport],
                         cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``airport_icao`` and unrounded ``distance_raw``; drop far reports."""
    return (with_nearest_distance(reports, airports, cfg)
            .where(F.col("distance_raw") <= F.lit(cfg.radius_km)))


def traffic_flags(cfg: TrackerConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The five traffic flags and the runway indicator as columns.

    Expects ``on_ground``, unrounded ``altitude_m``, ``vert_rate`` and the
    rounded ``distance_km``. A NaN vertical rate makes every comparison
    false, as it would in plain floating-point code (Spark orders NaN above
    every number, so ``> x`` is guarded).
    """
    g = F.col("on_ground")
    a = F.col("altitude_m")
    v = F.col("vert_rate")
    v_ok = ~F.isnan(v)
    low = a < F.lit(cfg.low_altitude_m)
    inbound = g | (low & (v < F.lit(-cfg.climb_rate_ms)))
    outbound = ~g & low & (v > F.lit(cfg.climb_rate_ms)) & v_ok
    return {
        "is_inbound": inbound,
        "is_outbound": outbound,
        "is_arrival": inbound & (g | (a < F.lit(cfg.arrival_altitude_m))),
        "is_departure": outbound & (a < F.lit(cfg.departure_altitude_m)),
        "is_holding": (~g & (a >= F.lit(cfg.holding_min_altitude_m))
                       & (a <= F.lit(cfg.holding_max_altitude_m))
                       & (F.abs(v) < F.lit(cfg.holding_max_rate_ms))
                       & (F.col("distance_km") < F.lit(cfg.holding_max_distance_km))),
        "runway_load": F.when(g | (a < F.lit(cfg.runway_altitude_m)), 1).otherwise(0).cast("int"),
    }


def classify(assigned: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rounded distance, traffic flags, then 1-decimal rounding of telemetry; ``keep`` names further columns to pass on."""
    df = assigned.withColumn("distance_km", round_half_even("distance_raw", 2))
    flags = traffic_flags(cfg)
    return df.select(
        "seq", "observed_at", "icao24", "callsign", "airport_icao", "distance_km",
        "latitude", "longitude",
        round_half_even("altitude_m", 1).alias("altitude_m"),
        round_half_even("velocity_ms", 1).alias("velocity_ms"),
        round_half_even("heading", 1).alias("heading"),
        "on_ground", "vert_rate",
        *[flags[k].alias(k) for k in ("is_inbound", "is_outbound", "is_arrival",
                                      "is_departure", "is_holding", "runway_load")], *keep)


def reports_and_corrupt_messages(messages: DataFrame, airports: list[Airport], cfg: TrackerConfig = DEFAULT_CONFIG,
                                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched reports and, beside them, corrupt messages with their ``reason`` and ``value``, from one pass over the feed.

    ``keep`` names further columns of the messages to pass on.
    """
    decoded = without_usable_text(decode_messages(messages.select("seq", "observed_at", "value", *keep)), keep)
    placed = with_nearest_distance(typed_reports(decoded, keep_corrupt=True, keep=keep), airports, cfg)
    return classify(placed.where((F.col("distance_raw") <= F.lit(cfg.radius_km)) | F.col("reason").isNotNull()), cfg,
                    keep=("reason", "value", *keep))


def reports_with_headings(messages: DataFrame, airports: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Enriched reports with ``heading_deg``, the heading as the aircraft sent it; redelivered copies stay."""
    parsed = typed_reports(decode_messages(messages.select("seq", "observed_at", "value")), keep=(F.col("m.heading").alias("heading_deg"),))
    return classify(with_nearest_airport(parsed, tracked_airports(airports, cfg), cfg), cfg, keep=("heading_deg",))


def enrich_reports(parsed: DataFrame, airports: list[Airport],
                   cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed reports -> enriched reports (nearest airport, flags)."""
    return classify(with_nearest_airport(parsed, airports, cfg), cfg)


def enrich_position_reports(messages: DataFrame, airports: DataFrame,
                            cfg: TrackerConfig = DEFAULT_CONFIG, dedupe: bool = True) -> DataFrame:
    """Whole ingest step: parse, assign the nearest airport and classify.

    With ``dedupe=False`` redelivered copies are kept (they are identical),
    which lets duplicate-insensitive aggregations skip a shuffle on ``seq``.
    """
    out = enrich_reports(parse_position_messages(messages, dedupe=False),
                         tracked_airports(airports, cfg), cfg)
    return out.distinct() if dedupe else out


def assign_nearest_airport(messages: DataFrame, airports: DataFrame,
                           cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """``seq, airport_icao, distance_km`` for every report within the radius."""
    parsed = parse_position_messages(messages, dedupe=False)
    out = with_nearest_airport(parsed, tracked_airports(airports, cfg), cfg)
    return (out.select("seq", "airport_icao",
                       round_half_even("distance_raw", 2).alias("distance_km"))
            .distinct())


# ---- the same results in plain SQL, over tables registered under their own names ----

def _term_sql() -> str:
    deg = "0.017453292519943295"
    return (f"sin(((a.latitude - p.latitude) * {deg}) / 2.0) * sin(((a.latitude - p.latitude) * {deg}) / 2.0)"
            f" + cos(p.latitude * {deg}) * cos(a.latitude * {deg})"
            f" * (sin(((a.longitude - p.longitude) * {deg}) / 2.0) * sin(((a.longitude - p.longitude) * {deg}) / 2.0))")


NEAREST_AIRPORT_SQL = f"""
WITH parsed AS ({PARSE_POSITION_MESSAGES_SQL}),
cand AS (
  SELECT p.seq, a.icao_code, a.tracked_ord, {_term_sql()} AS term
  FROM parsed p, (SELECT * FROM airports WHERE tracked_ord IS NOT NULL) a),
best AS (
  SELECT seq, icao_code, 12742.0 * atan2(sqrt(term), sqrt(1.0 - term)) AS distance_raw,
         row_number() OVER (PARTITION BY seq ORDER BY term, tracked_ord) AS rn
  FROM cand)
SELECT p.*, b.icao_code AS airport_icao, b.distance_raw
FROM parsed p JOIN best b ON p.seq = b.seq AND b.rn = 1
WHERE b.distance_raw <= 50.0
"""

ASSIGN_NEAREST_AIRPORT_SQL = f"""
WITH n AS ({NEAREST_AIRPORT_SQL})
SELECT seq, airport_icao, {round_half_even_sql('distance_raw', 2)} AS distance_km FROM n
"""

ENRICH_POSITION_REPORTS_SQL = f"""
WITH n AS ({NEAREST_AIRPORT_SQL}),
c AS (SELECT *, {round_half_even_sql('distance_raw', 2)} AS distance_km FROM n),
f AS (
  SELECT *,
    on_ground OR (altitude_m < 5000 AND vert_rate < -1) AS is_inbound,
    NOT on_ground AND altitude_m < 5000 AND vert_rate > 1 AND NOT isnan(vert_rate) AS is_outbound
  FROM c)
SELECT seq, observed_at, icao24, callsign, airport_icao, distance_km, latitude, longitude,
       {round_half_even_sql('altitude_m', 1)} AS altitude_m,
       {round_half_even_sql('velocity_ms', 1)} AS velocity_ms,
       {round_half_even_sql('heading', 1)} AS heading,
       on_ground, vert_rate, is_inbound, is_outbound,
       is_inbound AND (on_ground OR altitude_m < 500) AS is_arrival,
       is_outbound AND altitude_m < 2000 AS is_departure,
       NOT on_ground AND altitude_m >= 1000 AND altitude_m <= 4000 AND abs(vert_rate) < 2
         AND distance_km < 35 AS is_holding,
       CAST(CASE WHEN on_ground OR altitude_m < 1500 THEN 1 ELSE 0 END AS INTEGER) AS runway_load
FROM f
"""
