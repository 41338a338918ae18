"""Geometry of the tracked airports' catchments: overlapping pairs and their clusters.

Pairs are found with a grid join rather than by comparing every airport
with every other: each airport lands in one latitude/longitude cell and
probes the cells within reach, so the join is an equi-join on the cell.
Clusters are the connected components of the pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.functions.geo import haversine_km
from skylane.functions.rounding import round_half_even, round_half_even_sql
from skylane.operators.components import connected_components

_KM_PER_DEG = 111.32


def grid_pairs(points: DataFrame, reach_km: float, cell_deg: float = 1.0) -> DataFrame:
    """Pairs (a, b), a < b by ``id``, of points at most ``reach_km`` apart.

    ``points`` has ``id``, ``lat``, ``lon``. Each point probes the cells a
    circle of ``reach_km`` can touch: one cell row per ``cell_deg`` of
    latitude and, per row, as many columns as the reach spans in longitude at
    the row's widest latitude. Returns ``a``, ``b`` and ``distance_km``.
    """
    lat_cells = int(math.ceil(reach_km / (_KM_PER_DEG * cell_deg)))
    ncols = int(round(360 / cell_deg))
    home = points.select("id", "lat", "lon",
                         F.floor(F.col("lat") / cell_deg).cast("int").alias("cy"),
                         F.floor(F.col("lon") / cell_deg).cast("int").alias("cx"))
    probe = home.select("id", "lat", "lon", "cx", "cy",
                        F.explode(F.sequence(F.lit(-lat_cells), F.lit(lat_cells))).alias("dy"))
    probe = probe.select("id", "lat", "lon", "cx", (F.col("cy") + F.col("dy")).alias("py"))
    # widest latitude of the probed row decides how many longitude cells to scan
    edge = F.greatest(F.abs(F.col("py") * cell_deg), F.abs((F.col("py") + 1) * cell_deg))
    cosw = F.cos(F.radians(F.least(edge, F.lit(89.9))))
    span = F.least(F.ceil(F.lit(reach_km) / (F.lit(_KM_PER_DEG * cell_deg) * cosw)).cast("int"),
                   F.lit(ncols // 2))
    probe = probe.select("id", "lat", "lon", "py",
                         F.explode(F.sequence(-span, span)).alias("dx"), "cx")
    probe = probe.select(F.col("id").alias("a"), F.col("lat").alias("alat"), F.col("lon").alias("alon"),
                         F.col("py").alias("cy"), F.pmod(F.col("cx") + F.col("dx"), F.lit(ncols)).alias("cx"))
    target = home.select(F.col("id").alias("b"), F.col("lat").alias("blat"), F.col("lon").alias("blon"), "cy",
                         F.pmod(F.col("cx"), F.lit(ncols)).alias("cx"))
    j = probe.join(target, ["cy", "cx"]).where(F.col("a") < F.col("b"))
    d = haversine_km(F.col("alat"), F.col("alon"), F.col("blat"), F.col("blon"))
    return (j.select("a", "b", d.alias("distance_km")).where(F.col("distance_km") <= F.lit(reach_km))
            .distinct())


def airport_catchment_overlaps(airports: DataFrame, radius_km: float = 50.0) -> DataFrame:
    pts = airports.where(F.col("tracked_ord").isNotNull()).select(
        F.col("icao_code").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    pairs = grid_pairs(pts, 2 * radius_km)
    return pairs.select(F.col("a").alias("airport_a"), F.col("b").alias("airport_b"),
                        round_half_even("distance_km", 2).alias("distance_km"))


def catchment_overlap_groups(airports: DataFrame, radius_km: float = 50.0) -> DataFrame:
    nodes = airports.where(F.col("tracked_ord").isNotNull()).select(F.col("icao_code").alias("id"))
    pairs = airport_catchment_overlaps(airports, radius_km).select(
        F.col("airport_a").alias("a"), F.col("airport_b").alias("b"))
    linked = connected_components(pairs)
    comp = nodes.join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("group_id"))
    sizes = comp.groupBy("group_id").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return comp.join(sizes, "group_id").select(F.col("id").alias("icao_code"), "group_id", "group_size")


# ---- the same results in plain SQL, over tables registered under their own names ----

def _pair_distance_sql() -> str:
    deg = "0.017453292519943295"
    a = (f"(sin(((b.latitude - a.latitude) * {deg}) / 2.0) * sin(((b.latitude - a.latitude) * {deg}) / 2.0)"
         f" + cos(a.latitude * {deg}) * cos(b.latitude * {deg})"
         f" * (sin(((b.longitude - a.longitude) * {deg}) / 2.0) * sin(((b.longitude - a.longitude) * {deg}) / 2.0)))")
    return f"12742.0 * atan2(sqrt({a}), sqrt(1.0 - {a}))"


AIRPORT_CATCHMENT_OVERLAPS_SQL = f"""
WITH t AS (SELECT * FROM airports WHERE tracked_ord IS NOT NULL),
p AS (SELECT a.icao_code AS airport_a, b.icao_code AS airport_b, {_pair_distance_sql()} AS d
      FROM t a JOIN t b ON a.icao_code < b.icao_code)
SELECT airport_a, airport_b, {round_half_even_sql('d', 2)} AS distance_km FROM p WHERE d <= 100.0
"""
