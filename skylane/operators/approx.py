"""Approximate aggregates for cheap dashboards over long spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.functions.time import hour_start


def approx_distinct_aircraft_hourly(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per airport and hour.

    Sketches merge map-side, so the shuffle carries one sketch per group and
    task whatever the number of reports; repeats never change a sketch.
    """
    return (enriched.groupBy("airport_icao", hour_start(F.col("observed_at")).alias("hour_start"))
            .agg(F.approx_count_distinct("icao24", rsd).cast("double").alias("approx_aircraft")))


def approx_altitude_quantiles(enriched_unique: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile altitude of airborne reports per airport.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at
    most 1/accuracy of the group size. Input must hold one row per report.
    """
    air = enriched_unique.where(~F.col("on_ground"))
    q = F.percentile_approx("altitude_m", [0.5, 0.9, 0.99], accuracy)
    return (air.groupBy("airport_icao").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("airport_icao", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def top_transponders(messages: DataFrame, k: int = 10) -> DataFrame:
    """Heaviest message keys by row count (redeliveries included).

    The per-key count is exact: a partial count per task, one shuffle of one
    row per key and task, then a top-k that keeps k rows per partition.
    """
    return (messages.where(F.col("msg_key").isNotNull()).groupBy("msg_key")
            .agg(F.count(F.lit(1)).cast("double").alias("approx_messages"))
            .orderBy(F.col("approx_messages").desc(), F.col("msg_key")).limit(k))
