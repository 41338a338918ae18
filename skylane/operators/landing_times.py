"""How long inbound aircraft still need to touchdown, learned from past approaches.

An aircraft tends to keep the pace it has had since it entered the catchment: the minutes it took for each kilometre
closer to the airport. The model is a handful of sums over past approaches: the usual pace, from which a new approach
starts, and how far the time at an unchanged pace is off at each distance. Sums are over whole metres and
microseconds, so the order of rows never changes a prediction.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.config import DEFAULT_CONFIG, TrackerConfig
from skylane.functions.time import micros
from skylane.operators.approaches import KEYS, approach_steps
from skylane.operators.scans import bucket_of, running_last
from skylane.session import checkpointed

PRIOR_M = 2000           # metres flown at the usual pace before an aircraft's own pace counts for half
BAND_M = 5000            # width of the distance bands that are corrected apart
DEFAULT_PACE = 10_000    # microseconds a metre (360 km/h), used until a landing has been seen


def inbound_steps(enriched: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reports with their way since entering the catchment, and ``landed_us``, the touchdown that ended it, if any.

    They are computed once and kept in a checkpoint. Ground reports are included; an approach's own are the airborne ones.
    """
    bucket = bucket_of(F.col("at.observed_at"), micros(cfg.scan_bucket))
    metres = F.round(F.col("distance_km") * 1000).cast("long")
    steps = approach_steps(enriched, cfg, ["distance_km", "is_inbound"]).select(
        *KEYS, F.struct("observed_at", "seq", metres.alias("metres")).alias("at"), "on_ground", "is_inbound", "enters", "lands")
    runs = running_last(steps, KEYS, ["at"], {"entered": F.col("enters")}, bucket, cfg.scan_tasks)
    runs = checkpointed(runs.withColumn("entered", F.when(F.col("enters"), F.col("at")).otherwise(F.col("entered"))))
    landings = runs.where("lands").select(*KEYS, "entered", F.unix_micros("at.observed_at").alias("landed_us"))
    return runs.join(landings, [*KEYS, "entered"], "left").select(
        "at.seq", *KEYS, "at.observed_at", "on_ground", "is_inbound", "at.metres", "landed_us",
        (F.unix_micros("at.observed_at") - F.unix_micros("entered.observed_at")).alias("flown_us"),
        F.greatest(F.col("entered.metres") - F.col("at.metres"), F.lit(0)).alias("closer"))


def _unchanged_us(pace: Column | float) -> Column:
    """Microseconds to touchdown if the aircraft keeps its pace so far."""
    return F.col("metres") * (F.col("flown_us") + PRIOR_M * pace) / (F.col("closer") + PRIOR_M)


def _with_prediction(reports: DataFrame, past: DataFrame) -> DataFrame:
    """``reports`` with ``predicted_min``, learned from the approach reports in ``past``.

    Distances that no past approach covers go uncorrected. No prediction exceeds the longest time seen.
    """
    left = F.col("landed_us") - F.unix_micros("observed_at")
    usual = past.agg(F.sum(left).alias("us"), F.sum("metres").alias("metres"), F.max(left).alias("longest")).first()
    pace = usual.us / usual.metres if usual.metres else DEFAULT_PACE
    band = F.floor(F.col("metres") / BAND_M)
    bands = past.groupBy(band.alias("band")).agg(
        F.try_divide(F.sum(left), F.sum(F.round(_unchanged_us(pace)).cast("long"))).alias("share"))
    expected = _unchanged_us(pace) * F.coalesce("share", F.lit(1.0))
    return (reports.withColumn("band", band).join(bands, "band", "left")
            .withColumn("predicted_min", F.least(expected, F.lit(usual.longest).cast("double")) / 60e6))


def predict_landing_times(enriched: DataFrame, held_out: timedelta = timedelta(hours=2),
                          cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Minutes to touchdown: tested on the approaches of the last ``held_out``, and predicted for aircraft now inbound.

    Tests learn from approaches that had landed before, and a report's prediction uses only that aircraft's way up to it.
    Forecasts, for each aircraft whose latest inbound report is airborne and fresh, learn from all approaches.
    """
    steps = inbound_steps(enriched, cfg)
    latest = F.lit(steps.agg(F.max(F.unix_micros("observed_at"))).first()[0]).cast("long")
    cut = latest - micros(held_out)
    landed = steps.where("landed_us IS NOT NULL AND NOT on_ground")
    tests = _with_prediction(landed.where(F.unix_micros("observed_at") > cut), landed.where(F.col("landed_us") <= cut))
    # An aircraft whose latest inbound report is on the ground isn't under way any more.
    last = (steps.where("is_inbound").groupBy(*KEYS).agg(F.max(F.struct("observed_at", "seq", "on_ground")).alias("r"))
            .where(~F.col("r.on_ground") & (F.unix_micros("r.observed_at") > latest - micros(cfg.freshness))))
    coming = _with_prediction(steps.join(last.select("r.seq"), "seq", "left_semi"), landed)
    actual = (F.col("landed_us") - F.unix_micros("observed_at")) / 60e6
    columns = lambda kind, minutes: ["seq", F.lit(kind).alias("kind"), *KEYS, "observed_at", minutes.alias("actual_min"), "predicted_min"]
    return tests.select(*columns("test", actual)).unionByName(coming.select(*columns("forecast", F.lit(None).cast("double"))))
