"""Forecasts of each airport's congestion score from its stored history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.time import micros

MINUTE_US = 60_000_000


def learn(history: DataFrame) -> DataFrame:
    """Each airport's mean score, last score, and ``persistence``: how much of a deviation is left a minute later.

    Scores return to their mean: that share is the slope of a score over the one a minute before, held between 0 and 0.98,
    as a deviation that never faded would be carried into the whole forecast. It is 0 where no two rows lie
    a minute apart or all scores are equal.
    """
    order = Window.partitionBy("airport_icao").orderBy("ts")
    before = F.lag(F.struct("ts", "score")).over(order)
    pairs = history.withColumn("before", F.when(
        F.unix_micros("ts") - F.unix_micros(before["ts"]) == MINUTE_US, before["score"]))
    slope = F.try_divide(F.covar_pop("before", F.when(F.col("before").isNotNull(), F.col("score"))), F.var_pop("before"))
    return pairs.groupBy("airport_icao").agg(
        F.avg("score").alias("mean"), F.max(F.struct("ts", "score")).alias("last"),
        F.least(F.greatest(F.coalesce(slope, F.lit(0.0)), F.lit(0.0)), F.lit(0.98)).alias("persistence"))


def expected_score(ts: Column) -> Column:
    """The score a model row expects at ``ts``: the last deviation from the mean, fading with every minute since."""
    minutes = (F.unix_micros(ts) - F.unix_micros("last.ts")) / MINUTE_US
    left = F.when(F.col("persistence") > 0, F.pow("persistence", minutes)).otherwise(0.0)
    return F.greatest(F.col("mean") + left * (F.col("last.score") - F.col("mean")), F.lit(0.0))


def forecast_congestion(history: DataFrame, held_out: timedelta = timedelta(hours=2),
                        ahead: timedelta = timedelta(hours=1)) -> DataFrame:
    """Predictions for the last ``held_out`` of the history, made from what came before, and for every minute ``ahead``.

    Repeated rows count once; differing scores of one airport and time are averaged. Airports without
    earlier rows are expected at the mean of all airports, or at 0 if there is none.
    """
    rows = history.select("airport_icao", "ts", "congestion_score").distinct().groupBy("airport_icao", "ts").agg(
        F.avg("congestion_score").alias("score"))
    end = F.lit(rows.agg(F.max(F.unix_micros("ts"))).first()[0]).cast("long")
    early = F.unix_micros("ts") <= end - micros(held_out)
    past = rows.where(early)
    usual = F.lit(past.agg(F.avg("score")).first()[0] or 0.0)
    tested = (rows.where(~early).join(learn(past), "airport_icao", "left")
              .select("airport_icao", "ts", F.lit("test").alias("kind"), F.col("score").alias("actual"),
                      F.when(F.col("mean").isNull(), usual).otherwise(expected_score(F.col("ts"))).alias("predicted")))
    minutes = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(micros(ahead) // MINUTE_US).cast("long"))).alias("minute")
    coming = learn(rows).select("*", minutes).withColumn("ts", F.timestamp_micros(end + F.col("minute") * MINUTE_US))
    return tested.unionByName(coming.select("airport_icao", "ts", F.lit("forecast").alias("kind"), F.lit(None).cast("double").alias("actual"),
                                            expected_score(F.col("ts")).alias("predicted")))
