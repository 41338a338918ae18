"""Weights for the congestion score, derived from the delays that landing aircraft had."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.config import DEFAULT_CONFIG, TrackerConfig
from skylane.operators.approaches import arrival_delays
from skylane.operators.windows import last_report_per_window, window_counts, with_window

TERMS = {"inbound": "inbound_count", "outbound": "outbound_count", "holding": "holding_count",
         "runway": "runway_load", "total": "aircraft"}


def least_squares(products: np.ndarray) -> tuple[float, np.ndarray]:
    """The base and the weights, none negative, with the least sum of squared errors.

    ``products`` holds the mean products of (1, terms..., delay) with each other. The best weights are a plain
    least-squares fit over those terms that aren't 0, so the fit over every choice of terms is tried.
    """
    mean = products[0]
    spread = products - np.outer(mean, mean)      # about the means, which takes the base out of the search
    terms = range(1, len(mean) - 1)
    best, weights = 0.0, np.zeros(len(mean) - 2)
    for chosen in (list(c) for n in terms for c in combinations(terms, n)):
        fit = np.linalg.lstsq(spread[np.ix_(chosen, chosen)], spread[chosen, -1], rcond=1e-10)[0]
        error = fit @ spread[np.ix_(chosen, chosen)] @ fit - 2 * fit @ spread[chosen, -1]
        if (fit >= 0).all() and error < best:
            best, weights = error, np.zeros(len(mean) - 2)
            weights[np.array(chosen) - 1] = fit
    return float(mean[-1] - weights @ mean[1:-1]), weights


def calibrate_score_weights(enriched: DataFrame, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each term of the congestion score with its current weight and the minutes of delay that one more of it goes with.

    Every landing is paired with its airport's window at the time it entered the catchment. Spark adds up the products
    of terms and delays; only these 28 sums reach the driver. Without landings there are no rows.
    """
    delays = with_window(arrival_delays(enriched, cfg).select("airport_icao", F.col("entered_at").alias("observed_at"), "delay_min"), cfg)
    counts = last_report_per_window(enriched, cfg).groupBy("airport_icao", "window_start").agg(*window_counts())
    columns = [F.lit(1.0), *[F.col(c).cast("double") for c in TERMS.values()], F.col("delay_min")]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = delays.join(counts, ["airport_icao", "window_start"]).agg(*[F.avg(columns[i] * columns[j]) for i, j in pairs]).first()
    schema = "term string, current_weight double, weight double"
    if sums[0] is None:
        return enriched.sparkSession.createDataFrame([], schema)
    products = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    base, weights = least_squares(products)
    current = [cfg.w_inbound, cfg.w_outbound, cfg.w_holding, cfg.w_runway, cfg.w_aircraft]
    return enriched.sparkSession.createDataFrame(
        [*zip(TERMS, current, weights.tolist()), ("base", None, base)], schema)
