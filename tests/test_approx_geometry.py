"""Approximate aggregates within their stated error, and catchment geometry against brute force."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from skylane.operators import approx, enrich
from skylane.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_approx_distinct_within_five_percent(t):
    e = enrich.enrich_position_reports(t.position_messages, t.airports, dedupe=False)
    exact = {(r.airport_icao, r.hour_start): r.n for r in
             e.groupBy("airport_icao", F.date_trunc("hour", "observed_at").alias("hour_start"))
              .agg(F.count_distinct("icao24").alias("n")).collect()}
    got = {(r.airport_icao, r.hour_start): r.approx_aircraft for r in approx.approx_distinct_aircraft_hourly(e).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_rank_within_one_percent(t):
    e = enrich.enrich_position_reports(t.position_messages, t.airports)
    vals = collections.defaultdict(list)
    for r in e.where(~F.col("on_ground")).select("airport_icao", "altitude_m").collect():
        vals[r.airport_icao].append(r.altitude_m)
    for r in approx.approx_altitude_quantiles(e).collect():
        xs = sorted(vals[r.airport_icao])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
