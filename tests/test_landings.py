"""Landing times learned from past approaches, and score weights fitted to delays."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from skylane import queries
from skylane.operators import enrich, landing_times, score_weights
from skylane.session import checkpointed
from skylane.sources.tables import Tables

SCHEMA = ("icao24 string, airport_icao string, observed_at timestamp, seq long, on_ground boolean, distance_km double, "
          "is_inbound boolean")


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    t = Tables(spark, sf001)
    return checkpointed(enrich.enrich_position_reports(t.position_messages, t.airports))


def _rows(df):
    return {(r.seq, r.kind): r for r in df.collect()}


def test_forecasts_for_aircraft_under_way(spark):
    t0 = datetime(2026, 1, 1, 6)
    at = lambda minute: t0 + timedelta(minutes=minute)
    # "a" landed at an even pace of 3 km a minute; "b" is inbound at the same pace, "c" has landed, "d" fell silent.
    rows = [("a", "X", at(m), m, m == 10, 30.0 - 3 * m, True) for m in range(11)]
    rows += [("b", "X", at(200 + m), 200 + m, False, 30.0 - 3 * m, True) for m in range(5)]
    rows += [("c", "X", at(200 + m), 300 + m, m == 4, 12.0 - 3 * m, True) for m in range(5)]
    rows += [("d", "X", at(202), 400, False, 9.0, True), ("unknown", "X", at(204), 500, False, 9.0, True)]
    got = _rows(landing_times.predict_landing_times(spark.createDataFrame(rows + rows[:3], SCHEMA)))
    assert {k for k in got if k[1] == "forecast"} == {(204, "forecast")}
    assert got[204, "forecast"].actual_min is None and 5 < got[204, "forecast"].predicted_min < 7
    first = _rows(landing_times.predict_landing_times(spark.createDataFrame(rows[11:16], SCHEMA)))
    assert first.keys() == {(204, "forecast")} and 5 < first[204, "forecast"].predicted_min < 7
    assert landing_times.predict_landing_times(spark.createDataFrame([], SCHEMA)).count() == 0


def _error(x, y, base, weights):
    return float(((base + x @ weights - y) ** 2).sum())


def test_fit_is_the_best_without_negative_weights():
    rng = np.random.default_rng(5)
    for case in range(20):
        x = rng.integers(0, 9, (60, 5)).astype(float)
        if case % 4 == 0:
            x[:, 4] = x[:, 0] + x[:, 1]       # terms that depend on each other
        y = x @ rng.normal(0, 1, 5) + rng.normal(0, 1, 60) - 3
        rows = np.column_stack((np.ones(60), x, y))
        base, weights = score_weights.least_squares(rows.T @ rows / 60)
        assert (weights >= 0).all()
        # At the optimum no error falls along a term, and none that is used could fall along it either way.
        slope = x.T @ (base + x @ weights - y)
        assert abs((base + x @ weights - y).sum()) < 1e-6
        assert (slope > -1e-6).all() and (abs(slope[weights > 0]) < 1e-6).all()


def test_a_longer_feed_is_scanned_by_more_tasks(spark, sf001, monkeypatch):
    messages = spark.read.parquet(f"{sf001}/position_messages.parquet").count()
    whole = queries.landings_and_takeoffs(spark, sf001)
    monkeypatch.setattr(queries, "SCAN_MESSAGES", messages // 30)
    dealt = queries.landings_and_takeoffs(spark, sf001)
    assert dealt.rdd.getNumPartitions() >= 30
    assert sorted(map(repr, dealt.collect())) == sorted(map(repr, whole.collect()))
