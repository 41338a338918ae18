"""Dashboard panels over small made-up tables: latest window, ties, nulls, exact bounds and order."""

from datetime import datetime, timedelta

import pytest

from skylane.plans import dashboard
from skylane.sources import schemas

NOW = datetime(2026, 5, 18, 5)
MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def airports(spark):
    return spark.createDataFrame([("XQAA", "Osk", None, None, 1.0, 2.0, 50.0, 0), ("XQBB", "Arn", None, None, 3.0, 4.0, 50.0, 1),
                                  ("XQCC", "Ébo", None, None, 5.0, 6.0, 50.0, None), ("XQDD", "Fen", None, None, 7.0, 8.0, 50.0, None)],
                                 schemas.AIRPORTS)


@pytest.fixture(scope="module")
def metrics(spark):
    def row(code, start, arrivals, departures, runway, score):
        return code, start, start + MINUTE, 0, 0, arrivals, departures, 0, runway, score, None
    return spark.createDataFrame([
        row("XQAA", NOW, 3, None, 10, 70.0), row("XQBB", NOW, 1, 2, 4, 29.99), row("XQCC", NOW, 0, 0, 0, None),
        row("XQZZ", NOW, 9, 9, 99, 99.0),                      # no such airport
        row("XQDD", NOW - MINUTE, 5, 5, 50, 95.0),             # not in the latest window
        row("XQAA", NOW - MINUTE, 5, 5, 50, 95.0)], schemas.AIRPORT_METRICS)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_busiest_airports(metrics, airports):
    assert _rows(dashboard.busiest_airports(metrics, airports)) == [("Osk", 70.0), ("Arn", 29.99), ("Ébo", None)]


def test_arrivals_vs_departures(metrics, airports):
    assert _rows(dashboard.arrivals_vs_departures(metrics, airports)) == [("Arn", 1, 2), ("Ébo", 0, 0), ("Osk", 3, None)]


def test_runway_load_now_leaves_out_airports_without_load(metrics, airports):
    assert _rows(dashboard.runway_load_now(metrics, airports)) == [("Osk", 10), ("Arn", 4)]


def test_congestion_map(metrics, airports):
    assert sorted(_rows(dashboard.congestion_map(metrics, airports))) == [
        ("Arn", 3.0, 4.0, 29.99), ("Osk", 1.0, 2.0, 70.0), ("Ébo", 5.0, 6.0, None)]


def test_severity_bands(metrics, airports):
    assert sorted(_rows(dashboard.severity_bands(metrics, airports))) == [
        ("Arn", 29.99, "green", 4, "green"), ("Osk", 70.0, "red", 10, "red"), ("Ébo", None, None, 0, "green")]


def test_congestion_over_time_counts_repeated_rows_and_both_ends(spark, airports):
    history = spark.createDataFrame(
        [("XQAA", NOW, 10.0, 0, 0), ("XQAA", NOW, 10.0, 0, 0), ("XQAA", NOW + timedelta(seconds=59), 40.0, 0, 0),
         ("XQBB", NOW + 2 * MINUTE, 5.0, 0, 0), ("XQBB", NOW + 2 * MINUTE + timedelta(microseconds=1), 99.0, 0, 0),
         ("XQBB", NOW - timedelta(microseconds=1), 99.0, 0, 0), ("XQZZ", NOW, 99.0, 0, 0)], schemas.CONGESTION_HISTORY)
    shown = dashboard.congestion_over_time(history, airports, NOW, NOW + 2 * MINUTE)
    assert _rows(shown) == [(NOW, "Osk", 20.0), (NOW + 2 * MINUTE, "Arn", 5.0)]


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("aa1", "A320", "OPX", None), ("AA2", "B738", "OPY", None)], schemas.AIRCRAFT_METADATA)


def test_inbound_overview(spark, airports, registry):
    def row(icao24, code, distance, seen, altitude=100.5):
        return icao24, code, "CS", 0.0, 0.0, altitude, 71.5, 0.0, False, distance, seen
    fresh, edge = NOW - timedelta(seconds=119), NOW - 2 * MINUTE
    inbound = spark.createDataFrame(
        [row("aa1", "XQAA", 12.35, fresh), row("aa2", "XQAA", 12.34, fresh), row("aa3", "XQCC", 1.0, fresh, 101.5),
         row("aa4", "XQAA", 1.0, edge), row("aa5", "XQZZ", 1.0, fresh)], schemas.INBOUND_AIRCRAFT)
    shown = dashboard.inbound_overview(inbound, airports, registry, NOW)
    assert _rows(shown) == [("Ébo", "CS", None, None, "aa3", 102.0, 72.0, 1.0, False),
                            ("Osk", "CS", None, None, "aa2", 100.0, 72.0, 12.3, False),      # the registry's key is AA2
                            ("Osk", "CS", "A320", "OPX", "aa1", 100.0, 72.0, 12.4, False)]
    only = dashboard.inbound_overview(inbound, airports, registry, NOW, filters={"airport": ["Ébo"]})
    assert [r.icao24 for r in only.collect()] == ["aa3"]


def test_holding_overview_and_bands(spark, airports, registry):
    def row(icao24, minutes, seen=NOW - timedelta(seconds=1)):
        return icao24, "XQAA", None, 2500.5, NOW - 3 * MINUTE, minutes, seen
    holding = spark.createDataFrame(
        [row("aa1", 1.0), row("bb1", 0.999), row("bb2", 4.95), row("bb3", 4.94), row("bb4", 12.0), row("bb5", 12.0, NOW - 2 * MINUTE)],
        schemas.HOLDING_AIRCRAFT)
    shown = _rows(dashboard.holding_overview(holding, airports, registry, NOW))
    assert [(r[4], r[6]) for r in shown] == [("bb4", 12.0), ("bb2", 5.0), ("bb3", 4.9), ("aa1", 1.0)]
    assert shown[3] == ("Osk", None, "A320", "OPX", "aa1", 2500.0, 1.0)
    bands = {r.icao24: r.band for r in dashboard.holding_bands(holding, airports, registry, NOW).collect()}
    assert bands == {"aa1": "yellow", "bb3": "yellow", "bb2": "orange", "bb4": "red"}
