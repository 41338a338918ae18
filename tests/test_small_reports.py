"""Reports, checks and stored results over small made-up rows whose answers are written out by hand."""

import uuid
from datetime import datetime, timedelta

import pytest

from skylane.config import Box
from skylane.operators import analytics, feed, merges, metadata, tracking
from skylane.session import checkpoint_dir
from skylane.sinks.ingest import store_reports
from skylane.sinks.store import TableStore
from skylane.sources import schemas

T0 = datetime(2026, 5, 18, 5)
MINUTE = timedelta(minutes=1)


def _set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def _report(seq, icao24, airport="XQAA", at=T0, inbound=False, holding=False, callsign=None, altitude=2000.0):
    return (seq, at, icao24, callsign, airport, 1.0, 0.0, 0.0, altitude, 0.0, 0.0, False, 0.0, inbound, False, False, False,
            holding, 0)


@pytest.fixture(scope="module")
def reports(spark):
    late = T0 + timedelta(minutes=59, seconds=59)
    return spark.createDataFrame(
        [_report(1, "a1", inbound=True), _report(1, "a1", inbound=True), _report(2, "a1", at=late), _report(3, "a2"),
         _report(4, "A1", at=T0 + 60 * MINUTE), _report(5, "", "XQBB"), _report(6, "", "XQAA")], schemas.ENRICHED_REPORTS)


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("a1", "T1", "O1", None), ("a2", None, "O1", None)], schemas.AIRCRAFT_METADATA)


def test_traffic_by_type_and_operator(reports, registry):
    hour = T0 + 60 * MINUTE
    assert _set(analytics.traffic_by_aircraft_type(reports, registry)) == {
        ("XQAA", T0, "T1", 1, 2), ("XQAA", T0, None, 2, 2), ("XQAA", hour, None, 1, 1), ("XQBB", T0, None, 1, 1)}
    assert _set(analytics.traffic_by_operator(reports, registry)) == {
        ("XQAA", "O1", 2, 1, 3), ("XQAA", None, 2, 0, 2), ("XQBB", None, 1, 0, 1)}


def test_unregistered_aircraft(reports, registry):
    hour = T0 + 60 * MINUTE
    assert _set(analytics.unregistered_aircraft(reports, registry)) == {("A1", 1, 1, hour, hour), ("", 2, 2, T0, T0)}


def test_validate_inbound_rows_names_the_first_broken_rule(spark):
    airports = spark.createDataFrame([("XQAA", "Osk", None, None, 0.0, 0.0, 50.0, 0)], schemas.AIRPORTS)
    rows = spark.createDataFrame(
        [_report(1, "é" * 10, callsign="c" * 20), _report(2, "a" * 11, callsign="c" * 21), _report(3, "a", callsign="c" * 21),
         _report(4, "a", "XQAAA"), _report(5, "a", "XQZZ"), _report(6, None, "XQZZ")], schemas.ENRICHED_REPORTS)
    checked = tracking.validate_inbound_rows(rows, airports)
    assert {r.seq: (r.accepted, r.reason) for r in checked.collect()} == {
        1: (True, None), 2: (False, "icao24_length"), 3: (False, "callsign_length"), 4: (False, "airport_length"),
        5: (False, "unknown_airport"), 6: (False, "null_key")}


def test_holding_time_and_altitudes(spark):
    rows = spark.createDataFrame(
        [_report(1, "a1", holding=True, altitude=1199.9), _report(2, "a1", at=T0 + 3 * MINUTE, holding=True, altitude=1200.0),
         _report(3, "a1", at=T0 + 10 * MINUTE, holding=True, altitude=1200.0), _report(4, "a2", holding=True, altitude=1499.0),
         _report(4, "a2", holding=True, altitude=1499.0), _report(5, "a3", altitude=1200.0)], schemas.ENRICHED_REPORTS)
    assert _set(tracking.holding_time_by_airport(tracking.holding_sessions(rows))) == {("XQAA", T0, 3, 2, 3.0, 3.0)}
    assert _set(tracking.holding_altitude_profile(rows)) == {("XQAA", T0, 900.0, 1, 1), ("XQAA", T0, 1200.0, 3, 2)}


def _metrics(spark, rows):
    return spark.createDataFrame([(a, s, s + MINUTE, i, 0, 0, 0, h, 0, score, None) for a, s, i, h, score in rows],
                                 schemas.AIRPORT_METRICS)


def test_peaks_and_ranks(spark):
    rows = [("A", T0 + i * MINUTE, 0, 0, s) for i, s in enumerate([5.0, None, 9.0, 9.0, 1.0, 2.0, 3.0])] + [("B", T0, 0, 0, None)]
    got = {(r.airport_icao, r["rank"]): r.window_start for r in analytics.peak_congestion_windows(_metrics(spark, rows)).collect()}
    assert got == {("A", 1): T0 + 3 * MINUTE, ("A", 2): T0 + 2 * MINUTE, ("A", 3): T0, ("A", 4): T0 + 6 * MINUTE,
                   ("A", 5): T0 + 5 * MINUTE, ("B", 1): T0}
    tied = _metrics(spark, [("A", T0, 0, 0, 4.0), ("B", T0, 0, 0, 4.0), ("C", T0, 0, 0, 2.0), ("C", T0 + MINUTE, 0, 0, 2.0)])
    assert _set(analytics.congestion_rank_per_window(tied)) == {
        ("A", T0, 4.0, 1, 3, 0.4), ("B", T0, 4.0, 1, 3, 0.4), ("C", T0, 2.0, 3, 3, 0.2), ("C", T0 + MINUTE, 2.0, 1, 1, 1.0)}


def test_rolling_average_reaches_fourteen_minutes_back_over_midnight(spark):
    start = datetime(2026, 5, 18, 23, 50)
    rows = _metrics(spark, [("A", start, 0, 0, 10.0), ("A", start + 14 * MINUTE, 0, 0, 20.0), ("A", start + 15 * MINUTE, 0, 0, None),
                            ("B", start, 0, 0, None)])
    assert _set(analytics.rolling_congestion_average(rows)) == {
        ("A", start, 10.0, 10.0, 1), ("A", start + 14 * MINUTE, 20.0, 15.0, 2), ("A", start + 15 * MINUTE, None, 20.0, 2),
        ("B", start, None, None, 1)}


def test_alerts_compare_with_the_last_scored_row(spark):
    day = timedelta(days=1)
    rows = _metrics(spark, [("A", T0, 0, 0, 75.0), ("A", T0 + MINUTE, 0, 0, 29.9), ("A", T0 + 2 * MINUTE, 0, 0, None),
                            ("A", T0 + 2 * day, 0, 0, 30.0), ("A", T0 + 3 * day, 0, 0, 49.9), ("A", T0 + 4 * day, 0, 0, 70.0)])
    assert _set(analytics.congestion_alerts(rows)) == {
        ("A", T0 + 2 * day, 30.0, "yellow", "green"), ("A", T0 + 4 * day, 70.0, "red", "yellow")}


def test_history_summary_and_mismatch(spark):
    metrics = _metrics(spark, [("A", T0, 1, 1, 5.0), ("A", T0 + MINUTE, 1, 1, 5.0), ("A", T0 + 2 * MINUTE, None, 1, 5.0),
                               ("A", T0 + 3 * MINUTE, None, 1, 5.0)])
    history = spark.createDataFrame(
        [("A", T0 + MINUTE, 5.0, 1, 1), ("A", T0 + 3 * MINUTE, 7.0, 0, 1), ("A", T0 + 4 * MINUTE, 6.0, None, 1),
         ("A", T0 + 4 * MINUTE, 6.0, None, 1), ("B", T0, 1.0, None, 1), ("B", T0, 1.0, None, 1), ("B", T0, 3.0, None, 1)],
        schemas.CONGESTION_HISTORY)
    assert _set(analytics.history_metrics_mismatch(metrics, history)) == {
        ("A", T0 + 2 * MINUTE, "missing"), ("A", T0 + 3 * MINUTE, "differs"), ("A", T0 + 4 * MINUTE, "differs"), ("B", T0, "orphan")}
    assert _set(analytics.hourly_congestion_summary(history)) == {("A", T0, 3, 6.0, 7.0, 0.5), ("B", T0, 2, 2.0, 3.0, None)}


def test_append_history_keeps_stored_rows(spark):
    stored = spark.createDataFrame([("A", T0 + MINUTE, 1.0, 1, 1)], schemas.CONGESTION_HISTORY)
    out = merges.append_congestion_history(stored, _metrics(spark, [("A", T0, 2, 3, 4.0)]))
    assert _set(out) == {("A", T0 + MINUTE, 1.0, 1, 1), ("A", T0 + MINUTE, 4.0, 2, 3)}


def test_inbound_upsert_keeps_the_later_row(spark):
    def row(icao24, callsign, seen):
        return icao24, "XQAA", callsign, 0.0, 0.0, 0.0, 0.0, 0.0, False, 0.0, seen
    stored = spark.createDataFrame([row("a", "old", T0), row("b", "old", T0), row("c", "old", T0), row("d", "old", T0)],
                                   schemas.INBOUND_AIRCRAFT)
    new = spark.createDataFrame([row("a", None, T0), row("b", "new", T0 - MINUTE), row("c", "new", T0 + MINUTE), row("e", "new", T0)],
                                schemas.INBOUND_AIRCRAFT)
    got = {r.icao24: r.callsign for r in merges.upsert_inbound_aircraft(stored, new).collect()}
    assert got == {"a": None, "b": "old", "c": "new", "d": "old", "e": "new"}


def test_expiry_includes_the_exact_age(spark):
    age = timedelta(minutes=30)
    inbound = spark.createDataFrame([("a", "XQAA", None, 0.0, 0.0, 0.0, 0.0, 0.0, False, 0.0, T0 - age),
                                     ("b", "XQAA", None, 0.0, 0.0, 0.0, 0.0, 0.0, False, 0.0, T0 - age + timedelta(microseconds=1))],
                                    schemas.INBOUND_AIRCRAFT)
    holding = spark.createDataFrame([("a", "XQBB", None, 0.0, T0 - 2 * age, 1.0, T0 - 2 * age)], schemas.HOLDING_AIRCRAFT)
    listed = merges.expire_stale_aircraft(inbound, holding, T0, age)
    assert _set(listed) == {("inbound", "a", "XQAA", T0 - age), ("holding", "a", "XQBB", T0 - 2 * age)}
    assert [r.icao24 for r in merges.remove_rows(inbound, listed.where("state = 'inbound'")).collect()] == ["b"]


def test_registry_conflicts(spark):
    staged = spark.createDataFrame([("a", "T", "", None), ("a", "T", None, ""), ("b", "T", None, None), ("b", None, None, None),
                                    ("b", "T", None, None), (" b", "U", None, None), ("", "T", None, None), ("", "U", None, None),
                                    (None, "T", None, None), (None, "U", None, None)], schemas.REGISTRATIONS)
    assert _set(metadata.registry_conflicts(staged)) == {("b", 3, 2)}


# Made-up feed messages, some of them corrupt on purpose.
NEAR, FAR = '{"id": "a", "latitude": 10, "longitude": 20}', '{"id": "a", "latitude": -10, "longitude": 20}'
MESSAGES = [NEAR, NEAR, FAR, '{"id": "a", "latitude": 10}', "{", "[1]", '{"id": 1}', NEAR + "}"]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(i, T0, T0, 0, f"k{i}", v) for i, v in enumerate(MESSAGES)]
    return spark.createDataFrame(rows + rows[1:2] + rows[4:5], schemas.POSITION_MESSAGES)


@pytest.fixture(scope="module")
def one_airport(spark):
    return spark.createDataFrame([("XQAA", "Osk", None, None, 10.0, 20.0, 50.0, 0)], schemas.AIRPORTS)


def test_feed_quality_counts_every_message_once(messages, one_airport):
    assert _set(analytics.feed_quality_summary(messages, one_airport)) == {(0, T0, 10, 8, 2, 1, 1, 1, 1, 2)}


def test_repeated_reports(messages):
    assert _set(analytics.repeated_reports(messages)) == {(0, T0, "k0", 2, 3)}


def test_ingest_stores_reports_and_corrupt_messages(spark, messages, one_airport):
    store = TableStore(spark, f"{checkpoint_dir(spark)}/test-ingest-{uuid.uuid4().hex}")
    store_reports(messages, one_airport, store)
    stored = store.read("position_reports", schemas.ENRICHED_REPORTS).collect()
    assert sorted((r.seq, r.icao24, r.airport_icao, r.distance_km) for r in stored) == [(0, "a", "XQAA", 0.0), (1, "a", "XQAA", 0.0)]
    assert _set(store.read("quarantine", schemas.QUARANTINE)) == {
        (4, T0, "not_json", "{"), (5, T0, "not_object", "[1]"), (6, T0, "bad_type", '{"id": 1}'), (7, T0, "not_json", NEAR + "}")}


def test_feed_states_flatten_and_filter_by_box(spark):
    def state(i, place):
        return i, T0, f"a{i}", None, None, None, place, 1.0, None, None, None, None, None, None
    flat = feed.flatten_feed_states(spark.createDataFrame(
        [state(0, (10.0, 20.0)), state(1, (11.0, 21.0)), state(2, (11.1, 20.0)), state(3, None), state(4, (10.5, None))],
        schemas.FEED_STATES))
    assert {(r.id, r.latitude, r.longitude) for r in flat.collect()} == {
        ("a0", 10.0, 20.0), ("a1", 11.0, 21.0), ("a2", 11.1, 20.0), ("a3", None, None), ("a4", 10.5, None)}
    box = Box(lamin=10.0, lamax=11.0, lomin=20.0, lomax=21.0)
    assert {r.id for r in feed.coverage_box_filter(flat, [box]).collect()} == {"a0", "a1"}
