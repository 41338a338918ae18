"""Hand-built cases for thresholds, ties and the rules' corner cases."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from skylane.functions.geo import Airport
from skylane.operators import enrich, merges, metadata, parse, tracking, windows
from skylane.plans import dashboard
from skylane.sources import schemas

T0 = datetime(2026, 5, 18, 5, 0, 0)
# made-up airports for the test; the second and fourth lie 0.25 degrees either side of (41, 5)
AIRPORTS = [("XQAA", 51.0, 12.0, 2), ("XQBB", 41.0, 4.75, 5), ("XQCC", 41.5, 6.5, 6),
            ("XQDD", 41.0, 5.25, 7), ("XQEE", 47.0, 2.0, None)]


@pytest.fixture(scope="module")
def airports_df(spark):
    rows = [(c, f"Airport {c}", None, None, la, lo, 50.0, o) for c, la, lo, o in AIRPORTS]
    return spark.createDataFrame(rows, schemas.AIRPORTS)


def _msgs(spark, objs, start=T0, step=timedelta(0)):
    rows = []
    for i, o in enumerate(objs):
        v = o if isinstance(o, str) else json.dumps(o)
        rows.append((i, start + step * i, start + step * i, 0, "k", v))
    return spark.createDataFrame(rows, schemas.POSITION_MESSAGES)


# Twelve made-up aircraft over the first airport: ground, baro, geo, rate, expected flags.
CLASSIFICATION = [
    (True, None, None, None, (1, 0, 1, 0, 0, 1)),
    (False, 499, None, -3, (1, 0, 1, 0, 0, 1)),
    (False, 500, None, -3, (1, 0, 0, 0, 0, 1)),
    (False, 1200, None, -1.5, (1, 0, 0, 0, 1, 1)),
    (False, 1500, None, 1.5, (0, 1, 0, 1, 1, 0)),
    (False, 2000, None, 2, (0, 1, 0, 0, 0, 0)),
    (False, 4000, None, -1, (0, 0, 0, 0, 1, 0)),
    (False, 5000, None, -5, (0, 0, 0, 0, 0, 0)),
    (False, 0, 3000, 0, (0, 0, 0, 0, 1, 0)),
    (False, None, None, None, (0, 0, 0, 0, 0, 1)),
    (False, 1000, None, 1, (0, 0, 0, 0, 1, 1)),
]


def test_classification_table(spark, airports_df):
    objs = []
    for i, (g, baro, geo, rate, _) in enumerate(CLASSIFICATION):
        o = {"id": f"a{i:05d}", "latitude": 51.0, "longitude": 12.0, "onGround": g}
        if baro is not None:
            o["barometricAltitude"] = baro
        if geo is not None:
            o["geometricAltitude"] = geo
        if rate is not None:
            o["verticalRate"] = rate
        objs.append(o)
    # aircraft 12: 0.31473 degrees north, 34.9964 km rounds to 35.00, so not holding
    objs.append({"id": "a00011", "latitude": 51.0 + 0.31473, "longitude": 12.0, "onGround": False,
                 "barometricAltitude": 3000, "verticalRate": 0})
    e = enrich.enrich_position_reports(_msgs(spark, objs), airports_df)
    got = {r.seq: (int(r.is_inbound), int(r.is_outbound), int(r.is_arrival), int(r.is_departure),
                   int(r.is_holding), r.runway_load, r.distance_km) for r in e.collect()}
    for i, (*_, exp) in enumerate(CLASSIFICATION):
        assert got[i][:6] == exp, i
    assert got[11][:6] == (0, 0, 0, 0, 0, 0) and got[11][6] == 35.0
    m = windows.airport_window_metrics(e).collect()
    assert len(m) == 1
    r = m[0]
    assert (r.inbound_count, r.outbound_count, r.arrivals, r.departures, r.holding_count, r.runway_load) == \
        (4, 2, 2, 1, 5, 6)
    assert r.congestion_score == 35.5


def test_radius_nearest_and_identity(spark, airports_df):
    objs = [
        {"id": " 4B1A2C\t", "latitude": 51.0 + 0.4496, "longitude": 12.0},   # kept, 49.99 km
        {"id": None, "latitude": 51.0 + 0.44968, "longitude": 12.0},         # dropped, 50.002 km
        {"id": "", "latitude": 41.0, "longitude": 5.0},                           # as far from XQDD, which comes later
        {"id": "  ", "latitude": 47.0, "longitude": 2.0},                    # untracked airport only
        {"latitude": 41.0, "longitude": 5.0, "callsign": "   "},
    ]
    got = {r.seq: r for r in enrich.enrich_position_reports(_msgs(spark, objs), airports_df).collect()}
    assert set(got) == {0, 2, 4}
    assert (got[0].icao24, got[0].distance_km) == ("4b1a2c", 49.99)
    assert (got[2].icao24, got[2].airport_icao, got[2].distance_km) == ("unknown", "XQBB", 20.98)
    assert got[4].icao24 == "unknown" and got[4].callsign is None
    p = {r.seq: r for r in parse.parse_position_messages(_msgs(spark, objs)).collect()}
    assert p[3].icao24 == ""


def test_text_after_the_object_is_not_json(spark):
    # made-up corrupt feed messages, and two sound ones with inner braces
    o = '{"latitude": 1, "longitude": 2}'
    vals = [o + "}", f"{o} {o}", f"{o},{o}", f"{o},null}}", f" {o}\n", '{"latitude": 1, "longitude": 2, "x": {"y": "}"}}']
    msgs = _msgs(spark, vals)
    assert {r.seq: r.reason for r in parse.quarantine_corrupt_messages(msgs).collect()} == dict.fromkeys(range(4), "not_json")
    assert {r.seq for r in parse.parse_position_messages(msgs).collect()} == {4, 5}


def test_valid_json_is_judged_by_its_known_members_only(spark):
    # made-up messages: keys repeated at each depth, wrong types beside them, and texts that only look like one object
    near = '"id": "a", "latitude": 1, "longitude": 2'
    usable = ['{%s, "x": 1, "x": 2}' % near, '{%s, "sensors": {"x": 1, "x": 2}}' % near, '{%s, "remark": [{"x": {}, "x": {}}, "}"]}' % near,
              ' {%s, "latitude": 3, "velocity": NaN} ' % near]
    wrong = ['{"onGround": "false", "x": 1, "x": 2}', '{"id": {"x": 1, "x": 2}}', '{"velocity": "NaN", "x": {"a": 1, "a": 2}}',
             '{"id": 7, "x": {"a": 1}}']
    junk = ['{"a": 1}],[{"a": 1}', '{"a": 1}, {"b": 2}', '{"a": 1}, "b": {"c": 2}', '{"a": {"x": 1, "x": }}', "1],[1", "", "  "]
    got = parse.quarantine_corrupt_messages(_msgs(spark, usable + wrong + junk)).collect()
    assert {r.value: r.reason for r in got} == {**dict.fromkeys(wrong, "bad_type"), **dict.fromkeys(junk, "not_json")}


def test_quoted_special_numbers_are_no_numbers(spark):
    # made-up messages
    specials = [f"{sign}{name}" for sign in ("", "+", "-") for name in ("NaN", "INF", "Infinity")]
    msgs = _msgs(spark, [f'{pad}{{"latitude": 1, "longitude": 2, "velocity": "{s}"}}{pad}' for s in specials for pad in ("", " \n")])
    assert [r.reason for r in parse.quarantine_corrupt_messages(msgs).collect()] == ["bad_type"] * 18


def test_corrupt_messages(spark):
    # made-up corrupt feed messages
    vals = ['{bad', '{"latitude": 1.0}', 'null', '[1]', '"state"', '{"id": 15771075, "latitude": 1, "longitude": 1}',
            '{"latitude": "46.1", "longitude": 1}', '{"onGround": "false", "latitude": 1, "longitude": 1}',
            '{"latitude": 1, "longitude": 1, "verticalRate": NaN}', '{"id": "a"} junk', "{'id': 'a'}",
            '{"latitude": "NaN", "longitude": 1}', '{"latitude": 1, "longitude": 2, "extra": {"x": "y"}}']
    got = {r.seq: r.reason for r in parse.quarantine_corrupt_messages(_msgs(spark, vals)).collect()}
    assert got == {0: "not_json", 2: "not_object", 3: "not_object", 4: "not_object", 5: "bad_type",
                   6: "bad_type", 7: "bad_type", 9: "not_json", 10: "not_json", 11: "bad_type"}
    p = {r.seq: r for r in parse.parse_position_messages(_msgs(spark, vals)).collect()}
    assert set(p) == {8, 12}
    assert p[8].vert_rate != p[8].vert_rate  # NaN kept


def _enriched_rows(spark, rows):
    """rows: (seq, seconds after T0, icao24, holding, on_ground)."""
    data = [(s, T0 + timedelta(seconds=t), i, None, "XQAA", 1.0, 48.1, 16.5, 2000.0, 100.0, 0.0, g, 0.0,
             False, False, False, False, h, 0) for s, t, i, h, g in rows]
    return spark.createDataFrame(data, schemas.ENRICHED_REPORTS)


def test_holding_session_gaps(spark):
    rows = [(1, 0, "x", True, False), (2, 60, "x", True, False), (3, 240, "x", True, False),
            (4, 0, "y", True, False), (5, 60, "y", False, False), (6, 120, "y", True, False),
            (7, 0, "z", True, False), (8, 60, "z", True, False), (9, 240, "z", True, False),
            (10, 421, "z", True, False)]
    cur = {r.icao24: (r.holding_since, r.holding_duration_min)
           for r in tracking.holding_current(_enriched_rows(spark, rows)).collect()}
    assert cur["x"] == (T0, 4.0)
    assert cur["y"] == (T0, 2.0)
    assert cur["z"] == (T0 + timedelta(seconds=421), 0.0)


def test_window_edges_and_last_report(spark):
    rows = [(1, 59, "a", False, False), (2, 60, "a", False, False)]
    m = windows.airport_window_metrics(_enriched_rows(spark, rows)).collect()
    assert sorted(r.window_start for r in m) == [T0, T0 + timedelta(minutes=1)]
    assert sorted(r.window_end for r in m) == [T0 + timedelta(minutes=1), T0 + timedelta(minutes=2)]


def test_upserts(spark):
    stored = spark.createDataFrame([("XQAA", T0, T0 + timedelta(minutes=1), 1, 1, 1, 1, 1, 1, 10.0, None)],
                                   schemas.AIRPORT_METRICS)
    new = spark.createDataFrame([("XQAA", T0, T0 + timedelta(minutes=1), 0, 0, 0, 0, 0, 0, 4.0)],
                                "airport_icao string, window_start timestamp, window_end timestamp, "
                                "inbound_count int, outbound_count int, arrivals int, departures int, "
                                "holding_count int, runway_load int, congestion_score double")
    out = merges.upsert_airport_metrics(stored, new).collect()
    assert len(out) == 1 and out[0].congestion_score == 4.0 and out[0].created_at is None
    twice = merges.upsert_airport_metrics(merges.upsert_airport_metrics(stored, new), new).collect()
    assert [tuple(r) for r in twice] == [tuple(r) for r in out]


def test_metadata_load(spark):
    # made-up registry rows
    staged = spark.createDataFrame([("abc123", "A320", "", "2001"), ("abc123", "A320", "", "2001"),
                                    ("", "B738", "X", "1999"), (None, "B738", "X", "1999"),
                                    (" abc123", "E190", "Y", ""), ("old001", "NEW", "NEW", "NEW")],
                                   schemas.REGISTRATIONS)
    existing = spark.createDataFrame([("old001", "OLD", "OLD", None)], schemas.AIRCRAFT_METADATA)
    got = {r.icao24: tuple(r) for r in metadata.load_aircraft_metadata(staged, existing).collect()}
    assert got == {"abc123": ("abc123", "A320", None, "2001"), " abc123": (" abc123", "E190", "Y", None),
                   "old001": ("old001", "OLD", "OLD", None)}


def test_bands_and_display_rounding(spark, airports_df):
    from skylane.config import SCORE_BANDS
    from skylane.functions.bands import band
    from skylane.functions.rounding import round_display_decimal, round_half_even
    df = spark.createDataFrame([(29.5,), (30.0,), (50.0,), (70.0,), (None,)], "s double")
    assert [r[0] for r in df.select(band(F.col("s"), SCORE_BANDS)).collect()] == \
        ["green", "yellow", "orange", "red", None]
    df = spark.createDataFrame([(2.5,), (3.5,), (12.35,), (1118.65,)], "x double")
    got = df.select(round_half_even("x", 0), round_display_decimal(F.col("x"), 1), round_half_even("x", 1)).collect()
    assert [tuple(r) for r in got] == [(2.0, 2.5, 2.5), (4.0, 3.5, 3.5), (12.0, 12.4, 12.3), (1119.0, 1118.7, 1118.7)]


def test_unicode_name_order(spark):
    metrics = spark.createDataFrame([("A", T0, T0, 1, 1, 1, 1, 1, 1, 1.0, None), ("B", T0, T0, 1, 1, 1, 1, 1, 1, 1.0, None),
                                     ("C", T0, T0, 1, 1, 1, 1, 1, 1, 1.0, None),
                                     ("A", T0 - timedelta(minutes=1), T0, 1, 1, 1, 1, 1, 1, 1.0, None)],
                                    schemas.AIRPORT_METRICS)
    aps = spark.createDataFrame([("A", "Eza", None, None, 0.0, 0.0, 50.0, 0),
                                 ("B", "Édra", None, None, 0.0, 0.0, 50.0, 1),
                                 ("C", "Zulu", None, None, 0.0, 0.0, 50.0, 2)], schemas.AIRPORTS)
    names = [r.airport for r in dashboard.arrivals_vs_departures(metrics, aps).collect()]
    assert names == ["Édra", "Eza", "Zulu"]
