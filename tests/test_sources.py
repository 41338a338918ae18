"""Registry file reading and the feed connector's round trip."""

import json
import os
import uuid

from skylane.operators import feed, metadata
from skylane.session import checkpoint_dir
from skylane.sources.tables import Tables


def test_registry_tsv_quoting(spark):
    # made-up registry file: a doubled quote, a quoted tab, a quoted newline and empty fields
    text = ('icao24\ttypecode\toperatoricao\tbuilt\n'
            'abc123\t"A3""20"\tDLH\t2001\n'
            'def456\t"B7\t38"\t"multi\nline"\t\n'
            '\tE190\tX\t1999\n')
    folder = f"{checkpoint_dir(spark)}/test-tsv-{uuid.uuid4().hex}"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/registrations.tsv", "w") as fh:
        fh.write(text)
    rows = {r.icao24: tuple(r) for r in metadata.read_registrations_tsv(spark, folder).collect()}
    assert rows["abc123"] == ("abc123", "A3\"20", "DLH", "2001")
    assert rows["def456"][1:3] == ("B7\t38", "multi\nline")
    clean = {r.icao24: tuple(r) for r in metadata.clean_registrations(
        metadata.read_registrations_tsv(spark, folder)).collect()}
    assert set(clean) == {"abc123", "def456"}
    assert clean["def456"][3] is None


def test_published_messages_flatten_back(spark, odd):
    t = Tables(spark, odd)
    flat = feed.coverage_box_filter(feed.flatten_feed_states(t.feed_states))
    msgs = feed.publish_state_messages(t.feed_states)
    assert msgs.count() == flat.count()
    cols = flat.columns
    got = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in msgs.collect())
    exp = []
    for r in flat.collect():
        d = {}
        for c in cols:
            v = r[c]
            if v is None:
                continue
            if hasattr(v, "timestamp"):
                v = int(v.timestamp())
            d[c] = v
        exp.append(json.dumps(d, sort_keys=True))
    assert got == sorted(exp)


def test_coverage_boxes_only_add_rows(spark, odd):
    t = Tables(spark, odd)
    flat = feed.flatten_feed_states(t.feed_states)
    one = feed.coverage_box_filter(flat, [(44.5, 50.0, 5.0, 18.5)]).count()
    two = feed.coverage_box_filter(flat, [(44.5, 50.0, 5.0, 18.5), (50.0, 52.0, 0.0, 25.0)]).count()
    assert two >= one > 0


def test_dashboard_column_filters(spark, sf001):
    from skylane.plans import dashboard
    t = Tables(spark, sf001)
    rows = dashboard.inbound_overview(t.inbound_aircraft, t.airports, t.aircraft_metadata).collect()
    assert rows
    pick = rows[0].airport
    got = dashboard.inbound_overview(t.inbound_aircraft, t.airports, t.aircraft_metadata,
                                     filters={"airport": [pick]}).collect()
    assert got == [r for r in rows if r.airport == pick]
