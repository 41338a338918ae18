"""Streaming jobs equal their batch counterparts, across restarts and replays."""

import os
import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from skylane import queries as Q
from skylane.operators import enrich, windows
from skylane.session import checkpoint_dir
from skylane.sources import schemas
from skylane.sources.tables import Tables
from skylane.streaming import closed, jobs
from skylane.streaming.sources import message_file_stream
from skylane.streaming.state import TrackerState


T0 = datetime(2026, 5, 18, 6)


def _land(df, folder, lo_hi_parts, first=0):
    for i, (lo, hi) in enumerate(lo_hi_parts, first):
        df.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.parquet(f"{folder}/chunk={i:04d}")


def _norm(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _rows(df, cols=None):
    cols = cols or [c for c in df.columns if c != "created_at"]
    return sorted((tuple(_norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def streamed(spark, odd):
    """All jobs over the odd table in 5 batches, stopped after the third and started again."""
    t = Tables(spark, odd)
    work = f"{checkpoint_dir(spark)}/test-stream-{uuid.uuid4().hex}"
    n = t.position_messages.agg(F.max("seq")).first()[0] + 1
    cuts = [0, n // 7, n // 3, n // 2, (3 * n) // 4, n]
    parts = list(zip(cuts, cuts[1:]))
    stored = {k: getattr(t, k) for k in ("airport_metrics", "congestion_history", "inbound_aircraft",
                                         "holding_aircraft")}
    for first, some in ((0, parts[:3]), (3, parts[3:])):
        _land(t.position_messages, f"{work}/landing", some, first)
        _run_all(spark, t, work)
    return t, TrackerState(spark, f"{work}/tracker", stored), work


def _run_all(spark, t, work):
    stream = message_file_stream(spark, f"{work}/landing/*", 1)
    jobs.run_tracker(stream, t.airports, jobs.StreamRun(f"{work}/tracker"))
    jobs.run_ingest(stream, t.airports, f"{work}/reports", jobs.StreamRun(f"{work}/ingest"))
    jobs.run_archive(stream, f"{work}/archive", jobs.StreamRun(f"{work}/archiving"))


TABLES = ("airport_metrics", "congestion_history", "inbound_aircraft", "holding_aircraft", "quarantine")


def _contents(spark, state, work):
    return [*[_rows(getattr(state, k)()) for k in TABLES], _rows(jobs.stored_reports(spark, f"{work}/reports")),
            _rows(jobs.read_archive(spark, f"{work}/archive"))]


def test_stream_metrics_equal_batch_upsert(spark, odd, streamed):
    t, state, _ = streamed
    assert _rows(state.airport_metrics()) == _rows(Q.upsert_airport_metrics(spark, odd))
    assert state.airport_metrics().where("created_at IS NULL").count() == t.airport_metrics.where("created_at IS NULL").count()


def test_stream_history_equals_batch_append(spark, odd, streamed):
    _, state, _ = streamed
    assert _rows(state.congestion_history()) == _rows(Q.append_congestion_history(spark, odd))


def test_batches_without_rows_do_not_stop_the_stream(spark, odd):
    t = Tables(spark, odd)
    work = f"{checkpoint_dir(spark)}/test-empty-{uuid.uuid4().hex}"
    # made-up first batch: one clean report far from every airport
    clean = t.position_messages.limit(1).withColumn("value", F.lit('{"id": "a", "latitude": 0, "longitude": 0}')).withColumn(
        "seq", F.lit(-5).cast("long"))
    clean.coalesce(1).write.parquet(f"{work}/landing/chunk=0000")
    _run_all(spark, t, work)
    state = TrackerState(spark, f"{work}/tracker")
    assert state.airport_metrics().count() == jobs.stored_reports(spark, f"{work}/reports").count() == 0
    t.position_messages.coalesce(1).write.parquet(f"{work}/landing/chunk=0001")
    _run_all(spark, t, work)
    assert _rows(jobs.stored_reports(spark, f"{work}/reports")) == _rows(Q.enrich_position_reports(spark, odd))
    assert _rows(state.quarantine()) == _rows(Q.quarantine_corrupt_messages(spark, odd))


def test_stream_inbound_and_holding_equal_batch(spark, odd, streamed):
    t, state, _ = streamed
    assert _rows(state.inbound_aircraft()) == _rows(Q.upsert_inbound_aircraft(spark, odd))
    assert _rows(state.holding_aircraft()) == _rows(Q.upsert_holding_aircraft(spark, odd))
    assert _rows(state.rejected_inbound_rows()) == _rows(
        Q.validate_inbound_rows(spark, odd).where("NOT accepted").select("seq", "icao24", "airport_icao", "reason"))


def test_stream_reports_and_quarantine_equal_batch(spark, odd, streamed):
    t, state, work = streamed
    reports = jobs.stored_reports(spark, f"{work}/reports")
    assert reports.columns == Q.enrich_position_reports(spark, odd).columns
    assert _rows(reports) == _rows(Q.enrich_position_reports(spark, odd))
    corrupt = _rows(Q.quarantine_corrupt_messages(spark, odd))
    assert _rows(jobs.stored_quarantine(spark, f"{work}/reports")) == _rows(state.quarantine()) == corrupt


def test_archive_has_each_message_once_and_reads_one_hour_alone(spark, streamed, capsys):
    t, _, work = streamed
    archive = jobs.read_archive(spark, f"{work}/archive")
    assert _rows(archive.drop("observed_hour")) == _rows(t.position_messages.distinct())
    assert archive.where(F.col("observed_hour") != F.date_trunc("hour", "observed_at")).count() == 0
    start = datetime(2026, 5, 18, 6, tzinfo=timezone.utc)
    hour = jobs.read_archive(spark, f"{work}/archive", start, start + timedelta(hours=1))
    assert _rows(hour) == _rows(archive.where(F.col("observed_hour") == F.lit(start)))
    hour.explain()
    assert "PartitionFilters: [isnotnull(hour" in capsys.readouterr().out     # other hours' folders aren't read


def test_bounded_archive_state_still_removes_near_copies(spark, odd):
    t = Tables(spark, odd)
    work = f"{checkpoint_dir(spark)}/test-archive-{uuid.uuid4().hex}"
    rows = t.position_messages.distinct().limit(50)
    for i in range(2):
        rows.coalesce(1).write.parquet(f"{work}/landing/chunk={i:04d}")
    jobs.run_archive(message_file_stream(spark, f"{work}/landing/*", 1), f"{work}/archive", jobs.StreamRun(f"{work}/c"), "6 hours")
    assert jobs.read_archive(spark, f"{work}/archive").count() == 50


def test_replayed_batch_changes_nothing(spark, odd, streamed):
    """A stop before the last batch was marked as done: its commit is gone and it runs again."""
    t, state, work = streamed
    before = _contents(spark, state, work)
    for job in ("tracker", "ingest", "archiving"):
        commits = sorted(f for f in os.listdir(f"{work.removeprefix('file:')}/{job}/commits") if f.isdigit())
        for name in (commits[-1], f".{commits[-1]}.crc"):
            path = f"{work.removeprefix('file:')}/{job}/commits/{name}"
            if os.path.exists(path):
                os.remove(path)
    _run_all(spark, t, work)
    assert _contents(spark, state, work) == before


def _tracked(spark, work, batches, stored=None):
    """Made-up holding reports near one airport, streamed in the given batches of (seq, seconds, id, callsign)."""
    airports = spark.createDataFrame([("XQAA", "A", None, None, 48.0, 16.0, 50.0, 0)], schemas.AIRPORTS)
    for i, batch in enumerate(batches):
        value = '{"id": "%s", "callsign": "%s", "latitude": 48.1, "longitude": 16.1, "barometricAltitude": 2000, "onGround": false}'
        spark.createDataFrame([(s, T0 + timedelta(seconds=at), T0, 0, None, value % (who, call)) for s, at, who, call in batch],
                              schemas.POSITION_MESSAGES).coalesce(1).write.parquet(f"{work}/landing/chunk={i:04d}")
    jobs.run_tracker(message_file_stream(spark, f"{work}/landing/*", 1), airports, jobs.StreamRun(f"{work}/checkpoint"))
    return TrackerState(spark, f"{work}/checkpoint", stored)


def test_late_report_bridges_holding_sessions(spark):
    # made-up starting row for another aircraft, untouched by the stream
    stored = spark.createDataFrame([("zzz", "XQAA", "OLD1", 1500.0, T0, 7.5, T0 + timedelta(minutes=7))],
                                   schemas.HOLDING_AIRCRAFT)
    work = f"{checkpoint_dir(spark)}/test-bridge-{uuid.uuid4().hex}"
    first = [(1, 0, "abc", "CS1"), (2, 60, "abc", "CS1"), (3, 400, "abc", "CS1"), (4, 460, "abc", "CS1")]
    held = {r.icao24: r for r in _tracked(spark, f"{work}/a", [first], {"holding_aircraft": stored}).holding_aircraft().collect()}
    assert held["abc"].holding_since == T0 + timedelta(seconds=400)
    held = _tracked(spark, f"{work}/b", [first, [(5, 230, "abc", "CS1")]], {"holding_aircraft": stored}).holding_aircraft()
    got = {r.icao24: (r.holding_since, r.last_seen, r.holding_duration_min) for r in held.collect()}
    assert got["abc"] == (T0, T0 + timedelta(seconds=460), 460 / 60)
    assert got["zzz"] == (T0, T0 + timedelta(minutes=7), 7.5)


def test_a_batch_updates_only_the_state_it_touches(spark):
    work = f"{checkpoint_dir(spark)}/test-cost-{uuid.uuid4().hex}"
    _tracked(spark, work, [[(i, 0, f"a{i}", "CS") for i in range(40)]])
    late = '{"id": "a7", "latitude": 48.1, "longitude": 16.1, "barometricAltitude": 2000}'
    spark.createDataFrame([(99, T0 - timedelta(days=1), T0, 0, None, late)], schemas.POSITION_MESSAGES).write.parquet(f"{work}/landing/chunk=0001")
    airports = spark.createDataFrame([("XQAA", "A", None, None, 48.0, 16.0, 50.0, 0)], schemas.AIRPORTS)
    query = jobs.run_tracker(message_file_stream(spark, f"{work}/landing/*"), airports, jobs.StreamRun(f"{work}/checkpoint"))
    state = [p.stateOperators[0] for p in query.recentProgress if p.numInputRows]
    assert [(s.numRowsUpdated, s.numRowsTotal) for s in state] == [(2, 82)]       # its window and its holding stretch
    assert {r.window_start for r in TrackerState(spark, f"{work}/checkpoint").airport_metrics().collect()} == {T0, T0 - timedelta(days=1)}


def test_equal_times_keep_the_higher_sequence_number(spark):
    work = f"{checkpoint_dir(spark)}/test-tie-{uuid.uuid4().hex}"
    state = _tracked(spark, work, [[(9, 0, "", "RIGHT")], [(3, 0, "", "LATE")]])
    assert [r.callsign for r in state.holding_aircraft().collect()] == ["RIGHT"]


def test_publish_stream_equals_batch_and_replays_once(spark, odd):
    import json

    from skylane.operators import feed
    from skylane.streaming.sources import feed_state_file_stream
    t = Tables(spark, odd)
    work = f"{checkpoint_dir(spark)}/test-publish-{uuid.uuid4().hex}"
    states = t.feed_states
    n = states.agg(F.max("poll_id")).first()[0] + 1
    for i, (lo, hi) in enumerate([(0, n // 2), (n // 2, n)]):
        states.where((F.col("poll_id") >= lo) & (F.col("poll_id") < hi)).coalesce(1) \
            .write.parquet(f"{work}/landing/chunk={i:04d}")
    run = jobs.StreamRun(checkpoint=f"{work}/checkpoint")
    stream = feed_state_file_stream(spark, f"{work}/landing/*", 1)
    jobs.run_publish_states(stream, f"{work}/messages", run)
    # a restart with nothing new publishes nothing again
    jobs.run_publish_states(feed_state_file_stream(spark, f"{work}/landing/*", 1), f"{work}/messages", run)

    def parsed(df):
        return sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in df.collect())
    assert parsed(spark.read.text(f"{work}/messages")) == parsed(feed.publish_state_messages(states))


def test_arrival_time_mode_uses_the_processing_clock(spark, odd):
    t = Tables(spark, odd)
    work = f"{checkpoint_dir(spark)}/test-arrival-{uuid.uuid4().hex}"
    t.position_messages.coalesce(1).write.parquet(f"{work}/landing/chunk=0000")
    before = datetime.now()
    jobs.run_tracker(message_file_stream(spark, f"{work}/landing/*", 1), t.airports,
                     jobs.StreamRun(checkpoint=f"{work}/checkpoint"), ("airport_metrics",), arrival_time=True)
    rows = TrackerState(spark, f"{work}/checkpoint").airport_metrics().collect()
    # every report lands in the window of the moment its micro-batch ran
    assert rows and len({r.window_start for r in rows}) <= 2
    assert all(r.window_end >= before.replace(second=0, microsecond=0) for r in rows)


def test_closed_windows_are_published_once_and_late_reports_kept_apart(spark, odd):
    t = Tables(spark, odd)
    work = f"{checkpoint_dir(spark)}/test-closed-{uuid.uuid4().hex}"
    messages = t.position_messages.withColumn("_us", F.unix_micros("received_at")).persist()
    lo, hi = messages.agg(F.min("_us"), F.max("_us")).first()
    cuts = [lo, lo + (hi - lo) // 3, lo + (hi - lo) // 2, hi + 1]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        messages.where((F.col("_us") >= a) & (F.col("_us") < b)).drop("_us").coalesce(1).write.parquet(f"{work}/landing/chunk={i:04d}")
        if i != 1:      # the second and third batch come after a restart
            closed.run_closed_windows(message_file_stream(spark, f"{work}/landing/*", 1), t.airports, f"{work}/out", jobs.StreamRun(f"{work}/c"))
    closes = F.floor(F.unix_micros("observed_at") / 60_000_000) * 60_000_000 + 90_000_000
    reports = lambda rows: enrich.enrich_position_reports(rows, t.airports)
    want = windows.airport_window_metrics(reports(messages.where(F.col("_us") <= closes))).where(F.unix_micros("window_end") + 30_000_000 < hi)
    assert _rows(closed.read_closed_windows(spark, f"{work}/out")) == _rows(want)
    late = closed.read_late_reports(spark, f"{work}/out")
    assert _rows(late.drop("window_start")) == _rows(reports(messages.where(F.col("_us") > closes))) and late.count() > 0
