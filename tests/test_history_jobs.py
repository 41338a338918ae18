"""Jobs over the stored history: forecasts, and repair of a time range."""

import math
import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from skylane import queries as Q
from skylane.operators import forecast
from skylane.session import checkpoint_dir
from skylane.sinks.reprocess import reprocess_time_range
from skylane.sinks.store import TableStore
from skylane.sources import schemas
from skylane.sources.tables import Tables

START, END = datetime(2026, 5, 18, 5, 10, tzinfo=timezone.utc), datetime(2026, 5, 18, 6, 30, tzinfo=timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_forecast_is_no_worse_than_the_mean_and_learns_from_the_past_only(spark, sf001):
    history = Tables(spark, sf001).congestion_history
    rows = forecast.forecast_congestion(history).collect()
    assert all(math.isfinite(r.predicted) and r.predicted >= 0 for r in rows)
    cut = max(r.ts for r in history.collect()) - timedelta(hours=2)
    past = {}
    for airport, ts, score in {(r.airport_icao, r.ts, r.congestion_score) for r in history.collect()}:
        if ts <= cut:
            past.setdefault(airport, []).append(score)
    tests = [r for r in rows if r.kind == "test" and r.airport_icao in past]
    mine = sum(abs(r.predicted - r.actual) for r in tests) / len(tests)
    mean = sum(abs(sum(past[r.airport_icao]) / len(past[r.airport_icao]) - r.actual) for r in tests) / len(tests)
    assert mine <= 1.05 * mean + 0.01, (mine, mean)
    ahead = [r for r in rows if r.kind == "forecast"]
    assert len(ahead) == 60 * history.select("airport_icao").distinct().count() and all(r.actual is None for r in ahead)

    changed = history.withColumn("congestion_score", F.when(F.col("ts") > F.lit(cut), 99.0).otherwise(F.col("congestion_score")))
    again = forecast.forecast_congestion(changed).where("kind = 'test'").collect()
    assert {(r.airport_icao, r.ts, r.predicted) for r in again} == {(r.airport_icao, r.ts, r.predicted) for r in rows if r.kind == "test"}


def test_forecast_of_odd_histories(spark):
    t0 = datetime(2026, 1, 1)
    empty = spark.createDataFrame([], schemas.CONGESTION_HISTORY)
    assert forecast.forecast_congestion(empty).count() == 0
    # made-up: one row twice, one airport seen only at the end
    rows = [("A", t0, 4.0, 0, 0), ("A", t0, 4.0, 0, 0), ("A", t0, 8.0, 0, 0), ("B", t0 + timedelta(hours=5), 1.0, 0, 0)]
    got = forecast.forecast_congestion(spark.createDataFrame(rows, schemas.CONGESTION_HISTORY)).collect()
    assert [(r.airport_icao, r.actual, r.predicted) for r in got if r.kind == "test"] == [("B", 1.0, 6.0)] and len(got) == 121


class Stopped(Exception):
    pass


class StopsBeforeHistory(TableStore):
    def write_version(self, df, name, version, partition_by=None):
        if name == "congestion_history":
            raise Stopped
        return super().write_version(df, name, version, partition_by)


def test_range_is_replaced_in_both_tables_also_after_a_stop_in_between(spark, odd):
    t = Tables(spark, odd)
    stored = {"airport_metrics": t.airport_metrics, "congestion_history": t.congestion_history}
    root = f"{checkpoint_dir(spark)}/test-repair-{uuid.uuid4().hex}"
    job = lambda kind: reprocess_time_range(t.position_messages, t.airports, kind(spark, root), START, END, stored)
    tables = lambda: [_rows(TableStore(spark, root).read(n, schemas.TABLES[n]).drop("created_at")) for n in stored]
    with pytest.raises(Stopped):
        job(StopsBeforeHistory)
    job(TableStore)
    inside = lambda c: (F.col(c) >= F.lit(START)) & (F.col(c) < F.lit(END))
    new = Q.airport_window_metrics(spark, odd).where(inside("window_start"))
    metrics = t.airport_metrics.drop("created_at").where(~inside("window_start")).unionByName(new)
    history = (t.congestion_history.where(~inside("ts") & (F.col("ts") != F.lit(END)) | (F.col("ts") == F.lit(START)))
               .unionByName(new.select("airport_icao", F.col("window_end").alias("ts"), "congestion_score", "inbound_count", "holding_count")))
    want = [_rows(metrics), _rows(history)]
    assert new.count() > 0 and tables() == want
    job(TableStore)
    assert tables() == want
    with pytest.raises(ValueError):
        reprocess_time_range(t.position_messages, t.airports, TableStore(spark, root), START + timedelta(seconds=5), END, stored)
