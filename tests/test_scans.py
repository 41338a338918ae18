"""Bucketed scans against brute force, with buckets small enough that every path is taken."""

import collections
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from skylane.operators.scans import bucket_of, gap_sessions, running_last, trailing_range, with_previous

T0 = datetime(2026, 5, 18, 0, 0, 0)
MIN = 60 * 1_000_000


@pytest.fixture(scope="module")
def points(spark):
    rnd = random.Random(7)
    rows = []
    seq = 0
    for key in ("a", "b", "c"):
        t = 0
        for _ in range(300):
            t += rnd.choice([5, 30, 90, 170, 180, 181, 400, 900])
            seq += 1
            rows.append((key, T0 + timedelta(seconds=t), seq, rnd.random() < 0.4, float(rnd.randint(0, 100))))
    return rows, spark.createDataFrame(rows, "k string, ts timestamp, seq long, flag boolean, v double")


def test_gap_sessions(points):
    rows, df = points
    got = {(r.k, r.session_start): (r.session_end, r.n, r.last_v) for r in gap_sessions(
        df.withColumn("te", F.col("ts")), ["k"], "ts", "te", "seq", 3 * MIN,
        {"n": ("count", "seq"), "last_v": ("last", "v")}).collect()}
    exp = {}
    by = collections.defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    for k, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        cur = [rs[0]]
        for r in rs[1:] + [None]:
            if r is None or r[1] - cur[-1][1] > timedelta(minutes=3):
                exp[(k, cur[0][1])] = (cur[-1][1], len(cur), cur[-1][4])
                cur = [r]
            else:
                cur.append(r)
    assert got == exp


def test_previous_and_running_last_small_buckets(points):
    rows, df = points
    prev = {r.seq: r.prev_v for r in with_previous(df, ["k"], ["ts", "seq"], ["v"],
                                                   bucket_of(F.col("ts"), 2 * MIN)).collect()}
    last = {r.seq: r.last_flag for r in running_last(df, ["k"], ["ts", "seq"], {"last_flag": F.col("flag")},
                                                     bucket_of(F.col("ts"), 2 * MIN)).collect()}
    by = collections.defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    for rs in by.values():
        rs.sort(key=lambda r: (r[1], r[2]))
        p, lf = None, None
        for r in rs:
            assert prev[r[2]] == (p[4] if p else None)
            assert last[r[2]] == lf
            p = r
            if r[3]:
                lf = r[1]


def test_previous_of_repeated_rows_keeps_no_table_of_distinct_rows(points, capsys):
    rows, df = points
    once = with_previous(df, ["k"], ["ts", "seq"], ["v"], bucket_of(F.col("ts"), 2 * MIN)).collect()
    twice = with_previous(df.unionByName(df), ["k"], ["ts", "seq"], ["v"], bucket_of(F.col("ts"), 20 * MIN))
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once)) and len(once) == len(rows)
    twice.explain()
    assert "HashAggregate" not in capsys.readouterr().out


def test_trailing_range_small_buckets(points):
    rows, df = points
    got = {r.seq: (r.n, r.s) for r in trailing_range(df, ["k"], "ts", 14 * MIN, 20 * MIN,
                                                     {"n": F.count(F.lit(1)), "s": F.sum("v")}).collect()}
    for r in rows:
        window = [x for x in rows if x[0] == r[0] and r[1] - timedelta(minutes=14) <= x[1] <= r[1]]
        assert got[r[2]] == (len(window), sum(x[4] for x in window))
