"""Ordered scans per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task;
a busy test transponder (or a global order such as ``seq``) would then
serialise the job. These helpers cut each key's timeline into buckets,
scan inside ``(key, bucket)`` partitions, and stitch the buckets together
through small per-bucket summaries:

* ``gap_sessions``   - sessions split where the gap between consecutive
  items exceeds a limit (one partial session for each bucket as long as the
  limit, then merged; these are few even for a hot key);
* ``with_previous``  - values of the previous row in order (the first
  row of a bucket takes the last row of the nearest earlier bucket);
* ``trailing_range`` - a trailing time-range window, with the rows that
  the range reaches back to copied into the next bucket as a halo.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("long")


def _dealt(rows: DataFrame, keys: list[str], bucket: Column, tasks: int | None) -> DataFrame:
    """``rows`` shuffled by ``(keys, bucket)``. A given number of ``tasks`` stays; otherwise Spark may merge small ones."""
    return rows.withColumn("_b", bucket).repartition(*([tasks] if tasks else []), *keys, "_b")


def gap_sessions(items: DataFrame, keys: list[str], start: str, end: str, order_tiebreak: str,
                 gap_us: int, aggs: dict[str, tuple[str, str]]) -> DataFrame:
    """Merge items (points or intervals) into gap-separated sessions.

    ``items`` has ``keys``, an item ``start`` and ``end`` timestamp (equal
    for a point) and ``order_tiebreak`` (e.g. ``seq``). A new session
    starts when an item's start is more than ``gap_us`` after the largest
    end seen so far in the key. ``aggs`` maps an output name to
    ``(kind, column)`` with kind one of ``count``, ``min``, ``max``,
    ``bool_or``, ``sum`` or ``last`` (the value of the item with the
    greatest ``(end, order_tiebreak)``).

    Items that start in the same bucket of ``gap_us`` always belong together, so
    the first phase is a plain aggregate, which Spark begins before the shuffle.

    Returns ``keys``, ``session_start``, ``session_end`` and the aggregates.
    """
    k = list(keys)
    df = (items.withColumn("_b", bucket_of(F.col(start), gap_us))
          .withColumn("_s", F.unix_micros(F.col(start))).withColumn("_e", F.unix_micros(F.col(end))))

    def partial(kind: str, col: str, name: str):
        if kind == "count":
            return F.count_distinct(F.col(col)).alias(name)
        if kind == "min":
            return F.min(col).alias(name)
        if kind == "max":
            return F.max(col).alias(name)
        if kind == "bool_or":
            return F.bool_or(col).alias(name)
        if kind == "sum":
            return F.sum(col).alias(name)
        if kind == "last":
            return F.max(F.struct(F.col("_e"), F.col(order_tiebreak), F.col(col).alias("v"))).alias(name)
        raise ValueError(kind)

    p = (df.groupBy(*k, "_b")
         .agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"),
              *[partial(kind, col, name) for name, (kind, col) in aggs.items()]))
    # merge partial sessions across buckets
    w2 = Window.partitionBy(*k).orderBy("_s", "_e", "_b")
    prev2 = F.max("_e").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    p = p.withColumn("_new", F.when(prev2.isNull() | (F.col("_s") - prev2 > F.lit(gap_us)), 1).otherwise(0))
    p = p.withColumn("_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))

    def final(kind: str, name: str):
        if kind == "count" or kind == "sum":
            return F.sum(name).alias(name)
        if kind == "min":
            return F.min(name).alias(name)
        if kind == "max" or kind == "last":
            return F.max(name).alias(name)
        if kind == "bool_or":
            return F.bool_or(name).alias(name)
        raise ValueError(kind)

    out = (p.groupBy(*k, "_sid")
           .agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"),
                *[final(kind, name) for name, (kind, _) in aggs.items()]))
    cols = [*k, F.timestamp_micros("_s").alias("session_start"),
            F.timestamp_micros("_e").alias("session_end")]
    for name, (kind, _) in aggs.items():
        cols.append(F.col(f"{name}.v").alias(name) if kind == "last" else F.col(name))
    return out.select(*cols)


def with_previous(rows: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  bucket: Column, prefix: str = "prev_", dedupe: bool = True, tasks: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered by ``order`` within ``keys``; ``bucket`` must be
    non-decreasing in that order (a time or sequence bucket). Rows are
    shuffled once, by ``(keys, bucket)``; exact repeated rows are removed
    inside that partitioning (``dedupe``), so rows must otherwise be unique
    in ``(keys, order)``. The first row of a bucket takes the last row of
    the nearest earlier bucket of its key, found from a one-row-per-bucket
    summary.

    Repeated rows lie side by side in the scan's own order, so a task holds
    its rows once, in the sort, and no table of distinct rows.
    """
    k = list(keys)
    df = _dealt(rows, k, bucket, tasks)
    values = [*order, *[c for c in rows.columns if c not in (*k, *order)]]
    w = Window.partitionBy(*k, "_b").orderBy(*values)
    # The summary takes every column, so that it reads the same shuffle as the rows.
    summary = df.groupBy(*k, "_b").agg(F.max(F.struct(*values)).alias("_last"))
    summary = summary.select(*k, "_b", F.lag("_last").over(Window.partitionBy(*k).orderBy("_b")).alias("_edge"))
    df = df.select("*", F.row_number().over(w).alias("_i"),
                   *[F.lag(c).over(w).alias(f"_p_{c}") for c in (values if dedupe else carry)])
    if dedupe:
        same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in values])
        df = df.where((F.col("_i") == 1) | ~same)
    df = df.join(summary, [*k, "_b"], "left")
    return df.select(*rows.columns, *[F.when(F.col("_i") > 1, F.col(f"_p_{c}")).otherwise(F.col("_edge")[c]).alias(f"{prefix}{c}")
                                      for c in carry])


def trailing_range(rows: DataFrame, keys: list[str], ts: str, reach_us: int, bucket_us: int,
                   aggs: dict[str, Column]) -> DataFrame:
    """Aggregates over rows of the same key with ``ts`` in ``[ts - reach, ts]``.

    Partitions are ``(key, bucket)``. Rows within ``reach_us`` of the end of
    their bucket are also copied into the next bucket as halo rows, so each
    partition sees everything its range frames reach; halo rows only feed
    the frames and are dropped from the output. Requires
    ``reach_us < bucket_us``.
    """
    if reach_us >= bucket_us:
        raise ValueError("reach must be shorter than the bucket")
    k = list(keys)
    us = F.unix_micros(F.col(ts))
    b = F.floor(us / F.lit(bucket_us)).cast("long")
    near_end = (b + 1) * F.lit(bucket_us) - us <= F.lit(reach_us)
    own = F.struct(b.alias("_b"), F.lit(False).alias("_halo"))
    nxt = F.struct((b + 1).alias("_b"), F.lit(True).alias("_halo"))
    df = rows.select("*", F.inline(F.when(near_end, F.array(own, nxt)).otherwise(F.array(own))))
    df = df.withColumn("_us", F.unix_micros(F.col(ts)))
    w = Window.partitionBy(*k, "_b").orderBy("_us").rangeBetween(-reach_us, 0)
    out = df.select(*rows.columns, "_halo", *[c.over(w).alias(n) for n, c in aggs.items()])
    return out.where(~F.col("_halo")).drop("_halo")


def running_last(rows: DataFrame, keys: list[str], order: list[str], markers: dict[str, Column],
                 bucket: Column, tasks: int | None = None) -> DataFrame:
    """Add, per marker, the greatest ``order[0]`` of an earlier row where the marker holds.

    "Earlier" is strictly before in ``order`` within ``keys``; null when no
    such row exists. Computed inside ``(key, bucket)`` partitions, with the
    value carried over from earlier buckets through a one-row-per-bucket
    summary, so a busy key is never scanned by one task. ``bucket`` must be
    non-decreasing in ``order``. Exact repeated rows are removed.
    """
    k = list(keys)
    ts = order[0]
    df = _dealt(rows, k, bucket, tasks).distinct()
    for name, cond in markers.items():
        df = df.withColumn(f"_m_{name}", F.when(cond, F.col(ts)))
    w = Window.partitionBy(*k, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    for name in markers:
        df = df.withColumn(f"_in_{name}", F.max(f"_m_{name}").over(w))
    # Counting distinct rows needs all their columns, so the summary reads the same shuffle as the rows
    # instead of computing a narrower one from the start.
    summary = (df.groupBy(*k, "_b").agg(F.count(F.lit(1)).alias("_n"), *[F.max(f"_m_{n}").alias(f"_bm_{n}") for n in markers])
               .where("_n > 0"))
    wb = Window.partitionBy(*k).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*k, "_b", *[F.max(f"_bm_{n}").over(wb).alias(f"_carry_{n}") for n in markers])
    df = df.join(summary, [*k, "_b"], "left")
    return df.select(*rows.columns, *[F.greatest(F.col(f"_in_{n}"), F.col(f"_carry_{n}")).alias(n)
                                      for n in markers])
