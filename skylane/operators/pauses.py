"""When the feed stood still: silences of its partitions, and how much of each the whole feed shared."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.time import micros
from skylane.operators.scans import bucket_of, with_previous


def feed_pauses(messages: DataFrame, min_pause: timedelta = timedelta(seconds=60)) -> DataFrame:
    """Silences of one partition longer than ``min_pause``, with the longest stretch in which no partition received anything.

    Every silence of the whole feed lies between two arrivals. It is counted at the later one, in a bucket as long as
    ``min_pause``. A pause reaches over at least one bucket's edge, so its longest shared silence is the greatest of three: of
    the rest of its first bucket, of the whole buckets inside, and of the start of its last. No two pauses are compared.
    """
    width = micros(min_pause)
    bucket = bucket_of(F.col("received_at"), width)
    arrivals = messages.select("feed_partition", "received_at")
    pauses = (with_previous(arrivals.distinct(), ["feed_partition"], ["received_at"], ["received_at"], bucket, dedupe=False)
              .select("feed_partition", F.col("prev_received_at").alias("pause_start"), F.col("received_at").alias("pause_end"),
                      (F.unix_micros("received_at") - F.unix_micros("prev_received_at")).alias("_us"))
              .where(F.col("_us") > width))

    feed = with_previous(arrivals.select("received_at").distinct(), [], ["received_at"], ["received_at"], bucket, dedupe=False)
    feed = feed.select("received_at", bucket.alias("_b"), (F.unix_micros("received_at") - F.unix_micros("prev_received_at")).alias("_gap"))
    inside = Window.partitionBy("_b")
    upto = F.max("_gap").over(inside.orderBy("received_at").rowsBetween(Window.unboundedPreceding, 0))
    after = F.max("_gap").over(inside.orderBy(F.col("received_at").desc()).rowsBetween(Window.unboundedPreceding, -1))
    edges = feed.select("received_at", upto.alias("_upto"), after.alias("_after"))
    whole = feed.groupBy("_b").agg(F.max("_gap").alias("_whole"))

    first, last = bucket_of(F.col("pause_start"), width), bucket_of(F.col("pause_end"), width)
    between = (pauses.where(last - first > 1).select("feed_partition", "pause_start", F.explode(F.sequence(first + 1, last - 1)).alias("_b"))
               .join(whole, "_b").groupBy("feed_partition", "pause_start").agg(F.max("_whole").alias("_whole")))
    longest = F.greatest("_after", "_whole", "_upto")
    return (pauses.join(edges.select(F.col("received_at").alias("pause_start"), "_after"), "pause_start")
            .join(edges.select(F.col("received_at").alias("pause_end"), "_upto"), "pause_end")
            .join(between, ["feed_partition", "pause_start"], "left")
            .select("feed_partition", "pause_start", "pause_end", (F.col("_us") / 1e6).alias("pause_s"), (longest / 1e6).alias("feed_silent_s")))


# ---- the same result in plain SQL, over tables registered under their own names ----

FEED_PAUSES_SQL = """
WITH a AS (SELECT DISTINCT feed_partition, received_at FROM position_messages),
p AS (SELECT feed_partition, lag(received_at) OVER (PARTITION BY feed_partition ORDER BY received_at) AS pause_start,
             received_at AS pause_end FROM a),
f AS (SELECT lag(received_at) OVER (ORDER BY received_at) AS gap_start, received_at AS gap_end FROM (SELECT DISTINCT received_at FROM a))
SELECT feed_partition, pause_start, pause_end, (epoch_us(pause_end) - epoch_us(pause_start)) / 1e6 AS pause_s,
       (SELECT max(epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 FROM f WHERE gap_start >= p.pause_start AND gap_end <= p.pause_end)
         AS feed_silent_s
FROM p WHERE epoch_us(pause_end) - epoch_us(pause_start) > 60000000
"""
