"""Shards of nearly equal size, in key order, from sampled splitters.

1. Records are sampled with odds in proportion to their size, so splitters chosen
   at the sample's quantiles cut the keys into ranges of about equal bytes.
2. All ranges are measured exactly. Overfull ones, as a key with a large share of the
   rows gives, are subdivided by a hash of the id.
3. Running sums inside the parts, placed one after the other, give each record its
   exact position, and the position decides the shard and the slot in it.

Only the sample's keys and nothing that grows with the input reach the driver.

A null text has no bytes and the checksum of an empty one; a null key sorts as an empty one.
Repeated rows are placed one by one. Shards may stay empty when records are few or one
is larger than a shard. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.session import checkpointed

OVERHEAD = 8              # bytes of a record besides its text
SAMPLE = 2000             # records expected in the sample
RANGES_PER_SHARD = 8
ROWS_PER_PART = 500_000   # a part is sorted by one task


def shard_by_size(docs: DataFrame, shards: int, key_col: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard) for every id."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = checkpointed(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(key_col).cast("string"), F.lit("")).alias("key"),
        F.xxhash64(F.col(id_col)).alias("h"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("crc")))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    odds = F.pmod(F.xxhash64("h"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = sorted(tuple(r) for r in rows.where(odds * F.lit(float(total)) < F.col("size") * SAMPLE)
                    .select("key", "h").collect())
    ranges = shards * RANGES_PER_SHARD
    splitters = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    at = F.lit(0)
    if splitters:
        bounds = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(h).cast("long").alias("h")) for k, h in splitters])
        at = F.size(F.filter(bounds, lambda s: s <= F.struct("key", "h")))
    ranged = rows.withColumn("range", at)
    full = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    cut = F.greatest(F.ceil(F.col("bytes") * ranges / F.lit(2 * max(total, 1))), F.ceil(F.col("rows") / ROWS_PER_PART))
    parts = ranged.join(full.select("range", cut.cast("long").alias("cut")), "range")
    parts = parts.withColumn("part", F.pmod(F.xxhash64("h", F.lit(1)), F.col("cut")))
    # One row a part: few enough to be summed in one place.
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
               .select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range", "part").orderBy("key", "h", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (parts.withColumn("upto", F.sum("size").over(inside)).withColumn("nth", F.count(F.lit(1)).over(inside))
              .join(offsets, ["range", "part"]))
    middle = F.col("bytes_before") + F.col("upto") - F.col("size") / 2
    placed = checkpointed(placed.select(
        "id", "size", "crc", (F.col("rows_before") + F.col("nth") - 1).alias("row"),
        F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int").alias("shard")))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(first, "shard").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("row") - F.col("first")).alias("slot"))
