"""Document boundaries and token counts of flat token files that have no index.

A flat file is a sequence of little-endian unsigned integers in which a separator ends each
document. Files are read in blocks, and each block is searched for separators at once. What a
block can't know is where the document that runs into it began, and how many documents
came before. Both follow from a prefix scan over one summary row per block.

Tokens after the last separator form a last document that is marked incomplete. A separator right
after another ends an empty document. Empty files have no documents, and bytes that
don't fill a token at a file's end are ignored. Files must stay below the 2 GB that Spark
reads as one value; a few hundred megabytes suit executors better.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20   # bytes


def token_counts(spark: SparkSession, path: str, separator: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """``file``, ``document`` (from 0), ``first_token``, ``n_tokens`` and ``complete`` of every document.

    ``width`` is the number of bytes of a token; ``n_tokens`` doesn't count the separator.
    """
    if block % width:
        raise ValueError("a block must hold whole tokens")
    # Nothing stands between the scan and the search: each step there would copy whole files.
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    kind = np.dtype(f"<u{width}")

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                data = batch.column(1)[i].as_buffer()
                tokens = np.frombuffer(data, kind, data.size // width)
                for n, begin in enumerate(range(0, len(tokens), block // width)):
                    part = tokens[begin:begin + block // width]
                    at = np.flatnonzero(part == separator) + begin
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(i, 1), pa.array([n], pa.int32()), pa.array([begin + len(part)], pa.int64()),
                         pa.array([at], pa.list_(pa.int64()))], ["file", "block", "upto", "ends"])

    found = files.mapInArrow(search, "file string, block int, upto long, ends array<long>")
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select(
        "file", "upto", "ends", F.coalesce(F.max(F.array_max("ends")).over(before) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
        F.lead("block").over(order).isNull().alias("final"))
    # The file's last block also closes what no separator ends.
    begin = F.coalesce(F.array_max("ends") + 1, F.col("open"))
    ends = F.when(F.col("final") & (begin < F.col("upto")), F.array_append("ends", F.col("upto"))).otherwise(F.col("ends"))
    spans = F.arrays_zip(F.concat(F.array("open"), F.transform("ends", lambda e: e + 1)).alias("first"), F.col("ends").alias("end"))
    docs = scanned.withColumn("ends", ends).select("upto", "file", "earlier", F.posexplode(
        F.filter(spans, lambda s: s["end"].isNotNull())).alias("i", "s"))
    return docs.select("file", (F.col("earlier") + F.col("i")).alias("document"), F.col("s.first").alias("first_token"),
                       (F.col("s.end") - F.col("s.first")).alias("n_tokens"), (F.col("s.end") < F.col("upto")).alias("complete"))
