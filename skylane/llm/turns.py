"""Turns of conversations in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = 1024    # turn numbers that are ordered together


def numbered(turns: DataFrame) -> DataFrame:
    """Add ``pos``, each row's place in its conversation from 1: by turn, null first, then role and text.

    A conversation's rows are ordered in spans of turn numbers, so that a very long one isn't left to one task.
    Rows without a ``conv_id`` are dropped.
    """
    rows = turns.where("conv_id IS NOT NULL").withColumn(
        "_span", F.coalesce(F.floor(F.col("turn") / SPAN).cast("long"), F.lit(-(1 << 62))))
    order = Window.partitionBy("conv_id", "_span").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (rows.groupBy("conv_id", "_span").count()
             .select("conv_id", "_span", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_earlier")))
    return (rows.withColumn("pos", F.row_number().over(order)).join(spans, ["conv_id", "_span"])
            .withColumn("pos", F.col("pos") + F.col("_earlier")).select(*turns.columns, "pos"))
