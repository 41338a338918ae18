"""Streaming readers for feed messages and feed states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.sources.schemas import FEED_STATES, POSITION_MESSAGES

OFFSET_BITS = 43  # offsets up to 8.8e12 in each of a million partitions


def message_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed messages (Parquet files) read as a stream with an explicit schema."""
    r = spark.readStream.schema(POSITION_MESSAGES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def message_kafka_stream(spark: SparkSession, servers: str, topic: str, rewind: bool = False) -> DataFrame:
    """Feed messages from a Kafka topic, in the landed-message layout.

    ``observed_at`` is taken from the Kafka record timestamp. ``seq`` has the
    partition in its high bits and the offset below, so it is unique and replays
    are deterministic. Requires Spark's
    Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest" if rewind else "latest")
           .load())
    return raw.select(
        (F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")).alias("seq"),
        F.col("timestamp").alias("observed_at"), F.col("timestamp").alias("received_at"),
        F.col("partition").cast("int").alias("feed_partition"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))


def feed_state_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(FEED_STATES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)
