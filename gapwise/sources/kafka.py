"""Kafka source and sink adapters (need the spark-sql-kafka connector on the classpath).

The topic is read as Kafka-shaped rows: partition, offset, timestamp, key
and value, renamed to the landing names the jobs use.  Offsets are tracked
by Spark in the query checkpoint, so no consumer group id is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """Read a topic as a stream of ``msg_partition, msg_offset, msg_time, msg_key, msg_value``."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return as_topic_rows(raw)


def as_topic_rows(raw: DataFrame) -> DataFrame:
    """Rename Kafka's columns to the landing names; the value is decoded as UTF-8 text."""
    return raw.select(F.col("partition").cast("int").alias("msg_partition"),
                      F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("msg_time"),
                      F.col("key").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"))


def as_kafka_records(records: DataFrame, key_col: str = "record_key", value_col: str = "record_value") -> DataFrame:
    """Shape keyed records for Kafka's sink: binary ``key`` and ``value``."""
    return records.select(F.col(key_col).alias("key"), F.encode(F.col(value_col), "UTF-8").alias("value"))


def write_kafka_stream(records: DataFrame, servers: str, topic: str, checkpoint_dir: str):
    """Write a stream of keyed records to a topic (at-least-once, as Spark's Kafka sink is)."""
    return (as_kafka_records(records).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint_dir).start())
