"""Readers for the landed input tables.

Every reader selects only the columns the jobs use, so the Parquet scan
reads just those (``ReadSchema`` in the plan) and filters written later are
pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "msg_key", "msg_value"]
DEVICE_LINE_COLUMNS = ["file_name", "line_no", "line"]
ORDER_COLUMNS = ["order_id", "price", "order_time"]
CLICK_TOPIC = "log-before"
EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return spread(df.select(*columns) if columns else df)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Parquet is split by row group, so a small table written as one row group
    is read by one task, and the per-row decoding after it would run on one
    core.  Large inputs yield many splits and are left alone, so this never
    adds a shuffle of a big table.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the click-event topic: partition, offset, time, key, value."""
    return read_table(spark, folder, "topic_messages", ["msg_partition", "msg_offset", "msg_time", "msg_value"])


def topic_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records as an at-least-once reader delivered them, some more than once."""
    return read_table(spark, folder, "topic_deliveries",
                      ["delivery_id", "delivered_at", "topic", "msg_partition", "msg_offset", "msg_time", "msg_value"])


def delivered_records(deliveries: DataFrame) -> DataFrame:
    """Deliveries of the click topic, the value read as UTF-8 with U+FFFD in place of invalid bytes."""
    return deliveries.filter(F.col("topic") == CLICK_TOPIC).select(
        "msg_partition", "msg_offset", "msg_time", F.make_valid_utf8(F.col("msg_value").cast("string")).alias("msg_value"), "delivered_at", "delivery_id")


def device_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the device JSON-lines files: file name, line number, text."""
    return read_table(spark, folder, "device_lines", DEVICE_LINE_COLUMNS)


def order_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows of the order source."""
    return read_table(spark, folder, "order_stream", ORDER_COLUMNS)


def shared_events(spark: SparkSession, folder: str) -> DataFrame:
    """The generic ``events`` table (event_id, ts, user_id, event_type)."""
    return read_table(spark, folder, "events", EVENT_COLUMNS)
