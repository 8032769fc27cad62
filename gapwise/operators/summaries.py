"""Per-session aggregation of sessionized rows.

Every summary is one ``groupBy`` over (key, session id) with partial
aggregation before the shuffle, so a very long session (a shared kiosk
account) is reduced map-side instead of gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize_user_sessions(rows: DataFrame) -> DataFrame:
    """One row per (uid, session_id) of user session rows."""
    return (rows.groupBy("uid", "session_id")
                .agg(F.min("session_start_ts").alias("session_start_ts"),
                     F.max("ts").alias("last_event_ts"),
                     F.count(F.lit(1)).alias("events"),
                     F.max_by("session_expire_at", "seq_in_session").alias("final_expire_at"),
                     F.count_if(F.col("log_name") == F.lit("CIN")).alias("cin_events"),
                     F.min_by("log_name", "seq_in_session").alias("first_log_name"))
                .withColumn("duration_ms", F.col("last_event_ts") - F.col("session_start_ts"))
                .select("uid", "session_id", "session_start_ts", "last_event_ts", "duration_ms", "events",
                        "final_expire_at", "cin_events", "first_log_name"))


def summarize_device_sessions(rows: DataFrame) -> DataFrame:
    """One row per (ip, session_id) of device session rows, with distinct devices."""
    return (rows.groupBy("ip", "session_id")
                .agg(F.min("start_ts").alias("start_ts"),
                     F.max("ts").alias("last_event_ts"),
                     F.count(F.lit(1)).alias("events"),
                     F.count_distinct("uuid").alias("devices"))
                .withColumn("duration_ms", F.col("last_event_ts") - F.col("start_ts"))
                .select("ip", "session_id", "start_ts", "last_event_ts", "duration_ms", "events", "devices"))
