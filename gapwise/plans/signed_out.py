"""Events sent while signed out, given to the user that their device belongs to.

A device belongs to a user if no other user was ever seen on it.  Shared devices belong to nobody, so their signed-out
events stay out rather than ending up in somebody's sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwise.functions.json_decode import decode_user_messages
from gapwise.operators.lookup import lookup_split
from gapwise.plans.user_jobs import RECORD_ID, sessionize_users
from gapwise.session import checkpoint_root
from gapwise.sources.tables import delivered_records, topic_deliveries

EVENT_COLUMNS = [*RECORD_ID, "uid", "uuid", "ip", "ts", "log_name"]


def first_delivered_events(deliveries: DataFrame) -> DataFrame:
    """Decoded events with or without a uid, one per record: that of its first delivery."""
    decoded = decode_user_messages(deliveries, require_uid=False)
    nth = F.row_number().over(Window.partitionBy(*RECORD_ID).orderBy("delivered_at", "delivery_id"))
    # Texts stay behind: only the decoded fields are shuffled.
    return (decoded.select(*EVENT_COLUMNS, "reason", "delivered_at", "delivery_id").withColumn("nth", nth)
            .filter((F.col("nth") == 1) & F.col("reason").isNull()).select(*EVENT_COLUMNS))


def device_owners(events: DataFrame) -> DataFrame:
    """uuid, the only uid seen with it, and how many events without uid the device has sent."""
    seen = events.filter(F.col("uuid").isNotNull()).groupBy("uuid").agg(
        F.min("uid").alias("owner"), F.max("uid").alias("other"), F.count_if(F.col("uid").isNull()).alias("signed_out"))
    return seen.filter((F.col("owner") == F.col("other")) & (F.col("signed_out") > 0)).drop("other")


def stitch(events: DataFrame) -> DataFrame:
    """``events`` with a uid of their own or of their device's owner; ``stitched`` tells which."""
    checkpoint_root(events.sparkSession)
    owners = device_owners(events).checkpoint()
    signed_out = lookup_split(events.filter(F.col("uid").isNull()).drop("uid"), owners, "uuid", "signed_out")
    return (events.filter(F.col("uid").isNotNull()).withColumn("stitched", F.lit(False))
            .unionByName(signed_out.withColumnRenamed("owner", "uid").withColumn("stitched", F.lit(True))))


def stitch_signed_out_events(spark: SparkSession, folder: str) -> DataFrame:
    """All users' events with the recovered ones, sessionized together."""
    events = stitch(first_delivered_events(delivered_records(topic_deliveries(spark, folder))))
    usable = events.filter(F.col("ip").isNotNull() & F.col("ts").isNotNull() & F.col("log_name").isNotNull())
    return sessionize_users(usable.drop("uuid", "ip")).select(
        *RECORD_ID, "uid", "stitched", "ts", "session_id", "session_start_ts", "session_expire_at", "seq_in_session")
