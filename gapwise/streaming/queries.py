"""Stream jobs over landed tables, read to the end: each returns what its job has published.

The topic is taken in turns of one hour of message time, device logs in turns of one file.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapwise.functions.json_decode import decode_device_lines, decode_user_messages
from gapwise.functions.timefmt import HOUR_MS
from gapwise.operators.sessionize import session_state
from gapwise.plans.user_jobs import ENRICHED_COLUMNS, EVENT_ORDER, RECORD_ID, sessionizable_events, sessionize_users, user_session_job
from gapwise.session import new_work_dir
from gapwise.sources.tables import delivered_records, device_lines, order_stream, topic_deliveries, topic_messages
from gapwise.streaming.processor import BY_DEADLINE, CLOSE, ROW, TURN, TURN_WATERMARK
from gapwise.streaming.published import read_published

HOUR = "batch_hour"
CLOSED_USER_COLUMNS = ["uid", "session_id", "session_start_ts", "last_event_ts", "events", "final_expire_at"]


def stream_settings(query: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Runs ``query`` with as many state partitions as cores, and puts the session's setting back.

    The partition count of a stream's state is fixed by its first batch; a landed table is read by one cluster.
    """
    @functools.wraps(query)
    def run(spark: SparkSession, folder: str) -> DataFrame:
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
        try:
            return query(spark, folder)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    return run


def hour_of(time: F.Column) -> F.Column:
    """Epoch milliseconds of the start of the UTC hour."""
    ms = F.unix_millis(time)
    return ms - F.pmod(ms, F.lit(HOUR_MS))


def event_time_of(decoded: DataFrame) -> DataFrame:
    """``decoded`` user messages with ``event_ts``: the time of those that can be sessionized, null for others."""
    valid = F.col("reason").isNull() & F.col("ip").isNotNull() & F.col("log_name").isNotNull()
    return decoded.withColumn("event_ts", F.when(valid, F.col("ts")))


def records(spark: SparkSession, work: str) -> DataFrame:
    return read_published(spark, f"{work}/out").filter(F.col("row_kind") == ROW)


def closes(spark: SparkSession, work: str) -> DataFrame:
    return read_published(spark, f"{work}/out").filter(F.col("row_kind") == CLOSE).withColumn("final_expire_at", F.col("session_expire_at"))


def lateness(spark: SparkSession, work: str) -> DataFrame:
    """One row per turn of a finished run of the user job in ``work``."""
    turns = spark.read.parquet(f"{work}/turns")
    events = records(spark, work).groupBy(TURN).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("ts") < F.col(TURN_WATERMARK)).alias("late_events"))
    # A session is discarded before the first later turn whose watermark has passed its deadline.  Watermarks only
    # grow, so turns and deadlines merge in one order, and the turn is the last one at or below the deadline, plus one.
    out = closes(spark, work).filter(F.col("closed_by") == BY_DEADLINE).select(F.col(TURN).alias("last_turn"), "final_expire_at")
    marks = turns.agg(F.sort_array(F.collect_list(F.struct(TURN_WATERMARK, TURN))).alias("marks"))  # one entry a turn
    passed = F.expr(f"aggregate(marks, 0L, (n, m) -> if(coalesce(m.{TURN_WATERMARK} <= final_expire_at, true), n + 1, n))")
    expired = (out.groupBy("last_turn", "final_expire_at").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(marks))
               .select(F.greatest(passed, F.col("last_turn") + 1).alias(TURN), "n").groupBy(TURN).agg(F.sum("n").alias("expired_sessions")))
    zero = {"events": 0, "late_events": 0, "expired_sessions": 0}
    return (turns.join(events, TURN, "left").join(expired, TURN, "left").fillna(zero)
            .select(F.timestamp_millis(HOUR).alias(HOUR), F.col(TURN_WATERMARK).alias("watermark_ms"), *zero))
