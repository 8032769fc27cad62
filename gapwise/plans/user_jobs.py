"""The user session job: click-event topic in, sessionized and keyed records out.

Plan: decode each message once (JVM-side VARIANT parse), keep accepted
records with ip, ts and log_name, then sessionize per uid in
``(ts, msg_partition, msg_offset)`` order.  Repeated landings of one record
(same partition and offset) are dropped inside the session window's sort,
so the job shuffles once, by uid, and only the narrow event columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.functions.json_decode import decode_user_messages
from gapwise.functions.policy import DEFAULT_POLICY, GapPolicy
from gapwise.functions.records import console_line, record_key, record_value
from gapwise.functions.timefmt import ts_text_millis, ts_text_seconds
from gapwise.operators.sessionize import MIN_ROWS_PER_CHUNK, sessionize
from gapwise.session import new_work_dir
from gapwise.sources.tables import topic_messages
from gapwise.streaming.processor import REJECT, ROW
from gapwise.streaming.published import print_lines, publish

RECORD_ID = ["msg_partition", "msg_offset"]
EVENT_ORDER = ["ts", "msg_partition", "msg_offset"]
ARRIVAL_ORDER = ["msg_time", "msg_partition", "msg_offset"]

ENRICHED_COLUMNS = ["msg_partition", "msg_offset", "log_name", "ip", "ts", "ts_str", "session_id",
                    "session_start_ts", "session_last_ts", "session_expire_at", "seq_in_session"]


def decoded_topic(topic: DataFrame) -> DataFrame:
    """All landed rows with decoded fields and a rejection reason (copies not removed)."""
    return decode_user_messages(topic)


def decode_user_events_df(topic: DataFrame) -> DataFrame:
    """Typed user events: one row per accepted record."""
    d = decoded_topic(topic).filter(F.col("reason").isNull())
    return (d.select("msg_partition", "msg_offset", "msg_time", "uid", "log_name", "ip", "ts", "uuid", "system_type")
             .dropDuplicates(RECORD_ID))


def quarantine_user_messages_df(topic: DataFrame) -> DataFrame:
    """Rejected records with their original text and one reason."""
    d = decoded_topic(topic).filter(F.col("reason").isNotNull())
    return d.select("msg_partition", "msg_offset", "msg_value", "reason").dropDuplicates(RECORD_ID)


def sessionizable_events(topic: DataFrame) -> DataFrame:
    """Accepted records that carry ip, ts and log_name (copies still present)."""
    d = decoded_topic(topic)
    return (d.filter(F.col("reason").isNull() & F.col("ip").isNotNull() & F.col("ts").isNotNull()
                     & F.col("log_name").isNotNull())
             .select("msg_partition", "msg_offset", "msg_time", "uid", "log_name", "ip", "ts"))


def sessionize_users(events: DataFrame, policy: GapPolicy = DEFAULT_POLICY,
                     order_by: list[str] | None = None, **kw) -> DataFrame:
    """Sessionize decoded user events per uid (exact text), one row per record."""
    return sessionize(events, key="uid", ts="ts", event="log_name", order_by=order_by or EVENT_ORDER,
                      policy=policy, dedupe_on=RECORD_ID, **kw)


SAMPLE_FRACTION = 0.01


def _sessionize_topic(topic: DataFrame, **kw) -> DataFrame:
    """Sessionize a topic's events; hot uids are found from a decoded 1% sample of the raw records.

    When the whole topic holds fewer records than a key needs to be split,
    no key can be hot and the sample is skipped.
    """
    if topic.count() < MIN_ROWS_PER_CHUNK:
        kw.setdefault("split_hot_keys", False)
    else:
        kw.setdefault("key_sample", sessionizable_events(topic.sample(fraction=SAMPLE_FRACTION, seed=7)))
        kw.setdefault("sample_fraction", SAMPLE_FRACTION)
    return sessionize_users(sessionizable_events(topic), **kw)


def enrich(sessions: DataFrame, legacy_seconds: bool = False) -> DataFrame:
    """Add the output columns: last event time and the zoned time text."""
    ts_str = ts_text_seconds(F.col("ts")) if legacy_seconds else ts_text_millis(F.col("ts"))
    return sessions.withColumn("session_last_ts", F.col("ts")).withColumn("ts_str", ts_str)


def user_sessions(spark: SparkSession, folder: str, policy: GapPolicy = DEFAULT_POLICY, **kw) -> DataFrame:
    """Enriched rows of the user job, keeping ``uid`` and ``msg_time`` for downstream reports."""
    return enrich(_sessionize_topic(topic_messages(spark, folder), policy=policy, **kw))


def run_user_session_job(spark: SparkSession, folder: str, out: str, console: bool = True) -> DataFrame:
    """Run the whole job: write keyed JSON records and rejected records with their reason, and print the records.

    Records (``row_kind`` 'row') and rejects ('reject') appear in ``out`` at once; a second run into the same folder
    changes nothing.  The lines are printed on the executors from what was written.
    """
    rows = user_sessions(spark, folder).select(*ENRICHED_COLUMNS, "uid", F.lit(ROW).alias("row_kind"))
    rows = rows.withColumn("record_key", record_key(F.col("session_id"))).withColumn("record_value", record_value())
    rejects = quarantine_user_messages(spark, folder).withColumn("row_kind", F.lit(REJECT))
    written = publish(rows.unionByName(rejects, allowMissingColumns=True), out, 0)
    if console:
        print_lines(written.filter(F.col("row_kind") == ROW), console_line())
    return written


# ---- registered queries -------------------------------------------------------

def user_session_job(spark: SparkSession, folder: str) -> DataFrame:
    """One enriched row per valid topic record, sessionized per uid, as published in a new work folder."""
    written = run_user_session_job(spark, folder, f"{new_work_dir(spark, 'user-sessions')}/out")
    return written.filter(F.col("row_kind") == ROW).select(*ENRICHED_COLUMNS)


def decode_user_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed user events decoded by a fixed schema."""
    return decode_user_events_df(topic_messages(spark, folder))


def quarantine_user_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot become user events, with the reason."""
    return quarantine_user_messages_df(topic_messages(spark, folder))


def encode_enriched_records(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed output records: session id bytes as key, the enriched event as JSON value."""
    return user_sessions(spark, folder).select(
        "msg_partition", "msg_offset",
        record_key(F.col("session_id")).alias("record_key"),
        record_value().alias("record_value"))


def render_console_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The one-line console text of every enriched event."""
    return user_sessions(spark, folder).select("msg_partition", "msg_offset", console_line().alias("line"))


def user_session_legacy_ts_str(spark: SparkSession, folder: str) -> DataFrame:
    """Time text that reads millisecond timestamps as seconds, as older consumers expect."""
    return (_sessionize_topic(topic_messages(spark, folder))
            .select("msg_partition", "msg_offset", "ts", ts_text_seconds(F.col("ts")).alias("ts_str")))


def sessionize_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each uid's events in arrival order (msg_time, partition, offset)."""
    s = _sessionize_topic(topic_messages(spark, folder), order_by=ARRIVAL_ORDER)
    return s.select("msg_partition", "msg_offset", "ts", "session_id", "session_start_ts",
                    "session_expire_at", "seq_in_session")


# A policy with other gaps and event types: 10 and 60 minutes, VISIT opens, PAY closes.
CUSTOM_POLICY = GapPolicy(short_gap_ms=10 * 60_000, long_gap_ms=60 * 60_000,
                          opening_types=("VISIT",), closing_types=("PAY",))


def sessionize_custom_policy(spark: SparkSession, folder: str, policy: GapPolicy = CUSTOM_POLICY) -> DataFrame:
    """Sessionize users under a different timeout policy, given as data."""
    s = _sessionize_topic(topic_messages(spark, folder), policy=policy)
    return s.select("msg_partition", "msg_offset", "session_id", "session_start_ts",
                    "session_expire_at", "seq_in_session")
