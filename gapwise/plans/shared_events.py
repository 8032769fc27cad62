"""The session rule applied to the generic ``events`` table, as a reference workload.

Events map into the user shape (``uid = 'u' || user_id``) or the device
shape (five users per address), with event types mapped to the rule's
names: signup to CIN, purchase to COUT, click to CLICK, view to VISIT,
error to ERROR; other names pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.operators.sessionize import MIN_ROWS_PER_CHUNK, sessionize
from gapwise.plans.device_jobs import device_identity
from gapwise.sources.tables import shared_events

# Event type names of the events table and the rule's names they map to.
EVENT_TYPE_NAMES = {"signup": "CIN", "purchase": "COUT", "click": "CLICK", "view": "VISIT", "error": "ERROR"}


def _mapped(spark: SparkSession, folder: str) -> DataFrame:
    e = shared_events(spark, folder).filter(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    mapping = F.create_map(*[F.lit(x) for kv in EVENT_TYPE_NAMES.items() for x in kv])
    return e.select(
        "event_id", "user_id",
        F.concat(F.lit("u"), F.col("user_id").cast("string")).alias("uid"),
        _epoch_ms_ntz(F.col("ts")).alias("ts"),
        F.coalesce(mapping[F.col("event_type")], F.col("event_type")).alias("log_name"))


def _epoch_ms_ntz(ts: F.Column) -> F.Column:
    """Epoch milliseconds of a zone-less wall-clock timestamp read as UTC.

    Counting from the zone-less epoch keeps the session time zone out of it;
    whole milliseconds are rounded down.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                              ts.cast("timestamp_ntz"))
    return F.floor(micros / F.lit(1000)).cast("long")


def _split(spark: SparkSession, folder: str) -> bool:
    """Whether any key can be large enough to split (the table alone must exceed a chunk)."""
    return shared_events(spark, folder).count() >= MIN_ROWS_PER_CHUNK


def sessionize_events_by_uid(spark: SparkSession, folder: str) -> DataFrame:
    """The user rule over ``events``: one row per kept event."""
    s = sessionize(_mapped(spark, folder), key="uid", ts="ts", event="log_name",
                   order_by=["ts", "event_id", "log_name"], split_hot_keys=_split(spark, folder))
    return s.select("event_id", "uid", "ts", "log_name", "session_id", "session_start_ts",
                    "session_expire_at", "seq_in_session")


def sessionize_events_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    """The device rule over ``events``: five users share an address."""
    m = _mapped(spark, folder)
    g = F.floor(F.col("user_id") / 5)
    m = m.select(
        "event_id", "user_id", "ts", "log_name",
        F.concat(F.lit("10.0."), F.floor(g / 256).cast("string"), F.lit("."), F.pmod(g, F.lit(256)).cast("string")).alias("ip"),
        F.when(F.pmod(F.col("event_id"), F.lit(50)) != 0, F.concat(F.lit("d"), F.col("user_id").cast("string"))).alias("uuid"),
        F.element_at(F.array(F.lit("PC"), F.lit("pc"), F.lit("mobile")),
                     (F.pmod(F.col("event_id"), F.lit(3)) + 1).cast("int")).alias("ctype"))
    s = sessionize(m, key="ip", ts="ts", event="log_name", order_by=["ts", "event_id", "user_id", "log_name"],
                   id_base=device_identity(F.col("ip"), F.col("ctype"), F.col("uuid")),
                   split_hot_keys=_split(spark, folder))
    return s.select("event_id", "ip", "ts", "session_id", F.col("session_start_ts").alias("start_ts"),
                    F.col("seq_in_session").alias("seq"))
