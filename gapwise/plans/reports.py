"""Reports over the session jobs' output and the landed topic.

All are aggregations with map-side partial aggregation; distinct counts
are exact unless the name says ``approx``.  Calendar days and local hours
are in Asia/Seoul, named explicitly; UTC hours are cut on the epoch number.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwise.functions.json_decode import (REASON_MALFORMED, REASON_MISSING_KEY, REASON_TS_OUT_OF_RANGE,
                                           decode_user_messages)
from gapwise.functions.text import KNOWN_EVENT_TYPES, folded_event_name, normalized_uid
from gapwise.functions.timefmt import HOUR_MS, epoch_ms, local_date, local_hour_text, utc_floor
from gapwise.operators.summaries import summarize_device_sessions, summarize_user_sessions
from gapwise.plans.device_jobs import device_sessions
from gapwise.plans.user_jobs import RECORD_ID, decode_user_events_df, user_sessions
from gapwise.sources.tables import topic_messages


# ---- session summaries ----------------------------------------------------------

def session_summary_user(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user session: start, last event, duration, events, final deadline, check-ins."""
    return summarize_user_sessions(user_sessions(spark, folder))


def session_summary_device(spark: SparkSession, folder: str) -> DataFrame:
    """One row per device session per address, with the number of devices in it."""
    return summarize_device_sessions(device_sessions(spark, folder))


def sessions_per_user_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions started per user and local day, with their events and time spent."""
    s = session_summary_user(spark, folder).withColumn("start_day", local_date(F.col("session_start_ts")))
    return (s.groupBy("uid", "start_day")
             .agg(F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events"),
                  F.sum("duration_ms").alias("total_duration_ms"),
                  F.max("duration_ms").alias("longest_duration_ms")))


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of user sessions per session length in events."""
    return session_summary_user(spark, folder).groupBy("events").agg(F.count(F.lit(1)).alias("sessions"))


def hourly_session_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions opened per local hour, distinct users, and sessions with a check-in."""
    s = session_summary_user(spark, folder).withColumn("start_hour", local_hour_text(F.col("session_start_ts")))
    return (s.groupBy("start_hour")
             .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("uid").alias("users"),
                  F.count_if(F.col("cin_events") > 0).alias("cin_sessions")))


def top_users_by_sessions(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` users with the most sessions (ties: more events, then uid)."""
    per_user = (session_summary_user(spark, folder).groupBy("uid")
                .agg(F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events")))
    top = per_user.orderBy(F.col("sessions").desc(), F.col("events").desc(), F.col("uid").asc()).limit(n)
    # ``n`` rows at most: numbering them in one partition is bounded.
    w = Window.orderBy(F.col("sessions").desc(), F.col("events").desc(), F.col("uid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("place"), "uid", "sessions", "events")


def longest_sessions(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` user sessions with the most events (ties: longer, then uid, session id)."""
    order = [F.col("events").desc(), F.col("duration_ms").desc(), F.col("uid").asc(), F.col("session_id").asc()]
    top = session_summary_user(spark, folder).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"),
                      "uid", "session_id", "events", "duration_ms")


# The week the landed data covers: 2026-03-02 00:00 to 2026-03-09 00:00 in Asia/Seoul.
DATA_WEEK_START_UTC = datetime(2026, 3, 1, 15, 0, tzinfo=timezone.utc)
DATA_WEEK_HOURS = 168


def active_sessions_per_hour(spark: SparkSession, folder: str,
                             week_start: datetime = DATA_WEEK_START_UTC, hours: int = DATA_WEEK_HOURS) -> DataFrame:
    """Sessions (and users) whose event span overlaps each hour of the week, zeros included.

    Each session is expanded only over the hours of the week it overlaps
    (at most ``hours`` rows), then counted per hour.
    """
    h0 = int(week_start.timestamp() * 1000)
    h_end = h0 + hours * HOUR_MS
    s = session_summary_user(spark, folder).filter(
        (F.col("session_start_ts") < F.lit(h_end)) & (F.col("last_event_ts") >= F.lit(h0)))
    first = F.greatest(F.lit(0), F.floor((F.col("session_start_ts") - h0) / HOUR_MS))
    last = F.least(F.lit(hours - 1), F.floor((F.col("last_event_ts") - h0) / HOUR_MS))
    per_hour = (s.select("uid", F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("h"))
                 .groupBy("h").agg(F.count(F.lit(1)).alias("active_sessions"),
                                   F.count_distinct("uid").alias("active_users")))
    all_hours = spark.range(hours).withColumnRenamed("id", "h")
    return (all_hours.join(per_hour, on="h", how="left")
            .select(F.timestamp_millis(F.lit(h0) + F.col("h") * HOUR_MS).alias("hour_start"),
                    F.coalesce("active_sessions", F.lit(0)).cast("long").alias("active_sessions"),
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users")))


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of session duration, in one pass (rank error <= n/10000)."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], 10000)
    return (session_summary_user(spark, folder)
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
            .select("sessions", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                    F.col("q")[2].alias("p99_ms")))


# ---- row-level reports on the user job --------------------------------------------

def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users, events and new sessions per local day."""
    r = user_sessions(spark, folder).withColumn("day", local_date(F.col("ts")))
    return (r.groupBy("day")
             .agg(F.count_distinct("uid").alias("active_users"), F.count(F.lit(1)).alias("events"),
                  F.count_if(F.col("seq_in_session") == 1).alias("sessions_started")))


def event_type_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per local day and exact event type."""
    r = user_sessions(spark, folder).withColumn("day", local_date(F.col("ts")))
    return r.groupBy("day", "log_name").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("uid").alias("users"))


def checkin_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Time from a session's first check-in to the first check-out after it.

    A check-out follows a check-in of its session exactly when the session's
    latch is on at that row, so this is one aggregate per session.
    """
    r = user_sessions(spark, folder)
    cin = F.col("log_name") == F.lit("CIN")
    cout_after = (F.col("log_name") == F.lit("COUT")) & F.col("session_latched")
    d = (r.filter(cin | cout_after)
          .groupBy("uid", "session_id")
          .agg(F.min_by(F.when(cin, F.col("ts")), F.when(cin, F.col("seq_in_session"))).alias("cin_ts"),
               F.min_by(F.when(cout_after, F.col("ts")), F.when(cout_after, F.col("seq_in_session"))).alias("cout_ts"))
          .filter(F.col("cin_ts").isNotNull() & F.col("cout_ts").isNotNull()))
    return d.withColumn("dwell_ms", F.col("cout_ts") - F.col("cin_ts"))


def return_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Idle time before each user session after the first, since the previous one's last event.

    In time order the row before a session's first row is the previous
    session's last, so the gap is read off the opening row directly.
    """
    r = user_sessions(spark, folder)
    return (r.filter((F.col("seq_in_session") == 1) & F.col("prev_session_id").isNotNull())
             .select("uid", "session_id", "prev_session_id",
                     (F.col("session_start_ts") - F.col("prev_ts")).alias("gap_ms")))


def deadline_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Events that moved their session's deadline earlier, and by how much."""
    r = user_sessions(spark, folder)
    return (r.filter((F.col("seq_in_session") > 1) & (F.col("session_expire_at") < F.col("prev_expire_at")))
             .select("msg_partition", "msg_offset", "uid", "session_id", "seq_in_session", "log_name",
                     (F.col("prev_expire_at") - F.col("session_expire_at")).alias("rewind_ms")))


def approx_distinct_users_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users (HyperLogLog++, 1% standard error) and exact rows per UTC hour of ts."""
    r = user_sessions(spark, folder).withColumn("hour_start", utc_floor(F.col("ts"), HOUR_MS))
    return (r.groupBy("hour_start")
             .agg(F.approx_count_distinct("uid", 0.01).cast("double").alias("users_est"),
                  F.count(F.lit(1)).alias("rows")))


def hot_keys_report(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of a session job's rows."""
    user = user_sessions(spark, folder).groupBy(F.col("uid").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    dev = device_sessions(spark, folder).groupBy(F.col("ip").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))

    def shares(keys: DataFrame, job: str) -> DataFrame:
        total = keys.agg(F.sum("rows").alias("total")).withColumn("job", F.lit(job))
        # ``total`` is one row per job: it is broadcast to every key count of that job.
        return (keys.withColumn("job", F.lit(job)).join(F.broadcast(total), on="job", how="inner")
                    .select("job", "key_value", "rows",
                            (F.col("rows") / F.col("total")).alias("share"))
                    .filter(F.col("share") >= F.lit(min_share)))

    return shares(user, "user").unionByName(shares(dev, "device"))


# ---- reports on the landed topic ----------------------------------------------

def _records(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded topic rows reduced to one row per record, with its landed copy count.

    Copies of a record are exact, so grouping by (hour, partition, offset)
    merges them map-side before any shuffle.
    """
    d = decode_user_messages(topic_messages(spark, folder))
    d = d.withColumn("msg_ms", epoch_ms(F.col("msg_time")))
    return (d.groupBy(*RECORD_ID)
             .agg(F.count(F.lit(1)).alias("copies"), F.first("msg_ms").alias("msg_ms"),
                  F.first("reason", ignorenulls=True).alias("reason"), F.first("ts", ignorenulls=True).alias("ts"),
                  F.max(F.col("ip").isNull() | F.col("ts").isNull() | F.col("log_name").isNull()).alias("missing")))


def validation_report_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour: rows, records, repeats, accepted, each rejection reason, dropped, sessionized."""
    r = _records(spark, folder).withColumn("hour_start", utc_floor(F.col("msg_ms"), HOUR_MS))
    accepted = F.col("reason").isNull()
    return (r.groupBy("hour_start")
             .agg(F.sum("copies").alias("table_rows"), F.count(F.lit(1)).alias("records"),
                  F.count_if(accepted).alias("accepted"),
                  F.count_if(F.col("reason") == REASON_MALFORMED).alias("malformed"),
                  F.count_if(F.col("reason") == REASON_MISSING_KEY).alias("missing_key"),
                  F.count_if(F.col("reason") == REASON_TS_OUT_OF_RANGE).alias("ts_out_of_range"),
                  F.count_if(accepted & F.col("missing")).alias("missing_field"))
             .select("hour_start", "table_rows", "records", (F.col("table_rows") - F.col("records")).alias("repeats"),
                     "accepted", "malformed", "missing_key", "ts_out_of_range", "missing_field",
                     (F.col("accepted") - F.col("missing_field")).alias("sessionized")))


def late_arrival_report(spark: SparkSession, folder: str, late_ms: int = 5000) -> DataFrame:
    """Per arrival hour: how late accepted events reach the topic (arrival minus event time)."""
    r = (_records(spark, folder).filter(F.col("reason").isNull() & F.col("ts").isNotNull())
         .withColumn("lateness_ms", F.col("msg_ms") - F.col("ts"))
         .withColumn("hour_start", utc_floor(F.col("msg_ms"), HOUR_MS)))
    return (r.groupBy("hour_start")
             .agg(F.count(F.lit(1)).alias("records"),
                  F.count_if(F.col("lateness_ms") > late_ms).alias("late_records"),
                  F.count_if(F.col("lateness_ms") < 0).alias("ahead_records"),
                  F.max("lateness_ms").alias("max_lateness_ms"), F.min("lateness_ms").alias("min_lateness_ms")))


def producer_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Message texts carried by two or more distinct records (producer retries)."""
    t = topic_messages(spark, folder).filter(F.col("msg_value").isNotNull())
    return (t.groupBy("msg_value")
             .agg(F.count_distinct("msg_partition", "msg_offset").alias("copies"),
                  F.count_distinct("msg_partition").alias("partitions"),
                  F.min("msg_time").alias("first_msg_time"), F.max("msg_time").alias("last_msg_time"))
             .filter(F.col("copies") >= 2))


def log_name_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every event type name seen, whether the rule knows it, and the known name it imitates."""
    ev = decode_user_events_df(topic_messages(spark, folder)).filter(F.col("log_name").isNotNull())
    names = ev.groupBy("log_name").agg(F.count(F.lit(1)).alias("records"))
    known = F.col("log_name").isin(list(KNOWN_EVENT_TYPES))
    folded = folded_event_name(F.col("log_name"))
    return (names.withColumn("known", known)
                 .withColumn("folded", F.when(~known, folded))
                 .select("log_name", "records", "known",
                         F.when(F.col("folded").isin(list(KNOWN_EVENT_TYPES)), F.col("folded")).alias("lookalike")))


def uid_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """User ids that differ only by case or surrounding white space."""
    ev = decode_user_events_df(topic_messages(spark, folder))
    per_uid = (ev.groupBy("uid").agg(F.count(F.lit(1)).alias("records"))
                 .withColumn("norm_uid", normalized_uid(F.col("uid"))))
    variants = per_uid.groupBy("norm_uid").agg(F.count(F.lit(1)).alias("variants")).filter(F.col("variants") > 1)
    return per_uid.join(variants, on="norm_uid", how="inner").select("uid", "norm_uid", "records", "variants")


# ---- device reports -------------------------------------------------------------

def shared_address_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses whose sessionized lines carry two or more devices."""
    r = device_sessions(spark, folder)
    return (r.groupBy("ip")
             .agg(F.count_distinct("uuid").alias("devices"), F.count(F.lit(1)).alias("lines"),
                  F.count_distinct("session_id").alias("sessions"),
                  F.count_if(F.upper(F.col("ctype")) == F.lit("PC")).alias("pc_lines"))
             .filter(F.col("devices") >= 2))


def roaming_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices seen at two or more addresses."""
    r = device_sessions(spark, folder).filter(F.col("uuid").isNotNull())
    return (r.groupBy("uuid")
             .agg(F.count_distinct("ip").alias("addresses"), F.count(F.lit(1)).alias("lines"),
                  F.count_distinct("ip", "session_id").alias("sessions"),
                  F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
             .filter(F.col("addresses") >= 2))


def approx_distinct_devices_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices (HyperLogLog++, 1% standard error) and exact lines per address."""
    r = device_sessions(spark, folder)
    return (r.groupBy("ip")
             .agg(F.approx_count_distinct("uuid", 0.01).cast("double").alias("devices_est"),
                  F.count(F.lit(1)).alias("lines")))
