"""Incremental batch runs of the user job.

* Daily runs: events are taken one local day at a time, each run continuing
  every uid's open session from the state the previous run stored, so the
  days add up to the full-history result.  A day's rows go to their own
  output partition, replaced when the day is rerun.
* Late-data refresh: after late records land, only the uids they touch are
  recomputed from all their records; the table is bucketed by uid hash and
  only the touched buckets are rewritten.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.functions.timefmt import local_date
from gapwise.operators.sessionize import STATE_COLUMNS, session_state
from gapwise.plans.user_jobs import ENRICHED_COLUMNS, EVENT_ORDER, enrich, sessionizable_events, sessionize_users
from gapwise.session import new_work_dir
from gapwise.sources.tables import topic_messages

DAILY_COLUMNS = ["run_day", "msg_partition", "msg_offset", "ts", "session_id", "session_start_ts",
                 "session_expire_at", "seq_in_session"]
# What the next day's state needs besides, kept in the same table.
STATE_INPUT = ["uid", "log_name", "session_latched"]


def stage_events_by_day(events: DataFrame, folder: str) -> list:
    """Write sessionizable events partitioned by the local day of ts; return the days in order."""
    e = events.withColumn("run_day", local_date(F.col("ts")))
    e.write.mode("overwrite").partitionBy("run_day").parquet(folder)
    # One row per day: a short list, taken from what was written, so that messages are decoded once.
    staged = events.sparkSession.read.schema(e.schema).parquet(folder)
    return [r[0] for r in staged.select("run_day").distinct().orderBy("run_day").collect()]


def run_day(spark: SparkSession, events_dir: str, day, state_in: str | None, out_dir: str, state_out: str) -> None:
    """Sessionize one day's events continuing the stored state; write its rows and the new state."""
    events = spark.read.parquet(events_dir).filter(F.col("run_day") == F.lit(day)).drop("run_day")
    prev = spark.read.parquet(state_in) if state_in else None
    rows = sessionize_users(events, initial_state=prev)
    (rows.withColumn("run_day", F.lit(day)).select(*DAILY_COLUMNS, *STATE_INPUT)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(out_dir))
    written = spark.read.parquet(out_dir).filter(F.col("run_day") == F.lit(day))
    state = session_state(written, "uid", EVENT_ORDER, "log_name", "ts", previous=prev)
    state.select("uid", *STATE_COLUMNS).write.mode("overwrite").parquet(state_out)


def daily_incremental_user_sessions(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Run the user job one local day at a time, carrying open sessions across midnight."""
    work = work_dir or new_work_dir(spark, "daily-user-sessions")
    events_dir, out_dir = f"{work}/events", f"{work}/out"
    days = stage_events_by_day(sessionizable_events(topic_messages(spark, folder)), events_dir)
    state_in = None
    for day in days:
        state_out = f"{work}/state/after={day.isoformat()}"
        run_day(spark, events_dir, day, state_in, out_dir, state_out)
        state_in = state_out
    return spark.read.parquet(out_dir).select(*DAILY_COLUMNS)


# Records landed before this instant make the first run of the refresh example.
REFRESH_CUTOFF = datetime(2026, 3, 5, 0, 0, tzinfo=timezone.utc)
UID_BUCKETS = 64


def _bucket(uid: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(uid), F.lit(UID_BUCKETS)).cast("int")


def write_user_table(rows: DataFrame, table_dir: str) -> None:
    """Write enriched user rows bucketed by uid hash (only touched buckets are replaced)."""
    (rows.withColumn("uid_bucket", _bucket(F.col("uid"))).select("uid_bucket", "uid", *ENRICHED_COLUMNS)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("uid_bucket")
         .parquet(table_dir))


def refresh_users(spark: SparkSession, all_events: DataFrame, new_events: DataFrame, table_dir: str) -> None:
    """Recompute every uid seen in ``new_events`` from ``all_events`` and replace its rows."""
    affected = new_events.select("uid").distinct().withColumn("uid_bucket", _bucket(F.col("uid"))).persist()
    buckets = [r[0] for r in affected.select("uid_bucket").distinct().collect()]
    redo = enrich(sessionize_users(all_events.join(affected.select("uid"), on="uid", how="left_semi")))
    redo = redo.withColumn("uid_bucket", _bucket(F.col("uid"))).select("uid_bucket", "uid", *ENRICHED_COLUMNS)
    kept = (spark.read.parquet(table_dir).filter(F.col("uid_bucket").isin(buckets))
            .join(affected.select("uid"), on="uid", how="left_anti").select("uid_bucket", "uid", *ENRICHED_COLUMNS))
    # The touched buckets are read from the table they replace: write them elsewhere first.
    merged = kept.unionByName(redo)
    path = f"{new_work_dir(spark, 'refreshed-users')}/rows"
    merged.write.parquet(path)
    (spark.read.schema(merged.schema).parquet(path).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("uid_bucket")
           .parquet(table_dir))
    affected.unpersist()


def late_data_key_refresh(spark: SparkSession, folder: str, cutoff: datetime = REFRESH_CUTOFF,
                          work_dir: str | None = None) -> DataFrame:
    """Build the table from records before ``cutoff``, then refresh the uids the later records touch."""
    work = work_dir or new_work_dir(spark, "late-refresh")
    table = f"{work}/table"
    decoded = sessionizable_events(topic_messages(spark, folder))
    decoded.write.parquet(f"{work}/events")  # both runs below read the events several times
    events = spark.read.schema(decoded.schema).parquet(f"{work}/events")
    early = events.filter(F.col("msg_time") < F.lit(cutoff))
    write_user_table(enrich(sessionize_users(early)), table)
    refresh_users(spark, events, events.filter(F.col("msg_time") >= F.lit(cutoff)), table)
    return spark.read.parquet(table).select(*ENRICHED_COLUMNS)
