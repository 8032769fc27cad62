"""Reports for tuning the timeout policy: what event types do to deadlines, and what users do next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwise.functions.policy import DEFAULT_POLICY, GapPolicy
from gapwise.plans.user_jobs import CUSTOM_POLICY, user_sessions


def deadline_changes(sessions: DataFrame) -> DataFrame:
    """Per event type, how many events opened a session, or moved its deadline earlier, nowhere or later."""
    opens, before, now = F.col("seq_in_session") == 1, F.col("prev_expire_at"), F.col("session_expire_at")
    return sessions.groupBy("log_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(opens).alias("opened"), F.count_if(~opens & (now < before)).alias("shortened"),
        F.count_if(~opens & (now == before)).alias("kept"), F.count_if(~opens & (now > before)).alias("extended"))


def session_gap_policy_audit(spark: SparkSession, folder: str, custom: GapPolicy = CUSTOM_POLICY) -> DataFrame:
    """``deadline_changes`` under the current policy and under one that is to be rolled out."""
    current, new = (deadline_changes(user_sessions(spark, folder, policy=p)) for p in (DEFAULT_POLICY, custom))
    rows = current.withColumn("policy", F.lit("current")).unionByName(new.withColumn("policy", F.lit("custom")))
    return rows.select("policy", "log_name", "events", "opened", "shortened", "kept", "extended")


def session_event_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which event type follows which within sessions: how often, in what share of cases, and after how long on average."""
    in_session = Window.partitionBy("uid", "session_id").orderBy("seq_in_session")
    pairs = (user_sessions(spark, folder).select("log_name", "ts", F.lead(F.struct("log_name", "ts")).over(in_session).alias("next"))
             .groupBy("log_name", F.col("next.log_name").alias("next_log_name"))
             .agg(F.count(F.lit(1)).alias("transitions"), F.avg(F.col("next.ts") - F.col("ts")).alias("mean_gap_ms")))
    # One row for each pair of types is left; those without a next type are the ends of sessions.
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("log_name"))
    return (pairs.withColumn("share", share).filter(F.col("next_log_name").isNotNull())
            .select("log_name", "next_log_name", "transitions", "share", "mean_gap_ms"))
