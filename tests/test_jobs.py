"""The user and device jobs end to end against the plain-Python oracles."""

import os
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from gapwise.plans import user_jobs
from gapwise.plans.user_jobs import CUSTOM_POLICY
from tests.model import run_rule
from tests.reference_decode import decode

SEOUL = ZoneInfo("Asia/Seoul")


def _ts_text(ts):
    dt = datetime.fromtimestamp(ts / 1000, tz=timezone.utc).astimezone(SEOUL)
    off = dt.utcoffset().total_seconds()
    sign = "+" if off >= 0 else "-"
    off = abs(int(off)) // 60
    return (f"{dt.year:04d}-{dt.month:02d}-{dt.day:02d}T{dt.hour:02d}:{dt.minute:02d}:{dt.second:02d}"
            f".{ts % 1000:03d}{sign}{off // 60:02d}{off % 60:02d}")


def _user_events(spark, path, order):
    raw = spark.read.parquet(f"{path}/topic_messages.parquet").select(
        "msg_partition", "msg_offset", "msg_time", "msg_value").distinct().collect()
    events = []
    for r in raw:
        f, ts, reason = decode(r.msg_value, ("uid", "log_name", "ip", "uuid", "system_type"))
        if reason or f.get("uid") is None or f["ip"] is None or ts is None or f["log_name"] is None:
            continue
        key = (ts, r.msg_partition, r.msg_offset) if order == "ts" else (r.msg_time, r.msg_partition, r.msg_offset)
        events.append({"key": f["uid"], "ts": ts, "event": f["log_name"], "order": key,
                       "po": (r.msg_partition, r.msg_offset), "ip": f["ip"]})
    return events


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_user_session_job(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    events = _user_events(spark, path, "ts")
    expect = run_rule(events)
    got = {(r.msg_partition, r.msg_offset): r for r in user_jobs.user_session_job(spark, path).collect()}
    assert len(got) == len(events)
    for e in events:
        r = got[e["po"]]
        assert (r.session_id, r.session_start_ts, r.session_expire_at, r.seq_in_session) == expect[id(e)], e
        assert (r.log_name, r.ip, r.ts, r.session_last_ts) == (e["event"], e["ip"], e["ts"], e["ts"])
        if e["ts"] > -1_800_000_000_000:
            assert r.ts_str == _ts_text(e["ts"]), e


def test_arrival_order_and_custom_policy(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    events = _user_events(spark, path, "arrival")
    expect = run_rule(events)
    got = {(r.msg_partition, r.msg_offset): (r.session_id, r.session_start_ts, r.session_expire_at, r.seq_in_session)
           for r in user_jobs.sessionize_arrival_order(spark, path).collect()}
    assert got == {e["po"]: expect[id(e)] for e in events}

    events = _user_events(spark, path, "ts")
    p = CUSTOM_POLICY
    expect = run_rule(events, short=p.short_gap_ms, long=p.long_gap_ms, opening=p.opening_types,
                      closing=p.closing_types)
    got = {(r.msg_partition, r.msg_offset): (r.session_id, r.session_start_ts, r.session_expire_at, r.seq_in_session)
           for r in user_jobs.sessionize_custom_policy(spark, path).collect()}
    assert got == {e["po"]: expect[id(e)] for e in events}


def test_output_encodings(spark, data_dir):
    import json

    path = os.path.join(data_dir, "sf0.001")
    rows = {(r.msg_partition, r.msg_offset): r for r in user_jobs.user_session_job(spark, path).collect()}
    for r in user_jobs.encode_enriched_records(spark, path).collect():
        row = rows[(r.msg_partition, r.msg_offset)]
        assert bytes(r.record_key).decode("utf-8") == row.session_id
        value = json.loads(r.record_value)
        assert list(value) == ["log_name", "ip", "ts", "ts_str", "session_id", "session_start_ts",
                               "session_last_ts", "session_expire_at", "seq_in_session"]
        assert value == {k: getattr(row, k) for k in value}
    for r in user_jobs.render_console_lines(spark, path).collect():
        row = rows[(r.msg_partition, r.msg_offset)]
        assert r.line == (f"EnrichedEvent{{log_name='{row.log_name}', ip='{row.ip}', ts={row.ts}, "
                          f"ts_str='{row.ts_str}', session_id='{row.session_id}', "
                          f"session_start_ts={row.session_start_ts}, session_last_ts={row.session_last_ts}, "
                          f"session_expire_at={row.session_expire_at}, seq_in_session={row.seq_in_session}}}")


def test_legacy_time_text(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    got = user_jobs.user_session_legacy_ts_str(spark, path).collect()
    assert len(got) == user_jobs.user_session_job(spark, path).count()
    for r in got[:50]:
        if r.ts == 1734144000000:
            assert r.ts_str == "+56922-11-02T11:40:00.000+0900"
        assert r.ts_str.endswith(".000+0900")


def test_daily_staging_computes_events_once(spark, tmp_path):
    from gapwise.plans.incremental import stage_events_by_day

    read = spark.sparkContext.accumulator(0)

    def counted(ts):
        read.add(1)
        return ts

    day = 24 * 3_600_000
    events = spark.createDataFrame([("a", day), ("a", 2 * day), ("b", day)], "uid string, ts long").withColumn("ts", F.udf(counted, "long")("ts"))
    assert [str(d) for d in stage_events_by_day(events, f"{tmp_path}/events")] == ["1970-01-02", "1970-01-03"]
    assert read.value == 3
