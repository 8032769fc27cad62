"""Message decoding against a plain-Python oracle, on hand-made and landed messages."""

import os

import pytest
from pyspark.sql import functions as F

from gapwise.functions.json_decode import decode_device_lines, decode_user_messages
from gapwise.plans import user_jobs
from tests.reference_decode import decode

USER_FIELDS = ("uid", "log_name", "ip", "uuid", "system_type")

# Made-up messages covering each decoding rule; some are deliberately broken.
MESSAGES = [
    '{"uid":"u1","log_name":"CIN","ip":"1.1.1.1","ts":1734144000000}',
    '{"uid":4400001234,"log_name":"CLICK","ip":"","ts":"1734144000000"}',
    '{"uid":"u2","ts":1734144000000.999,"log_name":"COUT","ip":"x"}',
    '{"uid":"u3","ts":"abc"}',
    '{"uid":{"id":"u4"},"ts":1}',
    '{"uid":"u5","log_name":["x"],"ts":1}',
    "{'uid':'u6','ts':1}",
    '{"uid":"u7","ts":1} trailing',
    '[{"uid":"u8"}]',
    "null",
    "",
    '{"uid":"u9","ts":99999999999999999999}',
    '{"uid":"u10","ts":-62135596800001}',
    '{"uid":"u11","ts":-62135596800000}',
    '{"ts":5,"ip":"a"}',
    '{"uid":null,"ts":5}',
    '{"uid":"u12","ts":null,"log_name":null}',
    '{"uid":"u13","ts":true}',
    '{"uid":"u14","ts":NaN}',
    '{"uid":"u15","ts":"12.5"}',
    ' {"uid":"u16","ts":7}\r',
    '{"uid":"u17","ts":1,"extra":{"deep":[1,2]}}',
    '{"uid":"u18","ts":-0.5}',
    '{"uid":"\\u00e9\\n","ts":3}',
    '{"log_name":"CLICK","ip":"10.0.118.94","ts":1772486272958,"uid":"u1023","out_time":"',
    '{"uid":1.50,"log_name":1e3,"ip":-0.0,"uuid":12345678901234567890123456789012345678901234,"ts":1e3}',
    '{"uid":"a 1, 2]","log_name":"\\\\","ip":"\\"3,","uuid" : 4 ,"ts":[5]}',
    '{"uid":"a 1, 2]","log_name":"\\\\","ip":"\\"3,","uuid" : 4 ,"ts":5.5e1}',
    '{"uid":01,"ts":1,"ip":"x 5}"}',
    '{"uid":1.,"ts":1}',
    '{"uid":-,"ts":1}',
    '{"uid":+1,"ts":1}',
    '{1:2,"uid":"u","ts":1}',
    '{"uid":"u" 1,"ts":1}',
    '{"uid":"u","ts":1,"ua":"' + "m\\n7, " * 20_000 + '","ip":8}',
    '{"uid":"u","ts":1,"many":[' + '"a",1,' * 20_000 + '2]}',
    None,
]


def test_hand_made_messages(spark):
    rows = [(i, 0, m) for i, m in enumerate(MESSAGES)]
    df = spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_value string")
    got = {r.msg_offset: r for r in decode_user_messages(df.withColumn("msg_time", F.current_timestamp())).collect()}
    for i, m in enumerate(MESSAGES):
        fields, ts, reason = decode(m, USER_FIELDS)
        r = got[i]
        if reason is None and fields is not None and fields.get("uid") is None:
            reason = "missing_key"
        assert r.reason == reason, (m, r)
        if reason is None:
            assert r.ts == ts, (m, r)
            for f in USER_FIELDS:
                assert getattr(r, f) == fields[f], (m, f, r)


def _user_oracle(rows):
    out = {}
    for p, o, v in rows:
        fields, ts, reason = decode(v, USER_FIELDS)
        if reason is None and fields.get("uid") is None:
            reason = "missing_key"
        out[(p, o)] = (reason, None if reason else (fields["uid"], fields["log_name"], fields["ip"], ts,
                                                    fields["uuid"], fields["system_type"]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_topic_decoding(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    raw = spark.read.parquet(f"{path}/topic_messages.parquet").select("msg_partition", "msg_offset", "msg_value")
    want = _user_oracle(raw.distinct().collect())
    events = user_jobs.decode_user_events(spark, path).collect()
    rejects = user_jobs.quarantine_user_messages(spark, path).collect()
    got = {(r.msg_partition, r.msg_offset): (None, (r.uid, r.log_name, r.ip, r.ts, r.uuid, r.system_type))
           for r in events}
    for r in rejects:
        assert (r.msg_partition, r.msg_offset) not in got
        got[(r.msg_partition, r.msg_offset)] = (r.reason, None)
    assert len(events) + len(rejects) == len(got)
    assert got == want


def test_what_follows_the_object_is_malformed(spark):
    """The messages are broken on purpose."""
    from pyspark.sql import functions as F

    from gapwise.functions.json_decode import parse_object

    texts = ['{"a":1}]x', '{"a":1}}x', '{"a":1}],[{"b":2}', '{"a":1} {"b":1}', '{"a":1},"n":{"b":1}', ' {"a":1} ']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in rows.filter(parse_object(F.col("t")).isNotNull()).collect()] == [5]


def test_each_message_is_parsed_once(spark):
    """A second parse is planned only for texts in which a bracket closes."""
    rows = spark.createDataFrame([(0, 0, "{}")], "msg_offset long, msg_partition int, msg_value string")
    plan = decode_user_messages(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2 and plan.count("regexp_replace") == 1


def test_time_is_read_once_and_only_containers_are_malformed(spark):
    """The messages are made up for the test: texts that look like objects, and real objects."""
    values = ['{"uid":"{x","ts":1}', '{"uid":"[1]","ts":1}', '{"uid":{"a":1},"ts":1}', '{"uid":[1],"ts":1}', '{"uid":"a","ts":[1]}', '{"uid":"a","ts":true}']
    topic = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], "msg_partition int, msg_offset long, msg_time timestamp, msg_value string")
    decoded = decode_user_messages(topic)
    assert [r.reason for r in decoded.orderBy("msg_offset").collect()] == [None, None, *["malformed"] * 4]
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("$.ts") == 1
