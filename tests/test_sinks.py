"""What the jobs write: published records and rejects, and the shapes that a message broker takes and gives."""

import json

from pyspark.sql import functions as F

from gapwise.plans.user_jobs import run_user_session_job, sessionizable_events
from gapwise.session import new_work_dir
from gapwise.sources.kafka import as_kafka_records, as_topic_rows
from gapwise.sources.tables import topic_messages
from gapwise.streaming.published import read_published


def test_job_accounts_for_every_record_once(spark, small):
    out = f"{new_work_dir(spark, 'test-sinks')}/out"
    for _ in range(2):  # the second run adds nothing
        run_user_session_job(spark, small, out)
    written = read_published(spark, out).collect()
    kinds = {k: {(r.msg_partition, r.msg_offset) for r in written if r.row_kind == k} for k in ("row", "reject")}
    assert len(written) == len(kinds["row"]) + len(kinds["reject"]) and not kinds["row"] & kinds["reject"]
    topic = topic_messages(spark, small)
    assert kinds["row"] == {(r.msg_partition, r.msg_offset) for r in sessionizable_events(topic).collect()}
    dropped = topic.select("msg_partition", "msg_offset").distinct().count() - len(written)
    assert 0 <= dropped < len(written) / 10
    for r in written:
        if r.row_kind == "row":
            value = json.loads(r.record_value)
            assert bytes(r.record_key).decode() == r.session_id == value["session_id"] and value["ts"] == r.ts
        else:
            assert r.reason and r.record_value is None


def test_topic_rows_and_records_have_the_broker_shape(spark):
    """The two messages are made up; the second has neither key nor value."""
    raw = spark.createDataFrame([(3, 7, "log-before", bytearray(b"u1"), bytearray('{"uid":"é"}'.encode()), 0), (3, 8, "log-before", None, None, 0)],
                                "partition int, offset long, topic string, key binary, value binary, timestampType int").withColumn("timestamp", F.timestamp_millis(F.lit(5)))
    rows = as_topic_rows(raw)
    assert rows.columns == ["msg_partition", "msg_offset", "msg_time", "msg_key", "msg_value"]
    assert [(r.msg_partition, r.msg_offset, r.msg_value) for r in rows.collect()] == [(3, 7, '{"uid":"é"}'), (3, 8, None)]
    records = as_kafka_records(rows.withColumnsRenamed({"msg_key": "record_key", "msg_value": "record_value"}))
    assert dict(records.dtypes) == {"key": "binary", "value": "binary"}
    assert [(r.key and bytes(r.key), r.value and bytes(r.value)) for r in records.collect()] == [(b"u1", '{"uid":"é"}'.encode()), (None, None)]
