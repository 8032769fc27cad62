"""Signed-out events against a plain version that decodes every message and walks each user's events."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gapwise.operators import lookup
from gapwise.plans.signed_out import stitch_signed_out_events
from gapwise.sources.tables import delivered_records, topic_deliveries
from tests.model import run_rule
from tests.reference_decode import decode

FIELDS = ("uid", "log_name", "ip", "uuid", "system_type")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_version(spark, data_dir, folder):
    path, first = f"{data_dir}/{folder}", {}
    for r in delivered_records(topic_deliveries(spark, path)).orderBy("delivered_at", "delivery_id").collect():
        first.setdefault((r.msg_partition, r.msg_offset), r.msg_value)
    events, users = [], defaultdict(set)
    for record, text in first.items():
        fields, ts, reason = decode(text, FIELDS)
        if reason is None:
            events.append((record, fields, ts))
            if fields["uid"] is not None and fields["uuid"] is not None:
                users[fields["uuid"]].add(fields["uid"])
    rows = []
    for record, f, ts in events:
        owner = f["uid"] if f["uid"] is not None else next(iter(users[f["uuid"]])) if len(users.get(f["uuid"], ())) == 1 else None
        if owner is not None and None not in (ts, f["ip"], f["log_name"]):
            rows.append({"key": owner, "ts": ts, "event": f["log_name"], "order": (ts, *record), "po": record, "stitched": f["uid"] is None})
    want = run_rule(rows)
    got = {(r.msg_partition, r.msg_offset): (r.uid, r.stitched, r.session_id, r.session_start_ts, r.session_expire_at, r.seq_in_session)
           for r in stitch_signed_out_events(spark, path).collect()}
    assert got == {e["po"]: (e["key"], e["stitched"], *want[id(e)]) for e in rows}
    assert any(e["stitched"] for e in rows)


def test_lookup_gives_each_row_once_whatever_its_key(spark, monkeypatch):
    monkeypatch.setattr(lookup, "HEAVY_SHARE", 0.3)
    rows = spark.range(100).select("id", F.when(F.col("id") < 60, "hot").otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("k"))
    values = rows.groupBy("k").agg(F.count("*").alias("n")).filter("k != 'k3'").withColumn("v", F.upper("k"))
    got = lookup.lookup_split(rows, values, "k", "n")
    assert sorted((r.id, r.k, r.v) for r in got.collect()) == [(r.id, r.k, r.k.upper()) for r in rows.orderBy("id").collect() if r.k != "k3"]
