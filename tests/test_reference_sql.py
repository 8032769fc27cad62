"""Queries compared with their reference SQL run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from gapwise.plans import orders, reports, shared_events
from gapwise.plans.reference_sql import reference_sql

QUERIES = {
    "sessionize_events_by_uid": shared_events.sessionize_events_by_uid,
    "sessionize_events_by_ip": shared_events.sessionize_events_by_ip,
    "order_sequence_check": orders.order_sequence_check,
    "order_minute_stats": orders.order_minute_stats,
    "dedupe_orders": orders.dedupe_orders,
    "producer_retry_duplicates": reports.producer_retry_duplicates,
}


def _norm(v):
    if hasattr(v, "timestamp"):
        return round(v.replace(tzinfo=None).timestamp() if v.tzinfo is None else v.timestamp(), 3)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _duck(path, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("events", "order_stream", "topic_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    cols, want = _duck(path, reference_sql(name))
    got_df = QUERIES[name](spark, path)
    assert got_df.columns == cols
    got = sorted(tuple(_norm(v) for v in r) for r in got_df.collect())
    want = sorted(tuple(_norm(v) for v in r) for r in want)
    assert got == want
