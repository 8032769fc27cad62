"""The session rule on hand-made cases, through both the single-window and the chunked plan."""

import random

import pytest
from pyspark.sql import functions as F

from gapwise.functions.policy import GapPolicy
from gapwise.operators.sessionize import sessionize
from tests.model import run_rule

T0 = 1734144000000
M = 60_000

# (case, events as "TYPE@minute", expected starts, deadlines, seqs) in minutes after T0.
CASES = [
    ("inclusive deadline", "CLICK@0 CLICK@30", [0, 0], [30, 60], [1, 2]),
    ("past the deadline", "CLICK@0 CLICK@31", [0, 31], [30, 61], [1, 1]),
    ("latch extends", "CIN@0 CLICK@170 VISIT@350", [0, 0, 0], [180, 350, 530], [1, 2, 3]),
    ("check-out shortens", "CIN@0 COUT@10 CLICK@50", [0, 0, 50], [180, 40, 80], [1, 2, 1]),
    ("latch survives check-out", "CIN@0 COUT@10 CLICK@20 CLICK@150", [0, 0, 0, 0], [180, 40, 200, 330], [1, 2, 3, 4]),
    ("new session resets latch", "CIN@0 CLICK@181 CLICK@220", [0, 181, 220], [180, 211, 250], [1, 1, 1]),
    ("latch not retroactive", "CLICK@0 CLICK@40 CIN@50 CLICK@200", [0, 40, 40, 40], [30, 70, 230, 380], [1, 1, 2, 3]),
    ("names are case-sensitive", "cin@0 CLICK@40", [0, 40], [30, 70], [1, 1]),
    ("tie, check-out last", "CIN@0 COUT@0 CLICK@60", [0, 0, 60], [180, 30, 90], [1, 2, 1]),
    ("tie, check-in last", "COUT@0 CIN@0 CLICK@60", [0, 0, 0], [30, 180, 240], [1, 2, 3]),
    ("arrival order rewinds", "CLICK@100 CLICK@60 CLICK@95", [100, 100, 95], [130, 90, 125], [1, 2, 1]),
]


def _rows():
    rows = []
    for ci, (_, evs, starts, exps, seqs) in enumerate(CASES):
        for pos, tok in enumerate(evs.split()):
            name, minute = tok.split("@")
            rows.append((f"k{ci}", T0 + int(minute) * M, name, pos, ci,
                         T0 + starts[pos] * M, T0 + exps[pos] * M, seqs[pos]))
    return rows


@pytest.mark.parametrize("rows_per_chunk", [None, 1])
def test_edge_cases_in_listed_order(spark, rows_per_chunk):
    df = spark.createDataFrame(_rows(), "key string, ts long, ev string, pos long, ci int, "
                                        "x_start long, x_exp long, x_seq long")
    kw = {"split_hot_keys": False} if rows_per_chunk is None else {
        "rows_per_chunk": rows_per_chunk, "sample_fraction": 1.0, "min_rows_per_chunk": 1, "chunk_on": "pos"}
    out = sessionize(df, key="key", ts="ts", event="ev", order_by=["pos"], **kw).collect()
    assert len(out) == len(_rows())
    for r in out:
        assert (r.session_start_ts, r.session_expire_at, r.seq_in_session) == (r.x_start, r.x_exp, r.x_seq), \
            (CASES[r.ci][0], r)
        assert r.session_id == f"{r.key}_{r.session_start_ts}"


def test_null_base_is_written_null(spark):
    df = spark.createDataFrame([("a", 1, "CLICK", None), ("a", 2, "CLICK", "x")], "key string, ts long, ev string, b string")
    out = sessionize(df, key="key", ts="ts", event="ev", id_base="b", split_hot_keys=False).collect()
    assert {r.session_id for r in out} == {"null_1"}


def test_policy_requires_long_gap_at_least_short():
    with pytest.raises(ValueError):
        GapPolicy(short_gap_ms=10, long_gap_ms=5)


def _random_events(seed, n_keys=6, n=900):
    rnd = random.Random(seed)
    steps = [0, 1, 29 * M, 30 * M, 30 * M + 1, 31 * M, 179 * M, 180 * M, 180 * M + 1, 200 * M, 5 * M]
    names = ["CIN", "COUT", "CLICK", "VISIT", "cin", "PAY"]
    rows, clock = [], {}
    for i in range(n):
        key = f"k{rnd.randrange(n_keys)}" if rnd.random() > 0.5 else "hot"
        clock[key] = clock.get(key, T0) + rnd.choice(steps)
        rows.append({"key": key, "ts": clock[key], "event": rnd.choice(names), "order": (clock[key], i),
                     "base": rnd.choice([None, f"b{i % 7}"]), "i": i})
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("chunked", [False, True])
def test_matches_sequential_model(spark, seed, chunked):
    events = _random_events(seed)
    expect = run_rule(events)
    df = spark.createDataFrame([(e["key"], e["ts"], e["event"], e["i"], e["base"]) for e in events],
                               "key string, ts long, ev string, i long, base string")
    kw = {"rows_per_chunk": 40, "sample_fraction": 1.0, "min_rows_per_chunk": 1} if chunked else {"split_hot_keys": False}
    got = {r.i: (r.session_id, r.session_start_ts, r.session_expire_at, r.seq_in_session)
           for r in sessionize(df, key="key", ts="ts", event="ev", order_by=["ts", "i"], id_base="base", **kw).collect()}
    want = {e["i"]: expect[id(e)] for e in events}
    assert got == want


def test_arrival_order_matches_model(spark):
    rnd = random.Random(5)
    events = []
    for i in range(600):
        events.append({"key": "a" if i % 3 else "b", "ts": T0 + rnd.randrange(0, 600) * M,
                       "event": rnd.choice(["CIN", "COUT", "CLICK"]), "order": i, "i": i})
    expect = run_rule(events)
    df = spark.createDataFrame([(e["key"], e["ts"], e["event"], e["i"]) for e in events],
                               "key string, ts long, ev string, i long")
    for kw in ({"split_hot_keys": False}, {"rows_per_chunk": 25, "sample_fraction": 1.0, "min_rows_per_chunk": 1}):
        got = {r.i: (r.session_id, r.session_start_ts, r.session_expire_at, r.seq_in_session)
               for r in sessionize(df, key="key", ts="ts", event="ev", order_by=["i"], **kw).collect()}
        assert got == {e["i"]: expect[id(e)] for e in events}


def test_copies_are_one_record(spark):
    rows = [("a", T0, "CIN", 0, 1), ("a", T0, "CIN", 0, 1), ("a", T0 + M, "CLICK", 0, 2), ("a", T0 + M, "CLICK", 0, 2)]
    df = spark.createDataFrame(rows, "key string, ts long, ev string, p int, o long")
    out = sessionize(df, key="key", ts="ts", event="ev", order_by=["ts", "p", "o"], dedupe_on=["p", "o"],
                     split_hot_keys=False).orderBy("o").collect()
    assert [(r.o, r.seq_in_session) for r in out] == [(1, 1), (2, 2)]


def test_hot_key_plan_splits_the_key(spark):
    rows = [("hot", T0 + i * M, "CLICK", i) for i in range(400)] + [("cold", T0, "CIN", 0)]
    df = spark.createDataFrame(rows, "key string, ts long, ev string, i long")
    out = sessionize(df, key="key", ts="ts", event="ev", order_by=["ts", "i"], rows_per_chunk=50,
                     sample_fraction=1.0, min_rows_per_chunk=1)
    got = out.filter(F.col("key") == "hot").agg(F.countDistinct("session_id"), F.max("seq_in_session")).first()
    assert tuple(got) == (1, 400)


def test_hot_key_plan_computes_its_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(ts):
        read.add(1)
        return ts

    rows = [("hot", T0 + i * M, "CLICK", i) for i in range(400)] + [("cold", T0, "CIN", 0)]
    sample = spark.createDataFrame(rows, "key string, ts long, ev string, i long")
    df = sample.withColumn("ts", F.udf(counted, "long")("ts"))
    out = sessionize(df, key="key", ts="ts", event="ev", order_by=["i"], rows_per_chunk=50, sample_fraction=1.0,
                     min_rows_per_chunk=1, key_sample=sample)
    assert out.filter("session_expire_at > 0").count() == 401
    assert read.value == 401


def test_row_details_match_model(spark):
    events = _random_events(3)
    expect = run_rule(events, details=True)
    df = spark.createDataFrame([(e["key"], e["ts"], e["event"], e["i"], e["base"]) for e in events],
                               "key string, ts long, ev string, i long, base string")
    for kw in ({"split_hot_keys": False}, {"rows_per_chunk": 40, "sample_fraction": 1.0, "min_rows_per_chunk": 1}):
        out = sessionize(df, key="key", ts="ts", event="ev", order_by=["ts", "i"], id_base="base", **kw)
        got = {r.i: (r.session_id, r.session_start_ts, r.session_expire_at, r.seq_in_session, r.session_latched,
                     r.prev_expire_at, r.prev_ts, r.prev_session_id) for r in out.collect()}
        assert got == {e["i"]: expect[id(e)] for e in events}


@pytest.mark.parametrize("chunked", [False, True])
def test_state_carries_across_slices(spark, chunked):
    from gapwise.operators.sessionize import session_state
    from gapwise.session import checkpoint_root

    checkpoint_root(spark)
    events = _random_events(4)
    expect = run_rule(events)
    df = spark.createDataFrame([(e["key"], e["ts"], e["event"], e["i"], e["base"]) for e in events],
                               "key string, ts long, ev string, i long, base string")
    cuts = sorted({e["ts"] for e in events})
    cut1, cut2 = cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3]
    kw = dict(key="key", ts="ts", event="ev", order_by=["ts", "i"], id_base="base")
    kw.update({"rows_per_chunk": 30, "sample_fraction": 1.0, "min_rows_per_chunk": 1} if chunked
              else {"split_hot_keys": False})
    state, got = None, {}
    for lo, hi in ((None, cut1), (cut1, cut2), (cut2, None)):
        part = df
        if lo is not None:
            part = part.filter(F.col("ts") >= lo)
        if hi is not None:
            part = part.filter(F.col("ts") < hi)
        out = sessionize(part, initial_state=state, **kw).checkpoint()
        got.update({r.i: (r.session_id, r.session_start_ts, r.session_expire_at, r.seq_in_session)
                    for r in out.collect()})
        state = session_state(out, "key", ["ts", "i"], "ev", "ts", previous=state).checkpoint()
    assert got == {e["i"]: expect[id(e)] for e in events}
