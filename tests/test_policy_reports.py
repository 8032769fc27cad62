"""Policy reports against counts over the plain sequential rule."""

from collections import Counter, defaultdict

import pytest

from gapwise.plans import policy_reports, reports
from gapwise.plans.user_jobs import sessionizable_events
from gapwise.sources.tables import topic_messages
from tests.model import run_rule

CUSTOM = {"short": 600_000, "long": 3_600_000, "opening": ("VISIT",), "closing": ("PAY",)}


@pytest.fixture(scope="module")
def events(spark, data_dir):
    rows = sessionizable_events(topic_messages(spark, f"{data_dir}/odd")).dropDuplicates(["msg_partition", "msg_offset"]).collect()
    return [{"key": r.uid, "ts": r.ts, "event": r.log_name, "order": (r.ts, r.msg_partition, r.msg_offset)} for r in rows]


def test_deadline_changes_under_both_policies(spark, data_dir, events):
    want = Counter()
    for policy, settings in (("current", {}), ("custom", CUSTOM)):
        rule = run_rule(events, details=True, **settings)
        for e in events:
            _, _, expire, seq, _, before, *_ = rule[id(e)]
            want[policy, e["event"], "opened" if seq == 1 else "shortened" if expire < before else "kept" if expire == before else "extended"] += 1
    rows = policy_reports.session_gap_policy_audit(spark, f"{data_dir}/odd").collect()
    assert {(r.policy, r.log_name, k): r[k] for r in rows for k in ("opened", "shortened", "kept", "extended") if r[k]} == want
    assert all(r.events == r.opened + r.shortened + r.kept + r.extended for r in rows)
    assert sum(r.shortened for r in rows if r.policy == "current") == reports.deadline_rewinds(spark, f"{data_dir}/odd").count()


def test_transitions(spark, data_dir, events):
    rule, sessions = run_rule(events), defaultdict(list)
    for e in sorted(events, key=lambda e: e["order"]):
        sessions[e["key"], rule[id(e)][0]].append(e)
    gaps, totals = defaultdict(list), Counter(e["event"] for e in events)
    for rows in sessions.values():
        for a, b in zip(rows, rows[1:]):
            gaps[a["event"], b["event"]].append(b["ts"] - a["ts"])
    got = {(r.log_name, r.next_log_name): (r.transitions, r.share, r.mean_gap_ms) for r in policy_reports.session_event_transitions(spark, f"{data_dir}/odd").collect()}
    assert got.keys() == gaps.keys()
    for pair, g in gaps.items():
        assert got[pair] == (len(g), pytest.approx(len(g) / totals[pair[0]]), pytest.approx(sum(g) / len(g)))
