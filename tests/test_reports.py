"""Reports checked by their laws and by brute force over the job rows they summarize."""

import math
import os
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gapwise.plans import reports, user_jobs


@pytest.fixture(scope="module")
def path(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def rows(spark, path):
    return user_jobs.user_sessions(spark, path).select(
        "uid", "msg_partition", "msg_offset", "log_name", "ts", "session_id", "session_start_ts",
        "session_expire_at", "seq_in_session").collect()


def _sessions(rows):
    s = defaultdict(list)
    for r in rows:
        s[(r.uid, r.session_id)].append(r)
    for v in s.values():
        v.sort(key=lambda r: r.seq_in_session)
    return s


def test_session_summary_laws(spark, path, rows):
    summ = {(r.uid, r.session_id): r for r in reports.session_summary_user(spark, path).collect()}
    sessions = _sessions(rows)
    assert set(summ) == set(sessions)
    assert sum(r.events for r in summ.values()) == len(rows)
    for k, rs in sessions.items():
        r = summ[k]
        assert r.events == len(rs) == rs[-1].seq_in_session
        assert r.last_event_ts == max(x.ts for x in rs)
        assert r.duration_ms == r.last_event_ts - r.session_start_ts >= 0
        assert r.final_expire_at == rs[-1].session_expire_at
        assert r.cin_events == sum(x.log_name == "CIN" for x in rs)
        assert r.first_log_name == rs[0].log_name


def test_validation_report_laws(spark, path, rows):
    v = reports.validation_report_hourly(spark, path).collect()
    for r in v:
        assert r.records == r.accepted + r.malformed + r.missing_key + r.ts_out_of_range
        assert r.repeats == r.table_rows - r.records
    assert sum(r.sessionized for r in v) == len(rows)
    assert sum(r.table_rows for r in v) == spark.read.parquet(f"{path}/topic_messages.parquet").count()


def test_histogram_law(spark, path, rows):
    h = reports.session_length_histogram(spark, path).collect()
    assert sum(r.events * r.sessions for r in h) == len(rows)


def test_checkin_dwell_and_rewinds(spark, path, rows):
    want = {}
    for k, rs in _sessions(rows).items():
        cin = next((x for x in rs if x.log_name == "CIN"), None)
        if cin is None:
            continue
        cout = next((x for x in rs if x.log_name == "COUT" and x.seq_in_session > cin.seq_in_session), None)
        if cout is not None:
            want[k] = (cin.ts, cout.ts, cout.ts - cin.ts)
    got = {(r.uid, r.session_id): (r.cin_ts, r.cout_ts, r.dwell_ms) for r in reports.checkin_dwell(spark, path).collect()}
    assert got == want

    want = {}
    for k, rs in _sessions(rows).items():
        for a, b in zip(rs, rs[1:]):
            if b.session_expire_at < a.session_expire_at:
                want[(b.msg_partition, b.msg_offset)] = (b.seq_in_session, b.log_name, a.session_expire_at - b.session_expire_at)
    got = {(r.msg_partition, r.msg_offset): (r.seq_in_session, r.log_name, r.rewind_ms)
           for r in reports.deadline_rewinds(spark, path).collect()}
    assert got == want


def test_return_gaps(spark, path):
    summ = reports.session_summary_user(spark, path).collect()
    by_uid = defaultdict(list)
    for r in summ:
        by_uid[r.uid].append(r)
    want = {}
    for uid, ss in by_uid.items():
        ss.sort(key=lambda r: r.session_start_ts)
        for a, b in zip(ss, ss[1:]):
            want[(uid, b.session_id)] = (a.session_id, b.session_start_ts - a.last_event_ts)
    got = {(r.uid, r.session_id): (r.prev_session_id, r.gap_ms) for r in reports.return_gaps(spark, path).collect()}
    assert got == want
    assert all(g > 0 for _, g in got.values())


def test_active_sessions_per_hour(spark, path):
    summ = reports.session_summary_user(spark, path).collect()
    h0 = int(reports.DATA_WEEK_START_UTC.timestamp() * 1000)
    got = {r.hour_start.replace(tzinfo=timezone.utc) if r.hour_start.tzinfo is None else r.hour_start:
           (r.active_sessions, r.active_users) for r in reports.active_sessions_per_hour(spark, path).collect()}
    assert len(got) == 168
    for i in range(0, 168, 7):
        h = h0 + i * 3_600_000
        act = [r for r in summ if r.session_start_ts < h + 3_600_000 and r.last_event_ts >= h]
        key = datetime.fromtimestamp(h / 1000, tz=timezone.utc)
        hour = next(v for k, v in got.items() if k.timestamp() == key.timestamp())
        assert hour == (len(act), len({r.uid for r in act}))


def test_approximate_reports_within_bounds(spark, path, rows):
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in rows:
        h = r.ts - r.ts % 3_600_000
        exact[h].add(r.uid)
        counts[h] += 1
    for r in reports.approx_distinct_users_hourly(spark, path).collect():
        h = int(r.hour_start.replace(tzinfo=timezone.utc).timestamp() * 1000) if r.hour_start.tzinfo is None \
            else int(r.hour_start.timestamp() * 1000)
        assert r.rows == counts[h]
        assert abs(r.users_est - len(exact[h])) <= 0.05 * len(exact[h])
    durations = sorted(r.duration_ms for r in reports.session_summary_user(spark, path).collect())
    n = len(durations)
    q = reports.approx_session_duration_quantiles(spark, path).first()
    assert q.sessions == n
    for value, p in ((q.p50_ms, 0.5), (q.p90_ms, 0.9), (q.p99_ms, 0.99)):
        target = math.ceil(p * n)
        lo = durations.index(value) + 1
        hi = n - durations[::-1].index(value)
        assert lo - n / 100 <= target <= hi + n / 100


def test_hot_keys_share(spark, path, rows):
    got = {(r.job, r.key_value): (r.rows, r.share) for r in reports.hot_keys_report(spark, path).collect()}
    per = defaultdict(int)
    for r in rows:
        per[r.uid] += 1
    want = {("user", k): (v, v / len(rows)) for k, v in per.items() if v / len(rows) >= 0.01}
    user = {k: v for k, v in got.items() if k[0] == "user"}
    assert set(user) == set(want)
    for k, (n, share) in user.items():
        assert n == want[k][0] and math.isclose(share, want[k][1])


def test_vocabulary_and_uid_lookalikes(spark, path):
    import unicodedata

    from tests.reference_decode import decode

    raw = spark.read.parquet(f"{path}/topic_messages.parquet").select(
        "msg_partition", "msg_offset", "msg_value").distinct().collect()
    names, uids = defaultdict(int), defaultdict(int)
    for r in raw:
        f, _, reason = decode(r.msg_value, ("uid", "log_name", "ip", "uuid", "system_type"))
        if reason or f.get("uid") is None:
            continue
        uids[f["uid"]] += 1
        if f["log_name"] is not None:
            names[f["log_name"]] += 1
    known = {"CIN", "COUT", "CLICK", "VISIT"}

    def fold(s):
        s = unicodedata.normalize("NFKC", s)
        s = "".join(c for c in s if unicodedata.category(c) not in ("Zs", "Zl", "Zp", "Cf")
                    and not (ord(c) < 0x20 or ord(c) == 0x7F) and not c.isspace())
        return s.upper()

    want = {n: (c, n in known, None if n in known or fold(n) not in known else fold(n)) for n, c in names.items()}
    got = {r.log_name: (r.records, r.known, r.lookalike) for r in reports.log_name_vocabulary(spark, path).collect()}
    assert got == want

    groups = defaultdict(list)
    for u in uids:
        groups[u.strip().lower()].append(u)
    want = {u: (n, uids[u], len(g)) for n, g in groups.items() if len(g) > 1 for u in g}
    got = {r.uid: (r.norm_uid, r.records, r.variants) for r in reports.uid_lookalikes(spark, path).collect()}
    assert got == want


def test_daily_and_hourly_counts(spark, path, rows):
    from zoneinfo import ZoneInfo

    seoul = ZoneInfo("Asia/Seoul")

    def local(ts):
        return datetime.fromtimestamp(ts / 1000, tz=timezone.utc).astimezone(seoul)

    days = defaultdict(lambda: [set(), 0, 0])
    types = defaultdict(lambda: [0, set()])
    for r in rows:
        d = local(r.ts).date()
        days[d][0].add(r.uid)
        days[d][1] += 1
        days[d][2] += r.seq_in_session == 1
        types[(d, r.log_name)][0] += 1
        types[(d, r.log_name)][1].add(r.uid)
    got = {r.day: (r.active_users, r.events, r.sessions_started) for r in reports.daily_active_users(spark, path).collect()}
    assert got == {d: (len(v[0]), v[1], v[2]) for d, v in days.items()}
    got = {(r.day, r.log_name): (r.events, r.users) for r in reports.event_type_counts_daily(spark, path).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in types.items()}

    summ = reports.session_summary_user(spark, path).collect()
    hours = defaultdict(lambda: [0, set(), 0])
    per_day = defaultdict(lambda: [0, 0, 0, 0])
    for s in summ:
        t = local(s.session_start_ts)
        h = hours[t.strftime("%Y-%m-%d %H")]
        h[0] += 1
        h[1].add(s.uid)
        h[2] += s.cin_events > 0
        p = per_day[(s.uid, t.date())]
        p[0] += 1
        p[1] += s.events
        p[2] += s.duration_ms
        p[3] = max(p[3], s.duration_ms)
    got = {r.start_hour: (r.sessions, r.users, r.cin_sessions) for r in reports.hourly_session_starts(spark, path).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in hours.items()}
    got = {(r.uid, r.start_day): (r.sessions, r.events, r.total_duration_ms, r.longest_duration_ms)
           for r in reports.sessions_per_user_daily(spark, path).collect()}
    assert got == {k: tuple(v) for k, v in per_day.items()}


def test_top_lists(spark, path):
    summ = reports.session_summary_user(spark, path).collect()
    per = defaultdict(lambda: [0, 0])
    for s in summ:
        per[s.uid][0] += 1
        per[s.uid][1] += s.events
    ranked = sorted(per.items(), key=lambda kv: (-kv[1][0], -kv[1][1], kv[0]))[:100]
    got = [(r.place, r.uid, r.sessions, r.events) for r in reports.top_users_by_sessions(spark, path).orderBy("place").collect()]
    assert got == [(i + 1, u, v[0], v[1]) for i, (u, v) in enumerate(ranked)]
    ranked = sorted(summ, key=lambda s: (-s.events, -s.duration_ms, s.uid, s.session_id))[:100]
    got = [(r.place, r.uid, r.session_id, r.events, r.duration_ms)
           for r in reports.longest_sessions(spark, path).orderBy("place").collect()]
    assert got == [(i + 1, s.uid, s.session_id, s.events, s.duration_ms) for i, s in enumerate(ranked)]
