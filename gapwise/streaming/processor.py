"""The stateful processor that sessionizes a keyed stream.

One value state per key holds the open session.  Each micro-batch hands the processor a key's new rows; they are
ordered, copies of one record are dropped, and the rule continues the stored session (``gapwise.streaming.rule``).

Before a key's rows are applied, a stored session whose deadline is below the watermark is discarded, so the next row
opens a new one.  The watermark is the largest event time of earlier batches minus the delay.  ``late="keep"`` applies
rows below it like any other, ``late="drop"`` leaves them out.

Sessions of keys without new rows are discarded by event-time timers.  Spark keeps these sorted by time, so a batch
touches only the sessions whose deadline has passed, however many keys are stored.  A key keeps one timer: it is left
alone while the deadline moves later and set anew when it fires too early.

Turns.  A batch may hold several *turns*, each with a watermark of its own, in two extra columns.  They are applied one
after the other, as if each had been a batch, so a backlog can be read in large batches and still give the rows that
small ones would have given.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from gapwise.functions.policy import GapPolicy
from gapwise.streaming.rule import STATE_DDL, SessionState, apply_rule

ROW, CLOSE, REJECT = "row", "close", "reject"
TURN, TURN_WATERMARK = "turn", "turn_watermark"
BY_DEADLINE, BY_NEXT = "deadline", "next session"


class SessionProcessor(StatefulProcessor):
    """Yields a row per event and, with ``emit_closed``, a summary of each session that ends.

    ``floor_ms`` is a watermark that holds from the first batch on, where the stream continues earlier work.
    ``ttl_ms`` forgets a key that long after its last row in processing time, without a summary.
    """

    def __init__(self, key: str, ts: str, event: str, order_by: list[str], base: str | None, passthrough: list[str],
                 dedupe_on: list[str] | None, policy: GapPolicy, late: str = "keep", ttl_ms: int | None = None,
                 emit_closed: bool = False, turns: bool = False, floor_ms: int | None = None):
        self.key, self.ts, self.event, self.order_by = key, ts, event, order_by
        self.base, self.passthrough, self.dedupe_on, self.policy = base, passthrough, dedupe_on, policy
        self.late, self.ttl_ms, self.emit_closed, self.turns, self.floor_ms = late, ttl_ms, emit_closed, turns, floor_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("session", f"{STATE_DDL}, turn long, touched_ms long, timer_ms long")

    def load(self, now: int) -> tuple[SessionState | None, int | None, int | None]:
        """The open session, its last turn and the key's timer; no session if its time to live is over."""
        if not self.state.exists():
            return None, None, None
        *session, turn, touched, timer = self.state.get()
        if self.ttl_ms is not None and now - touched > self.ttl_ms:
            return None, None, timer
        return SessionState(*session), turn, timer

    def store(self, session: SessionState, turn: int | None, now: int, timer: int | None) -> None:
        due = max(session.expire_at, 1)  # Spark's watermark is 0 until there is one; a timer of 0 or less would fire then
        if timer is None or due < timer:
            timer = due
            self.handle.registerTimer(timer)
        self.state.update((*session.as_tuple(), turn, now, timer))

    def watermark(self, timer_values) -> int | None:
        known = [w for w in (timer_values.getCurrentWatermarkInMs(), self.floor_ms) if w is not None and w != 0]
        return max(known, default=None)

    def output(self, kind: str, values: dict) -> Row:
        fields = (*self.passthrough, "session_id", "session_start_ts", "session_expire_at", "seq_in_session",
                  "session_latched", "row_kind", "last_event_ts", "events", "closed_by", TURN, TURN_WATERMARK)
        return Row(**{f: values.get(f) for f in fields} | {"row_kind": kind})

    def closed(self, key, s: SessionState, by: str, turn: int | None) -> Iterator[Row]:
        """One summary; ``turn`` is the last one that took part in the session, or the one that opened the next."""
        if self.emit_closed:
            yield self.output(CLOSE, {self.key: key[0], "session_id": s.session_id, "session_start_ts": s.start_ts,
                                      "session_expire_at": s.expire_at, "seq_in_session": s.seq, "session_latched": s.latched,
                                      "last_event_ts": s.max_ts, "events": s.events, "closed_by": by, TURN: turn})

    def handleInitialState(self, key, initialState, timerValues) -> None:
        s = initialState
        self.store(SessionState(s.session_id, s.session_start_ts, s.seq_in_session, s.session_expire_at, s.session_latched,
                                s.last_ts, s.last_event, s.seq_in_session, s.last_ts), None, timerValues.getCurrentProcessingTimeInMs(), None)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        now, batch_watermark = timerValues.getCurrentProcessingTimeInMs(), self.watermark(timerValues)
        order = [TURN, *self.order_by] if self.turns else self.order_by
        rows = sorted(rows, key=lambda r: tuple(r[c] for c in order))
        session, last_turn, timer = self.load(now)
        before = session
        for turn, group in groupby(rows, key=lambda r: r[TURN] if self.turns else None):
            part = list(group)
            watermark = part[0][TURN_WATERMARK] if self.turns else batch_watermark
            if watermark is not None:
                if session is not None and session.expire_at < watermark:
                    yield from self.closed(key, session, BY_DEADLINE, last_turn)
                    session = None
                if self.late == "drop":
                    part = [r for r in part if r[self.ts] >= watermark]
            if self.dedupe_on:
                part = list({tuple(r[c] for c in self.dedupe_on): r for r in reversed(part)}.values())[::-1]
            if not part:
                continue
            ts = np.array([r[self.ts] for r in part], np.int64)
            events = np.array([r[self.event] for r in part], object)
            bases = np.array([r[self.base] if self.base else key[0] for r in part], object)
            *columns, session, ended = apply_rule(ts, events, bases, session, self.policy)
            last_turn = turn
            for s in ended:
                yield from self.closed(key, s, BY_NEXT, turn)
            for r, sid, start, expire, seq, latched in zip(part, *(c.tolist() for c in columns)):
                yield self.output(ROW, {c: r[c] for c in self.passthrough} | {
                    "session_id": sid, "session_start_ts": start, "session_expire_at": expire, "seq_in_session": seq,
                    "session_latched": latched, TURN: turn, TURN_WATERMARK: watermark})
        if session is not None:
            self.store(session, last_turn, now, timer)
        elif before is not None:
            self.state.clear()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentProcessingTimeInMs()
        session, turn, timer = self.load(now)
        if session is None:
            self.state.clear()
        elif session.expire_at < self.watermark(timerValues):
            yield from self.closed(key, session, BY_DEADLINE, turn)
            self.state.clear()
        elif expiredTimerInfo.getExpiryTimeInMs() == timer:
            self.store(session, turn, self.state.get()[-2], None)

    def close(self) -> None:
        pass
