"""A plain sequential statement of the session rule, used as the tests' oracle.

It walks each key's events one at a time exactly as the rule is worded,
sharing no code with the window-function implementation.
"""

from __future__ import annotations

from collections import defaultdict

SHORT = 30 * 60_000
LONG = 180 * 60_000


def run_rule(events, short=SHORT, long=LONG, opening=("CIN",), closing=("COUT",), details=False):
    """events: iterable of dicts with key, ts, event, order (sortable), base (optional).

    Returns {id(event dict): (session_id, start, expire, seq)} for each event;
    with ``details=True`` the tuple also holds the latch and the previous
    row's deadline, time and session id.
    """
    by_key = defaultdict(list)
    for e in events:
        by_key[e["key"]].append(e)
    out = {}
    for key, rows in by_key.items():
        rows.sort(key=lambda e: e["order"])
        state = None
        prev = (None, None, None)
        for e in rows:
            ts = e["ts"]
            if state is None or ts > state["expire"]:
                base = e.get("base", key)
                state = {"id": f"{'null' if base is None else base}_{ts}", "start": ts, "seq": 1, "latch": False}
            else:
                state["seq"] += 1
            name = e["event"]
            if name in opening:
                gap = long
                state["latch"] = True
            elif name in closing:
                gap = short
            else:
                gap = long if state["latch"] else short
            state["expire"] = ts + gap
            row = (state["id"], state["start"], state["expire"], state["seq"])
            out[id(e)] = row + (state["latch"],) + prev if details else row
            prev = (state["expire"], ts, state["id"])
    return out


def simulate_stream(batches, late="keep", delay=5000, short=SHORT, long=LONG, opening=("CIN",), closing=("COUT",)):
    """The streaming rule over micro-batches, step by step.

    ``batches``: list of lists of event dicts (key, ts, event, order, base optional).  The watermark of a batch is the
    largest ts of earlier batches' sessionized events minus ``delay``; before a batch, stored sessions whose deadline
    is below it are discarded; with ``late='drop'`` events below it are dropped.  After the last batch, sessions are
    discarded once more by the final watermark.

    Returns ({id(event): (session_id, start, expire, seq)}, closed sessions, batch figures).  A closed session is
    (key, id, start, last event, events, deadline, batch, why); a batch's figures are (watermark, events, late, discarded).
    """
    state, out, closed, figures, top = {}, {}, [], [], None

    def close(key, i, why):
        s = state.pop(key)
        closed.append((key, s["id"], s["start"], s["max"], s["seq"], s["expire"], i, why))

    def discard(wm, i):
        old = [k for k in state if wm is not None and state[k]["expire"] < wm]
        for key in old:
            close(key, i, "deadline")
        return len(old)

    for i, batch in enumerate(batches):
        wm = None if top is None else top - delay
        gone = discard(wm, i)
        figures.append((wm, len(batch), sum(wm is not None and e["ts"] < wm for e in batch), gone))
        for e in sorted(batch, key=lambda e: e["order"]):
            key, ts = e["key"], e["ts"]
            if late == "drop" and wm is not None and ts < wm:
                continue
            if key in state and ts > state[key]["expire"]:
                close(key, i, "next session")
            s = state.setdefault(key, {"id": f"{e.get('base', key)}_{ts}".replace("None_", "null_"), "start": ts, "seq": 0, "latch": False, "max": ts})
            s["seq"] += 1
            s["max"] = max(s["max"], ts)
            if e["event"] in opening:
                gap, s["latch"] = long, True
            elif e["event"] in closing:
                gap = short
            else:
                gap = long if s["latch"] else short
            s["expire"] = ts + gap
            out[id(e)] = (s["id"], s["start"], s["expire"], s["seq"])
            top = ts if top is None else max(top, ts)
    if top is not None:
        discard(top - delay, len(batches))
    return out, closed, figures
