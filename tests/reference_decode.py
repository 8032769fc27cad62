"""A plain-Python statement of the message decoding rules, used as the tests' oracle."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

TS_MIN, TS_MAX = -62135596800000, 253402300799999
_NUMERIC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


class _Num(str):
    """A JSON number kept as its text."""


def _reject_constant(name):
    raise ValueError(name)


def _loads(text):
    return json.loads(text, parse_int=_Num, parse_float=_Num, parse_constant=_reject_constant)


def _text(v):
    if v is None:
        return None, False
    if isinstance(v, bool):
        return ("true" if v else "false"), False
    if isinstance(v, _Num):
        return str(v), False
    if isinstance(v, str):
        return v, False
    return None, True  # object or array


def decode(text, fields):
    """Return (fields dict, ts, reason) with reason in None, malformed, missing_key, ts_out_of_range."""
    if text is None:
        return None, None, "malformed"
    try:
        obj = _loads(text)
    except (ValueError, RecursionError):
        return None, None, "malformed"
    if not isinstance(obj, dict):
        return None, None, "malformed"
    out, bad = {}, False
    for f in fields:
        out[f], b = _text(obj.get(f))
        bad = bad or b
    ts_raw, ts, out_of_range = obj.get("ts"), None, False
    if ts_raw is not None:
        if isinstance(ts_raw, _Num):
            d = Decimal(ts_raw)
        elif isinstance(ts_raw, str) and not isinstance(ts_raw, _Num) and _NUMERIC.match(ts_raw):
            try:
                d = Decimal(ts_raw)
            except InvalidOperation:
                d = None
                bad = True
        else:
            d = None
            bad = True
        if d is not None:
            t = int(d)  # toward zero
            if TS_MIN <= t <= TS_MAX:
                ts = t
            else:
                out_of_range = True
    if bad:
        return out, None, "malformed"
    return out, ts, "ts_out_of_range" if out_of_range else None
