"""Output encodings of enriched events: keyed JSON records and console lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field order of the enriched event's JSON value and console line.
ENRICHED_FIELDS = ("log_name", "ip", "ts", "ts_str", "session_id", "session_start_ts",
                   "session_last_ts", "session_expire_at", "seq_in_session")


def record_key(session_id: Column) -> Column:
    """The output record key: the session id as UTF-8 bytes."""
    return F.encode(session_id, "UTF-8")


def record_value(fields: tuple[str, ...] = ENRICHED_FIELDS) -> Column:
    """One JSON object with the named columns in order; nulls are written as null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def console_line() -> Column:
    """The enriched event's one-line console form."""
    return F.concat(
        F.lit("EnrichedEvent{log_name='"), _text("log_name"),
        F.lit("', ip='"), _text("ip"),
        F.lit("', ts="), _text("ts"),
        F.lit(", ts_str='"), _text("ts_str"),
        F.lit("', session_id='"), _text("session_id"),
        F.lit("', session_start_ts="), _text("session_start_ts"),
        F.lit(", session_last_ts="), _text("session_last_ts"),
        F.lit(", session_expire_at="), _text("session_expire_at"),
        F.lit(", seq_in_session="), _text("seq_in_session"),
        F.lit("}"))


def compact_line() -> Column:
    """The device session row's compact console form."""
    return F.concat(
        F.lit("EnrichedEvent{session="), _text("session_id"),
        F.lit(", seq="), _text("seq"),
        F.lit(", start="), _text("start_ts"),
        F.lit(", last="), _text("last_ts"),
        F.lit("}"))
