"""Strict JSON decoding of event messages, entirely in Spark SQL expressions.

Messages are parsed once with ``try_parse_json`` into a VARIANT, which is
strict (double quotes only, no NaN, no raw control characters) and lets
each field's JSON kind be inspected.  The text is wrapped in ``[...]`` before
parsing so that trailing content after the object makes the parse fail
instead of being ignored.

Field rules, shared by the user and the device messages:

* text fields keep their text exactly; a JSON number or boolean becomes its
  JSON text as written (``1.50`` stays ``1.50``, digits are never rounded);
  an object or array there makes the message malformed;
* ``ts`` is a JSON integer, a number with a fraction, or a numeric string,
  truncated toward zero; any other string or kind is malformed;
* a ``ts`` outside the years 0001-9999 (UTC) is out of range;
* absent and JSON-null fields are null; unknown fields are ignored;
* a message that names a field twice is malformed: neither value is surely
  the right one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
TS_MIN_MS = -62135596800000
TS_MAX_MS = 253402300799999

USER_TEXT_FIELDS = ("uid", "log_name", "ip", "uuid", "system_type")
DEVICE_TEXT_FIELDS = ("ip", "uuid", "ctype", "log_name")

# A numeric string: optional sign, digits with an optional fraction, optional exponent.
_NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A number as a JSON value, and before it whole strings and anything else that holds no digit.  Each match starts where
# the one before ended, so nothing inside a string is ever taken for a number; no part of the pattern backtracks.
_JSON_NUMBER = (r'\G((?:[^"0-9\-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)(?=[ \t\r\n]*+[,}\]])')

REASON_MALFORMED = "malformed"
REASON_MISSING_KEY = "missing_key"
REASON_TS_OUT_OF_RANGE = "ts_out_of_range"
REASON_MISSING_FIELD = "missing_field"


def _field(obj: Column, name: str) -> Column:
    return F.variant_get(obj, f"$.{name}", "variant")


def numbers_as_text(json: Column) -> Column:
    """The JSON text with every number value put in quotes, so that parsing keeps it as it was written."""
    return F.regexp_replace(json, _JSON_NUMBER, '$1"$2"')


def parse_in_array(text: Column) -> Column:
    """VARIANT of an array that starts with the JSON object in ``text``; null if the text doesn't begin with one."""
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))


def only_object(text: Column, parsed: Column) -> Column:
    """The object in ``parsed`` (from ``parse_in_array``), or null unless it is the whole text.

    Only a ``]`` in the text could have closed the array early.  Such a text is parsed inside an object too: what
    follows the object could close one of them early, but not both.
    """
    closed_late = ~text.contains("]") | F.try_parse_json(F.concat(F.lit('{"m":'), text, F.lit("}"))).isNotNull()
    return F.when(F.variant_get(parsed, "$[1]", "variant").isNull() & closed_late, F.variant_get(parsed, "$[0]", "variant"))


def parse_object(text: Column) -> Column:
    """VARIANT holding the JSON object in ``text``, or null unless the whole text is one JSON object.

    JSON white space around the object is allowed.
    """
    return only_object(text, parse_in_array(text))


def _is_container(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def decode_fields(df: DataFrame, text_col: str, text_fields: tuple[str, ...]) -> DataFrame:
    """Add the decoded fields of ``text_col`` plus two flags.

    Adds each name in ``text_fields`` (STRING), ``ts`` (BIGINT) and
    ``_malformed`` / ``_ts_out_of_range`` (BOOLEAN).  The message is parsed
    once into a hidden VARIANT column; intermediate values are computed as
    hidden columns in stages so that each is evaluated once per row and the
    generated code stays small.
    """
    text, parsed = "__gw_json", "__gw_array"
    obj_col, tt, td = "__gw_obj", "__gw_ts_text", "__gw_ts_dec"
    df = df.withColumn(text, numbers_as_text(F.col(text_col)))
    df = df.withColumn(parsed, parse_in_array(F.col(text)))
    df = df.withColumn(obj_col, only_object(F.col(text), F.col(parsed))).drop(text, parsed)
    obj = F.col(obj_col)
    df = df.select("*", F.try_variant_get(obj, "$.ts", "string").alias(tt),
                   *[F.try_variant_get(obj, f"$.{name}", "string").alias(name) for name in text_fields])

    # An object or array is read as its JSON text, so only a text that looks like one needs its kind looked up.
    container = F.lit(False)
    for name in text_fields:
        looks_so = F.col(name).startswith("{") | F.col(name).startswith("[")
        container = container | F.when(looks_so, _is_container(F.schema_of_variant(_field(obj, name)))).otherwise(F.lit(False))

    # Numbers are text by now, and no other kind than a string reads as a number.
    ts_text = F.col(tt)
    ts_absent = ts_text.isNull()
    ts_ok_kind = ts_absent | ts_text.rlike(_NUMERIC_TEXT)
    # Nine fractional digits keep every fraction the sources send; the range
    # test is done on the decimal so that huge values are not wrapped.
    ts_dec = ts_text.try_cast("decimal(38,9)")
    df = df.select("*", F.when(ts_ok_kind & ~ts_absent, ts_dec).alias(td),
                   F.coalesce(obj.isNull() | ~ts_ok_kind | container, F.lit(True)).alias("_malformed"),
                   ts_absent.alias("__gw_ts_absent"))

    dec = F.col(td)
    in_range = dec.isNotNull() & (dec > F.lit(TS_MIN_MS - 1)) & (dec < F.lit(TS_MAX_MS + 1))
    decoded = F.struct(*[F.col(n) for n in text_fields],
                       F.when(in_range, dec.cast("bigint")).alias("ts"),
                       F.col("_malformed"),
                       (~F.col("__gw_ts_absent") & ~in_range).alias("_ts_out_of_range"))
    # The decoded fields leave through a one-row ``inline``: filters on them
    # then stay above it instead of being pushed down with the whole decoding
    # inlined, which would parse every message twice.
    keep = [c for c in df.columns if c not in (obj_col, tt, td, "__gw_ts_absent", "_malformed")
            and c not in text_fields]
    return df.select(*keep, F.inline(F.array(decoded)))


def decode_user_messages(topic: DataFrame, require_uid: bool = True) -> DataFrame:
    """Decode topic records into user-event fields plus a rejection ``reason``.

    Output: ``msg_partition, msg_offset, msg_time, msg_value, uid, log_name,
    ip, ts, uuid, system_type, reason``; ``reason`` is null for accepted
    records, else ``malformed``, ``missing_key`` or ``ts_out_of_range``,
    tested in that order.  ``require_uid=False`` accepts events without a uid,
    such as those sent while signed out.  Repeated landings of one record are
    not removed here.
    """
    d = decode_fields(topic, "msg_value", USER_TEXT_FIELDS)
    reason = (F.when(F.col("_malformed"), F.lit(REASON_MALFORMED))
              .when(F.lit(require_uid) & F.col("uid").isNull(), F.lit(REASON_MISSING_KEY))
              .when(F.col("_ts_out_of_range"), F.lit(REASON_TS_OUT_OF_RANGE)))
    return d.withColumn("reason", reason).drop("_malformed", "_ts_out_of_range")


_BOM = "﻿"


def decode_device_lines(lines: DataFrame) -> DataFrame:
    """Decode device log lines into device-event fields plus ``decoded`` (BOOLEAN).

    One leading byte-order mark is removed first.  ``decoded`` is false for
    lines that do not yield a device event (blank, not a JSON object,
    truncated, wrong field kinds, or ts out of range).
    """
    text = F.when(F.col("line").startswith(_BOM), F.expr("substring(line, 2)")).otherwise(F.col("line"))
    d = decode_fields(lines.withColumn("__gw_text", text), "__gw_text", DEVICE_TEXT_FIELDS)
    decoded = ~F.col("_malformed") & ~F.col("_ts_out_of_range")
    return d.withColumn("decoded", decoded).drop("_malformed", "_ts_out_of_range", "__gw_text")
