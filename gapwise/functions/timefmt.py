"""Time helpers on epoch-millisecond columns.

None of these depend on the session time zone: zones are named explicitly
and UTC truncation is done on the epoch number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEOUL = "Asia/Seoul"
# Output pattern of the enriched event's time text: ISO-like local time plus +HHMM offset.
ZONED_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
HOUR_MS = 3_600_000
MINUTE_MS = 60_000
# Largest |seconds| Spark timestamps hold (microseconds in a signed 64-bit number), rounded down.
_MAX_TIMESTAMP_SECONDS = 9_000_000_000_000


def zoned_text(ts: Column, zone: str = SEOUL, pattern: str = ZONED_PATTERN) -> Column:
    """Format a TIMESTAMP in ``zone``; ``to_csv`` takes its own zone, unlike ``date_format``."""
    return F.to_csv(F.struct(ts.alias("t")), {"timeZone": zone, "timestampFormat": pattern})


def ts_text_millis(ts_ms: Column, zone: str = SEOUL) -> Column:
    """Epoch milliseconds shown in ``zone`` as yyyy-MM-dd'T'HH:mm:ss.SSS+HHMM."""
    return zoned_text(F.timestamp_millis(ts_ms), zone)


def ts_text_seconds(ts: Column, zone: str = SEOUL) -> Column:
    """The same text reading the number as epoch *seconds* (the legacy output form).

    Years past 9999 come out as '+' and all their digits.  Numbers too large
    for a Spark timestamp give null.
    """
    safe = F.abs(ts) <= F.lit(_MAX_TIMESTAMP_SECONDS)
    return F.when(safe, zoned_text(F.timestamp_seconds(F.when(safe, ts)), zone))


def epoch_ms(ts: Column) -> Column:
    """TIMESTAMP to epoch milliseconds."""
    return F.unix_millis(ts)


def utc_floor(ts_ms: Column, unit_ms: int) -> Column:
    """Start of the UTC hour/minute holding an epoch-ms instant, as a TIMESTAMP."""
    return F.timestamp_millis(ts_ms - F.pmod(ts_ms, F.lit(unit_ms)))


def local_wall_time(ts_ms: Column, zone: str = SEOUL) -> Column:
    """Wall-clock time in ``zone`` of an epoch-ms instant, as TIMESTAMP_NTZ."""
    utc_wall = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=(ts_ms / F.lit(1000)).cast("decimal(20,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def local_date(ts_ms: Column, zone: str = SEOUL) -> Column:
    """Calendar date in ``zone`` of an epoch-ms instant."""
    return local_wall_time(ts_ms, zone).cast("date")


def local_hour_text(ts_ms: Column, zone: str = SEOUL) -> Column:
    """'yyyy-MM-dd HH' of an epoch-ms instant in ``zone``."""
    return F.date_format(local_wall_time(ts_ms, zone), "yyyy-MM-dd HH")
