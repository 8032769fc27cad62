"""The timeout policy of the session rule.

A key's events are taken in order.  An event opens a session if it is the
key's first or its time is past the current deadline (an event exactly at
the deadline stays in).  The deadline is then overwritten with the event's
time plus a gap chosen by its type:

* an *opening* type (``CIN``) takes the long gap and turns the session's
  latch on;
* a *closing* type (``COUT``) takes the short gap and leaves the latch alone;
* any other type takes the long gap while the latch is on, else the short one.

A new session starts with the latch off.  Names match exactly (case and
spacing matter).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000


@dataclass(frozen=True)
class GapPolicy:
    short_gap_ms: int = 30 * MINUTE_MS
    long_gap_ms: int = 180 * MINUTE_MS
    opening_types: tuple[str, ...] = ("CIN",)
    closing_types: tuple[str, ...] = ("COUT",)

    def __post_init__(self):
        if self.short_gap_ms < 0 or self.long_gap_ms < 0:
            raise ValueError("gaps must not be negative")
        # The window-function form of the rule needs long >= short: only then
        # is a boundary that occurs with the latch on also one with it off.
        if self.long_gap_ms < self.short_gap_ms:
            raise ValueError("the long gap must be at least the short gap")
        if set(self.opening_types) & set(self.closing_types):
            raise ValueError("an event type cannot both open and close")

    def is_opening(self, event: Column) -> Column:
        return event.isin(list(self.opening_types)) if self.opening_types else F.lit(False)

    def is_closing(self, event: Column) -> Column:
        return event.isin(list(self.closing_types)) if self.closing_types else F.lit(False)

    def gap(self, event: Column, latched: Column) -> Column:
        """Gap in milliseconds for an event given the session's latch."""
        return (F.when(self.is_opening(event), F.lit(self.long_gap_ms))
                .when(self.is_closing(event), F.lit(self.short_gap_ms))
                .when(latched, F.lit(self.long_gap_ms))
                .otherwise(F.lit(self.short_gap_ms)))

    def gap_if_latched(self, event: Column) -> Column:
        """The gap the event would get with the latch on: the largest it can get."""
        return F.when(self.is_closing(event), F.lit(self.short_gap_ms)).otherwise(F.lit(self.long_gap_ms))


DEFAULT_POLICY = GapPolicy()
