"""Table operators: sessionization and per-session aggregation."""

from gapwise.operators.sessionize import sessionize

__all__ = ["sessionize"]
