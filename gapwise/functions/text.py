"""Text normalization helpers for vocabulary and key audits."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The event type names the default rule and its documentation know.
KNOWN_EVENT_TYPES = ("CIN", "COUT", "CLICK", "VISIT")

_DROP_CATEGORIES = {"Zs", "Zl", "Zp", "Cf"}


def _fold_name(s: str | None) -> str | None:
    if s is None:
        return None
    s = unicodedata.normalize("NFKC", s)
    s = "".join(ch for ch in s if unicodedata.category(ch) not in _DROP_CATEGORIES
                and not (ord(ch) < 0x20 or ord(ch) == 0x7F) and not ch.isspace())
    return s.upper()


@pandas_udf(StringType())
def _fold_names(names: pd.Series) -> pd.Series:
    return names.map(_fold_name)


def folded_event_name(name: Column) -> Column:
    """NFKC-normalized, white-space- and format-character-free, upper-cased name.

    Spark has no Unicode normalization function, so this runs as a vectorized
    pandas UDF; callers apply it to distinct names only.
    """
    return _fold_names(name)


def normalized_uid(uid: Column) -> Column:
    """uid without surrounding white space (Unicode), lower-cased without locale rules."""
    return F.lower(F.regexp_replace(uid, r"(?U)^\s+|\s+$", ""))
