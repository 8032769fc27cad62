"""A filter of fixed size for 64-bit keys, so that tasks can leave out rows before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26


def filter_bits(keys: DataFrame, column: str) -> np.ndarray:
    """The last bits of the keys in ``column``, marked in a bitmap of 8 MB however many keys there are."""
    place = F.pmod(column, F.lit(1 << FILTER_BITS)) + 1
    marks = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in marks.toLocalIterator():
        at = (row.bucket - 1) * len(row.bits)
        out[at : at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return out


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that the filter wasn't made from."""
    place = keys & ((1 << FILTER_BITS) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
