"""Looking up one value per key for rows of which a single key may hold a large share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of the rows is looked up where its rows are; so at most 1,000 keys are broadcast.
HEAVY_SHARE = 0.001


def lookup_split(rows: DataFrame, values: DataFrame, key: str, rows_per_key: str) -> DataFrame:
    """Inner join of ``rows`` with ``values`` on ``key``, without bringing a heavy key's rows together.

    ``values`` has one row a key and says in ``rows_per_key`` how many of ``rows`` the key has.  Heavy keys are
    broadcast to their rows, the others are shuffled.  ``values`` is read three times, so give it as a stored or
    checkpointed table.
    """
    total = values.agg(F.sum(rows_per_key)).first()[0] or 0
    is_heavy = F.col(rows_per_key) > total * HEAVY_SHARE
    heavy, light = (values.filter(c).drop(rows_per_key) for c in (is_heavy, ~is_heavy))
    near = rows.join(F.broadcast(heavy), key)
    return near.unionByName(rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(light, key))
