"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.llm.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to a row per linked ``node`` with the smallest node of its component as ``root``.

    Each pass gives a node the smallest root around it and then that root's own root, so that the passes grow
    with the logarithm of the longest path.  All passes are joins and aggregates; nothing is collected.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = checkpointed(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        joined = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("new"))
        above = roots.select(F.col("node").alias("new"), F.col("root").alias("above"))
        moved = checkpointed(joined.join(above, "new").select("node", F.least("new", "above").alias("root"), (F.col("root") != F.least("new", "above")).alias("moved")))
        roots = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return roots
