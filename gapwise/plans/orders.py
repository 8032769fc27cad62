"""Jobs over the landed order stream (the generated order source).

Rows sharing an ``order_id`` are landing copies of one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.functions.timefmt import MINUTE_MS, epoch_ms, utc_floor
from gapwise.sources.tables import order_stream


def dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order id; late rows are kept."""
    return order_stream(spark, folder).dropDuplicates(["order_id"])


def minute_stats(orders: DataFrame) -> DataFrame:
    """Per UTC minute of order_time: count and price statistics over distinct orders.

    Copies share their minute, so they are merged by a first aggregate on
    (minute, order_id), partially map-side, before the per-minute one.
    """
    o = orders.withColumn("minute_start", utc_floor(epoch_ms(F.col("order_time")), MINUTE_MS))
    one = o.groupBy("minute_start", "order_id").agg(F.max("price").alias("price"))
    return (one.groupBy("minute_start")
               .agg(F.count(F.lit(1)).alias("orders"), F.min("price").alias("min_price"),
                    F.max("price").alias("max_price"), F.avg("price").alias("avg_price"),
                    F.sum("price").alias("total_price")))


def order_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per minute of event time with min, max, mean and total price."""
    return minute_stats(order_stream(spark, folder))


def order_sequence_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row checking the order source's promises: contiguous ids, no repeats, prices in range."""
    o = order_stream(spark, folder)
    bad = (F.col("price") < 1) | (F.col("price") > 1000)
    return (o.agg(F.count(F.lit(1)).alias("table_rows"), F.count_distinct("order_id").alias("distinct_ids"),
                  F.min("order_id").alias("min_id"), F.max("order_id").alias("max_id"),
                  F.count_distinct(F.when(bad, F.col("order_id"))).alias("price_out_of_range"))
             .select("table_rows", "distinct_ids", "min_id", "max_id",
                     (F.col("max_id") - F.col("min_id") + 1 - F.col("distinct_ids")).alias("missing_ids"),
                     (F.col("table_rows") - F.col("distinct_ids")).alias("repeated_rows"),
                     "price_out_of_range"))
