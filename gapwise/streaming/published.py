"""Batches of output that readers see as a whole or not at all.

A micro-batch's rows of every kind are written in one job to a folder of their own, ``batch_id=<n>``.  Spark adds the
marker ``_SUCCESS`` to a folder after all of its files are in place, so a batch counts from that moment on.  A batch
without the marker, left by a crash, is invisible and is written anew when the stream resumes; one with it is left as
it is, so a batch that runs again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

BATCH = "batch_id"


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in its terms; works for every store that Spark can read."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def is_published(spark: SparkSession, folder: str, batch_id: int) -> bool:
    store, marker = _files(spark, f"{folder}/{BATCH}={batch_id}/_SUCCESS")
    return store.exists(marker)


def published_batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches that readers may see."""
    store, pattern = _files(spark, f"{folder}/{BATCH}=*/_SUCCESS")
    return sorted(int(s.getPath().getParent().getName().split("=")[1]) for s in store.globStatus(pattern) or [])


def publish(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write a batch, unless it is there already; returns its rows as published.

    A batch that is there is still computed: a stream's state goes on from it.
    """
    spark, path = rows.sparkSession, f"{folder}/{BATCH}={batch_id}"
    if is_published(spark, folder, batch_id):
        rows.write.format("noop").mode("overwrite").save()
    else:
        rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def read_published(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """The rows of all published batches, with their ``batch_id``.

    Fails if nothing was published yet, as reading a missing table does.
    """
    paths = [f"{folder}/{BATCH}={b}" for b in published_batches(spark, folder)]
    reader = spark.read.option("basePath", folder)
    return (reader.schema(schema) if schema else reader).parquet(*paths)


def _print_partition(rows) -> None:
    for r in rows:
        print(r[0])


def print_lines(df: DataFrame, line: Column) -> None:
    """Print one line per row on the executors, as a console sink would, without collecting."""
    df.select(line).foreachPartition(_print_partition)
