"""Quality rules: fixed text measures, and robust multivariate outliers for each language and source.

The measures of a group's documents are summarised by the minimum-covariance-determinant estimate: the mean
and covariance of the three quarters of the documents that lie closest together, so that bad documents don't
shape what counts as usual.  Documents far from it by Mahalanobis distance are rejected.  Every step reads
all documents' measures and aggregates them before the shuffle, so a large group is never gathered in a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.tables import checkpointed, free_name, read_table
from gapwise.llm.words import SPACE, Texts, find_words, shingles, text_blocks, word_hashes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
NOT_COUNTED = SPACE | ((np.arange(256) & 0xC0) == 0x80)
REPEAT_WORDS = 8
LEAST_WORDS = 20

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

KEPT_SHARE = 0.75
STEPS = 4
BINS_PER_DOUBLING = 8
LEAST_GROUP = 50
TAIL = 1e-9

# Differences below these don't make a document unusual: log word length, and shares of symbols, repeated lines and repeated words.
# The last one is so wide that repeated words below the fixed limit only add to other faults: some good texts repeat a quarter.
RESOLUTION = [0.05, 0.03, 0.05, 0.05]


def measure_block(texts: Texts) -> dict[str, np.ndarray]:
    words = find_words(texts)
    counts = np.diff(words.rows)

    def per_row(table: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(table[texts.data]), texts.offsets))

    repeated_lines = np.zeros(len(texts), np.int64)
    for row in range(len(texts)):
        lines = [x for x in texts.text(row).split(b"\n") if x.strip(b" \t\r\v\f")]
        repeated_lines[row] = len(lines) - len(set(lines))
    return {
        "n_words": counts,
        "word_chars": np.diff(texts.offsets) - per_row(NOT_COUNTED),
        "n_symbols": per_row(SYMBOLS),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": repeated_words(word_hashes(texts, words, fold_case=False), words.rows),
    }


def repeated_words(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Words of each row that lie in a run of eight words that the row holds twice or more."""
    runs, bounds = shingles(hashes, rows, REPEAT_WORDS)
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    keys = runs ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # equal only within a row
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(counts), np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    hit = np.flatnonzero(twice[at] == keys)
    begin = rows[row[hit]] + hit - bounds[row[hit]]
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + REPEAT_WORDS, -1)
    return np.diff(np.searchsorted(np.flatnonzero(np.cumsum(change[:-1]) > 0), rows))


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with the measures in its place; a null text has none of anything."""
    others = [c for c in docs.columns if c != "text"]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others), *(f"{m} long" for m in MEASURES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(len(others))):
                own = [batch.column(i).slice(texts.first, len(texts)) for i in range(len(others))]
                measured = measure_block(texts)
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(measured[m], pa.int64()) for m in MEASURES)], names=[*others, *MEASURES])

    return docs.select(*others, "text").mapInArrow(run, schema)


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def vector() -> Column:
    """The transformed measures that are compared within a group."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return F.array(
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_dup_lines") / words),
        F.col("n_repeat_words") / words,
    )


def chi_square(x: float, degrees: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def chi_square_quantile(upper_tail: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - chi_square(middle, degrees) > upper_tail else (low, middle)
    return high


SIZE = len(RESOLUTION)
SPREAD = KEPT_SHARE / chi_square(chi_square_quantile(1 - KEPT_SHARE, SIZE), SIZE + 2)


def estimate(bins: pd.DataFrame) -> pd.DataFrame:
    """One group's centre and inverse covariance from the sums of its closest bins."""
    bins = bins.sort_values("bin")
    before = bins["n"].cumsum() - bins["n"]
    near = bins[before < KEPT_SHARE * bins["n"].sum()]
    n = near["n"].sum()
    sums = np.sum(np.stack(near["sums"].to_numpy()), axis=0)
    centre = sums[:SIZE] / n
    covariance = sums[SIZE:].reshape(SIZE, SIZE) / n - np.outer(centre, centre)
    inverse = np.linalg.inv(SPREAD * covariance + np.diag(np.square(RESOLUTION)))
    return pd.DataFrame({"usual": [bins["usual"].iloc[0]], "centre": [centre], "inverse": [inverse.ravel()]})


def distance() -> Column:
    """Squared Mahalanobis distance of ``v`` from ``centre``."""
    off = [F.col("v")[i] - F.col("centre")[i] for i in range(SIZE)]
    return sum((off[i] * off[j] * F.col("inverse")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE)), F.lit(0.0))


def usual_groups(rows: DataFrame) -> DataFrame:
    """Gives each row the group that it is judged by, ``usual``, and all groups that it shapes, ``shapes``.

    Documents are judged by their language and source, or by their whole language where the source has few.
    """
    counts = rows.groupBy("lang", "source").agg(F.count("*").alias("docs"))
    pooled = counts.groupBy(F.col("lang").alias("of_lang")).agg((F.min("docs") < LEAST_GROUP).alias("pooled"))
    own, whole = F.to_json(F.struct("lang", "source", F.lit("source").alias("by"))), F.to_json(F.struct("lang", F.lit("language").alias("by")))
    large = F.col("docs") >= LEAST_GROUP
    shapes = F.filter(F.array(F.when(large, own), F.when(F.col("pooled"), whole)), lambda name: name.isNotNull())
    names = counts.join(pooled, F.col("lang").eqNullSafe(F.col("of_lang")))
    names = names.select("of_lang", F.col("source").alias("of_source"), F.when(large, own).otherwise(whole).alias("usual"), shapes.alias("shapes"))
    return rows.join(names, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_lang", "of_source")


def judge(measured: DataFrame, tail: float = TAIL) -> DataFrame:
    """Adds ``base_failed``, ``distance`` and ``kept`` to rows with lang, source and the measures."""
    rows = usual_groups(measured).withColumn("base_failed", base_failed()).withColumn("v", vector())
    sound = rows.filter(~F.col("base_failed")).select(F.explode("shapes").alias("usual"), "v")
    products = F.concat("v", F.array(*(F.col("v")[i] * F.col("v")[j] for i in range(SIZE) for j in range(SIZE))))
    start = sound.groupBy("usual").agg(*(F.percentile_approx(F.col("v")[i], 0.5).alias(f"m{i}") for i in range(SIZE)))
    wide = np.diag(1 / np.square(RESOLUTION)).ravel().tolist()
    found = start.select("usual", F.array(*(f"m{i}" for i in range(SIZE))).alias("centre"), F.lit(wide).alias("inverse"))
    for _ in range(STEPS):
        near = sound.join(found, "usual").withColumn("bin", F.round(BINS_PER_DOUBLING * F.log2(distance() + 1e-3)).cast("int"))
        summed = near.withColumn("p", products).groupBy("usual", "bin").agg(F.count("*").alias("n"), F.array(*(F.sum(F.col("p")[i]) for i in range(SIZE + SIZE * SIZE))).alias("sums"))
        found = checkpointed(summed.groupBy("usual").applyInPandas(estimate, "usual string, centre array<double>, inverse array<double>"))
    most = chi_square_quantile(tail, SIZE)
    judged = rows.join(found, "usual", "left").withColumn("distance", F.when(~F.col("base_failed"), distance()))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= most)).drop("usual", "shapes", "v", "centre", "inverse")


def rate(docs: DataFrame, tail: float = TAIL) -> DataFrame:
    """Measures and verdict for each document (doc_id, text, lang, source).

    Returns doc_id, the measures, ``base_failed``, ``kept`` and ``distance``, the squared distance from what is
    usual for the document's language and source, or its language where the source has few documents (null if base_failed).  ``tail`` is the share of usual documents
    that the distance may reject.  Null languages and sources form groups of their own; a null or empty text
    fails; repeated rows are judged alike; other columns are ignored.
    """
    measured = checkpointed(with_measures(docs.select("doc_id", "lang", "source", "text")))
    return judge(measured, tail).select("doc_id", *MEASURES, "base_failed", "kept", "distance")


def drop_rejected(docs: DataFrame, tail: float = TAIL) -> DataFrame:
    """``docs`` without the rows that ``rate`` doesn't keep; all columns stay."""
    key = F.xxhash64("doc_id", "text", "lang", "source")
    measured = checkpointed(with_measures(docs.select(key.alias("row_key"), "lang", "source", "text")))
    rejected = judge(measured, tail).filter(~F.col("kept")).select("row_key")
    name = free_name(docs, "row_key")
    return docs.withColumn(name, key).join(rejected.withColumnRenamed("row_key", name), name, "left_anti").select(*docs.columns)


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of the documents."""
    return rate(read_table(spark, folder, "documents"))
