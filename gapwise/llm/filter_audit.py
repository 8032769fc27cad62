"""How corpus filters overlap, and what each of them removes in every order of applying them.

A document is reduced to the set of filters that it fails.  The filters already applied form a state of the
subset lattice, and applying one more is an edge from a state to the next.  What an edge removes depends on the
state alone, not on the order that led to it, so 80 edges hold the figures of all 120 orders of five filters.
Counting the paths that reach an edge's start and leave its end says in how many orders it is taken; weighting
removals by that count gives each filter's Shapley total.

Everything after the texts' measures works on counts: at most one row for each language, set of failed filters and
label, however many documents there are.
"""

from __future__ import annotations

from itertools import permutations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwise.llm.tables import read_table

FILTERS = "ABCDE"
COPIES = FILTERS.index("E")
SPACES = r"[\x20\x09-\x0D]+"

REFERENCE_SQL = (Path(__file__).parent / "filter_audit.sql").read_text()


def text_failures(docs: DataFrame) -> DataFrame:
    """For each document: part, doc_id, the text's digest, and the failed ones of filters A to D as bits.

    A: under 200 words.  B: less than half of the words differ.  C: over 3 % capital letters A-Z.  D: holds one of
    ``#$%&*|``.  A null text counts as empty, a null language as the part named by the empty string.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    n_words, capitals = F.size(words), F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [n_words < 200,
              F.size(F.array_distinct(words)) * 100 < n_words * 50,
              capitals.cast("long") * 100 > F.length(text).cast("long") * 3,
              text.rlike("[#$%&*|]")]
    bits = sum((f.cast("int") * (1 << i) for i, f in enumerate(failed)), F.lit(0))
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), bits.alias("fails"))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part, set of failed filters and labels: part, fails, good, toxic, n.

    Filter E fails every document whose text a smaller doc_id has too; of rows with the same doc_id and text, one
    counts as the first.  Copies are counted before they are brought together, so a text that a third of all
    documents share costs a few rows.  Documents without labels are neither good nor toxic.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    rows = text_failures(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    same = rows.groupBy("digest", "part", "fails", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"))
    nth = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id", "part", "good", "toxic"))
    split = F.inline(F.array(F.struct(F.col("fails").alias("all_fails"), F.col("firsts").alias("n")),
                             F.struct(F.col("fails").bitwiseOR(1 << COPIES).alias("all_fails"), (F.col("n") - F.col("firsts")).alias("n"))))
    return (same.withColumn("firsts", (nth == 1).cast("long")).select("part", "good", "toxic", split)
            .groupBy("part", F.col("all_fails").alias("fails"), "good", "toxic").agg(F.sum("n").alias("n")).filter("n > 0"))


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For every state of the lattice over ``n`` filters: the paths from the empty state to it, and from it to the full one."""
    full = (1 << n) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for i in range(n):
            if not state >> i & 1:
                reach[state | 1 << i] += reach[state]
    for state in reversed(range(full)):
        leave[state] = sum(leave[state | 1 << i] for i in range(n) if not state >> i & 1)
    return reach, leave


def edge_figures(counts: DataFrame, n: int) -> DataFrame:
    """What each filter removes in each state, for every part: one row an edge."""
    reach, leave = path_counts(n)
    edges = [(state, 1 << i, reach[state] * leave[state | 1 << i]) for state in range(1 << n) for i in range(n) if not state >> i & 1]
    edge = F.inline(F.array(*[F.struct(F.lit(s).alias("state"), F.lit(b).alias("filter"), F.lit(w).cast("long").alias("orders")) for s, b, w in edges]))
    reached = F.col("fails").bitwiseAND(F.col("state")) == 0
    fails = F.col("fails").bitwiseAND(F.col("filter")) != 0

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")

    figures = (counts.select("*", edge).groupBy("part", "state", "filter", "orders")
               .agg(total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"),
                    total(~reached & fails).alias("redundant"), total(F.col("fails") == F.col("filter")).alias("unique_fails"),
                    total(reached & fails & F.col("good")).alias("good_lost"), total(reached & fails & F.col("toxic")).alias("toxic_lost")))
    own = Window.partitionBy("part", "filter")
    return figures.withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(own))


def audit(spark: SparkSession, counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every order of ``filters`` step by step, from ``failure_counts``: one row for each part, order and step.

    ``shapley`` is what the step's filter removes, summed over all orders; divided by their number it is the
    filter's Shapley value.  No documents give no rows.
    """
    steps = []
    for order in permutations(range(len(filters))):
        state = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(filters[k] for k in order), step, state, 1 << i))
            state |= 1 << i
    orders = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return (edge_figures(counts, len(filters)).join(F.broadcast(orders), ["state", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters' interactions over all documents, for each language."""
    return audit(spark, failure_counts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
