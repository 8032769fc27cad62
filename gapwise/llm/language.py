"""Language identification: known words by their frequency in each language, other words by ever shorter letter groups."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gapwise.llm.tables import read_table

LETTER = regex.compile(r"\p{L}")
WORD = regex.compile(r"[\p{L}\p{M}]+")  # with the marks that many scripts write vowels and accents as
UNKNOWN = "und"
LONGEST_GROUP = 4
CACHED_WORDS = 300_000


class LanguageModel:
    """Log frequencies of words and letter groups by language.

    A word outside the table scores by the longest known group that starts at each of its letters, so that the
    groups shorten only where longer ones were never seen.
    """

    def __init__(self, counts: list[tuple[str, str, int]], totals: dict[str, int]):
        """``counts``: (language, word, occurrences); ``totals``: all word occurrences by language."""
        self.languages = sorted(totals)
        place = {x: i for i, x in enumerate(self.languages)}
        words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(place), np.float32))
        groups: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(place), np.float32))
        for language, word, n in counts:
            words[word][place[language]] += n
            marked = f" {word} "
            for size in range(1, LONGEST_GROUP + 1):
                for i in range(len(marked) - size + 1):
                    groups[marked[i : i + size]][place[language]] += 1
        sums = np.sum([v for k, v in groups.items() if len(k) == 1], axis=0, dtype=np.float64) if groups else np.ones(len(place))
        self.words = {x: i for i, x in enumerate(words)}
        self.groups = {x: i for i, x in enumerate(groups, len(words))}
        word_sums = np.array([totals[x] for x in self.languages], np.float64)
        self.scores = np.concatenate([self.log_share(words, word_sums), self.log_share(groups, sums)])

    @staticmethod
    def log_share(found: dict[str, np.ndarray], totals: np.ndarray) -> np.ndarray:
        table = np.array(list(found.values()), np.float32).reshape(len(found), len(totals))
        return np.log((table + 0.5) / (totals + 1)).astype(np.float32)

    def evidence(self, word: str) -> list[int]:
        """Rows of ``scores`` whose mean is the word's score."""
        if (known := self.words.get(word)) is not None:
            return [known]
        marked, found, get = f" {word} ", [], self.groups.get
        for i in range(len(marked) - 1):
            for end in range(min(i + LONGEST_GROUP, len(marked)), i, -1):
                if (at := get(marked[i:end])) is not None:
                    found.append(at)
                    break
        return found

    @cached_property
    def predictor(self) -> Predictor:
        """Made in the worker process, which keeps it from task to task."""
        return Predictor(self)


class Predictor:
    """Applies a model to texts, and keeps the scores of the parts it has seen between spaces."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.table = np.zeros((1024, len(self.model.languages)), np.float32)

    def learn(self, parts: list[str]) -> None:
        """Scores new parts, each the sum over its words."""
        rows, weights, bounds = [], [], []
        for part in parts:
            bounds.append(len(rows))
            for word in WORD.findall(part.lower()):
                found = self.model.evidence(word)
                rows += found
                weights += [1 / len(found)] * len(found) if found else []
            self.places[part] = len(self.places)
        scores = np.concatenate([[[0.0] * self.table.shape[1]], np.cumsum(self.model.scores[rows] * np.array(weights)[:, None], axis=0)])
        scores = np.diff(scores[[*bounds, len(rows)]], axis=0)
        while len(self.places) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[len(self.places) - len(parts) : len(self.places)] = scores

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.model.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        if len(self.places) > CACHED_WORDS:
            self.clear()
        parts = text.split()
        if new := [x for x in set(parts) if x not in self.places]:
            self.learn(new)
        total = self.table[list(map(self.places.__getitem__, parts))].sum(axis=0, dtype=np.float64)
        shares = np.exp(total - total.max())
        best = int(total.argmax())
        return self.model.languages[best], float(shares[best] / shares.sum())


def is_held_out(key: Column) -> Column:
    """Whether a document is kept from training; a null key counts as an empty one."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def train(docs: DataFrame, docs_per_language: int = 5000, words_per_language: int = 20_000) -> LanguageModel:
    """Learns from labelled documents (doc_id, text, lang), about ``docs_per_language`` of each language.

    The sample is a fixed share of each language's documents, drawn by a hash of doc_id; the model holds the
    ``words_per_language`` most frequent words of each.  Both bounds keep it small enough to send to every task.
    """
    docs = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = docs.groupBy("lang").count().select(F.col("lang"), F.least(F.lit(1.0), docs_per_language / F.col("count")).alias("share"))
    drawn = docs.join(F.broadcast(counts), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    words = drawn.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("word")).filter("word != ''")
    counted = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
    ranked = ranked.withColumn("total", F.sum("n").over(Window.partitionBy("lang")))
    rows = ranked.filter(F.col("rank") <= words_per_language).select("lang", "word", "n", "total").collect()
    return LanguageModel([(r.lang, r.word, r.n) for r in rows], {r.lang: r.total for r in rows})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each document (doc_id, text), from its text alone.

    Returns doc_id, ``lang_pred`` (one of the model's languages, or ``und`` for a null text or one without
    letters) and ``score``, the winner's share of the probability, 0 for ``und``.  Repeated rows give their rows
    again; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = shared.value.predictor.predict
        for batch in batches:
            found = [predict(text.as_py()) for text in batch.column(1)]
            languages, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of the documents, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.filter(~is_held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
