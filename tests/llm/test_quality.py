"""Groups that documents are judged by, on measures made up for the test."""

from pyspark.sql import functions as F

from gapwise.llm import quality


def measured(spark, rows):
    """Rows of (doc_id, lang, source, symbols, repeated words), each of 100 words with 500 characters."""
    frame = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_symbols long, n_repeat_words long")
    return frame.withColumns({"n_words": F.lit(100), "word_chars": F.lit(500), "n_dup_lines": F.lit(0)})


def rejected(frame):
    return {r.doc_id for r in quality.judge(frame).filter("not kept").collect()}


def test_small_sources_are_judged_by_their_whole_language(spark):
    usual = [(i, "en", "large", i % 3, 0) for i in range(60)]
    alone = [(100, "en", "small", 1, 0), (101, "en", "odd", 200, 0), (102, "en", None, 200, 0), (103, None, None, 1, 0)]
    assert rejected(measured(spark, usual + alone)) == {101, 102}


def test_repeated_words_add_to_other_faults_only(spark):
    usual = [(i, "en", "large", 0, 0) for i in range(60)]
    faulty = [(100, "en", "large", 0, 25), (101, "en", "large", 11, 0), (102, "en", "large", 11, 25)]
    assert rejected(measured(spark, usual + faulty)) == {102}
