"""The main text of web pages: the article without menus, notices, adverts, forms, comments and other surroundings."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gapwise.llm.block_labeller import BlockLabeller
from gapwise.llm.html_blocks import blocks
from gapwise.llm.practice_pages import practice
from gapwise.llm.tables import read_table

TRAINING_PAGES, SEED = 800, 1
TEXT_AT_ONCE = 4 << 20


def train(pages: int = TRAINING_PAGES, seed: int = SEED) -> BlockLabeller:
    """A labeller trained on ``pages`` made-up pages; the same seed gives the same labeller."""
    labeller = BlockLabeller()
    labeller.fit(*practice(pages, seed), rounds=6)
    return labeller


def article_texts(labeller: BlockLabeller, pages: list[str], known: dict | None = None) -> list[str]:
    """Each page's article blocks, joined by one space; an empty text if the page has none."""
    read = [blocks(page) for page in pages]
    out = [""] * len(pages)
    for i, chosen in labeller.label(read, known):
        out[i] = " ".join(b.text for b, keep in zip(read[i], chosen, strict=True) if keep)
    return out


def slices(column: pa.Array) -> Iterator[pa.Array]:
    """The column in runs of rows with about 4 MB of text; a longer page comes alone."""
    at, size = 0, 0
    lengths = [len(x.as_buffer()) if x.is_valid else 0 for x in column]
    for i, n in enumerate(lengths):
        if i > at and size + n > TEXT_AT_ONCE:
            yield column[at:i]
            at, size = i, 0
        size += n
    if at < len(column):
        yield column[at:]


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """page_id, url, text and n_chars (its code points) for every row of ``pages``.

    The whole html is read, whatever its length.  A null html counts as empty and gives an empty text.  Repeated rows
    give repeated rows; other columns are left out.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            at = 0
            for part in slices(batch.column("html")):
                texts = article_texts(labeller, [h or "" for h in part.to_pylist()], known)
                rows = batch.slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays([rows.column("page_id").cast(pa.int64()), rows.column("url").cast(pa.string()),
                                                  pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], schema=schema)

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"), train())
