"""Benchmark items that occur inside documents, found by size-partitioned MinHash containment search.

Items are partitioned by size.  For items of up to ``U`` shingles a document is seen as windows of ``2 U``
shingles every ``U``, so that an item lies whole in one window and makes up a fair share of it; windows that
share a minimum with an item are verified by counting the item's shingles in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.tables import read_table
from gapwise.llm.words import Texts, find_words, shingles, text_blocks, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MINIMA = 48
SMALLEST = 8
ITEMS_PER_BLOCK = 10_000

_TIMES = np.random.Generator(np.random.PCG64(48)).integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Lookup:
    """Finds the numbers that belong to 64-bit keys; a table of their last bits turns most other keys away."""

    def __init__(self, keys: np.ndarray, numbers: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.numbers = keys[order], numbers[order]
        self.last_bits = np.uint64((16 << len(keys).bit_length()) - 1)

    @cached_property
    def known(self) -> np.ndarray:
        """Built where it is used, so that it isn't sent with the keys."""
        known = np.zeros(int(self.last_bits) + 1, bool)
        known[self.keys & self.last_bits] = True
        return known

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``keys`` and the numbers found there; a key with several numbers gives several."""
        at = np.flatnonzero(self.known[keys & self.last_bits])
        low = np.searchsorted(self.keys, keys[at], "left")
        counts = np.searchsorted(self.keys, keys[at], "right") - low
        total = np.cumsum(counts)
        within = np.arange(total[-1] if len(total) else 0) - np.repeat(total - counts, counts)
        return np.repeat(at, counts), self.numbers[np.repeat(low, counts) + within]


class ItemIndex:
    """A block of items: their shingle sets, and for each size partition a lookup of their minima."""

    def __init__(self, texts: list[str | None]):
        self.sets = []
        for block in text_blocks(pa.array(texts, pa.large_string())):
            hashes, rows = text_shingles(block)
            self.sets += [np.unique(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
        sizes = np.array([len(x) for x in self.sets], np.int64)
        small = np.flatnonzero((sizes > 0) & (sizes <= SMALLEST))
        self.small = Lookup(*self.flat(small)) if len(small) else None
        self.partitions = []
        width = 2 * SMALLEST
        while (sizes > width // 2).any():
            if len(chosen := np.flatnonzero((sizes > width // 2) & (sizes <= width))):
                minima = [np.array([(self.sets[i] * m).min() for i in chosen], np.uint64) for m in _TIMES]
                self.partitions.append((width, [Lookup(x, chosen) for x in minima]))
            width *= 2

    def flat(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([self.sets[i] for i in chosen]), np.repeat(chosen, [len(self.sets[i]) for i in chosen])

    def search(self, texts: Texts, least: float) -> list[tuple[int, int, float, int, int]]:
        """(row, item, containment, first shingle, shingles of the window) for the best window of each pair."""
        hashes, rows = text_shingles(texts)
        if not len(hashes):
            return []
        candidates = []
        if self.small:
            at, items = self.small.find(hashes)
            candidates.append(np.stack([items, at, np.full(len(at), SMALLEST), np.full(len(at), SMALLEST + 1)]))
        if self.partitions:
            candidates += self.shared_minima(hashes, rows)
        if not candidates:
            return []
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        items, places, before, after = np.concatenate(candidates, axis=1)
        order = np.lexsort((after, places, items))
        items, places, before, after = items[order], places[order], before[order], after[order]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(items) != 0) | (np.diff(places) != 0) | (np.diff(after) != 0)
        for item, place, back, ahead in zip(*(x[new].tolist() for x in (items, places, before, after)), strict=True):
            row = int(np.searchsorted(rows, place, "right")) - 1
            begin, end = max(place - back, rows[row]), min(place + ahead, rows[row + 1])
            share = np.isin(self.sets[item], hashes[begin:end]).sum() / len(self.sets[item])
            if share >= least and share > best.get((row, item), (0.0,))[0]:
                best[row, item] = (float(share), int(begin - rows[row]), int(end - begin))
        return [(row, int(item), *x) for (row, item), x in best.items()]

    def shared_minima(self, hashes: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """Items and the windows that share a minimum with them, each as a place and the shingles before and after it."""
        step = 2 * SMALLEST
        cells, cell_rows = cut(rows, step)
        found = []
        for number, times in enumerate(_TIMES):
            minima = np.minimum.reduceat(hashes * times, cells)
            starts, bounds, width = cells, cell_rows, step
            for wanted, lookups in self.partitions:
                while width < wanted:
                    pairs, bounds = cut(bounds, 2)
                    minima, starts, width = np.minimum.reduceat(minima, pairs), starts[pairs], 2 * width
                joined = minima.copy()
                inner = np.ones(len(minima), bool)
                inner[bounds[1:][np.diff(bounds) > 0] - 1] = False
                inner = np.flatnonzero(inner)
                joined[inner] = np.minimum(minima[inner], minima[inner + 1])
                at, items = lookups[number].find(joined)
                found.append(np.stack([items, starts[at], np.zeros(len(at), np.int64), np.full(len(at), 2 * width)]))
        return found


def cut(bounds: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of cells of ``step`` elements that begin anew at each bound, and the bounds in cells."""
    counts = -(-np.diff(bounds) // step)
    cells = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(cells[-1]) - np.repeat(cells[:-1], counts)
    return starts * step + np.repeat(bounds[:-1], counts), cells


def text_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts)
    return shingles(word_hashes(texts, words), words.rows, SHINGLE_WORDS)


def item_blocks(items: DataFrame, per_block: int = ITEMS_PER_BLOCK) -> Iterator[tuple[list, ItemIndex]]:
    """The items in blocks of a size that every task can hold."""
    items = items.select("item_id", "text").distinct()
    blocks = -(-items.count() // per_block)
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        if rows:
            yield [r.item_id for r in rows], ItemIndex([r.text for r in rows])


def find_items(docs: DataFrame, items: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """Items (item_id, text) of whose five-word shingles a window of a document (doc_id, text) holds ``least``.

    Returns a row per document and item: doc_id, item_id, ``containment``, and the window's ``first_word`` and
    ``n_words``.  Letter case A-Z is ignored.  Items and documents of fewer than five words, or null, match
    nothing.  Repeated documents give their rows again, repeated items count once; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    key, item = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {key}, item_id {item}, containment double, first_word long, n_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, index in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast((ids, index))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, index = shared.value
            for batch in batches:
                for texts in text_blocks(batch.column(1)):
                    hits = index.search(texts, least)
                    if hits:
                        rows, numbers, shares, starts, lengths = zip(*hits, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array([texts.first + r for r in rows])), pa.array([ids[i] for i in numbers]),
                             pa.array(shares), pa.array(starts, pa.int64()), pa.array([n + SHINGLE_WORDS - 1 for n in lengths], pa.int64())],
                            names=["doc_id", "item_id", "containment", "first_word", "n_words"],
                        )

        found = found.unionByName(docs.mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the rows whose text holds an item; all columns stay."""
    place = docs.columns.index("text")
    for _, index in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for texts in text_blocks(batch.column(place)):
                    clean[[texts.first + hit[0] for hit in shared.value.search(texts, least)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that occur in the documents."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
