"""Removal of long byte strings that occur more than once in the corpus.

Every string of ``LENGTH`` bytes is named by the smallest hash among its substrings of ``ANCHOR`` bytes.  Equal
strings have equal names, so the neighbourhoods of names that occur repeatedly are dealt out by name, and
each shard finds its repeated strings with a suffix array and permuted common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.key_filter import filter_bits, may_hold
from gapwise.llm.suffixes import common_prefixes, suffix_array
from gapwise.llm.tables import checkpointed, read_table
from gapwise.llm.words import mix, powers

LENGTH = 400
ANCHOR = 128
SHARD_BYTES = 2 << 20

_TABLE = np.random.Generator(np.random.PCG64(400)).integers(1, 2**63, 256, dtype=np.uint64)


def anchor_hashes(text: bytes) -> np.ndarray:
    up, down = powers(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_TABLE[np.frombuffer(text, np.uint8)] * up[:-1], out=sums[1:])
    return mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(sums) - ANCHOR])


def name_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The names in a text, with 2 for those whose substring it holds at several places, which may lie in one run."""
    names = np.unique(named_runs(text)[0])
    if not len(names):
        return names, names
    hashes = np.sort(anchor_hashes(text))
    return names, 1 + np.isin(names, hashes[1:][hashes[1:] == hashes[:-1]].view(np.int64)).astype(np.int64)


def named_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one name: the names, first starts, and ends of the runs."""
    width = LENGTH - ANCHOR + 1
    if len(text) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none
    hashes = anchor_hashes(text)
    padded = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(hashes)] = hashes
    cells = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(cells, axis=1).ravel()
    back = np.minimum.accumulate(cells[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(text) - LENGTH + 1
    names = np.minimum(back[:starts], ahead[width - 1 : width - 1 + starts])
    new = np.concatenate(([True], names[1:] != names[:-1]))
    run = np.maximum.accumulate(np.where(new, np.arange(starts), 0))
    first = np.flatnonzero(new | ((np.arange(starts) - run) % width == 0))  # a long run is cut, its parts keep the name
    return names[first].view(np.int64), first, np.append(first[1:], starts)


def named_texts(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if key not in seen:
                    seen.add(key)
                    names, counts = name_counts(text.as_py().encode())
                    if len(names):
                        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(counts)], names=["name", "n"])

    return texts.mapInArrow(run, "name long, n long")


def segments(texts: DataFrame, names: DataFrame) -> DataFrame:
    """The bytes of each run whose name may be repeated, with those that its last string covers.

    A task gives each text once: copies of whole texts are told apart by counting them.
    """
    shared = texts.sparkSession.sparkContext.broadcast(filter_bits(names, "name"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if key in seen:
                    continue
                seen.add(key)
                data = text.as_py().encode()
                found, first, end = named_runs(data)
                if not len(found):
                    continue
                hit = np.flatnonzero(may_hold(shared.value, found))
                for at in range(0, len(hit), 4096):
                    part = hit[at : at + 4096]
                    pieces = [data[a : b + LENGTH - 1] for a, b in zip(first[part].tolist(), end[part].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(found[part]), pa.array([key] * len(part), pa.int64()), pa.array(first[part]), pa.array(pieces, pa.binary())], names=["name", "text_key", "first", "piece"])

    return texts.mapInArrow(run, "name long, text_key long, first long, piece binary")


def repeated_starts(pieces: list[bytes], shared: np.ndarray) -> list[np.ndarray]:
    """For each piece the starts of strings that occur elsewhere; all, for pieces that several places share."""
    joined = np.concatenate([part for p in pieces for part in (np.frombuffer(p, np.uint8).astype(np.int64) + 2, [1])] + [[0]])
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    array = suffix_array(joined)
    prefixes = common_prefixes(joined, array, (1 << max(map(len, pieces)).bit_length()) - 1, begins)
    own = np.zeros(len(joined), bool)
    for begin, end in zip(begins, ends, strict=True):
        own[begin : end - LENGTH + 1] = True
    group = np.cumsum(prefixes[array] < LENGTH)
    counts = np.bincount(group[own[array]], minlength=int(group[-1]) + 1)
    again = np.zeros(len(joined), bool)
    again[array] = counts[group] > 1
    again &= own
    return [np.arange(end - begin - LENGTH + 1) if many else np.flatnonzero(again[begin:end]) for begin, end, many in zip(begins, ends, shared, strict=True)]


def find_repeats(dealt: DataFrame) -> DataFrame:
    """Byte ranges of repeated strings, from segments that are dealt out and sorted by name."""

    def solve(held: dict[bytes, list[tuple[int, int]]]) -> pa.RecordBatch:
        keys, froms, tos = [], [], []
        pieces = list(held)
        for piece, starts in zip(pieces, repeated_starts(pieces, np.array([len(held[p]) > 1 for p in pieces])), strict=True):
            if len(starts):
                breaks = np.flatnonzero(np.diff(starts) > LENGTH)
                spans = list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + LENGTH).tolist(), strict=True))
                for key, first in held[piece]:
                    for a, b in spans:
                        keys.append(key)
                        froms.append(first + a)
                        tos.append(first + b)
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(froms, pa.int64()), pa.array(tos, pa.int64())], names=["text_key", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list[tuple[int, int]]] = {}
        size, last = 0, None
        for batch in batches:
            for name, key, first, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != last and size > SHARD_BYTES:
                    yield solve(held)
                    held, size = {}, 0
                last = name
                if piece not in held:
                    held[piece] = []
                    size += len(piece)
                held[piece].append((key, first))
        if held:
            yield solve(held)

    return dealt.mapInArrow(run, "text_key long, begin long, end long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) without the bytes that a string of 400 bytes found elsewhere too covers.

    Returns doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the other bytes;
    a cut can fall inside a character).  Strings are judged on the input, overlaps count, and the same document
    counts as elsewhere.  A null text is empty; repeated rows repeat each other; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    names = checkpointed(named_texts(texts).groupBy("name").agg(F.sum("n").alias("n")).filter("n > 1").select("name"))
    dealt = segments(texts, names).repartition("name").sortWithinPartitions("name")
    found = checkpointed(find_repeats(dealt)).groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    copies = texts.groupBy("text_key").agg(F.count("*").alias("copies")).filter("copies > 1")
    marks = found.join(copies, "text_key", "full").select("text_key", "copies", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends"))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key")).join(marks, "text_key", "left").select("doc_id", "text", "copies", "begins", "ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, copies, begins, ends in zip(*(batch.column(i) for i in range(1, 5)), strict=True):
                data, parts, at, count = text.as_py().encode(), [], 0, 0
                cuts = [(0, len(data))] if copies.is_valid and len(data) >= LENGTH else zip(begins.as_py() or [], ends.as_py() or [], strict=True)
                for begin, end in cuts:
                    if begin > at or not count:
                        parts.append(data[at:begin])
                        count += 1
                    at = max(at, end)
                parts.append(data[at:])
                kept.append(b"".join(parts))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append(count)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicate_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
