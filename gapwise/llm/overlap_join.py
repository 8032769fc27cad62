"""Exact n-gram Jaccard join of documents, and the groups that its links form.

A document is the set of its word shingles, in the order of their hashes.  Candidates share one of a few keys,
each made of two shingles that follow each other in that order; two sets that pass the threshold have most of
these in common, while texts that merely share a common phrase rarely have one.  The shingle order is cut into
fragments, overlaps are counted in each fragment apart, and summed for each pair.

Equal sets are joined once.  Within a key's group, sets are first compared with one leader, so that a large
group of near copies takes a number of comparisons in proportion to its size.  Sets that this leaves in
different components are compared by short sketches, in blocks of bounded size: first each with its nearest,
then all that are still apart, so no link between components is lost.  Only pairs that the sketches can't rule
out have their shingles shuffled and counted.

Links never leave a component.  To count them all, each set is then compared with every other of its component, in
cells of bounded size that give a number for each set instead of the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.components import connected_components
from gapwise.llm.key_filter import filter_bits, may_hold
from gapwise.llm.link_counts import count_links
from gapwise.llm.parity import bits_apart, close_pairs, may_link, parity_sketch
from gapwise.llm.tables import checkpointed, free_name, read_table
from gapwise.llm.words import find_words, mix, shingles, text_blocks, word_hashes

KEYS = 32
FRAGMENTS = 8
BLOCK_ROWS = 2048
BLOCK_BYTES = 4 << 20
BLOCK_SHINGLES = 2 << 20
PAIR = "a long, b long, na long, nb long, row_a long, row_b long"  # two sets: name, size and a row that holds each


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of each text."""
    for texts in text_blocks(column):
        words = find_words(texts)
        hashes, rows = shingles(word_hashes(texts, words), words.rows, size, short=True)
        for row in range(len(texts)):
            yield texts.first + row, np.unique(hashes[rows[row] : rows[row + 1]])


def set_id(found: np.ndarray) -> int:
    """The same for equal sets."""
    total = mix(found).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(1)).view(np.int64)[0])


def candidate_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """The smallest keys of neighbouring shingles, enough to share one with any set that links.

    Sets of union u that link have at least (2 p - 1) u - 1 neighbours in common, with p the threshold.  Up to
    ``KEYS`` keys are given: every link of sets of up to about a hundred shingles shares one for certain, and of
    larger ones all but about one in 10**10.
    """
    if len(found) < 2:
        return found.view(np.int64)
    keys = np.sort(mix(found[:-1] * np.uint64(5) + mix(found[1:])))
    least = max(1, int((2 * percent / 100 - 1) * len(found)) - 1)
    return keys[: min(KEYS, len(keys) - least + 1)].view(np.int64)


def describe_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, ``text_key``, ``n_shingles``, ``set_id``, ``keys`` and ``sketch`` of each document."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, keys, sketches = [], [], [], []
            for _, found in shingle_sets(batch.column(2), size):
                counts.append(len(found))
                ids.append(set_id(found) if len(found) else None)
                keys.append(candidate_keys(found, percent))
                sketches.append(parity_sketch(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "set_id", "keys", "sketch"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, text_key long, n_shingles long, set_id long, keys array<long>, sketch binary")


def fragments(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The shingles of the documents in ``wanted`` (row_key), one row for each set and fragment.

    A few other documents pass the filter too; joins with the wanted sets drop them.  The filter spares shuffling texts.
    """
    docs = docs.select("text", F.xxhash64("doc_id", F.xxhash64("text")).alias("row_key"))
    shared = docs.sparkSession.sparkContext.broadcast(filter_bits(wanted, "row_key"))
    bounds = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // FRAGMENTS)

    def passing(batch: pa.RecordBatch) -> pa.Array:
        return batch.column(0).filter(pa.array(may_hold(shared.value, batch.column(1).to_numpy(zero_copy_only=False))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, lists, held = [], [], [], 0
            for _, found in shingle_sets(passing(batch), size):
                for part, piece in enumerate(np.split(found, np.searchsorted(found, bounds))):
                    if len(piece):
                        ids.append(set_id(found))
                        parts.append(part)
                        lists.append(piece.view(np.int64))
                        held += len(piece)
                if held > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(lists, pa.list_(pa.int64()))], names=["id", "part", "piece"])
                    ids, parts, lists, held = [], [], [], 0
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(lists, pa.list_(pa.int64()))], names=["id", "part", "piece"])

    return docs.mapInArrow(run, "id long, part int, piece array<long>").dropDuplicates(["id", "part"])


def linked(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``PAIR``) whose sets reach the threshold, as a and b."""
    pairs = checkpointed(pairs)
    pieces = fragments(docs, pairs.select(F.explode(F.array("row_a", "row_b")).alias("row_key")), size)
    left, right = pieces.toDF("a", "part", "piece_a"), pieces.toDF("b", "part", "piece_b")
    shared = F.size(F.array_intersect("piece_a", "piece_b"))
    parts = pairs.withColumn("part", F.explode(F.lit(list(range(FRAGMENTS)))))
    overlaps = parts.join(left, ["a", "part"]).join(right, ["b", "part"]).select("a", "b", "na", "nb", shared.alias("shared"))
    total = overlaps.groupBy("a", "b", "na", "nb").agg(F.sum("shared").alias("shared"))
    return checkpointed(total.filter(100 * F.col("shared") >= percent * (F.col("na") + F.col("nb") - F.col("shared"))).select("a", "b"))


def leader_pairs(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each set (a) with that leader (b) among those which it may link with that shares most keys."""
    pairs = shared.filter("set_id != leader").groupBy(F.col("set_id").alias("a"), F.col("leader").alias("b")).agg(F.count("*").alias("keys"))
    described = sets.select("set_id", "n_shingles", "row_key", "sketch")
    pairs = pairs.join(described.toDF("a", "na", "row_a", "sketch_a"), "a").join(described.toDF("b", "nb", "row_b", "sketch_b"), "b")
    names = ["a", "b", "na", "nb", "row_a", "row_b", "keys"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())
            differ = np.array([bits_apart(a, b) for a, b in sketches], np.int64)
            fits = may_link(batch.column("na").to_numpy(), batch.column("nb").to_numpy(), differ, percent)
            yield batch.select(names).filter(pa.array(fits))

    best = pairs.mapInArrow(run, f"{PAIR}, keys long").groupBy("a").agg(F.max_by(F.struct("b", "na", "nb", "row_a", "row_b"), F.struct("keys", "b")).alias("best"))
    return best.select("a", "best.*")


def followed(links: DataFrame) -> DataFrame:
    """A ``root`` for each linked ``node`` from the links to leaders alone: a leader names itself and its followers."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("root")), F.struct(F.col("b").alias("node"), F.col("b").alias("root")))).alias("end")
    named = links.select(ends).select("end.*")
    return named.groupBy("node").agg(F.max_by("root", F.col("root") == F.col("node")).alias("root"))


def still_apart(shared: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """set_id, ``root``, ``keys``, n_shingles, row_key and sketch of the sets that share a key with a set of another root.

    ``keys`` holds those keys alone, in ascending order.
    """
    placed = shared.select("key", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high").select("key")
    keys = placed.join(mixed, "key").groupBy("set_id", "root").agg(F.sort_array(F.collect_set("key")).alias("keys"))
    return checkpointed(keys.join(sets.select("set_id", "n_shingles", "row_key", "sketch"), "set_id"))


def blocks(placed: DataFrame) -> DataFrame:
    """Deals the sets of each key (rows of ``still_apart``) to cells of bounded size, in which every two of them meet.

    A small group is one cell.  A larger one is cut into blocks, with a cell for each two blocks; there ``side``
    is 1 or 2, and only sets of different sides need comparing.  ``earlier`` holds the set's smaller keys.
    """
    size = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("bytes") / BLOCK_BYTES)
    groups = placed.select(F.explode("keys").alias("key"), F.octet_length("sketch").alias("bytes")).groupBy("key").agg(F.ceil(size).alias("n_blocks"))
    placed = placed.select("*", F.posexplode("keys").alias("at", "key")).withColumn("earlier", F.slice("keys", F.lit(1), F.col("at"))).drop("keys", "at")
    placed = placed.join(groups, "key").withColumn("block", F.pmod(F.xxhash64("set_id"), "n_blocks"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    return dealt.select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), side.alias("side"), "set_id", "root", "n_shingles", "row_key", "sketch", "earlier")


def by_cell(batches: Iterator[pa.RecordBatch], compare: Callable[[pa.Table], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """What ``compare`` gives for each cell of rows sorted by their first column, the cell."""
    held: list[pa.RecordBatch] = []  # of the cell that the next batch may continue
    for batch in batches:
        cells = batch.column(0).to_numpy()
        bounds = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1), len(cells)] if len(cells) else [0]
        for start, end in zip(bounds, bounds[1:]):
            if held and held[0].column(0)[0].as_py() != cells[start]:
                yield from compare(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield from compare(pa.Table.from_batches(held))


def pairs_apart(placed: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (``PAIR``) that share a key, have different roots and may link; with ``nearest`` at most one for each set and cell.

    A pair is given for the smallest key that its sets share, so that near copies with many keys in common give it once.
    """

    def compare(cell: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, roots, sizes, rows, sides = (cell[name].to_numpy() for name in ("set_id", "root", "n_shingles", "row_key", "side"))
        earlier = [frozenset(keys) for keys in cell["earlier"].to_pylist()] if len(ids) > 1 else []
        for a, b in close_pairs(cell["sketch"].to_pylist(), sizes, roots, sides, percent, nearest) if len(ids) > 1 else ():
            first = np.fromiter((earlier[i].isdisjoint(earlier[j]) for i, j in zip(a.tolist(), b.tolist())), bool, len(a))
            a, b = a[first], b[first]
            if len(a):
                low, high = np.where(ids[a] < ids[b], (a, b), (b, a))
                ends = [pa.array(values[end]) for values in (ids, sizes, rows) for end in (low, high)]
                yield pa.RecordBatch.from_arrays(ends, names=["a", "b", "na", "nb", "row_a", "row_b"])

    return blocks(placed).repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda batches: by_cell(batches, compare), PAIR).dropDuplicates(["a", "b"])


def links_in_groups(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """set_id and ``n_links`` of the sets (set_id, ``root``, n_shingles, row_key) that share their root with others.

    A component of many sets is cut into blocks, with a cell for each two blocks, as in ``blocks``.
    """
    n_blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("n_blocks")
    groups = sets.groupBy("root").agg(F.count("*").alias("n"), n_blocks).filter("n > 1").drop("n")
    members = checkpointed(sets.join(groups, "root").withColumn("block", F.pmod(F.xxhash64("set_id"), "n_blocks")))
    pieces = fragments(docs, members, size).withColumnRenamed("id", "set_id")
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    cells = dealt.select(F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), side.alias("side"), "set_id")

    def compare(cell: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, first, at = np.unique(cell["set_id"].to_numpy(), return_index=True, return_inverse=True)
        lengths = np.concatenate([np.diff(piece.offsets.to_numpy()) for piece in cell["piece"].chunks])
        shingles = np.concatenate([piece.flatten().to_numpy() for piece in cell["piece"].chunks])
        links = count_links(np.repeat(at, lengths), shingles, cell["side"].to_numpy()[first], percent)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], names=["set_id", "n_links"])

    counted = cells.join(pieces, "set_id").select("cell", "side", "set_id", "piece").repartition("cell").sortWithinPartitions("cell")
    return counted.mapInArrow(lambda batches: by_cell(batches, compare), "set_id long, n_links long").groupBy("set_id").agg(F.sum("n_links").alias("n_links"))


def with_groups(docs: DataFrame, size: int, percent: int, count: bool = False) -> DataFrame:
    """doc_id, ``text_key``, ``n_shingles``, ``root`` (a name for the group, null without words), ``component_id`` and, with ``count``, ``n_links``."""
    described = checkpointed(describe_sets(docs, size, percent))
    sets = checkpointed(
        described.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.min(F.xxhash64("doc_id", "text_key")).alias("row_key"), F.max("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch"))
    )
    keyed = sets.select(F.explode("keys").alias("key"), "set_id")
    leaders = keyed.groupBy("key").agg(F.min("set_id").alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n")
    shared = checkpointed(keyed.join(leaders, "key"))
    links = linked(docs, leader_pairs(shared, sets, percent), size, percent)
    roots = followed(links)
    for nearest in (True, False):
        more = linked(docs, pairs_apart(still_apart(shared, sets, roots), percent, nearest), size, percent)
        if nearest or not more.isEmpty():
            links = links.union(more)
            roots = connected_components(links)

    placed = sets.drop("keys", "sketch").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(named, "root").select("set_id", "root", "component_id")
    columns = ["doc_id", "text_key", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id")]
    if count:
        classes = classes.join(links_in_groups(docs, placed, size, percent), "set_id", "left")
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return described.join(classes, "set_id", "left").select(*columns)


def group_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents (doc_id, text) linked by a Jaccard similarity of their shingles of ``percent`` or more.

    Returns a row per document: doc_id, ``n_shingles`` (distinct runs of ``size`` words, A-Z in lower case; a text
    with fewer words counts as one run), ``component_id`` (the smallest doc_id that links lead to) and ``n_links``,
    the number of other sets that its set links with.  Null and empty texts link with nothing.  Repeated rows are
    members of their group each; a null doc_id is a member that names a group only if it has no other.
    Other columns are ignored.
    """
    return with_groups(docs.select("doc_id", "text"), size, percent, count=True).select("doc_id", "n_shingles", "component_id", "n_links")


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the document of the smallest doc_id for each group; all columns stay.

    Texts without words are in no group and stay; of rows with equal doc_id and text one stays.
    """
    grouped = with_groups(docs.select("doc_id", "text"), size, percent)
    others = grouped.filter("root is null").select("doc_id", "text_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    chosen = grouped.filter("root is not null").groupBy("root").agg(first).select("first.doc_id", "first.text_key")
    name = free_name(docs, "row_key")
    keys = chosen.union(others).select(F.xxhash64("doc_id", "text_key").alias(name))
    rows = docs.withColumn(name, F.xxhash64("doc_id", F.xxhash64("text")))
    return rows.join(keys, name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return group_documents(read_table(spark, folder, "documents"), size=4, percent=85)
