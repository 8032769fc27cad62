"""The prefix trie of conversations: which openings they share, and how many words sharing them saves.

Conversations are indexed by shards of neighbouring ids.  A shard keeps one bitset of conversations for each
(position, turn).  Going down the trie, a node's bitset is intersected with the bitsets of the turns that follow it;
each intersection that isn't empty is a child, its set bits the members.

A node can have members in many shards.  Such nodes are brought together by a digest of their turns, and the shard
with the smallest member owns the node.  Owning decides where a node counts: every node counts once, in its owner's
shard, so children, leaves and words add up over shards, whatever share of the conversations a node holds.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.tables import checkpointed, read_table

FAMILY = 20
SHARD = 50 * FAMILY
WORDS = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)

NODE_ARROW = pa.schema(
    [("node", pa.binary())] + [(c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", pa.binary()), ("shard", pa.int64()), ("shared", pa.bool_())])
NODE = ("node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends binary, shard long, shared boolean")
SEEN = "node binary, shard long, conv_id long, inner boolean"


def turn_rows(conversations: DataFrame) -> DataFrame:
    """One narrow row a turn: shard, conv_id, turn, key (a digest of role and text), words.

    Null roles and texts count as empty.  Texts stay where they are read; only digests are shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select(
        F.floor(F.col("conv_id") / SHARD).alias("shard"), "conv_id", "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("key"),
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))


@dataclass
class Node:
    digest: bytes
    depth: int
    parent: int
    words: int
    members: int
    ended: int = 0
    inner: bool = False


class Shard:
    """The conversations of one shard, rebuilt, with a bitset of them for each position and turn."""

    def __init__(self, turns: pa.Table):
        turns = turns.sort_by([("conv_id", "ascending"), ("turn", "ascending"), ("key", "ascending")])
        own: dict[int, list] = {}
        early: dict[int, list] = {}
        for conv, turn, key, words in zip(*(turns[c].to_pylist() for c in ("conv_id", "turn", "key", "words")), strict=True):
            (early if turn is None else own).setdefault(conv, []).append((key, words))
        for conv, first in early.items():
            own[conv] = first + own.get(conv, [])
        self.ids = sorted(own)
        self.number = self.ids[0] // SHARD
        self.first_id = self.number * SHARD
        self.turns = [self.rebuilt(own, c) for c in self.ids]
        self.index: dict[tuple[int, bytes], int] = {}
        for i, turns_ in enumerate(self.turns):
            for place, (key, _) in enumerate(turns_):
                self.index[place, key] = self.index.get((place, key), 0) | 1 << i

    @staticmethod
    def rebuilt(own: dict[int, list], conv: int) -> list:
        """The family's opening, as long as the conversation's id says, then the conversation's own later turns."""
        opening = zlib.crc32(str(conv).encode()) % 4
        return own.get(conv - conv % FAMILY, [])[:opening] + own[conv][opening:]

    def nodes(self) -> list[Node]:
        """Every node of the shard's trie; parents come before their children."""
        ends: dict[int, int] = {}
        for i, turns in enumerate(self.turns):
            ends[len(turns)] = ends.get(len(turns), 0) | 1 << i
        out, to_visit = [], [Node(ROOT, 0, -1, 0, (1 << len(self.ids)) - 1)]
        while to_visit:
            node = to_visit.pop()
            node.ended = node.members & ends.get(node.depth, 0)
            rest = node.members & ~node.ended
            while rest:
                key, words = self.turns[lowest(rest)][node.depth]
                members = node.members & self.index[node.depth, key]
                digest = hashlib.blake2b(node.digest + key, digest_size=16).digest()
                to_visit.append(Node(digest, node.depth + 1, len(out), words, members))
                rest &= ~members
                node.inner = True
            out.append(node)
        return out

    def members(self, bits: int) -> list[int]:
        return [self.ids[i] for i, bit in enumerate(reversed(f"{bits:b}")) if bit == "1"]


def lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def joined(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def seen_nodes(turns: pa.Table) -> pa.Table:
    """The nodes of one shard, each with its smallest member there and whether turns follow."""
    shard = Shard(turns)
    nodes = shard.nodes()
    return pa.table({"node": pa.array([n.digest for n in nodes], pa.binary()),
                     "shard": pa.array([shard.number] * len(nodes), pa.int64()),
                     "conv_id": pa.array([shard.ids[lowest(n.members)] for n in nodes], pa.int64()),
                     "inner": pa.array([n.inner for n in nodes], pa.bool_())})


def measured_nodes(turns: pa.Table, elsewhere: pa.Table) -> pa.Table:
    """The shard's part of every figure of its nodes.

    ``elsewhere`` names the nodes that other shards hold too, with their smallest member of all and whether turns
    follow anywhere.  For these, the members that end at the node are returned as a bitset for later; for the others
    the row is complete.
    """
    if not turns.num_rows:
        return pa.table({f.name: pa.array([], f.type) for f in NODE_ARROW}, schema=NODE_ARROW)
    shard = Shard(turns)
    nodes = shard.nodes()
    shared = {d: (c, i) for d, c, i in zip(*(elsewhere[k].to_pylist() for k in ("node", "conv_id", "inner")), strict=True)}
    n = len(nodes)
    first, owned, children, leaves, saved = [0] * n, [False] * n, [0] * n, [0] * n, [0] * n
    for i, node in enumerate(nodes):
        here = shard.ids[lowest(node.members)]
        first[i], inner = shared.get(node.digest, (here, node.inner))
        owned[i] = first[i] == here
        leaves[i] = int(owned[i] and not inner)
        saved[i] = (node.members.bit_count() - owned[i]) * node.words
    for i in range(n - 1, 0, -1):
        up = nodes[i].parent
        children[up] += owned[i]
        leaves[up] += leaves[i]
        saved[up] += saved[i]
    split = [node.digest in shared for node in nodes]
    span = shard.ids[-1] - shard.first_id + 1
    ends = []
    for node, later in zip(nodes, split, strict=True):
        ids = shard.members(node.ended) if node.ended else []
        if not later:
            ends.append(hashlib.sha256(joined(ids)).digest())
        elif not ids:
            ends.append(None)
        else:
            ends.append(sum(1 << c - shard.first_id for c in ids).to_bytes((span + 7) // 8, "little"))
    return pa.table([
        pa.array([node.digest for node in nodes], pa.binary()), pa.array([node.depth for node in nodes], pa.int64()),
        pa.array(first, pa.int64()), pa.array([first[node.parent] if node.depth else None for node in nodes], pa.int64()),
        pa.array([node.members.bit_count() for node in nodes], pa.int64()), pa.array(children, pa.int64()),
        pa.array(leaves, pa.int64()), pa.array(saved, pa.int64()), pa.array(ends, pa.binary()),
        pa.array([shard.number] * n, pa.int64()), pa.array(split, pa.bool_())], schema=NODE_ARROW)


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ends, from bitsets that arrive sorted by node and shard; one bitset is held at a time."""
    node, running = None, None

    def finished():
        return pa.RecordBatch.from_pydict({"node": [node], "ends": [running.digest()]}, pa.schema([("node", pa.binary()), ("ends", pa.binary())]))

    for batch in batches:
        for digest, number, bits in zip(*(batch.column(c).to_pylist() for c in ("node", "shard", "ends")), strict=True):
            text = joined([number * SHARD + i for i, bit in enumerate(reversed(f"{int.from_bytes(bits, 'little'):b}")) if bit == "1"])
            if digest != node:
                if node is not None:
                    yield finished()
                node, running = digest, hashlib.sha256(text)
            else:
                running.update(b"," + text)
    if node is not None:
        yield finished()


def build_trie(conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of rebuilt conversations (see ``Shard.rebuilt``).

    Columns: conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and
    ends_sha256, the digest of the sorted ids that end at the node.  Turns with equal or no number are taken in an
    order that their content fixes, null numbers first; repeated rows are turns of their own.  An empty table gives
    no rows.  A task holds a shard of 1,000 ids at a time, in a few dozen bytes a turn.
    """
    turns = turn_rows(conversations)
    seen = turns.groupBy("shard").applyInArrow(seen_nodes, SEEN)
    shared = (seen.groupBy("node").agg(F.count(F.lit(1)).alias("shards"), F.min("conv_id").alias("conv_id"), F.max("inner").alias("inner"))
              .filter("shards > 1").drop("shards"))
    elsewhere = seen.select("node", "shard").join(shared, "node")
    nodes = checkpointed(turns.groupBy("shard").cogroup(elsewhere.groupBy("shard")).applyInArrow(measured_nodes, NODE))

    whole = nodes.filter(~F.col("shared"))
    parts = nodes.filter("shared")
    ends = (parts.filter(F.col("ends").isNotNull()).select("node", "shard", "ends")
            .repartition("node").sortWithinPartitions("node", "shard").mapInArrow(digest_ends, "node binary, ends binary"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = (parts.groupBy("node", "depth", "conv_id", "parent_conv_id").agg(*sums).join(ends, "node", "left")
              .withColumn("ends", F.coalesce("ends", F.unhex(F.sha2(F.lit(b""), 256)))))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return whole.unionByName(merged, allowMissingColumns=True).select(*columns, F.lower(F.hex("ends")).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return build_trie(read_table(spark, folder, "conversations"))
