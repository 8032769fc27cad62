"""The conversation trie against a plain version that lists every prefix of every conversation."""

import hashlib
import re
import zlib
from collections import defaultdict

from gapwise.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, shard long, key string"


def brute_force(rows):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(r, t) for *_, r, t in sorted(turns)] for c, turns in own.items()}
    nodes, ends = defaultdict(set), defaultdict(list)
    for conv, turns in own.items():
        opening = zlib.crc32(str(conv).encode()) % 4
        path = tuple(own.get(conv - conv % 20, [])[:opening] + turns[opening:])
        for depth in range(len(path) + 1):
            nodes[path[:depth]].add(conv)
        ends[path].append(conv)
    saved = {p: (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0 for p, m in nodes.items()}
    children = {p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in nodes) for p in nodes}
    out = []
    for p, members in nodes.items():
        below = [q for q in nodes if q[: len(p)] == p]
        out.append((min(members), len(p), min(nodes[p[:-1]]) if p else None, len(members), children[p],
                    sum(not children[q] for q in below), sum(saved[q] for q in below),
                    hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()))
    return sorted(out, key=str)


def trie(spark, rows):
    return sorted((tuple(r) for r in conversation_trie.build_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)


def test_matches_brute_force(spark):
    """Invented turns in three shards: shared openings, null turns, roles and texts, gaps and a missing family head."""
    shard, rows = conversation_trie.SHARD, []
    for conv in [*range(45), *range(shard - 5, shard + 30), *range(2 * shard + 3, 2 * shard + 12)]:
        for turn in range(zlib.crc32(b"n%d" % conv) % 6 + 1):
            text = f"say {zlib.crc32(b'%d %d' % (conv, turn)) % (2 + turn)}  again\n" * (turn + 1)
            rows.append((conv, turn, ("user", "assistant")[turn % 2], text, 1, "x"))
    rows += [(7, None, None, None, 1, "x"), (46, None, "user", "", 1, "x"), (46, 3, "", None, 1, "x"), (47, 0, "system", "only", 1, "x")]
    assert trie(spark, rows) == brute_force(rows)


def test_no_conversations_give_no_nodes(spark):
    assert trie(spark, []) == []


def test_repeated_turns_count_as_turns(spark):
    rows = [(0, 1, "user", "a b", 1, "x")] * 3
    assert trie(spark, rows) == brute_force(rows)
