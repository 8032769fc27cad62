"""Groups of the n-gram join against comparing every two texts, and the bound that its sketches give."""

import numpy as np

from gapwise.llm import overlap_join
from gapwise.llm.link_counts import count_links
from gapwise.llm.parity import bits_apart, parity_sketch


def variants(seed: int, base: int, n: int) -> list[str]:
    """Invented texts of ``base`` words, each with up to six words replaced and up to twelve left out at its end."""
    draw = np.random.default_rng(seed)
    words = [f"w{x}" for x in draw.integers(0, 10**6, base)]
    out = []
    for _ in range(n):
        text = list(words)
        for at in draw.integers(0, base, int(draw.integers(0, 7))):
            text[at] = f"x{draw.integers(0, 10**6)}"
        out.append(" ".join(text[: base - int(draw.integers(0, 13))]))
    return out


def brute_force(texts: list[str], size: int, percent: int) -> list[int]:
    sets = [{tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} for w in (t.split() for t in texts)]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_groups_match_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "BLOCK_ROWS", 8)
    texts = variants(1, 90, 50) + variants(2, 140, 30) + variants(3, 66, 20)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size, percent in ((5, 80), (4, 85)):
        found = {r.doc_id: r.component_id for r in overlap_join.group_documents(docs, size, percent).collect()}
        want = brute_force(texts, size, percent)
        assert 3 < len(set(want)) < len(texts)
        assert [found[i] for i in range(len(texts))] == want


def test_every_link_is_counted(spark, monkeypatch):
    """Sets of one group link with many others than its leader; copies of a text add no links."""
    monkeypatch.setattr(overlap_join, "BLOCK_ROWS", 8)
    texts = variants(4, 90, 40) + variants(5, 130, 5)
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0], "alone"])), "doc_id long, text string")
    sets = [frozenset(tuple(w[i : i + 4]) for i in range(len(w) - 3)) for w in (t.split() for t in texts)]
    want = [sum(a != b and 100 * len(a & b) >= 85 * len(a | b) for b in set(sets)) for a in sets]
    found = {r.doc_id: r.n_links for r in overlap_join.group_documents(docs, 4, 85).collect()}
    assert max(want) > 8
    assert [found[i] for i in range(len(found))] == [*want, want[0], 0]


def test_cells_count_like_set_by_set():
    """Two hundred made-up sets, some of them near copies, so that both rare and common shingles occur."""
    draw = np.random.default_rng(6)
    base = draw.integers(0, 2**62, 60)
    sets = [set(draw.permutation(base)[: int(draw.integers(50, 61))].tolist()) | set(draw.integers(0, 40, 3).tolist()) for _ in range(200)]
    owners = np.repeat(np.arange(200), [len(s) for s in sets])
    shingles = np.array([x for s in sets for x in s])
    for sides in (np.zeros(200, int), draw.integers(1, 3, 200)):
        want = [sum(i != j and (sides[i] == 0 or sides[i] != sides[j]) and 100 * len(a & b) >= 80 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
        assert max(want) > 0
        assert count_links(owners, shingles, sides, 80).tolist() == want


def test_sketches_never_overstate_the_difference():
    draw = np.random.default_rng(5)
    for _ in range(200):
        pool = draw.integers(0, 2**63, 400, dtype=np.uint64)
        a, b = (np.unique(draw.choice(pool, int(draw.integers(1, 400)))) for _ in range(2))
        assert bits_apart(parity_sketch(a), parity_sketch(b)) <= len(np.setxor1d(a, b))
    assert bits_apart(parity_sketch(pool), parity_sketch(pool)) == 0
