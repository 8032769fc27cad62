"""Parity sketches: short bit strings that bound from below by how much two sets differ.

Bit ``i`` of a sketch says whether the set holds an odd number of elements whose hash ends in ``i``.  Elements
in both sets cancel out, so at least as many elements are in just one of the sets as their sketches differ in
bits.  A pair that this bound rules out cannot reach the threshold; other pairs are counted exactly afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAST_BYTES = 8
CHUNK = 1 << 20


def parity_sketch(found: np.ndarray) -> bytes:
    """The sketch of a set of hashes; its bits are the power of two from the set's size on, at least 64."""
    bits = max(LEAST_BYTES * 8, 1 << (len(found) - 1).bit_length()) if len(found) else LEAST_BYTES * 8
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_link(size_a, size_b, differ, percent: int):
    """False only where sets that differ in ``differ`` elements or more are below a Jaccard similarity of ``percent``."""
    least, most = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    return (100 * least >= percent * most) & (differ * (100 + percent) <= (size_a + size_b) * (100 - percent))


def bits_apart(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ, the longer one folded to the length of the other."""
    short = min(len(a), len(b))
    folded = 0
    for sketch in (a, b):
        for at in range(0, len(sketch), short):
            folded ^= int.from_bytes(sketch[at : at + short], "little")
    return folded.bit_count()


def close_pairs(sketches: list[bytes], sizes: np.ndarray, roots: np.ndarray, sides: np.ndarray, percent: int, nearest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs that may link, of different roots and sides (side 0 meets its own side too).

    With ``nearest``, a set gives the closest of its partners only.  Sets that link differ in size by less than
    half, so that each sketch length meets itself and the next one.
    """
    lengths = np.array([len(s) for s in sketches])
    for length in np.unique(lengths):
        same, longer = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        words = length // 8
        left = np.frombuffer(b"".join(sketches[i] for i in same), np.uint64).reshape(-1, words)
        halves = np.frombuffer(b"".join(sketches[i] for i in longer), np.uint64).reshape(-1, 2, words)
        right = np.concatenate((left, halves[:, 0] ^ halves[:, 1]))
        others = np.concatenate((same, longer))
        step = max(1, CHUNK // right.size)
        for at in range(0, len(same), step):
            rows = same[at : at + step]
            differ = np.zeros((len(rows), len(others)), np.int64)
            for first in range(0, words, 64):
                some = slice(first, first + 64)
                differ += np.bitwise_count(left[at : at + step, None, some] ^ right[None, :, some]).sum(axis=2, dtype=np.int64)
            fits = may_link(sizes[rows, None], sizes[None, others], differ, percent) & (roots[rows, None] != roots[None, others])
            fits &= (sides[rows, None] != sides[None, others]) | (sides[rows, None] == 0)
            if nearest:
                best = np.where(fits, differ, np.iinfo(np.int64).max).argmin(axis=1)
                has = fits[np.arange(len(rows)), best]
                yield rows[has], others[best[has]]
            else:
                a, b = np.nonzero(fits)
                yield rows[a], others[b]
